"""Tests that compare benchmark decontamination with a brute-force search over all position pairs, and with SQL."""

import re
from collections import defaultdict

import pytest

from quayside.llm import queries
from quayside.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_benchmark_matches,
    find_benchmark_passages,
    longest_matches,
)
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA
from tests.support import assert_matches_sql, assert_rows, get_query_plan, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def find_words(text):
    return list(re.finditer(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_matches(text, items, window):
    word_matches = find_words(text)
    words = [word[0] for word in word_matches]
    positions = defaultdict(list)
    matches = set()
    for doc_pos, word in enumerate(words):
        positions[word].append(doc_pos)
    for item_id, item_text in items:
        item_words = [word[0] for word in find_words(item_text)]
        for item_pos, doc_pos in [
            (item_pos, doc_pos)
            for item_pos, word in enumerate(item_words)
            for doc_pos in positions[word]
        ]:
            length, max_length = 0, min(
                len(item_words) - item_pos, len(words) - doc_pos
            )
            while (
                length < max_length
                and item_words[item_pos + length] == words[doc_pos + length]
            ):
                length += 1
            is_continuation = (
                item_pos and doc_pos and item_words[item_pos - 1] == words[doc_pos - 1]
            )
            if length >= min(window, len(item_words)) and not is_continuation:
                matches.add(
                    (
                        doc_pos,
                        length,
                        item_id,
                        item_pos,
                        word_matches[doc_pos].start(),
                        word_matches[doc_pos + length - 1].end(),
                    )
                )
    matched_positions = {
        pos
        for doc_pos, length, *_ in matches
        for pos in range(doc_pos, doc_pos + length)
    }
    return len(words), sorted(matches), len(matched_positions)


def outermost_matches(matches):
    max_end = 0
    for match in sorted(matches, key=lambda match: (match[0], -match[1])):
        if match[0] + match[1] > max_end:
            max_end = match[0] + match[1]
            yield match


@pytest.mark.parametrize(("window", "block_bytes"), [(10, BLOCK_BYTES), (3, 2000)])
def test_benchmark_search_matches_reference(frame, window, block_bytes):
    rows = support.make_edge_case_corpus()
    texts = sorted((text for _, text in rows if text and len(text) > 400), key=len)
    passages = [text[100:400].upper() for text in texts[:6]] + [
        texts[-1][-300:],
        texts[7] + texts[8],
    ]
    items = list(
        enumerate(
            [
                *passages,
                "a " * 14,
                "Two, words!",
                "one",
                "😀",
                "one two",
                "?!",
                "",
                None,
            ]
        )
    )
    items += [items[0], (1, texts[9][:200])]
    docs_df = support.with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    result_df = find_benchmark_matches(
        docs_df, frame(ITEMS_SCHEMA, items), window, block_bytes
    )
    expected = [
        (doc_id, *reference_matches(text, items, window)) for doc_id, text in rows
    ]
    assert sum(row[-1] > 0 for row in expected) > 10
    assert_rows(result_df.select("doc_id", "n_words", "matches", "n_hit"), expected)
    support.assert_preserves_other_columns(result_df)

    passages_df, members_df = find_benchmark_passages(
        docs_df, frame(ITEMS_SCHEMA, items), window, block_bytes
    )
    expected_passages = [
        (doc_id, n_words, list(outermost_matches(matches)), n_hit)
        for doc_id, n_words, matches, n_hit in expected
    ]
    assert_rows(
        passages_df.select("doc_id", "n_words", "matches", "n_hit"), expected_passages
    )
    group_members = collect_rows(members_df)
    for text, groups in collect_rows(passages_df.select("text", "item_groups")):
        expected_item_ids = {
            match[2] for match in reference_matches(text, items, window)[1]
        }
        assert {
            item_id for group, item_id in group_members if group in groups
        } == expected_item_ids


def test_instruction_shared_by_all_items_is_reported_once(frame):
    instruction = "read the question below and answer it in one short sentence please"
    docs_df, items_df = (
        frame(ddl, [(n, f"{instruction} {ddl[0]}{n}") for n in range(1000)])
        for ddl in (DOCS_SCHEMA, ITEMS_SCHEMA)
    )
    passages_df, members_df = find_benchmark_passages(docs_df, items_df)
    sizes_df = passages_df.selectExpr("matches.length", "size(item_groups)", "n_hit")
    assert_rows(sizes_df, [([12], 1, 12)] * 1000)
    assert members_df.count() == 2000 and drop_contaminated(docs_df, items_df).isEmpty()


def test_matches_do_not_cross_document_or_item_boundaries(frame):
    docs_df = frame(DOCS_SCHEMA, [(1, "x a b"), (2, "c d x"), (3, "c d e f")]).coalesce(
        1
    )
    result_df = find_benchmark_matches(
        docs_df, frame(ITEMS_SCHEMA, [(1, "a b c d"), (2, "e f g")]), window=3
    )
    assert_rows(result_df.select("n_hit"), [(0,)] * 3)


def test_longest_matches_reports_offsets(frame):
    docs_df = frame(
        DOCS_SCHEMA, [(1, "b c d"), (2, "é: A b c d."), (3, "a b c d"), (4, "p q")]
    )
    items_df = frame(
        "item_id string, text string",
        [("first", "z a b c d"), (None, "p q"), ("unseen", "u v w")],
    )
    report_df = longest_matches(find_benchmark_matches(docs_df, items_df, window=3))
    assert_rows(report_df, [("first", 3, 2, 4, 11, 1, 4), (None, 1, 4, 0, 3, 0, 2)])


def test_drop_contaminated_preserves_clean_rows_without_shuffle(frame):
    docs_df = frame(
        f"{DOCS_SCHEMA}, n_hit string",
        [(1, "a b c", "x"), (2, "a b", "y"), (None, None, None)],
    )
    clean_df = drop_contaminated(docs_df, frame(ITEMS_SCHEMA, [(1, "a b c")]))
    assert_rows(clean_df, [(2, "a b", "y"), (None, None, None)])
    assert "Exchange" not in get_query_plan(clean_df)


def test_empty_tables(frame):
    assert_rows(
        drop_contaminated(frame(DOCS_SCHEMA, [(1, "a")]), frame(ITEMS_SCHEMA, [])),
        [(1, "a")],
    )
    assert_rows(
        drop_contaminated(frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, "a")])), []
    )
    assert_rows(
        longest_matches(
            find_benchmark_matches(
                frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, "a")])
            )
        ),
        [],
    )
    passages_df, members_df = find_benchmark_passages(
        frame(DOCS_SCHEMA, [(1, None)]), frame(ITEMS_SCHEMA, [])
    )
    assert_rows(passages_df, [(1, None, 0, [], [], 0)])
    assert_rows(members_df, [])


def test_benchmark_overlap_report_matches_sql(spark, data_dir):
    report_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(report_df, data_dir, queries.BENCHMARK_OVERLAP_SQL)
