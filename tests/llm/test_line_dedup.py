"""Tests that compare line deduplication with pure Python and SQL reference implementations."""

from collections import defaultdict

import pytest

from quayside.llm import queries
from quayside.llm.line_dedup import drop_repeated_lines
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA, doc_id_sort_key
from tests.support import assert_matches_sql, assert_rows, get_query_plan

RESULT_COLUMNS = ["doc_id", "kept_text", "n_lines", "dropped_lines"]


def reference_line_dedup(rows, min_documents, min_chars):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id_sort_key(doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_positions = [
            pos
            for pos, normalized in enumerate(map(normalize_line, lines))
            if len(normalized) >= min_chars
            and len(doc_ids_by_line[normalized]) >= min_documents
            if doc_id_sort_key(doc_id) > min(doc_ids_by_line[normalized])
        ]
        yield doc_id, "\n".join(
            line for pos, line in enumerate(lines) if pos not in dropped_positions
        ), len(lines), dropped_positions


@pytest.mark.parametrize(("min_documents", "min_chars"), [(2, 10), (4, 0)])
def test_line_dedup_matches_reference(frame, no_broadcast, min_documents, min_chars):
    rows = support.make_edge_case_corpus()
    result_df = drop_repeated_lines(
        support.with_conflicting_columns(frame(DOCS_SCHEMA, rows)),
        min_documents,
        min_chars,
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        reference_line_dedup(rows, min_documents, min_chars),
    )
    support.assert_preserves_other_columns(result_df)
    assert "Python" not in get_query_plan(result_df)


def test_normalizes_only_ascii_case_and_whitespace_and_measures_length_in_characters(
    frame,
):
    first_text = "ten chars!\nÉcole primaire\néééééééé"
    rows = [
        (1, first_text),
        (2, "\x0bTEN chars!\r\nécole primaire\néééééééé\n\xa0ten chars!"),
    ]
    assert_rows(
        drop_repeated_lines(frame(DOCS_SCHEMA, rows)).select("doc_id", "dropped_lines"),
        [(1, []), (2, [0])],
    )


def test_empty_table(frame):
    assert_rows(drop_repeated_lines(frame(DOCS_SCHEMA, [])).select(*RESULT_COLUMNS), [])


def test_repeated_lines_report_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.repeated_lines(spark, data_dir), data_dir, queries.REPEATED_LINES_SQL
    )
