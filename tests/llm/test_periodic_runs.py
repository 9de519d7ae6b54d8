"""Test Lyndon arrays and periodic run detection against brute-force references."""

import random
import re
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.arrays import sizes_to_offsets
from quayside.llm.lyndon import lyndon_array
from quayside.llm.periodic_runs import (
    find_periodic_runs,
    find_maximal_runs,
    find_candidate_regions,
)
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA
from tests.support import assert_rows, get_query_plan

SYMBOL_LISTS = st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5)


def reference_runs(words, min_words, min_repeats):
    """Return (start, length, period) for each run by comparing the text with itself at every candidate period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_result(text, min_words=24, min_repeats=3):
    words = support.split_words(text)
    runs = reference_runs(words, min_words, min_repeats)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )


def flatten_with_offsets(texts):
    return np.array(sum(texts, []), np.int32), sizes_to_offsets(
        np.array(list(map(len, texts)), np.int64)
    )


@given(SYMBOL_LISTS)
@settings(deadline=None)
def test_lyndon_array_matches_brute_force(texts):
    def longest_lyndon_prefix_length(text):
        sizes = range(1, len(text) + 1)
        return max(
            size
            for size in sizes
            if all(text[:size] < text[start:size] for start in range(1, size))
        )

    assert lyndon_array(*flatten_with_offsets(texts)).tolist() == [
        longest_lyndon_prefix_length(text[i:])
        for text in texts
        for i in range(len(text))
    ]


@given(SYMBOL_LISTS)
@settings(deadline=None, max_examples=300)
def test_maximal_runs_match_brute_force(texts):
    symbols, offsets = flatten_with_offsets(texts)
    expected = [
        [offset + start, *rest]
        for offset, text in zip(offsets, texts)
        for start, *rest in reference_runs(text, 2, 2)
    ]
    assert find_maximal_runs(symbols, offsets, 2, 2).T.tolist() == expected


PERIODIC_SEQUENCES = st.builds(
    lambda pattern, size: (pattern * 30)[:size],
    st.lists(st.integers(0, 3), max_size=9),
    st.integers(1, 30),
)


@given(
    st.lists(st.lists(PERIODIC_SEQUENCES, max_size=6), max_size=4),
    st.sampled_from([0, 6, 12, 24]),
    st.integers(2, 5),
)
@settings(deadline=None, max_examples=500)
def test_candidate_regions_preserve_all_runs(parts_per_text, min_words, min_repeats):
    symbols, offsets = flatten_with_offsets(
        texts := [sum(parts, []) for parts in parts_per_text]
    )
    positions, region_offsets = find_candidate_regions(
        symbols, offsets, min_words, min_repeats
    )
    actual = find_maximal_runs(
        symbols[positions], region_offsets, min_words, min_repeats
    ).T.tolist()
    runs_per_text = (
        (offset, reference_runs(text, min_words, min_repeats))
        for offset, text in zip(offsets, texts)
    )
    expected = [
        [offset + start, *rest]
        for offset, runs in runs_per_text
        for start, *rest in runs
    ]
    assert [[positions[start], *rest] for start, *rest in actual] == expected


def test_candidate_regions_stay_small_for_long_low_cardinality_text():
    symbols = np.random.default_rng(0).integers(0, 10, 500_000, np.int32)
    symbols[300_000:300_030] = np.arange(30) % 3
    positions, _ = find_candidate_regions(symbols, np.array([0, len(symbols)]), 24, 3)
    assert set(range(300_000, 300_030)) <= set(positions) and len(positions) < 100


@pytest.mark.parametrize("limits", [(24, 3), (4, 2)])
def test_document_runs_match_brute_force(frame, limits):
    rng = random.Random(0)
    previous = "b "
    fibonacci = "a "
    for _ in range(13):
        previous, fibonacci = fibonacci, fibonacci + previous
    nested = ("x " * 30 + "y\tz\n") * 4 + "x x"
    periodic_texts = [
        f"{support.generate_text(rng, 9)} " + f"{support.generate_text(rng, size)} " * 3
        for size in (1, 7, 8, 9, 300)
    ]
    texts = [
        fibonacci,
        nested,
        *periodic_texts,
        "a " * 23,
        "a " * 24,
        "a A " * 12,
        "a a " * 30,
        "a b " * 14 + "b c " * 14,
    ]
    rows = support.make_edge_case_corpus() + list(enumerate(texts, 100))
    result = find_periodic_runs(
        support.with_conflicting_columns(frame(DOCS_SCHEMA, rows)), *limits
    )
    expected = [(doc_id, *reference_result(text, *limits)) for doc_id, text in rows]
    assert_rows(result.select("doc_id", "n_words", "runs", "collapsed_text"), expected)
    support.assert_preserves_other_columns(result)
    assert "Exchange" not in get_query_plan(result)


def test_keep_spacing_preserves_whitespace(frame):
    def reference_collapse(text):
        runs = reference_result(text)[1]
        positions = count()
        dropped = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        return re.sub(
            r"\s*+\S+",
            lambda match: "" if next(positions) in dropped else match[0],
            text or "",
            flags=re.ASCII,
        )

    periodic_text = " Title\n\n" + "é\tb\n" * 12 + "\n  end \n"
    clean_text = "def f():\n    return  1\r\n"
    rows = support.make_edge_case_corpus() + list(
        enumerate(
            [periodic_text, clean_text, "a " * 30, ("x " * 30 + "y\tz\n") * 4], 100
        )
    )
    result = find_periodic_runs(frame(DOCS_SCHEMA, rows).coalesce(1), keep_spacing=True)
    assert_rows(
        result.select("doc_id", "collapsed_text"),
        [(doc_id, reference_collapse(text)) for doc_id, text in rows],
    )
    assert (reference_collapse(periodic_text), reference_collapse(clean_text)) == (
        " Title\n\né\tb\n\n  end \n",
        clean_text,
    )


def test_collapses_million_word_run(frame):
    result = find_periodic_runs(
        frame(DOCS_SCHEMA, [(1, "go " + "on and on " * 333_333 + "on and")])
    )
    assert_rows(
        result.select("runs", "collapsed_text"), [([(1, 1_000_001, 3)], "go on and on")]
    )


def test_empty_input_null_text_and_invalid_min_repeats(frame):
    assert_rows(find_periodic_runs(frame(DOCS_SCHEMA, [])), [])
    assert_rows(
        find_periodic_runs(frame(f"{DOCS_SCHEMA}, runs int", [(None, None, 5)])),
        [(None, None, [], 0, "")],
    )
    with pytest.raises(ValueError, match="two periods"):
        find_periodic_runs(frame(DOCS_SCHEMA, []), min_repeats=1)
