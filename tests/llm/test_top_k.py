"""Test histogram-based top-k selection against a full sort of all scores."""

import random

import pytest
from pyspark.sql.functions import col

from quayside.llm import queries
from quayside.llm.top_k import quantise_vector, top_k_search
from tests.llm import support
from tests.support import assert_matches_sql, assert_rows, get_query_plan

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(query_rows, candidate_rows, k, skip_own_id=True):
    def filter_valid_rows(rows):
        return [
            (i, tuple(vector))
            for i, vector in rows
            if i is not None and vector is not None and None not in vector
        ]

    for query_id, query in set(filter_valid_rows(query_rows)):
        candidates = [
            (i, vector)
            for i, vector in filter_valid_rows(candidate_rows)
            if i != query_id or not skip_own_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in candidates
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(("largest", "k"), [(2, 5), (300, 20), (400_000_000, 3)])
def test_matches_reference(frame, largest, k):
    rng = random.Random(largest)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(4)]) for i in range(-20, 100)
    ]
    rows += [(i, rows[0][1]) for i in range(100, 160)]
    rows += [
        rows[7],
        (200, None),
        (201, [1, None]),
        (None, [9, 9]),
        (202, []),
        (203, [1]),
        (204, [0, 0, 0, 0, 2]),
    ]
    query_rows = rows[::9] + rows[-7:] + [rows[7]]
    candidates_df = support.with_conflicting_columns(frame(VECTORS_SCHEMA, rows))
    result = top_k_search(
        frame(VECTORS_SCHEMA, query_rows), candidates_df, k, block_vectors=16
    )
    assert_rows(result, reference_top_k(query_rows, rows, k))
    assert "Cartesian" not in get_query_plan(
        result
    ) and "NestedLoop" not in get_query_plan(result)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_fewer_candidates_than_k(frame, skip_own_id):
    rows = [(1, [5, 0]), (2, [-5, 0]), (3, [0, 1])]
    result = top_k_search(
        frame(VECTORS_SCHEMA, rows), frame(VECTORS_SCHEMA, rows), 20, skip_own_id
    )
    assert_rows(result, reference_top_k(rows, rows, 20, skip_own_id))


@pytest.mark.parametrize(
    ("asking", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_without_queries_or_eligible_candidates(
    frame, asking, candidates
):
    assert_rows(
        top_k_search(
            frame(VECTORS_SCHEMA, asking), frame(VECTORS_SCHEMA, candidates), 3
        ),
        [],
    )


@pytest.mark.parametrize(
    "outliers",
    [[[64 * 30_000_000, 0]], [[2**55, 2**55], [2**55, -(2**55)], [1 - 2**56, 3]]],
)
def test_results_are_exact_for_large_magnitude_vectors(frame, outliers):
    rng = random.Random(0)
    rows = list(
        enumerate(
            outliers + [[rng.randint(-64, 64), rng.randint(-64, 64)] for _ in range(60)]
        )
    )
    assert_rows(
        top_k_search(frame(VECTORS_SCHEMA, rows[:5]), frame(VECTORS_SCHEMA, rows), 40),
        reference_top_k(rows[:5], rows, 40),
    )


def test_rejects_vectors_whose_scores_could_overflow(frame):
    large_vectors_df = frame(VECTORS_SCHEMA, [(1, [1 << 40]), (2, [1 << 40])])
    with pytest.raises(ValueError, match="too large"):
        top_k_search(large_vectors_df, large_vectors_df, 1)


def test_quantise_vector_rounds_down_and_returns_null_for_non_finite_input(frame):
    vectors = [[0.5, -0.001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    result = frame("v array<float>", [(vector,) for vector in vectors]).select(
        quantise_vector(col("v"))
    )
    assert_rows(result, [([32, -1],), ([],), *[(None,)] * 4])


def test_report_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), data_dir, queries.NEAREST_VECTORS_SQL
    )
