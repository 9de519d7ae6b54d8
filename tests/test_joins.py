from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from quayside.operators import joins, ordering
from tests.support import assert_rows, get_query_plan, collect_rows

# A third of the rows share the hot key 1, and another third have a null key.
SKEWED_ROWS = [(key, n) for n in range(300) for key in (1, None, n + 2)]
LOOKUP_ROWS = [(1, "hot"), (1, "again"), (None, "null"), (5, "cold"), (9999, "unused")]


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_nested_loop_join(frame, no_broadcast, how, nulls_match):
    expected = []
    for key, n in SKEWED_ROWS:
        labels = [
            label
            for lookup_key, label in LOOKUP_ROWS
            if lookup_key == key and (key is not None or nulls_match)
        ]
        if how in ("inner", "left"):
            expected += [
                (key, n, label) for label in labels or ([None] if how == "left" else [])
            ]
        elif bool(labels) == (how == "semi"):
            expected.append((key, n))
    skewed_df = frame("`the.key` int, n int", SKEWED_ROWS)
    lookup_df = frame("`the.key` bigint, label string", LOOKUP_ROWS)
    joined_df = joins.salted_join(
        skewed_df,
        lookup_df,
        ["the.key"],
        how,
        nulls_match=nulls_match,
        rows_per_task=20,
    )
    assert "_salt" in get_query_plan(joined_df)
    assert_rows(joined_df, expected)


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, frame, no_broadcast
):
    duplicates_df = spark.range(0, 6400, 1, 32).selectExpr("id * 0 AS key")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = joins.salted_join(
            duplicates_df,
            frame("key bigint, label string", [(0, "x")]),
            ["key"],
            rows_per_task=100,
        )
        partition_sizes = Counter(
            collect_rows(joined_df.select(spark_partition_id(), "label"))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert partition_sizes.total() == 6400
    assert max(partition_sizes.values()) <= 6400 / 3


def test_dimension_is_broadcast_only_within_size_limit(
    frame, no_broadcast, broadcast_limit
):
    fact_df = frame("key int", [(1,), (2,)])
    dimension_df = frame("key int, label string", [(1, "a"), (3, "c")])
    assert "Broadcast" in get_query_plan(
        joins.dimension_join(fact_df, dimension_df, ["key"])
    )
    broadcast_limit(100)
    joined_df = joins.dimension_join(fact_df, dimension_df, ["key"])
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_rows(joined_df, [(1, "a"), (2, None)])


def test_count_by_side(frame):
    left_df = frame("k int", [(1,), (1,), (2,), (None,)])
    right_df = frame("k int", [(2,), (3,), (None,)])
    expected = [
        (1, 2, 0, "left_only"),
        (2, 1, 1, "both"),
        (3, 0, 1, "right_only"),
        (None, 1, 1, "both"),
    ]
    assert_rows(joins.count_by_side(left_df, right_df, ["k"]), expected)


def test_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    df = spark.range(0, 3000, 1, 12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1500 WHEN 1 THEN 3000 - id END AS v"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = ordering.with_row_numbers(df, [asc_nulls_last("v")])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows(
        numbered_df,
        enumerate(
            sorted((v for (v,) in collect_rows(df)), key=lambda v: (v is None, v or 0)),
            start=1,
        ),
    )
    assert (
        max(Counter(collect_rows(numbered_df.select(spark_partition_id()))).values())
        < 1000
    )
    assert_rows(ordering.with_row_numbers(df.limit(0), [col("v")]), [])


def test_latest_files_sort_null_timestamps_last_and_break_ties_by_id(frame):
    early = datetime(1960, 1, 1)
    late = datetime(2024, 1, 2)
    files = [
        (4, "a", late),
        (1, "a", None),
        (2, "a", early),
        (3, "a", late),
        (5, "b", late),
        (6, "a", None),
    ]
    files_df = frame("file_id bigint, name string, created_at timestamp_ntz", files)
    assert_rows(
        ordering.get_latest_files(files_df, 4, "a").select("position", "file_id"),
        [(1, 3), (2, 4), (3, 2), (4, 1)],
    )


def test_group_sampling_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(8000).selectExpr(
        "id div 4 AS g", "element_at(array('a', 'b', 'b', NULL), int(id % 4) + 1) AS v"
    )
    sampled_rows = collect_rows(ordering.sample_row_per_group(df, ["g"], ["v"], seed=7))
    frequencies = {
        value: count / 2000
        for value, count in Counter(value for _, _, value in sampled_rows).items()
    }
    assert frequencies == pytest.approx({"a": 0.25, "b": 0.5, None: 0.25}, abs=0.04)
    assert_rows(
        ordering.sample_row_per_group(df.repartition(5, "v"), ["g"], ["v"], seed=7),
        sampled_rows,
    )
    assert set(
        collect_rows(ordering.sample_row_per_group(df, ["g"], ["v"], seed=8))
    ) != set(sampled_rows)
