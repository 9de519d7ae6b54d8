"""Tests for reads partitioned into key ranges of equal row count, from stored tables and embedded Derby."""

import math
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from quayside.jobs import masters
from quayside.operators.incremental import COMPARISONS
from quayside.operators.key_ranges import (
    compute_boundary_ranks,
    build_ranges_from_boundaries,
)
from quayside.plans.database_loads import count_keys_by_range, load_in_ranges
from quayside.sources.databases import JdbcDatabase, NamedFrames
from tests.support import assert_matches_sql, assert_rows, collect_rows

KEYS = {
    "bigint": [*range(60), 10**17, -(10**17), *[7] * 40, None, None],
    "string": [
        f"{prefix}{n}"
        for prefix in ("o'", "\\", "${env:HOME}", "Z", "z", "é", " ")
        for n in range(9)
    ]
    + [""] * 30,
    "double": [n / 7 for n in range(40)] + [1e300, 1e-300],
    "timestamp": [
        datetime(2024, 11, 3, 5, tzinfo=UTC) + timedelta(minutes=3 * n, microseconds=n)
        for n in range(40)
    ],
    "int": [None] * 3,
    "date": [],
}


def assert_balanced_ranges(assignments, num_ranges):
    """Assert that ranges are ordered and balanced, given a (key, row count, range number) tuple for each key."""
    assert all(
        (key is None) == (range_no == 0) and range_no <= num_ranges
        for key, _, range_no in assignments
    )
    non_null_assignments = sorted(row for row in assignments if row[0] is not None)
    range_numbers = [range_no for _, _, range_no in non_null_assignments]
    sizes = Counter()
    for _, row_count, range_no in non_null_assignments:
        sizes[range_no] += row_count
    assert range_numbers == sorted(range_numbers) and len(
        {key for key, _, _ in assignments}
    ) == len(assignments)
    assert all(
        size <= 2 * math.ceil(sizes.total() / num_ranges) or range_numbers.count(n) == 1
        for n, size in sizes.items()
    )


def assert_staged_evenly(source, feed, keys, data_type):
    staging = load_in_ranges(source, feed, "T", "k", ranges=6)
    assert_rows(staging.read(), zip(keys))
    source_df = source.in_ranges("T", "k", 6).toDF("key", "number")
    assert_balanced_ranges(
        collect_rows(
            source_df.groupBy("key", "number").count().select("key", "count", "number")
        ),
        6,
    )
    range_counts_df = (
        count_keys_by_range(staging, "k").groupBy("range_no").sum("row_count")
    )
    assert_rows(range_counts_df, collect_rows(source_df.groupBy("number").count()))
    assert staging.read().dtypes == [("K", data_type)]


@pytest.fixture
def jdbc(spark):
    return JdbcDatabase(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        split_by={"T": "K"},
        connections=8,
    )


@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 5, 9, 40]), min_size=1, max_size=40),
    st.integers(1, 20),
)
def test_multi_key_ranges_are_at_most_twice_the_mean_size(row_counts, num_ranges):
    keys = [key for key, row_count in enumerate(row_counts) for _ in range(row_count)]
    key_ranges = build_ranges_from_boundaries(
        sorted(
            Counter(
                keys[rank - 1] for rank in compute_boundary_ranks(len(keys), num_ranges)
            ).items()
        )
    )
    assignments = [
        (key, row_count, range_no)
        for key, row_count in enumerate(row_counts)
        for range_no, key_range in enumerate(key_ranges, start=1)
        if all(COMPARISONS[op](key, bound) for op, bound in key_range.bounds)
    ]
    assert len(assignments) == len(row_counts)
    assert_balanced_ranges(assignments, num_ranges)


@pytest.mark.parametrize("data_type", KEYS)
def test_stored_tables_load_in_balanced_ranges(frame, feed, data_type):
    source = NamedFrames(
        {"T": frame(f"K {data_type}", list(zip(KEYS[data_type]))).coalesce(2)}
    )
    assert_staged_evenly(source, feed, KEYS[data_type], data_type)


@pytest.mark.parametrize("data_type", ["bigint", "string", "double", "int"])
def test_jdbc_tables_load_in_balanced_ranges(frame, feed, jdbc, data_type):
    jdbc.write("T", frame(f"K {data_type}", list(zip(KEYS[data_type][::-1]))))
    assert_staged_evenly(jdbc, feed, KEYS[data_type], data_type)


@pytest.mark.parametrize(
    ("data_type", "keys"),
    [
        ("bigint", [*range(399), 10**15]),
        ("string", [f"k{n * n}" for n in range(400)]),
        ("int", [*range(310), *[None] * 90]),
    ],
)
def test_jdbc_table_scan_has_balanced_partitions(frame, jdbc, data_type, keys):
    jdbc.write("T", frame(f"K {data_type}", list(zip(keys))))
    partition_sizes = [
        size
        for _, size in jdbc.table("T").groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == 400
        and max(partition_sizes) <= 100
    )


def test_rejects_unorderable_key_types(frame):
    with pytest.raises(ValueError, match="not of binary"):
        NamedFrames({"T": frame("k binary", [])}).in_ranges("T", "k", 4)


def test_raw_tables_load_in_balanced_ranges(spark, data_dir):
    report_df = masters.database_even_scan(spark, data_dir)
    assert_matches_sql(report_df.drop("range_no"), data_dir, masters.ROWS_BY_KEY_SQL)
    for table, key_expr in {
        "service_requests": "bigint(key_text)",
        "address_points": "key_text",
    }.items():
        assert_balanced_ranges(
            collect_rows(
                report_df.where(col("table_name") == table).selectExpr(
                    key_expr, "row_count", "range_no"
                )
            ),
            16,
        )
