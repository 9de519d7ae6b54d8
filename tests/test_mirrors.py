"""Tests for checksum-based table diffs against a pure-Python reference, and for the mirroring built on them."""

import random
import uuid
from collections import Counter
from itertools import count

import pytest

from quayside.errors import CheckFailed
from quayside.operators.differences import find_differing_keys
from quayside.plans.mirrors import mirror_table, verify_copy
from quayside.plans.transfers import export_to_database
from quayside.session import default_setting
from quayside.sources.databases import JdbcDatabase, NamedFrames, WarehouseZone
from quayside.warehouse import REPORTING, SLICE_COLUMN, TASKS_PER_SLICE_SETTING
from tests.support import (
    SimulatedCrash,
    assert_rows,
    inject_task_failures,
    collect_rows,
    shuffled_rows,
    crash_after,
)

# The column names deliberately collide with names the diff uses internally.
ROW_SCHEMA = "`the.key` int, hash string, bucket string"
OLD = [
    (1, "a", "b"),
    (1, "a", "b"),
    (2, "same", None),
    (3, "gone", None),
    (None, "x", None),
]
NEW = [(1, "a", "b"), (2, "same", None), (4, "new", None), (None, None, "x")]


def reference_differences(source, copy):
    source_counts = Counter(source)
    copy_counts = Counter(copy)
    for key in {
        row[0] for row in (source_counts - copy_counts) + (copy_counts - source_counts)
    }:
        n_source, n_copy = (
            sum(row[0] == key for row in rows) for rows in (source, copy)
        )
        yield key, n_source, n_copy, (
            "missing" if not n_copy else "changed" if n_source else "surplus"
        )


@pytest.mark.parametrize("buckets", [1, 50])
def test_diff_matches_python_reference(frame, either_join, buckets):
    rng = random.Random(buckets)
    strings = [None, "", "a", "A", "a "]
    rows = [
        (rng.choice([None, *range(150)]), rng.choice(strings), rng.choice(strings))
        for _ in range(300)
    ]
    source, copy = rows[:280] + NEW, rows[20:] + OLD
    diff_df = find_differing_keys(
        frame(ROW_SCHEMA, source), frame(ROW_SCHEMA, copy), ["the.key"], buckets
    )
    assert_rows(diff_df, reference_differences(source, copy))


@pytest.mark.parametrize(
    ("source", "copy"), [([], []), (OLD, []), ([], OLD), (OLD, OLD[::-1])]
)
def test_empty_and_equal_tables(frame, source, copy):
    assert_rows(
        find_differing_keys(
            frame(ROW_SCHEMA, source), frame(ROW_SCHEMA, copy), ["the.key"]
        ),
        reference_differences(source, copy),
    )


def test_task_retries_do_not_double_count(frame):
    diff_df = find_differing_keys(
        inject_task_failures(frame(ROW_SCHEMA, NEW)),
        frame(ROW_SCHEMA, OLD),
        ["the.key"],
    )
    assert_rows(diff_df, reference_differences(NEW, OLD))


@pytest.mark.parametrize(
    ("one", "other", "differs"),
    [
        ("array(1, NULL)", "array(NULL, 1)", True),
        ("array(array(1), array(2))", "array(array(1, 2))", True),
        ("array()::array<int>", "NULL::array<int>", True),
        ("named_struct('a', int(NULL))", "NULL::struct<a int>", True),
        ("map(1, 'a', 2, 'b')", "map(1, 'b', 2, 'a')", True),
        ("map(1, 'a', 2, 'b')", "map(2, 'b', 1, 'a')", False),
        ("parse_json('[1]')", "parse_json('[2]')", True),
        ("9007199254740993", "double(9007199254740993)", True),
        ("'07'", "7", True),
        ("'7'", "7", False),
        ("1.10", "double(1.1)", False),
        ("7", "7::decimal(10, 0)", False),
        ("double('NaN')", "double('NaN')", False),
    ],
)
def test_nested_and_mixed_types_are_compared_losslessly(spark, one, other, differs):
    diff_df = find_differing_keys(
        spark.sql(f"SELECT 1 AS k, {one} AS v"),
        spark.sql(f"SELECT {other} AS V, 1L AS K"),
        ["k"],
    )
    assert_rows(diff_df, [(1, 1, 1, "changed")] * differs)


def test_missing_column_raises(frame):
    with pytest.raises(CheckFailed, match="bucket"):
        find_differing_keys(
            frame(ROW_SCHEMA, OLD).drop("bucket"), frame(ROW_SCHEMA, OLD), ["the.key"]
        )


def test_shuffle_size_scales_with_diff_despite_key_skew(spark):
    source_df = spark.range(0, 300_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id AS v"
    )
    with shuffled_rows(spark) as shuffle_counts:
        diff_rows = collect_rows(
            find_differing_keys(
                source_df, source_df.where("v NOT IN (3, 7)"), ["k"], buckets=512
            )
        )
    assert sorted(diff_rows) == [(0, 100_000, 99_999, "changed"), (7, 1, 0, "missing")]
    assert sum(shuffle_counts) < 7000


def test_verify_copy_detects_stale_database_export(spark, frame, feed):
    database = JdbcDatabase(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )
    table = feed.warehouse.table(REPORTING, "visits")
    report = feed.quarantine("visits")

    def verify():
        verify_copy(
            WarehouseZone(feed.warehouse),
            database,
            "visits",
            ["the.key"],
            report,
            exported=True,
        )

    table.overwrite(frame(ROW_SCHEMA, OLD))
    export_to_database(feed.warehouse, database, ["visits"])
    table.overwrite(frame(ROW_SCHEMA, NEW))
    with pytest.raises(CheckFailed, match="on 4 keys"):
        verify()
    assert_rows(report.read(), reference_differences(NEW, OLD))
    export_to_database(feed.warehouse, database, ["visits"])
    verify()
    assert_rows(report.read(), [])


def test_mirror_syncs_target_with_source(frame, feed, either_join):
    target = feed.master("t")
    for rows, expected_counts in [
        (OLD, (0, 5)),
        (NEW, (4, 3)),
        (NEW, (0, 0)),
        ([], (4, 0)),
        (OLD, (0, 5)),
    ]:
        result = mirror_table(
            NamedFrames({"t": frame(ROW_SCHEMA, rows)}), "t", ["the.key"], target
        )
        assert (
            result.deleted,
            result.inserted,
        ) == expected_counts and target.row_count() == len(rows)
        assert_rows(target.read(), rows)
    mirror_table(
        NamedFrames({"t": frame("`the.key` string", [("01",)])}),
        "t",
        ["the.key"],
        target,
    )
    assert_rows(target.read(), [("01",)])


def test_mirror_rewrites_only_changed_slices(spark, feed):
    def mirror_and_get_slices(df):
        mirror_table(NamedFrames({"t": df}), "t", ["id"], feed.master("t"))
        return set(
            collect_rows(
                feed.master("t").read_with_slices().select(SLICE_COLUMN).distinct()
            )
        )

    no_coalescing = default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    with default_setting(spark, TASKS_PER_SLICE_SETTING, "1"), no_coalescing:
        before = mirror_and_get_slices(
            spark.range(8000).selectExpr("id", "false AS closed")
        )
        after = mirror_and_get_slices(
            spark.range(5, 8000).selectExpr("id", "id < 20 AS closed")
        )
    assert len(before) == 8 and len(before - after) == 1


def test_mirror_is_atomic_on_crash(frame, feed):
    source = NamedFrames({"t": frame(ROW_SCHEMA, NEW)})
    for crash_point in count():
        feed.master("t").overwrite(frame(ROW_SCHEMA, OLD))
        try:
            mirror_table(
                source, "t", ["the.key"], crash_after(feed, crash_point).master("t")
            )
            break
        except SimulatedCrash:
            assert Counter(collect_rows(feed.master("t").read())) in (
                Counter(OLD),
                Counter(NEW),
            )
        mirror_table(source, "t", ["the.key"], feed.master("t"))
        assert_rows(feed.master("t").read(), NEW)
    assert crash_point > 1
