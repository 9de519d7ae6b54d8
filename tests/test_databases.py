"""Tests for database loads. JDBC tests use Spark's bundled Derby as an embedded, in-memory database."""

import random
import uuid
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from quayside.jobs import masters
from quayside.operators.columns import is_long_text
from quayside.operators.incremental import IncrementalFilter, replay_loads
from quayside.plans.database_loads import (
    extract,
    load_query,
    load_reencoded,
    load_tables,
    load_with_day_numbers,
)
from quayside.plans.promotion import promote_overwrite
from quayside.plans.transfers import MigrationRefused, copy_tables, export_to_database
from quayside.sources.databases import (
    JdbcDatabase,
    NamedFrames,
    ParquetFolder,
    fill_placeholder,
)
from quayside.warehouse import REPORTING
from tests.support import assert_rows, get_query_plan, read_raw_rows

VISIT_SCHEMA = "ID int, DAY_SEEN date, NOTE string"
VISITS = [(n, date(2024, 1, n), f"note {n}") for n in range(1, 21)] + [
    (None, None, "x" * 5000),
    (3, None, None),
]


@pytest.fixture
def jdbc(spark):
    return JdbcDatabase(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        split_by={"VISITS": "ID"},
    )


@pytest.mark.parametrize(
    ("master", "increment", "expected"),
    [
        ([5, 2, None], IncrementalFilter("n"), [6]),
        ([5], IncrementalFilter("n", comparison=">="), [5, 6]),
        ([5, 9], IncrementalFilter("n", "min", "<"), [4]),
        ([None], IncrementalFilter("n"), [4, 5, 6, None]),
        ([], IncrementalFilter("n"), [4, 5, 6, None]),
        (None, IncrementalFilter("n"), [4, 5, 6, None]),
    ],
)
def test_incremental_extract_filters_by_watermark(
    frame, feed, master, increment, expected
):
    if master is not None:
        feed.master("t").overwrite(frame("n int", list(zip(master))))
    source = NamedFrames({"t": frame("n int", list(zip([4, 5, 6, None])))})
    assert_rows(extract(source, feed, "t", increment), zip(expected))


def test_watermark_is_exact_during_dst_overlap(frame, feed):
    timestamps = [
        datetime(2024, 11, 3, hour, minute, 0, 1, UTC)
        for hour, minute in [(5, 45), (6, 30), (6, 31)]
    ]
    feed.master("t").overwrite(frame("at timestamp", [(timestamps[1],)]))
    source = NamedFrames({"t": frame("at timestamp", list(zip(timestamps)))})
    assert_rows(extract(source, feed, "t", IncrementalFilter("at")), [(timestamps[2],)])


def test_watermark_filter_is_pushed_down_to_parquet_scan(spark, data_dir, feed):
    source = ParquetFolder(spark, data_dir)
    feed.master("service_requests").overwrite(
        source.table("service_requests").where("load_no = 1")
    )
    assert "GreaterThan(updated_at," in get_query_plan(
        extract(source, feed, "service_requests", IncrementalFilter("updated_at"))
    )


def test_fill_placeholder_ignores_identifiers_literals_and_comments():
    unchanged_sql = """MAX_VALUE, VALUES, t.VALUE, 'a''VALUE', "VALUE", [VALUE], `VALUE`, 1 AS VALUE, value"""
    unchanged_sql += " /* VALUE */ -- VALUE"
    assert (
        fill_placeholder(f"{unchanged_sql}\nWHERE a>VALUE OR b IN (VALUE)", "7")
        == f"{unchanged_sql}\nWHERE a>7 OR b IN (7)"
    )
    with pytest.raises(ValueError, match="initial value"):
        fill_placeholder("a > VALUE", None)


def test_load_query_uses_initial_value_then_watermark(frame, feed):
    source = NamedFrames({"t": frame("name string", [("a",), ("o'\\{x}",), ("z",)])})
    options = {"increment": IncrementalFilter("name"), "initial_value": "a"}
    query = "WITH later AS (SELECT * FROM t WHERE name > VALUE) SELECT min(name) AS name FROM later;"
    assert_rows(load_query(source, feed, "t", query, **options).read(), [("o'\\{x}",)])
    promote_overwrite(feed, ["t"])
    assert_rows(load_query(source, feed, "t", query, **options).read(), [("z",)])


def test_converts_legacy_encodings_and_julian_dates(frame, feed):
    source = NamedFrames(
        {
            "t": frame(
                "`posted on` int, `memo text` binary",
                [(124060, b"\x80"), (123366, None)],
            )
        }
    )
    staged_df = load_reencoded(source, feed, "t").read()
    assert staged_df.columns == ["posted_on", "memo_text"]
    assert_rows(staged_df, [(124060, "€"), (123366, None)])
    dates_df = load_with_day_numbers(
        source, feed, "t", increment=IncrementalFilter("posted on")
    ).read()
    assert_rows(dates_df.select("date"), [(date(2024, 2, 29),), (None,)])


def test_jdbc_read_is_range_partitioned_with_watermark_pushdown(frame, feed, jdbc):
    jdbc.write("VISITS", frame(VISIT_SCHEMA, VISITS))
    assert jdbc.table("VISITS").rdd.getNumPartitions() == jdbc.connections
    (staging,) = load_tables(jdbc, feed, ["VISITS"], long_text=["NOTE"])
    assert_rows(staging.read(), VISITS)
    assert is_long_text(staging.read().schema["NOTE"])

    feed.master("VISITS").overwrite(frame(VISIT_SCHEMA, VISITS[:18]))
    incremental_df = extract(jdbc, feed, "VISITS", IncrementalFilter("DAY_SEEN"))
    assert "GreaterThan(DAY_SEEN,2024-01-18)" in get_query_plan(incremental_df)
    assert_rows(incremental_df, VISITS[18:20])
    query = "SELECT ID, 'VALUE' AS WORD FROM VISITS WHERE DAY_SEEN >= VALUE"
    query_staging = load_query(
        jdbc, feed, "VISITS", query, increment=IncrementalFilter("DAY_SEEN")
    )
    assert_rows(query_staging.read(), [(18, "VALUE"), (19, "VALUE"), (20, "VALUE")])
    query_staging.append(frame("WORD string", [("longer than the source's column",)]))


@pytest.mark.parametrize(
    ("schema", "split_by", "tasks"),
    [
        ("`Visit no` int", {}, 4),
        ("n decimal(9, 0)", {}, 4),
        ("n int", {"T": ""}, 1),
        ("n double", {}, 1),
    ],
)
def test_leading_integer_column_is_default_partition_column(
    frame, jdbc, schema, split_by, tasks
):
    ids = list(zip([None, *range(20)]))
    target_schema = frame(schema, []).schema
    jdbc.write("T", frame("n int", ids).toDF(*target_schema.names).to(target_schema))
    df = replace(jdbc, split_by=split_by, connections=4).table("T")
    assert df.rdd.getNumPartitions() == tasks
    assert_rows(df, ids)


def test_jdbc_reads_ids_outside_64_bit_range(frame, jdbc):
    ids = [(Decimal(n),) for n in (-(10**30), 0, 10**30)]
    jdbc.write("T", frame("n decimal(31, 0)", ids))
    assert_rows(jdbc.table("T"), ids)


def test_export_recreates_table_with_uppercase_names(frame, feed, jdbc):
    table = feed.warehouse.table(REPORTING, "pay")
    for rows in ([("old", "old")], [("é😀" * 127, "x" * 20_000), (None, "")]):
        table.overwrite(frame("`pay.type` string, notes string", rows))
        assert export_to_database(feed.warehouse, jdbc, ["pay"]) == ["PAY"]
    assert jdbc.table("PAY").columns == ["PAYTYPE", "NOTES"]
    assert_rows(jdbc.table("PAY"), rows)


def test_incremental_table_and_query_reads_have_balanced_partitions(frame, feed, jdbc):
    jdbc.write("T", frame("N int", list(zip(range(1000)))))
    feed.master("T").overwrite(frame("n int", [(959,)]))
    source = replace(jdbc, connections=4)
    for query in (None, "SELECT N FROM T WHERE N > VALUE"):
        partition_sizes = (
            extract(source, feed, "T", IncrementalFilter("n"), query)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        assert (
            len(partition_sizes) == 4
            and sum(size for _, size in partition_sizes) == 40
            and max(size for _, size in partition_sizes) <= 13
        )


def test_string_key_is_partitioned_by_custom_predicates(frame, feed, jdbc):
    rows = [("a", 1), ("m", 2), ("z", 3)]
    jdbc.write("T", frame("CODE string, SECRET_NO int", rows))
    source = replace(
        jdbc, split_by={"T": ["CODE < 'm'", "CODE >= 'm' OR CODE IS NULL"]}
    )
    assert source.table("T").rdd.getNumPartitions() == 2
    assert_rows(
        load_tables(source, feed, ["T"], drop_matching="^SECRET")[0].read(), zip("amz")
    )


def test_copy_tables_respects_write_mode(frame, jdbc):
    target_db = replace(jdbc, url=f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    for name in "AB":
        jdbc.write(name, frame("N int", [(1,), (2,)]))
    for mode, copies in (("create", 1), ("append", 2), ("overwrite", 1)):
        copy_tables(jdbc, target_db, ["A"], mode=mode)
        assert_rows(target_db.table("A"), [(1,), (2,)] * copies)
    with pytest.raises(MigrationRefused) as exc_info:
        copy_tables(jdbc, target_db, ["A", "B"], mode="create")
    assert exc_info.value.outcomes == {"A": "exists", "B": "not_reached"}


def simulate_incremental_loads(history: list[tuple]) -> list[tuple]:
    """Simulate each incremental load and upsert in order. Rows start with (id, load number, timestamp)."""
    master = []
    for run_no in sorted({row[1] for row in history}):
        watermark = max((row[2] for row in master if row[2]), default=None)
        staged = [
            (*row, run_no)
            for row in history
            if row[1] <= run_no and (not watermark or (row[2] and row[2] > watermark))
        ]
        upsert_keys = {row[0] for row in staged} - {None}
        master = [row for row in master if row[0] not in upsert_keys] + staged
    return master


@pytest.mark.parametrize("undated_loads", [0, 3, 99])
def test_replay_matches_sequential_incremental_loads(frame, undated_loads):
    rng = random.Random(undated_loads)
    history = []
    for load_no in (1, 2, 3, 5, 8, 9):
        timestamps = [None] + [
            datetime(2024, 1, 1) + timedelta(load_no + n)
            for n in range(-3, 2)
            if load_no > undated_loads
        ]
        history += [
            (rng.choice([None, *range(12)]), load_no, rng.choice(timestamps))
            for _ in range(6)
        ] * 2
    history_df = frame("id int, load int, at timestamp_ntz", history)
    assert_rows(
        replay_loads(history_df, ["id"], "load", "at"),
        simulate_incremental_loads(history),
    )


def test_service_request_replay_matches_sequential_loads(spark, data_dir):
    columns = ["request_id", "load_no", "updated_at", "dept", "status"]
    history = [
        tuple(row[name] for name in columns)
        for row in read_raw_rows(data_dir, "service_requests")
    ]
    assert_rows(
        masters.watermark_replay(spark, data_dir), simulate_incremental_loads(history)
    )
