"""Tests for watermark-based incremental streams over Parquet folders and embedded databases (SQLite, DuckDB)."""

import os
import sqlite3
from contextlib import closing
from datetime import UTC, date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from quayside import CheckFailed
from quayside.operators.contracts import Contract
from quayside.operators.incremental import IncrementalFilter
from quayside.plans.database_loads import load_tables
from quayside.plans.promotion import MergeKey, promote_replace
from quayside.sources.databases import NamedFrames
from quayside.sources.growing_tables import (
    GrowingParquet,
    GrowingSqlTable,
    WatermarkRange,
)
from quayside.streaming import loads
from quayside.streaming.batches import StreamConfig
from tests.support import SimulatedCrash, assert_rows, list_catalog_tables, collect_rows

ROW_SCHEMA = "id bigint, seen timestamp_ntz, note string"
CONTRACT = Contract(
    {"id": "bigint", "seen": "datetime", "note": "varchar"}, required=("note",)
)


def at(second):
    return datetime(2024, 3, 10, 2, 30, second, 1)


STEPS = [
    [
        (1, at(1), "old"),
        (2, at(5), "mark"),
        (None, at(2), "no key"),
        (3, None, "undated"),
    ],
    [
        (1, at(6), "new"),
        (1, at(7), "newer"),
        (None, at(7), "no key"),
        (4, at(5), "tie"),
        (5, at(3), "late"),
    ],
    [
        (2, at(8), "twice"),
        (2, at(8), "twice"),
        (6, None, "undated"),
        (None, at(9), "no key"),
    ],
]


@pytest.fixture
def follow(feed, tmp_path):
    def run_stream(table):
        config = StreamConfig(str(tmp_path / "progress"))
        loads.table_stream(
            table, feed, "t", "seen", MergeKey(["id"]), CONTRACT, config
        ).awaitTermination()

    return run_stream


@pytest.fixture
def folder(frame, tmp_path):
    def write_rows(rows, mode="append"):
        frame(ROW_SCHEMA, rows).coalesce(2).write.mode(mode).parquet(
            str(tmp_path / "source")
        )
        return GrowingParquet(str(tmp_path / "source"))

    return write_rows


@pytest.fixture
def database(tmp_path):
    def write_rows(rows):
        with duckdb.connect(path := str(tmp_path / "source.db")) as connection:
            connection.execute(
                "CREATE TABLE IF NOT EXISTS t (note VARCHAR, id BIGINT, seen TIMESTAMP)"
            )
            connection.executemany(
                "INSERT INTO t (id, seen, note) VALUES (?, ?, ?)", rows
            )
        return GrowingSqlTable(
            "duckdb",
            {"database": path, "read_only": True},
            "t",
            ROW_SCHEMA,
            connections=2,
        )

    return write_rows


@pytest.mark.parametrize(
    ("source", "stop_after"),
    [("folder", "promote_change"), ("database", "stage_complete")],
)
def test_restarted_stream_produces_same_master_table_as_batch_loads(
    request, frame, feed, follow, monkeypatch, source, stop_after
):
    def run_step_then_crash(*args, step=getattr(loads, stop_after), **kwargs):
        step(*args, **kwargs)
        raise SimulatedCrash("made up for the test")

    write_rows = request.getfixturevalue(source)
    follow(write_rows(STEPS[0]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(loads, stop_after, run_step_then_crash)
        follow(write_rows(STEPS[1]))
    follow(table := write_rows(STEPS[2]))
    follow(table)
    assert list_catalog_tables(feed) == ["master__works_ops_t"]

    for steps in (1, 2, 3):
        load_tables(
            NamedFrames({"b": frame(ROW_SCHEMA, sum(STEPS[:steps], []))}),
            feed,
            ["b"],
            increment=IncrementalFilter("seen"),
        )
        promote_replace(feed, ["b"], MergeKey(["id"]))
    assert_rows(feed.master("t").read(), collect_rows(feed.master("b").read()))


def test_master_is_fully_refreshed_when_there_is_no_watermark(feed, follow, folder):
    for rows in ([], [(None, None, "a"), (1, None, "b")], STEPS[0]):
        follow(folder(rows, "overwrite"))
        assert_rows(feed.master("t").read(), rows)


def test_stream_resumes_from_batch_loads_and_rereads_rejected_batch(
    frame, feed, follow, folder
):
    feed.master("t").overwrite(frame(ROW_SCHEMA, STEPS[0]))
    with pytest.raises(StreamingQueryException, match="has_nulls"):
        follow(folder([*STEPS[0], (1, at(9), None)]))
    assert_rows(feed.master("t").read(), STEPS[0])
    follow(folder([*STEPS[0], (1, at(9), "mended")], "overwrite"))
    assert_rows(feed.master("t").read(), [*STEPS[0][1:], (1, at(9), "mended")])


def read_all(table, bounds):
    return [
        [row for batch in table.read(bounds, split) for row in batch[0].to_pylist()]
        for split in table.shares(bounds)
    ]


def test_reads_only_row_groups_past_the_watermark(spark, tmp_path):
    for name, values in {
        "day=1": range(100),
        "day=2": range(100, 200),
        "_temporary": [999],
    }.items():
        (tmp_path / name).mkdir()
        pq.write_table(
            pa.table({"n": values}), tmp_path / name / "part.parquet", row_group_size=10
        )
    table = GrowingParquet(str(tmp_path), task_bytes=1)
    bounds = WatermarkRange(table.columns(spark), "n", after=174, through=185)
    assert bounds.schema.names == ["n", "day"] and table.newest(bounds) == 199
    assert read_all(table, bounds) == [list(range(175, 180)), list(range(180, 186))]
    assert next(table.read(bounds, table.shares(bounds)[0]))["day"][0].as_py() == 2
    pq.write_table(
        pa.table({"n": [180], "added": ["x"]}), tmp_path / "day=2" / "later.parquet"
    )
    with pytest.raises(CheckFailed, match="'added': 'extra'"):
        read_all(table, bounds)


@pytest.mark.parametrize("group_rows", [25_000, 500_000])
def test_task_reads_its_split_with_bounded_memory(tmp_path, group_rows):
    path, count = tmp_path / "t.parquet", 500_000
    rows = pa.table({"n": range(count), "note": [f"{n:0100}" for n in range(count)]})
    pq.write_table(rows, path, row_group_size=group_rows, compression="none")
    table = GrowingParquet(str(path))
    bounds = WatermarkRange(from_arrow_schema(rows.schema), "n", None, count)
    (split,) = table.shares(bounds)
    baseline_bytes = pa.total_allocated_bytes()
    rows_read = 0
    for batch in table.read(bounds, split):
        assert pa.total_allocated_bytes() - baseline_bytes < rows.nbytes / 4
        assert pa.table(batch).equals(rows.slice(rows_read, len(batch)))
        rows_read += len(batch)
    assert rows_read == count


def test_source_is_unpickled_only_in_processes_that_use_it(
    feed, follow, folder, tmp_path
):
    class SpySource(GrowingParquet):
        def __setstate__(self, state):
            (tmp_path / f"{os.getpid()}.unpacked").touch()
            vars(self).update(state)

        def newest(self, bounds):
            (tmp_path / f"{os.getpid()}.used").touch()
            return super().newest(bounds)

        def read(self, bounds, split):
            (tmp_path / f"{os.getpid()}.used").touch()
            return super().read(bounds, split)

    follow(SpySource(folder(STEPS[0]).path))
    unpickled_pids, used_pids = (
        {path.stem for path in tmp_path.glob(f"*.{event}")}
        for event in ("unpacked", "used")
    )
    assert used_pids and unpickled_pids == used_pids
    assert_rows(feed.master("t").read(), STEPS[0])


def test_files_are_read_with_column_order_and_types_of_table_schema(spark, tmp_path):
    stored = pa.table(
        {
            "note": pa.array(["a"]).dictionary_encode(),
            "tags": [[1, None]],
            "seen": [datetime.max],
        }
    )
    for day in ("2024-03-10", "__HIVE_DEFAULT_PARTITION__"):
        (tmp_path / f"day={day}").mkdir()
        pq.write_table(
            stored,
            tmp_path / f"day={day}" / "part.parquet",
            use_deprecated_int96_timestamps=True,
        )
    schema = StructType.fromDDL(
        "day date, seen timestamp, tags array<bigint>, note string"
    )
    table = GrowingParquet(str(tmp_path))
    bounds = WatermarkRange(schema, "day", None, date(2024, 3, 10))
    actual = pa.Table.from_batches(
        [batch for split in table.shares(bounds) for batch in table.read(bounds, split)]
    )
    data_values = {
        "seen": datetime.max.replace(tzinfo=UTC),
        "tags": [1, None],
        "note": "a",
    }
    assert actual.schema == to_arrow_schema(schema)
    assert actual.sort_by("day").to_pylist() == [
        {"day": day, **data_values} for day in (bounds.through, None)
    ]


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("timestamp", [datetime(2024, 11, 3, hour, 30, 0, 1, UTC) for hour in (5, 6)]),
        ("date", [date(2024, 1, 1), date(2024, 1, 2)]),
        ("decimal(20, 2)", [Decimal("9.5"), Decimal("10.25")]),
        ("string", ["a", "é" * 5000]),
    ],
)
def test_non_integer_watermark_types(spark, frame, tmp_path, data_type, values):
    df = frame(f"n {data_type}", list(zip([*values, None])))
    df.coalesce(1).write.parquet(str(tmp_path / "t"))
    table = GrowingParquet(str(tmp_path / "t"))
    unbounded = WatermarkRange(df.schema, "n", None)
    after = unbounded.scalar(IncrementalFilter("n", "min").mark(df).zoned_text).as_py()
    through = unbounded.scalar(
        unbounded.scalar(table.newest(unbounded)).cast(pa.string()).as_py()
    ).as_py()
    assert read_all(
        table, WatermarkRange(table.columns(spark), "n", after, through)
    ) == [values[1:]]


def test_sql_source_partitions_batch_evenly(spark, tmp_path):
    values = [*range(1, 100), 10**12]
    path = str(tmp_path / "source.db")
    with closing(sqlite3.connect(path, autocommit=True)) as connection:
        connection.execute('CREATE TABLE t ("Row Version" INTEGER, done INTEGER)')
        connection.executemany("INSERT INTO t VALUES (?, 1)", zip([*values, None]))
    table = GrowingSqlTable(
        "sqlite3", {"database": path}, "t", "`row version` long, done boolean", 4
    )
    bounds = WatermarkRange(table.columns(spark), "row version", None, 10**12)
    assert read_all(table, bounds) == [
        *[values[start : start + 25] for start in range(0, 100, 25)],
        [None],
    ]
    with pytest.raises(CheckFailed, match="differ from its schema in \\['done'\\]"):
        read_all(table, WatermarkRange(bounds.schema[:1], "row version", 98, 99))
