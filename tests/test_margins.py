"""Tests for streams with look-back and hold-back margins, against the latest version per key computed in plain Python."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quayside.operators.contracts import Contract
from quayside.plans.promotion import MergeKey
from quayside.plans.upserts import upsert_changed
from quayside.sources.growing_tables import GrowingParquet, GrowingSqlTable
from quayside.sources.margins import WatermarkMargins
from quayside.streaming import loads
from quayside.streaming.batches import StreamConfig
from tests.support import (
    SimulatedCrash,
    assert_rows,
    list_catalog_tables,
    executed_plans,
)

ROW_SCHEMA = "id bigint, seen timestamp_ntz, note string"
CONTRACT = Contract({"id": "bigint", "seen": "datetime", "note": "varchar"})


def at(minute):
    return datetime(2024, 3, 10, 2, minute)


def get_latest_versions(rows):
    def get_timestamp(row):
        return row[1] or datetime.min

    return [
        row
        for row in rows
        if row[0] is None
        or get_timestamp(row)
        == max(get_timestamp(other) for other in rows if other[0] == row[0])
    ]


@pytest.fixture
def follow(feed, tmp_path):
    def run_stream(source, minute):
        margins = WatermarkMargins(300, 60, now=at(minute).isoformat())
        config = StreamConfig(str(tmp_path / "progress"))
        loads.version_stream(
            source, feed, "t", "seen", MergeKey(["id"]), CONTRACT, config, margins
        ).awaitTermination()

    return run_stream


@pytest.mark.parametrize(
    ("mark", "start"),
    [
        (at(9), at(8)),
        (date(2024, 3, 1), date(2024, 2, 29)),
        (7, -53),
        (Decimal("60.5"), 0.5),
        (datetime.min, None),
    ],
)
def test_batch_starts_at_watermark_minus_look_back(mark, start):
    assert WatermarkMargins(look_back=60).start_below(mark) == start


@pytest.mark.parametrize(
    ("now", "data_type", "ceiling"),
    [
        ("2024-07-01T00:00:30", TimestampNTZType(), datetime(2024, 6, 30, 23, 59, 30)),
        (
            "2024-07-01T00:00:30",
            TimestampType(),
            datetime(2024, 7, 1, 3, 59, 30, tzinfo=UTC),
        ),
        ("2024-07-01T00:00:30", DateType(), date(2024, 6, 29)),
        ("2024-07-01T04:01:00Z", DateType(), date(2024, 6, 30)),
        ("2024-11-03T05:31:00Z", TimestampNTZType(), datetime(2024, 11, 3, 0, 30)),
        ("2024-11-03T06:31:00Z", TimestampNTZType(), datetime(2024, 11, 3, 1, 30)),
    ],
)
def test_upper_bound_uses_source_time_zone(now, data_type, ceiling):
    assert (
        WatermarkMargins(hold_back=60, zone="America/New_York", now=now).ceiling(
            data_type
        )
        == ceiling
    )


def test_rejects_invalid_margins():
    assert WatermarkMargins(look_back=5).ceiling(LongType()) is None
    for margins, data_type in [
        (WatermarkMargins(look_back=5), StringType()),
        (WatermarkMargins(hold_back=0), LongType()),
    ]:
        with pytest.raises(ValueError, match="cannot have"):
            margins.require_fit(data_type)
    with pytest.raises(ValueError, match="negative"):
        WatermarkMargins(look_back=-1)


def test_upsert_is_idempotent(frame, feed, either_join):
    rng, source_rows, master = random.Random(0), [], feed.master("t")
    for _ in range(2):
        keys, timestamps = [None] * 9 + [*range(40)], [None, *map(at, range(4))]
        source_rows += [
            (rng.choice(keys), rng.choice(timestamps), rng.choice("ab"))
            for _ in range(60)
        ]
        upsert_changed(master, frame(ROW_SCHEMA, source_rows), ["id"], "seen")
        assert_rows(master.read(), get_latest_versions(source_rows))
    state_before_replay = master.as_change()
    for rows in ([row for row in source_rows if row[1] != at(3)], []):
        upsert_changed(master, frame(ROW_SCHEMA, rows), ["id"], "seen")
    assert master.as_change() == state_before_replay and master.row_count() == len(
        get_latest_versions(source_rows)
    )


def test_upsert_writes_only_changed_rows_with_audit_columns(frame, feed):
    schema = "`the id` int, part int, n int, note string"
    master = feed.master("t")
    unchanged = [(1, 1, 5, "same"), (2, None, 5, "no whole key")]
    changed = [
        (3, 1, 5, "edited within the same tick"),
        (2, None, 6, "no whole key either"),
    ]
    for run_no, rows in enumerate(
        [[*unchanged, (3, 1, 5, "draft")], unchanged + changed]
    ):
        upsert_changed(
            master,
            frame(schema, rows),
            ["the id", "part"],
            "n",
            {"run_no": lit(run_no)},
        )
    assert_rows(
        master.read(), [(*row, 0) for row in unchanged] + [(*row, 1) for row in changed]
    )
    assert master.last_write() == (1, 2)


def test_upsert_with_few_changed_keys_skips_bloom_filter_on_master(
    spark, frame, feed, no_broadcast
):
    stored_rows = [(n, at(1), "old") for n in range(1_000)]
    changed_row = (0, at(2), "new")
    staging = feed.staging("t")
    master = feed.master("t")
    master.overwrite(frame(ROW_SCHEMA, stored_rows))
    staging.overwrite(frame(ROW_SCHEMA, [*stored_rows, changed_row]))
    with executed_plans(spark) as plans:
        upsert_changed(master, staging.read(), ["id"], "seen")
    assert plans and not any("bloom_filter_agg" in plan for plan in plans)
    assert_rows(master.read(), [changed_row, *stored_rows[1:]])


@pytest.mark.parametrize("stop_after", ["stage_complete", "upsert_changed"])
def test_late_tied_and_future_rows_load_exactly_once_across_restarts(
    frame, feed, follow, tmp_path, monkeypatch, stop_after
):
    def append_to_source(rows):
        frame(ROW_SCHEMA, rows).coalesce(2).write.mode("append").parquet(
            str(tmp_path / "source")
        )
        return GrowingParquet(str(tmp_path / "source"))

    def run_step_then_crash(*args, step=getattr(loads, stop_after)):
        step(*args)
        raise SimulatedCrash("made up for the test")

    first_batch = [
        (1, at(1), "old"),
        (2, at(9), "mark"),
        (None, at(8), "no key"),
        (3, None, "undated"),
    ]
    second_batch = [
        (2, at(9), "tie"),
        (4, at(6), "late"),
        (2, at(7), "stale"),
        (None, at(8), "no key"),
        (1, at(12), "new"),
    ]
    future_row = (5, at(40), "from a fast clock")
    too_late_row = (6, at(4), "beyond the margins")
    follow(append_to_source([*first_batch, future_row]), 10)
    assert_rows(feed.master("t").read(), first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(loads, stop_after, run_step_then_crash)
        follow(source := append_to_source([*second_batch, too_late_row]), 20)
    follow(source, 41)
    assert_rows(
        feed.master("t").read(),
        get_latest_versions([*first_batch, *second_batch, future_row]),
    )
    assert list_catalog_tables(feed) == ["master__works_ops_t"]


def test_look_back_over_large_file_uses_bounded_memory(frame, feed, follow, tmp_path):
    rows = [(n, at(1 if n % 50_000 else 7), f"{n:0100}") for n in range(500_000)]
    path = tmp_path / "source" / "part.parquet"
    existing_row = (-1, at(9), "mark")
    path.parent.mkdir()
    pq.write_table(
        pa.table(list(zip(*rows)), ["id", "seen", "note"]), path, compression="none"
    )
    memory_limit = path.stat().st_size / 4

    class MemoryLimitedSource(GrowingParquet):
        def read(self, watermark_range, partition):
            baseline_bytes = pa.total_allocated_bytes()
            for batch in super().read(watermark_range, partition):
                if (
                    allocated_bytes := pa.total_allocated_bytes() - baseline_bytes
                ) > memory_limit:
                    raise MemoryError(f"The task holds {allocated_bytes} bytes")
                yield batch

    feed.master("t").overwrite(frame(ROW_SCHEMA, [existing_row]))
    follow(MemoryLimitedSource(str(path.parent)), 20)
    assert_rows(feed.master("t").read(), [existing_row, *rows[::50_000]])


def test_stream_resumes_from_master_with_future_watermark_and_looks_back_every_run(
    frame, feed, follow, tmp_path
):
    source_rows = [(1, at(9), "loaded"), (2, at(50), "from a fast clock")]
    feed.master("t").overwrite(frame(ROW_SCHEMA, source_rows))
    for row in [
        (3, at(11), "hidden by that clock"),
        (4, at(17), "late, while the mark stands still"),
    ]:
        source_rows.append(row)
        with duckdb.connect(path := str(tmp_path / "source.db")) as connection:
            connection.execute(
                "CREATE OR REPLACE TABLE t (id BIGINT, seen TIMESTAMP, note VARCHAR)"
            )
            connection.executemany("INSERT INTO t VALUES (?, ?, ?)", source_rows)
        follow(
            GrowingSqlTable(
                "duckdb",
                {"database": path, "read_only": True},
                "t",
                ROW_SCHEMA,
                connections=2,
            ),
            20,
        )
        assert_rows(feed.master("t").read(), source_rows)
