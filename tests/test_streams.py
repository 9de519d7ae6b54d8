"""Streaming tests that deliver input in several micro-batches, then crash mid-batch and restart."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from quayside.operators.contracts import Contract
from quayside.operators.geocode import RegisterProvider
from quayside.streaming import loads, once
from quayside.streaming.batches import StreamConfig
from quayside.streaming.monitor import monitor_stream
from quayside.warehouse import Table
from tests.support import SimulatedCrash, assert_rows
from tests.test_geocoding import POINT, SpyProvider


@pytest.fixture
def play(spark, frame, tmp_path, monkeypatch):
    """Run a stream once per batch. The last run crashes after appending to ``crash_table`` and is restarted."""

    def run_batches(schema, batches, start_query, crash_table):
        def run_stream():
            stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
            start_query(
                stream_df, StreamConfig(str(tmp_path / "progress"))
            ).awaitTermination()

        original_append = Table.append

        def append_and_crash(table, *args, **kwargs):
            original_append(table, *args, **kwargs)
            if str(table) == str(crash_table):
                raise SimulatedCrash("made up for the test")

        for rows in batches:
            frame(schema, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "in")
            )
            if rows is batches[-1]:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made up"
                ):
                    patch.setattr(Table, "append", append_and_crash)
                    run_stream()
            run_stream()

    return run_batches


def test_upsert_stream_keeps_latest_version_regardless_of_arrival_order(
    play, feed, either_join
):
    contract = Contract({"k": "int", "load": "int", "v": "varchar"})
    batch1 = [
        (1, 1, "old"),
        (1, 1, "old"),
        (2, 5, "kept"),
        (3, 2, "half"),
        (None, 1, "no key"),
    ]
    batch2 = [
        (1, 3, "new"),
        (1, 2, "skipped"),
        (2, 4, "late"),
        (3, 2, "half"),
        (4, 1, "added"),
        (None, 1, "no key"),
    ]

    def start_query(df, config):
        return loads.upsert_stream(df, feed, "t", contract, ["k"], "load", config)

    play(
        "k int, load int, v string",
        [batch1, batch2],
        start_query,
        crash_table=feed.master("t"),
    )
    assert_rows(
        feed.master("t").read(),
        [(1, 3, "new"), (2, 5, "kept"), *[(3, 2, "half")] * 2, (4, 1, "added")],
    )
    assert_rows(feed.quarantine("t").read(), [(None, 1, "no key", "k")] * 2)


def test_append_stream_writes_exactly_once(play, feed):
    def start_query(df, config):
        return loads.append_stream(
            df, feed, "t", Contract({"a": "int", "b": "int"}, ("b", "a")), config
        )

    play(
        "a int, b int",
        [[(1, 1), (None, 1)], [(1, 1), (None, None)]],
        start_query,
        crash_table=feed.quarantine("t"),
    )
    assert_rows(feed.master("t").read(), [(1, 1), (1, 1)])
    assert_rows(feed.quarantine("t").read(), [(None, 1, "a"), (None, None, "b,a")])


def test_schema_mismatch_fails_stream(play, feed):
    def start_query(df, config):
        return loads.append_stream(df, feed, "t", Contract({"a": "bigint"}), config)

    with pytest.raises(StreamingQueryException, match="retyped"):
        play("a int", [[(1,)], []], start_query, crash_table=None)
    assert not feed.master("t").exists()


def test_csv_stream_loads_files_once_with_schema_evolution(play, feed):
    batches = [[(1, "a.csv", b"Id\n1\n1,2"), (2, "a.txt", b"Id\n9")]]
    batches.append([(3, "a.csv", b"New Note,id\nx,3"), (4, "b.csv", None)])

    def start_query(files_df, config):
        return loads.csv_stream(files_df, feed, "t", config)

    play(
        "file_id bigint, name string, content binary",
        batches,
        start_query,
        crash_table=feed.staging("t"),
    )
    assert_rows(
        feed.staging("t").read().select("file_id", "id", "new_note"),
        [(1, "1", None), (3, "3", "x")],
    )
    assert_rows(feed.quarantine("t").read(), [(1, 3, ["1", "2"])])
    assert_rows(
        loads.get_file_log_table(feed, "t").read(),
        [(1, "a.csv", 1, 1), (3, "a.csv", 1, 0), (4, "b.csv", 0, 0)],
    )


def test_feature_stream_keeps_last_received_version(play, feed):
    def make_page(*features):
        return json.dumps(
            {
                "features": [
                    {"properties": {"OBJECTID": object_id, name: "x"}}
                    for object_id, name in features
                ]
            }
        )

    batch1 = [
        (5, "a", 2, 200, make_page((1, "old"), (2, "old"), (2, "kept"), (None, "old")))
    ]
    batch2 = [
        (9, "a", 1, 200, make_page((2, "old"))),
        (6, "a", 2, 200, make_page((1, "new"))),
    ]
    batch2.append((7, "a", 2, 503, make_page((1, "old"))))

    def start_query(responses_df, config):
        return loads.feature_stream(responses_df, feed, "t", config)

    schema = "response_id bigint, layer string, pull_no int, status int, body string"
    play(schema, [batch1, batch2], start_query, crash_table=feed.master("t"))
    assert_rows(
        feed.master("t").read().select("OBJECTID", "kept", "new"),
        [(1, None, "x"), (2, "x", None)],
    )
    assert_rows(feed.quarantine("t").read().select("response_id"), [(7,)])


def test_extract_stream_keeps_first_row_per_key(play, feed, either_join):
    target = feed.master("t")
    batches = [
        [(1, "first"), (1, "first"), (None, "first")],
        [(1, "later"), (None, "later"), (2, "new")],
    ]
    play(
        "k int, v string",
        batches,
        lambda df, config: once.extract_stream(df, target, ["k"], config),
        target,
    )
    assert_rows(target.read(), [(1, "first"), (None, "first"), (2, "new")])


def test_geocode_stream_looks_up_each_address_once(play, frame, feed):
    providers = {
        name: SpyProvider(RegisterProvider(frame(POINT, [(1, name, 1.0, 2.0)])))
        for name in ("elm", "oak")
    }

    def start_query(df, config):
        return once.geocode_stream(df, col("line"), providers, feed.master("t"), config)

    play(
        "line string",
        [[("Elm",), ("Ash",)], [("Elm",), ("Ash",), ("Oak",)]],
        start_query,
        crash_table=feed.master("t"),
    )
    assert_rows(
        feed.master("t").read(),
        [("Elm", 1, 2, "elm"), ("Oak", 1, 2, "oak"), ("Ash", None, None, "none")],
    )
    assert (providers["elm"].asked, providers["oak"].asked) == (
        ["ash", "elm", "oak"],
        ["ash", "oak"],
    )


def test_notice_stream_notifies_each_steward_once(play, frame, feed):
    outbox = feed.master("outbox")
    ledger = feed.master("ledger")
    ledger.overwrite(
        frame("steward string, steward_email string", [("told", None), (None, None)])
    )
    # Steward names and email addresses are synthetic test data.
    batch1 = [
        ("a", "A@x.example", "t1", "c"),
        ("told", "t@x.example", "t1", "c"),
        ("b", None, "t1", "c"),
    ]
    batch2 = [("a", "other@x.example", "t2", "c"), ("b", "b@x.example", "t2", "c")]
    schema = "steward string, steward_email string, table_title string, collection_name string"
    play(
        schema,
        [batch1, batch2],
        lambda df, config: once.notice_stream(df, outbox, ledger, config),
        crash_table=outbox,
    )
    assert_rows(
        outbox.read(),
        [("a", "a@x.example", "t1", "c"), ("b", "b@x.example", "t2", "c")],
    )
    assert_rows(ledger.read().select("steward"), [("told",), (None,), ("a",), ("b",)])


def test_monitor_stream_counts_late_rows_and_null_groups(play, feed):
    early_ts = datetime(2019, 1, 1, 8)
    late_ts = datetime(2019, 1, 1, 23)
    batch1 = [
        ("a", 1, late_ts, 2),
        (None, 1, None, 2),
        ("b", 1, datetime(2024, 1, 1), 2),
    ]
    batch2 = [("a", None, early_ts, 1), (None, 1, None, 3)]

    def start_query(df, config):
        return monitor_stream(
            df,
            feed.master("t"),
            config,
            group="dept",
            key="id",
            updated="at",
            load="load",
        )

    play(
        "dept string, id int, at timestamp_ntz, load int",
        [batch1, batch2],
        start_query,
        crash_table=feed.master("t"),
    )
    assert_rows(
        feed.master("t").read(),
        [
            ("a", date(2019, 1, 1), 2, 1, late_ts, 1, 2),
            (None, None, 2, 0, None, 2, 3),
            ("b", date(2024, 1, 1), 1, 0, datetime(2024, 1, 1), 2, 2),
        ],
    )
