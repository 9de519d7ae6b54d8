"""Records whose fields come and go and change type. The pages are made up for the tests."""

import json

import pytest
from pyspark.sql.functions import col, from_json

from quayside.functions.json_values import RECORD_TYPE
from quayside.jobs.raw import SCHEMAS
from quayside.operators.drift import detect_schema_drift
from quayside.operators.records import records_to_table
from quayside.plans.layer_loads import sync_layers
from quayside.plans.portal_loads import load_portal_query, load_socrata
from quayside.sources.portals import RecordedPortal
from quayside.streaming.batches import StreamConfig
from quayside.streaming.loads import feature_stream
from tests.support import assert_rows


def test_schema_drift_reports_per_load_and_merged_types(frame):
    pages = [
        (
            False,
            0,
            '{"a": 2.0, "b": null, "c": true, "d": 1, "e": 9223372036854775807, "g": 1e3}',
        ),
        (False, 1, '{"a": null, "d": "1"}'),
        (
            True,
            0,
            '{"a": 1e-30, "b": false, "c": 0, "e": 9223372036854775808, "f": [1]}',
        ),
    ]
    records_df = frame("staged boolean, page int, text string", pages).withColumn(
        "fields", from_json("text", RECORD_TYPE)
    )
    expected = [
        ("a", "integer", "float", "float", "widened", False),
        ("b", "null", "boolean", "boolean", "widened", False),
        ("c", "boolean", "integer", "text", "widened", False),
        ("d", "text", "absent", "text", "none", True),
        ("e", "integer", "float", "float", "widened", False),
        ("f", "absent", "text", "text", "added", False),
        ("g", "integer", "absent", "integer", "none", False),
    ]
    assert_rows(detect_schema_drift(records_df, [], col("staged"), "page"), expected)


def test_sync_adds_and_widens_columns(frame, feed):
    pulls = [
        {
            "OBJECTID": 1,
            "lanes": 1,
            "update_note": None,
            "width": 3,
            "due_date": 86_400_000,
        },
        {
            "OBJECTID": 2,
            "lanes": 1.5,
            "update_note": "moved",
            "width": None,
            "due_date": "soon",
            "owner": "city",
        },
        {"OBJECTID": 3, "lanes": 2, "due_date": 5},
    ]
    for pull_no, properties in enumerate(pulls, start=1):
        body = json.dumps(
            {"features": [{"properties": properties | {"edited": pull_no * 1000}}]}
        )
        responses_df = frame(
            SCHEMAS["feature_pages"], [(pull_no, "roads", pull_no, 0, 10, 200, body)]
        )
        sync_layers(responses_df, feed, "t", "edited")
    master_df = (
        feed.master("t")
        .read()
        .select("lanes", "update_note", "width", "due_date", "owner")
    )
    assert [data_type for _, data_type in master_df.dtypes] == [
        "double",
        "string",
        "bigint",
        "string",
        "string",
    ]
    expected = [
        (1, None, 3, "86400000", None),
        (1.5, "moved", None, "soon", "city"),
        (2, None, None, "5", None),
    ]
    assert_rows(master_df, expected)


def test_preserves_undeclared_field_values(frame, feed):
    body = json.dumps([{"id": "7", "serial": "9" * 39, ":@computed_region": "1"}])
    responses_df = frame(
        SCHEMAS["portal_pages"], [(1, "socrata", "r", 0, 10, 200, body)]
    )
    assert_rows(load_socrata(responses_df, feed, "t").read(), [("r", 7, "9" * 39)])
    staging = load_socrata(responses_df, feed, "t", declared={"id": "digits"})
    assert_rows(staging.read(), [("r", 7, [("serial", "9" * 39)])])


def make_feature_pull(frame, pull_no, properties):
    body = json.dumps(
        {
            "features": [
                {
                    "properties": {"OBJECTID": pull_no, "edited": pull_no * 1000}
                    | properties
                }
            ]
        }
    )
    return frame(
        SCHEMAS["feature_pages"], [(pull_no, "roads", pull_no, 0, 10, 200, body)]
    )


@pytest.fixture(params=["loop", "sync", "stream"])
def load_in_turn(request, spark, frame, feed, tmp_path):
    """Return a loader that writes one record per batch to a table, for each load path that matches fields by name."""

    def load_records(records):
        for pull_no, record in enumerate(records, start=1):
            if request.param == "loop":
                pages_df = frame(
                    SCHEMAS["portal_pages"],
                    [(1, "sql", "r", 0, None, 200, json.dumps([record]))],
                )
                loop_values_df = pages_df.select("resource")
                load_portal_query(
                    RecordedPortal(pages_df),
                    feed,
                    "t",
                    "sql",
                    query="q",
                    loop_values=loop_values_df,
                )
            elif request.param == "sync":
                sync_layers(
                    make_feature_pull(frame, pull_no, record), feed, "t", "edited"
                )
            else:
                make_feature_pull(frame, pull_no, record).write.mode("append").parquet(
                    str(tmp_path / "in")
                )
                pages_df = spark.readStream.schema(SCHEMAS["feature_pages"]).parquet(
                    str(tmp_path / "in")
                )
                feature_stream(
                    pages_df, feed, "t", StreamConfig(str(tmp_path / "progress"))
                ).awaitTermination()
        return (feed.staging if request.param == "loop" else feed.master)("t").read()

    return load_records


def test_preserves_column_mapping_and_numeric_precision_across_loads(load_in_turn):
    large_int = 2**53 + 1
    records = [{"Name": "N1", "name": 1, "n": large_int}, {"name": "n2", "n": 1.5}]
    records.append({"NAME": "M3", "name_2": "m3", "name": "n3"})
    loaded_df = load_in_turn(records).select(
        "Name", "name_2", "NAME_3", "name_2_2", "n"
    )
    expected = [
        ("N1", "1", None, None, str(large_int)),
        (None, "n2", None, None, "1.5"),
        (None, "n3", "M3", "m3", None),
    ]
    assert_rows(loaded_df, expected)


def test_colliding_nested_and_flat_fields_get_separate_columns(frame, feed):
    table, large_int = feed.staging("t"), 2**53 + 1
    for records in (
        [{"it's": {"b\\": 1}, "n": large_int}, {"n": 0.5}],
        [{"it's_b\\": 2}],
        [{"it's": {"b\\": 3}}],
    ):
        json_df = frame("text string", [(json.dumps(record),) for record in records])
        flattened_df = records_to_table(
            json_df.select(from_json("text", RECORD_TYPE).alias("fields")),
            stored=table.schema(),
        )
        table.add_columns(flattened_df)
        table.append(flattened_df)
    assert_rows(
        table.read(),
        [
            (1, str(large_int), None),
            (None, "0.5", None),
            (None, None, 2),
            (3, None, None),
        ],
    )
