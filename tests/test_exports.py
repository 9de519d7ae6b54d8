import csv
import io
import json
import math
import os
import sys
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from quayside import TableExists, files
from quayside.plans.exports import export_csv, export_points, export_to_folder
from quayside.plans.extracts import extend_extract, publish_extract
from quayside.plans.file_loads import load_geojson
from quayside.sinks.workbooks import read_workbooks, write_workbooks
from quayside.sources.databases import NamedFrames, WarehouseZone
from quayside.sources.landing import scan_folder
from tests.support import assert_rows, collect_rows
from tests.workbook_samples import read_sheets

EDGE_CASE_VALUES = [
    None,
    "",
    "NA",
    " x ",
    '"',
    "\\",
    '\\"',
    "a\r\nb",
    "a\rb",
    "\n",
    "a,b",
    "#",
]
EDGE_CASE_VALUES += ["😀", "<&>", "\x01", "_x0041_", "%s"]


def read_csv_rows(folder, pattern):
    contents = [path.read_bytes().decode() for path in sorted(folder.glob(pattern))]
    return [
        row for text in contents for row in csv.reader(io.StringIO(text, newline=""))
    ]


def test_csv_values_round_trip(spark, frame, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    source = NamedFrames(
        {
            "Notes": frame(
                "text string, at timestamp_ntz",
                [(text, timestamp) for text in EDGE_CASE_VALUES],
            )
        }
    )
    export_csv(source, "Notes", str(tmp_path), where="false")
    export = export_csv(source, "Notes", str(tmp_path), row_numbers=True)
    sorted_values = [*sorted(EDGE_CASE_VALUES[1:]), "NA"]
    expected = [
        (row_no, None if text == "NA" else text, timestamp)
        for row_no, text in enumerate(sorted_values, start=1)
    ]
    assert_rows(export.read(spark), expected)
    assert [row[1] for row in read_csv_rows(tmp_path, "notes.csv")] == [
        "text",
        *sorted_values,
    ]


def test_single_column_csv_preserves_rows_with_blank_nulls(spark, frame, tmp_path):
    source = NamedFrames(
        {"t": frame("`Case Notes` string", [(None,), ("",), ("NA",), (" ",)])}
    )
    export = export_csv(source, "t", str(tmp_path), blank_nulls=True, snake_case=True)
    assert export.schema.names == ["case_notes"]
    assert_rows(export.read(spark), [(None,), (None,), ("NA",), (" ",)])


def test_export_query_joins_tables_within_zone(spark, frame, feed, tmp_path):
    feed.master("sites").overwrite(
        frame("id int, name string", [(1, "Oak"), (2, "Ash")])
    )
    feed.master("sites_g").overwrite(frame("id int, latitude double", [(1, 2.5)]))
    feed.staging("sites_g").overwrite(frame("id int, latitude double", [(2, 0.0)]))
    source = WarehouseZone(feed.warehouse, "master", prefix="works_ops_")
    export = export_csv(
        source,
        "located",
        str(tmp_path),
        query="SELECT * FROM Sites JOIN sites_g USING (id)",
    )
    assert_rows(export.read(spark), [(1, "Oak", 2.5)])


@pytest.mark.skipif(
    sys.platform != "linux", reason="needs a path that differs from process to process"
)
def test_cluster_export_to_unshared_folder_fails_and_preserves_existing_files(
    frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "is_local", lambda spark: False)
    source = NamedFrames({"t": frame("a int", [(1,)])})
    export_csv(source, "t", f"file:{tmp_path}")
    original_contents = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    assert read_csv_rows(tmp_path, "t*.csv") == [["a"], ["1"]]

    # The /proc/self/fd path resolves to this folder only in this process, so executors cannot see it.
    dir_fd = os.open(tmp_path, os.O_RDONLY)
    try:
        with pytest.raises(ValueError, match="not shared with the executors"):
            export_csv(source, "t", f"file:/proc/self/fd/{dir_fd}")
    finally:
        os.close(dir_fd)
    with pytest.raises(ValueError, match="name the file system"):
        export_csv(source, "t", str(tmp_path))
    assert {
        path.name: path.read_bytes() for path in tmp_path.iterdir()
    } == original_contents


@pytest.mark.parametrize("name", ["..", ".", "a/b"])
def test_export_rejects_path_traversal(frame, tmp_path, name):
    with pytest.raises(ValueError, match="plain file name"):
        export_csv(
            NamedFrames({"t": frame("a int", [])}), "t", str(tmp_path), name=name
        )


def test_smaller_export_overwrites_stale_parts_and_preserves_unrelated_files(
    spark, feed, tmp_path
):
    def run_exports(num_rows, num_partitions):
        points_df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "id", "1.5 AS longitude", "2.5 AS latitude"
        )
        export_points(NamedFrames({"t": points_df}), "t", str(tmp_path))
        export_csv(NamedFrames({"t": points_df}), "t", str(tmp_path), columns=["id"])

    unrelated_files = [
        tmp_path / name
        for name in ("t-2.csv", "t_old.csv", "t-9.geojson", "t/part-0-a.csv")
    ]
    (tmp_path / "t").mkdir()
    for file in unrelated_files:
        file.write_text("kept")
    for num_rows, num_partitions in ((6, 3), (2, 1), (0, 1), (3, 2)):
        run_exports(num_rows, num_partitions)
        lines = [line for (line,) in read_csv_rows(tmp_path, "*.csv")]
        assert sorted(lines) == [*map(str, range(num_rows)), *["id"] * 3, *["kept"] * 2]
        reloaded_df = load_geojson(
            scan_folder(spark, str(tmp_path)), feed, "t", expected=["id"]
        ).read()
        assert_rows(
            reloaded_df.select("id", "geometry_wkt"),
            [(str(n), "POINT (1.500000 2.500000)") for n in range(num_rows)],
        )
        assert_rows(feed.quarantine("t").read().select("name"), [("t-9.geojson",)])
    with pytest.raises(TableExists, match="t_old.csv"):
        export_csv(NamedFrames({"t": spark.range(1)}), "t", str(tmp_path), name="t_old")
    assert {file.read_text() for file in unrelated_files} == {"kept"}


def test_failed_export_preserves_previous_output(spark, tmp_path):
    source = NamedFrames({"t[1]": spark.range(0, 4, 1, 2)})
    export = export_csv(source, "t[1]", str(tmp_path))
    original_paths = sorted(tmp_path.iterdir())
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export_csv(source, "t[1]", str(tmp_path), columns=["1 / (id - 3) AS id"])
    assert_rows(export.read(spark), zip(range(4)))
    assert sorted(tmp_path.glob("[!.]*")) == original_paths[1:]


def test_workbook_values_round_trip(spark, frame, tmp_path):
    schema = "`a <b> 100%` string, id bigint, pay decimal(12,2), day date, at timestamp_ntz, utc timestamp, ok boolean"
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_000)
    typed_values = (
        2**63 - 1,
        Decimal("-9999999999.99"),
        date(2024, 2, 29),
        timestamp,
        timestamp.replace(tzinfo=UTC),
        True,
    )
    rows = [(text, *typed_values) for text in EDGE_CASE_VALUES] + [(None,) * 7]
    df = frame(f"workbook string, {schema}", [("a/b (2)", *row) for row in rows])
    write_workbooks(df, str(tmp_path), sheet_name="R&D")
    expected = [
        ("a/b (2)", text or None, *other_values) for text, *other_values in rows
    ]
    assert_rows(
        read_workbooks(spark, str(tmp_path), df.drop("workbook").schema), expected
    )
    (file,) = tmp_path.glob("*.xlsx")
    sheet = read_sheets(file.read_bytes())["R&D"]
    assert (sheet[1][1], sheet[2][4]) == (("a <b> 100%", False), ("45351", True))


def test_workbook_splits_at_row_limit_and_overwrite_clears_stale_parts(
    spark, tmp_path, monkeypatch
):
    df = spark.range(0, 124, 1, 4).selectExpr(
        "if(id < 10, 'full', if(id < 21, 'over', 'huge')) AS workbook", "id"
    )
    manifest_df = write_workbooks(df, str(tmp_path), sheet_rows=10).select(
        "workbook", "part_no", "row_count"
    )
    huge_parts = [
        ("huge", part_no, 10 if part_no < 11 else 3) for part_no in range(1, 12)
    ]
    assert_rows(
        manifest_df, [("full", 1, 10), ("over", 1, 10), ("over", 2, 1), *huge_parts]
    )
    assert len(list(tmp_path.glob("*.xlsx"))) == manifest_df.count()
    assert_rows(
        read_workbooks(spark, str(tmp_path), df.select("id").schema), collect_rows(df)
    )

    (tmp_path / "full (2).xlsx").write_bytes((tmp_path / "full.xlsx").read_bytes())
    monkeypatch.setattr("quayside.sinks.workbooks._PLAIN_ZIP_BYTES", 0)
    write_workbooks(df.where("id < 20"), str(tmp_path), sheet_rows=10)
    expected_df = df.where("id < 20").union(df.where("id < 10"))
    assert_rows(
        read_workbooks(spark, str(tmp_path), df.select("id").schema),
        collect_rows(expected_df),
    )


def test_export_to_folder_respects_overwrite_flag(spark, frame, tmp_path):
    def run_export(rows, **options):
        source = NamedFrames({"T": frame("centre int, v string", rows)})
        export_to_folder(
            source, "T", str(tmp_path), columns=["v"], split_by="centre", **options
        )

    run_export([(1, "old"), (None, "old")], overwrite=False)
    run_export([(1, "new"), (None, "new")])
    with pytest.raises(TableExists):
        run_export([(1, "refused"), (2, "refused")], overwrite=False)
    with pytest.raises(ValueError, match="format"):
        run_export([], file_format="pdf")
    assert_rows(
        read_workbooks(spark, str(tmp_path), frame("v string", []).schema),
        [("t_1", "new"), ("t_none", "new")],
    )
    run_export([(1, "text")], file_format="csv")
    assert read_csv_rows(tmp_path, "t_1.csv") == [["v"], ["text"]]


@pytest.mark.parametrize("located", [0, 1, 25_000])
def test_every_geojson_file_is_a_feature_collection(frame, tmp_path, located):
    rows = [(n, None, 0.0, n / 7) for n in range(located)] + [
        (-1, "x", None, 1.0),
        (-2, "x", 1.0, math.nan),
    ]
    points_df = frame("`Request ID` int, notes string, Lon double, Lat double", rows)
    source = NamedFrames({"Pins": points_df.coalesce(2) if located else points_df})
    export_points(
        source, "Pins", str(tmp_path), coordinates=["Lon", "Lat"], snake_case=True
    )
    collections = [
        json.loads(path.read_text()) for path in tmp_path.glob("pins*.geojson")
    ]
    assert {collection["type"] for collection in collections} == {"FeatureCollection"}
    features = [
        feature for collection in collections for feature in collection["features"]
    ]
    assert sorted(
        features, key=lambda feature: feature["properties"]["request_id"]
    ) == [
        {
            "type": "Feature",
            "properties": {"request_id": n, "notes": None},
            "geometry": {"type": "Point", "coordinates": [0.0, n / 7]},
        }
        for n in range(located)
    ]


def test_publish_extract_respects_write_mode(frame, feed):
    source = NamedFrames({"t": frame("n int", [(1,)])})
    publish_extract(source, "t", feed.warehouse, "board", mode="create")
    with pytest.raises(TableExists):
        publish_extract(source, "t", feed.warehouse, "board", mode="create")
    assert_rows(
        publish_extract(source, "t", feed.warehouse, "board", mode="append").read(),
        [(1.0,), (1.0,)],
    )
    assert_rows(publish_extract(source, "t", feed.warehouse, "board").read(), [(1.0,)])


def test_extend_extract_appends_only_rows_with_new_keys(frame, feed):
    published_rows = [("1", "23", "kept"), (None, "REG", "kept")]
    new_rows = [("12", "3", "new"), ("12", "3", "new"), (None, "reg", "new")]
    for rows in (
        published_rows,
        *[[("1", "23", "corrected"), (None, "REG", "corrected"), *new_rows]] * 2,
    ):
        source = NamedFrames({"t": frame("a string, b string, v string", rows)})
        extract = extend_extract(source, "t", feed.warehouse, "board", ["a", "b"])
    assert_rows(extract.read(), published_rows + new_rows)
