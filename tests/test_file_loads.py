"""Loads of small files that are made up for the tests, some of them damaged on purpose."""

import csv
import io
import json
import random
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from quayside import CheckFailed
from quayside.operators.columns import is_long_text
from quayside.operators.contracts import Contract
from quayside.operators.grids import RECORDS_PER_GRID, explode_named_cells
from quayside.plans import file_loads, reconciled_loads
from quayside.plans.delivered_tables import load_each_file, stage_delivered
from quayside.plans.promotion import promote_overwrite
from quayside.plans.validation import require_values
from quayside.sources.csv_files import parse_csv_grids
from quayside.sources.landing import scan_folder
from quayside.sources.workbooks import ALL_SHEETS, buffer_batches, parse_sheet_grids
from quayside.streaming.batches import StreamConfig
from quayside.streaming.loads import csv_stream
from tests.support import assert_rows, get_query_plan
from tests.workbook_samples import number_cell, text_cell, workbook


@pytest.fixture
def delivered(frame):
    def make_files_df(*named_contents):
        rows = [
            (n, name, content)
            for n, (name, content) in enumerate(named_contents, start=1)
        ]
        return frame("file_id bigint, name string, content binary", rows)

    return make_files_df


def test_csv_parsing_matches_stdlib_csv_module(delivered):
    rng = random.Random(3)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "\r", "a", " ", "\\", "€", "NA"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(600)]
    texts.append('a\n"' + 'long ""quoted"" text\n' * 20_000 + '"')
    expected = []
    for file_id, text in enumerate(texts, start=1):
        csv.field_size_limit(len(text) + 1)
        header, *records = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        expected.append(
            (
                file_id,
                header,
                [[field or None for field in record] for record in records],
            )
        )
    parsed = parse_csv_grids(
        delivered(*(("f.csv", text.encode("cp1252")) for text in texts)),
        snake_case=False,
    )
    assert "Python" not in get_query_plan(parsed)
    assert_rows(parsed.select("file_id", "header", "records.fields"), expected)


def test_large_csv_is_split_across_partitions_and_validated_per_file(delivered, feed):
    ids = [str(n) for n in range(40_000)]
    content = "".join(f"{n},{'x' * 120}\n" for n in ids).encode()
    files = delivered(
        ("whole.csv", b"id,v\n" + content),
        ("bad at its end.csv", b"id,v\n" + content + b"ragged"),
    )
    assert (
        parse_csv_grids(files.where("file_id = 1"))
        .select(spark_partition_id())
        .distinct()
        .count()
        > 2
    )
    staged = file_loads.load_csv(files, feed, "t").read()
    assert_rows(staged.select("row_no", "id"), list(enumerate(ids, start=2)) * 2)
    master = file_loads.promote_valid_csv(files, feed, "t", ["id", "v"], "id").read()
    assert_rows(master.groupBy("file_id").count(), [(1, len(ids))])


def test_csv_columns_are_matched_by_name(delivered, feed):
    files = delivered(
        ("a.csv", b'Site ID,Note,note\r\n1,"caf\xe9\r\n",second\r\n\r\n2,too few\r\n'),
        ("b.CSV", b'note,siteId,file_id\n"",NA,' + b"x" * 256),
        ("c.csv", None),
        ("d.txt", b"siteId\n9"),
    )
    staged = file_loads.load_csv(
        files, feed, "t", expected=["absent"], others_as_columns=True
    ).read()
    assert staged.columns == [
        "file_id",
        "row_no",
        "absent",
        "note",
        "site_id",
        "file_id_2",
        "note_2",
    ]
    assert_rows(
        staged,
        [
            (1, 2, None, "café\r\n", "1", None, "second"),
            (2, 2, None, None, "NA", "x" * 256, None),
        ],
    )
    assert [column.name for column in staged.schema if is_long_text(column)] == [
        "file_id_2"
    ]
    assert_rows(feed.quarantine("t").read(), [(1, 3, ["2", "too few"])])


def test_duplicate_header_suffix_does_not_collide_with_existing_column(delivered, feed):
    staged = file_loads.load_csv(
        delivered(("a.csv", b"Phone,Phone,Phone 2,,phone\nA,B,C,D,E")), feed, "t"
    ).read()
    fields = dict(phone="A", phone_3="B", phone_2="C", column_4="D", phone_4="E")
    assert staged.first().asDict() == dict(file_id=1, row_no=2, **fields)


def test_thousands_of_unexpected_columns_load_in_batch_and_streaming(
    spark, delivered, feed, tmp_path
):
    extras = [
        {f"h{file}x{column}": str(column) for column in range(5)}
        for file in range(1000)
    ]
    contents = ["id,note\n7,", *(",".join(extra) + "\n0,1,2,3,4" for extra in extras)]
    files = delivered(*[("f.csv", content.encode()) for content in contents])
    expected = [("7", []), *((None, list(extra.items())) for extra in extras)]
    assert_rows(
        file_loads.load_csv(files, feed, "t", expected=["id"])
        .read()
        .drop("file_id", "row_no"),
        expected,
    )

    files.write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(files.schema).parquet(str(tmp_path / "in"))
    csv_stream(
        stream_df, feed, "s", StreamConfig(str(tmp_path / "progress")), expected=["id"]
    ).awaitTermination()
    assert_rows(feed.staging("s").read().select("id", "other_fields"), expected)


def test_landing_file_format_is_chosen_by_extension(spark, feed, tmp_path):
    (tmp_path / "Site List.csv").write_bytes(b"id\n1\n")
    files = scan_folder(spark, str(tmp_path))
    staging = file_loads.load_file(files, feed, "Site List.csv")
    assert str(staging) == "staging.works_ops_site_list"
    assert_rows(staging.read().select("id"), [("1",)])
    with pytest.raises(ValueError, match="extension"):
        file_loads.load_file(files, feed, "notes.txt")
    with pytest.raises(FileNotFoundError):
        file_loads.load_file(files, feed, "other.csv")


def test_large_csv_files_use_native_spark_reader(feed, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'Site ID,Fee.Note\n1,"\x80 ""5"", caf\xe9"\n2\n3,,extra\n4,\n'
    )
    staged = file_loads.load_large_csv(str(tmp_path), feed, "t").read()
    assert staged.columns == ["site_id", "fee_note"]
    assert_rows(staged, [("1", '€ "5", café'), ("4", None)])
    assert_rows(feed.quarantine("t").read(), [("2",), ("3,,extra",)])


def test_promotes_latest_valid_file_per_key(delivered, feed):
    contents = [
        b"id,v\n1,a\n1,b\n2,c",
        b"v,id\nx,1\nx,1",
        b"id,v\n2,z\n,z",
        b"id,v,v\n2,z,z",
        b"id\n2",
        b"id,v\n2",
    ]
    files = delivered(*(("f.csv", content) for content in contents))
    for batch_df in (files.where("file_id > 1"), files, files):
        master = file_loads.promote_valid_csv(batch_df, feed, "t", ["id", "v"], "id")
    assert_rows(master.read(), [(1, "2", "c"), (2, "1", "x"), (2, "1", "x")])
    reasons = [
        "1 records without a key",
        "1 extra columns",
        "missing columns: v",
        "1 ragged records",
    ]
    assert_rows(
        feed.quarantine("t").read().select("file_id", "problem"),
        enumerate(reasons, start=3),
    )


INVOICES = workbook(
    {
        "First": {
            1: text_cell("A1", "Paid Día")
            + text_cell("B1", "Sum")
            + text_cell("C1", "sum"),
            2: number_cell("A2", 45520.5, style=1)
            + text_cell("B2", "1.5")
            + '<c r="C2" t="s"><v>0</v></c>',
            3: text_cell("A3", ""),
            5: text_cell("A5", "45520")
            + text_cell("B5", "n/a")
            + number_cell("C5", 1200),
        },
        "Second": {
            1: text_cell("A1", "Sum")
            + text_cell("B1", "Unnamed: 1")
            + text_cell("D1", "Approver"),
            2: '<c><v>7</v></c><c t="b"><v>1</v></c><c t="str"><v>x</v></c>'
            + text_cell("D2", " A &amp; B"),
        },
    },
    shared='<si><r><t xml:space="preserve"> rich </t></r><r><t>text_x000D_</t></r><rPh><t>hint</t></rPh></si>',
)


def test_typed_sheet(delivered, feed):
    files = delivered(
        ("a.xlsx", INVOICES),
        ("cut.xlsx", INVOICES[:200]),
        ("b.XLSX", INVOICES),
        ("null.xlsx", None),
    )
    for mode in ("overwrite", "append"):
        staged = file_loads.load_typed_sheets(
            files, feed, "t", ["date", "numeric", "text"], mode=mode
        ).read()
    assert staged.columns == ["file_id", "row_no", "paid_dia", "sum", "sum_2"]
    assert_rows(
        staged,
        [(1, 2, date(2024, 8, 16), 1.5, "rich text\r"), (1, 5, None, None, "1200")] * 2,
    )
    assert_rows(
        feed.quarantine("t").read().select("file_id").distinct(), [(2,), (3,), (4,)]
    )


def test_all_sheets_are_unioned_by_column_name(delivered, feed):
    file_loads.load_sheets(
        delivered(("a.XLSX", INVOICES)), feed, "t", sheet=ALL_SHEETS, drop_unnamed=True
    )
    staged = feed.staging("t").read()
    assert staged.columns[3:] == ["Paid Día", "Sum", "sum_2", "Approver"]
    expected = [
        ("First", 2, "1.5", None),
        ("First", 5, "n/a", None),
        ("Second", 2, "7", " A & B"),
    ]
    assert_rows(staged.select("sheet_name", "row_no", "Sum", "Approver"), expected)


def test_large_sheet_is_chunked_and_corrupt_sheet_yields_no_records(delivered):
    rows = {1: text_cell("A1", "n")} | {n: number_cell(f"A{n}", n) for n in range(2, 7)}
    corrupt = workbook({"S": rows | {7: '<c r="A7" t="s"><v>99</v></c>'}})
    grids = parse_sheet_grids(
        delivered(("a.xlsx", workbook({"S": rows})), ("b.xlsx", corrupt)),
        records_per_grid=2,
    )
    chunks = [(1, ["n"], row_numbers) for row_numbers in ([2, 3], [4, 5], [6])]
    assert_rows(
        grids.select("file_id", "header", "records.row_no"), [*chunks, (2, None, None)]
    )


def test_named_sheet_with_title_rows(delivered, feed):
    rows = {
        1: text_cell("A1", "Title"),
        3: text_cell("B3", "Item"),
        4: number_cell("B4", "1.50"),
    }
    files = delivered(("a.xlsx", workbook({"Budget": rows})), ("b.xlsx", INVOICES))
    sheets = file_loads.load_sheets(files, feed, "t", sheet="Budget", skip=2)
    assert_rows(explode_named_cells(sheets, ["file_id"]), [(1, 4, 2, "Item", "1.50")])
    assert_rows(feed.staging("t").read(), [(1, "Budget", 4, "1.50")])
    assert_rows(feed.quarantine("t").read(), [(2, "b.xlsx", "no sheet Budget")])


def test_geojson_properties_get_snake_case_names(delivered, feed):
    point = {"type": "Point", "coordinates": [1, 2]}
    features = [
        {"properties": {"Site Name": "é", "siteName": "second"}, "geometry": point},
        {"properties": None},
    ]
    content = json.dumps({"features": features}, ensure_ascii=False, indent=1).encode()
    staged = file_loads.load_geojson(
        delivered(("a.geojson", content), ("b.geojson", content[:-1])), feed, "t"
    ).read()
    expected = [(1, "é", "POINT (1.000000 2.000000)"), (2, None, None)]
    assert_rows(staged.select("feature_no", "site_name", "geometry_wkt"), expected)
    assert Contract.of(staged.schema).types["geometry_wkt"] == "geography"
    assert_rows(feed.quarantine("t").read().select("file_id"), [(2,)])


def test_preserves_geometry_collections_and_quarantines_json_without_features(
    delivered, feed
):
    point = {"coordinates": [1, 2], "type": "Point"}
    line = {"type": "LineString", "coordinates": []}
    members = [[point, {"type": "GeometryCollection", "geometries": [line]}], []]
    features = [
        {"geometry": {"type": "GeometryCollection", "geometries": geometries}}
        for geometries in members
    ]
    documents = [
        {"features": features},
        {"features": []},
        {"type": "Feature"},
        {"features": 1},
        [{"features": []}],
    ]
    files = delivered(
        *[("a.geojson", json.dumps(document).encode()) for document in documents]
    )
    staged = sorted(file_loads.load_geojson(files, feed, "t").read().collect())
    assert [json.loads(row.geometry.geometries) for row in staged] == members
    expected_wkt = [
        "GEOMETRYCOLLECTION (POINT (1.000000 2.000000), LINESTRING EMPTY)",
        "GEOMETRYCOLLECTION EMPTY",
    ]
    assert [row.geometry_wkt for row in staged] == expected_wkt
    assert_rows(
        feed.quarantine("t").read().select("file_id", "problem"),
        [(n, "no features") for n in (3, 4, 5)],
    )


def test_each_file_and_sheet_gets_a_table_with_inferred_types(
    delivered, feed, tmp_path
):
    lines = [
        "N,Zip,Fee,Ok,Day,At,Almost,None",
        "1,007,1,TRUE,2024-02-29,2024-02-29,2024-02-29,",
        "-2,15213,2.5,false,,2024-03-10T02:30:00.5,2024-02-30,",
        "ragged",
    ]
    files = delivered(
        ("a.csv", "\n".join(lines).encode()),
        ("a.xlsx", INVOICES),
        ("a.csv", b""),
        ("a.txt", b"x"),
    )
    manifest = load_each_file(files, feed, str(tmp_path)).read()
    counts = manifest.select(
        "file_id", "sheet_no", "row_count", "rejected_rows"
    ).distinct()
    assert_rows(counts, [(1, 0, 2, 1), (2, 1, 2, 0), (2, 2, 1, 0)])
    quarantined = (
        feed.quarantine("delivered_tables").read().select("file_id", "row_no", "fields")
    )
    assert_rows(quarantined, [(1, 4, ["ragged"]), (3, None, None), (4, None, None)])

    names = [
        name
        for _, name in sorted(
            manifest.select("sheet_no", "table_name").distinct().collect()
        )
    ]
    stage_delivered(feed, names)
    require_values(feed, names[0], ["n"])
    promote_overwrite(feed, names)
    tables = [feed.master(name).read() for name in names]
    column_types = [
        (sheet_no, *column)
        for sheet_no, table in enumerate(tables)
        for column in table.dtypes
    ]
    assert_rows(manifest.select("sheet_no", "column_name", "data_type"), column_types)
    first = (
        1,
        "007",
        1.0,
        True,
        date(2024, 2, 29),
        datetime(2024, 2, 29),
        "2024-02-29",
        None,
    )
    second = (
        -2,
        "15213",
        2.5,
        False,
        None,
        datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-02-30",
        None,
    )
    assert_rows(tables[0], [first, second])
    assert_rows(tables[1].select("paid_dia"), [("2024-08-16 12:00:00",), ("45520",)])
    assert_rows(tables[2], [(7, True, "x", " A & B")])


def test_last_row_of_large_file_affects_inferred_types_of_all_chunks(
    spark, delivered, feed, tmp_path, either_join
):
    last = RECORDS_PER_GRID + 2
    rows = {1: text_cell("A1", "n")} | {
        n: number_cell(f"A{n}", n) for n in range(2, last)
    }
    rows[last] = number_cell(f"A{last}", 0.5) + text_cell(f"B{last}", "true")
    manifest = load_each_file(
        delivered(("a.xlsx", workbook({"S": rows}))), feed, str(tmp_path)
    ).read()
    column_stats = manifest.select(
        "column_name", "data_type", "row_count", "null_count"
    )
    assert_rows(
        column_stats,
        [("n", "double", last - 1, 0), ("x", "boolean", last - 1, last - 2)],
    )
    assert len(list(tmp_path.glob("*/part-*"))) == 2
    assert_rows(
        spark.read.parquet(manifest.first().location),
        [*((n, None) for n in range(2, last)), (0.5, True)],
    )


def test_infers_types_across_multiple_files_of_one_table(delivered, feed):
    header = "Note,Zip,Fee,Count,Day,Huge,None\n"
    lines = ["a,15213,1,2,2024-02-29,0.5,", "b,01234,2.5,,,1234567890123456,"]
    files = delivered(*[("a.csv", (header + line).encode()) for line in lines])
    staged = file_loads.load_file(
        files, feed, "a.csv", layout=file_loads.TextStagingOptions(True, ["note"])
    ).read()
    assert [dtype for _, dtype in staged.dtypes[2:]] == [
        "string",
        "double",
        "bigint",
        "date",
        *["string"] * 3,
    ]
    first = (1, 2, "15213", 1.0, 2, date(2024, 2, 29), "0.5", None, "a")
    assert_rows(
        staged, [first, (2, 2, "01234", 2.5, None, None, "1234567890123456", None, "b")]
    )

    options = file_loads.TextStagingOptions(guess_types=True)
    staged = file_loads.load_file(
        delivered(("b.xlsx", INVOICES)), feed, "b.xlsx", sheet="Second", layout=options
    )
    assert_rows(
        staged.read().select("sum", "unnamed_1", "approver"), [(7, True, " A & B")]
    )


def test_buffered_batches_use_a_fraction_of_their_original_memory():
    def make_batches():
        return (
            pa.record_batch({"cell": [f"note {number} " * 100] * 1000})
            for number in range(50)
        )

    baseline_bytes = pa.total_allocated_bytes()
    buffered = buffer_batches(make_batches(), pa.schema({"cell": pa.string()}))
    assert (
        pa.total_allocated_bytes() - baseline_bytes
        < sum(batch.nbytes for batch in make_batches()) / 20
    )
    assert list(buffered) == list(make_batches())


def test_unnamed_csv_columns_are_named_by_position(spark, feed, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_bytes(b"id,#,,%,column_2\n1,A,B,C,D\n")
    files = scan_folder(spark, str(tmp_path / "landing"))
    names = ["column_2", "column_3", "column_4", "column_2_2"]
    assert_rows(
        file_loads.load_csv(files, feed, "t").read().select(*names), [tuple("ABCD")]
    )
    staged_with_map = file_loads.load_csv(files, feed, "t", expected=["id"]).read()
    assert_rows(staged_with_map.select("other_fields"), [(list(zip(names, "ABCD")),)])
    stream_df = scan_folder(spark, str(tmp_path / "landing"), streaming=True)
    csv_stream(
        stream_df, feed, "s", StreamConfig(str(tmp_path / "progress"))
    ).awaitTermination()
    assert_rows(feed.staging("s").read().select(*names), [tuple("ABCD")])


@pytest.mark.parametrize("file_id", [1, 2, 3])
def test_row_lost_in_parsing_fails_reconciliation_and_blocks_promotion(
    delivered, feed, monkeypatch, file_id
):
    def parse_and_drop_row(*args, parse=reconciled_loads.delivered_grids, **kwargs):
        drop_row_expr = (
            f"if(file_id = {file_id}, slice(records, 2, size(records)), records)"
        )
        return parse(*args, **kwargs).withColumn("records", expr(drop_row_expr))

    monkeypatch.setattr(reconciled_loads, "delivered_grids", parse_and_drop_row)
    files = delivered(
        ("a.csv", b"id\n1\n2\n3,4"),
        ("b.xlsx", INVOICES),
        ("c.geojson", b'{"features": [{}, 1]}'),
    )
    with pytest.raises(CheckFailed, match="not accounted for") as excinfo:
        reconciled_loads.load_reconciled(files, feed, "t")
    assert [f"'file_id': {number}" in str(excinfo.value) for number in (1, 2, 3)] == [
        n == file_id for n in (1, 2, 3)
    ]
    assert promote_overwrite(feed, ["t"]) == [] and not feed.master("t").exists()
