"""Test the delivery jobs against plain Python reference implementations that read one file at a time."""

import csv
import io
import json
import re
from collections import Counter
from datetime import date, timedelta

import pytest

from quayside.functions import names
from quayside.jobs import deliveries
from quayside.jobs.deliveries import INSPECTION_COLUMNS
from tests.support import assert_rows, read_raw_rows
from tests.workbook_samples import read_sheets

EMPTY = None, False


def snake(name):
    return "_".join(
        re.findall(r"[^\W_]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", name))
    ).lower()


def number(text):
    return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text or "") else None


@pytest.fixture(scope="module")
def files(data_dir):
    rows = read_raw_rows(data_dir, "landing_files")
    return lambda folder, extension: [
        f
        for f in rows
        if f["folder"] == folder and f["name"].lower().endswith(extension)
    ]


@pytest.fixture(scope="module")
def inspections(files):
    """Parse each inspection CSV into raw and snake-case headers, rows mapped by column name, and a ragged row count."""
    parsed = []
    for file in files("inspections", ".csv"):
        lines = csv.reader(
            io.StringIO((file["content"] or b"").decode("cp1252"), newline="")
        )
        raw_header, *records = [line for line in lines if line] or [[]]
        header = list(map(snake, raw_header))
        valid_records = [
            dict(reversed(list(zip(header, record))))
            for record in records
            if len(record) == len(raw_header)
        ]
        rows = [
            (
                file["file_id"],
                *(record.get(name) or None for name in INSPECTION_COLUMNS),
            )
            for record in valid_records
        ]
        parsed.append(
            file
            | {
                "raw": raw_header,
                "header": header,
                "rows": rows,
                "ragged": len(records) - len(valid_records),
            }
        )
    return parsed


def passes(file):
    has_ids = all(row[1] for row in file["rows"])
    return (
        sorted(file["header"]) == sorted(INSPECTION_COLUMNS)
        and not file["ragged"]
        and has_ids
    )


def test_csv_load(spark, data_dir, inspections):
    assert_rows(
        deliveries.csv_delivery_load(spark, data_dir),
        [row for file in inspections for row in file["rows"]],
    )


def test_csv_stream(spark, data_dir, inspections):
    expected = [
        (file["file_id"], file["name"], len(file["rows"]), file["ragged"])
        for file in inspections
    ]
    assert_rows(deliveries.stream_csv_deliveries(spark, data_dir), expected)


def test_csv_promotion(spark, data_dir, inspections):
    master = []
    for file in sorted(filter(passes, inspections), key=lambda file: file["file_id"]):
        master = [
            row
            for row in master
            if row[1] not in {new_row[1] for new_row in file["rows"]}
        ] + file["rows"]
    assert_rows(deliveries.csv_validate_promote(spark, data_dir), master)


def test_contract_report(spark, data_dir, inspections):
    expected = [
        (
            file["file_id"],
            ",".join(sorted(set(INSPECTION_COLUMNS) - set(file["header"]))),
            sum(
                name not in INSPECTION_COLUMNS or name in file["header"][:n]
                for n, name in enumerate(file["header"])
            ),
            len(file["rows"]) + file["ragged"],
            file["ragged"],
            sum(row[1] is None for row in file["rows"]),
            passes(file),
        )
        for file in inspections
    ]
    assert_rows(deliveries.delivery_contract_report(spark, data_dir), expected)


def test_column_name_styles(spark, data_dir, inspections):
    expected = []
    for file in inspections:
        name_counts = Counter()
        for position, raw_name in enumerate(file["raw"], start=1):
            cleaned = names.clean_name(raw_name)
            name_counts[cleaned] += 1
            styles = names.snake_case(raw_name), (
                cleaned
                if name_counts[cleaned] == 1
                else f"{cleaned}_{name_counts[cleaned]}"
            )
            styles += raw_name.replace(" ", "_"), raw_name.upper().replace(".", "")
            expected.append((file["file_id"], position, raw_name, *styles))
    assert_rows(deliveries.column_name_styles(spark, data_dir), expected)


def test_workbook_typed_load(spark, data_dir, files):
    def parse_excel_date(text, is_number):
        return date(1899, 12, 30) + timedelta(int(float(text))) if is_number else None

    expected = []
    for file in files("invoices", ".xlsx"):
        first_sheet = next(iter(read_sheets(file["content"]).values()), {})
        for row_no, cells in first_sheet.items():
            if row_no > 1 and file["name"].endswith(".xlsx"):
                a, b, c, d, *text_cells = (
                    cells.get(column, EMPTY) for column in range(1, 10)
                )
                trimmed = [(text or "").strip(" ") or None for text, _ in text_cells]
                expected.append(
                    (
                        file["file_id"],
                        row_no,
                        parse_excel_date(*a),
                        number(b[0]),
                        parse_excel_date(*c),
                        number(d[0]),
                        *trimmed,
                    )
                )
    assert_rows(deliveries.workbook_typed_load(spark, data_dir), expected)


def test_workbook_all_sheets_load(spark, data_dir, files):
    expected = []
    for file in files("invoices", ".xlsx"):
        for sheet_name, rows in read_sheets(file["content"]).items():
            column_by_header = {
                text: column for column, (text, _) in reversed(rows.pop(1, {}).items())
            }
            for row_no, cells in rows.items():
                headers = ("Invoice No.", "Payee", "Amount Due", "Remarks", "Approver")
                invoice_no, payee, amount_due, *other_values = (
                    cells.get(column_by_header.get(header), EMPTY)[0]
                    for header in headers
                )
                expected.append(
                    (
                        file["file_id"],
                        sheet_name,
                        row_no,
                        invoice_no,
                        payee,
                        number(amount_due),
                        *other_values,
                    )
                )
    assert_rows(deliveries.workbook_all_sheets_load(spark, data_dir), expected)


def test_workbook_named_sheet_load(spark, data_dir, files):
    budgets = {
        file["file_id"]: read_sheets(file["content"]).get("Budget", {})
        for file in files("budgets", ".xlsx")
    }
    expected = [
        (file_id, row_no, column, header, cells[column][0])
        for file_id, rows in budgets.items()
        for row_no, cells in rows.items()
        for column, (header, _) in rows.get(5, {}).items()
        if row_no > 5 and column in cells and not header.startswith("Unnamed")
    ]
    assert_rows(deliveries.workbook_named_sheet_load(spark, data_dir), expected)


def test_geojson_load(spark, data_dir, files):
    def flatten_coordinates(coords):
        is_position = coords and not isinstance(coords[0], list)
        return (
            [coords]
            if is_position
            else [
                position for child in coords for position in flatten_coordinates(child)
            ]
        )

    expected = []
    for file in files("sites", ".geojson"):
        try:
            features = json.loads(file["content"] or "")["features"]
        except ValueError:
            continue
        for feature_no, feature in enumerate(features, start=1):
            properties = {
                snake(name): value
                for name, value in (feature.get("properties") or {}).items()
            }
            geometry = feature.get("geometry") or {}
            vertices = flatten_coordinates(geometry.get("coordinates", []))
            bbox = [
                agg_fn((v[axis] for v in vertices), default=None)
                for agg_fn in (min, max)
                for axis in (0, 1)
            ]
            attributes = (
                properties.get("site_name"),
                properties.get("zone_code"),
                geometry.get("type"),
                len(vertices),
            )
            expected.append((file["file_id"], feature_no, *attributes, *bbox))
    assert_rows(deliveries.geojson_delivery_load(spark, data_dir), expected)


def test_inferred_schema_load_reconciles_csv_row_counts(spark, data_dir, inspections):
    report_df = deliveries.delivery_guessed_types_load(spark, data_dir)
    expected_counts = {
        file["file_id"]: (len(file["raw"]), len(file["rows"]), file["ragged"])
        for file in inspections
    }
    inspections_df = report_df.where(report_df.file_id.isin(*expected_counts))
    counts_df = inspections_df.groupBy("file_id").max(
        "position", "row_count", "rejected_rows"
    )
    assert_rows(
        counts_df,
        [
            (file_id, *counts)
            for file_id, counts in expected_counts.items()
            if counts[0]
        ],
    )
    assert {"bigint", "double", "date", "string"} <= {
        row.data_type for row in report_df.collect()
    }


def expected_sheet_counts(file):
    """Return each sheet's number, name, read status, and total, staged and quarantined row counts."""
    extension = file["name"].lower().rpartition(".")[2]
    content = file["content"]
    if extension not in ("csv", "xlsx", "geojson") or not content:
        return [
            (
                0,
                None,
                (
                    "no_content"
                    if extension in ("csv", "xlsx", "geojson")
                    else "unsupported"
                ),
                0,
                0,
                0,
            )
        ]
    if extension == "csv":
        lines = [
            line
            for line in csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
            if line
        ]
        ragged_count = sum(len(line) != len(lines[0]) for line in lines)
        return [
            (0, None, "read", len(lines), len(lines[1:]) - ragged_count, ragged_count)
        ]
    if extension == "xlsx" and (sheets := read_sheets(content)):
        sheet_sizes = enumerate(
            ((name, len(rows)) for name, rows in sheets.items()), start=1
        )
        return [
            (sheet_no, name, "read", row_count, max(row_count - 1, 0), 0)
            for sheet_no, (name, row_count) in sheet_sizes
        ]
    try:
        row_count = len(json.loads(content)["features"])
    except ValueError:
        return [(0, None, "unreadable", 0, 0, 0)]
    return [(0, None, "read", row_count, row_count, 0)]


def test_delivery_row_counts_reconcile(spark, data_dir):
    sheets = [
        (file["file_id"], *sheet)
        for file in read_raw_rows(data_dir, "landing_files")
        for sheet in expected_sheet_counts(file)
    ]
    assert_rows(deliveries.delivery_row_reconcile(spark, data_dir), sheets)


def test_inferred_schema_load_reconciles_sheet_row_counts(spark, data_dir):
    sheets = [
        (file["file_id"], *sheet)
        for file in read_raw_rows(data_dir, "landing_files")
        for sheet in expected_sheet_counts(file)
    ]
    expected = [
        (file_id, sheet_no, staged_count)
        for file_id, sheet_no, _, _, total_count, staged_count, _ in sheets
        if sheet_no and total_count
    ]
    report_df = deliveries.delivery_guessed_types_load(spark, data_dir).where(
        "sheet_no > 0 AND position = 1"
    )
    assert any(sheet_no > 1 for _, sheet_no, _ in expected)
    assert_rows(report_df.select("file_id", "sheet_no", "row_count"), expected)
