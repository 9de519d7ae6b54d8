"""Jobs that ingest delivered files: inspections as CSV, invoices and budgets as workbooks, and sites as GeoJSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.functions.geometry import extract_positions
from quayside.functions.names import column_named
from quayside.functions.numbers import decimal_number
from quayside.jobs import raw
from quayside.operators.columns import explode_header_name_styles, with_computed_columns
from quayside.operators.grids import check_files, explode_named_cells
from quayside.operators.ordering import get_latest_files
from quayside.plans import file_loads
from quayside.plans.delivered_tables import load_each_file
from quayside.plans.reconciled_loads import load_reconciled
from quayside.session import new_scratch_dir
from quayside.sources.csv_files import parse_csv_grids, parse_csv_headers
from quayside.sources.landing import has_extension, find_duplicate_files
from quayside.sources.workbooks import ALL_SHEETS
from quayside.streaming.loads import csv_stream, get_file_log_table

INSPECTION_COLUMNS = [
    "inspection_id",
    "facility_name",
    "inspect_date",
    "score",
    "result",
    "comments",
]
INVOICE_TYPES = {
    "invoice_date": "date",
    "amount_due": "numeric",
    "paid_date": "date",
    "amount_paid": "numeric",
    "payee": "text",
    "invoice_no": "text",
    "fund": "text",
    "cost_center": "text",
    "remarks": "text",
}


def _files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return raw.read(spark, data_dir, "landing_files").where(col("folder") == folder)


def csv_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the well-formed records from all inspection files."""
    files = _files(spark, data_dir, "inspections")
    feed = raw.create_feed(spark, "files")
    staging = file_loads.load_csv(
        files, feed, "inspections", expected=INSPECTION_COLUMNS
    )
    return staging.read().select("file_id", *INSPECTION_COLUMNS)


def csv_validate_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject inspection files that violate the schema contract, upsert the rest by ID, and return the master table."""
    files = _files(spark, data_dir, "inspections")
    feed = raw.create_feed(spark, "files")
    return file_loads.promote_valid_csv(
        files, feed, "inspections", INSPECTION_COLUMNS, "inspection_id"
    ).read()


def delivery_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift, malformed records and missing IDs for each inspection file."""
    grids = parse_csv_grids(
        _files(spark, data_dir, "inspections").where(has_extension("csv"))
    )
    return check_files(grids, ["file_id"], INSPECTION_COLUMNS, "inspection_id")


def column_name_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inspection file's column headers in all four naming styles."""
    files = _files(spark, data_dir, "inspections").where(has_extension("csv"))
    return explode_header_name_styles(parse_csv_headers(files), ["file_id"])


def stream_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each inspection file once as it arrives and return the file log."""
    files = raw.read_stream(spark, data_dir, "landing_files").where(
        "folder = 'inspections'"
    )
    feed = raw.create_feed(spark, "files")
    csv_stream(
        files,
        feed,
        "inspections",
        raw.create_stream_run(spark),
        expected=INSPECTION_COLUMNS,
    ).awaitTermination()
    return get_file_log_table(feed, "inspections").read()


def workbook_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the first sheet of every invoice workbook, casting its nine columns by position."""
    files = _files(spark, data_dir, "invoices")
    feed = raw.create_feed(spark, "files")
    staging = file_loads.load_typed_sheets(
        files, feed, "invoices", list(INVOICE_TYPES.values())
    )
    return staging.read().toDF("file_id", "row_no", *INVOICE_TYPES)


def workbook_all_sheets_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every sheet of every invoice workbook, matching columns by header."""
    files = _files(spark, data_dir, "invoices")
    feed = raw.create_feed(spark, "files")
    column_mapping = {
        "Invoice No.": "invoice_no",
        "Payee": "payee",
        "Amount Due": "amount_due",
        "Remarks": "remarks",
        "Approver": "approver",
    }
    file_loads.load_sheets(
        files, feed, "invoices", sheet=ALL_SHEETS, expected=list(column_mapping)
    )
    columns = [
        column_named(header).alias(name) for header, name in column_mapping.items()
    ]
    invoices = (
        feed.staging("invoices")
        .read()
        .select("file_id", "sheet_name", "row_no", *columns)
    )
    return invoices.withColumn("amount_due", decimal_number(col("amount_due")))


def workbook_named_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the 'Budget' sheet of every budget workbook, skipping the first four rows, and return the loaded cells."""
    files = _files(spark, data_dir, "budgets")
    feed = raw.create_feed(spark, "files")
    sheets = file_loads.load_sheets(
        files, feed, "budgets", sheet="Budget", skip=4, drop_unnamed=True
    )
    return explode_named_cells(sheets, ["file_id"])


def geojson_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the features from all site files and return each with its vertex count and bounding box."""
    files = _files(spark, data_dir, "sites")
    feed = raw.create_feed(spark, "files")
    sites = file_loads.load_geojson(
        files, feed, "sites", expected=["site_name", "zone_code"]
    ).read()
    return with_computed_columns(
        sites, vertices=extract_positions(col("geometry"))
    ).selectExpr(
        "file_id",
        "feature_no",
        "site_name",
        "zone_code",
        "geometry.type AS geometry_type",
        "size(vertices) AS vertex_count",
        "array_min(transform(vertices, v -> v[0])) AS min_lon",
        "array_min(transform(vertices, v -> v[1])) AS min_lat",
        "array_max(transform(vertices, v -> v[0])) AS max_lon",
        "array_max(transform(vertices, v -> v[1])) AS max_lat",
    )


def delivery_guessed_types_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered CSV file and sheet into its own table and list the columns with their inferred types."""
    files = raw.read(spark, data_dir, "landing_files")
    feed = raw.create_feed(spark, "files")
    return load_each_file(files, feed, new_scratch_dir(spark)).read().drop("location")


def delivery_row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files and reconcile row counts per file and sheet against header, staged and quarantined rows."""
    files = raw.read(spark, data_dir, "landing_files")
    feed = raw.create_feed(spark, "files")
    return load_reconciled(files, feed, "deliveries").read().drop("header_rows")


def latest_matching_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 latest inspection files and the 10 latest files overall."""
    files = raw.read(spark, data_dir, "landing_files")
    matching_files = get_latest_files(files, 50, "Inspections").select(
        lit("matching").alias("list_name"), "*"
    )
    return matching_files.union(get_latest_files(files, 10).select(lit("all"), "*"))


LATEST_FILES_SQL = """
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY created_at DESC NULLS LAST, file_id)::INT AS position,
       file_id, name, created_at
FROM landing_files, (VALUES ('matching', 'Inspections', 50), ('all', '', 10)) lists(list_name, part, size)
WHERE contains(name, part) QUALIFY position <= size"""


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that are byte-identical to an earlier delivery and would create duplicate rows in an append load."""
    return find_duplicate_files(raw.read(spark, data_dir, "landing_files"))


RESENT_FILES_SQL = """
SELECT file_id, folder, name, min(file_id) OVER (PARTITION BY folder, content) AS first_file_id
FROM landing_files WHERE octet_length(content) > 0 QUALIFY file_id > first_file_id"""

JOBS = (
    csv_delivery_load,
    csv_validate_promote,
    delivery_contract_report,
    column_name_styles,
    stream_csv_deliveries,
    workbook_typed_load,
    workbook_all_sheets_load,
    workbook_named_sheet_load,
    geojson_delivery_load,
    delivery_guessed_types_load,
    delivery_row_reconcile,
    latest_matching_files,
    resent_deliveries,
)
