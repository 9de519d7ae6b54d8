"""Jobs that export tables to files. Each job reads its output back and returns the rows a consumer would see."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from quayside.jobs import raw
from quayside.plans.exports import export_csv, export_points, export_to_folder
from quayside.session import new_scratch_dir
from quayside.sinks.workbooks import read_workbooks
from quayside.sources.geojson import read_feature_lines


def csv_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export service request notes as CSV with row numbers and NA for nulls."""
    source = raw.database(spark, data_dir, "service_requests")
    folder = new_scratch_dir(spark)
    columns = ["request_id", "load_no", "updated_at", "dept", "notes"]
    return export_csv(
        source, "service_requests", folder, columns=columns, row_numbers=True
    ).read(spark)


NUMBERED_NOTES_SQL = """
SELECT row_number() OVER (ORDER BY request_id, load_no, updated_at, r.dept, r.notes) AS row_no,
       request_id, load_no, updated_at, nullif(dept, 'NA') AS dept, nullif(notes, 'NA') AS notes
FROM service_requests r"""


def csv_query_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export closed and reopened requests as CSV with snake_case headers and empty strings for nulls."""
    source = raw.database(spark, data_dir, "service_requests")
    folder = new_scratch_dir(spark)
    query = """
        SELECT request_id AS RequestID, dept AS `Dept Name`, is_urgent AS isUrgent, zip AS `ZIP.Code`,
               notes AS `Case Notes`
        FROM service_requests WHERE status IN ('closed', 'reopened') AND dept IS NOT NULL"""
    return export_csv(
        source,
        "service_requests",
        folder,
        query=query,
        blank_nulls=True,
        snake_case=True,
    ).read(spark)


CLOSED_CASES_SQL = """
SELECT request_id, nullif(dept, '') AS dept_name, is_urgent, nullif(zip, '') AS zip_code,
       nullif(notes, '') AS case_notes
FROM service_requests WHERE status IN ('closed', 'reopened') AND dept IS NOT NULL"""


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export timecards as one workbook per cost center."""
    source = raw.database(spark, data_dir, "timecards")
    folder = new_scratch_dir(spark)
    columns = [
        "card_id",
        "line_no",
        "employee_id",
        "date_worked",
        "pay_type",
        "hours_worked",
        "amount",
    ]
    export_to_folder(
        source, "timecards", folder, columns=columns, split_by="cost_center"
    )
    return read_workbooks(
        spark, folder, source.table("timecards").select(*columns).schema
    )


WORKBOOK_ROWS_SQL = """
SELECT 'timecards_' || coalesce(cost_center::VARCHAR, 'none') AS workbook, card_id, line_no, employee_id, date_worked,
       nullif(pay_type, '') AS pay_type, hours_worked, amount
FROM timecards"""


def geojson_point_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export requests that have coordinates as GeoJSON points."""
    source = raw.database(spark, data_dir, "service_requests")
    folder = new_scratch_dir(spark)
    properties = ["request_id", "load_no", "dept", "category", "is_urgent", "notes"]
    paths = export_points(
        source,
        "service_requests",
        folder,
        columns=[*properties, "longitude", "latitude"],
    )
    features = read_feature_lines(
        spark,
        paths,
        source.table("service_requests").select(*properties).schema.toDDL(),
    )
    coords = from_json("geometry.coordinates", "array<double>")
    return features.select(
        col("geometry.type").alias("geometry_type"),
        coords[0].alias("x"),
        coords[1].alias("y"),
        "properties.*",
    )


GEOLOCATED_REQUESTS_SQL = """
SELECT 'Point' AS geometry_type, longitude AS x, latitude AS y, request_id, load_no, dept, category, is_urgent, notes
FROM service_requests WHERE isfinite(longitude) AND isfinite(latitude)"""

JOBS = (csv_table_export, csv_query_export, workbook_export, geojson_point_export)
