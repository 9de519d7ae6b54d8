"""Schemas and helpers for the agency's raw tables, each stored as ``{name}.parquet`` in one directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.operators.columns import conform_to_schema, union_by_name
from quayside.session import new_scratch_dir, create_small_dataframe
from quayside.sources.databases import NamedFrames
from quayside.sources.file_streams import create_file_stream_reader
from quayside.streaming.batches import StreamConfig
from quayside.warehouse import Feed, Table, Warehouse

SCHEMAS = {
    "service_requests": """
        request_id bigint, load_no int, updated_at timestamp_ntz, parcel_id bigint, dept string, category string,
        status string, notes string, num string, street string, city string, state string, zip string,
        opened_text string, closed_text string, due_text string, priority int, is_urgent boolean,
        longitude double, latitude double""",
    "timecards": """
        card_id bigint, line_no int, load_no int, employee_id bigint, date_worked date, pay_type string,
        hours_worked decimal(6,2), amount decimal(12,2), cost_center int, period_end date, posted_jul int,
        approved_at timestamp, memo binary""",
    "address_points": "point_id bigint, address string, longitude double, latitude double",
    "geocoder_replies": "reply_id bigint, address string, status int, body string",
    "county_shapes": "shape_id bigint, feature string",
    "area_codes": """
        summary_level string, state_code string, county_code string, subdivision_code string, place_code string,
        city_code string, area_name string""",
    "feature_pages": """
        response_id bigint, layer string, pull_no int, page_offset int, page_limit int, status int, body string""",
    "portal_pages": """
        response_id bigint, api string, resource string, page_offset int, page_limit int, status int, body string""",
    "catalog_pages": "response_id bigint, kind string, parent string, page_token string, status int, body string",
    "flagged_columns": """
        table_title string, column_title string, catalog_object string, resource_type string, collection_name string,
        steward string, steward_email string""",
    "steward_ledger": "steward string, steward_email string",
    "landing_files": "file_id bigint, folder string, name string, created_at timestamp_ntz, content binary",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table as a stream. The braces make the path a glob, so it can match a file or a directory."""
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[table])
        .parquet(f"{data_dir}/{{{table}}}.parquet")
    )


def database(spark: SparkSession, data_dir: str, *tables: str) -> NamedFrames:
    """Expose raw tables as a source database."""
    return NamedFrames({table: read(spark, data_dir, table) for table in tables})


def create_feed(spark: SparkSession, source: str = "ops") -> Feed:
    """Create a feed for the public works department in a new scratch warehouse."""
    return Feed(Warehouse.scratch(spark), "works", source)


def create_stream_run(spark: SparkSession) -> StreamConfig:
    """Create the config for a fresh streaming run that processes all available input and stops."""
    return StreamConfig(new_scratch_dir(spark))


def read_table_or_empty(table: Table, schema: str) -> DataFrame:
    """Read a table conformed to a DDL schema, or return an empty DataFrame if the table was never written."""
    return (
        conform_to_schema(table.read(), schema)
        if table.exists()
        else create_small_dataframe(table.spark, [], schema)
    )


def union_table_reports(
    tables: Sequence[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    """Build a report for each table and union the results with a leading ``table_name`` column."""
    return union_by_name(
        [
            build_report(table).select(lit(table).alias("table_name"), "*")
            for table in tables
        ]
    )


def latest_valid_response_sql(responses: str, request_key: str) -> str:
    """Build DuckDB SQL that selects each request's latest response with status 200 and valid JSON."""
    return f"""SELECT * FROM (SELECT * FROM {responses}) WHERE status = 200 AND json_valid(body)
        QUALIFY row_number() OVER (PARTITION BY {request_key} ORDER BY response_id DESC) = 1"""


def styled_time_sql(text: str) -> str:
    """Build DuckDB SQL that parses a string in SQL Server date style 121 as a timestamp."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') AND trim({text}, ' ') NOT LIKE '0000%'
        THEN try_cast(trim({text}, ' ') AS TIMESTAMP) END"""


def julian_date_sql(julian_expr: str) -> str:
    """Build DuckDB SQL that converts a CYYDDD Julian date to a calendar date."""
    date_expr = (
        f"make_date(1900 + {julian_expr} // 1000, 1, 1) + ({julian_expr} % 1000 - 1)"
    )
    return f"""CASE WHEN {julian_expr} BETWEEN 1 AND 999999
        THEN CASE WHEN year({date_expr}) = 1900 + {julian_expr} // 1000 THEN {date_expr} END END"""
