"""Parse delivered files of all supported formats into string grids and report unreadable input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    greatest,
    inline,
    isnull,
    length,
    lit,
    nvl,
    when,
    zeroifnull,
    zip_with,
)

from quayside.functions.json_values import json_length
from quayside.operators import grids
from quayside.operators.columns import union_by_name, with_computed_columns
from quayside.sources.csv_files import parse_csv_grids, record_count
from quayside.sources.geojson import extract_feature_json, decode_geojson_files
from quayside.sources.landing import has_extension
from quayside.sources.workbooks import (
    ALL_SHEETS,
    count_non_empty_rows,
    parse_sheet_grids,
)

# Composite key of a sheet. A file that is not a workbook is treated as a single sheet numbered 0.
SHEET_KEY = ["file_id", "sheet_no"]


def _parse_csv(files: DataFrame, encoding: str) -> DataFrame:
    parsed_df = parse_csv_grids(files, encoding, snake_case=False)
    return grids.drop_ragged_records(parsed_df.withColumn("rejected", grids.ragged()))


def _parse_sheets(files: DataFrame) -> DataFrame:
    sheets = grids.with_dates_as_text(parse_sheet_grids(files, ALL_SHEETS, skip=None))
    # Pad the header to the widest record so that cells beyond it also get columns.
    max_width = F.expr("nvl(array_max(transform(records, r -> size(r.fields))), 0)")
    return sheets.withColumn(
        "header", zip_with("header", array_repeat(lit(""), max_width), nvl)
    )


def _parse_features(files: DataFrame) -> DataFrame:
    parsed_df = with_computed_columns(
        decode_geojson_files(files),
        features=when(isnull("problem"), extract_feature_json(col("text"))),
    )
    records_expr = "transform(features, (feature, place) -> named_struct('row_no', place + 1, 'fields', array(feature)))"
    return parsed_df.selectExpr(
        "file_id", "name", "problem", f"{records_expr} AS records"
    )


def delivered_grids(
    files: DataFrame, encoding: str, *, with_geojson: bool = False
) -> DataFrame:
    """Return at least one grid per file and per sheet, using the first non-empty row as the header.

    Each grid has a ``sheet_no``, ``sheet_name``, ``records`` and ``rejected`` records. Its ``outcome`` is 'read' on
    success; otherwise it is 'unsupported', 'no_content' or 'unreadable', with a ``problem`` and no records.
    """
    files, has_content = (
        files.select("file_id", "name", "content"),
        zeroifnull(length("content")) > 0,
    )
    parsers = {"csv": lambda df: _parse_csv(df, encoding), "xlsx": _parse_sheets}
    if with_geojson:
        parsers["geojson"] = _parse_features
    parsed_dfs = [
        parser(files.where(has_extension(extension) & has_content))
        for extension, parser in parsers.items()
    ]
    is_supported = greatest(*map(has_extension, parsers))
    skipped_df = files.where(~(is_supported & has_content)).select(
        "file_id",
        "name",
        when(is_supported, "no_content").otherwise("unsupported").alias("outcome"),
        when(is_supported, "empty").otherwise("unsupported extension").alias("problem"),
    )
    defaults = {
        "sheet_no": "nvl(sheet_no, 0)",
        "rejected": "nvl(rejected, array())",
        "outcome": "nvl(outcome, nvl2(problem, 'unreadable', 'read'))",
    }
    return union_by_name([*parsed_dfs, skipped_df]).withColumns(
        {name: F.expr(expr) for name, expr in defaults.items()}
    )


def found_rows(files: DataFrame, encoding: str) -> DataFrame:
    """Count ``found_rows`` per readable file or sheet, including the header, without building grids."""
    collections = decode_geojson_files(files.where(has_extension("geojson"))).where(
        "problem IS NULL"
    )
    feature_counts = collections.select(
        "file_id", lit(0), json_length(col("text"), ["features"])
    )
    csv_counts = files.where(has_extension("csv")).select(
        "file_id", lit(0), record_count(col("content"), encoding)
    )
    return (
        count_non_empty_rows(files.where(has_extension("xlsx")))
        .union(csv_counts)
        .union(feature_counts)
    )


def get_rejected_records(grids_df: DataFrame) -> DataFrame:
    """Return rows to quarantine: rejected records with ``row_no`` and ``fields``, and unread files with both null."""
    source_columns = [*SHEET_KEY, "name"]
    rejected_df = grids_df.select(
        *source_columns, lit("ragged record").alias("problem"), inline("rejected")
    )
    return union_by_name(
        [
            rejected_df,
            grids_df.where("problem IS NOT NULL").select(*source_columns, "problem"),
        ]
    )
