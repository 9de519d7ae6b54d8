"""File exports. The export name defaults to the lowercase table name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, lit

from quayside.functions.names import column_named, deduplicate_names
from quayside.operators.boundaries import with_state_names
from quayside.operators.columns import rename_columns, select_where
from quayside.operators.ordering import with_row_numbers
from quayside.sinks.csv_files import CsvExport, write_csv
from quayside.sinks.geojson import to_point_features, write_geojson
from quayside.sinks.workbooks import write_workbooks
from quayside.sources.databases import Database


def export_csv(
    source: Database,
    table: str,
    folder: str,
    *,
    name: str | None = None,
    query: str | None = None,
    columns: Sequence[str] = ("*",),
    where: str | None = None,
    blank_nulls: bool = False,
    snake_case: bool = False,
    row_numbers: bool = False,
) -> CsvExport:
    """Export a table, a subset of it or a query result to CSV. Nulls are written as NA unless ``blank_nulls`` is set.

    ``row_numbers`` prepends a ``row_no`` column, ordered by all columns from left to right, ascending with nulls last.
    """
    df = select_where(
        source.query(query, table) if query else source.table(table), columns, where
    )
    if snake_case:
        df = rename_columns(df, "snake")
    if row_numbers:
        sort_order = [column_named(column).asc_nulls_last() for column in df.columns]
        df = with_row_numbers(
            df, sort_order, *deduplicate_names(["row_no"], taken=df.columns)
        )
    return write_csv(df, folder, name or table.lower(), "" if blank_nulls else "NA")


def export_to_folder(
    source: Database,
    table: str,
    folder: str,
    *,
    name: str | None = None,
    file_format: str = "excel",
    sheet_name: str = "Sheet 1",
    columns: Sequence[str] = ("*",),
    split_by: str | None = None,
    overwrite: bool = True,
) -> None:
    """Export a table to a shared folder as 'excel' workbooks or 'csv' files.

    With ``split_by``, each value of that column is written to a workbook named '{name}_{value}', and nulls to
    '{name}_none'. CSV files are split and named in the same way.
    """
    if file_format not in ("excel", "csv"):
        raise ValueError(f"The format must be 'excel' or 'csv', not {file_format!r}")
    name = name or table.lower()
    suffix = (
        [coalesce(column_named(split_by).cast("string"), lit("none"))]
        if split_by
        else []
    )
    df = source.table(table).select(
        *map(expr, columns), concat_ws("_", lit(name), *suffix).alias("workbook")
    )
    if file_format == "excel":
        write_workbooks(
            df, folder, export=name, sheet_name=sheet_name, overwrite=overwrite
        )
    elif split_by:
        write_csv(df, folder, name, overwrite=overwrite, named_by="workbook")
    else:
        write_csv(df.drop("workbook"), folder, name, overwrite=overwrite)


def export_points(
    source: Database,
    table: str,
    folder: str,
    *,
    name: str | None = None,
    coordinates: Sequence[str] = ("longitude", "latitude"),
    columns: Sequence[str] = ("*",),
    snake_case: bool = False,
) -> list[str]:
    """Export rows that have coordinates as GeoJSON points, with other columns as properties. Returns the file paths."""
    features_df = to_point_features(
        select_where(source.table(table), columns), *coordinates, snake_case
    )
    return write_geojson(features_df, folder, name or table.lower())


def export_boundaries(
    features: DataFrame, area_codes: DataFrame, folder: str, name: str = "counties"
) -> list[str]:
    """Write county boundaries as GeoJSON with STATE_NAME added and ``shape_id`` as id. Returns the file paths."""
    return write_geojson(
        with_state_names(features, area_codes), folder, name, feature_id="shape_id"
    )
