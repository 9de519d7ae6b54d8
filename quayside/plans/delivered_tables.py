"""Load each delivered file and sheet into a separate table, for deliveries that have no declared schema yet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    lower,
    posexplode,
    regexp_replace,
    sha2,
    size,
    substring,
    when,
)

from quayside.functions.text import WINDOWS_1252
from quayside.operators.guessing import profile_grid_columns, with_table_types
from quayside.plans.database_loads import stage
from quayside.session import cached, run_concurrently
from quayside.sinks.datasets import write_dataset_parts
from quayside.sources.delivered import SHEET_KEY, delivered_grids, get_rejected_records
from quayside.sources.landing import file_stem
from quayside.warehouse import Feed, Table

LISTING_TABLE = "delivered_tables"


def _build_table_name() -> Column:
    """Build a table name from the file and sheet names, adding a hash of their ids since the names can repeat."""
    hash_suffix = substring(sha2(concat_ws(" ", *SHEET_KEY), 256), 1, 16)
    return lower(
        regexp_replace(
            concat_ws("_", file_stem(), "sheet_name", hash_suffix), r"\W+", "_"
        )
    )


def _aggregate_column_stats(parts_df: DataFrame) -> DataFrame:
    columns_df = parts_df.select(
        "*", posexplode(arrays_zip("column_names", "types", "null_counts"))
    )
    by_column = columns_df.groupBy(
        *SHEET_KEY,
        "table_name",
        (col("pos") + 1).alias("position"),
        col("col.column_names").alias("column_name"),
        col("col.types").alias("data_type"),
        "location",
    )
    return by_column.agg(
        F.sum("row_count").alias("row_count"),
        F.sum("col.null_counts").alias("null_count"),
        F.sum("rejected_rows").alias("rejected_rows"),
    )


def load_each_file(
    files: DataFrame, feed: Feed, folder: str, *, encoding: str = WINDOWS_1252
) -> Table:
    """Load each CSV file and workbook sheet into a separate table, inferring its schema from all of its values.

    The tables are written in parallel as Parquet datasets in ``folder``, with large ones split into parts. Returns the
    staging table 'delivered_tables', which lists their names and columns; use ``stage_delivered`` to add selected
    tables to the catalog. Ragged records, unread files and empty sheets are recorded in its quarantine table.
    """
    metadata_columns = {
        "table_name": _build_table_name(),
        "part_no": expr("nvl(get(records, 0).row_no, 0)"),
        "row_count": size("records"),
        "rejected_rows": size("rejected"),
        "problem": coalesce("problem", when(size("header") == 0, "empty")),
    }
    with cached(
        profile_grid_columns(
            delivered_grids(files, encoding).withColumns(metadata_columns)
        )
    ) as profiled_df:
        feed.quarantine(LISTING_TABLE).overwrite(get_rejected_records(profiled_df))
        parts_df = write_dataset_parts(
            with_table_types(profiled_df.where("problem IS NULL").drop("rejected")),
            folder,
        )
    return stage(_aggregate_column_stats(parts_df), feed, LISTING_TABLE)


def stage_delivered(feed: Feed, tables: Sequence[str]) -> list[Table]:
    """Stage selected tables listed by ``load_each_file`` so they can be validated and promoted."""
    spark = feed.warehouse.spark
    listing_df = (
        feed.staging(LISTING_TABLE).read().where(col("table_name").isin(*tables))
    )
    locations = dict(listing_df.select("table_name", "location").distinct().collect())
    if unknown_tables := set(tables) - set(locations):
        raise LookupError(
            f"{sorted(unknown_tables)} are not among the delivered tables"
        )
    return run_concurrently(
        spark,
        lambda table: stage(spark.read.parquet(locations[table]), feed, table),
        tables,
    )
