"""Loads from source databases into the staging zone. Each overwrites its staging table without changing the master."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, substring_index

from quayside.functions.names import column_named
from quayside.functions.text import WINDOWS_1252
from quayside.operators.columns import (
    drop_columns_matching,
    move_long_text_last,
    rename_columns,
)
from quayside.operators.convert import add_calendar_date, reencode_text
from quayside.operators.incremental import IncrementalFilter, Mark
from quayside.operators.key_ranges import RANGE_NO
from quayside.session import run_concurrently
from quayside.sources.databases import Database, fill_placeholder
from quayside.warehouse import SLICE_COLUMN, Feed, Table, assign_slices_by_task


def extract(
    source: Database,
    feed: Feed,
    table: str,
    increment: IncrementalFilter | None = None,
    query: str | None = None,
    initial_value: object = None,
) -> DataFrame:
    """Read a source table in full, incrementally from the master's high-water mark, or with a custom query.

    The query's VALUE placeholder is replaced with the high-water mark, or ``initial_value`` if the master has none yet.
    """
    master = feed.master(table)
    watermark = increment.mark(master.read()) if increment and master.exists() else None
    if query is None:
        return (
            source.increment(table, increment, watermark)
            if watermark
            else source.table(table)
        )
    if watermark is None and initial_value is not None:
        watermark = Mark.from_value(initial_value)
    return source.query(
        fill_placeholder(query, source.literal(watermark) if watermark else None), table
    )


def stage(
    rows: DataFrame,
    feed: Feed,
    table: str,
    long_text: Collection[str] = (),
    mode: str = "overwrite",
) -> Table:
    """Write a staging table, with the long-text columns last."""
    staging = feed.staging(table)
    staging.write(move_long_text_last(rows, long_text), mode)
    return staging


def load_tables(
    source: Database,
    feed: Feed,
    tables: Sequence[str],
    *,
    increment: IncrementalFilter | None = None,
    long_text: Collection[str] = (),
    drop_matching: str | None = None,
) -> list[Table]:
    """Stage tables in full or, if ``increment`` is given, incrementally from each master's high-water mark.

    Columns whose name contains a match for the regular expression ``drop_matching`` are not read.
    """
    if len(set(map(feed.table_name, tables))) < len(tables):
        raise ValueError(f"Two of {list(tables)} would be staged under the same name")

    def load_table(table: str) -> Table:
        df = extract(source, feed, table, increment)
        return stage(
            drop_columns_matching(df, drop_matching) if drop_matching else df,
            feed,
            table,
            long_text,
        )

    return run_concurrently(feed.warehouse.spark, load_table, tables)


def load_in_ranges(
    source: Database,
    feed: Feed,
    table: str,
    key: str,
    *,
    ranges: int = 16,
    long_text: Collection[str] = (),
) -> Table:
    """Stage a table with sparse, skewed or string keys, reading it in key ranges of roughly equal row count.

    Boundaries are computed by the source database. No multi-key range exceeds twice the mean row count, and null keys
    are read separately. Each read writes its own slices, so a master built from this table is also partitioned by key.
    """
    sliced_df = assign_slices_by_task(source.in_ranges(table, key, ranges))
    return stage(
        sliced_df.withColumn(SLICE_COLUMN, concat_ws("-", SLICE_COLUMN, RANGE_NO)).drop(
            RANGE_NO
        ),
        feed,
        table,
        long_text,
    )


def count_keys_by_range(staging: Table, key: str) -> DataFrame:
    """Return the ``row_count`` per ``key_text`` and ``range_no`` for a table staged by ``load_in_ranges``."""
    range_no = substring_index(SLICE_COLUMN, "-", -1).cast("int").alias("range_no")
    counts_df = (
        staging.read_with_slices()
        .groupBy(column_named(key).cast("string").alias("key_text"), range_no)
        .count()
    )
    return counts_df.selectExpr("key_text", "count AS row_count", "range_no")


def load_query(
    source: Database,
    feed: Feed,
    table: str,
    query: str,
    *,
    increment: IncrementalFilter | None = None,
    initial_value: object = None,
    long_text: Collection[str] = (),
) -> Table:
    """Run a query on the source database and stage the result."""
    return stage(
        extract(source, feed, table, increment, query, initial_value),
        feed,
        table,
        long_text,
    )


def load_reencoded(
    source: Database,
    feed: Feed,
    table: str,
    *,
    encoding: str = WINDOWS_1252,
    increment: IncrementalFilter | None = None,
    query: str | None = None,
    initial_value: object = None,
    long_text: Collection[str] = (),
) -> Table:
    """Stage a table, decoding text from a legacy encoding and replacing spaces in column names with underscores."""
    df = reencode_text(
        extract(source, feed, table, increment, query, initial_value), encoding
    )
    return stage(rename_columns(df, "underscore"), feed, table, long_text)


def load_with_day_numbers(
    source: Database,
    feed: Feed,
    table: str,
    *,
    increment: IncrementalFilter | None = None,
    day_number: str | None = None,
    query: str | None = None,
    initial_value: object = None,
) -> Table:
    """Stage a table, adding a calendar ``date`` derived from a CYYDDD column (by default the incremental column)."""
    if not (day_number or increment):
        raise ValueError("Name the column of day numbers, or an increment on it")
    df = extract(source, feed, table, increment, query, initial_value)
    return stage(add_calendar_date(df, day_number or increment.column), feed, table)
