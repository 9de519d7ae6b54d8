"""Occasional table maintenance: backfill missed rows, cluster by key and compact small files."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quayside.operators.incremental import find_unsynced_rows
from quayside.plans.database_loads import stage
from quayside.plans.promotion import MergeKey
from quayside.plans.upserts import range_partition_by_keys
from quayside.sources.databases import Database
from quayside.warehouse import KEPT, SLICE_COLUMN, STAGING, Feed, Table, get_slice_sizes

TARGET_FILE_BYTES = 128 << 20


def load_overdue(
    source: Database, feed: Feed, table: str, key: MergeKey, updated: str
) -> Table:
    """Stage the latest source rows for each key that is missing or stale in the master table.

    Incremental loads miss rows that arrive late, tie with the watermark or have a null timestamp. Promoting this
    staging table by key backfills those rows and never replaces a newer version with an older one.
    """
    if key.ignore_case:
        raise ValueError(
            "Overdue rows are found only for keys that are compared exactly"
        )
    source_df = source.table(table)
    unsynced_df = find_unsynced_rows(
        key.computed_in(source_df), feed.master(table).read(), key.columns, updated
    )
    return stage(unsynced_df.to(source_df.schema), feed, table)


def _read_for_rewrite(table: Table) -> DataFrame:
    if table.zone == STAGING:
        raise ValueError(
            "A promotion would take the rewritten rows of a staging table for new ones"
        )
    return table.read_with_slices().withColumn(KEPT, lit(True))


def sort_by_key(table: Table, keys: Sequence[str]) -> None:
    """Atomically rewrite a table, range-partitioned by key, so that upserts touch fewer slices.

    Upserts already sort the slices they touch. This does that work up front and also merges the overlapping key
    ranges left by repeated loads. It must not run concurrently with a stream that writes to the table.
    """
    existing_df = _read_for_rewrite(table)
    slice_names = [
        name for (name,) in existing_df.select(SLICE_COLUMN).distinct().collect()
    ]
    table.append(
        range_partition_by_keys(existing_df.drop(SLICE_COLUMN), keys),
        replacing=slice_names,
    )


def compact(table: Table, file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Atomically compact the small files left by frequent appends and return the number of files replaced.

    Slices whose files are already large enough are not rewritten. Like any write, this must not run concurrently with
    a stream that writes to the table.
    """
    existing_df = _read_for_rewrite(table)
    slices_to_compact = (
        get_slice_sizes(existing_df)
        .where(col("bytes") / col("files") < file_bytes / 4)
        .collect()
    )
    files_before = sum(row.files for row in slices_to_compact)
    files_after = math.ceil(sum(row.bytes for row in slices_to_compact) / file_bytes)
    if files_after >= files_before:
        return 0
    slice_names = [row[SLICE_COLUMN] for row in slices_to_compact]
    table.append(
        existing_df.where(col(SLICE_COLUMN).isin(slice_names))
        .drop(SLICE_COLUMN)
        .coalesce(files_after),
        replacing=slice_names,
    )
    return files_before
