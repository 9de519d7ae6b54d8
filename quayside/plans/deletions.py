"""Propagate hard deletes from a source, which a high-water mark cannot detect.

Rows to delete are staged first. One step then removes them from the master and records the staging table as applied,
and another appends them to the archive. A failure at any point therefore neither loses rows nor archives them twice.
If a run fails before updating the master, the next run queries the source again and keeps any key that has reappeared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from quayside.errors import CheckFailed
from quayside.functions.names import column_named
from quayside.operators.joins import all_keys_not_null, count_by_side
from quayside.operators.key_sets import KeySet
from quayside.plans.promotion import MergeKey, apply_staging, is_applied
from quayside.plans.upserts import replace_keys
from quayside.session import checkpoint_with_metric
from quayside.sources.databases import Database
from quayside.warehouse import Feed, Table

_ARCHIVE_SUFFIX = "swept"


def get_deleted_rows_table(feed: Feed, table: str) -> Table:
    """Return the archive table for rows that ``sweep_deletions`` has removed from a master."""
    return feed.master(table).beside(_ARCHIVE_SUFFIX)


def _find_deleted_keys(
    source_df: DataFrame, master: Table, key: MergeKey
) -> tuple[DataFrame, int]:
    """Return the master keys missing from the source and their total row count. Only distinct keys are shuffled."""
    key_columns = list(map(column_named, key.columns))
    source_keys_df = master.fitted(key.computed_in(source_df).select(*key_columns))
    counts_df = count_by_side(
        master.read().where(all_keys_not_null(key.columns)), source_keys_df, key.columns
    )
    return checkpoint_with_metric(
        counts_df.where("side = 'left_only'"), zeroifnull(F.sum("left_rows"))
    )


def _archive(staging: Table, master: Table, archive: Table) -> None:
    """Archive the staged rows if their deletion was applied to the master. Drop the staging table either way."""
    if staging.exists() and is_applied(staging, master):
        archive.add_columns(staging.read())
        apply_staging(staging, archive, None, replace=False)
    staging.drop()


def sweep_deletions(
    source: Database, feed: Feed, table: str, key: MergeKey, *, max_share: float = 0.1
) -> int:
    """Move master rows whose key is no longer in the source to the archive (see ``get_deleted_rows_table``).

    Only the key is read from the source. Rows with a null key are kept, since they cannot be matched to the source. If
    more than ``max_share`` of the master's rows would be deleted, the source is more likely being reloaded than purged,
    so the task fails with the master unchanged. Like any write, this must not overlap with a stream into the table.

    Returns the number of deleted rows detected by this run.
    """
    if key.ignore_case:
        raise ValueError("Deletions are found only for keys that are compared exactly")
    master = feed.master(table)
    staging = feed.staging(table).beside(_ARCHIVE_SUFFIX)
    archive = get_deleted_rows_table(feed, table)
    if not master.exists():
        return 0
    master.tidy()
    _archive(staging, master, archive)
    deleted_keys_df, deleted_count = _find_deleted_keys(
        source.table(table), master, key
    )
    if deleted_count > max_share * master.row_count():
        raise CheckFailed(
            f"{deleted_count} of the {master.row_count()} rows of {master} are gone, over {max_share:.1%}"
        )
    if deleted_count:
        keys_to_delete = KeySet(deleted_keys_df, key.columns)
        staging.overwrite(keys_to_delete.matching(master.read()))
        replace_keys(
            master,
            keys_to_delete,
            master.read().limit(0),
            key.columns,
            staging.as_change(),
        )
        _archive(staging, master, archive)
    return deleted_count
