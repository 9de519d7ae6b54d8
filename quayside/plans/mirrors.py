"""Validate replicas against their sources and sync them by applying differences instead of a full reload."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quayside.errors import CheckFailed
from quayside.functions.names import column_named
from quayside.operators.columns import rename_columns
from quayside.operators.differences import BUCKETS, find_differing_keys
from quayside.operators.key_sets import KeySet
from quayside.plans.promotion import PromotionResult
from quayside.plans.upserts import range_partition_by_keys, replace_keys
from quayside.session import checkpoint_rows, checkpoint_with_metric
from quayside.sinks.transactions import Revision
from quayside.sources.databases import Database, JdbcDatabase
from quayside.warehouse import Table


def verify_copy(
    source: Database,
    destination: Database,
    table: str,
    keys: Sequence[str],
    report: Table,
    *,
    exported: bool = False,
    buckets: int = BUCKETS,
) -> None:
    """Fail if a table's rows differ between two databases. Overwrites ``report`` with ``find_differing_keys`` output.

    Set ``exported`` if the copy uses the upper-case names from ``export_to_database``. Neither table is modified.
    """
    source_df = source.table(table)
    copy_df = destination.table(table.upper() if exported else table)
    if exported:
        original_names = dict(
            zip(rename_columns(source_df, "upper").columns, source_df.columns)
        )
        copy_df = copy_df.toDF(
            *[original_names.get(name, name) for name in copy_df.columns]
        )
    report.overwrite(find_differing_keys(source_df, copy_df, keys, buckets))
    if diff_count := report.row_count():
        raise CheckFailed(
            f"The copy of {table} differs from its source on {diff_count} keys, which are listed in {report}"
        )


def _layout(df: DataFrame) -> list[tuple[str, str]]:
    return sorted(df.dtypes)


def mirror_table(
    source: Database,
    table: str,
    keys: Sequence[str],
    copy: Table,
    *,
    buckets: int = BUCKETS,
) -> PromotionResult:
    """Atomically sync a warehouse table with its source, replacing only the keys whose rows differ.

    The result matches a full overwrite, so no update timestamp is needed and deletes are propagated. Only slices that
    contain a differing key are rewritten, and none if the tables match. If the copy is missing or its schema differs,
    it is written in full. An interrupted run is safe to retry. The source is read up to three times; concurrent source
    changes are picked up by the next run at the latest.
    """
    source_df = source.table(table)
    if not copy.exists() or _layout(copy.read()) != _layout(source_df):
        previous_count = copy.row_count()
        copy.overwrite(range_partition_by_keys(source_df, keys))
        return PromotionResult(
            str(copy), deleted=previous_count, inserted=copy.row_count()
        )
    diff_df = find_differing_keys(source_df, copy.read(), keys, buckets).select(
        *map(column_named, keys)
    )
    diff_df, diff_count = checkpoint_with_metric(diff_df, count("*"))
    if not diff_count:
        copy.tidy()
        return PromotionResult(str(copy), deleted=0, inserted=0)
    changed_keys = KeySet(diff_df, keys, nulls_match=True)
    replace_keys(
        copy, changed_keys, checkpoint_rows(changed_keys.matching(source_df)), keys
    )
    return PromotionResult(str(copy), *copy.last_write())


def mirror_to_database(
    source: Database,
    destination: JdbcDatabase,
    keys: Mapping[str, Sequence[str]],
    *,
    exported: bool = False,
    buckets: int = BUCKETS,
) -> list[PromotionResult]:
    """Sync existing JDBC tables with their sources in a single transaction, sending only the differences.

    ``keys`` maps each table name to its key columns. Set ``exported`` if the copies use the upper-case names from
    ``export_to_database``. The transaction rolls back unless it deletes exactly as many rows as the comparison found,
    which guards against concurrent writers and collations that match more keys than Spark does. An interrupted run is
    safe to retry. Changed rows are deleted and reinserted, so foreign keys that reference them must be deferred.
    Cascading foreign keys are rejected.
    """
    target_names = [table.upper() if exported else table for table in keys]
    revisions = []
    for target_name, (table, key_columns) in zip(target_names, keys.items()):
        original_df = source.table(table)
        source_df = rename_columns(original_df, "upper") if exported else original_df
        column_mapping = dict(
            zip(map(str.lower, original_df.columns), source_df.columns)
        )
        key_columns = [column_mapping[column.lower()] for column in key_columns]
        diff_df, expected_delete_count = checkpoint_with_metric(
            find_differing_keys(
                source_df, destination.table(target_name), key_columns, buckets
            ),
            F.sum("copy_rows"),
        )
        if expected_delete_count is not None:
            delete_keys_df = diff_df.select(*map(column_named, key_columns))
            inserts_df = checkpoint_rows(
                KeySet(delete_keys_df, key_columns, nulls_match=True).matching(
                    source_df
                )
            )
            revisions.append(
                Revision(
                    target_name,
                    inserts_df,
                    doomed=delete_keys_df,
                    doomed_rows=expected_delete_count,
                )
            )
    row_counts = destination.revise(revisions)
    destination.tidy(target_names)
    return [
        PromotionResult(target_name, *row_counts.get(target_name, (0, 0)))
        for target_name in target_names
    ]
