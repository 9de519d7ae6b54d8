"""Upsert into stored tables by key, rewriting only the slices that contain an affected key.

Inserted rows are range-partitioned by key into new slices, and a rewritten slice keeps its key range. An unsorted
slice, such as one from an initial load, is sorted the first time it is rewritten. After that, updates to recent or
adjacent keys touch only a few slices, regardless of table size.
"""

import logging
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    lower,
    rtrim,
    struct,
    when,
    xxhash64,
)

from quayside.functions.names import column_named
from quayside.operators.differences import find_differing_keys
from quayside.operators.joins import all_keys_not_null, row_hash
from quayside.operators.key_sets import KeySet
from quayside.operators.versions import get_latest_versions
from quayside.session import default_setting, checkpoint_rows, checkpoint_with_metric
from quayside.warehouse import (
    KEPT,
    SLICE_COLUMN,
    WriteId,
    Table,
    get_slice_sizes,
    assign_slices_by_task,
)

log = logging.getLogger(__name__)


def _get_sort_key_suffix(keys: Sequence[str]) -> str:
    """Return the name suffix that marks a slice as range-partitioned by these keys."""
    return f"-by{zlib.crc32(repr(list(keys)).lower().encode()):08x}"


def range_partition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that each file and slice covers a key range. A skewed key can span several."""
    sort_columns = [column_named(key) for key in keys]
    partitioned_df = (
        df.withColumn("_scatter", row_hash(df))
        .repartitionByRange(*sort_columns, "_scatter")
        .drop("_scatter")
    )
    sliced_df = assign_slices_by_task(
        partitioned_df.sortWithinPartitions(*sort_columns)
    )
    return sliced_df.withColumn(
        SLICE_COLUMN, concat(SLICE_COLUMN, lit(_get_sort_key_suffix(keys)))
    )


def _log_rewrite(table: Table, affected_df: DataFrame, deleted_count: int) -> None:
    """Log the rewrite size. High write amplification indicates poorly clustered keys, which ``sort_by_key`` may fix."""
    if log.isEnabledFor(logging.INFO):
        ((slice_count, total_bytes),) = (
            get_slice_sizes(affected_df).agg(count("*"), F.sum("bytes")).collect()
        )
        log.info(
            "%s: rewriting %d bytes in %d slices to delete %d rows",
            table,
            total_bytes,
            slice_count,
            deleted_count,
        )


def _delete_and_insert(
    table: Table,
    existing_df: DataFrame,
    delete_keys: KeySet,
    insert_df: DataFrame,
    keys: Sequence[str],
    write_id: WriteId | None,
) -> int:
    """Atomically delete existing rows that match ``delete_keys`` and insert ``insert_df``, sorted by key."""
    # Spark estimates the size of a join result as the product of its inputs, so it greatly overestimates small key
    # sets. To prune them, it would scan the table again and collect Bloom filters of all its keys on the driver.
    with default_setting(
        existing_df.sparkSession,
        "spark.sql.optimizer.runtime.bloomFilter.enabled",
        "false",
    ):
        deletes_by_slice = dict(
            delete_keys.matching(existing_df).groupBy(SLICE_COLUMN).count().collect()
        )
    deleted_count = sum(deletes_by_slice.values())
    unsorted_df = table.fitted(insert_df).withColumn(KEPT, lit(False))
    columns = list(map(column_named, unsorted_df.columns))

    def get_retained_rows(slices: list[str]) -> DataFrame:
        return delete_keys.others(
            existing_df.where(col(SLICE_COLUMN).isin(slices))
        ).withColumn(KEPT, lit(True))

    if deletes_by_slice:
        _log_rewrite(
            table,
            existing_df.where(col(SLICE_COLUMN).isin(*deletes_by_slice)),
            deleted_count,
        )
    sort_suffix = _get_sort_key_suffix(keys)
    if unsorted_slices := [
        name for name in deletes_by_slice if not name.endswith(sort_suffix)
    ]:
        unsorted_df = unsorted_df.union(
            get_retained_rows(unsorted_slices).select(*columns)
        )
    output_df = range_partition_by_keys(unsorted_df, keys)
    if sorted_slices := [
        name for name in deletes_by_slice if name.endswith(sort_suffix)
    ]:
        new_slice_name = concat(
            lit("kept-"), xxhash64(SLICE_COLUMN), lit(sort_suffix)
        ).alias(SLICE_COLUMN)
        output_df = (
            get_retained_rows(sorted_slices)
            .select(*columns, new_slice_name)
            .union(output_df)
        )
    table.append(
        output_df, write_id, replacing=list(deletes_by_slice), deleted=deleted_count
    )
    return deleted_count


def replace_keys(
    table: Table,
    delete_keys: KeySet,
    df: DataFrame,
    keys: Sequence[str],
    write_id: WriteId | None = None,
) -> int:
    """Like ``upsert``, but delete ``delete_keys`` whether or not they appear in ``df``. The table must exist."""
    return _delete_and_insert(
        table, table.read_with_slices(), delete_keys, df, keys, write_id
    )


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    write_id: WriteId | None = None,
    *,
    nulls_match: bool = False,
    ignore_case: bool = False,
) -> int:
    """Delete existing rows whose key appears in ``df``, and insert all rows of ``df``. Returns the deleted row count.

    ``ignore_case`` also ignores trailing spaces, matching SQL Server's default collation.
    """
    if not table.exists():
        table.append(range_partition_by_keys(df, keys), write_id)
        return 0
    existing_df = table.read_with_slices()
    incoming_keys_df = table.fitted(df.select(*map(column_named, keys)))
    join_keys = keys
    if ignore_case:
        normalized_keys = {
            f"_folded_{key}": lower(rtrim(column_named(key).cast("string")))
            for key in keys
        }
        existing_df = existing_df.withColumns(normalized_keys)
        incoming_keys_df = incoming_keys_df.withColumns(normalized_keys)
        join_keys = list(normalized_keys)
    return _delete_and_insert(
        table,
        existing_df,
        KeySet(incoming_keys_df, join_keys, nulls_match=nulls_match),
        df,
        keys,
        write_id,
    )


def upsert_newer(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    version: Column,
    write_id: WriteId | None = None,
    *,
    whole_versions: bool = False,
) -> None:
    """Upsert the rows of each key's latest version, regardless of arrival order or batching. Keys must not be null.

    Rows with a newer version replace the existing rows, and older rows are ignored. Rows with the same version are
    appended, or replace the existing rows if ``whole_versions`` indicates that each version arrives complete.
    """
    latest_df = get_latest_versions(df, keys, version)
    if not table.exists():
        table.append(range_partition_by_keys(latest_df, keys), write_id)
        return
    incoming_versions_df = checkpoint_rows(
        df.groupBy(*keys).agg(F.max(version).alias("arrived"))
    )
    existing_versions_df = (
        KeySet(incoming_versions_df, keys)
        .matching(table.read())
        .groupBy(*keys)
        .agg(F.max(version).alias("stored"))
    )
    versions_df = checkpoint_rows(
        incoming_versions_df.join(existing_versions_df, list(keys))
    )
    insert_df = KeySet(versions_df.where("arrived < stored"), keys).others(latest_df)
    outdated_keys = KeySet(
        versions_df.where(
            "arrived >= stored" if whole_versions else "arrived > stored"
        ),
        keys,
    )
    _delete_and_insert(
        table, table.read_with_slices(), outdated_keys, insert_df, keys, write_id
    )


def upsert_changed(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    audit_columns: Mapping[str, Column] | None = None,
) -> None:
    """Upsert the latest version of each changed key. Versions must be complete, but most may already be loaded.

    A key is written only if its latest incoming version is newer than the stored one, or equal but with different rows.
    Replaying rows therefore writes nothing, and ``audit_columns``, added to written rows, show when a key last changed.
    Null versions sort lowest. Rows with a null in any key column never supersede each other and are kept per version.
    """

    def add_keyless_version(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(
            "_keyless_version", when(~all_keys_not_null(keys), column_named(version))
        )

    join_keys = [*keys, "_keyless_version"]
    version_order = struct(column_named(version))
    audit_columns = dict(audit_columns or {})
    latest_df = get_latest_versions(df, keys, version_order)
    if not table.exists():
        table.append(
            range_partition_by_keys(latest_df.withColumns(audit_columns), keys)
        )
        return
    existing_df = add_keyless_version(table.read_with_slices())
    columns = list(map(column_named, df.columns))
    matched_df = checkpoint_rows(
        KeySet(add_keyless_version(df), join_keys, nulls_match=True)
        .matching(existing_df)
        .select(*columns)
    )
    # If the latest differing version is not in the input, the table is either ahead or just has extra older rows.
    diff_df = get_latest_versions(
        checkpoint_rows(find_differing_keys(latest_df, matched_df, [*keys, version])),
        keys,
        version_order,
    )
    changed_df, changed_count = checkpoint_with_metric(
        add_keyless_version(diff_df.where("source_rows > 0")), count("*")
    )
    if not changed_count:
        table.tidy()
        return
    outdated_keys = KeySet(changed_df, join_keys, nulls_match=True)
    insert_df = (
        outdated_keys.matching(add_keyless_version(latest_df))
        .select(*columns)
        .withColumns(audit_columns)
    )
    _delete_and_insert(table, existing_df, outdated_keys, insert_df, keys, None)
