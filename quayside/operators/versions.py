"""Delete-and-insert upserts by key, and previews of their effects.

Keys need not be unique: all rows with the same key are replaced together. A key containing a null never matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnull, when, zeroifnull

from quayside.functions.names import column_named
from quayside.operators.joins import (
    all_keys_not_null,
    count_by_side,
    checkpoint_and_join,
)
from quayside.operators.key_sets import KeySet


def replace_by_key(
    master_df: DataFrame, staged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the master rows whose key is not staged, plus all staged rows."""
    return (
        KeySet(staged_df, keys)
        .others(master_df)
        .unionByName(staged_df, allowMissingColumns=True)
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version: Column
) -> DataFrame:
    """Return the rows of each key's latest version and all null-key rows, as if upserting each version in order.

    Only keys with multiple versions are joined back, so the input rows are not shuffled as long as those keys are few.
    ``version`` must not be null.
    """
    by_key = df.where(all_keys_not_null(keys)).groupBy(*map(column_named, keys))
    updated_keys_df = by_key.agg(
        F.min(version).alias("_first"), F.max(version).alias("_last")
    ).where("_first < _last")
    joined_df = checkpoint_and_join(df, updated_keys_df.drop("_first"), keys)
    return joined_df.where(isnull("_last") | (version == col("_last"))).drop("_last")


def compute_replacement_counts(
    master_df: DataFrame, staged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Preview an upsert as one row with ``rows_before``, ``deleted``, ``inserted``, ``rows_after`` and ``net_loss``."""
    replaced_count = when(
        all_keys_not_null(keys) & (col("side") == "both"), col("left_rows")
    )
    metrics = {
        "rows_before": col("left_rows"),
        "deleted": replaced_count,
        "inserted": col("right_rows"),
    }
    totals_df = count_by_side(master_df, staged_df, keys).agg(
        *[zeroifnull(F.sum(n)).alias(name) for name, n in metrics.items()]
    )
    return totals_df.selectExpr(
        "*",
        "rows_before - deleted + inserted AS rows_after",
        "greatest(deleted - inserted, 0) AS net_loss",
    )


def compare_by_key(
    master_df: DataFrame,
    staged_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return each key's ``master_rows``, ``staged_rows`` and ``verdict``: 'new', 'untouched', 'same' or 'changed'.

    A key is 'same' if every combination of values in ``value_columns`` occurs equally often on both sides.
    """
    has_key = all_keys_not_null(keys)
    counts_df = count_by_side(
        master_df.where(has_key), staged_df.where(has_key), [*keys, *value_columns]
    )
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum("left_rows").alias("master_rows"),
        F.sum("right_rows").alias("staged_rows"),
        bool_and(col("left_rows") == col("right_rows")).alias("alike"),
    )
    change_type = (
        when(col("master_rows") == 0, "new")
        .when(col("staged_rows") == 0, "untouched")
        .when(col("alike"), "same")
        .otherwise("changed")
    )
    return totals_df.select(
        *keys, "master_rows", "staged_rows", change_type.alias("verdict")
    )
