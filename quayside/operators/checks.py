"""Data quality checks. Checks return results as DataFrames, and ``require_no_violations`` raises on any violation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from quayside.errors import CheckFailed
from quayside.operators.joins import all_keys_not_null, count_by_side
from quayside.operators.key_sets import KeySet
from quayside.operators.profiles import aggregate_per_column

_MAX_REPORTED_VIOLATIONS = 100


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``CheckFailed`` if there are any violations, listing a sample of them in the error message."""
    sample_rows = violations_df.take(_MAX_REPORTED_VIOLATIONS)
    if sample_rows:
        raise CheckFailed(f"{message}: {[row.asDict() for row in sample_rows]}")


def null_counts(
    df: DataFrame, required_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``passed`` per group and required column in a single scan."""
    counts_df = aggregate_per_column(
        df,
        required_cols,
        lambda c: {"row_count": count("*"), "null_count": count_if(c.isNull())},
        by,
    )
    return counts_df.withColumn("passed", col("null_count") == 0)


def require_no_nulls(
    df: DataFrame, required_cols: Sequence[str], by: Sequence[str] = ()
) -> None:
    """Raise ``CheckFailed`` if any required column contains nulls."""
    require_no_violations(
        null_counts(df, required_cols, by).where("NOT passed"),
        "Required columns hold nulls",
    )


def require_new_key(
    staged_df: DataFrame, master_df: DataFrame | None, keys: Sequence[str]
) -> None:
    """Raise ``CheckFailed`` unless the staged data contains a key that is not in the master table.

    Keys are compared null-safely. If there is no master table, every key counts as new.
    """
    new_keys_df = staged_df
    if master_df is not None:
        existing_df = KeySet(staged_df, keys, nulls_match=True).candidates(master_df)
        new_keys_df = count_by_side(staged_df, existing_df, keys).where(
            "side = 'left_only'"
        )
    if new_keys_df.isEmpty():
        raise CheckFailed(f"Staging brings no new value of {', '.join(keys)}")


def count_new_keys_by_load(
    history_df: DataFrame, keys: Sequence[str], load_col: str
) -> DataFrame:
    """Evaluate the ``require_new_key`` rule for every load, returning ``staged_keys``, ``new_keys`` and ``passed``."""
    staged_df = history_df.select(load_col, *keys).distinct()
    first_seen_df = staged_df.groupBy(*keys).agg(F.min(load_col).alias(load_col))
    return count_by_side(staged_df, first_seen_df, [load_col]).selectExpr(
        load_col,
        "left_rows AS staged_keys",
        "right_rows AS new_keys",
        "right_rows > 0 AS passed",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Rows with a null in any key column are ignored."""
    return (
        df.where(all_keys_not_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .where("row_count > 1")
    )


def find_many_to_one_violations(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return join keys duplicated on the right side, with the ``surplus_rows`` that the join fan-out would add."""
    keys_not_null = all_keys_not_null(keys)
    duplicates_df = count_by_side(
        left_df.where(keys_not_null), right_df.where(keys_not_null), keys
    ).where("right_rows > 1")
    return duplicates_df.select(
        *keys,
        "right_rows",
        "left_rows",
        expr("left_rows * (right_rows - 1) AS surplus_rows"),
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``CheckFailed`` unless non-null keys are unique, as the right side of a many-to-one join requires."""
    require_no_violations(
        find_duplicate_keys(df, keys), "Keys repeat on the right of a many-to-one join"
    )


def choose_empty_result_action(row_count: Column, allow_empty: bool) -> Column:
    """Return 'write' for a non-empty result, 'skip' for an allowed empty one, else 'fail' (including a null count)."""
    return (
        when(row_count > 0, "write")
        .when(row_count == 0, "skip" if allow_empty else "fail")
        .otherwise("fail")
    )
