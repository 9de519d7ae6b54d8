"""Join helpers that handle skewed keys by salting or broadcasting."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType, StructType, VariantType

from quayside.functions.names import column_named
from quayside.operators.broadcasts import (
    get_broadcast_limit,
    fits_broadcast,
    estimate_total_bytes,
)
from quayside.session import (
    checkpoint_with_metric,
    get_shuffle_partitions,
    create_small_dataframe,
)

ROWS_PER_TASK = 50_000
# Only the most frequent keys are salted. Any remaining key accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1_000

_SAMPLED_ROWS_PER_TASK = 100
_SALTS_PER_PARTITION = 4


def _columns(names: Sequence[str]) -> list[Column]:
    return [column_named(name) for name in names]


def estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> dict[int, int]:
    """Estimate from a sample which keys have too many rows for one task, and return {key hash: salt count}."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    threshold = rows_per_task * fraction
    counts = (
        df.select(xxhash64(*_columns(keys)).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.where(col("count") > threshold)
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .collect()
    )
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return {
        key_hash: min(max_salts, math.ceil(count / threshold))
        for key_hash, count in hot_keys
    }


def _get_atomic_values(value: Column, data_type: DataType) -> list[Column]:
    if isinstance(data_type, StructType):
        return [
            leaf
            for field in data_type
            for leaf in _get_atomic_values(value[field.name], field.dataType)
        ]
    return (
        [value]
        if isinstance(data_type, AtomicType) and data_type != VariantType()
        else []
    )


def row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries and differs for duplicates in different partitions."""
    values = [
        value
        for field in df.schema
        for value in _get_atomic_values(column_named(field.name), field.dataType)
    ]
    return xxhash64(spark_partition_id(), *values)


def equi_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on identically named key columns, preserving the column order of ``df``."""
    aliases = {key: f"_other_{position}" for position, key in enumerate(keys)}
    key_pairs = zip(_columns(keys), _columns(list(aliases.values())))
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    return df.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``df`` to spread them across tasks.

    Rows with a hot key (which may be null) get a salt, and only the lookup rows for those keys are replicated per salt.
    Sampling affects partitioning but not matching, so the result is the same as for a regular join. Sampling scans the
    keys of ``df`` once; pass the result of ``estimate_hot_keys`` as ``hot`` to reuse that scan across joins.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how!r} join cannot be salted")
    hot = estimate_hot_keys(df, keys, rows_per_task) if hot is None else hot
    if not hot:
        return equi_join(df, lookup, keys, how, nulls_match)

    salts = broadcast(
        create_small_dataframe(
            df.sparkSession, list(hot.items()), "_hot_key bigint, _salts int"
        )
    )
    salt_count = coalesce("_salts", lit(1))
    # Cast the join keys to their types in ``df`` so both sides produce the same hash.
    key_hash = xxhash64(
        *[
            column_named(c.name).try_cast(c.dataType)
            for c in df.select(*_columns(keys)).schema
        ]
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(salts, key_hash == col("_hot_key"), "left")
            .withColumn("_salt", salt)
            .drop("_hot_key", "_salts")
        )

    left = add_salt(df, pmod(row_hash(df), salt_count).cast("int"))
    right = add_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return equi_join(left, right, [*keys, "_salt"], how, nulls_match).drop("_salt")


def dimension_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Broadcast-join a dimension table if its measured size allows, otherwise fall back to ``salted_join``."""
    if fits_broadcast(dimension):
        return equi_join(df, broadcast(dimension), keys, how)
    return salted_join(df, dimension, keys, how, rows_per_task=rows_per_task)


def checkpoint_and_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join like ``dimension_join``, but checkpoint and measure an expensive dimension in a single job first."""
    checkpointed, size_bytes = checkpoint_with_metric(
        dimension, estimate_total_bytes(dimension)
    )
    if size_bytes <= get_broadcast_limit(df.sparkSession):
        return equi_join(df, broadcast(checkpointed), keys, how)
    return salted_join(df, checkpointed, keys, how, rows_per_task=rows_per_task)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the key columns."""
    return df.select(*_columns(keys)).distinct()


def anti_join_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Intended for tables of similar size."""
    return salted_join(df, distinct_keys(existing, keys), keys, "anti")


def all_keys_not_null(keys: Sequence[str]) -> Column:
    """Check whether all key columns are non-null."""
    return reduce(
        lambda left, right: left & right, [key.isNotNull() for key in _columns(keys)]
    )


def count_by_side(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``left_rows``, ``right_rows`` and ``side`` for each key in either input, treating nulls as equal.

    Equivalent to a full outer join with an indicator column, but implemented as a single aggregation so that duplicate
    keys are combined before the shuffle.
    """
    left = left.withColumn("_is_left", lit(True))
    right = right.withColumn("_is_left", lit(False))
    combined = left.select(*_columns(keys), "_is_left").union(
        right.select(*_columns(keys), "_is_left")
    )
    counts = combined.groupBy(*_columns(keys)).agg(
        count_if("_is_left").alias("left_rows"),
        count_if(~col("_is_left")).alias("right_rows"),
    )
    side = (
        when(col("right_rows") == 0, "left_only")
        .when(col("left_rows") == 0, "right_only")
        .otherwise("both")
    )
    return counts.withColumn("side", side)
