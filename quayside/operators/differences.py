"""Find the keys on which two large tables differ, without shuffling matching rows.

A checksum is a sum of row hashes, so it is order-independent, accounts for duplicates and supports partial aggregation.
The first scan computes one checksum per bucket of keys. Only mismatched buckets are rescanned to compute per-key
checksums. Non-key data columns are never shuffled, and a hot key is reduced to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    map_entries,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from quayside.errors import CheckFailed
from quayside.functions.names import column_named
from quayside.operators.joins import dimension_join
from quayside.session import checkpoint_with_metric

BUCKETS = 1 << 16


def _hash_value(value: Column, data_type: DataType) -> Column:
    """Hash a value. Unlike Spark's built-in hash, this encodes null positions and array bounds, and supports maps."""
    if isinstance(data_type, StructType):
        hash_inputs = [
            _hash_value(value[field.name], field.dataType) for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        hash_inputs = [
            transform(value, lambda item: _hash_value(item, data_type.elementType))
        ]
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        hash_inputs = [
            sort_array(
                transform(
                    map_entries(value), lambda item: _hash_value(item, entry_type)
                )
            )
        ]
    else:
        hash_inputs = [to_json(value) if isinstance(data_type, VariantType) else value]
    return xxhash64(value.isNull(), *hash_inputs)


def _to_comparable_columns(
    value: Column, source_type: DataType, copy_type: DataType
) -> list[Column]:
    """Return the expressions used to compare a column whose type may differ between the tables.

    Implicit coercion to a common type would lose precision or leading zeros.
    """
    if source_type != copy_type and any(
        isinstance(t, StringType) for t in (source_type, copy_type)
    ):
        return [value.cast("string")]
    if source_type != copy_type and any(
        isinstance(t, (FloatType, DoubleType)) for t in (source_type, copy_type)
    ):
        return [value.cast("double"), value.try_cast("decimal(38, 18)")]
    return [value]


def _hash_rows(
    source_df: DataFrame, copy_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both tables and return each row's ``key``, ``hash`` and ``in_source`` flag."""
    source_types, copy_types = (
        {field.name.lower(): field.dataType for field in df.schema}
        for df in (source_df, copy_df)
    )
    if unmatched_cols := source_types.keys() ^ copy_types.keys():
        raise CheckFailed(
            f"Only one of the tables has the columns {sorted(unmatched_cols)}"
        )
    key_names = [name.lower() for name in keys]
    exprs_by_col = {
        name: _to_comparable_columns(
            column_named(name), source_types[name], copy_types[name]
        )
        for name in source_types
    }
    values = [exprs_by_col[name][0] for name in key_names] + [
        value for exprs in exprs_by_col.values() for value in exprs
    ]
    aliases = [f"value_{i}" for i in range(len(values))]
    values = [value.alias(alias) for value, alias in zip(values, aliases)]
    union_df = source_df.select(*values, lit(True).alias("in_source")).union(
        copy_df.select(*values, lit(False))
    )
    key = struct(*[col(alias).alias(name) for alias, name in zip(aliases, keys)])
    hashes = [
        _hash_value(col(alias), union_df.schema[alias].dataType)
        for alias in aliases[len(keys) :]
    ]
    return union_df.select(
        key.alias("key"), xxhash64(*hashes).alias("hash"), "in_source"
    )


def _find_mismatched_groups(hashed_df: DataFrame, *group_cols: Column) -> DataFrame:
    checksums_df = hashed_df.groupBy(*group_cols).agg(
        count_if("in_source").alias("source_rows"),
        count_if(~col("in_source")).alias("copy_rows"),
        expr("sum(if(in_source, 1, -1) * CAST(hash AS decimal(28, 0))) AS balance"),
    )
    return checksums_df.where("source_rows != copy_rows OR balance != 0").drop(
        "balance"
    )


def find_differing_keys(
    source_df: DataFrame,
    copy_df: DataFrame,
    keys: Sequence[str],
    buckets: int = BUCKETS,
) -> DataFrame:
    """Return each key whose rows differ between the tables, with ``source_rows``, ``copy_rows`` and ``difference``.

    ``difference`` is 'missing' (source only), 'surplus' (copy only) or 'changed'. Keys need not be unique, comparisons
    are null-safe, and duplicate rows count. Columns are matched by name, ignoring case and order; a column present in
    only one table is an error. Different numeric types are compared by value, and if either side is a string, both are
    compared as strings. A hash collision hides a changed key with a probability of 1 in 2 ** 64.

    ``buckets`` affects only performance: each task shuffles up to ``buckets`` checksums, and each differing key
    triggers a per-key comparison of about 1 / ``buckets`` of all keys. Identical tables are scanned only once.
    """
    if not keys or buckets < 1:
        raise ValueError("A comparison needs a key and at least one bucket")
    hashed_df = _hash_rows(source_df, copy_df, keys).withColumn(
        "bucket", pmod(xxhash64("key"), lit(buckets))
    )
    diff_buckets_df, diff_count = checkpoint_with_metric(
        _find_mismatched_groups(hashed_df, col("bucket")).select("bucket"), count("*")
    )
    candidates_df = (
        dimension_join(hashed_df, diff_buckets_df, ["bucket"], "semi")
        if diff_count
        else hashed_df.limit(0)
    )
    keys_by_alias = {f"part_{i}": name for i, name in enumerate(keys)}
    diff_df = _find_mismatched_groups(
        candidates_df,
        *[col("key")[name].alias(alias) for alias, name in keys_by_alias.items()],
    )
    difference_sql = "CASE WHEN copy_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'surplus' ELSE 'changed' END"
    key_cols = [col(alias).alias(name) for alias, name in keys_by_alias.items()]
    return diff_df.select(
        *key_cols, "source_rows", "copy_rows", expr(difference_sql).alias("difference")
    )
