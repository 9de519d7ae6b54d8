"""Detect schema drift in JSON records between loads, and widen column types to fit both loads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from quayside.functions.casts import exact_cast
from quayside.functions.json_values import json_type_of
from quayside.functions.names import column_named
from quayside.functions.numbers import MAX_EXACT_DOUBLE_INT
from quayside.operators.profiles import aggregate_per_column

# One bit flag per value type, so that observed types can be aggregated with ``bit_or``. Nulls set no bits.
_BOOLEAN, _INTEGER, _FRACTION, _OTHER = 1, 2, 4, 8


def _to_type_bit(value: Column, json_type: Column) -> Column:
    int_value = value.try_cast("bigint")
    decimal_type = "decimal(38, 18)"
    is_integer = (int_value.cast(decimal_type) == value.try_cast(decimal_type)) & (
        int_value == value.try_cast("double")
    )
    numeric_bit = when(is_integer, _INTEGER).otherwise(_FRACTION)
    scalar_bit = (
        when(json_type == "boolean", _BOOLEAN)
        .when(json_type == "whole", _INTEGER)
        .when(json_type == "fraction", numeric_bit)
    )
    return scalar_bit.when(json_type.isNull(), 0).otherwise(_OTHER)


def _type_name_from_bits(bits: Column) -> Column:
    type_names = {
        0: "null",
        _BOOLEAN: "boolean",
        _INTEGER: "integer",
        _FRACTION: "float",
        _INTEGER | _FRACTION: "float",
    }
    type_lookup = create_map(
        *[lit(item) for entry in type_names.items() for item in entry]
    )
    return when(bits.isNull(), "absent").otherwise(
        coalesce(type_lookup[bits], lit("text"))
    )


def detect_schema_drift(
    df: DataFrame, by: Sequence[str], is_staged: Column, page_col: str
) -> DataFrame:
    """Infer ``master_type``, ``staged_type`` and their common ``merged_type`` per group and key of the ``fields`` map.

    Types are 'absent', 'null', 'boolean', 'integer', 'float' or 'text'. ``change`` is the schema change that the master
    table needs: 'added', 'widened' or 'none'. ``pages_disagree`` is true if two pages of the same load have different
    inferred types for the field.
    """
    values_df = df.select(
        *by,
        is_staged.alias("is_staged"),
        page_col,
        explode("fields").alias("column_name", "value"),
    )
    typed_df = values_df.withColumn("kind", json_type_of(col("value")))
    type_bit = _to_type_bit(col("value"), col("kind"))
    page_types_df = typed_df.groupBy(*by, "column_name", "is_staged", page_col).agg(
        bit_or(type_bit).alias("bits")
    )

    master_bits, staged_bits = (
        when(col("is_staged") == flag, col("bits")) for flag in (False, True)
    )
    type_names = [
        when(bits > 0, _type_name_from_bits(bits))
        for bits in (master_bits, staged_bits)
    ]
    field_types_df = page_types_df.groupBy(*by, "column_name").agg(
        _type_name_from_bits(bit_or(master_bits)).alias("master_type"),
        _type_name_from_bits(bit_or(staged_bits)).alias("staged_type"),
        _type_name_from_bits(bit_or("bits")).alias("merged_type"),
        greatest(
            lit(False), *[F.min(name) != F.max(name) for name in type_names]
        ).alias("pages_disagree"),
    )
    change_sql = "CASE master_type WHEN 'absent' THEN 'added' WHEN merged_type THEN 'none' ELSE 'widened' END AS change"
    return field_types_df.selectExpr(
        *field_types_df.columns[:-1], change_sql, "pages_disagree"
    )


def resolve_common_types(
    master_df: DataFrame, staged_df: DataFrame
) -> dict[str, DataType]:
    """Return a common type for each column whose type differs between the DataFrames, keyed by lowercase name.

    If a column is all null on one side, the other side's type is used. Two numeric types resolve to double if it can
    represent all their integer values exactly. Any other combination resolves to string.
    """
    schemas = [
        {field.name.lower(): field.dataType for field in df.schema}
        for df in (master_df, staged_df)
    ]
    mismatched_cols = [
        name
        for name, data_type in schemas[0].items()
        if schemas[1].get(name, data_type) != data_type
    ]
    if not mismatched_cols:
        return {}

    def build_metrics(column: Column) -> dict[str, Column]:
        text = column.cast("string")
        is_unsafe_int = text.rlike(r"\A-?[0-9]+\z") & (
            F.abs(text.try_cast("double")) >= MAX_EXACT_DOUBLE_INT
        )
        return {"values": count(column), "huge": count_if(is_unsafe_int)}

    column_stats = [
        aggregate_per_column(df, mismatched_cols, build_metrics).collect()
        for df in (master_df, staged_df)
    ]

    def resolve_type(name: str, master_stats: Row, staged_stats: Row) -> DataType:
        if not (master_stats["values"] and staged_stats["values"]):
            return schemas[bool(staged_stats["values"])][name]
        both_numeric = all(isinstance(schema[name], NumericType) for schema in schemas)
        return (
            DoubleType()
            if both_numeric and not (master_stats.huge or staged_stats.huge)
            else StringType()
        )

    return dict(zip(mismatched_cols, map(resolve_type, mismatched_cols, *column_stats)))


def widened(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the types from ``resolve_common_types``, returning the same DataFrame if they already match.

    Timestamps that need casting are converted to epoch milliseconds.
    """
    for field in df.schema:
        if (
            target_type := target_types.get(field.name.lower(), field.dataType)
        ) != field.dataType:
            value = column_named(field.name)
            text = (
                unix_millis(value) if field.dataType == TimestampType() else value
            ).cast("string")
            converted = exact_cast(StructField(field.name, StringType()), target_type)
            df = df.withColumn(field.name, text)
            df = df.withColumn(
                field.name, converted.alias(field.name, metadata=field.metadata)
            )
    return df
