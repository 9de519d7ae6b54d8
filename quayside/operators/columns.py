"""Operators for selecting, renaming and reordering columns, and for unioning DataFrames."""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    posexplode,
    replace,
    struct,
    transform,
    translate,
    upper,
)
from pyspark.sql.types import NullType, NumericType, StructField, StructType

from quayside.functions.names import (
    NAME_STYLES,
    clean_name_of,
    column_named,
    suffix_duplicate_names,
    snake_case_of,
    deduplicate_names,
)

# Tags are stored as column comments so that they appear in the catalog and persist across writes.
LONG_TEXT = "long text"
GEOGRAPHY = "geography"

# Map column (field name to string value) in which a load stores fields that are not in the expected schema.
OTHER_FIELDS = "other_fields"


def select_where(
    df: DataFrame, columns: Sequence[str] = ("*",), where: str | Column | None = None
) -> DataFrame:
    """Apply the optional ``where`` filter, then select the given SQL expressions."""
    return (df if where is None else df.where(where)).selectExpr(*columns)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the columns of a DDL schema by name and cast them to its types. Missing columns are null."""
    source_cols = {name.lower(): column_named(name) for name in df.columns}
    target_schema = StructType.fromDDL(schema)
    return df.select(
        *[
            source_cols.get(c.name.lower(), lit(None))
            .try_cast(c.dataType)
            .alias(c.name)
            for c in target_schema
        ]
    )


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into downstream filters and array lambdas, but never inlines the output
    of a generator.
    """
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def collect_discovered_columns(candidates_df: DataFrame) -> list[Row]:
    """Collect the discovered columns, sorted by ``position`` and ``column_name``.

    The driver receives only one row per column of the target table.
    """
    return sorted(
        candidates_df.collect(), key=lambda row: (row.position, row.column_name)
    )


def rename_columns(df: DataFrame, style: str) -> DataFrame:
    """Rename all columns in 'snake', 'clean', 'underscore' or 'upper' style. Duplicate names get a numeric suffix."""
    if style not in NAME_STYLES:
        raise ValueError(f"Name style {style!r} is not one of {sorted(NAME_STYLES)}")
    return df.toDF(
        *deduplicate_names(NAME_STYLES[style](name) or "x" for name in df.columns)
    )


def drop_columns_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop columns whose names contain a match for the regular expression."""
    return df.select(
        *[column_named(name) for name in df.columns if not re.search(pattern, name)]
    )


def tag_columns(df: DataFrame, columns: Collection[str], tag: str) -> DataFrame:
    """Tag columns as ``LONG_TEXT`` or ``GEOGRAPHY``. Missing columns are ignored."""
    for name in set(columns) & set(df.columns):
        df = df.withColumn(
            name, column_named(name).alias(name, metadata={"comment": tag})
        )
    return df


def get_column_tag(field: StructField) -> str | None:
    """Return the tag stored in the column's comment, if any."""
    return field.metadata.get("comment")


def is_long_text(field: StructField) -> bool:
    """Return whether the column needs a database type with no length limit."""
    return get_column_tag(field) in (LONG_TEXT, GEOGRAPHY)


def move_long_text_last(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Tag long-text columns and move them to the end, as ODBC clients require, preserving their relative order."""
    ordered_cols = sorted(df.columns, key=lambda name: name in columns)
    return tag_columns(df, columns, LONG_TEXT).select(*map(column_named, ordered_cols))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows.

    Missing columns are filled with nulls. Columns with conflicting types are cast to string unless all are numeric.
    """
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema.toNullable():
            types_by_column[field.name.lower()] |= {field.dataType} - {NullType()}

    def has_type_conflict(name: str) -> bool:
        data_types = types_by_column[name.lower()]
        return len(data_types) > 1 and not all(
            isinstance(data_type, NumericType) for data_type in data_types
        )

    aligned_dfs = [
        df.withColumns(
            {
                name: column_named(name).cast("string")
                for name in df.columns
                if has_type_conflict(name)
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def explode_header_name_styles(
    files_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode the ``header`` array into one row per element, with its position and its name in all four styles."""
    cleaned_df = with_computed_columns(
        files_df, clean=transform("header", clean_name_of)
    )
    name_pairs = arrays_zip(
        "header", suffix_duplicate_names(col("clean")).alias("clean")
    )
    raw_name = col("pair.header")
    return cleaned_df.select(
        *passthrough_cols, posexplode(name_pairs).alias("index", "pair")
    ).select(
        *passthrough_cols,
        (col("index") + 1).alias("position"),
        raw_name.alias("raw_name"),
        snake_case_of(raw_name).alias("snake_name"),
        col("pair.clean").alias("clean_name"),
        translate(raw_name, " ", "_").alias("underscore_name"),
        replace(upper(raw_name), lit(".")).alias("upper_name"),
    )
