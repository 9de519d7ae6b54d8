"""Column-level profiling statistics. Each profile scans its table once, regardless of the number of columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

from quayside.functions.dates import DATE_STYLES, ISO_8601_STYLE, styled_time
from quayside.functions.names import column_named
from quayside.operators.columns import is_long_text
from quayside.operators.convert import get_columns_of_type

# Maximum length of a database's default text column.
NARROW_TEXT_LIMIT = 255
# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    metrics_fn: Callable[[Column], dict[str, Column]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same metrics for each column, returning one row per group and ``column_name``."""

    def build_entry(name: str, column: Column) -> Column:
        metrics = [
            value.alias(metric_name)
            for metric_name, value in metrics_fn(column).items()
        ]
        return struct(lit(name).alias("column_name"), *metrics)

    # With no columns, a placeholder entry provides the schema of the empty result and is then sliced off.
    entries = [build_entry(name, column_named(name)) for name in columns] or [
        build_entry("", lit(""))
    ]
    aggregated_df = df.groupBy(*group_by).agg(array(*entries).alias("_entries"))
    return aggregated_df.select(*group_by, inline(F.slice("_entries", 1, len(columns))))


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``position``, ``is_wide``, ``row_count``, ``null_count`` and, for text, ``max_length``."""
    entries = []
    for position, field in enumerate(df.schema, start=1):
        column = column_named(field.name)
        max_length = (
            F.max(length(column))
            if isinstance(field.dataType, StringType)
            else lit(None).cast("int")
        )
        entries.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(is_long_text(field)).alias("is_wide"),
                count("*").alias("row_count"),
                count_if(column.isNull()).alias("null_count"),
                max_length.alias("max_length"),
            )
        )
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def profile_text_widths(df: DataFrame) -> DataFrame:
    """Return each string column's ``max_length`` in code points and its ``is_wide`` flag."""
    widths_df = aggregate_per_column(
        df,
        get_columns_of_type(df, StringType),
        lambda column: {"max_length": F.max(length(column))},
    )
    return widths_df.withColumn("is_wide", zeroifnull("max_length") > NARROW_TEXT_LIMIT)


def find_wide_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns that need an unbounded text type."""
    return [row.column_name for row in profile_text_widths(df).collect() if row.is_wide]


def compute_text_width_percentiles(df: DataFrame) -> DataFrame:
    """Return ``value_count``, the ``over_255`` count and the ``p50``, ``p95`` and ``p99`` lengths per string column.

    Lengths have low cardinality, so an exact histogram is smaller and faster than a quantile sketch.
    """
    lengths_df = df.select(
        *[
            length(column_named(name)).alias(name)
            for name in get_columns_of_type(df, StringType)
        ]
    )
    by_length = lengths_df.unpivot([], None, "column_name", "length").groupBy(
        "column_name", "length"
    )
    window = Window.partitionBy("column_name")
    cumulative_share = try_divide(
        F.sum("n").over(window.orderBy("length")), F.sum("n").over(window)
    )
    histogram_df = by_length.agg(count("length").alias("n")).withColumn(
        "share", cumulative_share
    )
    return histogram_df.groupBy("column_name").agg(
        F.sum("n").alias("value_count"),
        expr(f"sum(if(length > {NARROW_TEXT_LIMIT}, n, 0)) AS over_255"),
        *[
            expr(f"min(if(share >= {percent} / 100, length, NULL)) AS p{percent}")
            for percent in (50, 95, 99)
        ],
    )


def profile_keys(df: DataFrame, columns: Sequence[str], load_column: str) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``distinct_estimate`` for candidate keys, per load and overall.

    Overall rows have a null ``load_column``. Their estimate merges the per-load sketches to avoid a second scan.
    """

    def build_metrics(column: Column) -> dict[str, Column]:
        # Hash first to support every data type and to count empty strings, which the sketch would skip.
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _SKETCH_BITS
        )
        return {
            "row_count": count("*"),
            "null_count": count_if(column.isNull()),
            "sketch": sketch,
        }

    per_load_df = aggregate_per_column(df, columns, build_metrics, [load_column])
    with_overall_df = per_load_df.withColumn(
        load_column, explode(array(col(load_column), lit(None)))
    )
    zero_totals_df = aggregate_per_column(df.limit(0), columns, build_metrics)
    return (
        with_overall_df.unionByName(zero_totals_df, allowMissingColumns=True)
        .groupBy("column_name", load_column)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias(
                "distinct_estimate"
            ),
        )
    )


def infer_date_styles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the date ``style`` that parses the most values in each string column.

    ``value_count`` is the number of non-null values and ``lost_count`` the number that fail to parse. Ties go to the
    lowest style number, and the style is null if no value can be parsed.
    """
    distinct_styles = {
        (pattern, style == ISO_8601_STYLE): style
        for style, pattern in sorted(DATE_STYLES.items(), reverse=True)
    }
    values_df = df.unpivot(
        [], [column_named(name) for name in columns], "column_name", "text"
    ).dropna()

    def score_style(style: int) -> Column:
        failure_count = count_if(styled_time(col("text"), style).isNull())
        return struct(failure_count.alias("lost_count"), lit(style).alias("style"))

    best_score = least(*map(score_style, distinct_styles.values())).alias("best")
    scores_df = values_df.groupBy("column_name").agg(
        count("*").alias("value_count"), best_score
    )
    style = "if(best.lost_count < value_count, best.style, NULL) AS style"
    return scores_df.selectExpr("column_name", style, "value_count", "best.lost_count")
