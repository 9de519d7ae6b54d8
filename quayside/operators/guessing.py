"""Type inference for string columns. Each column gets the narrowest type that can represent all of its values.

Values with leading zeros are treated as codes, and those with more than 15 digits before a decimal point would lose
precision as doubles, so both remain strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_and,
    coalesce,
    collect_list,
    count,
    count_if,
    forall,
    get,
    getbit,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from quayside.functions.dates import ISO_8601_STYLE, styled_time
from quayside.functions.names import column_named
from quayside.operators.columns import with_computed_columns
from quayside.operators.grids import GRIDS_PER_TASK
from quayside.operators.joins import dimension_join
from quayside.operators.profiles import aggregate_per_column
from quayside.session import checkpoint_rows


def _is_iso_timestamp(text: Column) -> Column:
    return (text == trim(text)) & styled_time(text, ISO_8601_STYLE).isNotNull()


# Ordered narrowest first. No non-null value passes the first check, so it only matches all-null columns.
_CANDIDATE_TYPES = (
    ("string", lambda text: text.isNull()),
    ("bigint", lambda text: text.rlike(r"\A(?:0|-?[1-9][0-9]{0,17})\z")),
    (
        "double",
        lambda text: text.rlike(
            r"\A-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]+)?(?:[eE][+-][0-9]{1,2})?\z"
        ),
    ),
    ("boolean", lambda text: text.rlike(r"(?i)\A(?:true|false)\z")),
    (
        "date",
        lambda text: (length(text) == len("yyyy-MM-dd")) & _is_iso_timestamp(text),
    ),
    ("timestamp_ntz", _is_iso_timestamp),
)


def _to_bitmask(flags: Sequence[Column]) -> Column:
    """Encode one bit per candidate type, so results for chunks of a column can be merged with ``bit_and``."""
    return sum(
        (when(flag, 1 << index).otherwise(0) for index, flag in enumerate(flags)),
        lit(0),
    )


def _pick_narrowest_type(bits: Column) -> Column:
    matches = [
        when(getbit(bits, lit(index)) == 1, name)
        for index, (name, _) in enumerate(_CANDIDATE_TYPES)
    ]
    return coalesce(*matches, lit("string"))


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to the types inferred from all of their values in a single scan."""

    def build_aggregates(text: Column) -> dict[str, Column]:
        flags = [
            count_if(text.isNotNull() & ~predicate(text)) == 0
            for _, predicate in _CANDIDATE_TYPES
        ]
        return {"data_type": _pick_narrowest_type(_to_bitmask(flags))}

    inferred_types = aggregate_per_column(df, columns, build_aggregates).collect()
    return df.withColumns(
        {name: column_named(name).cast(data_type) for name, data_type in inferred_types}
    )


def profile_grid_columns(grids: DataFrame) -> DataFrame:
    """Transpose ``records`` into per-column ``values`` and add ``_fit``, each column's bitmask of compatible types."""

    def compute_type_mask(values: Column) -> Column:
        return _to_bitmask(
            [
                forall(array_compact(values), predicate)
                for _, predicate in _CANDIDATE_TYPES
            ]
        )

    by_column = transform(
        "header",
        lambda _, index: transform("records", lambda r: get(r["fields"], index)),
    )
    transposed = with_computed_columns(grids, values=by_column).drop("records")
    return with_computed_columns(
        transposed, _fit=transform("values", compute_type_mask)
    )


def with_table_types(profiled_grids: DataFrame) -> DataFrame:
    """Add ``types`` to the output of ``profile_grid_columns``, inferred across all grids of each ``table_name``.

    Only the bitmasks are shuffled, and they are joined back only for tables that span multiple grids.
    """
    grid_masks = profiled_grids.select(
        "table_name", posexplode("_fit").alias("position", "bits")
    )
    by_column = grid_masks.groupBy("table_name", "position")
    column_masks = by_column.agg(
        bit_and("bits").alias("bits"), count("*").alias("grids")
    )
    ordered_masks = sort_array(collect_list(struct("position", "bits")))["bits"]
    tables = column_masks.groupBy("table_name").agg(
        ordered_masks.alias("_table_fit"), F.max("grids").alias("grids")
    )
    multi_grid_tables = checkpoint_rows(tables.where("grids > 1").drop("grids"))
    joined = dimension_join(
        profiled_grids, multi_grid_tables, ["table_name"], rows_per_task=GRIDS_PER_TASK
    )
    types = transform(coalesce("_table_fit", "_fit"), _pick_narrowest_type)
    return joined.withColumn("types", types).drop("_fit", "_table_fit")
