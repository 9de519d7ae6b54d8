"""Range partitioning with roughly equal row counts, even for sparse, skewed or string keys.

Boundaries are taken from every n-th row in key order. A key value cannot be split, so all its rows fall in one range.
A hot key that spans two or more boundary ranks frees up that many ranges and gets a dedicated one. Every other range
then lies strictly between the boundary ranks before and after its own, so it has fewer than twice the mean row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, spark_partition_id
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.names import column_named
from quayside.operators.incremental import COMPARISONS, Mark
from quayside.session import checkpoint_rows, create_small_dataframe

RANGE_NO = "quayside_range"

_ORDERED_TYPES = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)
_NEGATED_COMPARISONS = {"<": ">=", "<=": ">"}


@dataclass(frozen=True)
class KeyRange:
    """A range of non-null keys, defined by (comparison operator, value) bounds that must all be satisfied."""

    bounds: Sequence[tuple[str, Mark]]

    def holds(self, key: Column) -> Column:
        """Check whether a key is in the range."""
        conditions = [
            COMPARISONS[op](key, lit(bound.zoned_text).cast(bound.data_type))
            for op, bound in self.bounds
        ]
        return reduce(and_, conditions, key.isNotNull())

    def sql(self, key: str, to_literal: Callable[[Mark], str]) -> str:
        """Render the range as a SQL predicate, using ``to_literal`` to format bounds in the database's dialect."""
        return (
            " AND ".join(f"{key} {op} {to_literal(bound)}" for op, bound in self.bounds)
            or f"{key} IS NOT NULL"
        )


def require_orderable_type(data_type: DataType) -> DataType:
    """Return ``data_type`` if it is supported for range boundaries, otherwise raise ``ValueError``."""
    if not isinstance(data_type, _ORDERED_TYPES):
        raise ValueError(
            f"Ranges need a key of numbers, times or text, not of {data_type.simpleString()}"
        )
    return data_type


def compute_boundary_ranks(row_count: int, num_ranges: int) -> list[int]:
    """Return the 1-based rank of the last row in each equal-sized range."""
    if num_ranges < 1:
        raise ValueError("There must be at least one range")
    return sorted(
        {
            -(-row_count * range_no // num_ranges)
            for range_no in range(1, num_ranges + 1)
        }
    )


def build_ranges_from_boundaries(
    boundaries: Sequence[tuple[Mark, int]],
) -> list[KeyRange]:
    """Build ranges from the ascending keys at ``compute_boundary_ranks``, each paired with how many ranks it spans.

    The first and last ranges are open-ended, so keys added later are still read.
    """
    upper = [
        (op, key)
        for key, rank_count in boundaries
        for op in (("<", "<=") if rank_count > 1 else ("<=",))
    ][:-1]
    lower = [(_NEGATED_COMPARISONS[op], key) for op, key in upper]
    return [
        KeyRange([*lower[max(index - 1, 0) : index], *upper[index : index + 1]])
        for index in range(len(upper) + 1)
    ]


def compute_balanced_ranges(df: DataFrame, key: str, num_ranges: int) -> list[KeyRange]:
    """Compute up to ``num_ranges`` balanced key ranges from exact counts. Only distinct keys are shuffled."""
    counts = df.groupBy(column_named(key).alias("key")).count().where("key IS NOT NULL")
    data_type = require_orderable_type(counts.schema["key"].dataType)
    partitioned = checkpoint_rows(
        counts.repartitionByRange("key").withColumn("part", spark_partition_id())
    )
    partition_sizes = dict(sorted(partitioned.groupBy("part").sum("count").collect()))
    offsets = list(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    offsets_df = broadcast(
        create_small_dataframe(df.sparkSession, offsets, "part int, before bigint")
    )
    last_rank = col("before") + F.sum("count").over(
        Window.partitionBy("part").orderBy("key")
    )
    ranks = lit(compute_boundary_ranks(sum(partition_sizes.values()), num_ranges))
    rank_count = size(
        F.filter(
            ranks,
            lambda rank: rank.between(col("last") - col("count") + 1, col("last")),
        )
    )
    boundary_keys = (
        partitioned.join(offsets_df, "part")
        .withColumn("last", last_rank)
        .where(rank_count > 0)
    )
    boundaries = sorted(
        boundary_keys.select(
            "last", Mark.text_of(col("key"), data_type), rank_count
        ).collect()
    )
    return build_ranges_from_boundaries(
        [(Mark(text, data_type), count) for _, text, count in boundaries]
    )
