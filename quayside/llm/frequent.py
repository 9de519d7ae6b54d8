"""Approximate top-k selection on a large table of counts, to choose the subset that is sent to every task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, log2

_LEVELS_PER_DOUBLING = 8


def is_frequent(counts: DataFrame, count_col: str, max_rows: int) -> Column:
    """Return a predicate that selects at most ``max_rows`` rows with the highest positive counts.

    The threshold comes from a log-scale histogram of a few hundred buckets, so rows with similar counts are kept or
    dropped together. Unlike a sort with a limit, this does not move the data into a single task.
    """
    bucket = floor(log2(count_col) * _LEVELS_PER_DOUBLING)
    cumulative_rows = 0
    for bucket_id, num_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > max_rows:
            return bucket > bucket_id
    return lit(True)


def most_frequent(counts: DataFrame, count_col: str, max_rows: int) -> DataFrame:
    """Return the rows that satisfy ``is_frequent``."""
    return counts.where(is_frequent(counts, count_col, max_rows))
