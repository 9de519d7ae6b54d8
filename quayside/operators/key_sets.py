"""Look up the keys of an incoming load in a target table that may be thousands of times larger.

Most loads are small enough to broadcast, so the target is scanned but never shuffled. The scan is filtered by the
load's min/max keys, which skips most row groups if the table was written in key order. When there are too many keys to
broadcast, a Bloom filter is used instead. Only target rows that pass it go through a shuffle join, with hot keys
salted, so shuffle size scales with the load rather than the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    count,
    lit,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from quayside.functions.names import column_named
from quayside.operators.bloom import BloomFilter
from quayside.operators.broadcasts import get_broadcast_limit, estimate_total_bytes
from quayside.operators.joins import (
    all_keys_not_null,
    count_by_side,
    distinct_keys,
    equi_join,
    salted_join,
)
from quayside.session import checkpoint_rows, checkpoint_with_metric

# Types that round-trip through strings losslessly in any time zone.
_RANGE_TYPES = (IntegralType, DateType, TimestampNTZType)


class KeySet:
    """The distinct keys of a DataFrame, measured to choose a join strategy.

    ``rows`` is re-evaluated later and must not change in the meantime. Keys containing a null never match unless
    ``nulls_match`` is set.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
    ):
        keys_df = (rows if nulls_match else rows.where(all_keys_not_null(keys))).select(
            *map(column_named, keys)
        )
        range_fields = [
            field
            for field in keys_df.schema
            if isinstance(field.dataType, _RANGE_TYPES)
        ]
        aggs = (
            count("*"),
            estimate_total_bytes(keys_df),
            *[_min_max_as_strings(field.name) for field in range_fields],
        )
        ((row_count, size_bytes, *ranges),) = keys_df.agg(*aggs).collect()
        broadcast_limit = get_broadcast_limit(rows.sparkSession)
        self.distinct = keys_df.distinct()
        self.is_small = size_bytes <= broadcast_limit
        self._filter = None
        self._keys = keys
        self._nulls_match = nulls_match
        self._ranges = list(zip(range_fields, ranges))
        if size_bytes > broadcast_limit > 0:
            # The keys may fit once deduplicated. An estimate can size the Bloom filter, but broadcasting requires a
            # measured size.
            ((cardinality,),) = keys_df.agg(
                approx_count_distinct(xxhash64(*map(column_named, keys)))
            ).collect()
            if size_bytes * cardinality <= broadcast_limit * row_count:
                self.distinct, size_bytes = checkpoint_with_metric(
                    self.distinct, estimate_total_bytes(keys_df)
                )
                self.is_small = size_bytes <= broadcast_limit
            self._filter = (
                None if self.is_small else BloomFilter.of(keys_df, cardinality)
            )

    def candidates(self, target: DataFrame) -> DataFrame:
        """Prefilter the target to possible matches without a shuffle. The result is exact for a small key set."""
        for field, bounds in self._ranges:
            key = column_named(field.name)
            in_range = key.between(
                *[lit(bound).cast(field.dataType) for bound in bounds]
            )
            target = target.where(
                in_range | key.isNull() if self._nulls_match else in_range
            )
        if self._can_filter(target):
            return self._filter.passing(target)
        return self._join(target, self.distinct, "semi") if self.is_small else target

    def matching(self, target: DataFrame) -> DataFrame:
        """Return the target rows whose key is in the set."""
        candidates = self.candidates(target)
        return (
            candidates
            if self.is_small
            else self._join(candidates, self.distinct, "semi")
        )

    def others(self, target: DataFrame) -> DataFrame:
        """Return the target rows whose key is not in the set."""
        if self._can_filter(target):
            return self._filter.failing(target).union(
                self._join(self._filter.passing(target), self.distinct, "anti")
            )
        return self._join(target, self.distinct, "anti")

    def unseen(self, rows: DataFrame, target: DataFrame) -> DataFrame:
        """Filter ``rows``, the DataFrame this set was built from, to the keys missing from the target.

        A large set, such as a full source table, usually has few new keys. Only key columns are shuffled to find them.
        """
        existing = self.candidates(target)
        keys = self._keys
        if self.is_small:
            return self._join(rows, distinct_keys(existing, keys), "anti")
        counts = count_by_side(
            rows,
            existing if self._nulls_match else existing.where(all_keys_not_null(keys)),
            keys,
        )
        new_keys = checkpoint_rows(
            counts.where("side = 'left_only'").select(*map(column_named, keys))
        )
        return KeySet(new_keys, keys, nulls_match=True).matching(rows)

    def look_up(self, rows: DataFrame, target: DataFrame) -> DataFrame:
        """Left-join the set's source ``rows`` to a target that has one row per key and only a few numeric columns."""
        return self._join(rows, self.candidates(target), "left")

    def _can_filter(self, target: DataFrame) -> bool:
        return self._filter is not None and self._filter.applies_to(target)

    def _join(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Use a broadcast join if the set is small, otherwise a salted join.

        For a small set, ``lookup`` has at most one row per key in the set, which bounds the broadcast size.
        """
        if self.is_small:
            return equi_join(
                rows, broadcast(lookup), self._keys, how, self._nulls_match
            )
        return salted_join(rows, lookup, self._keys, how, nulls_match=self._nulls_match)


def _min_max_as_strings(name: str) -> Column:
    return array(F.min(column_named(name)), F.max(column_named(name))).cast(
        "array<string>"
    )


def filter_new_rows(
    rows: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``target``, preserving duplicates."""
    return KeySet(rows, keys, nulls_match=nulls_match).unseen(rows, target)
