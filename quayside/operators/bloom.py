"""A Bloom filter built and applied with native Spark aggregations and joins.

Each key sets a few bits within one 64-bit word, so a membership test costs one hash lookup and one comparison. The
words are stored as arrays, one block per row, which keeps the broadcast close to the size of the raw bits: two bytes
per key, compared with forty or more for the keys themselves.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, LongType

from quayside.functions.names import column_named
from quayside.operators.broadcasts import get_broadcast_limit
from quayside.session import checkpoint_rows

# Gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 16
# With fewer bits, most absent keys would be false positives.
_MIN_BITS_PER_KEY = 2
_WORDS_PER_BLOCK = 512
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def _get_hash_key_types(df: DataFrame, keys: list[str]) -> dict[str, DataType]:
    """Return each key column's type, widening integral types to long so that equal values hash identically."""
    types = (field.dataType for field in df.select(*map(column_named, keys)).schema)
    return {
        key: LongType() if isinstance(data_type, IntegralType) else data_type
        for key, data_type in zip(keys, types)
    }


@dataclass(frozen=True)
class _BloomLayout:
    types: dict[str, DataType]
    blocks: int
    bits_set: int

    def place(self) -> tuple[Column, Column]:
        """Return a key's word index and its bitmask within that word."""
        key_hash = xxhash64(
            *[
                column_named(key).cast(data_type)
                for key, data_type in self.types.items()
            ]
        )
        positions = (
            shiftright(xxhash64(key_hash), 6 * i).bitwiseAND(63).cast("int")
            for i in range(self.bits_set)
        )
        masks = (
            call_function("shiftleft", expr("1L"), position) for position in positions
        )
        return pmod(key_hash, lit(self.blocks * _WORDS_PER_BLOCK)), reduce(
            Column.bitwiseOR, masks
        )


@dataclass(frozen=True)
class BloomFilter:
    """A set membership filter with no false negatives and few false positives."""

    _layout: _BloomLayout
    _blocks: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int) -> "BloomFilter | None":
        """Build a filter for ``num_keys`` keys within the broadcast limit. Return None if it would be ineffective."""
        spark = keys.sparkSession
        types = _get_hash_key_types(keys, keys.columns)
        num_blocks = min(
            math.ceil(num_keys * BITS_PER_KEY / _BLOCK_BITS),
            8 * get_broadcast_limit(spark) // _BLOCK_BITS,
        )
        # Strings that are equal under a collation may hash differently.
        is_collated = any(
            "collate" in data_type.simpleString() for data_type in types.values()
        )
        if (
            num_blocks < 1
            or num_blocks * _BLOCK_BITS < num_keys * _MIN_BITS_PER_KEY
            or is_collated
        ):
            return None
        layout = _BloomLayout(
            types,
            num_blocks,
            bits_set=min(6, num_blocks * _BLOCK_BITS // num_keys // 2),
        )
        zero_words = spark.range(num_blocks * _WORDS_PER_BLOCK).selectExpr(
            "id AS word", "0L AS bits"
        )
        words = (
            zero_words.union(keys.select(*layout.place()))
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
        )
        by_block = words.groupBy(expr(f"word div {_WORDS_PER_BLOCK} AS _block"))
        return cls(
            layout,
            checkpoint_rows(
                by_block.agg(
                    expr("sort_array(collect_list(struct(word, bits))).bits AS _words")
                )
            ),
        )

    def applies_to(self, df: DataFrame) -> bool:
        """Return whether the key types of ``df`` match the filter's, so that equal keys hash identically."""
        return _get_hash_key_types(df, list(self._layout.types)) == self._layout.types

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set, without a shuffle."""
        return self._join(df, "semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set, without a shuffle."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._layout.place()
        block_index = floor(word_index / _WORDS_PER_BLOCK)
        word = get("_words", (word_index % _WORDS_PER_BLOCK).cast("int"))
        return df.join(
            broadcast(self._blocks),
            (block_index == col("_block")) & (word.bitwiseAND(mask) == mask),
            how,
        )
