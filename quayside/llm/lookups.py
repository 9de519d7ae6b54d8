"""Word and phrase lookup tables of arbitrary size for use within tasks.

The most frequent entries are serialized with the task, so hot keys that would skew a join are never shuffled. The
remaining entries are joined to the documents that need them. A fixed-size Bloom filter removes most keys that are not
in the table before that join. Neither the frequency cutoff nor the Bloom filter affects lookup results.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_set, lit, struct
from pyspark.sql.types import ArrayType

from quayside.llm.arrays import parent_indices
from quayside.llm.documents import (
    ROW_KEY,
    select_with_row_key,
    checkpoint_and_clean_shuffle,
    valid_utf8_text,
    join_results,
)
from quayside.llm.frequent import is_frequent
from quayside.llm.texts import iter_text_batches
from quayside.operators.joins import salted_join

# Dictionary-encoded keys per text: (key dictionary, indices into it, per-text offsets into the indices).
KeyLists = tuple[pa.Array, np.ndarray, np.ndarray]

_BLOOM_FILTER_CELLS = 1 << 20


def _bloom_filter_positions(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter cell index and bit mask."""
    hashes = hash_array(keys.to_numpy(zero_copy_only=False), categorize=False).view(
        np.int64
    )
    return (hashes >> 6) % _BLOOM_FILTER_CELLS, 1 << (hashes & 63)


def _build_bloom_filter(table: DataFrame) -> np.ndarray:
    def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_bloom_filter_positions(batch["key"])), ["cell", "bit"]
            )

    cells = (
        table.select("key")
        .mapInArrow(hash_keys, "cell bigint, bit bigint")
        .groupBy("cell")
        .agg(bit_or("bit"))
    )
    cell_idx, bit_masks = (column.to_numpy() for column in cells.toArrow().columns)
    bloom_filter = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    bloom_filter[cell_idx] = bit_masks
    return bloom_filter


def known_entries(common: pa.Table, fetched: pa.ListArray) -> pa.Table:
    """Append the entries fetched for a batch to the common entries, within a task. May return duplicate keys."""
    rare = fetched.flatten()
    if not len(rare):
        return common
    return pa.concat_tables(
        [common, pa.Table.from_struct_array(rare)], promote_options="permissive"
    )


@dataclass(frozen=True)
class Lookup:
    """Lookup table on ``key``, with ``common`` entries in memory and any ``rare`` ones behind a Bloom filter (``sieve``)."""

    common: pa.Table
    rare: DataFrame
    sieve: np.ndarray | None

    @classmethod
    def of(cls, table: DataFrame, common_entries: int) -> "Lookup":
        """Build a lookup from a materialized table of distinct keys, positive ``uses`` counts and any bounded-size values."""
        is_common = is_frequent(table, "uses", common_entries)
        common, rare = (
            table.where(condition).drop("uses") for condition in (is_common, ~is_common)
        )
        return cls(
            common.toArrow().combine_chunks(),
            rare,
            None if rare.isEmpty() else _build_bloom_filter(rare),
        )

    def drop(self, *value_cols: str) -> "Lookup":
        """Return a copy without the given value columns."""
        return replace(
            self,
            common=self.common.drop_columns(list(value_cols)),
            rare=self.rare.drop(*value_cols),
        )

    def fetch(
        self,
        docs: DataFrame,
        output_col: str,
        extract_keys: Callable[..., Iterable[KeyLists]],
        *input_cols: str,
    ) -> DataFrame:
        """Add a column with the rare entries each document needs, to be passed to ``known_entries``.

        ``extract_keys`` is called with batches of texts and the corresponding ``input_cols`` values. If there are no
        rare entries, nothing is read or shuffled.
        """
        if self.sieve is None:
            return docs.withColumn(
                output_col, lit(None).cast(ArrayType(self.rare.schema.toNullable()))
            )
        bloom_filter = self.sieve
        common_keys = self.common["key"].combine_chunks()

        def needs_fetch(keys: pa.Array) -> np.ndarray:
            cell_idx, bit_masks = _bloom_filter_positions(keys)
            is_candidate = bloom_filter[cell_idx] & bit_masks != 0
            is_candidate[is_candidate.copy()] = ~pc.is_in(
                keys.filter(is_candidate), common_keys
            ).to_numpy(zero_copy_only=False)
            return is_candidate

        def emit_join_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in iter_text_batches(batch["text"]):
                    for keys, key_idx, offsets in extract_keys(
                        texts, *batch[rows].select(input_cols).columns
                    ):
                        fetch_mask = needs_fetch(keys)[key_idx]
                        text_key_pairs = np.unique(
                            parent_indices(offsets)[fetch_mask].astype(np.int64) << 32
                            | key_idx[fetch_mask]
                        )
                        join_keys = keys.take(text_key_pairs & 0xFFFFFFFF).cast(
                            common_keys.type
                        )
                        yield batch[rows].select(ROW_KEY).take(
                            text_key_pairs >> 32
                        ).append_column("key", join_keys)

        schema = f"doc bigint, version bigint, key {self.rare.schema['key'].dataType.simpleString()}"
        requested_keys = checkpoint_and_clean_shuffle(
            select_with_row_key(
                docs, valid_utf8_text().alias("text"), *input_cols
            ).mapInArrow(emit_join_keys, schema)
        )
        entries = collect_set(struct(*self.rare.columns)).alias(output_col)
        fetched = checkpoint_and_clean_shuffle(
            salted_join(requested_keys, self.rare, ["key"], "inner")
            .groupBy(*ROW_KEY)
            .agg(entries)
        )
        return join_results(docs, fetched, lambda matched: matched)
