"""Sequence packing for tokenized training documents, splitting only those longer than a sequence.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose size depends on the
capacity rather than the corpus. Each piece is then placed according to its rank among pieces of the same length. The
result is equivalent to packing the whole corpus at once, with no space wasted at partition boundaries.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.files import read_text
from quayside.llm.arrays import sizes_to_offsets, concat_ranges
from quayside.llm.documents import concat_binary, valid_utf8_text
from quayside.llm.texts import Texts, iter_text_batches
from quayside.llm.tokenizer import SegmentTokenizer, load_tokenizer
from quayside.session import checkpoint_rows, create_small_dataframe

_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120
_SALTS_PER_LENGTH = 1024


class Placement(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned ``per_sequence`` at a time to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._histogram = histogram
        self._left = Counter(histogram)
        self._sequences = 0
        # Runs of sequences with equal free space, as (free space, first sequence, sequence count), sorted ascending.
        self._gaps: list[tuple[int, int, int]] = []

    def _open(self, n_sequences: int) -> int:
        self._sequences += n_sequences
        return self._sequences - n_sequences

    def _place(
        self,
        length: int,
        n_pieces: int,
        first_sequence: int,
        per_sequence: int,
        free_space: int,
    ) -> None:
        rank = self._histogram[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                n_pieces,
                first_sequence,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self._left[length] -= n_pieces

    def _leave(self, free_space: int, first_sequence: int, n_sequences: int) -> None:
        if free_space and n_sequences:
            insort(self._gaps, (free_space, first_sequence, n_sequences))

    def match_large(self, lengths: list[int]) -> None:
        """Repeatedly pair the longest remaining piece with the longest one that fits. This gives a maximum matching."""
        while lengths:
            longest = lengths[-1]
            free_space = self._capacity - longest
            n_candidates = min(
                bisect_right(lengths, free_space),
                len(lengths) - (self._left[longest] == 1),
            )
            selected_lengths = (
                [longest, lengths[n_candidates - 1]] if n_candidates else [longest]
            )
            n_sequences = min(
                self._left[length] // selected_lengths.count(length)
                for length in selected_lengths
            )
            first_sequence = self._open(n_sequences)
            free_space = self._capacity
            for length in selected_lengths:
                self._place(length, n_sequences, first_sequence, 1, free_space)
                free_space -= length
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            self._leave(free_space, first_sequence, n_sequences)

    def best_fit(self, length: int) -> None:
        """Place each piece of this length in the smallest gap that fits, or in a new sequence if none does."""
        while remaining := self._left[length]:
            gap_idx = bisect_left(self._gaps, (length,))
            if gap_idx < len(self._gaps):
                free_space, first_sequence, n_sequences = self._gaps.pop(gap_idx)
            else:
                free_space = self._capacity
                n_sequences = -(-remaining // (self._capacity // length))
                first_sequence = self._open(n_sequences)
            per_sequence = free_space // length
            n_pieces = min(remaining, n_sequences * per_sequence)
            self._place(length, n_pieces, first_sequence, per_sequence, free_space)
            n_filled, remainder = divmod(n_pieces, per_sequence)
            n_used = n_filled + (remainder > 0)
            self._leave(free_space - per_sequence * length, first_sequence, n_filled)
            self._leave(
                free_space - remainder * length,
                first_sequence + n_filled,
                n_used - n_filled,
            )
            self._leave(free_space, first_sequence + n_used, n_sequences - n_used)


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pair pieces longer than a third of the capacity, then pack the rest using best-fit decreasing.

    Each length adds at most three runs of sequences, and each placement either more than halves a run's free space or
    exhausts a length, so there are O(capacity * log capacity) placements regardless of the number of pieces.
    """
    plan = _PackingPlan(histogram, capacity)
    plan.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.placements


class _CachingEncoder:
    """Text encoder with a memory-bounded cache of token ids per segment."""

    def __init__(self, tokenizer: SegmentTokenizer):
        self._tokenizer = tokenizer
        self._known = {}
        self._bytes = 0

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        if self._bytes > _MAX_CACHE_BYTES:
            self._known, self._bytes = {}, 0
        segments, offsets = self._tokenizer.parts(texts)
        dict_encoded = segments.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [segment for segment in distinct if segment not in self._known]
        new_ids = self._tokenizer.encode(cache_misses)
        self._known.update(zip(cache_misses, new_ids))
        self._bytes += (
            sum(map(len, cache_misses))
            + sum(map(len, new_ids))
            + _BYTES_PER_ENTRY * len(cache_misses)
        )
        ids = Texts.of(
            pa.array(list(map(self._known.get, distinct)), pa.large_binary()).take(
                dict_encoded.indices
            )
        )
        return ids.data.view(np.uint32), ids.offsets[offsets] // 4


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, the ``start`` and ``length`` of its tokens within the
    document, and ``ids`` encoded as little-endian 32-bit integers. Other columns are dropped. A null or empty text
    yields one piece containing only ``end_id``. Rows are processed independently, so null ids stay null and duplicate
    rows produce duplicate pieces.
    """
    tokenizer_definition = read_text(tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(load_tokenizer(tokenizer_definition))
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // capacity)
                text_idx = np.arange(len(texts)).repeat(piece_counts)
                piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                length = np.minimum(
                    token_counts[text_idx] - piece_idx * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(text_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": length,
                        "ids": Texts(ids.view(np.uint8), 4 * sizes_to_offsets(length))
                        .to_arrow()
                        .cast(pa.binary()),
                    }
                )

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), valid_utf8_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces into sequences with no gaps between them, adding each piece's ``sequence_id`` and ``offset``.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises ``ValueError``.
    Other columns are preserved. Ties between equal lengths are broken by a hash of ``doc_id`` and ``piece``, so the
    result is independent of partitioning. Duplicate rows are placed separately, and empty input returns no rows.
    """
    salt = pmod(xxhash64("doc_id", "piece"), lit(_SALTS_PER_LENGTH)).alias("salt")
    salted = checkpoint_rows(
        pieces.drop("sequence_id", "offset").select(
            "length", salt, struct("*").alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(salted.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Lengths can be heavily skewed, so rank within each salt and offset by the row count of the preceding salts.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt").count().withColumn("first", rank_offset)
    )
    rank_in_salt = (
        row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", col("first") + rank_in_salt
    )

    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    placements = create_small_dataframe(
        pieces.sparkSession, plan_packing(histogram, capacity), schema
    )
    # Binned range join: split each length's ranks into as many bands as it has placements, so a piece matches about two.
    length_window = Window.partitionBy("length")
    placements = placements.withColumn("width", ceil(avg("pieces").over(length_window)))
    bands = explode(
        expr("sequence(first_rank div width, (first_rank + pieces - 1) div width)")
    )
    banded = ranked.join(
        broadcast(placements.select("length", "width").distinct()), "length"
    )
    placed = banded.withColumn("band", expr("rank div width")).join(
        broadcast(placements.withColumn("band", bands)), ["length", "band"]
    )
    placed = placed.withColumn("nth", col("rank") - col("first_rank"))
    return placed.where("nth >= 0 AND nth < pieces").selectExpr(
        "row.*",
        "first_sequence + nth div per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for masking.

    Null document ids keep their position in ``doc_ids``. Empty input returns no rows.
    """
    piece = struct("offset", "doc_id", "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        concat_binary(col("pieces.ids")).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
