"""Partition text into small shards that co-locate identical byte windows, pruning text that cannot be duplicated.

A window's anchor is its minimizer: the minimum hash of its shorter substrings. Identical windows have the same anchor,
and adjacent windows usually do too, so a corpus has far fewer anchors than bytes. If an anchor occurs in only one
document, its windows are unique to that document. All other windows are sharded by the position of their anchor's first
occurrence, which keeps a duplicated passage contiguous.

An anchor shared by too many documents is salted across several shards. These *partial* shards have odd ids: a window
with no duplicate in a partial shard may still have one elsewhere.

The input is chunked into *pieces*: rows of ``doc``, ``version``, ``start`` and at most 65,535 windows in ``bytes``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from quayside.llm.arrays import to_list_array, sizes_to_offsets, parent_indices, runs
from quayside.llm.frequent import most_frequent
from quayside.llm.texts import Texts, iter_text_batches
from quayside.session import checkpoint_rows, get_shuffle_partitions

PIECE_KEY = ("doc", "version", "start")
PIECE_SCHEMA = "doc bigint, version bigint, start int"

_SPANS_SCHEMA = "doc array<bigint>, version array<bigint>, start array<int>, offset array<short>, windows array<short>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 20
_ANCHORS_PER_BUCKET = 1_250_000
_SAMPLED_PER_SALT = 100
_MAX_SALTED_ANCHORS = 1 << 20


def _hash_keys(*keys: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of the integer key arrays."""
    hashes = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        hashes = (hashes ^ key.astype(np.uint64)) * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _pack_by_bucket(
    hashes: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row of arrays per ``bucket``: a third the size of one row per entry, and much faster."""
    bucket_ids = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, sizes = runs(bucket_ids[order])
    list_columns = {
        name: to_list_array(sizes_to_offsets(sizes), values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **list_columns}
    )


def _apply_per_bucket(
    packed_df: DataFrame, buckets: int, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Call ``func`` with each bucket's unpacked columns as keyword arguments, using one task per bucket."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            names = buffered[0].schema.names
            columns = {
                name: np.concatenate(
                    [batch[name].flatten().to_numpy() for batch in buffered]
                )
                for name in names
            }
            buffered.clear()
            yield func(**columns)

    return (
        packed_df.repartitionById(buckets, "bucket")
        .drop("bucket")
        .mapInArrow(process_partition, schema)
    )


def _merge_adjacent_spans(
    shard: np.ndarray, offset: np.ndarray, windows: np.ndarray, **piece: np.ndarray
) -> pa.RecordBatch:
    """Merge adjacent spans with the same piece and shard, deduplicating spans that come from duplicate rows."""
    offset = offset.view(np.uint16)
    order = np.lexsort((offset, *piece.values()))
    order = order[runs(offset[order], *(key[order] for key in piece.values()))[0]]
    prefix_sums = sizes_to_offsets(windows.view(np.uint16)[order])
    starts, sizes = runs(
        shard[order],
        offset[order] - prefix_sums[:-1],
        *(key[order] for key in piece.values()),
    )
    columns = {**piece, "shard": shard, "offset": offset.astype(np.int32)}
    num_windows = (prefix_sums[starts + sizes] - prefix_sums[starts]).astype(np.int32)
    return pa.record_batch(
        {name: values[order[starts]] for name, values in columns.items()}
        | {"windows": num_windows}
    )


@dataclass(frozen=True)
class Sharding:
    """Strategy for sharding windows of ``window`` bytes by anchors of ``anchor`` bytes.

    For each anchor, a shard receives at most about ``crowd`` documents and a task at most ``bucket_crowd``. Anchors
    that first occur within ``reach`` bytes of the same text share a shard, giving it ``crowd * reach`` windows.
    """

    window: int
    anchor: int
    crowd: int
    bucket_crowd: int = 100_000
    reach: int = 1024

    def _anchors(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return the piece index, offset, window count and anchor of each span of windows that share an anchor."""
        hashes, width = texts.data.astype(np.uint64), 1
        while width < self.anchor:
            step = min(width, self.anchor - width)
            combined = hashes[:-step] * (_HASH_MULTIPLIER + np.uint64(2 * width))
            combined ^= hashes[step:]
            hashes, width = combined, width + step
        hashes *= _HASH_MULTIPLIER
        while width < self.window:
            step = min(width - self.anchor + 1, self.window - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step

        ends = texts.offsets[1:] - self.window + 1
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = hashes[1:] != hashes[:-1]
        is_boundary[texts.offsets[:-1]] = is_boundary[ends] = True
        bounds = np.flatnonzero(is_boundary)
        piece_idx = parent_indices(np.searchsorted(bounds[:-1], texts.offsets))
        in_piece = bounds[:-1] < ends[piece_idx]
        starts = bounds[:-1][in_piece]
        piece_idx = piece_idx[in_piece]
        return (
            piece_idx,
            starts - texts.offsets[piece_idx],
            np.diff(bounds)[in_piece],
            _hash_keys(hashes[starts]),
        )

    def _salted_anchors(
        self, pieces: DataFrame, piece_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample for hot anchors that would overload one task. Return them sorted, with the salt count for each."""
        if piece_count <= self.bucket_crowd:
            return np.empty(0, np.uint64), np.empty(0, np.uint64)

        def extract_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in iter_text_batches(batch["bytes"], _CHUNK_BYTES):
                    piece_idx, _, _, anchor = self._anchors(texts)
                    yield pa.record_batch(
                        {
                            "anchor": anchor.view(np.int64),
                            "doc": batch["doc"][rows].take(piece_idx),
                        }
                    )

        per_salt = min(_SAMPLED_PER_SALT, self.bucket_crowd)
        sample = pieces.sample(per_salt / self.bucket_crowd, seed=0).mapInArrow(
            extract_anchors, "anchor long, doc long"
        )
        hot_anchors = checkpoint_rows(
            sample.distinct().groupBy("anchor").count().where(col("count") > per_salt)
        )
        table = most_frequent(hot_anchors, "count", _MAX_SALTED_ANCHORS).toArrow()
        anchors = table["anchor"].to_numpy().view(np.uint64)
        num_salts = -(-table["count"].to_numpy() // per_salt)
        return np.sort(anchors), num_salts[np.argsort(anchors)].astype(np.uint64)

    def _stretches(
        self, pieces: DataFrame, piece_count: int, buckets: int
    ) -> DataFrame:
        """Bucket all spans by anchor, salting hot anchors."""
        hot_keys, num_salts = self._salted_anchors(pieces, piece_count)

        def bucket_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in iter_text_batches(batch["bytes"], _CHUNK_BYTES):
                    piece_idx, offset, windows, anchor = self._anchors(texts)
                    keys = {
                        name: batch[name][rows].to_numpy()[piece_idx]
                        for name in PIECE_KEY
                    }
                    # A truncated hash is safe because collisions only send extra text to a shard.
                    bucket = anchor >> np.uint64(32)
                    short_hash = anchor.astype(np.int32) & ~1
                    hot_idx = np.flatnonzero(
                        np.searchsorted(hot_keys, anchor, "right")
                        > np.searchsorted(hot_keys, anchor)
                    )
                    bucket[hot_idx] += (
                        _hash_keys(keys["doc"][hot_idx])
                        % num_salts[np.searchsorted(hot_keys, anchor[hot_idx])]
                    )
                    short_hash[hot_idx] |= 1
                    offset = offset.astype(np.int16)
                    windows = windows.astype(np.int16)
                    yield _pack_by_bucket(
                        bucket,
                        buckets,
                        **keys,
                        offset=offset,
                        windows=windows,
                        anchor=short_hash,
                    )

        return pieces.mapInArrow(
            bucket_spans, f"bucket int, {_SPANS_SCHEMA}, anchor array<int>"
        )

    def _shards(
        self, anchor: np.ndarray, doc: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of spans whose anchor occurs in multiple documents, and the shard of each."""
        sorted_keys = np.sort(anchor.astype(np.int64) << 32 | np.arange(len(anchor)))
        starts, sizes = runs(sorted_keys >> 32)
        candidates = (
            sorted_keys[
                ((sizes > 1) | (sorted_keys[starts] >> 32 & 1 == 1)).repeat(sizes)
            ]
            & 0xFFFFFFFF
        )
        candidates = candidates[
            np.lexsort((position[candidates], doc[candidates], anchor[candidates]))
        ]
        starts, sizes = runs(anchor[candidates])
        doc_counts = runs(
            anchor[candidates[runs(anchor[candidates], doc[candidates])[0]]]
        )[1]
        first_idx = candidates[starts]
        # Round up to a power of two so adjacent anchors with slightly different counts get the same number of salts.
        num_salts = np.exp2(
            np.ceil(np.log2(np.maximum(doc_counts / self.crowd, 1)))
        ).astype(np.uint64)
        is_partial = (num_salts > 1) | (anchor[first_idx] & 1 == 1)
        shard_key = _hash_keys(
            doc[first_idx], position[first_idx] // self.reach, num_salts
        )
        salt = (_hash_keys(doc[candidates]) >> np.uint64(32)) % num_salts.repeat(sizes)
        shard = _hash_keys(shard_key.repeat(sizes), salt).view(
            np.int64
        ) & ~1 | is_partial.repeat(sizes)
        shared_idx = np.flatnonzero(((doc_counts > 1) | is_partial).repeat(sizes))
        shared_idx = shared_idx[np.argsort(candidates[shared_idx])]
        return candidates[shared_idx], shard[shared_idx]

    def passages(self, pieces: DataFrame) -> DataFrame:
        """Return the passages that may also occur in another document, as pieces with a ``shard`` column."""
        ((piece_count, window_count),) = pieces.agg(
            count("*"), F.sum(length("bytes") - self.window + 1)
        ).collect()
        estimated_spans = piece_count + 2 * (window_count or 0) // (
            self.window - self.anchor + 2
        )
        buckets = max(
            get_shuffle_partitions(pieces.sparkSession),
            -(-estimated_spans // _ANCHORS_PER_BUCKET),
        )

        def assign_shards(anchor: np.ndarray, **spans: np.ndarray) -> pa.RecordBatch:
            position = spans["start"] + spans["offset"].view(np.uint16)
            shared_idx, shard = self._shards(anchor, spans["doc"], position)
            shared = {name: values[shared_idx] for name, values in spans.items()}
            return _pack_by_bucket(
                _hash_keys(*(shared[name] for name in PIECE_KEY)),
                buckets,
                **shared,
                shard=shard,
            )

        by_anchor = self._stretches(pieces, piece_count, buckets)
        by_piece = _apply_per_bucket(
            by_anchor,
            buckets,
            assign_shards,
            f"bucket int, {_SPANS_SCHEMA}, shard array<bigint>",
        )
        merged = _apply_per_bucket(
            by_piece,
            buckets,
            _merge_adjacent_spans,
            f"{PIECE_SCHEMA}, shard bigint, offset int, windows int",
        )
        bytes_expr = (
            f"substring(bytes, offset + 1, windows + {self.window - 1}) AS bytes"
        )
        return pieces.join(merged, list(PIECE_KEY)).selectExpr(
            "shard", "doc", "version", "start + offset AS start", bytes_expr
        )
