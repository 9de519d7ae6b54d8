"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

``shared_passages`` shards the text so that identical windows are co-located. Each task sorts the suffixes of its shards
by Lyndon grouping. This makes identical windows adjacent, which identifies the first document containing each one.

A passage shared by very many documents is salted across several shards. Each shard forwards a window only for the first
document that contains it, and those candidates are compared in the next pass. Each pass reduces them several
hundredfold, so two or three passes suffice for almost any corpus and no task processes every copy of such a passage.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from quayside.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    rebatch_by_key,
)
from quayside.llm.documents import (
    ROW_KEY,
    concat_binary,
    select_with_row_key,
    let,
    checkpoint_and_clean_shuffle,
    text_or_empty,
    join_results,
)
from quayside.llm.shared_passages import PIECE_SCHEMA, Sharding
from quayside.llm.suffix_arrays import build_lyndon_suffix_arrays
from quayside.llm.texts import Texts

_WINDOWS_PER_CHUNK = 60_000
_BYTES_PER_BATCH = 5 << 19
# Later passes only see exact duplicates, which are deduplicated before sorting, so each shard can hold more documents.
# The bytes per document shrink by the same factor, keeping the total shard size constant.
_RETRY_SKEW_FACTOR = 16


def _min_owner_per_window(
    texts: Texts, texts_per_shard: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """For each window start position, return the smallest document id in its shard that contains the same window."""
    text_idx = parent_indices(texts.offsets)
    suffixes = build_lyndon_suffix_arrays(texts, texts_per_shard)
    suffixes = suffixes[suffixes + window <= texts.offsets[1:][text_idx[suffixes]]]
    # Compare adjacent suffixes several bytes at a time, using a strided view with an integer at every byte offset.
    width = min(8, 1 << window.bit_length() - 1)
    int_view = np.ndarray(
        len(texts.data) - width + 1, f"u{width}", texts.data, strides=(1,)
    )
    differs = np.zeros(len(suffixes), bool)
    for offset in {*range(0, window - width, width), window - width}:
        values = int_view[suffixes + offset]
        differs[1:] |= values[1:] != values[:-1]
    starts, sizes = runs(differs.cumsum(dtype=np.int32))
    min_doc_ids = np.empty(len(text_idx), np.int64)
    min_doc_ids[suffixes] = np.minimum.reduceat(
        doc_ids[text_idx[suffixes]], starts
    ).repeat(sizes)
    return min_doc_ids


def _scan_shards_for_duplicates(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges, and unresolved ranges with their ``bytes``. Input passages must be sorted by shard."""
    for batch in rebatch_by_key(batches, "shard", _BYTES_PER_BATCH, sized_by="bytes"):
        shard_ids = batch["shard"].to_numpy()
        doc_ids = batch["doc"].to_numpy()
        # Deduplicate passages within each shard before building its suffix array, keeping the earliest document.
        content_ids = batch["bytes"].dictionary_encode().indices.to_numpy()
        order = np.lexsort((doc_ids, content_ids, shard_ids))
        group_starts, counts = runs(shard_ids[order], content_ids[order])
        distinct_idx = order[group_starts]
        texts = Texts.of(batch["bytes"].take(distinct_idx))
        min_doc_ids = _min_owner_per_window(
            texts, runs(shard_ids[distinct_idx])[1], doc_ids[distinct_idx], window
        )

        offsets = texts.offsets[:-1].repeat(counts)
        num_windows = (np.diff(texts.offsets) - window + 1).repeat(counts)
        passage_idx = parent_indices(sizes_to_offsets(num_windows))
        positions = concat_ranges(offsets, num_windows)
        is_duplicate = min_doc_ids[positions] < doc_ids[order][passage_idx]
        starts, sizes = runs(passage_idx, is_duplicate)
        should_emit = is_duplicate[starts] | (
            shard_ids[order[passage_idx[starts]]] & 1 == 1
        )
        starts = starts[should_emit]
        sizes = sizes[should_emit] + window - 1
        row_idx = order[passage_idx[starts]]
        start_in_doc = (
            batch["start"].to_numpy()[row_idx]
            + positions[starts]
            - offsets[passage_idx[starts]]
        )
        yield pa.record_batch(
            {
                "doc": doc_ids[row_idx],
                "version": batch["version"].take(row_idx),
                "start": start_in_doc.astype(np.int32),
                "end": (start_in_doc + sizes).astype(np.int32),
                "repeated": is_duplicate[starts],
                "bytes": texts.copy_out(
                    positions[starts], np.where(is_duplicate[starts], 0, sizes)
                ),
            }
        )


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    def split_bytes(data: Column) -> Column:
        size = lit(_WINDOWS_PER_CHUNK + window - 1)
        starts = sequence(lit(0), length(data) - window, lit(_WINDOWS_PER_CHUNK))
        return transform(
            starts,
            lambda pos: struct(
                pos.alias("start"), data.substr(pos + 1, size).alias("bytes")
            ),
        )

    eligible_docs = docs.where(octet_length(text_or_empty()) >= window)
    pieces = select_with_row_key(
        eligible_docs, let(text_or_empty().cast("binary"), split_bytes).alias("pieces")
    )
    return pieces.select(*ROW_KEY, inline_outer("pieces"))


def _find_duplicate_ranges(docs: DataFrame, sharding: Sharding) -> DataFrame:
    pieces = _split_into_chunks(docs, sharding.window)
    window = sharding.window
    duplicate_dfs = []
    crowd = sharding.crowd * _RETRY_SKEW_FACTOR
    reach = sharding.reach // _RETRY_SKEW_FACTOR
    retry_sharding = replace(sharding, anchor=window, crowd=crowd, reach=reach)
    schema = f"{PIECE_SCHEMA}, end int, repeated boolean, bytes binary"
    while True:
        shards = (
            sharding.passages(pieces).repartition("shard").sortWithinPartitions("shard")
        )
        ranges = checkpoint_and_clean_shuffle(
            shards.mapInArrow(partial(_scan_shards_for_duplicates, window), schema)
        )
        duplicate_dfs.append(ranges.where("repeated").select(*ROW_KEY, "start", "end"))
        pieces = ranges.where("NOT repeated").select(*ROW_KEY, "start", "bytes")
        sharding = retry_sharding
        if pieces.isEmpty():
            return reduce(DataFrame.union, duplicate_dfs)


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges into a sorted array of spans for each document."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = ranges.withColumn("after_gap", col("start") > prev_max_end)
    with_span_id = with_gap_flag.withColumn(
        "span", count_if("after_gap").over(window_spec)
    )
    spans = with_span_id.groupBy(*ROW_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    return concat_binary(
        zip_with(starts, ends, lambda start, end: data.substr(start + 1, end - start))
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    crowd: int = 64,
    bucket_crowd: int = Sharding.bucket_crowd,
) -> DataFrame:
    """Add ``removed_spans`` (``start``/``end`` byte offsets) and the remainder as ``kept_bytes`` and ``kept_text``.

    A byte is removed if it is part of a substring of ``min_bytes`` bytes that also occurs in a document with a smaller
    id. Matches use the original input and never span documents, so a passage repeated only within one document is kept.
    ``kept_text`` contains U+FFFD where a span splits a character. Nothing is removed from null, empty or shorter texts.
    See ``documents`` for how null ids, duplicate rows, other columns and empty tables are handled.

    ``crowd`` and ``bucket_crowd`` are salting thresholds (see ``Sharding``). They never affect the result.
    """
    if min_bytes < 1 or min(crowd, bucket_crowd) < 2:
        raise ValueError("min_bytes must be at least 1, and a crowd at least 2")
    spans = _merge_overlapping_ranges(
        _find_duplicate_ranges(
            docs, Sharding(min_bytes, (min_bytes + 1) // 2, crowd, bucket_crowd)
        )
    )

    def build_output(result: Column) -> Column:
        data = text_or_empty().cast("binary")
        spans = result["spans"]
        kept_bytes = when(spans.isNull(), data).otherwise(
            let(data, lambda value: _remove_spans(value, spans))
        )
        empty_spans = array().cast("array<struct<start int, end int>>")
        return struct(
            coalesce(spans, empty_spans).alias("removed_spans"),
            kept_bytes.alias("kept_bytes"),
        )

    cleaned = join_results(docs, spans, build_output)
    return cleaned.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )
