"""Exact top-k inner product search, using histogram-based selection instead of sorting scores.

Queries and candidates are grouped into blocks, and a task scores one pair of blocks at a time by matrix multiplication.
No scores are shuffled until each query's k-th highest score is known. Each pass aggregates a per-query score histogram
across all tasks and narrows the query's search range to the bin containing the k-th score. Once the bin width is 1, a
final pass keeps the scores above that threshold and as many ties as are needed.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.llm.arrays import concat_ranges
from quayside.session import checkpoint_rows, get_shuffle_partitions

BLOCK_VECTORS = 4096

_BITS_PER_PASS = 8
_QUERY_BATCH_SIZE = 128
_INTEGER_TYPES = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}
# Matrix multiplication is fast on doubles, which represent integers exactly up to this limit.
_MAX_EXACT_DOUBLE_INT = 1 << 53
# Scores that overflow 64 bits are clamped to these bounds, which preserves their order relative to other scores.
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def quantise_vector(vector: Column, scale: float = 64) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(sizes)) * width, sizes)
    ] = vectors.flatten().to_numpy()
    return matrix


class _CandidateBlock:
    """A block of candidates. Scores are computed as doubles, then recomputed exactly where precision may be lost."""

    def __init__(self, matrix: np.ndarray):
        self._whole = matrix
        self._doubles = matrix.astype(np.float64)
        self._norms = np.linalg.norm(self._doubles, axis=1)

    def scores(self, queries: np.ndarray) -> np.ndarray:
        products = queries.astype(np.float64) @ self._doubles.T
        norms = np.linalg.norm(queries, axis=1) * (1 + 1e-9)
        inexact_rows = np.flatnonzero(
            norms * self._norms.max() >= _MAX_EXACT_DOUBLE_INT
        )
        products[inexact_rows] = products[inexact_rows].clip(
            -_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT
        )
        scores = products.astype(np.int64)
        for row in inexact_rows:
            inexact, may_overflow = (
                norms[row] * self._norms >= limit
                for limit in (_MAX_EXACT_DOUBLE_INT, _HIGHEST)
            )
            scores[row, inexact] = self._whole[inexact] @ queries[row]
            scores[row, may_overflow] = (
                self._whole[may_overflow].astype(object) @ queries[row].astype(object)
            ).clip(_LOWEST, _HIGHEST)
        return scores


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    bin_bits: int,
    bins: int,
    width: int,
    skip_own_id: bool,
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a query batch, sorted candidate ids, scores and bin indices (-1 below the range, ``bins`` above it)."""
    for batch in batches:
        for query_block, candidate_block in zip(batch["queries"], batch["candidates"]):
            candidate_ids = candidate_block.values.field("id").to_numpy()
            candidates = _CandidateBlock(
                _to_matrix(candidate_block.values.field("vector"), width)
            )
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
                queries = query_block.values[start : start + _QUERY_BATCH_SIZE]
                scores = candidates.scores(_to_matrix(queries.field("vector"), width))
                first_bin = queries.field("low").to_numpy()[:, None] >> bin_bits
                underflow_bin = np.maximum(first_bin, _LOWEST + 1) - 1
                overflow_bin = np.minimum(first_bin, _HIGHEST - bins) + bins
                bin_indices = (scores >> bin_bits).clip(
                    underflow_bin, overflow_bin
                ) - first_bin
                if skip_own_id:
                    bin_indices[
                        queries.field("id").to_numpy()[:, None] == candidate_ids
                    ] = -1
                yield queries, candidate_ids, scores, bin_indices


def _build_query_batch(
    queries: pa.StructArray, rows: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: queries.field(name).take(rows) for name in ("id", "version")} | columns
    )


def _compute_histograms(
    score, range_bits: int, bin_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bins = 1 << range_bits - bin_bits
    for queries, _, _, bin_indices in score(batches, bin_bits, bins):
        # Add an underflow and an overflow bin for out-of-range scores.
        flat_indices = bin_indices + (np.arange(len(queries)) * (bins + 2) + 1)[:, None]
        counts = np.bincount(
            flat_indices.ravel(), minlength=len(queries) * (bins + 2)
        ).reshape(-1, bins + 2)[:, 1:-1]
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        # Prune bins that cannot contain the k-th score because this block alone has enough higher scores.
        rows, selected_bins = np.nonzero(
            (counts > 0) & (count_above < queries.field("wanted").to_numpy()[:, None])
        )
        yield _build_query_batch(
            queries, rows, bin=selected_bins, scores=counts[rows, selected_bins]
        )


def _select_top_candidates(
    score, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, candidate_ids, scores, bin_indices in score(
        batches, bin_bits=0, bins=1
    ):
        ties = bin_indices == 0
        first_ties = ties & (
            ties.cumsum(axis=1, dtype=np.int32)
            <= queries.field("wanted").to_numpy()[:, None]
        )
        rows, columns = np.nonzero((bin_indices > 0) | first_ties)
        yield _build_query_batch(
            queries, rows, vec_id=candidate_ids[columns], score=scores[rows, columns]
        )


def _narrowed(queries: DataFrame, histograms: DataFrame, bin_bits: int) -> DataFrame:
    """Narrow each query's range to the bin of its k-th score, or of its lowest score if it has fewer than k."""
    totals = histograms.groupBy("id", "version", "bin").agg(
        F.sum("scores").alias("scores")
    )
    count_above = F.sum("scores").over(
        Window.partitionBy("id", "version").orderBy(desc("bin"))
    ) - col("scores")
    bins = (
        totals.withColumn("above", count_above)
        .groupBy("id", "version")
        .agg(collect_list(struct("bin", "above")))
    )
    target_bin = array_min(F.filter("bins", lambda x: x["above"] < col("wanted")))
    lower_bound = shiftleft(shiftright("low", bin_bits) + target_bin["bin"], bin_bits)
    updates = {"low": lower_bound, "wanted": col("wanted") - target_bin["above"]}
    return (
        queries.join(bins.toDF("id", "version", "bins"), ["id", "version"])
        .withColumns(updates)
        .drop("bins")
    )


def _usable(vectors: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return vectors.where(is_valid).select(
        col("vec_id").cast("bigint").alias("id"), "vector"
    )


def _narrow_and_profile_vectors(
    vectors: DataFrame,
) -> tuple[DataFrame, int, int, float]:
    """Return the vectors downcast to the narrowest integer type, with their count, max length and max norm."""
    sum_of_squares = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    ((count, width, max_squared_norm),) = vectors.agg(
        F.count("*"), F.max(size("vector")), F.max(sum_of_squares)
    ).collect()
    max_norm = sqrt(max_squared_norm or 0)
    element_type = next(
        (name for name, bits in _INTEGER_TYPES.items() if max_norm < (1 << bits) - 1),
        "bigint",
    )
    return (
        vectors.withColumn("vector", col("vector").cast(f"array<{element_type}>")),
        count,
        width or 0,
        max_norm,
    )


def _group_into_blocks(vectors: DataFrame, num_blocks: int) -> DataFrame:
    block = pmod(xxhash64("id", "vector"), lit(num_blocks)).alias("block")
    return vectors.groupBy(block).agg(
        sort_array(collect_list(struct(*vectors.columns))).alias("vectors")
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` (see ``quantise_vector``); other columns are ignored. Ranks
    start at 1 and ties go to the smaller id. A query with fewer than ``k`` candidates returns them all. With
    ``skip_own_id``, candidates that share the query's id are excluded. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded, so an empty vector scores 0. Queries are deduplicated; candidates are not.
    If either input is empty, so is the result. Vectors may be of any size; an error is raised only if a score in the
    result does not lie strictly within the 64-bit range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, query_count, query_width, query_norm = _narrow_and_profile_vectors(
        _usable(queries)
    )
    candidates, candidate_count, candidate_width, candidate_norm = (
        _narrow_and_profile_vectors(_usable(candidates))
    )
    score_bound = ceil(query_norm * candidate_norm * (1 + 1e-9)) + 1
    score = partial(
        _score_batches, width=max(query_width, candidate_width), skip_own_id=skip_own_id
    )

    tile_rows, tile_cols = (
        max(1, ceil(count / block_vectors)) for count in (query_count, candidate_count)
    )
    candidate_blocks = checkpoint_rows(_group_into_blocks(candidates, tile_cols))
    num_partitions = min(
        tile_rows * tile_cols, get_shuffle_partitions(queries.sparkSession)
    )

    def build_tiles(query_state: DataFrame) -> DataFrame:
        """Pair every query block with every candidate block, using the tile id as the join key."""
        query_tiles = sequence(
            col("block") * tile_cols, (col("block") + 1) * tile_cols - 1
        )
        candidate_tiles = sequence(
            "block", lit(tile_rows * tile_cols - 1), lit(tile_cols)
        )
        left = _group_into_blocks(query_state, tile_rows).select(
            explode(query_tiles).alias("tile"), col("vectors").alias("queries")
        )
        right = candidate_blocks.select(
            explode(candidate_tiles).alias("tile"), col("vectors").alias("candidates")
        )
        return left.repartition(num_partitions, "tile").join(
            right.repartition(num_partitions, "tile").hint("merge"), "tile"
        )

    range_bits = min(64, score_bound.bit_length() + 1)
    lower_bound, remaining_k = (
        lit(value).cast("bigint") for value in (-1 << range_bits - 1, k)
    )
    query_state = queries.distinct().withColumns(
        {"version": xxhash64("vector"), "low": lower_bound, "wanted": remaining_k}
    )
    while range_bits:
        bin_bits = max(0, range_bits - _BITS_PER_PASS)
        histogram_fn = partial(_compute_histograms, score, range_bits, bin_bits)
        histograms = build_tiles(query_state).mapInArrow(
            histogram_fn, "id bigint, version bigint, bin bigint, scores bigint"
        )
        query_state, range_bits = (
            checkpoint_rows(_narrowed(query_state, histograms, bin_bits)),
            bin_bits,
        )

    matches = build_tiles(query_state).mapInArrow(
        partial(_select_top_candidates, score),
        "id bigint, version bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("id", "version").orderBy(desc("score"), "vec_id")
    )
    top_k = matches.select(
        col("id").alias("query_id"), rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)
    if (
        score_bound >= _HIGHEST
        and (top_k := checkpoint_rows(top_k))
        .where(col("score").isin(_LOWEST, _HIGHEST))
        .first()
    ):
        raise ValueError(
            "The vectors are too large for exact scores; quantise them with a smaller scale"
        )
    return top_k
