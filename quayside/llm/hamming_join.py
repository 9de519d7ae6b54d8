"""Hamming-distance similarity join for 64-bit fingerprints, using a grid join on per-segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its 32 two-bit segments. Flipping a bit
changes one coordinate by 1, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints.

A single grid over all axes would have too many neighbouring cells to probe. However, points within distance ``d``
differ on at most ``d`` axes. The axes are therefore split into bands, with one grid for each way of omitting ``d``
bands, so any two such points share a cell in at least one grid. Candidate pairs from the same cell are filtered by
Manhattan distance and then verified by exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from quayside.llm.arrays import chunk_slices, concat_ranges, runs, rebatch_by_key
from quayside.llm.components import union_components
from quayside.operators.joins import dimension_join
from quayside.session import checkpoint_rows

TILE_POINTS = 2048

_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
# Cost model: the probability that two random segments have equal popcounts, and a row's shuffle cost in comparisons.
_EQUAL_COUNT_PROBABILITY = 0.375
_ROW_COST = 300
_PAIRS_PER_CHUNK = 1 << 18
_POINTS_PER_CHUNK = 1 << 15


def segment_counts(fingerprint: Column) -> Column:
    """Embed a fingerprint by replacing each two-bit segment with its popcount."""
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def manhattan_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Manhattan distance between packed embeddings.

    Popcounts range from 0 to 2, so they differ by 1 if their low bits differ, and by 2 if only their high bits do.
    """
    diff = left ^ right
    low_diff = diff & np.uint64(_LOW_BITS_MASK)
    return np.bitwise_count(low_diff) + 2 * np.bitwise_count(
        diff >> np.uint64(1) & (low_diff ^ np.uint64(_LOW_BITS_MASK))
    )


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return each grid's axes as a signed bit mask.

    The number of bands minimizes the estimated cost, so larger inputs get more and finer grids.
    """

    def estimate_cost(band_count: int) -> float:
        points_per_cell = num_points * _EQUAL_COUNT_PROBABILITY ** (
            _NUM_SEGMENTS * (1 - max_distance / band_count)
        )
        return comb(band_count, max_distance) * (_ROW_COST + points_per_cell / 2)

    num_bands = min(range(max_distance + 1, _NUM_SEGMENTS + 1), key=estimate_cost)
    bands = [
        sum(0b11 << 2 * segment for segment in range(band, _NUM_SEGMENTS, num_bands))
        for band in range(num_bands)
    ]
    return [
        (sum(subset) + (1 << 63)) % (1 << 64) - (1 << 63)
        for subset in combinations(bands, num_bands - max_distance)
    ]


def _link_blocks(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare pairs within each block (side 0 with itself, side 1 with side 2) and emit only a spanning forest."""
    for batch in rebatch_by_key(batches, "block", _POINTS_PER_CHUNK):
        block, side = batch["block"].to_numpy(), batch["side"].to_numpy()
        bits, point = (
            batch[name].to_numpy().view(np.uint64) for name in ("fingerprint", "point")
        )
        block_end, side_end = (
            (starts + sizes).repeat(sizes)
            for starts, sizes in (runs(block), runs(block, side))
        )
        first_candidate = np.where(side == 0, np.arange(len(side)) + 1, side_end)
        pair_counts = block_end - first_candidate
        fingerprints, node_ids = np.unique(bits.view(np.int64), return_inverse=True)
        roots = np.arange(len(fingerprints))
        for chunk in chunk_slices(pair_counts, _PAIRS_PER_CHUNK):
            left = np.arange(chunk.start, chunk.stop).repeat(pair_counts[chunk])
            right = concat_ranges(first_candidate[chunk], pair_counts[chunk])
            in_range = np.flatnonzero(
                manhattan_distance(point[left], point[right]) <= max_distance
            )
            verified = in_range[
                np.bitwise_count(bits[left[in_range]] ^ bits[right[in_range]])
                <= max_distance
            ]
            roots = union_components(
                roots, node_ids[left[verified]], node_ids[right[verified]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[non_roots],
                "relative": fingerprints[roots[non_roots]],
            }
        )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. Cells with more than ``tile_points`` points are split into
    tiles, and each pair of tiles forms its own block. This spreads dense clusters across tasks without losing edges.
    """
    if not 0 <= max_distance < _NUM_SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {_NUM_SEGMENTS - 1}")
    masks = array(
        *[
            lit(mask).cast("bigint")
            for mask in grid_masks(fingerprints.count(), max_distance)
        ]
    )
    points = fingerprints.select(
        "fingerprint", segment_counts(col("fingerprint")).alias("point")
    )
    cell_id = xxhash64("mask", col("point").bitwiseAND(col("mask")))
    cell_points = points.withColumn("mask", explode(masks)).withColumn("cell", cell_id)

    tile_counts = cell_points.groupBy("cell").agg(
        ceil(count("*") / tile_points).alias("tiles")
    )
    joined = dimension_join(
        cell_points, checkpoint_rows(tile_counts.where("tiles > 1")), ["cell"]
    ).fillna({"tiles": 1})
    tile = pmod(xxhash64("fingerprint"), col("tiles"))
    other_tile = col("other")
    blocks = joined.withColumn(
        "other", explode(sequence(lit(0), col("tiles") - 1))
    ).select(
        xxhash64("cell", least(tile, other_tile), greatest(tile, other_tile)).alias(
            "block"
        ),
        when(tile == other_tile, 0)
        .when(tile < other_tile, 1)
        .otherwise(2)
        .alias("side"),
        "fingerprint",
        "point",
    )
    sorted_blocks = blocks.repartition("block").sortWithinPartitions("block", "side")
    return sorted_blocks.mapInArrow(
        partial(_link_blocks, max_distance), "fingerprint bigint, relative bigint"
    )
