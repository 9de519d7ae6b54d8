"""Suffix array construction for the shards within a single task."""

import numpy as np

from quayside.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges, runs
from quayside.llm.lyndon import descending_groups, suffix_nodes
from quayside.llm.texts import Texts


def build_doubling_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of all positive symbols in suffix order, using prefix doubling.

    A 0 terminates a suffix, and the array must end with one. Equal suffixes are ordered by position.
    """
    size = len(symbols)
    order = np.flatnonzero(symbols)
    rank = np.arange(size)
    positions = order.copy()
    slots = np.arange(len(order))
    keys = symbols[order]
    prefix_length = 1
    while len(positions):
        key_order = np.argsort(keys)
        order[slots] = positions = positions[key_order]
        starts, sizes = runs(keys[key_order])
        rank[positions] = size + slots[starts].repeat(sizes)
        is_tied = (sizes > 1).repeat(sizes)
        positions = positions[is_tied]
        slots = slots[is_tied]
        keys = rank[positions] * 2 * size + rank[positions + prefix_length]
        prefix_length *= 2
    return order


def build_lyndon_suffix_arrays(texts: Texts, texts_per_shard: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of consecutive shards of texts, as positions in ``texts.data``.

    Each suffix stops at the end of its text, and equal suffixes are ordered by text index. Uses the grouping algorithm
    from Baier, "Linear-time suffix sorting" (CPM 2016), which needs no recursion or renaming:

    1. ``descending_groups`` groups the suffixes by their Lyndon prefix, following previous-smaller pointers.
    2. Groups are emitted in ascending order. Members differ only in what follows their Lyndon prefix, which is a
       smaller suffix and is therefore already ranked.
    """
    shard_ids = parent_indices(sizes_to_offsets(texts_per_shard)).astype(np.int64)
    steps = list(
        descending_groups(
            shard_ids[parent_indices(texts.offsets)] << 8 | texts.data,
            texts.offsets,
            texts_per_shard,
        )
    )

    nodes, node_count = suffix_nodes(texts.offsets)
    rank = np.arange(-node_count, 0, dtype=np.int32)
    while steps:
        group_starts, sizes, members, repeats, successors = steps.pop()
        remaining_repeats = repeats.cumsum().repeat(repeats) - np.arange(len(members))
        order = np.lexsort(
            (
                rank[successors].repeat(repeats),
                group_starts.repeat(sizes) + remaining_repeats,
            )
        )
        rank[members[order]] = concat_ranges(group_starts, sizes)
    suffixes = np.empty(len(nodes), np.int32)
    suffixes[rank[nodes]] = np.arange(len(nodes), dtype=np.int32)
    return suffixes
