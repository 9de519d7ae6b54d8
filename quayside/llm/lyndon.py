"""Suffix grouping by Lyndon prefix: phase one of Baier, "Linear-time suffix sorting" (CPM 2016).

Suffixes are initially grouped by their first symbol, and groups are processed in descending order. By the time a group
is processed, its members share their full Lyndon prefix. Each member appends that prefix to the prefix of its previous
smaller suffix, which then moves to a new group. Every suffix is processed once and causes at most one move.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges, runs


class _SuffixGroups:
    """Suffixes grouped by the part of their Lyndon prefix that is known so far.

    A group occupies consecutive suffix array slots, and its id is the first slot. Member lists are written once, in
    text order. A suffix that moves to another group leaves a stale entry, which is detected by checking ``of``.
    """

    def __init__(self, nodes: np.ndarray, first_symbols: np.ndarray, node_count: int):
        size = len(nodes)
        self.of = np.full(node_count, -1, np.int32)
        self.ending_at, self._end, self._list_start, self._list_size = np.empty(
            (4, size + 1), np.int32
        )
        self._lists = np.empty(2 * size, np.int32)
        self._listed = 0
        sorted_keys = np.sort(first_symbols << 31 | nodes)
        self._create(
            sorted_keys & 0x7FFFFFFF, sorted_keys >> 31, np.arange(size, dtype=np.int32)
        )

    def _create(self, nodes: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> None:
        starts, sizes = runs(keys)
        groups = slots[starts]
        self.of[nodes] = groups.repeat(sizes)
        self._end[groups] = ends = groups + sizes
        self.ending_at[ends] = groups
        self._list_start[groups], self._list_size[groups] = self._listed + starts, sizes
        self._lists[self._listed : self._listed + len(nodes)] = nodes
        self._listed += len(nodes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the current members of the given groups, concatenated in group order."""
        sizes = self._list_size[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], sizes)]
        return candidates[self.of[candidates] == groups.repeat(sizes)]

    def extend(self, nodes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes whose prefix grew by ``repeats`` copies of a word to new groups directly above their old ones."""
        keys = self.of[nodes].astype(np.int64) << 31 | repeats
        order = keys.argsort(kind="stable")[np.count_nonzero(keys < 0) :]
        nodes, keys = nodes[order], keys[order]
        starts, moved_counts = runs(keys >> 31)
        old_groups = keys[starts] >> 31
        self._end[old_groups] = ends = self._end[old_groups] - moved_counts
        is_nonempty = ends > old_groups
        self.ending_at[ends[is_nonempty]] = old_groups[is_nonempty]
        self._create(nodes, keys, concat_ranges(ends, moved_counts))


class Step(NamedTuple):
    """The highest remaining group of each shard. Its ``members`` form runs of ``repeats`` equal prefixes."""

    first_slots: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    after: np.ndarray


def suffix_nodes(offsets: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each symbol's node index and the node count for a list with a sentinel before and after each text."""
    nodes = np.arange(1, offsets[-1] + 1, dtype=np.int32) + parent_indices(offsets)
    return nodes, len(nodes) + len(offsets)


def descending_groups(
    symbols: np.ndarray, offsets: np.ndarray, texts_per_shard: np.ndarray
) -> Iterator[Step]:
    """Yield the final suffix groups of consecutive shards of texts, in descending order.

    Symbols must be below 2 ** 32 and greater in each successive shard. Shards are independent, so each step processes
    one group from every shard, giving NumPy long arrays even though most groups are tiny. ``after`` is the next smaller
    suffix following each run of members.
    """
    nodes, node_count = suffix_nodes(offsets)
    groups = _SuffixGroups(nodes, symbols.astype(np.int64, copy=False), node_count)
    del nodes, symbols
    prev_node = np.arange(-1, node_count - 1, dtype=np.int32)
    next_node = np.arange(1, node_count + 1, dtype=np.int32)
    shard_offsets = offsets[sizes_to_offsets(texts_per_shard)]
    lower = shard_offsets[:-1]
    upper = shard_offsets[1:].astype(np.int32)
    while (is_active := upper > lower).any():
        lower, upper = lower[is_active], upper[is_active]
        highest_groups = groups.ending_at[upper]
        members = groups.members(highest_groups)
        # Greater suffixes are already unlinked, so the node before a run of members is their previous smaller suffix.
        predecessors = prev_node[members]
        (bounds,) = np.concatenate(
            ([True], predecessors[1:] != members[:-1], [True])
        ).nonzero()
        repeats = bounds[1:] - bounds[:-1]
        prev_smaller = predecessors[bounds[:-1]]
        next_smaller = next_node[members[bounds[1:] - 1]]
        next_node[prev_smaller], prev_node[next_smaller] = next_smaller, prev_smaller
        groups.extend(prev_smaller, repeats)
        yield Step(
            highest_groups,
            upper - highest_groups,
            members,
            repeats.astype(np.int32),
            next_smaller,
        )
        upper = highest_groups


def lyndon_array(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word starting at each position. End of text sorts before every symbol."""
    min_symbol = int(symbols.min(initial=0))
    max_symbol = int(symbols.max(initial=0))
    text_symbol_keys = (
        parent_indices(offsets).astype(np.int64) * (max_symbol - min_symbol + 1)
        + symbols
    )
    nodes, node_count = suffix_nodes(offsets)
    lengths = np.zeros(node_count, np.int32)
    for step in descending_groups(
        np.unique_inverse(text_symbol_keys)[1],
        offsets,
        np.ones(len(offsets) - 1, np.int64),
    ):
        last_members = step.members[step.repeats.cumsum() - 1]
        lengths[step.members] = (step.after - last_members).repeat(step.repeats)
    return lengths[nodes]
