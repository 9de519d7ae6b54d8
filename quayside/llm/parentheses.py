"""Ordered trees as balanced parentheses, based on Navarro and Sadakane, "Fully functional succinct trees" (2014).

A depth-first traversal writes '(' on entering a node and ')' on leaving it. The *excess* at a position is the number of
parentheses still open after it. All operations are vectorized over positions, so a task can query all nodes at once.
"""

import numpy as np

# Each block packs eight parentheses into a byte, least significant bit first, with 1 for '('.
_BLOCK_SIZE = 8
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_PREFIX_EXCESS = (2 * _BITS.astype(np.int8) - 1).cumsum(axis=1, dtype=np.int8)


class _RankBitVector:
    """Packed bit vector that stores the number of set bits before each block for rank queries."""

    def __init__(self, bits: np.ndarray):
        self.blocks = np.append(np.packbits(bits, bitorder="little"), np.uint8(0))
        popcounts = np.bitwise_count(self.blocks)
        self.before = popcounts.cumsum(dtype=np.int64) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block, bit = np.divmod(positions, _BLOCK_SIZE)
        return self.before[block] + np.bitwise_count(
            self.blocks[block] & (1 << bit) - 1
        )


class BalancedParentheses:
    """Balanced parentheses sequence (True for '('), indexed by a range min-max tree over each block's excess."""

    def __init__(self, is_open: np.ndarray):
        self._opens = _RankBitVector(is_open)
        self._leaves = _RankBitVector(is_open & ~np.roll(is_open, -1))
        blocks = self._opens.blocks
        self._excess_before = 2 * self._opens.before - _BLOCK_SIZE * np.arange(
            len(blocks)
        )
        # Heap layout: range ``i`` has children ``2 * i`` and ``2 * i + 1``. Ranges past the last block are empty.
        self._first_block = width = 1 << len(blocks).bit_length()
        self._least = np.full(2 * width, len(is_open))
        self._greatest = np.full(2 * width, -1)
        self._least[width:][: len(blocks)] = (
            self._excess_before + _BYTE_PREFIX_EXCESS.min(axis=1)[blocks]
        )
        self._greatest[width:][: len(blocks)] = (
            self._excess_before + _BYTE_PREFIX_EXCESS.max(axis=1)[blocks]
        )
        while width := width // 2:
            self._least[width : 2 * width] = (
                self._least[2 * width : 4 * width].reshape(-1, 2).min(axis=1)
            )
            self._greatest[width : 2 * width] = (
                self._greatest[2 * width : 4 * width].reshape(-1, 2).max(axis=1)
            )

    def nodes_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the rank of '(' at each position. For an opening parenthesis, this is its node's preorder index."""
        return self._opens.rank(positions)

    def leaves_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the rank of the leaf pattern '()' at each position."""
        return self._leaves.rank(positions)

    def find_close(self, positions: np.ndarray, levels_up: int = 0) -> np.ndarray:
        """Return the closing position of each node opened at ``positions``, or of its ``levels_up`` ancestor, which must exist."""
        return self._search_forward(
            positions, 2 * self.nodes_before(positions) - positions - levels_up
        )

    def _reaches(self, ranges: np.ndarray, excess: np.ndarray) -> np.ndarray:
        return (self._least[ranges] <= excess) & (excess <= self._greatest[ranges])

    def _hits(self, blocks: np.ndarray, excess: np.ndarray) -> np.ndarray:
        return (
            _BYTE_PREFIX_EXCESS[self._opens.blocks[blocks]]
            == (excess - self._excess_before[blocks])[:, None]
        )

    def _search_forward(self, positions: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Find the next position with the given excess: scan the current block, then ascend and descend the min-max tree."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_SIZE)
        matches = self._hits(blocks, excess) & (
            np.arange(_BLOCK_SIZE) > bit_offsets[:, None]
        )
        unresolved = np.flatnonzero(~matches.any(axis=1))
        ranges = self._first_block + blocks[unresolved] + 1
        target_excess = excess[unresolved]
        active = np.arange(len(unresolved))
        while len(
            active := active[~self._reaches(ranges[active], target_excess[active])]
        ):
            ranges[active] = (ranges[active] + 1) >> (ranges[active] & 1)
        active = np.arange(len(unresolved))
        while len(active := active[ranges[active] < self._first_block]):
            left_child = 2 * ranges[active]
            ranges[active] = left_child + ~self._reaches(
                left_child, target_excess[active]
            )
        blocks[unresolved] = ranges - self._first_block
        matches[unresolved] = self._hits(blocks[unresolved], target_excess)
        return blocks * _BLOCK_SIZE + matches.argmax(axis=1)
