"""Detection of consecutively repeated word sequences, as produced by looping generators and broken scrapers.

By the runs theorem (Bannai et al., SIAM J. Comput. 2017), one period of every run is the longest Lyndon word at its
position, under either the symbol order or its reverse. ``lyndon`` computes both Lyndon arrays, and each Lyndon root is
extended in both directions with longest common extension (LCE) queries. Texts are independent, so there is no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm.arrays import (
    list_sums,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    to_struct_array,
)
from quayside.llm.documents import ASCII_SPACE, valid_utf8_text, with_struct_fields
from quayside.llm.lyndon import lyndon_array, suffix_nodes
from quayside.llm.texts import TEXT_BATCH_BYTES, Spans, Texts, make_text_udf

_IS_WORD_BYTE = np.array([chr(code) not in ASCII_SPACE for code in range(256)])
_MAX_WINDOW = 16
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RESULT_SCHEMA = "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed_text string"


class CommonExtensions:
    """Exact LCE queries within texts, using prefix doubling to rank substrings of 1, 2, 4, ... symbols."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self._nodes, node_count = suffix_nodes(offsets)
        # Each sentinel is a unique symbol, so extensions never cross a text boundary.
        ranks = np.arange(node_count, dtype=np.int32)
        ranks[self._nodes] = node_count + symbols
        self._levels = [ranks]
        while (width := 1 << len(self._levels) - 1) < np.diff(offsets).max(
            initial=0
        ) / 2:
            shifted_ranks = ranks[
                np.minimum(np.arange(node_count) + width, node_count - 1)
            ]
            ranks = np.unique_inverse(ranks.astype(np.int64) << 31 | shifted_ranks)[
                1
            ].astype(np.int32)
            self._levels.append(ranks)

    def forward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of positions."""
        return self._extend(left, right, backward=False)

    def backward(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of positions."""
        return self._extend(left, right, backward=True)

    def _extend(
        self, left: np.ndarray, right: np.ndarray, backward: bool
    ) -> np.ndarray:
        origin = self._nodes[left]
        distance = right - left
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            start = (
                np.maximum(origin - length - (1 << level), 0)
                if backward
                else origin + length
            )
            length[ranks[start] == ranks[start + distance]] += 1 << level
        return length


def find_maximal_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, lengths and smallest periods of all qualifying runs as three rows, sorted by start and period."""
    lce = CommonExtensions(symbols, offsets)
    text_ends = offsets[1:][parent_indices(offsets)]
    # Negating the symbols reverses their ordering. Append them as extra texts to get both Lyndon arrays in one pass.
    lyndon_lengths = lyndon_array(
        np.concatenate([symbols, -symbols]),
        np.concatenate([offsets, offsets[1:] + len(symbols)]),
    )
    results = []
    for periods in np.split(lyndon_lengths.astype(np.int64), 2):
        root = np.flatnonzero(np.arange(len(symbols)) + periods < text_ends)
        period = periods[root]
        left_extension = lce.backward(root, root + period)
        length = left_extension + period + lce.forward(root, root + period)
        # A run has a Lyndon root in every period. Keep only the first to avoid duplicates.
        keep_mask = (left_extension < period) & (
            length >= np.maximum(min_length, min_repeats * period)
        )
        results.append(np.stack([root - left_extension, period, length])[:, keep_mask])
    return np.unique(np.concatenate(results, axis=1), axis=1)[[0, 2, 1]]


def _stretches(
    symbols: np.ndarray,
    offsets: np.ndarray,
    width: int,
    min_count: int,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and offsets of repetitive regions of at least ``min_length`` words.

    Every window of ``width`` words in a region occurs at least ``min_count`` times in its text. Windows are counted by
    hash, and collisions can only make a region longer.
    """
    text_idx = parent_indices(offsets)
    n_windows = max(len(symbols) - width + 1, 0)
    hashes = text_idx[:n_windows].astype(np.uint64)
    for shift in range(width):
        hashes = hashes * _HASH_FACTOR + symbols[shift : shift + n_windows].astype(
            np.uint64
        )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_repeated = (counts[inverse] >= min_count) & (
        text_idx[:n_windows] == text_idx[width - 1 :]
    )
    starts, window_counts = runs(text_idx[:n_windows], is_repeated)
    keep_mask = is_repeated[starts] & (window_counts + width - 1 >= min_length)
    sizes = window_counts[keep_mask] + width - 1
    return concat_ranges(starts[keep_mask], sizes), sizes_to_offsets(sizes)


def find_candidate_regions(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and offsets of candidate regions. Each qualifying run is fully contained in exactly one.

    Suffix grouping takes one step per group in its longest input, so it is much faster on these regions than on long
    texts. Two filters apply. First, each word of a run occurs in every period. Second, any window of at most
    ``length - 2 * period + 1`` words recurs one period earlier or later. The second filter also splits texts with few
    distinct words, such as tables.
    """
    positions, offsets = _stretches(symbols, offsets, 1, min_repeats, min_length)
    width = min(_MAX_WINDOW, 1 + max(min_length, 0) * (min_repeats - 2) // min_repeats)
    selected_idx, offsets = _stretches(
        symbols[positions], offsets, width, 2, min_length
    )
    return positions[selected_idx], offsets


def _remove_words(texts: Texts, spans: Spans, dropped_idx: np.ndarray) -> pa.Array:
    """Remove the given words and their preceding whitespace. ``dropped_idx`` must not include a text's first word."""
    starts = spans.ends[dropped_idx - 1]
    sizes = spans.ends[dropped_idx] - spans.ends[dropped_idx - 1]
    bytes_removed_before = sizes_to_offsets(sizes)[
        np.searchsorted(dropped_idx, spans.offsets)
    ]
    return Texts(
        np.delete(texts.data, concat_ranges(starts, sizes)),
        texts.offsets - bytes_removed_before,
    ).to_arrow()


def _find_runs_in_batch(
    min_words: int, min_repeats: int, keep_spacing: bool, texts: Texts
) -> pa.Array:
    spans = texts.words(_IS_WORD_BYTE[texts.data])
    words = texts.cut(spans)
    symbols = words.dictionary_encode().indices.to_numpy()
    positions, offsets = find_candidate_regions(
        symbols, spans.offsets, min_words, min_repeats
    )
    start, length, period = find_maximal_runs(
        symbols[positions], offsets, min_words, min_repeats
    )
    start = positions[start]
    run_offsets = np.searchsorted(start, spans.offsets)
    run_structs = to_struct_array(
        start=start - spans.offsets[parent_indices(run_offsets)],
        length=length,
        period=period,
    )

    drop_starts, drop_ends = (
        np.bincount(start + shift, minlength=len(words) + 1)
        for shift in (period, length)
    )
    keep_mask = (drop_starts - drop_ends).cumsum()[:-1] == 0
    if keep_spacing:
        collapsed = _remove_words(texts, spans, np.flatnonzero(~keep_mask)).cast(
            pa.string()
        )
    else:
        kept_words = to_list_array(
            sizes_to_offsets(list_sums(keep_mask, spans.offsets)),
            words.filter(keep_mask).cast(pa.binary()),
        )
        collapsed = pc.binary_join(kept_words, b" ").cast(pa.string())
    return to_struct_array(
        n_words=np.diff(spans.offsets),
        runs=to_list_array(run_offsets, run_structs),
        collapsed_text=collapsed,
    )


def find_periodic_runs(
    docs: DataFrame,
    min_words: int = 24,
    min_repeats: int = 3,
    keep_spacing: bool = False,
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed_text``, in which each run is collapsed to its first period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, ``length`` and
    smallest ``period``, all in words, and cannot be extended in either direction. Runs with at least ``min_words``
    words and ``min_repeats`` periods are reported, sorted by start and period. They may overlap or nest. A word is
    removed if it falls within any run after that run's first period, and the remaining words are joined with single
    spaces. With ``keep_spacing``, only the removed words and their preceding whitespace are deleted, so a text without
    runs is unchanged.

    A null or empty text has no runs and an empty ``collapsed_text``. See ``documents`` for the handling of null ids,
    duplicate rows, other columns and empty input. Rows are processed independently, so duplicates cause no skew.
    """
    if min_repeats < 2:
        raise ValueError("A run has at least two periods")
    find_runs_udf = make_text_udf(
        partial(_find_runs_in_batch, min_words, min_repeats, keep_spacing),
        _RESULT_SCHEMA,
        TEXT_BATCH_BYTES // 2,
    )
    return with_struct_fields(docs, find_runs_udf(valid_utf8_text()))
