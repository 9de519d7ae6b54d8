"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per shard, and binary
searches it for every suffix of every benchmark item. The corpus is never shuffled, so duplicates and common passages
cause no skew.

Items often share a passage, such as an instruction. Suffixes that resolve to the same suffix array range have matched
the same words, so ``find_benchmark_passages`` reports them once and identifies the items by group.
"""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_distinct,
    expr,
    get,
    greatest,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from quayside.files import locate, new_file
from quayside.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    to_struct_array,
)
from quayside.llm.documents import let, passing, text_or_empty, with_struct_fields
from quayside.llm.suffix_arrays import build_doubling_suffix_array
from quayside.llm.texts import Spans, Texts, make_text_udf
from quayside.session import checkpoint_rows, new_scratch_dir

BLOCK_BYTES = 8 << 20

_IS_WORD_BYTE = np.array(
    [code >= 0x80 or chr(code) in ascii_lowercase + digits for code in range(256)]
)
_BYTES_PER_ITEM = 64
# Separator between items. Documents use 0 for separators and out-of-vocabulary words, so neither value ever matches.
_ITEM_END = -1


def _words(texts: Texts) -> tuple[Spans, pa.Array, np.ndarray]:
    """Tokenize texts into spans, words and positions, reserving a separator position before and after each text."""
    lowered = texts.ascii_lower()
    spans = lowered.words(_IS_WORD_BYTE[lowered.data])
    return (
        spans,
        lowered.cut(spans),
        np.arange(len(spans.starts)) + parent_indices(spans.offsets) + 1,
    )


class _BenchmarkBlock:
    """A block of benchmark items encoded as one array of word ids, plus the suffixes long enough to match."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int):
        spans, words, positions = _words(Texts.of(texts))
        encoded = words.dictionary_encode()
        self.ids = ids
        self.vocabulary = encoded.dictionary
        self.symbols = np.full(len(positions) + len(ids) + 1, _ITEM_END, np.int32)
        self.symbols[positions] = encoded.indices.to_numpy() + 1
        item_idx = parent_indices(spans.offsets)
        word_idx = np.arange(len(item_idx)) - spans.offsets[item_idx]
        item_len = np.diff(spans.offsets)[item_idx]
        min_len = np.minimum(item_len, window)
        valid = word_idx + min_len <= item_len
        self.place = positions[valid]
        self.item = item_idx[valid]
        self.word = word_idx[valid]
        self.needed = min_len[valid]

        rank = np.zeros(len(self.place), np.int64)
        for depth in range(self.needed.max(initial=0)):
            symbol = np.where(
                depth < self.needed,
                self.symbols.take(self.place + depth, mode="clip"),
                0,
            )
            rank = np.unique_inverse(rank << 31 | symbol)[1]
        # Keep one suffix per distinct window. A window's group id identifies the set of items that contain it.
        self.windows, pairs = np.unique(rank, return_index=True)[1], np.unique(
            rank << 32 | self.item
        )
        item_lists = Texts(
            pairs.astype(np.int32).view(np.uint8),
            4 * sizes_to_offsets(runs(pairs >> 32)[1]),
        )
        groups = item_lists.to_arrow().dictionary_encode()
        self.group = groups.indices.to_numpy()
        self._members = Texts.of(groups.dictionary)

    def members(self) -> pa.Table:
        """Return the group membership table, with one row per ``item_group`` and member ``item_id``."""
        group_ids = parent_indices(self._members.offsets // 4)
        item_idx = self._members.data.view(np.int32)
        return pa.table(
            {
                "item_group": group_ids.astype(np.int64),
                "item_id": self.ids.take(item_idx),
            }
        )


class _SuffixArrayShard:
    """A suffix array over the word ids of one shard of documents."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        self._suffixes = build_doubling_suffix_array(symbols)
        # Index runs of suffixes with the same preceding word, so searches can skip matches that are not left-maximal.
        self._before = symbols[self._suffixes - 1]
        self._stretch_start, self._stretch_size = runs(self._before)
        self._stretch = np.arange(len(self._stretch_start)).repeat(self._stretch_size)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbol: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``depth`` is at least ``symbol``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            below = self._symbols[self._suffixes[middle] + depth] < symbol[active]
            low[active[below]], high[active[~below]] = middle[below] + 1, middle[~below]
            active = active[low[active] < high[active]]
        return low

    def _narrowed(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbol: np.ndarray
    ) -> list[np.ndarray]:
        low = self._bisect(low, high, depth, symbol)
        return [low, self._bisect(low, high, depth, symbol + 1)]

    def _not_after(
        self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and position of each suffix that is not preceded by its range's ``symbol``."""
        non_empty = np.flatnonzero(low < high)
        first_run = self._stretch[low[non_empty]]
        run_counts = self._stretch[high[non_empty] - 1] - first_run + 1
        range_idx = non_empty.repeat(run_counts)
        run_idx = concat_ranges(first_run, run_counts)
        starts = np.maximum(self._stretch_start[run_idx], low[range_idx])
        ends = np.minimum(
            self._stretch_start[run_idx] + self._stretch_size[run_idx], high[range_idx]
        )
        sizes = np.where(self._before[starts] == symbol[range_idx], 0, ends - starts)
        return range_idx.repeat(sizes), self._suffixes[concat_ranges(starts, sizes)]

    def _match_ends(
        self, block: _BenchmarkBlock, symbols: np.ndarray
    ) -> Iterator[tuple]:
        """Search all item suffixes word by word, yielding the depth, suffixes and ranges wherever a match ends."""
        suffix, depth = np.arange(len(block.place)), 0
        low, high = np.zeros_like(suffix), np.full_like(suffix, len(self._suffixes))
        while len(suffix):
            next_low, next_high = self._narrowed(
                low, high, depth, symbols[block.place[suffix] + depth]
            )
            if (
                is_end := (depth >= block.needed[suffix])
                & (next_high - next_low < high - low)
            ).any():
                yield depth, *(
                    values[is_end]
                    for values in (suffix, low, next_low, next_high, high)
                )
            active = np.flatnonzero(next_low < next_high)
            first = next_low[active]
            last = next_high[active] - 1
            prev_symbol = symbols[block.place[suffix[active]] - 1]
            active = active[
                (self._stretch[first] != self._stretch[last])
                | (self._before[first] != prev_symbol)
            ]
            suffix, low, high, depth = (
                suffix[active],
                next_low[active],
                next_high[active],
                depth + 1,
            )

    def maximal_matches(
        self, block: _BenchmarkBlock, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the item suffix, shard position and length of each match that cannot be extended either way."""
        matches = [np.empty((3, 0), np.int64)]
        for depth, suffix, low, next_low, next_high, high in self._match_ends(
            block, symbols
        ):
            for start, end in ((low, next_low), (next_high, high)):
                range_idx, positions = self._not_after(
                    start, end, symbols[block.place[suffix] - 1]
                )
                matches.append(
                    np.stack(
                        [suffix[range_idx], positions, np.full_like(positions, depth)]
                    )
                )
        return np.concatenate(matches, axis=1)

    def longest_matches(
        self, block: _BenchmarkBlock, symbols: np.ndarray
    ) -> np.ndarray:
        """Return at most one match per position, in ``maximal_matches`` format. Every match lies within one of them."""
        best_suffix, length = np.zeros((2, len(self._suffixes)), np.int64)
        for depth, suffix, low, _, _, high in self._match_ends(block, symbols):
            low, first = np.unique(low, return_index=True)
            slots = concat_ranges(low, high[first] - low)
            best_suffix[slots], length[slots] = (
                suffix[first].repeat(high[first] - low),
                depth,
            )
        return np.stack([best_suffix, self._suffixes, length])[:, length > 0]

    def group_hits(
        self, block: _BenchmarkBlock, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the group id and shard position of every occurrence of each distinct window."""
        starts = block.place[block.windows]
        min_len = block.needed[block.windows]
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self._suffixes))
        for depth in range(min_len.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < min_len))
            low[active], high[active] = self._narrowed(
                low[active], high[active], depth, symbols[starts[active] + depth]
            )
        return (
            block.group.repeat(high - low),
            self._suffixes[concat_ranges(low, high - low)],
        )


def _search_shard(
    blocks: Iterable[_BenchmarkBlock], per_item: bool, texts: Texts
) -> pa.Array:
    spans, words, word_positions = _words(texts)
    encoded = words.dictionary_encode()
    in_benchmark = reduce(
        pc.or_, (pc.is_in(encoded.dictionary, block.vocabulary) for block in blocks)
    )
    shared_vocab = encoded.dictionary.filter(in_benchmark)
    is_shared = in_benchmark.to_numpy(zero_copy_only=False)
    symbols = np.zeros(len(word_positions) + len(texts) + 1, np.int32)
    symbols[word_positions] = (is_shared.cumsum() * is_shared)[
        encoded.indices.to_numpy()
    ]
    shard = _SuffixArrayShard(symbols)
    text_starts = spans.offsets + np.arange(1, len(texts) + 2)

    block_matches, item_ids, hits = [], [], []
    for block_idx, block in enumerate(blocks):
        # Re-encode the block with the shard's word ids. Words missing from the shard map to _ITEM_END and never match.
        word_ids = (
            pc.add(pc.index_in(block.vocabulary, shared_vocab), 1)
            .fill_null(_ITEM_END)
            .to_numpy()
        )
        query = np.concatenate([[_ITEM_END], word_ids, [_ITEM_END]])[block.symbols]
        suffix, position, length = (
            shard.maximal_matches if per_item else shard.longest_matches
        )(block, query)
        block_matches.append([position, length, block.word[suffix]])
        item_ids.append(block.ids.take(block.item[suffix]))
        group, position = shard.group_hits(block, query)
        hits.append(
            [
                np.searchsorted(text_starts, position, "right") - 1,
                group.astype(np.int64) + (block_idx << 32),
            ]
        )

    position, length, item_word = np.concatenate(block_matches, axis=1)
    order = np.lexsort((-length, position))
    if not per_item:
        order = order[
            np.diff(np.maximum.accumulate((position + length)[order]), prepend=0) > 0
        ]
    word_idx = np.searchsorted(word_positions, position[order])
    length = length[order]
    text_idx = position[order] - word_idx - 1
    text_range = np.arange(len(texts) + 1)
    matches = to_struct_array(
        word=word_idx - spans.offsets[text_idx],
        length=length,
        item_id=pa.concat_arrays(item_ids).take(order),
        item_word=item_word[order],
        start=spans.starts[word_idx] - texts.offsets[text_idx],
        end=spans.ends[word_idx + length - 1] - texts.offsets[text_idx],
    )
    hit_text_idx, group = np.unique(np.concatenate(hits, axis=1), axis=1).copy()
    return to_struct_array(
        n_words=np.diff(spans.offsets),
        matches=to_list_array(np.searchsorted(text_idx, text_range), matches),
        item_groups=to_list_array(np.searchsorted(hit_text_idx, text_range), group),
    )


def _blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield one or more blocks of items, each at most ``block_bytes``. An oversized item gets its own block."""
    id_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    ids, texts, size = [], [], 0
    sorted_items = benchmark.select(
        "item_id", text_or_empty().cast("binary").alias("text")
    ).orderBy("item_id", "text")
    for item_id, text in sorted_items.toLocalIterator():
        if ids and size + len(text) > block_bytes:
            yield _BenchmarkBlock(
                pa.array(ids, id_type), pa.array(texts, pa.binary()), window
            )
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text) + _BYTES_PER_ITEM
    yield _BenchmarkBlock(pa.array(ids, id_type), pa.array(texts, pa.binary()), window)


@dataclass(frozen=True)
class _Benchmark:
    """All benchmark blocks. The first is serialized with each task; the rest are read lazily from shared storage."""

    first: _BenchmarkBlock
    paths: list[str]

    @classmethod
    def of(cls, benchmark: DataFrame, window: int, block_bytes: int) -> "_Benchmark":
        if window < 1:
            raise ValueError("A window needs at least one word")
        blocks = _blocks(benchmark, window, block_bytes)
        instance = cls(next(blocks), [])
        for block in blocks:
            instance.paths.append(f"{new_scratch_dir(benchmark.sparkSession)}/items")
            with new_file(instance.paths[-1]) as stream:
                stream.write(cloudpickle.dumps(block))
        return instance

    def __iter__(self) -> Iterator[_BenchmarkBlock]:
        yield self.first
        for filesystem, path in map(locate, self.paths):
            with filesystem.open_input_stream(path) as stream:
                yield pickle.loads(stream.read())

    def search(self, per_item: bool) -> Column:
        """Return a struct column with each document's ``n_words``, ``matches`` and ``item_groups``."""
        id_type = from_arrow_type(self.first.ids.type).simpleString()
        match_schema = f"word bigint, length bigint, item_id {id_type}, item_word bigint, start bigint, end bigint"
        result_schema = f"n_words bigint, matches array<struct<{match_schema}>>, item_groups array<bigint>"
        return make_text_udf(partial(_search_shard, self, per_item), result_schema)(
            text_or_empty()
        )


def _sort_and_deduplicate(matches: Column) -> Column:
    """Sort and deduplicate matches without ``array_distinct``, which would compare all pairs of structs."""
    return let(
        sort_array(matches),
        lambda arr: F.filter(arr, lambda x, i: ~x.eqNullSafe(get(arr, i - 1))),
    )


def _count_covered_words(matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["word"] + match["length"])
        covered_words = acc["words"] + end - greatest(acc["end"], match["word"])
        return struct(covered_words.alias("words"), end.alias("end"))

    return aggregate(
        matches, expr("named_struct('words', 0L, 'end', 0L)"), merge_match
    )["words"]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, the verbatim benchmark ``matches``, and ``n_hit``, the number of words those matches cover.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is a run of ASCII letters (case-insensitive),
    digits and non-ASCII characters. Each match is maximal and spans at least ``window`` words, or all of a shorter
    item. It holds its starting ``word`` in the document, its ``length`` in words, the ``item_id``, the starting
    ``item_word``, and its ``start`` and ``end`` byte offsets in the document.

    Null and empty texts have no words and never match, in either input. A null ``item_id`` is treated as a regular id,
    and duplicate items are reported once. See ``documents`` for how null ids, duplicate rows, extra columns and empty
    inputs are handled. Each task holds ``block_bytes`` of the benchmark at a time, and the corpus is scanned once.

    A passage shared by many items produces one match per item. Use ``find_benchmark_passages`` to avoid this fan-out.
    """
    search_col = _Benchmark.of(benchmark, window, block_bytes).search(per_item=True)
    results = with_struct_fields(docs, search_col, ["n_words", "matches"]).withColumn(
        "matches", _sort_and_deduplicate(col("matches"))
    )
    return results.withColumn("n_hit", _count_covered_words(col("matches")))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Like ``find_benchmark_matches``, but the output scales with documents plus items rather than their product.

    ``matches`` excludes matches contained in another, and attributes each to the smallest item id that contains it.
    ``item_groups`` identifies all matching items. The second DataFrame maps each ``item_group`` to the ``item_id`` of
    each member.
    """
    blocks = _Benchmark.of(benchmark, window, block_bytes)

    def get_group_members(block_idx: int, block: _BenchmarkBlock) -> DataFrame:
        df = docs.sparkSession.createDataFrame(block.members())
        return (checkpoint_rows(df) if block_idx else df).withColumn(
            "item_group", col("item_group") + (block_idx << 32)
        )

    results = with_struct_fields(docs, blocks.search(per_item=False)).withColumn(
        "n_hit", _count_covered_words(col("matches"))
    )
    return results, reduce(
        DataFrame.union, starmap(get_group_members, enumerate(blocks))
    )


def longest_matches(matched_docs: DataFrame) -> DataFrame:
    """Return the number of matching ``documents`` and the longest match, with its location, for each matched item.

    Expects the output of ``find_benchmark_matches``. Ties are broken by smallest ``doc_id`` (nulls first), then by
    earliest start. The result is empty if there are no documents or no matches.
    """
    matches = matched_docs.select("doc_id", inline("matches"))
    longest = F.min(
        struct(
            (-col("length")).alias("shortness"),
            "doc_id",
            "start",
            "end",
            "item_word",
            "length",
        )
    )
    per_item = matches.groupBy("item_id").agg(
        count_distinct("doc_id").alias("documents"), longest.alias("best")
    )
    return per_item.select("item_id", "documents", "best.*").drop("shortness")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows in which ``find_benchmark_matches`` would find a match, leaving the rest unchanged."""
    search_col = _Benchmark.of(benchmark, window, BLOCK_BYTES).search(per_item=False)
    return passing(
        docs, lambda df: with_struct_fields(df, search_col).where("size(matches) = 0")
    )
