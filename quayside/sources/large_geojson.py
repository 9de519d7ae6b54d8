"""Parallel reader for a single GeoJSON FeatureCollection of any size and formatting.

A cumulative sum over the brackets outside strings gives the nesting depth at every offset. The collection's top-level
arrays and objects, its *members*, are split into elements at depth-2 commas. Removing their contents leaves the
*envelope*, which is only a few bytes long and identifies the ``features`` member. A file is well-formed if and only if
the envelope and every element are, so each is validated independently.

Python only finds element boundaries. Spark decodes and parses the elements, exactly as for small files.
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, when

from quayside.errors import CheckFailed
from quayside.functions.json_values import is_well_formed
from quayside.sources.geojson import MALFORMED, NO_FEATURES, parse_features
from quayside.sources.pieces import LargeFile, split_at_offsets, find_consecutive_runs

_STATES = _OUTSIDE, _IN_STRING, _AFTER_BACKSLASH = range(3)
_QUOTE, _BACKSLASH, _SPACE = b'"\\ '
# JSON structural tokens and how each changes the nesting depth.
_DEPTH_DELTAS = {"[": 1, "{": 1, "]": -1, "}": -1, ",": 0}
_IS_STRUCTURAL_CHAR = np.array([chr(code) in _DEPTH_DELTAS for code in range(256)])
_DEPTH_DELTA_BY_BYTE = np.array(
    [_DEPTH_DELTAS.get(chr(code), 0) for code in range(256)], np.int8
)
_FEATURES, _OTHER_ARRAY, _OTHER_OBJECT = range(3)
# A file over these limits is in another format, such as a feature sequence, and its envelope would grow with its size.
_MOST_MEMBERS = 10_000
_MAX_ENVELOPE_BYTES = 64 << 20


class InvalidFeatureCollectionError(CheckFailed):
    """Raised when a file is not a well-formed FeatureCollection. The message is the quarantine reason."""


class _Chunk:
    """Index of the quotes, backslashes, brackets and commas in a chunk of bytes."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._marks = np.flatnonzero(_IS_STRUCTURAL_CHAR[data])
        self._quotes = np.flatnonzero(data == _QUOTE)
        self._backslashes = np.flatnonzero(data == _BACKSLASH)
        self._steps = _DEPTH_DELTA_BY_BYTE[data[self._marks]]

    def scan(self, state: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Scan from ``state``, returning the offsets and depth deltas of tokens outside strings, and the end state."""
        starts, lengths = find_consecutive_runs(
            np.append(-1, self._backslashes)
            if state == _AFTER_BACKSLASH
            else self._backslashes
        )
        escaped = (starts + lengths)[lengths % 2 == 1]
        quotes = self._quotes[~np.isin(self._quotes, escaped)]
        starts_in_string = state != _OUTSIDE
        is_unquoted = (np.searchsorted(quotes, self._marks) + starts_in_string) % 2 == 0
        string_state = _AFTER_BACKSLASH if self._size in escaped[-1:] else _IN_STRING
        return (
            self._marks[is_unquoted],
            self._steps[is_unquoted],
            string_state if (len(quotes) + starts_in_string) % 2 else _OUTSIDE,
        )


def _summarize_chunk(data: np.ndarray, start: int) -> dict[str, np.ndarray]:
    """Summarize a chunk for each start state: end state, net depth change, minimum depth and commas at that depth."""
    chunk, rows = _Chunk(data), []
    for state in _STATES:
        offsets, deltas, end_state = chunk.scan(state)
        depths = deltas.cumsum()
        min_depth = depths.min(initial=0)
        commas = start + offsets[(deltas == 0) & (depths == min_depth)]
        rows.append(
            [
                start * len(_STATES) + state,
                end_state,
                deltas.sum(),
                min_depth,
                len(commas),
                commas[:1].sum(),
            ]
        )
    return dict(
        zip(
            ("place", "after", "change", "lowest", "commas", "first"),
            np.array(rows).T.copy(),
        )
    )


def _index_chunk_structure(
    data: np.ndarray, start: int, state: int, depth: int
) -> dict[str, np.ndarray]:
    """Index a chunk's member brackets, plus the first offset and count of each run of depth-2 commas between them."""
    offsets, deltas, _ = _Chunk(data).scan(state)
    is_member_level = depth + deltas.cumsum() + (deltas < 0) == 2
    offsets = offsets[is_member_level]
    deltas = deltas[is_member_level].astype(np.int64)
    indices = np.flatnonzero((deltas != 0) | (np.append(1, deltas)[:-1] != 0))
    return {
        "place": start + offsets[indices],
        "step": deltas[indices],
        "marks": np.diff(indices, append=len(offsets)),
    }


def _index_file_structure(
    spark: SparkSession, file: LargeFile, piece_bytes: int
) -> list[tuple[int, int, int]]:
    """Build the ``_index_chunk_structure`` index for the whole file. Only chunks touching the envelope are reread."""
    chunks = file.pieces(piece_bytes)
    schema = "place long, after long, change long, lowest long, commas long, first long"
    summaries = (
        file.map_ranges(spark, chunks, _summarize_chunk, schema)
        .toArrow()
        .sort_by("place")
    )
    comma_entries = []
    envelope_chunks = []
    state = _OUTSIDE
    depth = 0
    for chunk, summary_by_state in zip(
        chunks, np.column_stack(summaries.columns[1:]).reshape(-1, len(_STATES), 5)
    ):
        end_state, depth_change, min_depth, comma_count, first_comma = summary_by_state[
            state
        ].tolist()
        if depth + min_depth < 2:
            envelope_chunks.append((*chunk, state, depth))
        elif depth + min_depth == 2 and comma_count:
            comma_entries.append((first_comma, 0, comma_count))
        state, depth = end_state, depth + depth_change
    if (state, depth) != (_OUTSIDE, 0):
        raise InvalidFeatureCollectionError(MALFORMED)
    max_entries = 3 * _MOST_MEMBERS + len(envelope_chunks)
    envelope_entries = file.map_ranges(
        spark,
        envelope_chunks,
        _index_chunk_structure,
        "place long, step long, marks long",
    ).take(max_entries + 1)
    if len(envelope_entries) > max_entries:
        raise InvalidFeatureCollectionError(
            f"more than {_MOST_MEMBERS} arrays and objects at the top"
        )
    return sorted([*comma_entries, *map(tuple, envelope_entries)])


def _members(
    structure_index: list[tuple[int, int, int]],
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each member's contents as element-aligned ranges of (start, stop, first element number)."""
    for offset, delta, token_count in structure_index:
        if delta > 0:
            boundaries = [(offset, token_count)]
        elif delta == 0:
            boundaries.append((offset, token_count))
        else:
            starts, counts = zip(*boundaries)
            yield list(
                zip(
                    [start + 1 for start in starts],
                    [*starts[1:], offset],
                    accumulate(counts, initial=1),
                )
            )


def _classify_members(
    file: LargeFile, members: list[list[tuple[int, int, int]]]
) -> list[int]:
    """Classify members by parsing the envelope with each member's index as a placeholder for its contents."""
    boundaries = [
        file.start,
        *[offset for ranges in members for offset in (ranges[0][0], ranges[-1][1])],
        file.size,
    ]
    envelope_ranges = list(zip(boundaries[::2], boundaries[1::2]))
    if sum(stop - start for start, stop in envelope_ranges) > _MAX_ENVELOPE_BYTES:
        raise InvalidFeatureCollectionError(
            f"more than {_MAX_ENVELOPE_BYTES} bytes outside arrays and objects"
        )
    *prefixes, suffix = (
        file.read(*byte_range).decode(errors="replace")
        for byte_range in envelope_ranges
    )
    kinds = [
        _OTHER_ARRAY if prefix.endswith("[") else _OTHER_OBJECT for prefix in prefixes
    ]
    segments = [
        f"{text}{index}" if text.endswith("[") else f'{text}"":{index}'
        for index, text in enumerate(prefixes)
    ]
    try:
        # ``json.loads`` accepts NaN and Infinity by default; parsing them with ``int`` rejects them.
        envelope = json.loads("".join(segments) + suffix, parse_constant=int)
    except ValueError as error:
        raise InvalidFeatureCollectionError(MALFORMED) from error
    if not (isinstance(envelope, dict) and isinstance(envelope.get("features"), list)):
        raise InvalidFeatureCollectionError(NO_FEATURES)
    kinds[envelope["features"][0]] = _FEATURES
    return kinds


def _split_elements(
    data: np.ndarray, _: int, first_no: int, kind: int, is_whole_member: bool
) -> dict[str, object]:
    offsets, deltas, _ = _Chunk(data).scan(_OUTSIDE)
    commas = offsets[(deltas == 0) & (deltas.cumsum() == 0)]
    buffer = data.copy()
    buffer[commas] = _SPACE
    is_empty = is_whole_member and not data.tobytes().strip(b" \t\r\n")
    starts = commas if is_empty else np.append(0, commas)
    numbers = first_no + np.arange(len(starts))
    return {
        "feature_no": numbers,
        "kind": np.full_like(numbers, kind),
        "element": split_at_offsets(buffer, starts),
    }


def split_geojson(spark: SparkSession, path: str, piece_bytes: int) -> DataFrame:
    """Return each feature's 1-based ``feature_no``, ``fields`` and ``geometry``, independent of chunk size.

    A malformed envelope raises ``InvalidFeatureCollectionError``. A malformed element in any member produces a row
    with ``is_malformed`` set.
    """
    file = LargeFile.at(path)
    members = list(_members(_index_file_structure(spark, file, piece_bytes)))
    kinds = _classify_members(file, members)
    ranges = [
        (*byte_range, kind, len(ranges) == 1)
        for ranges, kind in zip(members, kinds)
        for byte_range in ranges
    ]
    elements_df = file.map_ranges(
        spark, ranges, _split_elements, "feature_no long, kind long, element binary"
    )
    text = make_valid_utf8(col("element").cast("string"))
    kind = col("kind")
    json_value = when(
        kind == _OTHER_OBJECT, concat(lit("{"), text, lit(',"":0}'))
    ).otherwise(text)
    validated_df = elements_df.withColumn("is_malformed", ~is_well_formed(json_value))
    filtered_df = validated_df.where((kind == _FEATURES) | col("is_malformed"))
    return parse_features(filtered_df, text, ["feature_no", "is_malformed"])
