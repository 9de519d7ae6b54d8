"""Parallel reader for a single CSV file of any size, with support for multiline quoted fields.

Counting quotes is not enough, because a quote inside an unquoted field, as in 5" pipe, is literal text. The parser
state depends on odd-length runs of quotes. At the start of a field, such a run opens a quoted field, or closes one if
the parser was already inside quotes. Anywhere else it leaves the parser outside quotes, regardless of the prior state.

Python only finds record boundaries, scanning code units: bytes or, in UTF-16, byte pairs. Spark decodes the records
and splits their fields, exactly as for small files.
"""

import codecs
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, transform, when

from quayside.errors import CheckFailed
from quayside.functions.text import LATIN_1, UTF_8, WINDOWS_1252, decode_text
from quayside.session import create_small_dataframe
from quayside.sources.csv_files import split_fields
from quayside.sources.pieces import LargeFile, split_at_offsets, find_consecutive_runs

# The state after a closing quote is also _FIELD_START, since another quote there continues the quoted field.
_STATES = _RECORD_START, _FIELD_START, _UNQUOTED, _QUOTED = range(4)
_QUOTE, _CR, _LF = b'"\r\n'
# Encodings where an ASCII code unit is never part of another character. Python name -> (Spark name, code unit dtype).
_ENCODINGS = {
    "ascii": ("us-ascii", "u1"),
    "cp1252": (WINDOWS_1252, "u1"),
    "iso8859-1": (LATIN_1, "u1"),
    "utf-8": (UTF_8, "u1"),
    "utf-16-be": ("utf-16be", ">u2"),
    "utf-16-le": ("utf-16le", "<u2"),
}
_BYTE_ORDERS = {codecs.BOM_UTF16_BE: "utf-16-be", codecs.BOM_UTF16_LE: "utf-16-le"}


@dataclass(frozen=True)
class _Dialect:
    encoding: str
    unit: np.dtype
    delimiter: str


class _Chunk:
    """Index of the quote runs and line starts in a chunk of bytes."""

    def __init__(self, dialect: _Dialect, content: np.ndarray):
        data = content.view(dialect.unit)
        self._width = dialect.unit.itemsize
        self._delimiter = ord(dialect.delimiter)
        self._last = data[-1]
        self._runs, lengths = find_consecutive_runs(np.flatnonzero(data == _QUOTE))
        self._is_odd, self._starts_field = lengths % 2 == 1, np.isin(
            data[self._runs - 1], (self._delimiter, _CR, _LF)
        )
        is_newline = (data == _CR) | (data == _LF)
        self._lines = np.flatnonzero(~is_newline & np.append(True, is_newline[:-1]))

    def scan(self, state: int) -> tuple[np.ndarray, int]:
        """Scan the chunk from the given parser state, returning the byte offsets of record starts and the end state."""
        starts_field = np.where(self._runs == 0, state != _UNQUOTED, self._starts_field)
        toggles = np.append(state == _QUOTED, self._is_odd & starts_field).cumsum()
        toggles_at_reset = np.maximum.accumulate(
            toggles * np.append(False, self._is_odd & ~starts_field)
        )
        # ``in_quotes[n]`` is true if the parser is inside quotes after ``n`` quote runs.
        in_quotes = (toggles - toggles_at_reset) % 2 == 1
        record_starts = self._lines[
            ~in_quotes[np.searchsorted(self._runs, self._lines)]
        ]
        if in_quotes[-1]:
            end_state = _QUOTED
        elif self._last == _QUOTE:
            end_state = _FIELD_START if in_quotes[-2] or starts_field[-1] else _UNQUOTED
        else:
            end_state = {
                self._delimiter: _FIELD_START,
                _CR: _RECORD_START,
                _LF: _RECORD_START,
            }.get(self._last, _UNQUOTED)
        return (
            record_starts[(record_starts > 0) | (state == _RECORD_START)] * self._width,
            end_state,
        )


def _summarize_chunk(
    dialect: _Dialect, data: np.ndarray, start: int
) -> dict[str, list[int]]:
    offsets_by_state, end_states = zip(*map(_Chunk(dialect, data).scan, _STATES))
    return {
        "place": [start * len(_STATES) + state for state in _STATES],
        "after": end_states,
        "records": [len(offsets) for offsets in offsets_by_state],
        "first": [start + offsets[:1].sum() for offsets in offsets_by_state],
    }


def _split_records(
    dialect: _Dialect, data: np.ndarray, _: int, first_no: int
) -> dict[str, object]:
    offsets, _ = _Chunk(dialect, data).scan(_RECORD_START)
    return {
        "record_no": first_no + np.arange(len(offsets)),
        "line": split_at_offsets(data, offsets),
    }


def _find_record_ranges(
    spark: SparkSession, file: LargeFile, dialect: _Dialect, piece_bytes: int
) -> list[tuple[int, int, int]]:
    """Return a record-aligned (start, stop, 0-based first record number) for each chunk in which a record starts."""
    schema = "place bigint, after bigint, records bigint, first bigint"
    chunks = file.pieces(piece_bytes + -piece_bytes % dialect.unit.itemsize)
    summaries = (
        file.map_ranges(spark, chunks, partial(_summarize_chunk, dialect), schema)
        .toArrow()
        .sort_by("place")
    )
    boundaries, state, record_no = [], _RECORD_START, 0
    for summary_by_state in np.column_stack(summaries.columns[1:]).reshape(
        -1, len(_STATES), 3
    ):
        state, record_count, first_offset = summary_by_state[state].tolist()
        boundaries += [(first_offset, record_no)] if record_count else []
        record_no += record_count
    return [
        (start, stop, first_no)
        for (start, first_no), (stop, _) in pairwise(
            [*boundaries, (file.size, record_no)]
        )
    ]


def _fields(dialect: _Dialect) -> Column:
    # Prepend the delimiter so a record's first character cannot be mistaken for a byte order mark.
    prefixed_line = concat(lit(dialect.delimiter.encode(dialect.encoding)), "line")
    fields = split_fields(
        dialect.delimiter, decode_text(prefixed_line, dialect.encoding)
    )
    return transform(fields, lambda field: when(field != "", field)).alias("fields")


def _open_csv(path: str, encoding: str, delimiter: str) -> tuple[LargeFile, _Dialect]:
    codec = codecs.lookup(encoding).name
    codec = "utf-16-le" if codec == "utf-16" else codec
    if codec not in _ENCODINGS:
        raise ValueError(
            f"A file in {encoding} cannot be read in pieces; these encodings can: {list(_ENCODINGS)}"
        )
    if (
        len(delimiter) != 1
        or not delimiter.isascii()
        or ord(delimiter) in (_QUOTE, _CR, _LF)
    ):
        raise ValueError(
            "A delimiter is one ASCII character other than a quote or a line break"
        )
    file = LargeFile.at(path)
    if codec in _BYTE_ORDERS.values():
        if file.start or file.size % 2:
            raise CheckFailed(f"{path} is cut off or is not in UTF-16")
        if bom_codec := _BYTE_ORDERS.get(file.read(0, 2)):
            file, codec = replace(file, start=2), bom_codec
    spark_encoding, unit_dtype = _ENCODINGS[codec]
    return file, _Dialect(spark_encoding, np.dtype(unit_dtype), delimiter)


def split_csv(
    spark: SparkSession,
    path: str,
    encoding: str,
    piece_bytes: int,
    delimiter: str = ",",
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file into a header DataFrame (``fields``) and a records DataFrame (1-based ``record_no``, ``fields``).

    The result matches a sequential read regardless of chunk size. Empty fields become null. Blank lines are skipped,
    so a file with only blank lines has no header. UTF-16 is little-endian unless the encoding name or the file's byte
    order mark says otherwise.
    """
    file, dialect = _open_csv(path, encoding, delimiter)
    ranges = _find_record_ranges(spark, file, dialect, piece_bytes)
    split_range = partial(_split_records, dialect)
    header_chunks = [
        split_range(np.frombuffer(file.read(start, stop), np.uint8), start, 0)
        for start, stop, _ in ranges[:1]
    ]
    header_df = create_small_dataframe(
        spark, [(chunk["line"][0].as_py(),) for chunk in header_chunks], "line binary"
    )
    records_df = file.map_ranges(
        spark, ranges, split_range, "record_no bigint, line binary"
    ).where("record_no > 0")
    return header_df.select(_fields(dialect)), records_df.select(
        "record_no", _fields(dialect)
    )
