"""Text batches stored as flat UTF-8 buffers, so tasks can split them into words without a Python loop."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quayside.llm.arrays import chunk_slices, concat_ranges

# Intermediate arrays use tens of bytes per input byte, so this limits each Python worker to about 100 MB.
TEXT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a batch of texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def ascii_lower(self) -> "Texts":
        """Return the texts with A-Z lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper * np.uint8(32), self.offsets)

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return the character class (0-255) for each byte of valid UTF-8, classifying each distinct character once."""
        ascii_table = bytes(classify(chr(code)) for code in range(128)) + bytes(128)
        classes = np.frombuffer(bytearray(self.data).translate(ascii_table), np.uint8)
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        distinct_codes = np.flatnonzero(np.bincount(code_points))
        class_by_code = np.zeros(distinct_codes.max(initial=0) + 1, np.uint8)
        class_by_code[distinct_codes] = [classify(chr(code)) for code in distinct_codes]
        classes[non_ascii_idx] = class_by_code[code_points].repeat(
            2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return classes

    def words(self, classes: np.ndarray) -> Spans:
        """Return the maximal runs of a single character class within each text, excluding class 0."""
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        in_word = classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        return Spans(
            starts,
            np.flatnonzero(is_boundary[1:] & in_word) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def cut(self, spans: Spans) -> pa.LargeBinaryArray:
        """Extract the bytes of each span. Spans must be sorted and non-overlapping."""
        bounds = np.zeros(2 * len(spans.starts) + 1, np.int64)
        bounds[1::2], bounds[2::2] = spans.starts, spans.ends
        return Texts(self.data, bounds).to_arrow().take(np.arange(1, len(bounds), 2))

    def copy_out(self, starts: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
        """Copy arbitrary byte ranges into an Arrow binary array."""
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return (
            Texts(self.data[concat_ranges(starts, sizes)], offsets)
            .to_arrow()
            .cast(pa.binary())
        )


def iter_text_batches(
    values: pa.Array, budget: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield ``(row slice, texts)`` batches of bounded size, without splitting any text."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    for rows in chunk_slices(sizes, budget):
        yield rows, Texts.of(values[rows])


def make_text_udf(
    func: Callable[[Texts], pa.Array], return_type: str, budget: int = TEXT_BATCH_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to batches of texts and returns one value per text.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice when its result is used in a filter.
    """

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for _, texts in iter_text_batches(values, budget)]
        )

    return arrow_udf(process_batch, return_type).asNondeterministic()
