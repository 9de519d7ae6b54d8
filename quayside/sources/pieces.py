"""Split a file of any size into byte ranges that tasks read independently.

The meaning of a byte, such as a line break or a bracket, depends on all preceding bytes, but only through a small set
of parser states. A first job therefore summarizes each chunk for every possible initial state, the summaries are
chained from the start of the file, and a second job reads between the resolved record boundaries. Only the summaries
are collected to the driver. Like the split metadata of a regular scan, they are just a few numbers per chunk.
"""

import codecs
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quayside.errors import CheckFailed
from quayside.files import locate

CHUNK_BYTES = 16 << 20

_TASK_BYTES = 128 << 20
# Neither Arrow nor Spark can hold a 2 GiB value, and decoding can increase the size of the text.
_LARGEST_RANGE = 1 << 30


@dataclass(frozen=True)
class LargeFile:
    """File metadata captured at open time. ``start`` is the offset of the content, after any byte order mark (BOM)."""

    system: fs.FileSystem
    location: str
    start: int
    size: int
    modified: int

    @classmethod
    def at(cls, path: str) -> "LargeFile":
        """Open the file at ``path``, which must be accessible from all executors."""
        filesystem, location = locate(path)
        info = filesystem.get_file_info(location)
        if not info.is_file:
            raise FileNotFoundError(f"{path} is not a file")
        with filesystem.open_input_file(location) as stream:
            has_bom = stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        return cls(
            filesystem,
            location,
            has_bom * len(codecs.BOM_UTF8),
            info.size,
            info.mtime_ns,
        )

    def read(self, start: int, stop: int) -> bytes:
        """Read a byte range. Raises if the file has changed, since that invalidates previously computed boundaries."""
        with self.system.open_input_file(self.location) as stream:
            content = stream.read_at(stop - start, start)
        info = self.system.get_file_info(self.location)
        if (info.size, info.mtime_ns) != (self.size, self.modified):
            raise CheckFailed(f"{self.location} changed while it was being loaded")
        return content

    def pieces(self, chunk_bytes: int) -> list[tuple[int, int]]:
        """Return the ``(start, stop)`` offsets of consecutive chunks of ``chunk_bytes``, ignoring record boundaries."""
        if chunk_bytes < 1:
            raise ValueError("A piece needs at least one byte")
        return [
            (start, min(start + chunk_bytes, self.size))
            for start in range(self.start, self.size, chunk_bytes)
        ]

    def map_ranges(
        self,
        spark: SparkSession,
        ranges: Sequence[Sequence[int]],
        func: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        """Build a DataFrame from the columns ``func(bytes, start, *args)`` returns for each ``(start, stop, *args)``."""
        for start, stop, *_ in ranges:
            if stop - start > _LARGEST_RANGE:
                raise CheckFailed(
                    f"{self.location} has no boundary from byte {start} to {stop}; is a quote unclosed?"
                )
        range_array = np.array(ranges, np.int64)

        def process_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop, *args in range_array[batch["id"].to_numpy()].tolist():
                    yield pa.record_batch(
                        func(
                            np.frombuffer(self.read(start, stop), np.uint8),
                            start,
                            *args,
                        )
                    )

        num_tasks = min(
            len(ranges),
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil(self.size / _TASK_BYTES),
            ),
        )
        return spark.range(0, len(ranges), 1, max(num_tasks, 1)).mapInArrow(
            process_ranges, schema
        )


def find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start value and length of each run of consecutive integers in an ascending array."""
    start_indices = np.flatnonzero(np.diff(positions, prepend=positions[:1] - 2) > 1)
    return positions[start_indices], np.diff(start_indices, append=len(positions))


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at the given start offsets into a zero-copy binary array."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
