"""NumPy helpers for ragged arrays: many short lists stored as one flat array with offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.arange(len(offsets) - 1, dtype=np.int32).repeat(np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    shifts = (starts + sizes - sizes.cumsum()).repeat(sizes)
    return shifts + np.arange(len(shifts))


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    (offsets,) = is_boundary.nonzero()
    return offsets[:-1], offsets[1:] - offsets[:-1]


def list_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sums[nonempty_indices] = np.add.reduceat(
        values, offsets[nonempty_indices], dtype=dtype
    )
    return sums


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items with total size at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    max_size: int,
    sized_by: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input using ``chunk_slices``, never splitting a key's rows across batches.

    ``max_size`` is measured in rows, or in bytes of the ``sized_by`` column if given.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        offsets = sizes_to_offsets(runs(combined[key].to_numpy())[1])
        sizes = (
            list_sums(pc.binary_length(combined[sized_by]).to_numpy(), offsets)
            if sized_by
            else np.diff(offsets)
        )
        chunks = [
            combined[offsets[groups.start] : offsets[groups.stop]]
            for groups in chunk_slices(sizes, max_size)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending
