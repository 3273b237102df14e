"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), dtype=bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def pack_by_key(
    key_name: str, keys: np.ndarray, /, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack each run of equal ``keys`` into one row, storing the matching slice of each column as binary.

    Shuffling a packed row costs only its payload size; one row per value would cost several times as much.
    """
    run_starts = np.flatnonzero(mark_run_starts(keys))
    packed = {key_name: pa.array(keys[run_starts], pa.int32())}
    for name, column in columns.items():
        offsets = (np.append(run_starts, len(keys)) * column.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(column.tobytes())]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)
    return packed


def unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a packed binary column into a flat NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def repeat_labels(
    labels: pa.ChunkedArray, column: pa.ChunkedArray, dtype: type
) -> np.ndarray:
    """Repeat each row's label once per value in that row of a packed column."""
    return np.repeat(
        labels.to_numpy(),
        pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of text in ``column``."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, stop in pairwise(
            [*np.flatnonzero(mark_run_starts(offsets // target_bytes)), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)
