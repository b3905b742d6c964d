"""Helpers for ragged arrays: many short lists stored as one flat array plus the list lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_element_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its list."""
    offsets = list_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
    return starts, np.diff(starts, append=len(keys))


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Reduce each list with `ufunc`, returning 0 for empty lists."""
    is_non_empty = lengths > 0
    reduced = ufunc.reduceat(values, list_offsets(lengths)[:-1][is_non_empty])
    result = np.zeros((len(lengths), *values.shape[1:]), reduced.dtype)
    result[is_non_empty] = reduced
    return result


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(pa.array(list_offsets(lengths), pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of an Arrow list array."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of about `chunk_size` bytes or list elements of `column` (must be non-null).

    This bounds a task's memory by data size rather than row count. Rows are never split.
    """
    buffer, remaining = [], chunk_size
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        offsets = list_offsets(np.asarray(length_fn(values)) + 1)
        start = 0
        while start < batch.num_rows:
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining), batch.num_rows
            )
            buffer.append(batch.slice(start, end - start))
            remaining = remaining - (offsets[end] - offsets[start])
            start = end
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], chunk_size
    if buffer:
        yield pa.concat_batches(buffer)
    # The worker is reused and would otherwise retain this task's memory on top of the next task's.
    pa.default_memory_pool().release_unused()
