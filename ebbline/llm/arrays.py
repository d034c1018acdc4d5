"""NumPy and Arrow helpers for processing batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Limits how much text a task processes at once, regardless of Spark's batch size.
MAX_SLICE_BYTES = 2 << 20
SPACE = ord(" ")


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a string or binary column, in slices of bounded size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (func(batch[row_slice]) for row_slice in iter_slices(batch))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into slices of at most ``MAX_SLICE_BYTES``, or one value."""
    return slices_from_offsets(
        lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy()),
        MAX_SLICE_BYTES,
    )


def slices_from_offsets(offsets: np.ndarray, most: int) -> Iterator[slice]:
    """Yield slices of items with total length up to ``most``; an oversized item gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def runs(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group record batches by an integer column. The input must be sorted by that column."""

    def split_batches_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = np.unique(batch[column].to_numpy(), return_index=True)
            yield from (
                batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
            )

    return groupby(split_batches_by_key(), lambda chunk: chunk[column][0].as_py())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_item_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each position to the index of the item that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten(
    values: pa.Array, dtype: str | np.dtype = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data as a flat ``dtype`` array, plus value offsets into it.

    Nulls are treated as empty values.
    """
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``; the inverse of ``flatten``."""
    data = np.ascontiguousarray(data)
    row_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    byte_offsets = pa.array(offsets * row_bytes, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert an array to a list of ``bytes``, treating nulls as empty."""
    return (
        values.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


class Words:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Attributes:
        data: Concatenated text bytes, with a space after each text.
        text_bounds: Byte offsets of each text in ``data``.
        starts, ends: Start and end byte offsets of each word in ``data``.
        bounds: Word offsets of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten(texts)
        self.data = np.insert(data, offsets[1:], SPACE)
        self.text_bounds = offsets + np.arange(len(offsets))
        word_boundaries = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes with exactly one space after each word, plus the new word offsets."""
        data = self.data.copy()
        keep_mask = ~is_space(self.data)
        data[self.ends], keep_mask[self.ends] = SPACE, True
        return data[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every ``window_size``-word window that fits within one text."""
        max_starts = np.repeat(self.bounds[1:] - window_size, np.diff(self.bounds))
        return np.flatnonzero(np.arange(len(self)) <= max_starts)

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))
