"""Arrow and NumPy helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Short texts are charged this much, so that a slice also holds a bounded number of rows.
_ROW_BYTES = 256


def apply_in_slices(
    compute: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int = 1 << 20
) -> pa.Array:
    """Apply ``compute`` to about ``max_bytes`` of whole texts at a time, which bounds its working memory."""
    return pa.concat_arrays(
        [compute(texts[start:end]) for start, end in slice_bounds(texts, max_bytes)]
    )


def slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``max_bytes`` of text besides their first row."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return pairwise(
        [0, *(np.flatnonzero(np.diff(ends // max_bytes)) + 1).tolist(), len(texts)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space of all texts, in order, and the row that each comes from."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), pc.list_parent_indices(lists).filter(filled).to_numpy()


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array end to end, and the offsets at which its values start and end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... starting anew for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread integers over 64 bits, one to one. The constants are those of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """A partition's rows as tuples, converted a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), 512):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 512).columns)
            )


def rows_to_batches(
    rows: Iterator[tuple], kind: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Small tuples as the batches of a partition."""
    while part := list(islice(rows, 4096)):
        yield pa.RecordBatch.from_struct_array(pa.array(part, kind))
