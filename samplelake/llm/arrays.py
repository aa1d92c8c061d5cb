"""Views of Arrow columns as NumPy arrays, and the index arithmetic that tasks share."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samplelake.operators.graph import local_connected_components

# About the most text that a task turns into working arrays at a time, unless one text is longer.
SLICE_BYTES = 4 << 20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that the column ``text`` of each piece has about ``SLICE_BYTES``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(
            [*run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES), len(batch)]
        ):
            yield batch.slice(start, end - start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offsets of their starts followed by the last one's end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every item in a column of lists."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start if laid end to end, followed by the last one's end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """With ``counts[i]`` entries for every ``i``: each entry's ``i``, and its number from 0 among those."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - lengths_to_offsets(counts)[owners]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the one before in some column, the first row included."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value occurs in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Consecutive pieces of at most ``size`` rows, and of at least one."""
    size = max(1, size)
    return (values[start : start + size] for start in range(0, len(values), size))


def spanning_forest_edges(
    links: Iterable[np.ndarray], held: int = 1 << 18
) -> np.ndarray:
    """Replace links, given as arrays of two rows, by at most one per node that connect the same nodes."""

    def thinned(parts: list[np.ndarray]) -> np.ndarray:
        nodes, ends = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
        roots = nodes[local_connected_components(len(nodes), *ends.reshape(2, -1))]
        return np.stack([nodes, roots])[:, nodes != roots]

    gathered, size = [np.empty((2, 0), np.int64)], 0
    for part in links:
        gathered.append(part)
        size += part.shape[1]
        if size > held:
            gathered, size = [thinned(gathered)], 0
    return thinned(gathered)
