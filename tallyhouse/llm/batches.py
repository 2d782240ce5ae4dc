"""Moving between Arrow batches and NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES_PER_CHUNK = 4 << 20


def chunk_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive runs of items that each exceed ``budget`` by less than their last item."""
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // budget
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, budget: int = TEXT_BYTES_PER_CHUNK) -> Iterator[slice]:
    """Cut a batch of non-null texts into runs of whole texts, so that working memory does not follow the batch."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), budget)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null texts end to end, and the offsets that bound each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def texts_from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`text_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + size)``, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    positions = np.repeat(starts - bounds[:-1], sizes)
    positions += np.arange(bounds[-1])
    return positions
