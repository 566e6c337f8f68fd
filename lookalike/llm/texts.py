"""Splitting whole batches of text into words with Arrow and NumPy.

The functions here work on the UTF-8 bytes of many texts at once. A batch is cut
into slices of whole texts first, so that memory follows the slice size (or the
longest single text), not the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Texts:
    """Texts laid end to end: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_bytes(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


@dataclass
class Pieces:
    """Pieces of texts as numbers into a table of distinct strings.

    The pieces of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``, in order.
    """

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array


def from_column(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        bounds = np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each."""
    texts = from_column(batch.column(text))
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(texts.bounds, texts.bounds[first] + size, side="right")) - 1
        last = max(last, first + 1)
        low, high = texts.bounds[first], texts.bounds[last]
        yield batch.slice(first, last - first), Texts(texts.data[low:high], texts.bounds[first : last + 1] - low)
        first = last


def encode(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number the strings between neighbouring ``cuts`` of ``data`` by their distinct values."""
    if len(cuts) < 2:
        return np.zeros(0, dtype=np.int32), pa.array([], pa.binary())
    buffers = [None, pa.py_buffer(np.ascontiguousarray(cuts, dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    found = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers).dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), found.dictionary


def lower(texts: Texts) -> Texts:
    """The texts with A-Z in lower case; other characters stay."""
    return Texts(_LOWER[texts.data], texts.bounds)


def words(texts: Texts, separators: np.ndarray = _SPACE) -> Pieces:
    """The runs of characters that are not ASCII white space, or not in another table of separating bytes."""
    inside = ~separators[texts.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[texts.bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    kept = np.flatnonzero(starts[inside])
    codes, distinct = encode(texts.data[inside], np.append(kept, np.count_nonzero(inside)))
    bounds = np.searchsorted(np.flatnonzero(starts), texts.bounds)
    return Pieces(codes, bounds, distinct)
