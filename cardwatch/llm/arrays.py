"""NumPy and Arrow helpers for processing a batch of texts within a single task.

Ragged arrays are stored as a flat values array plus `offsets`, where row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield (row slice, texts) chunks of about `chunk_bytes` without splitting a text. Nulls become empty strings."""
    release_memory()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets = utf8_buffers(texts)
    for start, stop in pairwise(run_offsets(offsets[:-1] // chunk_bytes).tolist()):
        yield slice(start, stop), texts[start:stop]


def release_memory() -> None:
    """Release unused memory to the OS. A reused worker would otherwise retain the peak usage of both allocators."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def utf8_buffers(
    texts: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, along with their offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap a ragged array as an Arrow binary array with one value per row, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), list_offsets(lists)


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def select_rows(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value indices and new offsets for the selected rows of a ragged array."""
    lengths = offsets[rows + 1] - offsets[rows]
    return concat_ranges(offsets[rows], lengths), lengths_to_offsets(lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending array `sorted_values`, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values[:-1], values)
    return np.where(sorted_values[indices] == values, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def hash_words(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets. Lowercasing and whitespace splitting are ASCII-only."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


class CsrMatrix(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int, column_bits: int
    ) -> Self:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        dtype = np.uint32 if n_rows << column_bits < 1 << 32 else np.uint64
        cells = rows.astype(dtype, copy=False) << column_bits | columns.astype(
            dtype, copy=False
        )
        cells.sort()
        runs = run_offsets(cells)
        cells = cells[runs[:-1]]
        offsets = np.searchsorted(
            cells, np.arange(n_rows + 1, dtype=dtype) << column_bits
        )
        return cls(
            offsets, (cells & (1 << column_bits) - 1).astype(np.intp), np.diff(runs)
        )

    def take(self, rows: np.ndarray) -> Self:
        indices, offsets = select_rows(self.offsets, rows)
        return type(self)(offsets, self.columns[indices], self.values[indices])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector with one weight per column."""
        return row_sums(weights[self.columns] * self.values, self.offsets)
