"""Conversions between Arrow batches and flat NumPy arrays, for use inside Spark tasks.

A list of lists is stored as one flat array plus *offsets*: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**21


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, dictionary-encoded as indices into a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``column`` data, plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(sizes)[1:] // max_bytes)
        ):
            yield batch.slice(start, stop - start)
    # Release pooled memory because the worker is reused by tasks that may not need it.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of scalars or rows; an empty list sums to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into a binary value, which Spark transfers much faster than an array."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into values and offsets; nulls become empty lists."""
    column = _combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
    offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an array column without nulls into values and offsets."""
    column = _combine_chunks(column)
    return column.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an array column to a matrix, zero-padding rows shorter than ``width``."""
    values, offsets = from_list_array(column)
    matrix = np.zeros((len(column), width), dtype=values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace; a null text has no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    # Drop the empty tokens produced by leading or trailing whitespace.
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets)
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[non_empty], offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
