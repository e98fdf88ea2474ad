"""Shared helpers for Python tasks: Arrow batch slicing and vectorized text operations.

Variable-length rows are stored in one flat array. ``offsets`` holds the start index of each row,
followed by the total number of elements.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's intermediate arrays are tens of times larger than the text slice being processed.
SLICE_BYTES = 2 * 2**20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Tokenized texts, with each word encoded as an index into a shared ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, consistent across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on runs of ASCII whitespace (space and codes 9-13). Null texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = pc.dictionary_encode(word_lists.flatten())
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), counts_to_offsets(counts)
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices, each exceeding ``max_bytes`` by at most one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices bounded by the byte size of ``column``."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_by_bytes(batch[column], max_bytes))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte array and offsets of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's elements into a single binary value."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying if necessary."""
    return values.to_numpy(zero_copy_only=False)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row element counts to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def remaining_in_row(offsets: np.ndarray) -> np.ndarray:
    """Count the elements from each position to the end of its row, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's elements. Floating-point rounding is independent of the other rows."""
    non_empty = offsets[:-1] < offsets[1:]
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def chunk_rows(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into chunks of ``size``. Return chunk-to-element and row-to-chunk offsets."""
    row_offsets = counts_to_offsets(-(-np.diff(offsets) // size))
    return (
        np.append(
            offsets[row_indices(row_offsets)] + size * positions_in_row(row_offsets),
            offsets[-1],
        ),
        row_offsets,
    )


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(sorted_values), bool)
    starts[1:] = sorted_values[1:] != sorted_values[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values so that consecutive inputs look independent."""
    values = values * GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` elements starting at each position, truncated at row ends."""
    remaining = remaining_in_row(offsets)
    windows = hashes.copy()
    for step in range(1, width):
        windows *= GOLDEN_GAMMA
        windows ^= windows >> np.uint64(32)
        windows[:-step] += hashes[step:] * (remaining[:-step] > step)
    return windows
