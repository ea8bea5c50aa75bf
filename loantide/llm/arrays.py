"""NumPy views of Arrow text columns, for operators that do vectorised text processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per block. Intermediate arrays are a few dozen times larger.
BLOCK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into (start, end) ranges whose total size exceeds ``limit`` by at most their last item."""
    bins = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise([*run_starts(bins).tolist(), len(sizes)])


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``limit`` bytes in their ``text`` column. Individual texts are never split."""
    for batch in batches:
        # Add a fixed per-row overhead, since even rows with short texts use memory.
        for start, end in split_ranges_by_size(
            byte_lengths(batch["text"]) + 256, limit
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no key spans multiple batches. The input must be sorted by ``key``."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        split_index = (
            np.count_nonzero(keys == pending[-1][key][-1].as_py())
            if pending
            else len(batch)
        )
        pending.append(batch.slice(0, split_index))
        if split_index < len(batch):
            yield pa.concat_batches(pending)
            pending = [batch.slice(split_index)]
    if pending:
        yield pa.concat_batches(pending)


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, including the final end offset."""
    offsets = lengths_to_offsets(byte_lengths(strings))
    if offsets[-1] == 0:
        return np.empty(0, np.uint8), offsets
    large_binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    first_offset = np.frombuffer(offsets_buffer, np.int64, large_binary.offset + 1)[-1]
    return np.frombuffer(data, np.uint8, offsets[-1], first_offset), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_indices = lengths_to_parent_indices(
        pc.list_value_length(word_lists).to_numpy()
    )
    non_empty = byte_lengths(words) > 0
    return words.filter(non_empty), text_indices[non_empty]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = flatten_to_bytes(strings)
    lengths = np.diff(offsets)
    chunk_counts = lengths // 8 + 1
    chunk_offsets = 8 * ragged_range(0, chunk_counts)
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(
        np.uint64
    )
    chunks = _sliding_uint64(data)[
        np.repeat(offsets[:-1], chunk_counts) + chunk_offsets
    ]
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    chunk_hashes = mix64(
        (chunks & masks[np.minimum(remaining_bytes, 8)])
        + remaining_bytes * GOLDEN_GAMMA
    )
    return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])


def ngram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``size`` bytes. Only the high bits are well mixed."""
    count = max(len(data) - size + 1, 0)
    chunks = np.array(_sliding_uint64(data))
    if size < 8:
        chunks &= np.uint64(256**size - 1)
    hashes = chunks[:count] * MIX_MULTIPLIER_1
    for offset in range(8, size, 8):
        hashes ^= hashes >> 32
        hashes += chunks[min(offset, size - 8) :][:count]
        hashes *= MIX_MULTIPLIER_2
    return hashes


def iter_dense_column_blocks(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    height: int,
    width: int = 1024,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a sparse matrix as (column slice, dense block) pairs. Entries must be sorted by column."""
    for start, end in pairwise([*run_starts(columns // width), len(columns)]):
        first_column = columns[start]
        last_column = columns[end - 1]
        block = np.zeros((height, last_column - first_column + 1), values.dtype)
        block[rows[start:end], columns[start:end] - first_column] = values[start:end]
        yield slice(first_column, last_column + 1), block


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
