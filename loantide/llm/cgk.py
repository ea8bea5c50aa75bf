"""Edit-distance similarity search using the CGK random-walk embedding and bit-sampling LSH.

A walk starts at the beginning of a string. At each step it emits the current symbol, and a random bit that
depends only on the step and that symbol decides whether the pointer advances. After an edit, the walks over
two strings diverge until they resynchronise, then stay aligned. A small edit distance thus maps to a small
Hamming distance (Chakraborty, Goldenberg and Koucký 2016), which is detected by hashing a few sampled
steps (Zhang and Zhang 2017, "EmbedJoin").
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loantide.llm.arrays import (
    MIX_MULTIPLIER_1,
    lengths_to_parent_indices,
    ragged_range,
)

# Sentinel that terminates every window; a walk never advances past it. UTF-8 never uses this byte.
STOP_BYTE = 0xFF
NUM_HASH_TABLES = 48
SAMPLED_STEPS = 5
# Minimum fraction of matching steps for a collision to be worth verifying. Unrelated texts fall well below it.
MIN_AGREEMENT = 0.25


@dataclass(frozen=True)
class HashLookup:
    """Vectorised lookup in a fixed set of 64-bit hashes. A bitmap of leading bits prefilters most misses."""

    hashes: np.ndarray
    order: np.ndarray
    bitmap: np.ndarray
    shift: int

    @classmethod
    def of(cls, hashes: np.ndarray) -> HashLookup:
        prefix_bits = len(hashes).bit_length() + 4
        bitmap = np.zeros(1 << prefix_bits, bool)
        bitmap[hashes >> (64 - prefix_bits)] = True
        order = np.argsort(hashes, kind="stable").astype(np.int32)
        return cls(hashes[order], order, bitmap, 64 - prefix_bits)

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``queries`` and the index into the set for every matching pair."""
        candidates = np.flatnonzero(
            self.bitmap.take((queries >> self.shift).view(np.int64))
        )
        starts = np.searchsorted(self.hashes, queries[candidates])
        is_match = self.hashes.take(starts, mode="clip") == queries[candidates]
        matches = candidates[is_match]
        starts = starts[is_match]
        counts = np.searchsorted(self.hashes, queries[matches], "right") - starts
        return (
            matches[lengths_to_parent_indices(counts)],
            self.order[ragged_range(starts, counts)],
        )


@dataclass(frozen=True)
class CgkEmbedding:
    """A random CGK embedding of equal-length items, with its LSH tables."""

    moves: np.ndarray
    samples: np.ndarray
    embedded_items: np.ndarray
    buckets: HashLookup

    @classmethod
    def over(cls, items: np.ndarray, rng: np.random.Generator) -> CgkEmbedding:
        """Embed and index ``items``, which has one row of bytes per item as returned by ``extract_windows``."""
        # The pointer advances on half the steps on average, so this many steps roughly cover an item.
        num_steps = 2 * (items.shape[1] - 1)
        moves = rng.integers(0, 2, (num_steps, 256), np.uint8)
        moves[:, STOP_BYTE] = 0
        moves = np.packbits(moves, axis=1)
        samples = np.array(
            [
                rng.choice(num_steps, SAMPLED_STEPS, replace=False)
                for _ in range(NUM_HASH_TABLES)
            ]
        )
        embedded = embed_windows(items, moves)
        return cls(
            moves, samples, embedded, HashLookup.of(_bucket_keys(embedded, samples))
        )

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of window-item pairs that share a bucket and are close in Hamming distance."""
        embedded = embed_windows(windows, self.moves)
        num_items = self.embedded_items.shape[1]
        key_idx, entry_idx = self.buckets.find(_bucket_keys(embedded, self.samples))
        window_idx, item_idx = np.divmod(
            np.unique(key_idx % len(windows) * num_items + entry_idx % num_items),
            num_items,
        )
        is_similar = (
            np.mean(embedded[:, window_idx] == self.embedded_items[:, item_idx], axis=0)
            >= MIN_AGREEMENT
        )
        return window_idx[is_similar], item_idx[is_similar]


def extract_windows(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return one row per start offset, containing ``size`` bytes followed by ``STOP_BYTE``."""
    windows = np.full((len(starts), size + 1), STOP_BYTE, np.uint8)
    windows[:, :size] = np.lib.stride_tricks.sliding_window_view(data, size)[starts]
    return windows


def embed_windows(windows: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Compute the CGK embedding of all windows at once, with one row per step and one column per window."""
    symbols = windows.ravel()
    pointers = np.arange(0, windows.size, windows.shape[1])
    embedded = np.empty((len(moves), len(windows)), np.uint8)
    for step_symbols, step_moves in zip(embedded, np.unpackbits(moves, axis=1)):
        symbols.take(pointers, out=step_symbols, mode="wrap")
        pointers += np.frombuffer(
            step_symbols.tobytes().translate(step_moves), np.uint8
        )
    return embedded


def substring_edit_distance(pattern: bytes, text: bytes, max_edits: int) -> int | None:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, or None if above ``max_edits``.

    Uses the bit-parallel algorithm of Myers (1999), which stores each column of the edit matrix as two
    bit vectors of positive and negative vertical deltas.
    """
    if pattern in text:
        return 0
    # Lower bound: each non-overlapping segment of the pattern missing from the text needs at least one edit.
    if (
        sum([pattern[i : i + 4] not in text for i in range(0, len(pattern), 4)])
        > max_edits
    ):
        return None
    symbol_masks = [0] * 256
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks[symbol] | v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return min_distance if min_distance <= max_edits else None


def _bucket_keys(embedded: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Hash each table's index and sampled symbols into bucket keys, ordered by table and then by window."""
    keys = np.zeros((len(samples), embedded.shape[1], 8), np.uint8)
    for i, steps in enumerate(samples.T):
        keys[:, :, i] = embedded[steps]
    keys[:, :, SAMPLED_STEPS] = np.arange(len(samples))[:, None]
    return keys.view(np.uint64).ravel() * MIX_MULTIPLIER_1
