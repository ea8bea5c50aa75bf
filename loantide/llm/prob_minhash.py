"""Weighted word shingles, their ProbMinHash signatures and their exact probability Jaccard similarity.

Shingles are weighted by frequency. The probability Jaccard similarity (Moulton and Jiang 2018) compares
two texts as distributions over shingles; when no shingle repeats, it equals the ordinary Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from loantide.llm.arrays import (
    GOLDEN_GAMMA,
    iter_dense_column_blocks,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ragged_range,
    run_starts,
    split_words,
    string_hashes,
)

# Prevents floating-point rounding from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-9

Shares = TypeVar("Shares", np.ndarray, Column)


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes and their counts for a batch of texts, in ascending hash order within each text."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Shingles:
        """Build shingles of ``size`` consecutive lowercase words. A shorter or empty text yields a single shingle."""
        words, text_indices = split_words(pc.utf8_lower(texts))
        n_words = np.bincount(text_indices, minlength=len(texts))
        offsets = lengths_to_offsets(np.maximum(n_words, size))
        padded_hashes = np.zeros(offsets[-1] + size, np.uint64)
        padded_hashes[ragged_range(offsets[:-1], n_words)] = string_hashes(words)
        window_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(size):
            window_hashes = mix64(
                window_hashes + padded_hashes[shift : shift + len(window_hashes)]
            )
        distinct = [
            np.unique(window_hashes[start : end - size + 1], return_counts=True)
            for start, end in zip(offsets, offsets[1:])
        ]
        hashes, counts = zip(*distinct)
        return cls(
            np.concatenate(hashes),
            np.concatenate(counts),
            lengths_to_offsets([len(text_hashes) for text_hashes in hashes]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slice(self, start: int, end: int) -> Shingles:
        """Return the shingles of the texts from ``start`` (inclusive) to ``end`` (exclusive)."""
        start_offset = self.offsets[start]
        end_offset = self.offsets[end]
        return Shingles(
            self.hashes[start_offset:end_offset],
            self.counts[start_offset:end_offset],
            self.offsets[start : end + 1] - start_offset,
        )

    def weights(self) -> np.ndarray:
        """Return the counts normalised to sum to 1 within each text."""
        return self.counts / np.repeat(
            np.add.reduceat(self.counts, self.offsets[:-1]), np.diff(self.offsets)
        )

    def of_text(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and counts of the text at ``index``."""
        text_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.hashes[text_slice], self.counts[text_slice]


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return one shingle hash per text and register. Two texts' registers match with probability equal to their similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival is
    assigned to a random register, which keeps the earliest. Sampling stops for a shingle once its next
    arrival is later than all registers of its text (Ertl 2020, "ProbMinHash", the interleaved variant 1a).
    """
    min_arrivals = np.full(len(shingles) * n_registers, np.inf)
    signatures = np.zeros(len(min_arrivals), np.uint64)
    hashes = shingles.hashes
    rates = shingles.counts
    text_indices = lengths_to_parent_indices(np.diff(shingles.offsets))
    last_arrivals, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        # Short texts need hundreds of arrivals from few shingles, so double the number of draws each round.
        draw_indices = np.arange(
            n_draws + 1,
            n_draws + min(max(n_draws, 1), n_registers) + 1,
            dtype=np.uint64,
        )
        random_bits = mix64(hashes + draw_indices[:, None] * GOLDEN_GAMMA)
        uniform = ((random_bits >> 24).astype(np.int64) + 0.5) / 2**40
        arrivals = last_arrivals + np.cumsum(-np.log(uniform) / rates, axis=0)
        register_indices = text_indices * n_registers + (
            (random_bits & 0xFFFFFF).astype(np.int64) * n_registers >> 24
        )
        np.minimum.at(min_arrivals, register_indices.ravel(), arrivals.ravel())
        earliest_indices = np.nonzero(min_arrivals[register_indices] == arrivals)
        signatures[register_indices[earliest_indices]] = hashes[earliest_indices[1]]

        is_active = (
            arrivals[-1]
            < min_arrivals.reshape(-1, n_registers).max(axis=1)[text_indices]
        )
        hashes = hashes[is_active]
        rates = rates[is_active]
        text_indices = text_indices[is_active]
        last_arrivals = arrivals[-1][is_active]
        n_draws += len(draw_indices)
    return signatures.reshape(-1, n_registers)


def probability_jaccard(shingles: Shingles, x_index: int, y_index: int) -> float:
    """Return the exact probability Jaccard similarity: the sum over shared shingles i of 1 / sum_j max(xj / xi, yj / yi)."""
    (x_hashes, x_counts), (y_hashes, y_counts) = shingles.of_text(
        x_index
    ), shingles.of_text(y_index)
    y_positions = np.minimum(np.searchsorted(y_hashes, x_hashes), len(y_hashes) - 1)
    is_shared = y_hashes[y_positions] == x_hashes
    x = x_counts[is_shared]
    y = y_counts[y_positions[is_shared]]
    # After sorting by y / x, the x term is the maximum for shingles up to i and the y term for the rest.
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float(
        np.sum(
            1
            / (
                (x_counts.sum() - x.sum() + np.cumsum(x)) / x
                + (y_counts.sum() - np.cumsum(y)) / y
            )
        )
    )


def may_reach_threshold(a: Shares, b: Shares, threshold: float) -> Shares:
    """Return whether two texts with weight fractions ``a`` and ``b`` in shared shingles can reach ``threshold``.

    Their similarity is at most 1 / (1/a + 1/b - 1), with equality when no shingle repeats.
    """
    return (a * b > 0) & (a * b >= (threshold - TOLERANCE) * (a + b - a * b))


def cluster_by_similarity(shingles: Shingles, threshold: float) -> np.ndarray:
    """Label each text with the minimum index in its connected component, linking pairs with similarity >= ``threshold``."""
    labels = np.arange(len(shingles))
    for text_index, candidates in _iter_candidate_matches(shingles, threshold):
        while len(candidates := candidates[labels[candidates] != labels[text_index]]):
            if (
                probability_jaccard(shingles, text_index, candidates[0])
                >= threshold - TOLERANCE
            ):
                min_label, max_label = sorted(labels[[text_index, candidates[0]]])
                labels[labels == max_label] = min_label
            candidates = candidates[1:]
    return labels


def _iter_candidate_matches(
    shingles: Shingles, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text index with the earlier indices that ``may_reach_threshold`` does not rule out."""
    text_indices = lengths_to_parent_indices(np.diff(shingles.offsets))
    weights = shingles.weights()
    order = np.argsort(shingles.hashes)
    doc_freqs = np.diff(run_starts(shingles.hashes[order]), append=len(order))
    shared_indices = order[np.repeat(doc_freqs > 1, doc_freqs)]
    overlap = np.zeros((len(shingles), len(shingles)))
    for _, block in iter_dense_column_blocks(
        text_indices[shared_indices],
        lengths_to_parent_indices(doc_freqs[doc_freqs > 1]),
        weights[shared_indices],
        len(shingles),
    ):
        overlap += block @ np.sign(block).T
    is_candidate = may_reach_threshold(overlap, overlap.T, threshold)
    for text_index in range(1, len(shingles)):
        yield text_index, np.flatnonzero(is_candidate[text_index, :text_index])
