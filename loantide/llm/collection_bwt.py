"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for collections of short strings.

Construction proceeds column by column, inserting one symbol of every string per step, from right to left.
Each step reads the partial BWT and LCP array sequentially from one file and writes the next file the same
way, so only one collection's arrays are in memory at a time (Bauer, Cox and Rosone 2013, "Lightweight
algorithms for constructing and inverting the BWT of string collections"; Cox et al. 2016, "Lightweight
LCP construction for very large collections of strings").
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

from loantide.llm.arrays import flatten_to_bytes

# Sentinel that precedes the first symbol of each string. UTF-8 never uses this byte.
END_MARKER = 0xFF
# LCP values are stored in one byte each.
MAX_LENGTH = 255


@dataclass(frozen=True)
class SuffixIndex:
    """An index of a collection's sorted suffixes. Empty suffixes come first, by descending string length.

    ``bwt`` holds the symbol preceding each suffix, and ``lcp`` its common prefix length with the previous suffix.
    """

    offsets: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray

    def ranks(self) -> np.ndarray:
        """Return the inverse suffix array: the rank of the suffix at each position of the concatenated strings."""
        count = len(self.offsets) - 1
        lf_mapping = np.empty(len(self.bwt), np.int32)
        lf_mapping[np.argsort(self.bwt, kind="stable")] = np.arange(
            count, count + len(self.bwt), dtype=np.int32
        )
        ranks = np.empty(self.offsets[-1], np.int32)
        rows = np.arange(count)
        positions = self.offsets[1:][_argsort_by_length_desc(self.offsets)]
        while len(rows):
            is_active = self.bwt[rows] != END_MARKER
            rows = lf_mapping[rows[is_active]]
            positions = positions[is_active] - 1
            ranks[positions] = rows
        return ranks


def build_indexes(
    collections: Sequence[pa.Array], work_folder: str
) -> Iterator[SuffixIndex]:
    """Yield a suffix index per collection. All are built together, sharing one pair of files in ``work_folder``."""
    builders = [_SuffixIndexBuilder(strings) for strings in collections]
    max_length = max(
        (builder.lengths.max(initial=0) for builder in builders), default=0
    )
    if max_length > MAX_LENGTH:
        raise ValueError(f"Strings may have at most {MAX_LENGTH} bytes")
    with _unique_temp_folder(work_folder) as fs:
        fs.open_output_stream(f"column-{max_length + 1}").close()
        for column in range(max_length, -1, -1):
            input_path, output_path = f"column-{column + 1}", f"column-{column}"
            with fs.open_input_stream(input_path) as source, fs.open_output_stream(
                output_path
            ) as target:
                for builder in builders:
                    target.write(builder.insert_column(column, builder.read(source)))
            fs.delete_file(input_path)
        with fs.open_input_stream("column-0") as source:
            for builder in builders:
                yield SuffixIndex(
                    builder.offsets, *_unpack_records(builder.read(source))
                )


@contextmanager
def _unique_temp_folder(parent: str) -> Iterator[FileSystem]:
    """Create a unique temporary folder, so retried or speculative tasks never share files."""
    fs, root = FileSystem.from_uri(parent)
    folder = f"{root.rstrip('/')}/bwt-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    try:
        yield SubTreeFileSystem(folder, fs)
    finally:
        fs.delete_dir(folder)


class _SuffixIndexBuilder:
    """In-memory state for one collection: the BWT row of each unfinished string's longest inserted suffix."""

    def __init__(self, strings: pa.Array):
        data, self.offsets = flatten_to_bytes(strings)
        self.marked = np.insert(data, self.offsets[:-1], END_MARKER)
        order = _argsort_by_length_desc(self.offsets)
        self.lengths, self.last_symbols = (
            np.diff(self.offsets)[order],
            self.offsets[1:][order] + order,
        )
        self.places = self.cursors = np.empty(0, np.int64)
        self.begun = self.size = 0

    def read(self, source: pa.NativeFile) -> np.ndarray:
        """Read one record per inserted suffix, with the BWT symbol in the low byte and the LCP in the high byte."""
        return np.frombuffer(source.read(2 * self.size), "<u2")

    def insert_column(self, column: int, records: np.ndarray) -> np.ndarray:
        """Merge in the suffixes starting at ``column``. Strings of exactly that length add their empty suffix."""
        bwt, lcp = _unpack_records(records)
        # LF mapping: sorting the BWT gives the rank of each suffix once its preceding symbol is prepended.
        order = np.argsort(bwt, kind="stable")
        by_symbol = np.argsort(bwt[self.places], kind="stable")
        is_active = np.zeros(self.size, bool)
        is_active[self.places] = True
        sorted_ranks = np.flatnonzero(is_active.take(order, mode="wrap"))
        ranks = np.empty_like(self.places)
        ranks[by_symbol] = sorted_ranks
        prev_lcp, next_lcp = _compute_neighbour_lcps(
            bwt, lcp, self.places, order[ranks - 1], order[ranks + 1 - self.size]
        )

        new_strings = np.flatnonzero(self.lengths == column)
        self.begun += len(new_strings)
        self.size += self.begun
        extended_rows = self.begun + sorted_ranks
        self.places = np.concatenate((new_strings, extended_rows))
        self.cursors = np.concatenate(
            (self.last_symbols[new_strings], self.cursors[by_symbol] - 1)
        )
        is_existing = np.ones(self.size, bool)
        is_existing[self.places] = False
        merged = np.empty(self.size + 1, "<u2")
        merged[:-1][is_existing], merged[self.places] = (
            records,
            self.marked[self.cursors],
        )
        new_lcp = merged.view(np.uint8)[1::2]
        new_lcp[extended_rows], new_lcp[extended_rows + 1] = (
            prev_lcp[by_symbol],
            next_lcp[by_symbol],
        )
        return merged[:-1]


def _unpack_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return records.astype(np.uint8), (records >> 8).astype(np.uint8)


def _argsort_by_length_desc(offsets: np.ndarray) -> np.ndarray:
    return np.argsort(-np.diff(offsets), kind="stable")


def _compute_neighbour_lcps(
    bwt: np.ndarray,
    lcp: np.ndarray,
    rows: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCPs of the suffixes at ``rows``, extended by one symbol, with their predecessors and successors.

    Those neighbours extend the suffixes at ``before`` and ``after``. If the prepended symbols match,
    the result is one plus the minimum LCP between the two rows; otherwise it is zero.
    """
    symbols = bwt[rows]
    has_before = (bwt[before] == symbols) & (before < rows)
    has_after = (bwt[after] == symbols) & (after > rows)
    bounds = np.column_stack(
        (np.where(has_before, before, rows), rows, np.where(has_after, after, rows))
    )
    # Process rows in reverse so that reduceat does not scan the gaps between consecutive rows' ranges.
    min_lcp = np.minimum.reduceat(
        np.append(lcp[1:], np.uint8(0)), bounds[::-1].ravel()
    ).reshape(-1, 3)[::-1]
    return (min_lcp[:, 0] + 1) * has_before, (min_lcp[:, 1] + 1) * has_after
