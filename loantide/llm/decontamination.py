"""Benchmark decontamination: detect documents that contain exact or approximate copies of benchmark items.

1. Align candidate windows, since CGK embeddings tolerate edits but not a misaligned start. An item allowed
   k edits is split into k + 1 segments, at least one of which must match exactly. Each occurrence of such a
   *landmark* in a text yields an item-sized window, so every match within the edit budget has a candidate.
2. Embed each window with ``cgk`` random walks and look it up in their hash tables of items of the same size.
   Walks are added until the target recall is reached on items with the maximum number of random edits.
3. Verify each hash collision with the exact edit distance.

The index is serialised with the tasks, so the corpus is scanned without a shuffle. A benchmark too large
for that is sharded, and the corpus is scanned once per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loantide.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ragged_range,
    iter_text_blocks,
)
from loantide.llm.cgk import (
    STOP_BYTE,
    HashLookup,
    CgkEmbedding,
    extract_windows,
    substring_edit_distance,
)
from loantide.llm.columns import select_texts, sanitised_text
from loantide.llm.tables import stored
from loantide.operators.lookup import create_literal_df, materialise_join_side

# Item lengths are rounded down to a power of this base, so items of similar length share hash tables.
SIZE_STEP = 1.2
PROBES = 256
MAX_WALKS = 512
WINDOW_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

MATCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "edit_distance": pa.int32()}
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """Matching settings. Sizes and edits are in UTF-8 bytes, after case folding and collapsing whitespace."""

    max_edit_ratio: float = 0.1
    target_recall: float = 0.95
    # Shorter items, such as "yes", would match clean text by chance.
    min_item_bytes: int = 20
    # Longer items are split into equal passages; a match on any passage counts as a match on the item.
    passage_bytes: int = 512
    shard_bytes: int = 1 << 20
    seed: int = 0


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with the smallest ``edit_distance`` found.

    There are no false positives, and exact matches are always found. The edit budget is inclusive.
    Null, empty and too-short texts on either side never match. Documents are never truncated, and long
    items are matched passage by passage. Pairs are deduplicated, null ids are reported as null, and other
    columns are ignored. The result is empty if either input is empty.
    """
    if not 0 < settings.max_edit_ratio <= 0.2 or not 0 < settings.target_recall < 1:
        raise ValueError(
            "max_edit_ratio must be above 0 and at most 0.2, and target_recall between 0 and 1"
        )
    texts = select_texts(documents)
    schema = from_arrow_schema(MATCH_SCHEMA)
    shard_matches = [
        stored(
            texts.mapInArrow(
                partial(
                    _search_batches, index=ItemIndex(items, settings), item_ids=item_ids
                ),
                schema,
            )
        )
        for item_ids, items in _iter_benchmark_shards(benchmark, settings)
    ]
    matches = reduce(
        DataFrame.union,
        shard_matches,
        create_literal_df(documents.sparkSession, [], schema),
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.min("edit_distance").alias("edit_distance")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop rows whose id is reported by ``find_contamination``, keeping all columns. Null ids compare equal."""
    contaminated_ids = materialise_join_side(
        find_contamination(documents, benchmark, settings).select("doc_id").distinct()
    )
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def normalised(text: str) -> bytes:
    """Case-fold the text, collapse whitespace and encode it as UTF-8 for matching."""
    return " ".join(text.casefold().split()).encode()


class ItemIndex:
    """Search index over normalised items: landmark n-grams, plus the items and CGK walks for each window size."""

    def __init__(self, items: Sequence[bytes], settings: DecontaminationSettings):
        self.items = items
        self.lengths = np.array([len(item) for item in items])
        self.budgets = (self.lengths * settings.max_edit_ratio + 1e-9).astype(np.int64)
        self.sizes = (
            SIZE_STEP ** np.floor(np.log(self.lengths) / math.log(SIZE_STEP))
        ).astype(np.int64)
        self.margin = int((self.lengths + self.budgets).max())
        data, offsets = self._joined(items)

        self.landmarks = []
        segment_sizes = self.lengths // (self.budgets + 1)
        for ngram_size in np.unique(segment_sizes).tolist():
            selected = np.flatnonzero(segment_sizes == ngram_size)
            n_segments = self.budgets[selected] + 1
            item_indices = selected[lengths_to_parent_indices(n_segments)]
            shifts = ngram_size * ragged_range(0, n_segments)
            hashes = ngram_hashes(data, ngram_size)[
                offsets[item_indices] + shifts
            ].view(np.int64)
            # Deduplicate landmarks, since items that share a template produce the same windows.
            hashes, shifts, sizes = np.unique(
                [hashes, shifts, self.sizes[item_indices]], axis=1
            )
            self.landmarks.append(
                (ngram_size, HashLookup.of(hashes.astype(np.uint64)), shifts, sizes)
            )

        rng = np.random.default_rng(settings.seed)
        self.members = {
            size: np.flatnonzero(self.sizes == size)
            for size in np.unique(self.sizes).tolist()
        }
        self.walks = {
            size: self._enough_walks(
                extract_windows(data, offsets[members], size),
                members,
                settings.target_recall,
                rng,
            )
            for size, members in self.members.items()
        }

    def matches(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for each match. A pair may be yielded more than once."""
        data, offsets = self._joined(texts)
        sizes, starts, text_indices = self._windows(data, offsets)
        for size, members in self.members.items():
            window_indices = np.flatnonzero(sizes == size)
            for chunk in filter(
                len,
                np.array_split(
                    window_indices, len(window_indices) * size // WINDOW_BYTES + 1
                ),
            ):
                windows = extract_windows(data, starts[chunk], size)
                pairs = np.unique(
                    np.hstack([walk.collisions(windows) for walk in self.walks[size]]),
                    axis=1,
                )
                for window_idx, item_idx in zip(chunk[pairs[0]], members[pairs[1]]):
                    text_idx = text_indices[window_idx]
                    start = starts[window_idx] - offsets[text_indices[window_idx]]
                    budget = self.budgets[item_idx]
                    candidate = texts[text_idx][
                        max(start - budget, 0) : start + self.lengths[item_idx] + budget
                    ]
                    if (
                        distance := substring_edit_distance(
                            self.items[item_idx], candidate, budget
                        )
                    ) is not None:
                        yield text_idx, item_idx, distance

    def _joined(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of stop-byte-terminated texts and their offsets. Padding keeps every window in bounds."""
        separator = bytes([STOP_BYTE])
        data = np.frombuffer(
            separator.join([*texts, separator * self.margin]), np.uint8
        )
        return data, lengths_to_offsets([len(text) + 1 for text in texts])

    def _windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the size, start offset and text index of each distinct window anchored by a landmark match."""
        window_keys = []
        for ngram_size, lookup, shifts, sizes in self.landmarks:
            for chunk_start in range(0, len(data), 1 << 16):
                positions, landmarks = lookup.find(
                    ngram_hashes(
                        data[chunk_start : chunk_start + (1 << 16) + ngram_size - 1],
                        ngram_size,
                    )
                )
                text_starts = offsets[
                    np.searchsorted(offsets, chunk_start + positions, "right") - 1
                ]
                starts = np.maximum(
                    chunk_start + positions - shifts[landmarks], text_starts
                )
                window_keys.append(sizes[landmarks] * len(data) + starts)
        sizes, starts = np.divmod(np.unique(np.concatenate(window_keys)), len(data))
        return sizes, starts, np.searchsorted(offsets, starts, "right") - 1

    def _enough_walks(
        self,
        item_windows: np.ndarray,
        members: np.ndarray,
        target_recall: float,
        rng: np.random.Generator,
    ) -> list[CgkEmbedding]:
        """Add walks until recall on maximally edited probe items reaches the target plus one standard error."""
        size = item_windows.shape[1] - 1
        probe_items = np.resize(rng.permutation(len(members)), PROBES)
        data, offsets = self._joined(
            [
                apply_random_edits(self.items[i], self.budgets[i], rng)
                for i in members[probe_items]
            ]
        )
        sizes, starts, probe_indices = self._windows(data, offsets)
        windows = extract_windows(data, starts[sizes == size], size)
        probe_indices = probe_indices[sizes == size]
        recall_threshold = min(
            target_recall + math.sqrt(target_recall * (1 - target_recall) / PROBES), 1
        )
        walks, is_matched = [], np.zeros(PROBES, bool)
        while is_matched.mean() < recall_threshold:
            if len(walks) == MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks do not reach the target recall; lower it or max_edit_ratio"
                )
            walks.append(CgkEmbedding.over(item_windows, rng))
            window_indices, item_indices = walks[-1].collisions(windows)
            is_matched[
                probe_indices[window_indices][
                    probe_items[probe_indices[window_indices]] == item_indices
                ]
            ] = True
            windows = windows[~is_matched[probe_indices]]
            probe_indices = probe_indices[~is_matched[probe_indices]]
        return walks


def apply_random_edits(item: bytes, n_edits: int, rng: np.random.Generator) -> bytes:
    """Apply ``n_edits`` random deletions, substitutions or insertions, sampling new bytes from ``item`` itself."""
    result = bytearray(item)
    for op_draw, position_draw, byte_draw in rng.integers(
        0, 1 << 30, (n_edits, 3)
    ).tolist():
        position = position_draw % len(result)
        result[position : position + (op_draw % 3 < 2)] = item[byte_draw % len(item) :][
            : op_draw % 3 > 0
        ]
    return bytes(result)


def _iter_benchmark_shards(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield item ids and their normalised passages in shards of roughly ``shard_bytes``."""
    items = benchmark.select(F.col("item_id").cast("long"), sanitised_text()).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0)
        / settings.shard_bytes
    )
    for shard in range(n_shards):
        rows = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).collect()
        sorted_rows = sorted(rows, key=lambda row: row.text)
        passages = [
            (row.item_id, passage)
            for row in sorted_rows
            for passage in _split_into_passages(normalised(row.text), settings)
        ]
        if passages:
            yield [item_id for item_id, _ in passages], [
                passage for _, passage in passages
            ]


def _split_into_passages(item: bytes, settings: DecontaminationSettings) -> list[bytes]:
    n_passages = (
        math.ceil(len(item) / settings.passage_bytes)
        if len(item) >= max(settings.min_item_bytes, 8)
        else 0
    )
    return [
        item[len(item) * i // n_passages : len(item) * (i + 1) // n_passages]
        for i in range(n_passages)
    ]


def _search_batches(
    batches: Iterator[pa.RecordBatch], index: ItemIndex, item_ids: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        doc_ids, texts = block["doc_id"].to_pylist(), list(
            map(normalised, block["text"].to_pylist())
        )
        rows = [
            (doc_ids[text_idx], item_ids[item_idx], distance)
            for text_idx, item_idx, distance in set(index.matches(texts))
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=MATCH_SCHEMA)
