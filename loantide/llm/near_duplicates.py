"""Near-duplicate detection: ProbMinHash signatures, LSH banding, exact verification and connected components.

1. Documents with identical weighted shingles are exact duplicates. Later steps use only one canonical document.
2. Documents whose signatures match in a whole band share an LSH bucket. Buckets with the same minimum id
   form a *candidate group* (the ``circle`` column), so every candidate pair shares a group.
3. A task verifies a group against the texts and emits one edge per document rather than all pairs. Oversized
   groups are hash-partitioned into tiles twice, independently, which already connects dense clusters.
4. The remaining pairs in oversized groups are resolved exactly. Documents with too much weight in unshared
   shingles cannot match and are pruned. Of the rest, those outside the group's largest cluster are compared with
   every other member, one tile pair at a time. Only this step can scale superlinearly, and its load is balanced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    lengths_to_parent_indices,
    run_starts,
    iter_text_blocks,
    rebatch_by_key,
)
from loantide.llm.columns import select_texts
from loantide.llm.components import connected_components
from loantide.llm.prob_minhash import (
    Shingles,
    may_reach_threshold,
    compute_signatures,
    cluster_by_similarity,
)
from loantide.llm.tables import stored
from loantide.operators.lookup import semi_join_on_keys, materialise_join_side


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Detection settings. The default banding misses 1 in 20,000 pairs that are exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_registers: int = 5
    # A tile holds about this many documents or this many shingles, whichever limit is reached first.
    tile_documents: int = 192
    tile_shingles: int = 400_000


def near_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component of similar documents.

    The threshold is inclusive, and unmatched documents get their own id. Texts shorter than a shingle only match
    texts with the same words, so null, empty and blank texts form one cluster. Texts are never truncated. Rows
    that share an id are treated as copies of one document, and each gets its result. A null id yields a null
    ``class_id``. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(documents)
    schema = "doc_id long, fingerprint binary, shingles long, buckets array<long>"
    sketches = stored(
        texts.mapInArrow(partial(_sketch_batches, settings=settings), schema)
    )
    valid_sketches = sketches.dropna(subset="doc_id")
    id_ranges = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    fingerprint_matches = valid_sketches.join(
        stored(id_ranges.filter(F.col("original") < F.col("last"))), "fingerprint"
    )
    exact_duplicates = stored(
        fingerprint_matches.filter(F.col("doc_id") > F.col("original"))
        .groupBy("doc_id")
        .agg(_min_column("original"))
    )

    candidate_groups = _build_candidate_groups(
        valid_sketches.join(exact_duplicates, "doc_id", "left_anti"), settings
    )
    candidate_texts = _select_member_texts(candidate_groups, texts)
    clusters = connected_components(
        _verify_candidates(_assign_tiles(candidate_groups), candidate_texts, settings)
    )
    oversized_groups = candidate_groups.filter(F.col("tiles") > 1)
    if not oversized_groups.isEmpty():
        oversized_group_texts = _select_member_texts(oversized_groups, candidate_texts)
        cell_assignments = _tile_pairs(
            _prune_unmatchable_members(
                oversized_groups, oversized_group_texts, settings
            ),
            clusters,
        )
        clusters = connected_components(
            clusters.union(
                _verify_candidates(cell_assignments, oversized_group_texts, settings)
            )
        )

    canonical_ids = sketches.join(exact_duplicates, "doc_id", "left").select(
        "doc_id", F.coalesce("original", "doc_id").alias("original")
    )
    cluster_assignments = canonical_ids.join(
        clusters.withColumnRenamed("doc_id", "original"), "original", "left"
    )
    return cluster_assignments.select(
        "doc_id", F.coalesce("class_id", "original").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row with the minimum id per cluster, preserving all columns. Rows with a null id are always kept."""
    clusters = (
        near_duplicate_classes(documents, settings)
        .dropna()
        .groupBy("doc_id", "class_id")
        .count()
    )
    is_canonical = F.col("doc_id") == F.col("class_id")
    duplicates = stored(clusters.filter(~is_canonical | (F.col("count") > 1)))
    deduplicated = documents.join(
        materialise_join_side(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_canonical_ids = duplicates.filter(is_canonical).select("doc_id")
    if not repeated_canonical_ids.isEmpty():
        deduplicated = deduplicated.unionByName(
            semi_join_on_keys(documents, repeated_canonical_ids).dropDuplicates(
                ["doc_id"]
            )
        )
    return deduplicated.select(*(f"`{name}`" for name in documents.columns))


def _min_column(name: str) -> Column:
    return F.min(name).alias(name)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], settings: NearDuplicateSettings
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 1 << 18):
        shingles = Shingles.of(block["text"], settings.shingle_words)
        signatures = compute_signatures(
            shingles, settings.bands * settings.band_registers
        )
        buckets = np.arange(settings.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for register in np.split(signatures, settings.band_registers, axis=1):
            buckets = mix64(buckets + register)
        payloads = (
            b"".join(array.tobytes() for array in shingles.of_text(text_index))
            for text_index in range(len(block))
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "fingerprint": pa.array(
                    [blake2b(payload, digest_size=16).digest() for payload in payloads]
                ),
                "shingles": np.diff(shingles.offsets),
                "buckets": list_array(
                    buckets.ravel().view(np.int64), [settings.bands] * len(block)
                ),
            }
        )


def _build_candidate_groups(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``circle`` (group id), ``doc_id``, ``load`` (fraction of a tile used) and ``tiles`` (tiles per group)."""
    load = F.greatest(
        F.lit(1 / settings.tile_documents), F.col("shingles") / settings.tile_shingles
    )
    # Decimal sums are order-independent, so the tile count is deterministic across task retries.
    load = F.least(load, F.lit(0.5)).cast("decimal(8, 7)").alias("load")
    bucket_entries = sketches.select(
        "doc_id", load, F.explode("buckets").alias("bucket")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("circle"), F.max("doc_id").alias("last")
    )
    collisions = bucket_entries.join(
        stored(buckets.filter(F.col("circle") < F.col("last")).drop("last")), "bucket"
    )
    members = stored(collisions.select("circle", "doc_id", "load").distinct())
    tile_counts = stored(
        members.groupBy("circle").agg(_tile_count(F.sum("load")).alias("tiles"))
    )
    return stored(members.join(tile_counts, "circle"))


def _select_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialise the texts of ``members`` so that later steps read and shuffle only those documents."""
    return stored(semi_join_on_keys(texts, members.select("doc_id").distinct()))


def _tile_count(load: Column) -> Column:
    return F.ceil(load).cast("long")


def _hash_to_tile(n_tiles: Column | str, salt: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "circle", F.lit(salt)), n_tiles)


def _assign_tiles(candidate_groups: DataFrame) -> DataFrame:
    """Assign one ``cell`` key per tile. Small groups use one tile; oversized ones are hashed twice so tiles overlap."""
    salted_tiles = F.array(
        _hash_to_tile("tiles", 0), F.col("tiles") + _hash_to_tile("tiles", 1)
    )
    tiles = F.when(F.col("tiles") > 1, salted_tiles).otherwise(F.array(F.lit(0)))
    cell_keys = F.transform(tiles, lambda tile: F.xxhash64("circle", tile))
    return candidate_groups.select("doc_id", F.explode(cell_keys).alias("cell"))


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop members that provably cannot match any other member. ``texts`` must contain only the members.

    A text's overlap with any match is bounded by its total weight in shared shingles. The match's overlap
    is bounded by the sum of those shingles' maximum weights across all texts.
    """

    def compute_shingle_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles = Shingles.of(block["text"], settings.shingle_words)
            doc_ids = block["doc_id"].take(
                lengths_to_parent_indices(np.diff(shingles.offsets))
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "hash": shingles.hashes.view(np.int64),
                    "weight": shingles.weights(),
                }
            )

    shingle_weights = texts.mapInArrow(
        compute_shingle_weights, "doc_id long, hash long, weight double"
    )
    shingle_stats = shingle_weights.groupBy("hash").agg(
        F.count("*").alias("holders"), F.max("weight").alias("highest")
    )
    matchable = (
        shingle_weights.join(
            materialise_join_side(
                shingle_stats.filter(F.col("holders") > 1).drop("holders")
            ),
            "hash",
        )
        .groupBy("doc_id")
        .agg(
            F.sum("weight").alias("own"),
            F.least(F.sum("highest"), F.lit(1)).alias("partners"),
        )
        .filter(
            may_reach_threshold(F.col("own"), F.col("partners"), settings.threshold)
        )
    )
    return members.join(matchable, "doc_id", "left_semi")


def _tile_pairs(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign ``cell`` keys that pair each member outside its group's largest cluster with every other member."""
    members = stored(
        members.join(clusters, "doc_id", "left").withColumn(
            "class_id", F.coalesce("class_id", "doc_id")
        )
    )
    cluster_loads = members.groupBy("circle", "class_id").agg(
        F.sum("load").alias("load")
    )
    tile_layout = cluster_loads.groupBy("circle").agg(
        F.max(F.struct("load", "class_id"))["class_id"].alias("largest"),
        _tile_count(F.max("load")).alias("inner"),
        _tile_count(F.sum("load") - F.max("load")).alias("outer"),
    )
    in_largest_cluster = F.col("class_id") == F.col("largest")
    n_outer_tiles = F.col("outer")
    tile = F.when(
        in_largest_cluster, n_outer_tiles + _hash_to_tile("inner", 2)
    ).otherwise(_hash_to_tile("outer", 2))
    paired_tiles = F.sequence(
        F.lit(0),
        F.when(in_largest_cluster, n_outer_tiles).otherwise(
            n_outer_tiles + F.col("inner")
        )
        - 1,
    )
    cell_keys = F.transform(
        paired_tiles,
        lambda other: F.xxhash64(
            "circle", F.least(tile, other), F.greatest(tile, other)
        ),
    )
    return members.join(stored(tile_layout.filter(n_outer_tiles > 0)), "circle").select(
        "doc_id", F.explode(cell_keys).alias("cell")
    )


def _verify_candidates(
    cell_assignments: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Cluster each ``cell`` by exact similarity and return edges from documents to their cluster's minimum id."""

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(iter_text_blocks(batches), "cell"):
            shingles, doc_ids = (
                Shingles.of(batch["text"], settings.shingle_words),
                batch["doc_id"].to_numpy(),
            )
            cell_starts = run_starts(batch["cell"].to_numpy())
            root_indices = [
                start
                + cluster_by_similarity(shingles.slice(start, end), settings.threshold)
                for start, end in zip(cell_starts, [*cell_starts[1:], len(batch)])
            ]
            class_ids = doc_ids[np.concatenate(root_indices)]
            yield pa.record_batch({"doc_id": doc_ids, "class_id": class_ids}).filter(
                class_ids < doc_ids
            )

    partitioned_texts = (
        cell_assignments.join(texts, "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", "doc_id")
    )
    return partitioned_texts.mapInArrow(compute_edges, "doc_id long, class_id long")
