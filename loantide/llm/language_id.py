"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram vector binds (multiplies) its letter vectors,
each rotated by its position. A text's profile bundles (sums) its trigram vectors, and the predicted
language is the one whose prototype has the highest cosine similarity to that profile (Joshi, Halseth and
Kanerva 2016, "Language Geometry using Random Indexing").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.arrays import (
    GOLDEN_GAMMA,
    iter_dense_column_blocks,
    list_array,
    mix64,
    lengths_to_parent_indices,
    iter_text_blocks,
)
from loantide.llm.columns import select_texts, sanitised_text

DIMENSIONS = 2048
UNDETERMINED = "und"
# Prototypes are serialised with every task. A column with more distinct labels cannot be a language column.
MAX_LANGUAGES = 2000
CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in alphabetical order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    documents: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from its trigrams. Rows with no language or no letters are ignored.

    Spark aggregates counts by language and trigram before summing the vectors, so a dominant language
    is spread across all tasks instead of causing skew.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    profiles_df = (
        documents.select(F.col("lang").cast("string"), sanitised_text())
        .dropna()
        .mapInArrow(_count_trigrams, "lang string, trigram long, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            partial(_bundle_languages, dimensions=dimensions),
            "lang string, profile array<double>",
        )
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"])
    )
    profiles = dict(profiles_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    prototypes = np.array(list(profiles.values()), np.float32).reshape(-1, dimensions)
    return LanguageProfiles(tuple(profiles), _l2_normalise_rows(prototypes))


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, the cosine similarity to that prototype clipped to [0, 1].

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if no languages
    were fitted. Ties are broken alphabetically. Texts are never truncated. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces an empty result.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            trigram_counts = _TrigramCounts.of(block["text"], np.arange(len(block)))
            similarities = (
                _l2_normalise_rows(
                    trigram_counts.bundle(len(block), profiles.prototypes.shape[1])
                )
                @ profiles.prototypes.T
            )
            has_letters = np.bincount(trigram_counts.groups, minlength=len(block)) > 0
            label_indices = np.column_stack(
                (similarities, np.where(has_letters, -np.inf, np.inf))
            ).argmax(axis=1)
            scores = np.minimum(similarities.max(axis=1, initial=0), 1).astype(
                np.float64
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "lang_pred": labels.take(label_indices),
                    "score": scores,
                }
            )

    return select_texts(documents).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def trigram_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return bit vectors for packed trigrams, encoding +1 as 0 and -1 as 1 so that binding is an XOR.

    Letter vectors are derived by hashing code points, which covers every script without shipping a lookup table.
    """
    word_indices = np.arange(dimensions // 64, dtype=np.uint64)
    bound_vectors = np.zeros((len(trigrams), len(word_indices)), np.uint64)
    for position in range(3):
        letters, inverse = np.unique(
            (trigrams >> (CODE_POINT_BITS * position)) % 2**CODE_POINT_BITS,
            return_inverse=True,
        )
        letter_vectors = mix64(
            mix64(letters.astype(np.uint64) + GOLDEN_GAMMA)[:, None]
            + word_indices * GOLDEN_GAMMA
        )
        bound_vectors ^= np.roll(letter_vectors.view(np.uint8), position, axis=1).view(
            np.uint64
        )[inverse]
    return np.unpackbits(bound_vectors.view(np.uint8), axis=1)


@dataclass(frozen=True)
class _TrigramCounts:
    """Sparse (COO) count matrix: ``trigrams[columns[i]]`` occurs ``counts[i]`` times in group ``groups[i]``."""

    trigrams: np.ndarray
    groups: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, groups: np.ndarray) -> _TrigramCounts:
        """Count lowercase trigrams per group, padding each text and collapsing non-letter runs to one separator."""
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        letter_lookup = np.zeros(unique_code_points[-1] + 1, np.int64)
        letter_lookup[unique_code_points] = [
            code if chr(code).isalpha() else 0 for code in unique_code_points
        ]
        letters = letter_lookup[code_points]
        text_indices = lengths_to_parent_indices([len(text) for text in padded])

        keep_mask = letters > 0
        keep_mask[1:] |= keep_mask[:-1] | (text_indices[1:] != text_indices[:-1])
        keep_mask[0] = True
        letters = letters[keep_mask]
        text_indices = text_indices[keep_mask]
        is_same_text = text_indices[:-2] == text_indices[2:]
        packed = (
            letters[:-2] << 2 * CODE_POINT_BITS
            | letters[1:-1] << CODE_POINT_BITS
            | letters[2:]
        )
        encoded = pa.array(packed[is_same_text]).dictionary_encode()
        flat_indices = (
            encoded.indices.to_numpy().astype(np.int64) * len(texts)
            + groups[text_indices[2:][is_same_text]]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return cls(
            encoded.dictionary.to_numpy(),
            flat_indices % len(texts),
            flat_indices // len(texts),
            counts,
        )

    def bundle(self, n_groups: int, dimensions: int) -> np.ndarray:
        """Return one profile per group, weighting trigrams by sqrt(count) so frequent ones do not dominate."""
        profiles = np.zeros((n_groups, dimensions), np.float32)
        for span, weights in iter_dense_column_blocks(
            self.groups, self.columns, np.sqrt(self.counts).astype(np.float32), n_groups
        ):
            negative_weights = weights @ trigram_bits(
                self.trigrams[span], dimensions
            ).astype(np.float32)
            profiles += weights.sum(axis=1, keepdims=True) - 2 * negative_weights
        return profiles


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        languages = block["lang"].dictionary_encode()
        trigram_counts = _TrigramCounts.of(block["text"], languages.indices.to_numpy())
        labels = languages.dictionary.take(trigram_counts.groups)
        trigrams = trigram_counts.trigrams[trigram_counts.columns]
        yield pa.record_batch(
            {"lang": labels, "trigram": trigrams, "n": trigram_counts.counts}
        )


def _bundle_languages(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        groups = languages.indices.to_numpy()
        labels = languages.dictionary
        trigram_counts = _TrigramCounts(
            batch["trigram"].to_numpy(),
            groups,
            np.arange(len(batch)),
            batch["n"].to_numpy(),
        )
        profiles = trigram_counts.bundle(len(labels), dimensions).astype(np.float64)
        yield pa.record_batch(
            {
                "lang": labels,
                "profile": list_array(profiles.ravel(), [dimensions] * len(labels)),
            }
        )


def _l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
