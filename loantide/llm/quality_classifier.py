"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Each class is a Gaussian with its own covariance, which shrinkage keeps well-conditioned even for a rare
class or a constant feature (Friedman 1989, "Regularized Discriminant Analysis"). The decision boundary
must be quadratic because high-quality text forms a tight cluster surrounded by low-quality text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_to_bytes,
    mix64,
    lengths_to_parent_indices,
    split_words,
    string_hashes,
    iter_text_blocks,
)
from loantide.llm.columns import select_texts, sanitised_text
from loantide.operators.lookup import materialise_join_side

# Character classes used as ratio features: uppercase, digits, punctuation, emphasis marks, symbols, newlines.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>{}[]\\^~=+_",
    b"\n",
)
NUM_STATISTICS = len(CHARACTER_CLASSES) + 6

# Weights for shrinking a class covariance towards the pooled covariance, then towards the overall variance diagonal.
POOLING = 0.02
SHRINKAGE = 0.05


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with its covariance terms precomputed for scoring."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes."""
        whitened = (features - self.mean) @ self.inverse_factor.T
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A fitted discriminant model with one Gaussian per quality class."""

    poor: Gaussian
    good: Gaussian

    def score(self) -> Column:
        """Return the probability that the row's ``text`` is high quality."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = text_statistics(texts)
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        # Mark the UDF as nondeterministic so Spark does not evaluate it again when filtering on the score.
        return quality_score.asNondeterministic()(sanitised_text())


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the model on documents with a ``quality`` of 0 or 1 in ``labels``, ignoring other values and nulls.

    Tasks reduce their rows to sums and sums of products, so only two small matrices are collected. Labels are
    deduplicated. If either class has no examples, every text is scored with the smoothed high-quality prior.
    """
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    moment_sums = (
        select_texts(documents)
        .join(materialise_join_side(valid_labels), "doc_id")
        .mapInArrow(_compute_class_moments, "quality int, cell int, total double")
        .groupBy("quality", "cell")
        .agg(F.sum("total"))
    )
    moments = np.zeros((2, NUM_STATISTICS + 1, NUM_STATISTICS + 1))
    for quality, flat_index, total in moment_sums.collect():
        moments[quality].flat[flat_index] = total
    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        return QualityModel(
            *(
                Gaussian.of(prior, np.zeros(NUM_STATISTICS), np.eye(NUM_STATISTICS))
                for prior in priors
            )
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    diagonal_cov = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-4)
    regularised_covs = (
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled_cov)
        + shrinkage * diagonal_cov
        for cov in covariances
    )
    return QualityModel(*map(Gaussian.of, priors, means, regularised_covs))


def classify_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted``, which is 1 when the score is at least 0.5.

    Null texts are scored as empty, and texts are never truncated. Duplicate rows and null ids
    pass through, other columns are ignored, and empty input produces empty output.
    """
    scores = documents.select("doc_id", model.score().alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_high_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that ``classify_quality`` predicts as high quality, with all columns and without a shuffle."""
    return documents.filter(model.score() >= 0.5)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_STATISTICS`` features per text: log-transformed sizes and arcsine-square-root-transformed ratios."""
    blocks = iter_text_blocks([pa.record_batch({"text": texts})])
    return np.vstack(
        [
            np.empty((0, NUM_STATISTICS)),
            *(_block_statistics(block["text"]) for block in blocks),
        ]
    )


def _block_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    n_bytes = np.diff(offsets)
    byte_counts = np.bincount(
        256 * lengths_to_parent_indices(n_bytes) + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    char_class_counts = [
        byte_counts[:, list(char_class)].sum(axis=1) for char_class in CHARACTER_CLASSES
    ]

    words, text_indices = split_words(texts)
    word_lengths = np.diff(flatten_to_bytes(words)[1])
    # Salt word hashes with the text index so that equal keys indicate duplicates within one text.
    word_keys = mix64(
        string_hashes(words) + text_indices.astype(np.uint64) * GOLDEN_GAMMA
    )
    trigram_keys = mix64(mix64(word_keys[:-2]) + word_keys[1:-1]) + word_keys[2:]

    def sum_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts))

    n_words = sum_per_text(text_indices)
    word_feature_counts = [
        sum_per_text(text_indices[word_lengths <= 3]),
        sum_per_text(text_indices[_duplicate_indices(word_keys)]),
        sum_per_text(text_indices[_duplicate_indices(trigram_keys)]),
        sum_per_text(text_indices[1:][word_keys[1:] == word_keys[:-1]]),
    ]
    ratios = np.vstack(
        [
            char_class_counts / np.maximum(n_bytes, 1),
            word_feature_counts / np.maximum(n_words, 1),
        ]
    )
    mean_word_length = sum_per_text(text_indices, word_lengths) / np.maximum(n_words, 1)
    return np.vstack(
        [np.log1p(n_words), np.log1p(mean_word_length), np.arcsin(np.sqrt(ratios))]
    ).T


def _duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all but one occurrence of each key."""
    order = np.argsort(keys)
    return order[1:][np.diff(keys[order]) == 0]


def _compute_class_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix of (1, features) per batch and class: the count, sums and sums of products."""
    for batch in batches:
        design_matrix = np.column_stack(
            (np.ones(len(batch)), text_statistics(batch["text"]))
        )
        for quality in (0, 1):
            class_rows = design_matrix[batch["quality"].to_numpy() == quality]
            totals = (class_rows.T @ class_rows).ravel()
            flat_indices = np.arange(len(totals), dtype=np.int32)
            yield pa.record_batch(
                {
                    "quality": np.full_like(flat_indices, quality),
                    "cell": flat_indices,
                    "total": totals,
                }
            )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
