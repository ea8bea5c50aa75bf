"""Score documents with a log-bilinear language model trained on the corpus itself.

Each text is tokenised into ASCII-lowercased words followed by an end token. The network predicts a shortlist
of frequent tokens plus one class for all others. That class's probability is split by smoothed corpus counts,
with one share reserved for unseen words, so probabilities sum to 1 over the whole vocabulary.

The vocabulary table can be any size. Its most frequent words are serialised with the tasks, and only
occurrences of the remaining words are joined against it, which keeps hot keys out of the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ragged_range,
    split_words,
    iter_text_blocks,
)
from loantide.llm.columns import select_texts
from loantide.llm.log_bilinear import LogBilinear, Trainer
from loantide.llm.tables import stored

# A space cannot collide with any word. The end token has id 0 and also pads the context at the start of a text.
END_TOKEN = " "
SMOOTHING = 0.5
# Longer words are excluded from the in-memory vocabulary sent to tasks, which bounds its size in bytes.
MAX_CARRIED_BYTES = 64
BLOCK_BYTES = 4 << 20
PART_VALUES = 1 << 14


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. Training runs one epoch in ``stages`` rounds, averaging task models after each."""

    carried_words: int = 1 << 18
    shortlist: int = 8192
    contexts: int = 1024
    dimensions: int = 24
    stages: int = 3
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens and their counts, ordered by id, plus total and distinct training token counts."""

    words: pa.Array
    counts: np.ndarray
    shortlist: int
    tokens: int
    distinct: int

    def class_weights(self) -> np.ndarray:
        """Return the smoothed count of each shortlisted token, followed by the total for all other tokens."""
        shortlist_counts = self.counts[: self.shortlist]
        other_weight = (
            self.tokens
            - shortlist_counts.sum()
            + SMOOTHING * (self.distinct - np.count_nonzero(shortlist_counts) + 1)
        )
        return np.append(shortlist_counts + SMOOTHING, other_weight)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``counts`` holds each distinct training token (``word``) and its count (``n``)."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear


def fit_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count and train on all tokens. A null text is a single end token; empty input leaves the model untrained.

    Each task trains on its own partition from the same initial weights, and Spark averages the results.
    The weights therefore depend slightly on partitioning; the counts do not.
    """
    texts = select_texts(documents)
    counts = stored(
        texts.mapInArrow(_count_tokens, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    vocabulary = _build_vocabulary(counts, settings)
    class_weights = vocabulary.class_weights()
    n_contexts = min(settings.contexts, len(class_weights))
    network = LogBilinear.untrained(
        class_weights / class_weights.sum(),
        n_contexts,
        settings.dimensions,
        settings.seed,
    )
    shortlist = pa.concat_arrays([vocabulary.words[: vocabulary.shortlist]])
    for stage in range(settings.stages):
        stage_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id"), settings.stages) == stage
        )
        network = _train(stage_texts, network, shortlist, (settings.seed, stage))
    return LanguageModel(counts, vocabulary, network)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's log10 probability under the model as ``score``, with statistics for comparison.

    ``n_tokens``, ``n_known``  number of tokens in the document, and how many were seen in training
    ``train_tokens``           total number of training tokens
    ``base_score``             log10 probability under a smoothed unigram baseline

    A null text is treated as empty, leaving a single end token. Texts are never truncated. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input produces an empty result.
    """
    vocabulary = model.vocabulary
    score_fn = partial(
        _score_batches,
        vocabulary=vocabulary,
        network=model.network,
        normalisers=model.network.log_normalisers(),
    )
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, score double, others array<string>"
    # Materialise so the generated row id is a stable join key, even with duplicate or null doc_ids.
    scored_df = stored(
        select_texts(documents)
        .mapInArrow(score_fn, schema)
        .withColumn("row", F.monotonically_increasing_id())
    )
    # Words outside the in-memory vocabulary were scored as unseen. Correct for those that did occur in training.
    corrections_df = (
        scored_df.select("row", F.explode("others").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(1 + F.col("n") / SMOOTHING)).alias("gain"),
        )
    )
    log_total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    correction = F.coalesce("gain", F.lit(0.0))
    return scored_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + correction - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (F.col("score") + correction).alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
        yield pa.record_batch(
            split_words(pc.ascii_lower(block["text"]))[0].value_counts().flatten(),
            ["word", "n"],
        )
        yield pa.record_batch({"word": [END_TOKEN], "n": [len(block)]})


def _build_vocabulary(counts: DataFrame, settings: ModelSettings) -> Vocabulary:
    """Collect at most ``carried_words`` frequent words, choosing the count cutoff from a small log-scale histogram."""
    is_eligible = (F.octet_length("word") <= MAX_CARRIED_BYTES) & (
        F.col("word") != END_TOKEN
    )
    binned_df = counts.withColumn("bin", F.when(is_eligible, F.floor(8 * F.log2("n"))))
    histogram = (
        binned_df.groupBy("bin")
        .agg(F.count("*").alias("words"), F.sum("n").alias("tokens"))
        .collect()
    )
    min_bin = math.inf
    remaining_capacity = settings.carried_words
    for row in sorted((row for row in histogram if row.bin is not None), reverse=True):
        if (remaining_capacity := remaining_capacity - row.words) >= 0:
            min_bin = row.bin
    top_counts = (
        binned_df.filter((F.col("bin") >= min_bin) | (F.col("word") == END_TOKEN))
        .select("word", "n")
        .toArrow()
    )
    n_end_tokens = (
        top_counts.filter(pc.field("word") == END_TOKEN)["n"].to_numpy().sum()
    )
    words = top_counts.filter(pc.field("word") != END_TOKEN).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    return Vocabulary(
        words=pa.concat_arrays(
            [pa.array([END_TOKEN]), *words["word"].cast(pa.string()).chunks]
        ),
        counts=np.append(n_end_tokens, words["n"].to_numpy()),
        shortlist=min(settings.shortlist, len(words) + 1),
        tokens=sum(row.tokens for row in histogram),
        distinct=sum(row.words for row in histogram),
    )


class _EncodedTokens:
    """Texts encoded as token ``ids``: indices into ``known_words``, or its length for out-of-vocabulary words."""

    def __init__(self, texts: pa.Array, known_words: pa.Array):
        self.words, self.word_owners = split_words(pc.ascii_lower(texts))
        self.word_ids = (
            pc.index_in(self.words, known_words).fill_null(len(known_words)).to_numpy()
        )
        self.lengths = np.bincount(self.word_owners, minlength=len(texts)) + 1
        self.ids = np.insert(self.word_ids, lengths_to_offsets(self.lengths - 1)[1:], 0)

    def examples(self, shortlist_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the context (the two preceding class ids) and the target class id for each token."""
        classes = np.minimum(self.ids, shortlist_size)
        positions = ragged_range(0, self.lengths)
        return (
            np.column_stack(
                [np.roll(classes, lag) * (positions >= lag) for lag in (2, 1)]
            ),
            classes,
        )


def _train(
    texts: DataFrame, network: LogBilinear, shortlist: pa.Array, seed: tuple[int, int]
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            network, np.random.default_rng([*seed, TaskContext.get().partitionId()])
        )
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            trainer.learn(
                *_EncodedTokens(block["text"], shortlist).examples(len(shortlist))
            )
        if trainer.examples:
            flat_weights = trainer.model.weights.ravel()
            offsets = np.arange(0, len(flat_weights), PART_VALUES)
            values = list_array(
                flat_weights, np.diff(offsets, append=len(flat_weights))
            )
            yield pa.record_batch(
                {
                    "part": offsets,
                    "examples": np.full_like(offsets, trainer.examples),
                    "values": values,
                }
            )

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum = n_examples = 0
        for batch in batches:
            counts = batch["examples"].to_numpy()
            weighted_sum += counts @ batch["values"].flatten().to_numpy().reshape(
                len(batch), -1
            )
            n_examples += counts.sum()
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "values": list_array(weighted_sum / n_examples, [len(weighted_sum)]),
            }
        )

    weights_df = texts.mapInArrow(
        train_partition, "part long, examples long, values array<float>"
    )
    averaged = (
        weights_df.groupBy("part")
        .applyInArrow(average_weights, "part long, values array<double>")
        .toArrow()
    )
    if not len(averaged):
        return network
    values = pc.list_flatten(averaged.sort_by("part")["values"]).to_numpy()
    return replace(
        network, weights=values.astype(np.float32).reshape(network.weights.shape)
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    network: LogBilinear,
    normalisers: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    counts = np.append(vocabulary.counts, 0)
    log_counts = np.log10(counts + SMOOTHING)
    within_class_log_probs = log_counts - np.log10(vocabulary.class_weights()[-1])
    within_class_log_probs[: vocabulary.shortlist] = 0
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        tokens = _EncodedTokens(block["text"], vocabulary.words)
        split_points = range(4096, len(tokens.ids), 4096)
        chunks = zip(
            *(
                np.split(column, split_points)
                for column in tokens.examples(vocabulary.shortlist)
            )
        )
        class_log_probs = np.concatenate(
            [network.log_probabilities(*chunk, normalisers) for chunk in chunks]
        )
        text_indices = lengths_to_parent_indices(tokens.lengths)
        is_oov = tokens.word_ids == len(vocabulary.words)
        n_oov = np.bincount(tokens.word_owners[is_oov], minlength=len(block))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": tokens.lengths,
                "n_known": np.bincount(
                    text_indices[counts[tokens.ids] > 0], minlength=len(block)
                ),
                "log_counts": np.bincount(text_indices, log_counts[tokens.ids]),
                "score": np.bincount(
                    text_indices,
                    class_log_probs / np.log(10) + within_class_log_probs[tokens.ids],
                ),
                "others": list_array(tokens.words.filter(is_oov), n_oov),
            }
        )
