"""Quality rules based on text statistics and the likelihood ratio between trusted documents and the corpus.

Word unigrams and bigrams are hashed into a fixed number of buckets. The bucket counts of the trusted
documents and of the whole corpus define two multinomials, and a document's score is the mean
log ratio of their probabilities over its own n-grams (Xie et al. 2023, "Data Selection for Language
Models via Importance Resampling"). Only built-in Spark functions are used, and neither counting
nor scoring shuffles the text.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.llm.columns import WHITE_SPACE, WORD_CHARACTER, let, select_texts
from loantide.operators.lookup import materialise_join_side

NUM_BUCKETS = 1 << 14
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# In nats per n-gram. Typical text scores about 0, because most of a corpus resembles its trusted subset.
MIN_LOG_RATIO = -0.05


def fit_log_ratios(
    documents: DataFrame, trusted_ids: DataFrame, n_buckets: int = NUM_BUCKETS
) -> list[float]:
    """Return log(trusted probability / corpus probability) per bucket. ``trusted_ids`` lists documents by ``doc_id``.

    The trusted counts are smoothed towards the corpus by one n-gram per bucket on average, so without
    trusted text every log ratio is 0. Buckets that never occur in the corpus also get 0.
    """
    trusted_flags = materialise_join_side(
        trusted_ids.select("doc_id").distinct().withColumn("is_trusted", F.lit(True))
    )
    bucket_counts = (
        select_texts(documents)
        .join(trusted_flags, "doc_id", "left")
        .select("is_trusted", _split_words().alias("words"))
        .select(
            "is_trusted",
            F.inline(F.arrays_zip("words", _next_words(F.col("words")))).alias(
                "word", "following"
            ),
        )
        .select(
            "is_trusted",
            F.explode(
                F.array(*_ngram_buckets(F.col("word"), F.col("following"), n_buckets))
            ).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("target"))
    )
    global_window = Window.partitionBy()
    raw_prob = F.col("raw") / F.sum("raw").over(global_window)
    target_prob = (F.col("target") + n_buckets * raw_prob) / (
        F.sum("target").over(global_window) + n_buckets
    )
    log_ratios = dict(
        bucket_counts.select("bucket", F.log(target_prob / raw_prob)).collect()
    )
    return [log_ratios.get(bucket, 0.0) for bucket in range(n_buckets)]


def apply_rules(
    documents: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Return the statistics, score and filter decision for every row of ``documents``.

    ``n_words``, ``word_chars``  number of words, and of code points in them
    ``n_symbols``                number of characters matching ``SYMBOLS``
    ``n_dup_lines``              number of lines that contain a word and duplicate an earlier line
    ``n_repeat_words``           number of words covered by trigrams that occur more than once
    ``base_failed``              too few words, or too many repeated words
    ``kept``                     not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``

    Null texts are treated as empty: all zeros, and not kept. Texts are never truncated. Duplicate rows
    and null ids pass through, other columns are ignored, and empty input produces empty output.
    """
    # Use a single JSON literal that Spark parses once, to avoid building thousands of literals in Python.
    lookup_table = F.from_json(F.lit(json.dumps(list(log_ratios))), "array<double>")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(_windows(words), _repeated_window_coverage),
        }
        score = _mean_log_ratio(words, lookup_table, len(log_ratios)).alias("log_ratio")
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()), score
        )

    # Emit the metrics from a generator so that a downstream filter on the decision does not recompute them.
    metrics = select_texts(documents).select(
        "doc_id", F.inline(F.transform(F.array(_split_words()), compute_metrics))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    passes_rules = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return metrics.select(
        *metrics.columns[:-1],
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        "log_ratio",
    )


def _split_words() -> Column:
    return F.array_remove(F.split("text", WHITE_SPACE), "")


def _next_words(words: Column) -> Column:
    return F.slice(words, 2, F.size(words))


def _ngram_buckets(
    word: Column, next_word: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram buckets for a word. The last word is paired with an end-of-text marker."""
    return F.pmod(F.hash(word), n_buckets), F.pmod(
        F.hash(word, F.coalesce(next_word, F.lit(" "))), n_buckets
    )


def _mean_log_ratio(words: Column, lookup_table: Column, n_buckets: int) -> Column:
    def score_ngrams(word: Column, next_word: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(word, next_word, n_buckets)
        return lookup_table[unigram_bucket] + lookup_table[bigram_bucket]

    total = F.aggregate(
        F.zip_with(words, _next_words(words), score_ngrams),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return total / F.greatest(2 * F.size(words), F.lit(1))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _windows(words: Column) -> Column:
    """Return a 64-bit hash of each three-word sliding window. Hashes are only compared within a single text."""
    third_words = F.slice(words, 3, F.size(words))
    return F.transform(
        third_words,
        lambda third_word, i: F.xxhash64(words[i], words[i + 1], third_word),
    )


def _repeated_window_coverage(windows: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting. Most texts have none and skip the sort."""

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return F.filter(sorted_windows, is_duplicate)["at"]

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))
    )
    covered_positions = F.flatten(
        F.transform(
            let(F.sort_array(indexed_windows), find_duplicate_positions),
            lambda i: F.array(i, i + 1, i + 2),
        )
    )
    return F.when(
        _count_duplicates(windows) > 0, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)
