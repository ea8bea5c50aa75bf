"""Queries that run each corpus operator with its default settings on the full tables in a folder."""

from __future__ import annotations

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.llm.boilerplate import remove_boilerplate
from loantide.llm.byte_bpe import BytePairCodec, encode_documents
from loantide.llm.columns import in_fold
from loantide.llm.decontamination import find_contamination
from loantide.llm.language_id import fit_language_profiles, identify_languages
from loantide.llm.language_model import fit_language_model, score_documents
from loantide.llm.near_duplicates import near_duplicate_classes
from loantide.llm.quality_classifier import classify_quality, fit_quality_model
from loantide.llm.quality_rules import apply_rules, fit_log_ratios
from loantide.llm.repeats import remove_repeats
from loantide.llm.tables import read_corpus

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return text statistics and a filter decision per document, using those labelled high quality as the trusted set."""
    documents = read_corpus(spark, folder)
    trusted_ids = read_corpus(spark, folder, "labels").filter(F.col("quality") == 1)
    return apply_rules(documents, fit_log_ratios(documents, trusted_ids))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the cluster's minimum id."""
    return near_duplicate_classes(read_corpus(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model fitted with a fifth of the documents held out."""
    documents = read_corpus(spark, folder)
    is_held_out = in_fold(5, 1)
    scores = score_documents(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text without its source's boilerplate lines, along with the original and removed line counts."""
    return remove_boilerplate(
        read_corpus(spark, folder).select("doc_id", "source", "text")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of bytes duplicated from earlier documents and a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(read_corpus(spark, folder)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted with a quarter of the documents held out."""
    documents = read_corpus(spark, folder)
    is_held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, fit_language_profiles(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model fitted with a third of the labels held out."""
    documents = read_corpus(spark, folder)
    is_held_out = in_fold(3, 1)
    model = fit_quality_model(
        documents, read_corpus(spark, folder, "labels").filter(~is_held_out)
    )
    return classify_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document paired with every benchmark item found in it, along with their edit distance."""
    return find_contamination(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = encode_documents(
        read_corpus(spark, folder),
        load_multilingual_codec(tokenizer_folder),
        round_trip=True,
    )
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0))
        .cast("long")
        .alias("n_chars_covered"),
    )


def load_multilingual_codec(tokenizer_folder: str | None = None) -> BytePairCodec:
    """Load the ``RANK_FILE`` vocabulary from ``tokenizer_folder``, falling back to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_ranks(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def load_sql_statement(name: str) -> str:
    """Load a DuckDB statement bundled with this package. It expects views named after the corpus tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
