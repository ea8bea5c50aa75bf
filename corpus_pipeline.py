"""Corpus preprocessing pipeline: filter by quality, strip boilerplate, deduplicate, decontaminate, tokenize.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages
except the last return the ``documents`` schema and drop any other columns. See the underlying operator for how
each stage handles nulls, empty text and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.llm.boilerplate import remove_boilerplate
from loantide.llm.byte_bpe import encode_documents
from loantide.llm.columns import WORD_CHARACTER
from loantide.llm.decontamination import drop_contaminated
from loantide.llm.near_duplicates import drop_near_duplicates
from loantide.llm.quality_classifier import fit_quality_model, filter_high_quality
from loantide.llm.queries import load_multilingual_codec
from loantide.llm.tables import read_corpus, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return filter_high_quality(
        docs.select(COLUMNS),
        fit_quality_model(docs, read_corpus(spark, sf_dir, "labels")),
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source, drop boilerplate-only documents, and update ``n_chars``."""
    is_modified = F.col("n_dropped_lines") > 0
    stripped_df = remove_boilerplate(docs.select(COLUMNS)).filter(
        ~is_modified | F.col("text").rlike(WORD_CHARACTER)
    )
    return stripped_df.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    ).select(COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs.select(COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs.select(COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the token ``ids``, and a SHA-256 digest of the decoded bytes."""
    tokens_df = encode_documents(docs, load_multilingual_codec(), round_trip=True)
    n_tokens = F.size("ids").cast("long")
    digest = F.sha2("decoded", 256)
    return tokens_df.select(
        "doc_id", n_tokens.alias("n_tokens"), "ids", digest.alias("decoded_sha256")
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage and reading it back."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
