"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loantide.llm.tables import CORPUS_TABLES

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 34 !?",
    "Größe İstanbul ǅ naïve 名前 🙂🙂 a b c\u0085d\x00e\x1cf",
    "same line\nsame line\r\n\n\nsame line\nsame line",
    "x" * 70_000,
    "la " * 300,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "anchor at bucket bytes cell class_id count dropped host ids is_trusted kept lane line_hash "
    "n n_lines page quality row score word words"
).split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_replacements):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing values with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, CORPUS_TABLES["documents"], enumerate(texts))


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a documents DataFrame that covers edge cases.

    Includes the edge-case texts (ids from 0), a very long text (id 100), a duplicated row (id 101),
    a null id, and extra columns that collide with internal column names.
    """
    duplicate_row = (101, generate_text(2, 80), "aa", "site", -1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(1, 200_000), "aa", "site"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(3, 80)),
    ]
    return make_df(spark, CORPUS_TABLES["documents"], rows).withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, F.lit("extra"))
    )


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that rows with the same id are equal."""
    rows_by_id = {}
    for row in df.collect():
        assert rows_by_id.setdefault(row.doc_id, row) == row
    return rows_by_id


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def read(folder: Path | str, name: str = "documents") -> pa.Table:
    return pq.read_table(Path(folder, f"{name}.parquet"))


def read_column_by_id(
    folder: Path | str, column: str = "text", name: str = "documents"
) -> dict:
    table = read(folder, name)
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))
