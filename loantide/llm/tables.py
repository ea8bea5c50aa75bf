"""Read corpus input tables and materialise intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loantide.session import new_scratch_folder
from loantide.sources.inputs import read_parquet, table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``folder``."""
    return read_parquet(
        spark,
        table_path(folder, table_name),
        StructType.fromDDL(CORPUS_TABLES[table_name]),
    )


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This truncates the lineage, so upstream stages are never recomputed, even after executor loss. Shuffle
    files can therefore be cleaned up immediately instead of accumulating on disk over a job's steps.

    Materialise an aggregate before joining it back on its grouping key: Spark splits skewed join keys
    only if it shuffles both sides for that join.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
