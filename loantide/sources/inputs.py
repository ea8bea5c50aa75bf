"""Batch and streaming readers for Parquet inputs with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loantide.schemas import INPUT_TABLES
from loantide.session import configure
from loantide.sources.folder import Folder

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
DEFAULT_BATCH_BYTES = 256 * 1024**3


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder. Schema columns missing from the files are read as null."""
    return configure(spark).read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    **options,
) -> DataFrame:
    """Read a single Parquet file, or files arriving in a folder, as a stream."""
    if Folder(spark, path).is_file():
        # The streaming file source treats plain paths as folders, so use a glob to match a single file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return (
        configure(spark)
        .readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, **options)
        .parquet(path)
    )


def table_path(folder: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``folder``."""
    return read_parquet(spark, table_path(folder, name), INPUT_TABLES[name])


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``folder`` as a stream."""
    return stream_parquet(spark, table_path(folder, name), INPUT_TABLES[name])
