"""Select the top-ranked rows, per key or overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order_by``.

    Spark plans ``row_number() = 1`` as a window group limit that also runs before the shuffle, so
    each map task emits one row per key and a hot key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def top_n_by_score(df: DataFrame, label_col: str, score_col: str, n: int) -> DataFrame:
    """Return the ``n`` highest-scoring labels with their 1-based rank as ``place``, breaking ties by label."""
    top_rows = df.orderBy(F.desc(score_col), label_col).limit(n)
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col(score_col), label_col, score_col))
    )
    return (
        top_rows.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("position", "entry"))
        .select(
            f"entry.{label_col}",
            f"entry.{score_col}",
            (F.col("position") + 1).alias("place"),
        )
    )
