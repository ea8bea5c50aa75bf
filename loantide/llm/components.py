"""Connected components of a graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum id, given edges from a ``doc_id`` to a smaller ``class_id``.

    The minimum id has no row of its own. The large-star and small-star steps (Kiveris et al. 2014,
    "Connected Components in MapReduce and Beyond") need a logarithmic number of iterations even on a chain.
    Each is a partial aggregate and a join, so a high-degree node's neighbours are never collected in one task.
    """
    edges = stored(edges.select("doc_id", "class_id").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = F.stack(
        F.lit(2), "doc_id", F.lit(True), "class_id", F.lit(False)
    ).alias("node", "points")
    nodes = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.bool_or("points").alias("points"), F.count("*").alias("links"))
    )
    return nodes.filter(F.col("points") & (F.col("links") > 1)).isEmpty()


def _min_neighbour_ids(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("doc_id").agg(F.min("class_id").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    joined = edges.join(
        _min_neighbour_ids(edges).withColumnRenamed("doc_id", "class_id"),
        "class_id",
        "left",
    )
    return joined.select("doc_id", F.coalesce("least", "class_id").alias("class_id"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id in its neighbourhood."""
    source_id = F.when(F.col("class_id") == F.col("least"), F.col("doc_id")).otherwise(
        F.col("class_id")
    )
    joined = edges.join(_min_neighbour_ids(edges), "doc_id")
    return joined.select(
        source_id.alias("doc_id"), F.col("least").alias("class_id")
    ).distinct()
