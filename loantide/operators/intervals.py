"""Operators on ranges of steps. A range runs from ``from_step`` to ``to_step``, inclusive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import floor_div
from loantide.operators.ordered import Aggregate


def explode_slices(first_step: Column, last_step: Column, width: int) -> Column:
    """Generate one row per slice of ``width`` steps that overlaps the range ``first_step`` to ``last_step``."""
    return F.explode(
        F.sequence(floor_div(first_step, width), floor_div(last_step, width))
    )


def bounding_range_per_slice(
    ranges: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Return the bounding range per key and ``slice``, clipped to the slice boundaries."""
    start, end = F.col("from_step"), F.col("to_step")
    slice_start = F.col("slice") * width
    return (
        ranges.filter(start <= end)
        .withColumn("slice", explode_slices(start, end, width))
        .groupBy(*keys, "slice")
        .agg(
            F.greatest(F.min(start), slice_start).alias("from_step"),
            F.least(F.max(end), slice_start + (width - 1)).alias("to_step"),
        )
    )


def aggregate_per_step(
    ranges: DataFrame, keys: Sequence[str], measures: Mapping[str, Aggregate]
) -> DataFrame:
    """Compute the sum, minimum or maximum per key and ``step`` over the ranges that contain the step.

    Exploding every range into steps would multiply the row count by the range length. Each range
    is instead decomposed into aligned blocks of 1, 2, 4, ... steps (dyadic intervals), at most two of
    each size. Identical blocks are aggregated, and only the few that remain are exploded into steps.
    """
    agg_exprs = [
        aggregate(F.col(name)).alias(name) for name, aggregate in measures.items()
    ]
    start = F.col("from_step")
    end = F.col("to_step") + 1
    size = F.col("size")
    block = F.col("block")
    # Full blocks of this size span [left, right). A block at either end is emitted if its
    # sibling is outside the range; the others pair up into blocks of the next size.
    left = -floor_div(-start, size)
    right = floor_div(end, size)
    unpaired = F.array(F.when(left % 2 != 0, left), F.when(right % 2 != 0, right - 1))
    return (
        ranges.filter(start < end)
        .groupBy(*keys, "from_step", "to_step")
        .agg(*agg_exprs)
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.ceil(F.log2(end - start))))
        )
        .withColumn("size", F.pow(2, "level").cast("long"))
        .filter(left < right)
        .withColumn("block", F.explode(unpaired))
        .filter(block.isNotNull())
        .groupBy(*keys, "size", "block")
        .agg(*agg_exprs)
        .withColumn("step", F.explode(F.sequence(block * size, (block + 1) * size - 1)))
        .groupBy(*keys, "step")
        .agg(*agg_exprs)
    )
