"""Exact medians of groups too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.operators.lookup import materialise_join_side


def summarise_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute ``aggregates`` and the exact ``median`` of a finite double column for each group.

    Spark's exact median collects every distinct value of a group in one task. To avoid that, a
    first pass uses approximate percentiles to find narrow bounds around the median. The second
    pass only counts values outside the bounds, so a group's task receives just the distinct values
    within them, at most about 6 / ``accuracy`` of the group. ``df`` is read twice, and its keys
    must not be null.
    """
    margin = 3 / accuracy
    bounds = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    summary = materialise_join_side(
        df.groupBy(*keys).agg(
            *aggregates, bounds[0].alias("_low"), bounds[1].alias("_high")
        )
    )
    value = F.col(value_col)
    bucketed_value = (
        F.when(value < F.col("_low"), -math.inf)
        .when(value > F.col("_high"), math.inf)
        .otherwise(value)
    )
    medians = (
        df.select(*keys, value_col)
        .join(summary.select(*keys, "_low", "_high"), list(keys))
        .groupBy(*keys, bucketed_value.alias("_value"))
        .count()
        .groupBy(*keys)
        .agg(F.percentile("_value", 0.5, F.col("count")).alias("median"))
    )
    return medians.join(summary.drop("_low", "_high"), list(keys))
