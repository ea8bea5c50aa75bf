"""Resample metric series to a time grid and compute latest values and counter rates.

A series is keyed by deployment, metric and label set. A sample's value is null if the scrape
failed; NaN and infinity also count as failures. Results identify the grid point by an integer ``step``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.numbers import floor_div, is_finite
from loantide.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    step_ceil,
    step_floor,
    step_to_timestamp,
    trailing_window_steps,
)
from loantide.operators.intervals import explode_slices
from loantide.operators.lookup import materialise_join_side

SERIES_KEY = ("deployment_id", "metric", "labels")

# How long a sample is forward-filled if no newer one arrives.
LOOKBACK_SECONDS = 5 * MINUTE

# A gap of this many average sample intervals at a window boundary means the series started or ended.
EXTRAPOLATION_THRESHOLD_FACTOR = 1.1

# Processing on the minute grid is partitioned into one-hour slices.
SLICE_STEPS = 60


def with_ticks(rows: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    """Replace the ``step`` column with a ``tick`` timestamp, preserving column order."""
    return rows.withColumn(
        "step", step_to_timestamp(F.col("step"), step_seconds)
    ).withColumnRenamed("step", "tick")


def filter_metrics(samples_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Filter samples to the given metrics. The predicate is pushed down to the scan."""
    return samples_df.filter(F.col("metric").isin(sorted(set(metrics))))


def get_observed_step_range(
    samples_df: DataFrame, step_seconds: int = MINUTE
) -> DataFrame:
    """Return the ``first_step`` and ``last_step`` between each deployment's earliest and latest samples."""
    return samples_df.groupBy("deployment_id").agg(
        step_ceil(F.min("ts"), step_seconds).alias("first_step"),
        step_floor(F.max("ts"), step_seconds).alias("last_step"),
    )


def filter_to_observed_steps(
    rows: DataFrame, samples_df: DataFrame, step_seconds: int = MINUTE
) -> DataFrame:
    """Drop steps after each deployment's latest sample, since they have no data yet."""
    step_ranges_df = materialise_join_side(
        get_observed_step_range(samples_df, step_seconds)
    )
    return (
        rows.join(step_ranges_df, "deployment_id")
        .filter(F.col("step") <= F.col("last_step"))
        .select(*rows.columns)
    )


def get_latest_samples_by_step(
    samples_df: DataFrame, step_seconds: int = MINUTE
) -> DataFrame:
    """Return the latest sample per series and step within a five-minute lookback window.

    The value is null if that scrape failed; there is no fallback to an earlier sample.
    """
    value = F.when(is_finite(F.col("value")), F.col("value"))
    return (
        samples_df.withColumn(
            "step",
            F.explode(trailing_window_steps("ts", LOOKBACK_SECONDS, step_seconds)),
        )
        .groupBy(*SERIES_KEY, "step")
        .agg(F.max("ts").alias("sampled_at"), F.max_by(value, "ts").alias("value"))
    )


def get_latest_values(samples_df: DataFrame) -> DataFrame:
    """Return the latest valid sample and the last scrape time for each series."""
    valid_ts = F.when(is_finite(F.col("value")), F.col("ts"))
    return samples_df.groupBy(*SERIES_KEY).agg(
        F.max(valid_ts).alias("ts"),
        F.max_by("value", valid_ts).alias("value"),
        F.max("ts").alias("last_scraped_at"),
    )


def compute_counter_rates(
    samples_df: DataFrame, range_seconds: Sequence[int]
) -> DataFrame:
    """Compute per-second counter rates for each series, minute and trailing window in ``range_seconds``.

    A rate requires two samples. A decrease is treated as a counter reset. The increase between the
    first and last samples is extrapolated towards the window boundaries, but not beyond the apparent
    start or end of the series, or back past the point where the counter would be zero.

    Each series is sorted in slices five times the length of the longest window. Samples near the end
    of a slice are duplicated into the next, so every window fits within a single slice.
    """
    slice_steps = 5 * math.ceil(max(range_seconds) / MINUTE)
    covered_steps = trailing_window_steps("ts", max(range_seconds))
    slice_window = Window.partitionBy(*SERIES_KEY, "slice").orderBy("ts")
    value = F.col("value")
    prev_value = F.lag("value").over(slice_window)
    window_end = F.col("step") * (MINUTE * MICROS_PER_SECOND)
    window_start = window_end - F.col("range_seconds").cast("long") * MICROS_PER_SECOND
    windows_df = (
        samples_df.filter(is_finite(value))
        .select(*SERIES_KEY, "ts", "value")
        .distinct()
        .withColumn(
            "slice",
            explode_slices(
                F.array_min(covered_steps), F.array_max(covered_steps), slice_steps
            ),
        )
        .withColumn(
            "gain", F.when(value < prev_value, value).otherwise(value - prev_value)
        )
        .withColumn("gained_since", F.unix_micros(F.lag("ts").over(slice_window)))
        .withColumn("range_seconds", F.explode(F.lit(list(range_seconds))))
        .withColumn(
            "step", F.explode(trailing_window_steps("ts", F.col("range_seconds")))
        )
        .filter(floor_div(F.col("step"), slice_steps) == F.col("slice"))
        .groupBy(*SERIES_KEY, "slice", "range_seconds", "step")
        .agg(
            F.count("*").cast("int").alias("samples"),
            F.unix_micros(F.min("ts")).alias("first"),
            F.unix_micros(F.max("ts")).alias("last"),
            F.min_by(value, "ts").alias("first_value"),
            F.sum(F.when(F.col("gained_since") > window_start, F.col("gain"))).alias(
                "increase"
            ),
        )
        .filter(F.col("samples") >= 2)
    )
    return windows_df.select(
        *SERIES_KEY,
        "range_seconds",
        "step",
        "samples",
        _extrapolate_rate(window_start, window_end).alias("rate"),
    )


def _extrapolate_rate(window_start: Column, window_end: Column) -> Column:
    first_ts = F.col("first")
    last_ts = F.col("last")
    increase = F.col("increase")
    sampled_seconds = (last_ts - first_ts) / MICROS_PER_SECOND
    avg_interval = sampled_seconds / (F.col("samples") - 1)

    def get_extrapolation_seconds(gap_micros: Column) -> Column:
        gap_seconds = gap_micros / MICROS_PER_SECOND
        return F.when(
            gap_seconds >= avg_interval * EXTRAPOLATION_THRESHOLD_FACTOR,
            avg_interval / 2,
        ).otherwise(gap_seconds)

    seconds_since_zero = F.when(
        (increase > 0) & (F.col("first_value") >= 0),
        sampled_seconds * F.col("first_value") / increase,
    )
    seconds_before = F.least(
        get_extrapolation_seconds(first_ts - window_start), seconds_since_zero
    )
    seconds_after = get_extrapolation_seconds(window_end - last_ts)
    return (
        increase
        * (sampled_seconds + seconds_before + seconds_after)
        / sampled_seconds
        / F.col("range_seconds")
    )
