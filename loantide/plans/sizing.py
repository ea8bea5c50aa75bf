"""Capacity planning statistics. Where estimates suffice, sketches need only one pass and a small shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import from_hundredths, to_hundredths
from loantide.functions.times import null_if_epoch, staleness_seconds

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Limits the quantile rank error to 0.1% of the row count.
QUANTILE_ACCURACY = 1_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def _build_quantile_columns(column: str) -> list[Column]:
    estimates = F.percentile_approx(column, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]


def changed_loans(log_df: DataFrame) -> DataFrame:
    """Estimate distinct changed loans per day, per month and overall by merging daily HyperLogLog sketches."""
    daily_df = log_df.groupBy(F.to_date("message_ts").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("id", DISTINCT_SKETCH_BITS).alias("loans"),
    )
    periods = {
        "day": F.date_format("day", "yyyy-MM-dd"),
        "month": F.date_format("day", "yyyy-MM"),
        "all": F.lit("all"),
    }
    period_by_grain = F.create_map(
        *(expr for grain, period in periods.items() for expr in (F.lit(grain), period))
    )
    return (
        daily_df.select(
            F.explode(period_by_grain).alias("grain", "period"), "row_count", "loans"
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("loans")).alias("changed_loans"),
        )
    )


def estimate_amount_quantiles(live_df: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of requested loan amounts per sector."""
    return live_df.groupBy("sector").agg(
        F.count("*").alias("loans"), *_build_quantile_columns("loan_amount")
    )


def estimate_capture_delays(log_df: DataFrame) -> DataFrame:
    """Estimate daily quantiles of source-to-broker latency, in seconds, for creates and updates."""
    updated_at = F.col("source_updated_at")
    return (
        log_df.filter(
            F.col("_op").isin("c", "u") & null_if_epoch(updated_at).isNotNull()
        )
        .select(
            "id",
            "_version",
            F.to_date("message_ts").alias("message_date"),
            staleness_seconds(updated_at, F.col("message_ts")).alias("delay"),
        )
        .distinct()
        .groupBy("message_date")
        .agg(
            F.count("*").alias("changes"),
            F.max("delay").alias("max_delay"),
            *_build_quantile_columns("delay"),
        )
    )


def find_hot_loans(log_df: DataFrame, min_fraction: float = 0.0015) -> DataFrame:
    """Return loans that account for at least ``min_fraction`` of the log's rows, using exact counts."""
    return (
        log_df.groupBy("id")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", log_df.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_fraction)
    )


def compute_month_sizes(log_df: DataFrame) -> DataFrame:
    """Compute counts and funded totals per posting month of a stored log, including all versions."""
    return log_df.groupBy("posted_ym").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("loans"),
        F.count_if(F.col("is_deleted") == 1).alias("deletes"),
        from_hundredths(F.sum(to_hundredths(F.col("funded_amount")))).alias(
            "funded_sum"
        ),
    )
