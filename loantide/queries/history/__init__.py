"""Queries on loan history and change volume in the raw log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loantide.jobs.marts import rebuild_history
from loantide.plans import history, sizing
from loantide.plans.models import stage_loans
from loantide.plans.raw_log import get_versions_as_of, live_loans
from loantide.queries.common import (
    CAPTURE_START,
    LAST_QUARTER,
    read_live,
    read_log,
    create_warehouse,
)


def loans_as_of(
    spark: SparkSession, folder: str, when: datetime = LAST_QUARTER
) -> DataFrame:
    """Return a point-in-time snapshot of the live loans in the warehouse as of ``when``."""
    return stage_loans(live_loans(get_versions_as_of(read_log(spark, folder), when)))


def loan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history table, with one validity period per actual loan state."""
    warehouse = create_warehouse(spark, folder, log=True)
    rebuild_history(warehouse)
    return warehouse.loan_history.read()


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize loan status transitions and the time spent in the preceding status."""
    return history.summarize_status_transitions(read_log(spark, folder))


def change_sequence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find versions that indicate lost or replayed changes."""
    return history.find_sequence_anomalies(read_log(spark, folder))


def time_to_full_funding(
    spark: SparkSession, folder: str, posted_since: datetime = CAPTURE_START
) -> DataFrame:
    """Compute the mean and median hours from posting to full funding per country and sector."""
    return history.compute_time_to_funding(read_log(spark, folder), posted_since)


def replication_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target's row count and freshness lag at each hour boundary."""
    return history.compute_hourly_freshness(read_log(spark, folder))


def daily_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Return end-of-day snapshots of the dashboard's sector metrics."""
    return history.build_daily_sector_snapshots(read_log(spark, folder))


def daily_change_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily changes by type, including how many were no-ops."""
    return history.count_daily_changes(read_log(spark, folder))


def approx_changed_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct loans changed per day, per month and overall."""
    return sizing.changed_loans(read_log(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate loan amount quantiles per sector."""
    return sizing.estimate_amount_quantiles(read_live(spark, folder))


def approx_capture_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of source-to-broker latency."""
    return sizing.estimate_capture_delays(read_log(spark, folder))


def hot_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys: loans with a disproportionate share of the raw log's versions."""
    return sizing.find_hot_loans(read_log(spark, folder))
