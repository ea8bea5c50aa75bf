"""Queries over monitor polls and scraped metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loantide.functions.times import MINUTE, seconds_between
from loantide.jobs.monitoring import export_metrics
from loantide.plans import metric_names, panels, polls, series
from loantide.queries.common import read_polls, read_samples, create_warehouse

_POLL_KEY = ("deployment_id", "polled_at")
CHARTED_GAUGES = (
    metric_names.MEMORY,
    metric_names.SOURCE_ROWS,
    metric_names.TARGET_ROWS,
)


def connector_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connector's reachability, health and failed task count at each poll."""
    parsed_polls = polls.parse_polls(read_polls(spark, folder))
    return parsed_polls.select(
        *_POLL_KEY, "reachable", "connector_state", "failed_tasks"
    ).distinct()


def poll_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gauge values after each poll. A gauge keeps its previous value when its probe fails."""
    return polls.compute_monitor_state(read_polls(spark, folder)).select(
        *_POLL_KEY, *polls.GAUGES
    )


def poll_error_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative failure count per probe at each poll."""
    return polls.compute_monitor_state(read_polls(spark, folder)).select(
        *_POLL_KEY, *polls.ERROR_LABELS
    )


def last_successful_poll(spark: SparkSession, folder: str) -> DataFrame:
    """For each poll, return when all four probes last succeeded together and the seconds elapsed since."""
    elapsed = seconds_between("last_success_at", "polled_at").alias(
        "seconds_since_success"
    )
    return polls.compute_monitor_state(read_polls(spark, folder)).select(
        *_POLL_KEY, "last_success_at", elapsed
    )


def export_monitor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Export the monitor's eight metrics and return the samples in long format."""
    warehouse = create_warehouse(spark, folder)
    export_metrics(warehouse, read_polls(spark, folder))
    return warehouse.metrics.read()


def connector_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each connector outage with its start time, recovery time and accumulated drift."""
    return polls.detect_outages(read_polls(spark, folder))


def replication_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Report connector availability and how often drift and lag were within limits, per deployment and hour."""
    return polls.compute_service_levels(
        polls.compute_monitor_state(read_polls(spark, folder))
    )


def counter_rate(
    spark: SparkSession, folder: str, ranges: Sequence[int] = (MINUTE, 5 * MINUTE)
) -> DataFrame:
    """Compute per-second rates for the byte, request and inserted-row counters, adjusted for counter resets."""
    counters = series.filter_metrics(read_samples(spark, folder), metric_names.COUNTERS)
    return series.with_ticks(series.compute_counter_rates(counters, ranges))


def sample_series(
    spark: SparkSession,
    folder: str,
    metrics: Sequence[str] = CHARTED_GAUGES,
    start: datetime | None = None,
    end: datetime | None = None,
    step_seconds: int = MINUTE,
) -> DataFrame:
    """Resample gauges at a fixed interval for charting, with a five-minute lookback."""
    return panels.resample_gauges(
        read_samples(spark, folder), metrics, start, end, step_seconds
    )


def latest_metric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid value of each series."""
    return series.get_latest_values(read_samples(spark, folder))


def worst_connector_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the worst connector state per deployment and minute."""
    return panels.get_worst_connector_state(read_samples(spark, folder))


def status_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the drift, lag and up/down series into colour bands using the dashboard thresholds."""
    return panels.summarize_colour_bands(read_samples(spark, folder))


def operations_dashboard(
    spark: SparkSession, folder: str, minutes: int = 30
) -> DataFrame:
    """Return data for all eleven operations panels, covering the last ``minutes`` of each deployment."""
    return panels.build_panel_data(read_samples(spark, folder), minutes)
