"""Queries that run a streaming job over an input table until all available data is processed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loantide.ml import funding
from loantide.queries.common import (
    SNAPSHOT_TIME,
    read_features,
    read_rules,
    create_warehouse,
)
from loantide.sources.inputs import stream_table
from loantide.streaming import changes, monitoring, portfolio


def stream_land_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all accepted messages, including duplicates, into a new raw log."""
    warehouse = create_warehouse(spark, folder)
    changes.land_changes(
        warehouse, stream_table(spark, folder, "change_messages")
    ).awaitTermination()
    return warehouse.raw_log.read().drop("topic_partition")


def stream_current_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change stream into the current loans table and return the result."""
    warehouse = create_warehouse(spark, folder, log=True)
    changes.track_current_loans(
        warehouse, stream_table(spark, folder, "change_messages")
    ).awaitTermination()
    return changes.read_current_loans(warehouse)


def stream_landing_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute change stream throughput over five-minute sliding windows."""
    warehouse = create_warehouse(spark, folder)
    changes.track_throughput(
        warehouse, stream_table(spark, folder, "change_messages")
    ).awaitTermination()
    return changes.read_throughput(warehouse)


def stream_score_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Score fundraising loans in the change stream with a saved model trained on the raw log."""
    warehouse = create_warehouse(spark, folder)
    funding.save_model(
        warehouse.funding_model, funding.fit(read_features(spark, folder))
    )
    changes.score_open_loans(
        warehouse, stream_table(spark, folder, "change_messages")
    ).awaitTermination()
    return changes.read_scores(warehouse)


def stream_sector_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Update the sector mart from the loan version stream."""
    warehouse = create_warehouse(spark, folder)
    portfolio.track_sector_mart(
        warehouse, stream_table(spark, folder, "loan_versions")
    ).awaitTermination()
    return portfolio.read_live_sector_mart(warehouse)


def stream_executive_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Update the five business dashboard panels from the loan version stream."""
    warehouse = create_warehouse(spark, folder)
    portfolio.track_dashboard(
        warehouse, stream_table(spark, folder, "loan_versions")
    ).awaitTermination()
    return portfolio.read_dashboard(warehouse)


def stream_reconciliation(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest streaming source-to-target reconciliation, reporting missing and extra loans separately."""
    warehouse = create_warehouse(spark, folder, source=True)
    portfolio.track_reconciliation(
        warehouse, stream_table(spark, folder, "loan_versions"), now=now
    ).awaitTermination()
    return portfolio.read_reconciliation(warehouse, latest_only=True).drop("taken_at")


def stream_poll_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Track each deployment's current gauges, error total and last successful poll from the poll stream."""
    warehouse = create_warehouse(spark, folder)
    monitoring.track_gauges(
        warehouse, stream_table(spark, folder, "monitor_polls")
    ).awaitTermination()
    return monitoring.read_gauges(warehouse)


def stream_counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Update the one-minute counter rates for the throughput panels as samples arrive."""
    warehouse = create_warehouse(spark, folder)
    monitoring.track_rates(
        warehouse, stream_table(spark, folder, "metric_samples")
    ).awaitTermination()
    return monitoring.read_rates(warehouse)


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Update the state of each configured alert rule as samples arrive."""
    warehouse = create_warehouse(spark, folder)
    rules = read_rules(spark, folder)
    monitoring.track_alerts(
        warehouse, stream_table(spark, folder, "metric_samples"), rules
    ).awaitTermination()
    return monitoring.read_alerts(warehouse)


def stream_alert_events(spark: SparkSession, folder: str) -> DataFrame:
    """Track firing and resolved events by folder and alert name, correcting them as samples arrive."""
    warehouse = create_warehouse(spark, folder)
    rules = read_rules(spark, folder)
    monitoring.track_alert_events(
        warehouse, stream_table(spark, folder, "metric_samples"), rules
    ).awaitTermination()
    return monitoring.read_alert_events(warehouse)
