"""Queries that evaluate alert rules and summarize the resulting states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loantide.jobs import monitoring
from loantide.plans import incidents, rules
from loantide.plans.alerts import alert_states, with_severity
from loantide.queries.common import (
    read_log,
    read_polls,
    read_rules,
    read_samples,
    create_warehouse,
)
from loantide.session import checkpoint_rows


def _evaluate_rule(
    spark: SparkSession, folder: str, rule: rules.AlertRule
) -> DataFrame:
    return with_severity(
        alert_states(read_samples(spark, folder), [rule]), [rule]
    ).drop("rule_uid")


def evaluate_alert_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value and state of each configured rule per series and minute."""
    warehouse = create_warehouse(spark, folder)
    monitoring.evaluate_rules(
        warehouse, read_samples(spark, folder), read_rules(spark, folder)
    )
    return warehouse.alert_states.read()


def alert_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return firing and resolved events, grouped by folder and alert name, with the firing count."""
    warehouse = create_warehouse(spark, folder)
    alert_rules = read_rules(spark, folder)
    monitoring.evaluate_rules(warehouse, read_samples(spark, folder), alert_rules)
    monitoring.record_events(warehouse, alert_rules)
    return warehouse.alert_events.read()


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's start, firing and resolution times, and its worst value."""
    alert_rules = read_rules(spark, folder)
    return incidents.build_incidents(
        alert_states(read_samples(spark, folder), alert_rules), alert_rules
    )


def incidents_during_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Report which incidents overlapped a connector outage and which did not."""
    return incidents.find_overlapping_outages(
        checkpoint_rows(alert_incidents(spark, folder))
    )


def polls_to_alerts(
    spark: SparkSession,
    folder: str,
    monitor_rules: Sequence[rules.AlertRule] = monitoring.MONITOR_RULES,
) -> DataFrame:
    """Compute drift, lag and connector alerts end to end from the raw polls."""
    warehouse = create_warehouse(spark, folder)
    monitoring.monitor(warehouse, read_polls(spark, folder), monitor_rules)
    states_df = with_severity(warehouse.alert_states.read(), monitor_rules)
    return states_df.select(
        "deployment_id", "rule_uid", "tick", "value", "state", "severity"
    )


def alert_row_drift(spark: SparkSession, folder: str, **limits: float) -> DataFrame:
    """Alert when row counts differ by more than ``threshold`` (5) for ``for_seconds`` (300)."""
    return _evaluate_rule(spark, folder, rules.row_drift(**limits))


def alert_replication_lag(
    spark: SparkSession, folder: str, **limits: float
) -> DataFrame:
    """Alert when replication lag exceeds ``threshold`` (120) seconds for ``for_seconds`` (300)."""
    return _evaluate_rule(spark, folder, rules.replication_lag(**limits))


def alert_connector_down(
    spark: SparkSession, folder: str, **limits: float
) -> DataFrame:
    """Alert when a connector's state is below ``threshold`` (1), or none is reported, for ``for_seconds`` (120)."""
    return _evaluate_rule(spark, folder, rules.connector_down(**limits)).drop("labels")


def alert_ingestion_stalled(
    spark: SparkSession, folder: str, **limits: float
) -> DataFrame:
    """Alert when the insert rate is below ``threshold`` (0.0001) rows per second for ``for_seconds`` (300)."""
    return _evaluate_rule(spark, folder, rules.ingestion_stalled(**limits))


def alert_landing_stalled(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the ingestion stall rule to raw log changes only, returning one row per stall that fired."""
    return incidents.detect_ingestion_stalls(read_log(spark, folder))
