"""Monitoring jobs that record polls and derive metrics, alert states and notification events."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.times import timestamp_literal
from loantide.operators.lookup import create_literal_df
from loantide.plans.alerts import alert_states
from loantide.plans.incidents import build_notification_events
from loantide.plans.polls import compute_monitor_state, to_metric_samples
from loantide.plans.raw_log import live_loans
from loantide.plans.rules import AlertRule, connector_down, replication_lag, row_drift
from loantide.schemas import MONITOR_POLLS
from loantide.warehouse import Warehouse

logger = logging.getLogger(__name__)

MONITOR_RULES = (row_drift(), replication_lag(), connector_down())


def record_poll(
    warehouse: Warehouse,
    deployment_id: int,
    connector: str,
    fetch_status: Callable[[], str],
    now: datetime | None = None,
) -> None:
    """Probe the source, target and connector, and append the results to the polls table.

    A probe that raises is recorded as failed and does not stop the others. The target's row count
    and latest update time come from a single scan of the raw log.
    """

    def probe_target() -> dict:
        live_df = live_loans(warehouse.raw_log.read())
        row_count, epoch_seconds = live_df.agg(
            F.count("*"), F.unix_seconds(F.max("source_updated_at"))
        ).first()
        max_updated_at = datetime.fromtimestamp(epoch_seconds or 0, timezone.utc)
        return {
            "target_count": row_count,
            "max_updated_at": max_updated_at,
            "lag_probe_ok": True,
        }

    probes = {
        "source": lambda: {"source_count": warehouse.source.read().count()},
        "target": probe_target,
        "connector": lambda: {"status_json": fetch_status()},
    }
    poll = {
        "deployment_id": deployment_id,
        "connector": connector,
        "lag_probe_ok": False,
    }
    for name, probe in probes.items():
        try:
            poll.update(probe())
        except Exception:
            logger.exception("The %s probe failed", name)
    poll_df = create_literal_df(warehouse.spark, [poll], MONITOR_POLLS).withColumn(
        "polled_at", timestamp_literal(now)
    )
    warehouse.polls.append(poll_df)


def export_metrics(warehouse: Warehouse, polls_df: DataFrame) -> None:
    """Write the monitor's eight metrics for every poll of every deployment."""
    warehouse.metrics.replace(to_metric_samples(compute_monitor_state(polls_df)))


def evaluate_rules(
    warehouse: Warehouse, samples_df: DataFrame, rules: Sequence[AlertRule]
) -> None:
    """Write the alert state for each rule, series and minute."""
    warehouse.alert_states.replace(alert_states(samples_df, rules))


def record_events(warehouse: Warehouse, rules: Sequence[AlertRule]) -> None:
    """Write notification events from the stored alert states, overwriting the table to avoid duplicates."""
    warehouse.alert_events.replace(
        build_notification_events(warehouse.alert_states.read(), rules)
    )


def monitor(
    warehouse: Warehouse,
    polls_df: DataFrame,
    rules: Sequence[AlertRule] = MONITOR_RULES,
) -> None:
    """Run the full pipeline on the monitor's gauges: metrics, alert states and events.

    Each deployment has one monitor, so each rule has one alert instance per deployment, even
    before a gauge is first observed or after a connector is renamed.
    """
    rules = [dataclasses.replace(rule, per_deployment=True) for rule in rules]
    export_metrics(warehouse, polls_df)
    evaluate_rules(
        warehouse, warehouse.metrics.read().withColumn("labels", F.lit("")), rules
    )
    record_events(warehouse, rules)
