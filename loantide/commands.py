"""CLI commands. Each keyword-only parameter is exposed as a command-line option."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loantide.jobs import marts, monitoring, replication, upkeep
from loantide.jobs import refresh as refresh_job
from loantide.ml import funding
from loantide.plans import rules as alert_rules
from loantide.plans.polls import MAX_DRIFT
from loantide.queries.catalog import get_all_queries
from loantide.schemas import (
    ALERT_RULES,
    CHANGE_MESSAGES,
    MESSAGE_REPAIRS,
    METRIC_SAMPLES,
    MONITOR_POLLS,
    RAW_LOG,
    SOURCE_LOANS,
)
from loantide.sources.external import connector_status, read_source_table, stream_topic
from loantide.sources.inputs import read_parquet, stream_parquet
from loantide.sources.pages import HttpFetch, LivePages, RecordedPages
from loantide.streaming import changes, portfolio
from loantide.streaming import monitoring as live_monitoring
from loantide.warehouse import Warehouse

# Maps each streaming job name to its start function and input schema.
STREAMS = {
    "land": (changes.land_changes, CHANGE_MESSAGES),
    "current-loans": (changes.track_current_loans, CHANGE_MESSAGES),
    "scores": (changes.score_open_loans, CHANGE_MESSAGES),
    "throughput": (changes.track_throughput, CHANGE_MESSAGES),
    "sector-mart": (portfolio.track_sector_mart, RAW_LOG),
    "dashboard": (portfolio.track_dashboard, RAW_LOG),
    "reconciliation": (portfolio.track_reconciliation, RAW_LOG),
    "gauges": (live_monitoring.track_gauges, MONITOR_POLLS),
    "rates": (live_monitoring.track_rates, METRIC_SAMPLES),
    "alerts": (live_monitoring.track_alerts, METRIC_SAMPLES),
    "alert-events": (live_monitoring.track_alert_events, METRIC_SAMPLES),
}


class UsageError(ValueError):
    """Raised when a command receives an invalid option."""


def init(
    warehouse: Warehouse,
    *,
    source: str | None = None,
    log: str | None = None,
    topic_partitions: int | None = None,
) -> None:
    """Initialise a warehouse from an existing source table or raw log, without copying the data."""
    if source:
        warehouse.source.adopt(source)
    if log:
        warehouse.raw_log.adopt(log)
    if topic_partitions is not None:
        replication.create_topic(warehouse, topic_partitions)


def bootstrap(warehouse: Warehouse) -> None:
    """Publish and land a full snapshot of the source table, and verify that no rows are missing."""
    replication.bootstrap_replication(warehouse)


def refresh(
    warehouse: Warehouse,
    *,
    pages: str,
    label: str,
    now: datetime | None = None,
    incremental: bool = False,
) -> None:
    """Ingest recorded API pages, replicate the changes, rebuild both marts and run the data quality checks."""
    refresh_job.refresh(
        warehouse, RecordedPages(pages), f"pages-{label}", now, incremental=incremental
    )


def refresh_live(
    warehouse: Warehouse,
    *,
    url: str,
    run_id: int,
    last_page: int | None = None,
    incremental: bool = False,
) -> None:
    """Refresh from the live API. The run stops if a page fails three times."""
    source = LivePages(HttpFetch(url), run_id, f"{warehouse.root}/api_pages", last_page)
    refresh_job.refresh(
        warehouse,
        source,
        f"run-{run_id}",
        stop_on_failed_run=True,
        incremental=incremental,
    )


def capture(
    warehouse: Warehouse,
    *,
    snapshot: str,
    label: str,
    jdbc_url: str | None = None,
    connections: int = 8,
) -> None:
    """Replicate changes from an external source table in Parquet or, with --jdbc-url, in a database."""
    if jdbc_url:
        snapshot_df = read_source_table(
            warehouse.spark, jdbc_url, snapshot, connections
        )
    else:
        snapshot_df = read_parquet(warehouse.spark, snapshot, SOURCE_LOANS)
    replication.capture_snapshot_changes(warehouse, snapshot_df, f"captured-{label}")


def land(
    warehouse: Warehouse, *, messages: str, label: str, evolve: bool = False
) -> None:
    """Append a batch of change messages to the raw log. Use --evolve to enable schema evolution."""
    job = replication.land_with_schemas if evolve else replication.land
    job(
        warehouse,
        read_parquet(warehouse.spark, messages, CHANGE_MESSAGES),
        f"messages-{label}",
    )


def replay(
    warehouse: Warehouse, *, repairs: str, label: str, messages: str | None = None
) -> DataFrame:
    """Replay rejected messages with repairs applied and show the changes. --messages overrides the warehouse topic."""
    topic_df = (
        read_parquet(warehouse.spark, messages, CHANGE_MESSAGES)
        if messages
        else warehouse.topic.read()
    )
    repairs_df = read_parquet(warehouse.spark, repairs, MESSAGE_REPAIRS)
    return replication.replay_rejected_messages(
        warehouse, repairs_df, topic_df, f"repairs-{label}"
    )


def transform(warehouse: Warehouse, *, as_of: date | None = None) -> None:
    """Rebuild both marts and run the data quality checks."""
    marts.transform(warehouse, as_of or datetime.now(timezone.utc).date())


def update_marts(warehouse: Warehouse, *, as_of: date | None = None) -> None:
    """Incrementally update the marts with newly landed changes."""
    marts.update_marts(warehouse, as_of)


def backfill(warehouse: Warehouse, *, month: int) -> None:
    """Rebuild the feature mart partition for one posting month, such as 202606."""
    marts.backfill_feature_month(warehouse, month)


def history(warehouse: Warehouse) -> None:
    """Rebuild the loan history table of validity periods."""
    marts.rebuild_history(warehouse)


def catalog(warehouse: Warehouse) -> DataFrame:
    """Publish the column catalog for the raw log, the views and the built marts."""
    marts.publish_catalog(warehouse)
    return warehouse.column_catalog.read()


def compact(warehouse: Warehouse, *, before: datetime | None = None) -> None:
    """Drop superseded versions from the raw log. With --before, drop only those that arrived before that time."""
    if before is None:
        upkeep.compact(warehouse)
    else:
        upkeep.expire_superseded_versions(warehouse, before)


def compact_tables(warehouse: Warehouse) -> None:
    """Drop superseded rows from the source table and the tables that incremental and streaming jobs append to."""
    upkeep.compact_keyed_tables(warehouse)


def erase(warehouse: Warehouse) -> None:
    """Erase borrower names of deleted loans from the raw log. Fail with details if replaced files still contain any."""
    upkeep.erase_deleted_borrowers(warehouse)


def reconcile(
    warehouse: Warehouse, *, now: datetime | None = None, tolerance: int = MAX_DRIFT
) -> DataFrame:
    """Compare source and target row counts and report target staleness. Fail if drift exceeds the tolerance."""
    return replication.reconcile_row_counts(warehouse, now, tolerance)


def repair(warehouse: Warehouse) -> DataFrame:
    """Append corrective versions to sync the raw log with the source, and count them by operation."""
    return upkeep.repair_raw_log(warehouse).groupBy("_op").count()


def poll(
    warehouse: Warehouse, *, deployment: int, connect_url: str, connector: str
) -> None:
    """Poll this warehouse and its upstream Kafka Connect connector once, and record the result."""
    fetch_status = partial(connector_status, connect_url, connector)
    monitoring.record_poll(warehouse, deployment, connector, fetch_status)


def monitor(warehouse: Warehouse, *, polls: str | None = None) -> None:
    """Compute metrics, alert states and events from recorded polls. Defaults to this warehouse's polls."""
    polls_df = (
        read_parquet(warehouse.spark, polls, MONITOR_POLLS)
        if polls
        else warehouse.polls.read()
    )
    monitoring.monitor(warehouse, polls_df)


def alert(warehouse: Warehouse, *, samples: str, rules: str | None = None) -> None:
    """Evaluate a table of alert rules, or the four built-in rules, and write alert states and events."""
    active_rules = _load_alert_rules(warehouse.spark, rules)
    monitoring.evaluate_rules(
        warehouse, read_parquet(warehouse.spark, samples, METRIC_SAMPLES), active_rules
    )
    monitoring.record_events(warehouse, active_rules)


def train(warehouse: Warehouse) -> DataFrame:
    """Fit the funding model on the feature mart and save it for scoring."""
    funding.save_model(
        warehouse.funding_model, funding.fit(warehouse.feature_mart.read())
    )
    return warehouse.funding_model.read()


def stream(
    warehouse: Warehouse,
    *,
    job: str,
    source: str | None = None,
    brokers: str | None = None,
    rules: str | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job on a directory, a Kafka topic (with --brokers) or the warehouse's raw log."""
    start_query, schema = _resolve_choice(STREAMS, job)
    if job in ("alerts", "alert-events"):
        start_query = partial(
            start_query, rules=_load_alert_rules(warehouse.spark, rules)
        )
    if source and not brokers:
        stream_input = stream_parquet(warehouse.spark, source, schema)
    elif source and schema == CHANGE_MESSAGES:
        stream_input = stream_topic(warehouse.spark, brokers, source)
    elif not brokers and schema == RAW_LOG:
        stream_input = warehouse.raw_log
    else:
        raise UsageError(f"{job} needs a folder as --source")
    start_query(warehouse, stream_input, every=every).awaitTermination()


def sql(warehouse: Warehouse, *, text: str) -> DataFrame:
    """Run a SQL query over source_loans, raw_log, staged_loans, enriched_loans, sector_mart and feature_mart."""
    marts.register_temp_views(warehouse)
    return warehouse.spark.sql(text)


def query(spark: SparkSession, *, name: str, tables: str) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return _resolve_choice(get_all_queries(), name)(spark, tables)


def _load_alert_rules(
    spark: SparkSession, path: str | None
) -> list[alert_rules.AlertRule]:
    return (
        alert_rules.load_rules(read_parquet(spark, path, ALERT_RULES))
        if path
        else list(alert_rules.BUILT_IN_RULES)
    )


def _resolve_choice(choices: dict, name: str):
    if name not in choices:
        raise UsageError(f"{name} is none of: {', '.join(choices)}")
    return choices[name]


COMMANDS = (
    init,
    bootstrap,
    refresh,
    refresh_live,
    capture,
    land,
    replay,
    transform,
    update_marts,
    backfill,
    history,
    catalog,
    compact,
    compact_tables,
    erase,
    reconcile,
    repair,
    poll,
    monitor,
    alert,
    train,
    stream,
    sql,
    query,
)
