"""Queries for CDC replication from the source table, through the change topic, to the raw log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loantide.jobs import replication, upkeep
from loantide.operators.combine import diff_snapshots
from loantide.plans import evolution, messages, sizing, topic
from loantide.queries.common import (
    LAST_MONTH,
    SNAPSHOT_TIME,
    read_log,
    read_messages,
    create_warehouse,
)
from loantide.sources.inputs import read_table


def capture_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the creates, updates and deletes between the prior and current source table snapshots."""
    prior, current = (
        read_table(spark, folder, name)
        for name in ("source_loans_prior", "source_loans")
    )
    return diff_snapshots(prior, current, "id")


def publish_changes(
    spark: SparkSession, folder: str, captured_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the captured changes as flat JSON messages, with a tombstone after each delete."""
    warehouse = create_warehouse(spark, folder)
    replication.publish(
        warehouse, capture_changes(spark, folder), "captured", captured_at
    )
    return messages.unpack_messages(warehouse.topic.read())


def decode_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each accepted message into a typed raw log row."""
    changes = messages.get_accepted_changes(
        messages.classify_messages(read_messages(spark, folder))
    )
    return changes.select(
        "topic_partition", *changes.drop("topic_partition").columns
    ).distinct()


def rejected_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid messages for repair and replay, and return them with their rejection reasons."""
    rejects = create_warehouse(spark, folder).rejects
    rejects.append(
        messages.get_rejected_messages(
            messages.classify_messages(read_messages(spark, folder))
        )
    )
    return rejects.read()


def replay_rejected_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay repaired messages at their original offsets and report the effect of each on its loan."""
    warehouse = create_warehouse(spark, folder)
    backlog = read_messages(spark, folder)
    warehouse.raw_log.append(read_log(spark, folder), "loaded")
    replication.land(warehouse, backlog, "backlog")
    return replication.replay_rejected_messages(
        warehouse, read_table(spark, folder, "message_repairs"), backlog, "repairs"
    )


def bootstrap_raw_log(
    spark: SparkSession, folder: str, captured_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Bootstrap the raw log from an initial snapshot, with one version per source row."""
    warehouse = create_warehouse(spark, folder, source=True)
    replication.bootstrap_replication(warehouse, captured_at)
    return warehouse.raw_log.read().drop("message_ts", "topic_partition")


def append_raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw log, append the message backlog and return the size of each posting month."""
    warehouse = create_warehouse(spark, folder)
    warehouse.raw_log.append(read_log(spark, folder), "loaded")
    replication.land(warehouse, read_messages(spark, folder), "backlog")
    return sizing.compute_month_sizes(warehouse.raw_log.read())


def compact_raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw log to the latest version of each loan."""
    warehouse = create_warehouse(spark, folder, log=True)
    upkeep.compact(warehouse)
    return warehouse.raw_log.read().drop("topic_partition")


def expire_old_versions(
    spark: SparkSession, folder: str, cutoff: datetime = LAST_MONTH
) -> DataFrame:
    """Expire superseded versions older than ``cutoff`` and return the remaining raw log."""
    warehouse = create_warehouse(spark, folder, log=True)
    upkeep.expire_superseded_versions(warehouse, cutoff)
    return warehouse.raw_log.read().drop("topic_partition", "posted_ym")


def erase_deleted_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase borrower names from all versions up to each loan's last delete, in a stored copy of the raw log."""
    warehouse = create_warehouse(spark, folder)
    warehouse.raw_log.append(read_log(spark, folder), "loaded")
    upkeep.erase_deleted_borrowers(warehouse)
    return warehouse.raw_log.read().drop("topic_partition", "posted_ym")


def topic_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages, duplicates, tombstones and offset gaps per topic partition."""
    return topic.audit_partitions(read_messages(spark, folder))


def message_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each partition, report whether message keys co-locate each loan's changes and which loan has the most."""
    return topic.audit_keys(read_messages(spark, folder))


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect added fields, removed fields and type changes in the change messages."""
    return topic.detect_schema_drift(read_messages(spark, folder))


def evolve_log_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Land messages with schema evolution, then count log rows by schema version and rejected messages by reason."""
    warehouse = create_warehouse(spark, folder, log=True)
    replication.land_with_schemas(warehouse, read_messages(spark, folder), "backlog")
    registry = warehouse.table(replication.SCHEMA_REGISTRY).read()
    return evolution.build_schema_version_report(
        warehouse.raw_log.read(), warehouse.rejects.read(), registry
    )
