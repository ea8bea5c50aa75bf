"""Replicate changes from the source table through the topic into the raw log."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.jobs import JobFailed
from loantide.operators.combine import diff_snapshots, union_by_name
from loantide.operators.lookup import create_literal_df
from loantide.plans import evolution, messages
from loantide.plans.reconcile import compute_drift_and_lag
from loantide.plans.replay import (
    classify_repairs,
    get_unresolved_rejects,
    compute_replay_effects,
)
from loantide.schemas import CHANGE_MESSAGES
from loantide.session import cached, checkpoint_rows
from loantide.sources.commits import Commit
from loantide.sources.table import Table
from loantide.warehouse import Warehouse

DEFAULT_TOPIC_PARTITIONS = 8
SCHEMA_REGISTRY = "schema_registry"


class OutOfSync(JobFailed):
    """Raised when the raw log does not match the source table."""


def create_topic(warehouse: Warehouse, partitions: int) -> None:
    """Create the topic with a fixed partition count. Changing it later would break per-loan ordering."""
    topic = warehouse.topic
    if partitions < 1 or (
        topic.exists() and len(topic.commit().notes["first_offsets"]) != partitions
    ):
        raise ValueError(f"{topic.path} cannot have {partitions} partitions")
    if not topic.exists():
        topic.append(
            create_literal_df(warehouse.spark, [], CHANGE_MESSAGES),
            first_offsets=[0] * partitions,
        )


def publish(
    warehouse: Warehouse,
    changes: DataFrame,
    label: str,
    captured_at: datetime | None = None,
) -> None:
    """Publish source rows with an ``op`` column to the topic, as messages that supersede all landed versions.

    The topic's commit metadata records the start offsets of its last write and the raw log commit they
    account for. Computing the next offsets only reads that write and the rows landed since.
    """
    topic, log = warehouse.topic, warehouse.raw_log
    if topic.has(label):
        return
    metadata = topic.commit().notes
    log_commit = log.commit()
    min_offsets = metadata.get("first_offsets", [0] * DEFAULT_TOPIC_PARTITIONS)
    landed = _read_competing_versions(
        warehouse, log.commit(metadata.get("log_commit", 0)), log_commit
    )
    next_offsets = dict(
        messages.get_next_offsets(
            topic.written_as(), landed, len(min_offsets)
        ).collect()
    )
    offsets = [
        max(min_offset, next_offsets.get(partition, 0))
        for partition, min_offset in enumerate(min_offsets)
    ]
    metadata = {
        "first_offsets": offsets,
        "log_commit": log_commit.number,
        "source_commit": warehouse.source.commit().number,
    }
    topic.append(
        messages.encode_changes(changes, offsets, captured_at), label, **metadata
    )


def _read_competing_versions(
    warehouse: Warehouse, since: Commit, now: Commit
) -> DataFrame:
    """Read the versions landed between two commits, using ``newest_versions`` to avoid a full log scan if possible."""
    log = warehouse.raw_log
    newest_versions = warehouse.newest_versions
    synced_commit = log.commit(newest_versions.commit().notes.get("log_commit", 0))
    is_full_scan = since.number == 0 or not now.extends(since)
    if is_full_scan and synced_commit.number > 0 and now.extends(synced_commit):
        return union_by_name(newest_versions.stored(), log.added(synced_commit, now))
    return log.added(since, now)


def publish_outbox(warehouse: Warehouse, captured_at: datetime | None = None) -> None:
    """Publish pending outbox batches in the order they were ingested."""
    for label in warehouse.topic.labels_pending_from(warehouse.outbox):
        publish(warehouse, warehouse.outbox.written_as(label), label, captured_at)


def land(
    warehouse: Warehouse, batch: DataFrame, label: str, keep_repeats: bool = False
) -> None:
    """Append a batch's valid messages to the raw log and its invalid messages to the rejects table."""
    with sifted(warehouse.rejects, batch, label) as changes:
        warehouse.raw_log.append(changes if keep_repeats else changes.distinct(), label)


def land_topic(warehouse: Warehouse) -> None:
    """Land the batches published to the topic since the last run."""
    for label in warehouse.raw_log.labels_pending_from(warehouse.topic):
        land(warehouse, warehouse.topic.written_as(label), label, keep_repeats=True)


@contextmanager
def sifted(rejects: Table, batch: DataFrame, label: str) -> Iterator[DataFrame]:
    """Parse messages once, append the invalid ones to ``rejects`` and yield the valid ones as raw log rows."""
    with cached(
        messages.drop_accepted_payloads(messages.classify_messages(batch))
    ) as classified:
        rejects.append(messages.get_rejected_messages(classified), label)
        yield messages.get_accepted_changes(classified)


def bootstrap_replication(
    warehouse: Warehouse, captured_at: datetime | None = None
) -> None:
    """Run the initial load: publish and land every source row as a snapshot read, then reconcile row counts."""
    publish(
        warehouse,
        warehouse.source.read().withColumn("op", F.lit("r")),
        "snapshot",
        captured_at,
    )
    land_topic(warehouse)
    reconcile_row_counts(warehouse)


def reconcile_row_counts(
    warehouse: Warehouse, now: datetime | None = None, tolerance: int = 0
) -> DataFrame:
    """Return source and target row counts, drift and lag. Raise if the absolute drift exceeds ``tolerance``."""
    metrics = checkpoint_rows(
        compute_drift_and_lag(warehouse.source.read(), warehouse.raw_log.read(), now)
    )
    source_count, target_count, drift = metrics.select(
        "source_count", "target_count", "drift"
    ).first()
    if abs(drift) > tolerance:
        raise OutOfSync(
            f"The row drift is {drift}: {source_count} loans in the source, {target_count} in the target"
        )
    return metrics


def capture_snapshot_changes(
    warehouse: Warehouse,
    snapshot: DataFrame,
    label: str,
    captured_at: datetime | None = None,
) -> None:
    """Overwrite the source table with ``snapshot`` and replicate its diff against the last published snapshot.

    Intended for externally managed sources, such as a database. The snapshot is read only once.
    """
    source = warehouse.source
    source.replace(snapshot, label)
    published = source.read(
        source.commit(warehouse.topic.commit().notes.get("source_commit", 0))
    )
    publish(
        warehouse, diff_snapshots(published, source.read(), "id"), label, captured_at
    )
    land_topic(warehouse)


def land_with_schemas(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Land messages with schema evolution, recording compatible schema changes in the registry.

    New fields are stored in the raw log's ``added_fields``. Incompatible messages are quarantined in the rejects table.
    """
    registry = warehouse.table(SCHEMA_REGISTRY, schema=evolution.REGISTRY_SCHEMA)
    if not registry.exists():
        registry.append(evolution.create_initial_registry(warehouse.spark))
    classified = evolution.with_schema_deviations(messages.classify_messages(batch))
    with cached(
        messages.drop_accepted_payloads(classified, unless=F.size("deviations") > 0)
    ) as candidates:
        registry.append(evolution.detect_new_fields(candidates, registry.read()), label)
        validated = evolution.check_schema_compatibility(candidates, registry.read())
        warehouse.rejects.append(messages.get_rejected_messages(validated), label)
        warehouse.raw_log.append(evolution.get_compatible_changes(validated), label)


def replay_rejected_messages(
    warehouse: Warehouse, repairs: DataFrame, topic: DataFrame, label: str
) -> DataFrame:
    """Land repairs of rejected ``topic`` messages, record the unresolved rejects and return the effect per loan."""
    log = warehouse.raw_log
    if not log.has(label):
        rejects = warehouse.rejects.read()
        classified = checkpoint_rows(classify_repairs(repairs, topic, log.read()))
        warehouse.unrepaired.replace(
            get_unresolved_rejects(rejects, classified, log.read())
        )
        log.append(messages.get_accepted_changes(classified), label)
    return compute_replay_effects(
        log.written_as(label), log.marked(log.commits.labelled(label))
    )
