"""Warehouse table definitions and their storage layouts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loantide.functions.times import year_month
from loantide.plans.features import days_since_posted
from loantide.plans.raw_log import is_live, newest_first
from loantide.schemas import (
    CHANGE_MESSAGES,
    MONITOR_POLLS,
    RAW_LOG,
    REJECTED_MESSAGES,
    SOURCE_LOANS,
)
from loantide.session import configure, new_scratch_folder
from loantide.sources.commits import Commit
from loantide.sources.table import KeyedTable, Partitioning, Table


class FeatureMart(Table):
    """Feature table that computes loan ages on read, so advancing the as-of date rewrites no partitions."""

    def as_of(self, commit: Commit | None = None) -> date:
        """Return the as-of date used to compute loan ages."""
        if not self.exists():
            raise LookupError(f"{self.path} has not been built yet")
        return date.fromisoformat((commit or self.commit()).notes["as_of"])

    def read(self, commit: Commit | None = None) -> DataFrame:
        commit = commit or self.commit()
        return (
            super()
            .read(commit)
            .withColumn("days_since_posted", days_since_posted(self.as_of(commit)))
        )


class Warehouse:
    """A folder on shared storage with one subfolder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's checkpoint folder."""
        return cls(spark, new_scratch_folder(spark))

    def table(self, name: str, **options) -> Table:
        """Return the table with the given name."""
        return Table(self.spark, f"{self.root}/{name}", **options)

    def keyed_table(self, name: str, keys: Sequence[str], **options) -> KeyedTable:
        """Return the named table as a keyed table with one row per key."""
        return KeyedTable(self.spark, f"{self.root}/{name}", keys, **options)

    def loan_table(self, name: str, **options) -> KeyedTable:
        """Return a table of each loan's latest version, regardless of write order, that hides deleted loans."""
        return self.keyed_table(
            name, ["id"], **{"order": newest_first(), "removed": ~is_live(), **options}
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/streams/{stream_name}"

    @cached_property
    def source(self) -> KeyedTable:
        """The source of truth: one row per loan."""
        return self.keyed_table("source_loans", ["id"], schema=SOURCE_LOANS)

    @cached_property
    def outbox(self) -> Table:
        """Source rows written by each ingest run, used to publish changes."""
        return self.table("outbox")

    @cached_property
    def quarantine(self) -> Table:
        """Rejected API pages."""
        return self.table("quarantined_pages")

    @cached_property
    def ingest_runs(self) -> Table:
        """Audit log of what each ingest run read and whether it failed."""
        return self.table("ingest_runs")

    @cached_property
    def topic(self) -> Table:
        """Published change messages."""
        return self.table(
            "topic",
            schema=CHANGE_MESSAGES,
            sort_by=["topic_partition", "message_offset"],
        )

    @cached_property
    def rejects(self) -> Table:
        """Dead-letter table for messages that could not be loaded into the raw log."""
        return self.table("rejected_messages", schema=REJECTED_MESSAGES)

    @cached_property
    def unrepaired(self) -> Table:
        """Unresolved rejected messages and unapplied repairs as of the latest replay."""
        return self.table("unrepaired_messages")

    @cached_property
    def raw_log(self) -> Table:
        """All loaded loan versions, partitioned by posting month and sorted by id."""
        return self.table(
            "raw_log",
            schema=RAW_LOG,
            partitioning=_partition_by_posting_month(),
            sort_by=["id", "_version"],
        )

    @cached_property
    def newest_versions(self) -> KeyedTable:
        """The latest version of each loan, limited to the columns needed to update the marts."""
        return self.loan_table("newest_versions")

    @cached_property
    def sector_mart(self) -> Table:
        """Funding by country and sector. Too small to benefit from partitioning."""
        return self.table("sector_mart")

    @cached_property
    def feature_mart(self) -> FeatureMart:
        """Features for all non-deleted loans, partitioned by posting month and sorted by id."""
        return FeatureMart(
            self.spark,
            f"{self.root}/feature_mart",
            None,
            _partition_by_posting_month(),
            ["loan_id"],
        )

    @cached_property
    def check_report(self) -> Table:
        """Results of the latest data quality checks."""
        return self.table("check_report")

    @cached_property
    def column_catalog(self) -> Table:
        """Lineage, tags, checks and completeness for each column of the raw log and the models."""
        return self.table("column_catalog")

    @cached_property
    def loan_history(self) -> Table:
        """Loan state history with a validity period for each state (SCD Type 2)."""
        return self.table("loan_history")

    @cached_property
    def polls(self) -> Table:
        """Monitoring poll results for this warehouse."""
        return self.table("monitor_polls", schema=MONITOR_POLLS)

    @cached_property
    def metrics(self) -> Table:
        """Metric samples published by the monitor."""
        return self.table("metrics")

    @cached_property
    def alert_states(self) -> Table:
        """Per-minute state of each alert instance."""
        return self.table("alert_states")

    @cached_property
    def alert_events(self) -> Table:
        """Alert firing and resolution events, at minute granularity."""
        return self.table("alert_events")

    @cached_property
    def funding_model(self) -> Table:
        """Weights of the saved funding model."""
        return self.table("funding_model")


def _partition_by_posting_month() -> Partitioning:
    return Partitioning("posted_ym", year_month("posted_date"))
