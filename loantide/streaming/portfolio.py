"""Jobs that incrementally maintain aggregates over live loans as versions land in the raw log.

An aggregate over latest versions must retract the rows that an update or delete supersedes, which a
streaming aggregation cannot do. Each job therefore stores the latest version of every loan, with only the
columns it needs, and computes each micro-batch's net changes against the stored versions in its ID ranges.

``versions`` is either a streaming DataFrame or a table, such as the raw log, whose commits are streamed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loantide.functions.times import timestamp_literal, staleness_seconds
from loantide.jobs.marts import read_sector_mart, write_sector_mart
from loantide.operators.lookup import semi_join_on_ids
from loantide.plans.portfolio import (
    MART_KEY,
    apply_changes_to_totals,
    build_dashboard_panels,
)
from loantide.plans.raw_log import VERSION_COLUMNS, is_live, compute_net_changes
from loantide.schemas import AMOUNT_COLUMNS
from loantide.session import cached
from loantide.sources.table import KeyedTable, Table
from loantide.streaming.runner import start, start_table_stream
from loantide.warehouse import Warehouse

_SECTOR_MART = "live_sector_mart"
_DASHBOARD = "live_dashboard"
_RECONCILIATION = "live_reconciliation"


def track_sector_mart(
    warehouse: Warehouse, versions: DataFrame | Table, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain a sector mart that matches a full rebuild from all versions so far."""
    mart_table = warehouse.table(_SECTOR_MART)

    def apply_changes(changes_df: DataFrame, label: str) -> None:
        write_sector_mart(
            mart_table, _compute_updated_totals(mart_table, changes_df), label
        )

    return _start_net_change_stream(
        warehouse,
        _SECTOR_MART,
        versions,
        [*MART_KEY, *AMOUNT_COLUMNS],
        apply_changes,
        every,
    )


def read_live_sector_mart(warehouse: Warehouse) -> DataFrame:
    """Read the mart maintained by :func:`track_sector_mart`."""
    return read_sector_mart(warehouse.table(_SECTOR_MART))


def track_dashboard(
    warehouse: Warehouse, versions: DataFrame | Table, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the five panels of the business dashboard."""
    totals_table = warehouse.table(f"{_DASHBOARD}_totals")
    panels_table = warehouse.table(_DASHBOARD)

    def apply_changes(changes_df: DataFrame, label: str) -> None:
        totals_table.replace(_compute_updated_totals(totals_table, changes_df), label)
        panels_table.replace(build_dashboard_panels(totals_table.read()), label)

    return _start_net_change_stream(
        warehouse,
        _DASHBOARD,
        versions,
        [*MART_KEY, *AMOUNT_COLUMNS],
        apply_changes,
        every,
    )


def read_dashboard(warehouse: Warehouse) -> DataFrame:
    """Read the panels maintained by :func:`track_dashboard`."""
    return warehouse.table(_DASHBOARD).read()


@dataclass(frozen=True)
class _LoanStats:
    """The number of live loans, how many of them exist in the source, and their latest update in epoch microseconds."""

    live: int = 0
    matched: int = 0
    newest: int = 0


def track_reconciliation(
    warehouse: Warehouse,
    versions: DataFrame | Table,
    every: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """After each batch, record the drift between the target and the source snapshot taken at startup.

    The first batch after startup counts all stored loans; later batches update those counts incrementally.
    """
    source_ids_df = warehouse.source.read().select("id")
    source_count = source_ids_df.count()
    latest_table, results_table = _get_latest_versions_table(
        warehouse, _RECONCILIATION
    ), warehouse.table(_RECONCILIATION)
    stats = None

    def apply_changes(changes_df: DataFrame, label: str) -> None:
        nonlocal stats
        if stats is None:
            stats = (
                _collect_stats_by_sign(
                    latest_table.read().withColumn("sign", F.lit(1)), source_ids_df
                )[1]
                if latest_table.exists()
                else _LoanStats()
            )
        stats_by_sign = _collect_stats_by_sign(changes_df, source_ids_df)
        retracted, added = stats_by_sign[-1], stats_by_sign[1]
        max_updated_at = max(stats.newest, added.newest)
        if retracted.newest == max_updated_at > added.newest:
            # The latest update was retracted, so scan the unchanged loans to find the new maximum.
            unchanged_df = latest_table.read().join(changes_df, "id", "left_anti")
            max_updated_at = max(
                added.newest,
                unchanged_df.agg(F.max(F.unix_micros("source_updated_at"))).first()[0]
                or 0,
            )
        stats = _LoanStats(
            stats.live + added.live - retracted.live,
            stats.matched + added.matched - retracted.matched,
            max_updated_at,
        )
        results_table.append(
            _build_reconciliation_row(warehouse, source_count, stats, now), label
        )

    return _start_net_change_stream(
        warehouse,
        _RECONCILIATION,
        versions,
        ["source_updated_at"],
        apply_changes,
        every,
    )


def read_reconciliation(warehouse: Warehouse, latest_only: bool = False) -> DataFrame:
    """Read the results recorded by :func:`track_reconciliation`."""
    results_table = warehouse.table(_RECONCILIATION)
    return results_table.written_as() if latest_only else results_table.read()


def keyed_tables(warehouse: Warehouse) -> list[KeyedTable]:
    """Return the tables written by these jobs that benefit from compaction."""
    return [
        _get_latest_versions_table(warehouse, name)
        for name in (_SECTOR_MART, _DASHBOARD, _RECONCILIATION)
    ]


def _collect_stats_by_sign(
    changes_df: DataFrame, source: DataFrame
) -> dict[int, _LoanStats]:
    live_df = changes_df.filter(is_live())
    matched_df = semi_join_on_ids(source, live_df.select("id")).withColumn(
        "in_source", F.lit(True)
    )
    stats_df = (
        live_df.join(matched_df, "id", "left")
        .groupBy("sign")
        .agg(
            F.count("*"),
            F.count("in_source"),
            F.max(F.unix_micros("source_updated_at")),
        )
    )
    return {
        -1: _LoanStats(),
        1: _LoanStats(),
        **{sign: _LoanStats(*values) for sign, *values in stats_df.collect()},
    }


def _build_reconciliation_row(
    warehouse: Warehouse, source_count: int, stats: _LoanStats, now: datetime | None
) -> DataFrame:
    counts = {
        "source_count": source_count,
        "target_count": stats.live,
        "drift": source_count - stats.live,
        "missing_in_target": source_count - stats.matched,
        "missing_in_source": stats.live - stats.matched,
    }
    taken_at = timestamp_literal(now)
    return warehouse.spark.range(1, numPartitions=1).select(
        *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
        staleness_seconds(F.timestamp_micros(F.lit(stats.newest)), taken_at).alias(
            "lag_seconds"
        ),
        taken_at.alias("taken_at"),
    )


def _compute_updated_totals(totals_table: Table, changes_df: DataFrame) -> DataFrame:
    return apply_changes_to_totals(
        totals_table.read() if totals_table.exists() else None, changes_df
    )


def _get_latest_versions_table(warehouse: Warehouse, name: str) -> KeyedTable:
    return warehouse.loan_table(f"{name}_loans")


def _start_net_change_stream(
    warehouse: Warehouse,
    name: str,
    versions: DataFrame | Table,
    columns: Sequence[str],
    apply_changes: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that calls ``apply_changes`` with each batch's net changes.

    The latest versions are committed last, so a batch that fails midway computes the same net
    changes on replay.
    """
    latest_table = _get_latest_versions_table(warehouse, name)
    required_cols = [*VERSION_COLUMNS, *columns]

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if latest_table.has(label):
            return
        existing_df = latest_table.stored() if latest_table.exists() else None
        with cached(
            compute_net_changes(existing_df, batch_df.select(*required_cols))
        ) as changes_df:
            apply_changes(changes_df, label)
            latest_table.append(
                changes_df.filter(F.col("sign") == 1).drop("sign"), label
            )

    if isinstance(versions, Table):
        return start_table_stream(warehouse, name, versions, write_batch, every)
    return start(warehouse, name, versions.select(*required_cols), write_batch, every)
