"""Queries for data quality checks, source-to-target reconciliation and repair."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loantide.jobs import marts, upkeep
from loantide.plans import quality, reconcile
from loantide.plans.models import stage_loans
from loantide.queries.common import (
    REPORT_DATE,
    SNAPSHOT_TIME,
    read_live,
    read_log,
    read_messages,
    read_source,
    create_warehouse,
)


def quality_gate(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build all models and report the results of the 15 data quality checks.

    ``ChecksFailed`` from the underlying job is suppressed; failures appear in the ``passed`` column instead.
    """
    warehouse = create_warehouse(spark, folder, log=True)
    with suppress(marts.ChecksFailed):
        marts.transform(warehouse, as_of)
    return warehouse.check_report.read().drop("as_of", "run_status")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find nulls in the checked source columns, before the raw log's default values mask them."""
    return quality.find_nulls(
        read_source(spark, folder), "id", ["status", "loan_amount", "country"]
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find loans with more than one row in the raw log."""
    return quality.find_duplicate_values(
        read_log(spark, folder), "id", versions="_version"
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count live loans for each status outside the accepted set."""
    staged = stage_loans(read_live(spark, folder))
    return quality.find_unaccepted_values(
        staged, "loan_status", quality.LOAN_STATUSES
    ).toDF("loan_status", "loans")


def check_negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find live loans with a negative loan amount."""
    return quality.find_failing_rows(
        stage_loans(read_live(spark, folder)),
        "loan_amount < 0",
        "loan_id",
        "loan_amount",
    )


def validate_stages(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build both marts, then report the row count and freshness of each pipeline stage."""
    warehouse = create_warehouse(spark, folder, log=True)
    marts.rebuild_marts(warehouse, as_of)
    return reconcile.count_rows_by_stage(
        read_source(spark, folder),
        read_messages(spark, folder),
        warehouse.raw_log.read(),
        warehouse.sector_mart.read(),
        warehouse.feature_mart.read(),
    )


def reconcile_source_target(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return source and target row counts, their drift, and the target's lag as of ``now``."""
    return reconcile.compute_drift_and_lag(
        read_source(spark, folder), read_log(spark, folder), now
    )


def reconcile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and target by posting month to identify months that need a backfill."""
    return reconcile.compute_drift_by_month(
        read_source(spark, folder), read_log(spark, folder)
    )


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loans that differ between source and target, with their mismatched columns."""
    return reconcile.find_row_differences(
        read_source(spark, folder), read_log(spark, folder)
    )


def repair_target(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Repair a stored copy of the raw log to match the source and return the corrective versions."""
    warehouse = create_warehouse(spark, folder, source=True)
    warehouse.raw_log.append(read_log(spark, folder), "loaded")
    return upkeep.repair_raw_log(warehouse, now).drop(
        "message_ts", "topic_partition", "posted_ym"
    )
