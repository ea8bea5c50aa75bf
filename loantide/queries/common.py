"""Default dates, warehouse setup and table readers shared by the built-in queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loantide.plans.features import build_loan_features
from loantide.plans.raw_log import live_loans
from loantide.plans.rules import AlertRule, load_rules
from loantide.sources.inputs import read_table, table_path
from loantide.warehouse import Warehouse

# Reference dates for the input tables. Queries default to these so results do not depend on the current time.
CAPTURE_START = datetime(2026, 1, 1)
LAST_QUARTER = datetime(2026, 4, 1)
LAST_MONTH = datetime(2026, 6, 1)
SNAPSHOT_TIME = datetime(2026, 7, 1)
REPORT_TIME = datetime(2026, 7, 15)
REPORT_DATE = REPORT_TIME.date()


def create_warehouse(
    spark: SparkSession, folder: str, source: bool = False, log: bool = False
) -> Warehouse:
    """Create a scratch warehouse, optionally seeded with the folder's source table or raw log without copying data."""
    warehouse = Warehouse.scratch(spark)
    if source:
        warehouse.source.adopt(table_path(folder, "source_loans"))
    if log:
        warehouse.raw_log.adopt(table_path(folder, "loan_versions"))
    return warehouse


def read_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read the source table from ``folder``."""
    return read_table(spark, folder, "source_loans")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the change messages from ``folder``."""
    return read_table(spark, folder, "change_messages")


def read_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the monitor polls from ``folder``."""
    return read_table(spark, folder, "monitor_polls")


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metric samples from ``folder``."""
    return read_table(spark, folder, "metric_samples")


def read_rules(spark: SparkSession, folder: str) -> list[AlertRule]:
    """Read the alert rules from ``folder``."""
    return load_rules(read_table(spark, folder, "alert_rules"))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw log from ``folder``."""
    return read_table(spark, folder, "loan_versions")


def read_live(spark: SparkSession, folder: str) -> DataFrame:
    """Read the live loans from the raw log in ``folder``."""
    return live_loans(read_log(spark, folder))


def read_features(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the feature mart rows from the raw log in ``folder``."""
    return build_loan_features(read_live(spark, folder), as_of)
