"""Queries over the recorded API pages, from parsing and ingestion to the end-to-end refresh."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.jobs import ingest, marts
from loantide.jobs.refresh import refresh
from loantide.operators.lookup import materialise_join_side
from loantide.plans import pages, upsert
from loantide.queries.common import (
    REPORT_DATE,
    REPORT_TIME,
    SNAPSHOT_TIME,
    read_live,
    read_source,
    create_warehouse,
)
from loantide.session import checkpoint_rows
from loantide.sources.inputs import table_path
from loantide.sources.pages import RecordedPages
from loantide.warehouse import Warehouse

_LABEL = "recorded"


def _get_recorded_pages(folder: str) -> RecordedPages:
    return RecordedPages(table_path(folder, "api_pages"))


def _read_parsed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return pages.parse_responses(_get_recorded_pages(folder).responses(spark))


def _read_runs_and_records(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-run totals and the records that ingestion would upsert, parsing the pages only once."""
    responses = checkpoint_rows(
        pages.select_page_responses(_read_parsed_responses(spark, folder)).drop("body")
    )
    stop_pages = materialise_join_side(pages.find_stop_pages(responses))
    return pages.compute_run_totals(responses, stop_pages), pages.get_accepted_records(
        pages.get_pages_read(responses, stop_pages)
    )


def _build_report_with_sizes(warehouse: Warehouse) -> DataFrame:
    run_passed = (F.col("run_status") == "passed").alias("run_passed")
    columns = (
        "as_of",
        "check_name",
        "model",
        "column_name",
        "failures",
        "passed",
        "model_rows",
        "total_age_days",
    )
    return (
        warehouse.check_report.read()
        .join(marts.get_model_row_counts(warehouse), "model")
        .select(*columns, run_passed)
    )


def read_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages each run reads, up to the first empty or failed page, allowing three attempts per page."""
    pages_read = ingest.read_pages(
        create_warehouse(spark, folder), _get_recorded_pages(folder), _LABEL
    )
    return pages_read.select(*pages.RESPONSE_KEY, "fetched_at", "records")


def flatten_api_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all successful responses into typed records. Values that cannot be cast become null."""
    return pages.flatten_records(
        pages.deduplicate_responses(_read_parsed_responses(spark, folder))
    ).drop("fetched_at")


def validate_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each page against the source table's constraints. One invalid record rejects the whole page."""
    return ingest.validate_pages(
        create_warehouse(spark, folder), _get_recorded_pages(folder), _LABEL
    )


def ingest_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the accepted pages into the source table and return the updated table."""
    warehouse = create_warehouse(spark, folder, source=True)
    ingest.ingest(warehouse, _get_recorded_pages(folder), _LABEL)
    return warehouse.source.read()


def ingest_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report pages read and rejected, records inserted and updated, and failure status for each run."""
    runs, records = _read_runs_and_records(spark, folder)
    return upsert.build_run_report(runs, records, read_source(spark, folder))


def unapplied_api_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return API changes to existing loans that the upsert ignores, one row per loan and column."""
    _, records = _read_runs_and_records(spark, folder)
    return upsert.find_unapplied_values(read_source(spark, folder), records)


def refresh_end_to_end(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Run an end-to-end refresh and return the sector mart, even if data quality checks fail."""
    warehouse = create_warehouse(spark, folder, source=True, log=True)
    with suppress(marts.ChecksFailed):
        refresh(warehouse, _get_recorded_pages(folder), _LABEL, now)
    return marts.read_sector_mart(warehouse.sector_mart)


def checked_incremental_refresh(
    spark: SparkSession,
    folder: str,
    built_as_of: date = SNAPSHOT_TIME.date(),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Report check results, model row counts and total age after a full build and after an incremental refresh."""
    warehouse = create_warehouse(spark, folder, source=True, log=True)
    with suppress(marts.ChecksFailed):
        marts.transform(warehouse, built_as_of)
    full_build_report = _build_report_with_sizes(warehouse)
    with suppress(marts.ChecksFailed):
        refresh(
            warehouse,
            _get_recorded_pages(folder),
            _LABEL,
            datetime.combine(as_of, time()),
            incremental=True,
        )
    return full_build_report.union(_build_report_with_sizes(warehouse))


def refresh_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the projected row counts, drift and funded capital after each pending refresh."""
    runs, records = _read_runs_and_records(spark, folder)
    return upsert.compute_state_after_each_run(
        runs, records, read_source(spark, folder), read_live(spark, folder)
    )
