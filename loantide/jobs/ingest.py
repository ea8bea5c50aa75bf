"""Ingest API pages into the source table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.operators.lookup import materialise_join_side
from loantide.plans import pages
from loantide.plans.upsert import get_first_and_last_records, build_upserted_rows
from loantide.session import cached, checkpoint_rows
from loantide.sources.pages import PageSource
from loantide.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestSummary:
    """Totals across all runs of one ingest. Per-run results are in the ``ingest_runs`` table."""

    records_ingested: int
    pages_rejected: int
    failed_runs: int


def ingest(warehouse: Warehouse, source: PageSource, label: str) -> IngestSummary:
    """Upsert the accepted pages into the source table and quarantine the rejected ones.

    New rows are written to the outbox first and then applied in a single commit, so pages are
    applied atomically and every change is published. A failed run keeps the pages read before the failure.
    """
    _apply_outbox(warehouse)
    if not warehouse.outbox.has(label):
        with cached(
            pages.select_page_responses(
                pages.parse_responses(source.responses(warehouse.spark))
            )
        ) as responses_df:
            pages_df = _read_pages_and_report(warehouse, responses_df, label)
            warehouse.quarantine.append(pages.get_rejected_pages(pages_df), label)
            with cached(
                get_first_and_last_records(pages.get_accepted_records(pages_df))
            ) as incoming_df:
                existing_df = warehouse.source.read(ids=incoming_df.select("id"))
                warehouse.outbox.append(
                    build_upserted_rows(existing_df, incoming_df), label
                )
        _apply_outbox(warehouse)
    return _summarise_ingest(warehouse, label)


def read_pages(warehouse: Warehouse, source: PageSource, label: str) -> DataFrame:
    """Return the pages an ingest would read, without their records, and report failed runs."""
    responses_df = pages.select_page_responses(
        pages.parse_responses(source.responses(warehouse.spark))
    )
    pages_df = _read_pages_and_report(
        warehouse, checkpoint_rows(responses_df.drop("loans", "body")), label
    )
    _summarise_ingest(warehouse, label)
    return pages_df


def validate_pages(warehouse: Warehouse, source: PageSource, label: str) -> DataFrame:
    """Return validation results for all responses with records, even those an ingest would skip, and quarantine rejects."""
    parsed_df = pages.deduplicate_responses(
        pages.parse_responses(source.responses(warehouse.spark))
    )
    parsed_df = checkpoint_rows(parsed_df.drop("loans"))
    warehouse.quarantine.append(pages.get_rejected_pages(parsed_df), label)
    return pages.page_verdicts(parsed_df)


def _read_pages_and_report(
    warehouse: Warehouse, responses_df: DataFrame, label: str
) -> DataFrame:
    stop_pages_df = materialise_join_side(pages.find_stop_pages(responses_df))
    warehouse.ingest_runs.append(
        pages.compute_run_totals(responses_df, stop_pages_df), label
    )
    return pages.get_pages_read(responses_df, stop_pages_df)


def _apply_outbox(warehouse: Warehouse) -> None:
    for label in warehouse.source.labels_pending_from(warehouse.outbox):
        warehouse.source.append(warehouse.outbox.written_as(label).drop("op"), label)


def _summarise_ingest(warehouse: Warehouse, label: str) -> IngestSummary:
    totals_df = warehouse.ingest_runs.written_as(label).agg(
        F.zeroifnull(F.sum("records_ingested")),
        F.zeroifnull(F.sum("pages_rejected")),
        F.count_if(F.col("outcome") == "failed"),
    )
    summary = IngestSummary(*totals_df.first())
    logger.log(
        logging.WARNING if summary.failed_runs else logging.INFO,
        "Pages %s: %s",
        label,
        summary,
    )
    return summary
