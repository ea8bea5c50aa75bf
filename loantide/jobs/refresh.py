"""Scheduled end-to-end refresh, from API ingestion to mart validation."""

from __future__ import annotations

from datetime import datetime, timezone

from loantide.jobs import JobFailed
from loantide.jobs.ingest import IngestSummary, ingest
from loantide.jobs.marts import transform
from loantide.jobs.replication import land_topic, publish_outbox
from loantide.sources.pages import PageSource
from loantide.warehouse import Warehouse


class IngestFailed(JobFailed):
    """Raised when a page still fails after three attempts. The run's earlier pages have been applied."""


def refresh(
    warehouse: Warehouse,
    source: PageSource,
    label: str,
    now: datetime | None = None,
    stop_on_failed_run: bool = False,
    incremental: bool = False,
) -> IngestSummary:
    """Ingest pages, publish and land the changes, rebuild both marts and run the data quality checks.

    An error in one stage stops the downstream stages; failed checks raise ``ChecksFailed``. ``label``
    identifies this batch of pages. Each stage consumes the completed output of the previous one, so after
    an interruption any later refresh, with the same or a new label, completes the work exactly once.

    An ``incremental`` refresh updates existing marts instead of rebuilding them. It produces the
    same marts, loan ages and check report as a full refresh.
    """
    now = now or datetime.now(timezone.utc)
    summary = ingest(warehouse, source, label)
    if summary.failed_runs and stop_on_failed_run:
        raise IngestFailed(f"{summary.failed_runs} runs failed")
    publish_outbox(warehouse, now)
    land_topic(warehouse)
    transform(warehouse, now.date(), incremental=incremental)
    return summary
