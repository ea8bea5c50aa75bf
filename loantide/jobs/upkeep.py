"""Table maintenance jobs. Pause the streams while these run, as each table supports only one writer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from loantide.jobs import JobFailed
from loantide.jobs.replication import OutOfSync
from loantide.plans.raw_log import (
    get_latest_versions,
    get_unexpired_versions,
    redact_deleted_names,
)
from loantide.plans.reconcile import build_corrections, find_row_differences
from loantide.streaming import changes, monitoring, portfolio
from loantide.warehouse import Warehouse


class ErasureIncomplete(JobFailed):
    """Raised when names have been redacted from the log but remain in files from earlier runs."""


def compact(warehouse: Warehouse) -> None:
    """Compact the raw log to the latest version of each loan. Live loans are unaffected."""
    warehouse.raw_log.replace(get_latest_versions(warehouse.raw_log.read()))


def compact_keyed_tables(warehouse: Warehouse) -> None:
    """Drop superseded rows from the source table, ``newest_versions`` and the tables maintained by streams."""
    streaming_tables = (
        table
        for module in (changes, monitoring, portfolio)
        for table in module.keyed_tables(warehouse)
    )
    for table in (warehouse.source, warehouse.newest_versions, *streaming_tables):
        table.compact()


def erase_deleted_borrowers(warehouse: Warehouse) -> None:
    """Rewrite the raw log with the borrower names of deleted loans redacted. Live loans are unaffected.

    Replaced files written by this run are deleted. Older and adopted files must be deleted manually,
    so the job keeps failing and listing them until they are removed.
    """
    log = warehouse.raw_log
    current_commit = log.commit()
    if current_commit.notes.get("erased_in") != current_commit.number:
        log.replace(
            redact_deleted_names(log.read()), erased_in=current_commit.number + 1
        )
    log.discard_own_replaced()
    if stale_folders := log.replaced_folders():
        raise ErasureIncomplete(
            f"Remove these once no job is reading them: {', '.join(stale_folders)}"
        )


def expire_superseded_versions(warehouse: Warehouse, cutoff: datetime) -> None:
    """Drop superseded versions that arrived before ``cutoff``. Live loans are unaffected."""
    warehouse.raw_log.replace(get_unexpired_versions(warehouse.raw_log.read(), cutoff))


def repair_raw_log(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Append corrections that reconcile the log with the source, verify the result and return the corrections."""
    source = warehouse.source.read()
    log = warehouse.raw_log
    log.append(build_corrections(source, log.read(), now))
    if not find_row_differences(source, log.read()).isEmpty():
        raise OutOfSync("Loans still differ after the repair")
    return log.written_as()
