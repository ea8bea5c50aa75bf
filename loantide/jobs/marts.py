"""Build the marts from the raw log, update them incrementally, and run data quality checks.

Incremental updates never rescan processed log data. They use a narrow table with the latest version
of each loan, and each mart records the commit of that table it was last synced to. An update applies
only later changes, so rerunning it, or running it after a rebuild, never double-counts a change.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.jobs import JobFailed
from loantide.operators.combine import union_by_name
from loantide.operators.lookup import create_literal_df, materialise_join_side
from loantide.plans.catalog import column_catalog
from loantide.plans.features import build_loan_features
from loantide.plans.history import build_validity_periods
from loantide.plans.models import create_views, enrich_loans, stage_loans
from loantide.plans.portfolio import (
    EXACT_COLUMNS,
    MART_KEY,
    apply_changes_to_totals,
    aggregate_loan_totals,
    sector_mart,
)
from loantide.plans.quality import MODEL_CHECKS, Check, check_report
from loantide.plans.raw_log import (
    VERSION_COLUMNS,
    is_live,
    get_latest_versions,
    live_loans,
    compute_net_changes,
)
from loantide.session import cached
from loantide.sources.table import Table
from loantide.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Tracked columns are those used by the marts and built-in checks. Untracked columns map raw names to staged names.
_TRACKED_COLUMNS = (
    *VERSION_COLUMNS,
    "status",
    "funded_amount",
    "loan_amount",
    "sector",
    "country",
    "posted_date",
)
_UNTRACKED_COLUMNS = {
    "name": "entrepreneur_name",
    "activity": "activity",
    "town": "town",
}


class ChecksFailed(JobFailed):
    """Raised when data quality checks fail. The marts and the check report are still written."""


def read_sector_mart(table: Table) -> DataFrame:
    """Read a stored sector mart without its internal columns."""
    return table.read().drop(*EXACT_COLUMNS)


def write_sector_mart(
    table: Table, totals_df: DataFrame, label: str | None = None, **notes
) -> None:
    """Overwrite ``table`` with the sector mart built from ``totals_df``, sorted by country and sector."""
    table.replace(sector_mart(totals_df).orderBy(*MART_KEY), label, **notes)


def update_latest_versions(warehouse: Warehouse, afresh: bool = False) -> int:
    """Apply newly landed changes to the latest-versions table and return its commit number."""
    log = warehouse.raw_log
    latest_table = warehouse.newest_versions
    current_commit = log.commit()
    base_commit = log.commit(latest_table.commit().notes.get("log_commit", 0))
    if afresh or not latest_table.exists() or not current_commit.extends(base_commit):
        latest_table.replace(
            get_latest_versions(log.read(current_commit).select(*_TRACKED_COLUMNS)),
            log_commit=current_commit.number,
        )
    elif current_commit != base_commit:
        latest_table.append(
            get_latest_versions(
                log.added(base_commit, current_commit).select(*_TRACKED_COLUMNS)
            ),
            log_commit=current_commit.number,
        )
    return latest_table.commit().number


def rebuild_sector_mart(warehouse: Warehouse, tracked: int | None = None) -> None:
    """Rebuild the sector mart from latest-versions commit ``tracked``, or from the full raw log if omitted."""
    write_sector_mart(
        warehouse.sector_mart,
        aggregate_loan_totals(_read_live_loans(warehouse, tracked), MART_KEY),
        tracked=tracked,
    )


def rebuild_feature_mart(
    warehouse: Warehouse, as_of: date, tracked: int | None = None
) -> None:
    """Rebuild the feature mart from latest-versions commit ``tracked`` or the full raw log, with loan ages at ``as_of``."""
    features_df = build_loan_features(_read_live_loans(warehouse, tracked), as_of)
    warehouse.feature_mart.replace(
        features_df, tracked=tracked, as_of=as_of.isoformat(), backfilled=[]
    )


def rebuild_marts(warehouse: Warehouse, as_of: date) -> None:
    """Rebuild both marts from a single scan of the raw log, enabling later incremental updates."""
    tracked = update_latest_versions(warehouse, afresh=True)
    rebuild_sector_mart(warehouse, tracked)
    rebuild_feature_mart(warehouse, as_of, tracked)


def rebuild_history(warehouse: Warehouse) -> None:
    """Rebuild the history table from the full raw log."""
    warehouse.loan_history.replace(build_validity_periods(warehouse.raw_log.read()))


def update_marts(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Incrementally update the existing marts, and advance all loan ages to ``as_of`` if provided.

    A mart is fully rebuilt if it was built directly from the raw log or the log has since been rewritten.
    """
    sector_table = warehouse.sector_mart
    feature_table = warehouse.feature_mart
    if not (sector_table.exists() or feature_table.exists()):
        raise LookupError(
            f"The marts in {warehouse.root} have to be built before they can be updated"
        )
    tracked = update_latest_versions(warehouse)
    with _pending_changes_reader(warehouse) as get_pending_changes:
        if sector_table.exists():
            _update_sector_mart(warehouse, get_pending_changes(sector_table), tracked)
        if feature_table.exists():
            _update_feature_mart(
                warehouse,
                get_pending_changes(feature_table),
                tracked,
                as_of or feature_table.as_of(),
            )


def backfill_feature_month(warehouse: Warehouse, posted_ym: int) -> None:
    """Rebuild the feature mart partition for one posting month, such as 202606, leaving the others unchanged."""
    mart = warehouse.feature_mart
    features_df = build_loan_features(_read_live_loans(warehouse), mart.as_of())
    mart.replace_partitions(
        features_df,
        [posted_ym],
        backfilled=sorted({*mart.commit().notes["backfilled"], posted_ym}),
    )


def transform(
    warehouse: Warehouse,
    as_of: date,
    checks: Sequence[Check] = MODEL_CHECKS,
    incremental: bool = False,
) -> None:
    """Build both views and both marts, run the checks, write the report, and raise if any check failed.

    An ``incremental`` run updates the marts if both exist. The checks always cover every loan.
    """
    create_views(warehouse.raw_log.read())
    if (
        incremental
        and warehouse.sector_mart.exists()
        and warehouse.feature_mart.exists()
    ):
        update_marts(warehouse, as_of)
    else:
        rebuild_marts(warehouse, as_of)
    report_df = check_report(
        _get_models_to_check(warehouse, checks), checks, within={"staged": "enriched"}
    )
    results = [row.asDict() for row in report_df.collect()]
    failed_checks = [
        "{check_name} on {model}.{column_name}".format(**row)
        for row in results
        if not row["passed"]
    ]
    run_columns = {
        "as_of": F.lit(as_of),
        "run_status": F.lit("failed" if failed_checks else "passed"),
    }
    warehouse.check_report.replace(
        create_literal_df(warehouse.spark, results, report_df.schema).withColumns(
            run_columns
        )
    )
    if failed_checks:
        logger.error("Data checks failed: %s", ", ".join(failed_checks))
        raise ChecksFailed(", ".join(failed_checks))


def get_model_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return each model's row count (loan count for the raw log) and the feature mart's total loan age after a transform."""
    latest_df = warehouse.newest_versions.resolved()
    row_count = F.count("*").alias("model_rows")
    live_count = F.count_if(is_live())
    loan_counts_df = latest_df.agg(
        F.count("*").alias("raw"),
        live_count.alias("staged"),
        live_count.alias("enriched"),
    )
    total_age = F.zeroifnull(F.sum("days_since_posted")).alias("total_age_days")
    return union_by_name(
        loan_counts_df.unpivot([], loan_counts_df.columns, "model", "model_rows"),
        warehouse.sector_mart.read().agg(
            F.lit("sector_mart").alias("model"), row_count
        ),
        warehouse.feature_mart.read().agg(
            F.lit("feature_mart").alias("model"), row_count, total_age
        ),
    )


def publish_catalog(
    warehouse: Warehouse, checks: Sequence[Check] = MODEL_CHECKS
) -> None:
    """Write the column catalog for the raw log, both views and both stored marts."""
    log_df = warehouse.raw_log.read()
    with cached(stage_loans(live_loans(log_df))) as staged_df:
        models = {
            "raw": log_df.dropDuplicates(["id", "_version", "topic_partition"]).drop(
                "topic_partition", "posted_ym"
            ),
            "staged": staged_df,
            "enriched": enrich_loans(staged_df),
            "sector_mart": read_sector_mart(warehouse.sector_mart),
            "feature_mart": warehouse.feature_mart.read().drop("posted_ym"),
        }
        warehouse.column_catalog.replace(column_catalog(models, checks))


def register_temp_views(warehouse: Warehouse) -> None:
    """Register source_loans, raw_log, both model views and any existing marts as temporary views."""
    log_df = warehouse.raw_log.read()
    log_df.createOrReplaceTempView("raw_log")
    create_views(log_df)
    warehouse.source.read().createOrReplaceTempView("source_loans")
    if warehouse.sector_mart.exists():
        read_sector_mart(warehouse.sector_mart).createOrReplaceTempView("sector_mart")
    if warehouse.feature_mart.exists():
        warehouse.feature_mart.read().createOrReplaceTempView("feature_mart")


def _read_live_loans(warehouse: Warehouse, tracked: int | None = None) -> DataFrame:
    latest_table = warehouse.newest_versions
    return (
        live_loans(warehouse.raw_log.read())
        if tracked is None
        else latest_table.read(latest_table.commit(tracked))
    )


def _get_models_to_check(
    warehouse: Warehouse, checks: Sequence[Check]
) -> dict[str, DataFrame]:
    """Return the models by name. Views use the latest-versions table unless a check needs a column only in the raw log."""
    if any(
        name in _UNTRACKED_COLUMNS.values()
        for check in checks
        for name in check.columns
    ):
        live_df = _read_live_loans(warehouse)
    else:
        live_df = warehouse.newest_versions.read().withColumns(
            dict.fromkeys(_UNTRACKED_COLUMNS, F.lit(None).cast("string"))
        )
    return {
        "raw": warehouse.raw_log.read(),
        "staged": stage_loans(live_df),
        "enriched": enrich_loans(stage_loans(live_df)),
        "sector_mart": warehouse.sector_mart.read(),
        "feature_mart": warehouse.feature_mart.read(),
    }


@contextmanager
def _pending_changes_reader(
    warehouse: Warehouse,
) -> Iterator[Callable[[Table], DataFrame | None]]:
    """Yield a function returning a mart's pending net changes, or None if unknown. Results are cached per commit."""
    latest_table = warehouse.newest_versions
    current_commit = latest_table.commit()
    with ExitStack() as stack:

        @cache
        def get_changes_since(tracked: int | None) -> DataFrame | None:
            if tracked is None:
                return None
            base_commit = latest_table.commit(
                tracked + 1
                if tracked == current_commit.notes.get("compacted")
                else tracked
            )
            if not current_commit.extends(base_commit):
                return None
            changes_df = compute_net_changes(
                latest_table.stored(base_commit),
                latest_table.added(base_commit, current_commit),
            )
            return stack.enter_context(cached(changes_df.drop("status")))

        yield lambda mart: get_changes_since(mart.commit().notes.get("tracked"))


def _update_sector_mart(
    warehouse: Warehouse, changes_df: DataFrame | None, tracked: int
) -> None:
    """Subtract changed loans from their previous group totals and add them to their new ones."""
    mart = warehouse.sector_mart
    if changes_df is None:
        rebuild_sector_mart(warehouse, tracked)
    else:
        write_sector_mart(
            mart, apply_changes_to_totals(mart.read(), changes_df), tracked=tracked
        )


def _update_feature_mart(
    warehouse: Warehouse, changes_df: DataFrame | None, tracked: int, as_of: date
) -> None:
    """Overwrite only the old and new month partitions of changed loans, plus backfilled ones that may contain them."""
    mart = warehouse.feature_mart
    if changes_df is None:
        rebuild_feature_mart(warehouse, as_of, tracked)
        return
    affected_partitions = (
        changes_df.filter(is_live())
        .select(mart.partitioning.value)
        .distinct()
        .collect()
    )
    months = {
        *(month for month, in affected_partitions),
        *mart.commit().notes["backfilled"],
    }
    new_versions_df = changes_df.filter(F.col("sign") == 1)
    changed_ids_df = materialise_join_side(
        new_versions_df.select(F.col("id").alias("loan_id"))
    )
    unchanged_df = mart.stored(partitions=months).join(
        changed_ids_df, "loan_id", "left_anti"
    )
    merged_df = union_by_name(
        build_loan_features(new_versions_df.filter(is_live()), as_of), unchanged_df
    )
    mart.replace_partitions(
        merged_df, months, tracked=tracked, as_of=as_of.isoformat(), backfilled=[]
    )
