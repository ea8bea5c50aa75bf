"""Queries over live loans: the staged and enriched views, the sector and feature marts, and the business dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loantide.jobs import marts, replication
from loantide.plans import models, portfolio
from loantide.plans.raw_log import live_loans
from loantide.queries.common import (
    REPORT_DATE,
    read_live,
    read_log,
    read_messages,
    create_warehouse,
)
from loantide.warehouse import Warehouse

OPEN_AMOUNTS_BY_STATUS = f"""
    SELECT loan_status, funding_tier, count(*) AS loans, count(DISTINCT country) AS countries,
           sum(loan_amount::DECIMAL(15, 2) - funded_amount::DECIMAL(15, 2))::DOUBLE AS total_remaining
    FROM {models.ENRICHED_VIEW}
    GROUP BY loan_status, funding_tier
"""

STATUS_AGAINST_LAST_CHANGE = """
    WITH landed AS (
        SELECT id, count(*) AS versions, max_by(_op, _version) AS last_op,
               max_by(source_updated_at, _version) AS last_update
        FROM (SELECT DISTINCT id, _version, _op, source_updated_at FROM raw_log)
        GROUP BY id
    )
    SELECT source_loans.id IS NOT NULL AS in_source, coalesce(status, '') AS source_status,
           coalesce(last_op, 'none') AS last_op, count(*) AS loans, coalesce(sum(versions), 0) AS versions,
           max(updated_at) AS newest_source_update, max(last_update) AS newest_landed_update
    FROM source_loans FULL JOIN landed ON source_loans.id = landed.id
    GROUP BY ALL
"""


def _land_backlog(warehouse: Warehouse, folder: str) -> None:
    replication.land(warehouse, read_messages(warehouse.spark, folder), "backlog")


def staged_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the ``staged_loans`` view: the latest live row per loan, with business column names."""
    models.create_views(read_log(spark, folder))
    return spark.table(models.STAGED_VIEW)


def enriched_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the ``enriched_loans`` view: live loans with their funding tier and percentage."""
    models.create_views(read_log(spark, folder))
    return spark.table(models.ENRICHED_VIEW)


def model_views_sql(
    spark: SparkSession, folder: str, sql: str = OPEN_AMOUNTS_BY_STATUS
) -> DataFrame:
    """Run ``sql`` on the staged and enriched views. Defaults to loan counts and open amounts by status and tier."""
    models.create_views(read_log(spark, folder))
    return spark.sql(sql)


def source_and_log_sql(
    spark: SparkSession, folder: str, sql: str = STATUS_AGAINST_LAST_CHANGE
) -> DataFrame:
    """Run ``sql`` on source_loans, raw_log and both views. Defaults to comparing status with the latest change."""
    marts.register_temp_views(create_warehouse(spark, folder, source=True, log=True))
    return spark.sql(sql)


def build_column_catalog(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Catalog the lineage, PII tag, checks and completeness of each column in the raw log and the four models."""
    warehouse = create_warehouse(spark, folder, log=True)
    marts.rebuild_marts(warehouse, as_of)
    marts.publish_catalog(warehouse)
    return warehouse.column_catalog.read()


def build_sector_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sector mart: loan counts, volumes and funding rate per country and sector."""
    warehouse = create_warehouse(spark, folder, log=True)
    marts.rebuild_sector_mart(warehouse)
    return marts.read_sector_mart(warehouse.sector_mart)


def build_feature_mart(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the feature mart: scaled amounts, category flags, calendar features and the funding label per loan."""
    warehouse = create_warehouse(spark, folder, log=True)
    marts.rebuild_feature_mart(warehouse, as_of)
    return warehouse.feature_mart.read().drop("posted_ym")


def changes_to_sector_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sector mart from the change topic alone, quarantining invalid messages."""
    warehouse = create_warehouse(spark, folder)
    with replication.sifted(
        warehouse.rejects, read_messages(spark, folder), "backlog"
    ) as changes:
        marts.write_sector_mart(
            warehouse.sector_mart,
            portfolio.aggregate_loan_totals(live_loans(changes), portfolio.MART_KEY),
        )
    return marts.read_sector_mart(warehouse.sector_mart)


def incremental_sector_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sector mart from the raw log, then update it incrementally from the message backlog."""
    warehouse = create_warehouse(spark, folder, log=True)
    marts.rebuild_sector_mart(warehouse, marts.update_latest_versions(warehouse))
    _land_backlog(warehouse, folder)
    marts.update_marts(warehouse)
    return marts.read_sector_mart(warehouse.sector_mart)


def incremental_feature_mart(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the feature mart from the raw log, then merge in the message backlog."""
    warehouse = create_warehouse(spark, folder, log=True)
    marts.rebuild_feature_mart(
        warehouse, as_of, marts.update_latest_versions(warehouse)
    )
    _land_backlog(warehouse, folder)
    marts.update_marts(warehouse)
    return warehouse.feature_mart.read().drop("posted_ym")


def backfill_feature_month(
    spark: SparkSession, folder: str, posted_ym: int = 202606, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the feature mart after landing the message backlog and backfilling one posting month."""
    warehouse = create_warehouse(spark, folder, log=True)
    marts.rebuild_feature_mart(warehouse, as_of)
    _land_backlog(warehouse, folder)
    marts.backfill_feature_month(warehouse, posted_ym)
    return warehouse.feature_mart.read()


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return total funded capital, the average funding rate and the number of entrepreneurs supported."""
    return portfolio.compute_kpis(
        portfolio.aggregate_loan_totals(read_live(spark, folder))
    )


def top_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top eight sectors by funded capital."""
    return portfolio.get_top_funded(
        portfolio.aggregate_loan_totals(read_live(spark, folder), ["sector"]), "sector"
    )


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top eight countries by funded capital."""
    return portfolio.get_top_funded(
        portfolio.aggregate_loan_totals(read_live(spark, folder), ["country"]),
        "country",
    )
