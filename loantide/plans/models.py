"""The staged and enriched models: live loans with business-facing column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import percentage
from loantide.plans.raw_log import live_loans
from loantide.schemas import PII_METADATA

STAGED_VIEW = "staged_loans"
ENRICHED_VIEW = "enriched_loans"

# The funding tiers, and the maximum unfunded share of an 'Almost Funded' loan.
FULLY_FUNDED = "Fully Funded"
ALMOST_FUNDED = "Almost Funded"
NEEDS_FUNDING = "Needs Funding"
ALMOST_FUNDED_SHARE = 0.1


def stage_loans(live_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the staged model from live raw log rows, dropping replication columns not in ``extra_columns``."""
    return live_df.select(
        F.col("id").alias("loan_id"),
        F.col("name").alias("entrepreneur_name", metadata=PII_METADATA),
        F.col("status").alias("loan_status"),
        "funded_amount",
        "loan_amount",
        (F.col("loan_amount") - F.col("funded_amount")).alias("amount_remaining"),
        "activity",
        "sector",
        "country",
        "town",
        "posted_date",
        *extra_columns,
    )


def enrich_loans(staged_df: DataFrame) -> DataFrame:
    """Add the funding tier and percentage after ``amount_remaining``.

    'Fully Funded' requires a remaining amount of exactly zero, so an over-funded loan is 'Needs Funding'.
    """
    loan_amount = F.col("loan_amount")
    amount_remaining = F.col("amount_remaining")
    tier = (
        F.when(amount_remaining == 0, FULLY_FUNDED)
        .when(
            amount_remaining.between(0, loan_amount * ALMOST_FUNDED_SHARE),
            ALMOST_FUNDED,
        )
        .otherwise(NEEDS_FUNDING)
    )
    insert_index = staged_df.columns.index("amount_remaining") + 1
    return staged_df.select(
        *staged_df.columns[:insert_index],
        tier.alias("funding_tier"),
        percentage(F.col("funded_amount"), loan_amount).alias("funding_percentage"),
        *staged_df.columns[insert_index:],
    )


def create_views(log_df: DataFrame) -> None:
    """Register both models as temporary views. They are not materialised and are evaluated on each read."""
    staged_df = stage_loans(live_loans(log_df))
    staged_df.createOrReplaceTempView(STAGED_VIEW)
    enrich_loans(staged_df).createOrReplaceTempView(ENRICHED_VIEW)


def get_pii_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns tagged as PII."""
    return [
        column.name
        for column in df.schema
        if PII_METADATA.items() <= column.metadata.items()
    ]
