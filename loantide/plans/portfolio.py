"""Portfolio funding metrics: the sector mart and the business dashboard.

All metrics are derived from *totals*: counts and integer cents per group. Totals can be added
and subtracted without rounding error, so an incrementally updated mart matches a full rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import (
    indicator,
    from_hundredths,
    to_hundredths,
    percentage,
    round_half_even,
)
from loantide.operators.combine import union_by_name
from loantide.operators.ranking import top_n_by_score
from loantide.plans.raw_log import is_live

MART_KEY = ("country", "sector")
DEFAULT_TOP_N = 8

# Stored with the sector mart because doubles lose cent precision at about 90 trillion.
EXACT_COLUMNS = ("loan_cents", "funded_cents")


def aggregate_loan_totals(
    live_df: DataFrame, group_columns: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Aggregate live loans into totals by ``group_columns``, optionally weighting each loan by ``weight``."""
    funding_rate = percentage(F.col("funded_amount"), F.col("loan_amount"))
    measures = {
        "total_loans": F.lit(1),
        "loan_cents": to_hundredths(F.col("loan_amount")),
        "funded_cents": to_hundredths(F.col("funded_amount")),
        "rated_loans": indicator(funding_rate.isNotNull()),
        "rate_hundredths": to_hundredths(funding_rate),
    }
    return live_df.groupBy(*group_columns).agg(
        *(
            F.sum(value if weight is None else value * weight).alias(name)
            for name, value in measures.items()
        )
    )


def apply_changes_to_totals(
    totals_df: DataFrame | None, changes_df: DataFrame
) -> DataFrame:
    """Apply net changes to the totals by country and sector, dropping groups with no remaining loans."""
    result_df = aggregate_loan_totals(
        changes_df.filter(is_live()), MART_KEY, F.col("sign")
    )
    if totals_df is not None:
        measures = [
            name
            for name in result_df.drop(*MART_KEY).columns
            if name in totals_df.columns
        ]
        result_df = (
            union_by_name(totals_df, result_df)
            .groupBy(*MART_KEY)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
    return result_df.filter(F.col("total_loans") > 0)


def sector_mart(totals_df: DataFrame) -> DataFrame:
    """Return funding metrics per country and sector. The funding rate is a ratio of sums."""
    loan_volume = from_hundredths(F.col("loan_cents"))
    funded_volume = from_hundredths(F.col("funded_cents"))
    return totals_df.select(
        *MART_KEY,
        "total_loans",
        loan_volume.alias("total_loan_volume"),
        funded_volume.alias("total_funded_volume"),
        from_hundredths(F.col("loan_cents") - F.col("funded_cents")).alias(
            "total_funding_gap"
        ),
        percentage(funded_volume, loan_volume).alias("funding_rate_percentage"),
        *EXACT_COLUMNS,
    )


def compute_kpis(totals_df: DataFrame) -> DataFrame:
    """Compute the total funded amount, the unweighted mean funding percentage and the loan count."""
    mean_rate = F.try_divide(
        from_hundredths(F.sum("rate_hundredths")), F.sum("rated_loans")
    )
    return totals_df.agg(
        from_hundredths(F.zeroifnull(F.sum("funded_cents"))).alias("total_funded"),
        round_half_even(mean_rate, 2).alias("avg_funding_rate"),
        F.zeroifnull(F.sum("total_loans")).alias("total_entrepreneurs"),
    )


def get_top_funded(
    totals_df: DataFrame, dimension: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` sectors or countries by total funded amount."""
    funded_df = totals_df.groupBy(dimension).agg(F.sum("funded_cents").alias("cents"))
    return top_n_by_score(funded_df, dimension, "cents", top_n).select(
        dimension, from_hundredths(F.col("cents")).alias("total_funded"), "place"
    )


def build_dashboard_panels(totals_df: DataFrame) -> DataFrame:
    """Build all five panels of the business dashboard as one long-format table."""
    kpis_df = compute_kpis(totals_df)
    kpi_panels_df = kpis_df.unpivot([], kpis_df.columns, "panel", "value").withColumn(
        "place", F.lit(1)
    )
    ranking_dfs = (
        get_top_funded(totals_df, dimension)
        .toDF("label", "value", "place")
        .withColumn("panel", F.lit(panel))
        for panel, dimension in (
            ("top_sectors", "sector"),
            ("top_countries", "country"),
        )
    )
    return union_by_name(kpi_panels_df, *ranking_dfs).select(
        "panel", "place", "label", "value"
    )
