"""Per-loan features for machine learning. The borrower's name is excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import indicator, percentage, round_half_even
from loantide.operators.median import summarise_with_median
from loantide.session import checkpoint_rows

LABEL = "target_is_fully_funded"

# Values to one-hot encode for each categorical column.
ONE_HOT_CATEGORIES = {
    "sector": ("Agriculture", "Retail", "Services", "Food"),
    "country": ("Rwanda", "Kenya"),
}

NUMERIC_FEATURES = (
    "loan_amount",
    "funded_amount",
    "amount_remaining",
    "funding_ratio",
    "log_loan_amount",
    "log_funded_amount",
    "days_since_posted",
)


def get_one_hot_column_names(category: str) -> list[str]:
    """Return the one-hot column names for 'sector' or 'country'."""
    return [f"is_{category}_{value.lower()}" for value in ONE_HOT_CATEGORIES[category]]


def days_since_posted(as_of: date) -> Column:
    """Return the number of calendar days from a loan's posting to ``as_of``."""
    return F.datediff(F.lit(as_of), "posted_date")


def build_loan_features(
    live_loans: DataFrame, as_of: date, *extra_cols: str
) -> DataFrame:
    """Build feature mart rows from live raw log rows, passing through ``extra_cols``."""
    loan_amount = F.col("loan_amount")
    funded_amount = F.col("funded_amount")

    def one_hot_encode(category: str) -> list[Column]:
        pairs = zip(get_one_hot_column_names(category), ONE_HOT_CATEGORIES[category])
        return [
            F.col(category),
            *(indicator(F.col(category) == value).alias(name) for name, value in pairs),
        ]

    return live_loans.select(
        F.col("id").alias("loan_id"),
        loan_amount,
        funded_amount,
        (loan_amount - funded_amount).alias("amount_remaining"),
        percentage(funded_amount, loan_amount).alias("funding_percentage"),
        round_half_even(F.try_divide(funded_amount, loan_amount), 4).alias(
            "funding_ratio"
        ),
        round_half_even(F.log10(loan_amount + 1), 4).alias("log_loan_amount"),
        round_half_even(F.log10(funded_amount + 1), 4).alias("log_funded_amount"),
        *one_hot_encode("sector"),
        *one_hot_encode("country"),
        "posted_date",
        F.month("posted_date").alias("posted_month"),
        (F.weekday("posted_date") + 1).alias("posted_day_of_week"),
        days_since_posted(as_of).alias("days_since_posted"),
        indicator(funded_amount >= loan_amount).alias(LABEL),
        *extra_cols,
    )


def describe_features(features: DataFrame) -> DataFrame:
    """Compute exact statistics for each numeric feature, grouped by whether the loan is fully funded."""
    numeric_df = checkpoint_rows(
        features.select(
            LABEL, *(F.col(name).cast("double") for name in NUMERIC_FEATURES)
        )
    )
    summary = summarise_with_median(
        numeric_df.unpivot(LABEL, list(NUMERIC_FEATURES), "feature", "value"),
        ["feature", LABEL],
        "value",
        F.count("value").alias("filled"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("stddev_value"),
    )
    return summary.select(
        "feature",
        LABEL,
        "filled",
        "missing",
        "min_value",
        "max_value",
        "mean_value",
        F.col("median").alias("median_value"),
        "stddev_value",
    )
