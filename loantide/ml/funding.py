"""Logistic regression models that predict full funding of a loan from features known at posting time."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.times import timestamp_literal, year_month
from loantide.operators.lookup import create_literal_df
from loantide.plans.features import LABEL, get_one_hot_column_names
from loantide.schemas import BOOLEAN, DOUBLE, TEXT, struct
from loantide.session import cached, checkpoint_rows
from loantide.sources.table import Table

logger = logging.getLogger(__name__)

# To avoid label leakage, none of these is derived from the funded amount or the status.
FEATURE_COLUMNS = (
    "log_loan_amount",
    *get_one_hot_column_names("sector"),
    *get_one_hot_column_names("country"),
    "posted_month",
    "posted_day_of_week",
)

# L2 penalty: training minimises the mean log loss plus this multiple of the sum of squared weights.
REG_PARAM = 0.0005
MAX_ITERATIONS = 200

INTERCEPT = "intercept"
_MODEL_SCHEMA = struct(term=TEXT, weight=DOUBLE, converged=BOOLEAN)


@dataclass(frozen=True)
class FundingModel:
    """A logistic regression model that scores with a column expression, in both batch and streaming queries."""

    intercept: float
    weights: Mapping[str, float]
    converged: bool = True

    def margin(self) -> Column:
        """Return the log-odds of full funding, or null if any feature is null."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Return the probability of full funding, or null if any feature is null."""
        return 1 / (1 + F.exp(-self.margin()))


def fit(
    features: DataFrame,
    feature_cols: Sequence[str] = FEATURE_COLUMNS,
    tolerance: float = 1e-8,
) -> FundingModel | None:
    """Fit on the loans with no missing ``feature_cols``. Return None unless both classes are present.

    Loans with identical features and label are first aggregated into one weighted row, so each
    iteration processes far fewer rows than there are loans.
    """
    train_df = (
        features.dropna(subset=list(feature_cols)).groupBy(*feature_cols, LABEL).count()
    )
    vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in feature_cols))
    )
    with cached(train_df):
        if train_df.select(LABEL).distinct().count() < 2:
            return None
        fitted = LogisticRegression(
            labelCol=LABEL,
            weightCol="count",
            regParam=2 * REG_PARAM,
            standardization=False,
            tol=tolerance,
            maxIter=MAX_ITERATIONS,
        ).fit(train_df.withColumn("features", vector))
    iterations = fitted.summary.totalIterations
    converged = iterations < MAX_ITERATIONS
    level = logging.INFO if converged else logging.WARNING
    logger.log(
        level, "Funding model after %d iterations: converged=%s", iterations, converged
    )
    return FundingModel(
        fitted.intercept,
        dict(zip(feature_cols, fitted.coefficients.toArray().tolist())),
        converged,
    )


def save_model(table: Table, model: FundingModel | None) -> None:
    """Save a model as one row per term, with its convergence flag. Write an empty table if ``model`` is None."""
    terms = {INTERCEPT: model.intercept, **model.weights} if model else {}
    rows = [
        {"term": term, "weight": weight, "converged": model.converged}
        for term, weight in terms.items()
    ]
    table.replace(create_literal_df(table.spark, rows, _MODEL_SCHEMA))


def load(table: Table) -> FundingModel | None:
    """Load the model written by :func:`save_model`, or return None if the table is empty."""
    rows = sorted(table.read().collect())
    weights = {row.term: row.weight for row in rows}
    return (
        FundingModel(weights.pop(INTERCEPT), weights, rows[0].converged)
        if rows
        else None
    )


def backtest(features: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit on the loans posted before ``cutoff`` and return monthly evaluation metrics for the rest."""
    loans = checkpoint_rows(
        features.select(*FEATURE_COLUMNS, LABEL, "posted_date").dropna()
    )
    is_train = F.col("posted_date") < timestamp_literal(cutoff)
    model = fit(loans.filter(is_train))
    test_df = loans.filter(~is_train & F.lit(model is not None))
    model = model or FundingModel(math.nan, {})
    label = F.col(LABEL)
    # Compute ln(1 + e^x) in a numerically stable form to avoid overflow.
    neg_signed_margin = F.when(label == 1, -model.margin()).otherwise(model.margin())
    loss = F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(neg_signed_margin))
    )
    return test_df.groupBy(year_month("posted_date").alias("posted_ym")).agg(
        F.count("*").alias("loans"),
        F.sum(label).alias("fully_funded"),
        F.avg(model.probability()).alias("mean_probability"),
        F.avg(loss).alias("log_loss"),
        F.avg(F.pow(model.probability() - label, 2)).alias("brier_score"),
    )
