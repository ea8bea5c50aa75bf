"""Queries that profile the feature mart and train models on it."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loantide.ml import cross_fit, funding, segments
from loantide.plans.features import describe_features
from loantide.queries.common import LAST_QUARTER, read_features, create_warehouse

logger = logging.getLogger(__name__)


def feature_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of each numeric feature, split by whether the loan is fully funded."""
    return describe_features(read_features(spark, folder))


def fit_funding_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a logistic regression of full funding on features known at posting time; return its weights."""
    model_table = create_warehouse(spark, folder).funding_model
    funding.save_model(model_table, funding.fit(read_features(spark, folder)))
    return model_table.read().select("term", "weight")


def predict_full_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each live loan's out-of-sample probability of full funding; save and log the evaluation metrics."""
    predictions = cross_fit.out_of_sample_predictions(read_features(spark, folder))
    metrics_table = create_warehouse(spark, folder).table("prediction_quality")
    metrics_table.replace(cross_fit.evaluate_predictions(predictions))
    logger.info("Out-of-sample quality: %s", metrics_table.read().first().asDict())
    return predictions


def backtest_funding_model(
    spark: SparkSession, folder: str, cutoff: datetime = LAST_QUARTER
) -> DataFrame:
    """Train a model on loans posted before ``cutoff`` and evaluate it on each later month."""
    return funding.backtest(read_features(spark, folder), cutoff)


def segment_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Group the portfolio into six segments by loan amount and funded amount."""
    return segments.segment_portfolio(read_features(spark, folder))
