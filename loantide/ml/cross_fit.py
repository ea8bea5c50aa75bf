"""Out-of-fold predictions of full funding for every loan, and their evaluation metrics."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import clamp_non_negative, indicator
from loantide.ml.funding import FundingModel, fit
from loantide.plans.features import LABEL, get_one_hot_column_names
from loantide.session import checkpoint_rows

NUM_FOLDS = 3

# Loans posted within about this many days have had too little time to become fully funded.
FUNDRAISING_DAYS = 30


def out_of_sample_predictions(
    features: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Split the loans into folds by id, and score each fold with a model fitted on the others."""
    feature_exprs = {
        "size": F.coalesce("log_loan_amount", F.lit(0.0)),
        "newness": F.exp(
            -clamp_non_negative(F.col("days_since_posted")) / FUNDRAISING_DAYS
        ),
        **{
            name: F.col(name)
            for name in (
                *get_one_hot_column_names("sector"),
                *get_one_hot_column_names("country"),
            )
        },
    }
    fold = F.col("fold")
    loans = checkpoint_rows(
        features.withColumns(
            {**feature_exprs, "fold": F.pmod(F.xxhash64("loan_id"), F.lit(num_folds))}
        ).select("loan_id", LABEL, fold, *feature_exprs)
    )
    probability = F.lit(None)
    for fold_id in range(num_folds):
        train_df = loans.filter(fold != fold_id)
        model = fit(
            train_df, list(feature_exprs), tolerance=1e-4
        ) or _fit_base_rate_model(train_df)
        probability = F.when(fold == fold_id, model.probability()).otherwise(
            probability
        )
    return loans.select(
        "loan_id",
        LABEL,
        probability.alias("probability"),
        indicator(probability >= 0.5).alias("predicted"),
    )


def _fit_base_rate_model(loans: DataFrame) -> FundingModel:
    """Fit an intercept-only model to the smoothed funding rate, as a fallback when a class is missing."""
    funded, unfunded = loans.agg(
        F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) == 0)
    ).first()
    return FundingModel(math.log((funded + 1) / (unfunded + 1)), {})


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with ROC AUC, accuracy, Brier score, and the predicted and actual funding rates."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL
    )
    return predictions.agg(
        F.count("*").alias("loans"),
        F.lit(evaluator.evaluate(predictions)).alias("area_under_roc"),
        F.avg(indicator(F.col("predicted") == F.col(LABEL))).alias("accuracy"),
        F.avg(F.pow(F.col("probability") - F.col(LABEL), 2)).alias("brier_score"),
        F.avg("probability").alias("mean_probability"),
        F.avg(LABEL).alias("funded_share"),
    )
