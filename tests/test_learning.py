"""Tests comparing the ML models with NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from loantide.ml import cross_fit, funding, segments
from loantide.plans.features import LABEL, build_loan_features
from loantide.queries import learning, streams
from loantide.queries.catalog import get_expected_sql
from loantide.queries.common import LAST_QUARTER, REPORT_DATE
from loantide.schemas import DOUBLE, LONG, RAW_LOG, struct
from tests.compare import run_sql
from tests.rows import make_df, table, version


@pytest.fixture
def mart(folder) -> pd.DataFrame:
    return run_sql(get_expected_sql("build_feature_mart"), folder).to_pandas()


def build_features(spark, *amounts):
    loans = (
        version(loan_id, 1, loan_amount=requested, funded_amount=funded)
        for loan_id, (requested, funded) in enumerate(amounts)
    )
    return build_loan_features(make_df(spark, RAW_LOG, *loans), REPORT_DATE)


def build_design_matrix(loans: pd.DataFrame) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(loans)), loans[list(funding.FEATURE_COLUMNS)].to_numpy(float)]
    )


def predict_probabilities(loans: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-build_design_matrix(loans) @ weights))


def fit_reference_weights(loans: pd.DataFrame) -> np.ndarray:
    """Fit L2-regularised logistic regression weights using Newton's method."""
    loans = loans.dropna(subset="log_loan_amount")
    x = build_design_matrix(loans)
    weights = np.zeros(10)
    ridge = np.diag([0] + [0.001] * 9)
    for _ in range(30):
        p = predict_probabilities(loans, weights)
        gradient = x.T @ (p - loans[LABEL].to_numpy()) / len(x) + ridge @ weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + ridge, gradient)
    return weights


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_fitted_weights_match_reference(spark, folder, mart):
    expected = dict(
        zip(["intercept", *funding.FEATURE_COLUMNS], fit_reference_weights(mart))
    )
    assert dict(learning.fit_funding_model(spark, folder).collect()) == pytest.approx(
        expected, rel=1e-3, abs=1e-5
    )


def test_backtest_trains_on_older_loans_and_scores_newer_loans(spark, folder, mart):
    is_train = mart.posted_date < LAST_QUARTER
    holdout = mart[~is_train].dropna(subset="log_loan_amount")
    p = predict_probabilities(holdout, fit_reference_weights(mart[is_train]))
    label = holdout[LABEL]
    log_loss = -np.log(np.where(label, p, 1 - p))
    scored = pd.DataFrame(
        {"label": label, "p": p, "loss": log_loss, "miss": (p - label) ** 2}
    )
    by_month = scored.groupby(
        holdout.posted_date.dt.year * 100 + holdout.posted_date.dt.month
    )
    expected = [
        [month, len(rows), rows.label.sum(), *rows[["p", "loss", "miss"]].mean()]
        for month, rows in by_month
    ]
    actual = np.array(sorted(learning.backtest_funding_model(spark, folder).collect()))
    assert np.array_equal(actual[:, :3], np.array(expected)[:, :3])
    assert actual == pytest.approx(np.array(expected), rel=1e-3)


def test_stream_scores_fundraising_loans(spark, folder, mart):
    loans_sql = f"FROM ({get_expected_sql('latest_messages')}) WHERE is_deleted = 0 AND status = 'fundraising'"
    sql = f"WITH loans AS ({loans_sql}) SELECT f.*, _version FROM ({get_expected_sql('features_of_loans')}) f, loans"
    fundraising = run_sql(f"{sql} WHERE id = loan_id ORDER BY id", folder).to_pandas()
    actual = streams.stream_score_loans(spark, folder).orderBy("loan_id").toPandas()
    assert np.array_equal(
        actual[["loan_id", "_version"]], fundraising[["loan_id", "_version"]]
    )
    expected = predict_probabilities(fundraising, fit_reference_weights(mart))
    assert actual.probability.to_numpy() == pytest.approx(
        expected, rel=1e-3, nan_ok=True
    )


def test_single_class_training_data_produces_no_model(spark, warehouse):
    all_funded_df = build_features(spark, (100, 100), (50, 60), (-5, -9))
    funding.save_model(warehouse.funding_model, funding.fit(all_funded_df))
    assert funding.load(warehouse.funding_model) is None
    assert funding.backtest(all_funded_df, LAST_QUARTER).isEmpty()
    assert all(
        0 < row.probability < 1
        for row in cross_fit.out_of_sample_predictions(all_funded_df).collect()
    )


def test_fit_reports_non_convergence_at_max_iterations(spark, warehouse, monkeypatch):
    features_df = build_features(spark, (10, 10), (20, 0), (30, 30), (900, 0), (800, 0))
    assert funding.fit(features_df).converged
    monkeypatch.setattr(funding, "MAX_ITERATIONS", 1)
    model = funding.fit(features_df)
    funding.save_model(warehouse.funding_model, model)
    assert not model.converged and funding.load(warehouse.funding_model) == model


def test_held_out_predictions_meet_loan_amount_baseline_and_are_calibrated(
    spark, sample_tables
):
    mart = run_sql(get_expected_sql("build_feature_mart"), sample_tables).to_pandas()
    scored = (
        learning.predict_full_funding(spark, sample_tables)
        .toPandas()
        .merge(mart, on=["loan_id", LABEL])
    )
    assert sorted(scored.loan_id) == sorted(mart.loan_id)
    assert (
        scored.probability.between(0, 1).all()
        and (scored.predicted == (scored.probability >= 0.5)).all()
    )
    assert compute_roc_auc(scored.probability, scored[LABEL]) >= compute_roc_auc(
        -scored.loan_amount, scored[LABEL]
    )
    assert scored.probability.mean() == pytest.approx(scored[LABEL].mean(), abs=0.01)


def test_loan_label_does_not_leak_into_its_prediction(spark):
    other_loans = [(100 * n, 100 * n * (n % 2)) for n in range(1, 25)]
    funded, unfunded = (
        cross_fit.out_of_sample_predictions(
            build_features(spark, (70, funded_amount), *other_loans)
        )
        .where("loan_id = 0")
        .first()
        for funded_amount in (70, 0)
    )
    assert funded.probability == pytest.approx(unfunded.probability, rel=1e-9)


def test_segments_converge_to_k_means_fixed_point(spark, folder, mart):
    actual = learning.segment_loans(spark, folder).toPandas()
    assert sorted(actual.loan_id) == sorted(
        mart.dropna(subset=segments.CLUSTERING_FEATURES).loan_id
    )
    by_segment = actual.groupby("segment")
    points = actual[list(segments.CLUSTERING_FEATURES)].to_numpy()
    assert list(by_segment.groups) == list(range(6))
    centroids = by_segment[["centre_loan", "centre_funded"]].first().to_numpy()
    assert centroids == pytest.approx(
        by_segment[list(segments.CLUSTERING_FEATURES)].mean().to_numpy(),
        abs=segments.TOLERANCE,
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances[np.arange(len(points)), actual.segment] == pytest.approx(
        distances.min(axis=1)
    )
    assert (distances.min(axis=1) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_each_distinct_point_gets_own_segment_when_fewer_than_k(spark):
    segments_df = segments.segment_portfolio(
        build_features(spark, (9, 9), (99, 0), (9, 9), (-1, 0))
    )
    assert sorted(segments_df.collect()) == [
        (0, 1, 1, 0, 1, 1),
        (1, 2, 0, 1, 2, 0),
        (2, 1, 1, 0, 1, 1),
    ]


def test_empty_clusters_and_missing_centroids_are_reinitialised(spark):
    schema = struct(log_loan_amount=DOUBLE, log_funded_amount=DOUBLE, count=LONG)
    points_df = table(spark, schema, [(0, 0, 3), (0, 1, 1), (5, 5, 1), (9, 0, 1)])
    assert sorted(
        segments.refine_centroids(points_df, [(1.0, 1.0), (99.0, 99.0)], 3)
    ) == [(0, 0.25), (5, 5), (9, 0)]
