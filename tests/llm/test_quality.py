"""Test the quality rules and the quality classifier."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loantide.llm import queries
from loantide.llm.quality_classifier import (
    classify_quality,
    fit_quality_model,
    filter_high_quality,
    text_statistics,
)
from loantide.llm.quality_rules import apply_rules, fit_log_ratios
from tests.compare import assert_tables_equal, get_physical_plan
from tests.llm.corpus import (
    index_by_doc_id,
    read_column_by_id,
    make_documents_df,
    assign_fold,
    make_df,
    make_edge_case_documents_df,
    generate_text,
    read,
    run_sql,
)


def make_labels_df(spark, *rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_text_statistics_match_reference_sql(spark, corpus):
    expected = run_sql(
        queries.load_sql_statement("text_statistics"), documents=read(corpus)
    )
    assert_tables_equal(
        queries.quality_rules(spark, corpus).drop("kept", "log_ratio"), expected
    )


def test_text_statistics_on_known_values_and_rule_boundaries(spark):
    def make_text_with_repeats(repeat_count: int) -> str:
        return " ".join(
            ["la"] * repeat_count + [f"w{n}" for n in range(50 - repeat_count)]
        )

    texts = [
        "a b c é🙂 a b c\n#<\n \n \n#<",
        make_text_with_repeats(25),
        make_text_with_repeats(26),
        make_text_with_repeats(0)[3:],
    ]
    rows_by_id = index_by_doc_id(
        apply_rules(make_documents_df(spark, texts), [0.0]).drop("log_ratio")
    )
    assert tuple(rows_by_id[0]) == (0, 9, 12, 4, 1, 6, True, False)
    assert [
        (
            rows_by_id[doc_id].n_words,
            rows_by_id[doc_id].n_repeat_words,
            rows_by_id[doc_id].kept,
        )
        for doc_id in (1, 2, 3)
    ] == [
        (50, 25, True),
        (50, 26, False),
        (49, 0, False),
    ]


def test_log_ratio_matches_python_reference(spark):
    texts = ["a b a b c", "a b d", "x y x y a"]
    num_buckets = 64
    ngrams = [
        [*zip(words := text.split()), *zip(words, [*words[1:], " "])] for text in texts
    ]
    bucket_cols = (
        F.array(
            *(F.pmod(F.hash(*map(F.lit, ngram)), num_buckets) for ngram in doc_ngrams)
        )
        for doc_ngrams in ngrams
    )
    doc_buckets = spark.range(1).select(*bucket_cols).first()
    raw_counts = Counter(sum(doc_buckets, []))
    target_counts = Counter(doc_buckets[0] + doc_buckets[1])

    def compute_log_ratio(bucket: int) -> float:
        raw_prob = raw_counts[bucket] / raw_counts.total()
        return math.log(
            (target_counts[bucket] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    docs_df = make_documents_df(spark, texts)
    rows_by_id = index_by_doc_id(
        apply_rules(
            docs_df,
            fit_log_ratios(
                docs_df, make_labels_df(spark, (0,), (1,), (1,), (None,)), num_buckets
            ),
        )
    )
    assert [rows_by_id[doc_id].log_ratio for doc_id in range(3)] == pytest.approx(
        [np.mean([*map(compute_log_ratio, buckets)]) for buckets in doc_buckets]
    )
    assert rows_by_id[2].log_ratio < 0 < rows_by_id[0].log_ratio


def test_score_threshold_is_inclusive(spark):
    docs_df = make_documents_df(spark, [generate_text(0, 64)])
    assert [
        apply_rules(docs_df, [-0.25], threshold).first().kept
        for threshold in (-0.25, -0.24)
    ] == [True, False]


def test_rules_filter_low_quality_without_python_udfs_or_shuffles(spark, sample_tables):
    results_df = queries.quality_rules(spark, sample_tables)
    labels = read_column_by_id(sample_tables, "quality", "labels")
    labeled_rows = [
        row
        for row in results_df.collect()
        if not row.base_failed and row.doc_id in labels
    ]
    assert np.mean([row.kept for row in labeled_rows if labels[row.doc_id] == 1]) > 0.98
    assert np.mean([row.kept for row in labeled_rows if labels[row.doc_id] == 0]) < 0.1
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(results_df))


def test_rules_handle_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents_df(spark)
    log_ratios = fit_log_ratios(docs_df, docs_df.limit(0))
    assert set(log_ratios) == set(fit_log_ratios(docs_df.limit(0), docs_df)) == {0}
    results_df = apply_rules(docs_df, log_ratios)
    rows_by_id = index_by_doc_id(results_df)
    assert (
        rows_by_id[0][1:]
        == rows_by_id[1][1:]
        == rows_by_id[2][1:]
        == (0, 0, 0, 0, 0, True, False, 0)
    )
    assert rows_by_id[100].n_words == 200_000 and rows_by_id[None].kept
    assert (
        results_df.count() == docs_df.count()
        and apply_rules(docs_df.limit(0), log_ratios).isEmpty()
    )


def test_classifier_is_accurate_on_held_out_labels(spark, sample_tables):
    predictions = index_by_doc_id(queries.quality_scores(spark, sample_tables))
    labels = read_column_by_id(sample_tables, "quality", "labels")
    assert predictions.keys() == read_column_by_id(sample_tables).keys()
    assert all(
        row.held_out == (assign_fold(doc_id, 3) == 1)
        and row.predicted == (row.score >= 0.5)
        for doc_id, row in predictions.items()
    )
    for label in (0, 1):
        held_out = [
            predictions[doc_id]
            for doc_id in labels
            if labels[doc_id] == label and predictions[doc_id].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_scores_match_regularized_discriminant_analysis(spark):
    texts = [generate_text(n, 10 + 7 * n) for n in range(40)]
    labels = np.arange(40) % 3 > 0
    docs_df = make_documents_df(spark, texts)
    features = text_statistics(pa.array(texts))
    model = fit_quality_model(
        docs_df.repartition(3),
        make_labels_df(spark, *enumerate(map(int, labels))),
        0.2,
        0.3,
    )

    groups = [features[~labels], features[labels]]
    pooled_covariance = (
        sum(len(group) * np.cov(group.T, bias=True) for group in groups) / 40
    )
    densities = []
    for group in groups:
        covariance = 0.7 * (
            0.8 * np.cov(group.T, bias=True) + 0.2 * pooled_covariance
        ) + 0.3 * np.diag(features.var(0) + 1e-4)
        centered = features - group.mean(0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        densities.append(
            (len(group) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    predictions = index_by_doc_id(classify_quality(docs_df, model))
    assert [predictions[doc_id].score for doc_id in range(40)] == pytest.approx(
        densities[1] / sum(densities)
    )


def test_classifier_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents_df(spark)
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, (101, 1), (101, 1), (8, 0), (0, 0), (3, None), (4, 7), (None, 1)
        ),
    )
    predictions = index_by_doc_id(classify_quality(docs_df, model))
    assert (
        all(0 <= row.score <= 1 for row in predictions.values())
        and predictions[0].score == predictions[1].score
    )
    assert (
        predictions[8].predicted,
        predictions[101].predicted,
        predictions[None].predicted,
    ) == (0, 1, 1)
    high_quality_df = filter_high_quality(docs_df, model)
    assert (
        high_quality_df.columns == docs_df.columns
        and high_quality_df.where("doc_id IN (8, 101)").count() == 2
    )
    assert classify_quality(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(("given", "score"), [([], 0.5), ([(3, 1), (4, 1)], 0.75)])
def test_classifier_falls_back_to_prior_when_a_class_is_missing(spark, given, score):
    docs_df = make_edge_case_documents_df(spark)
    predictions = classify_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, *given))
    ).collect()
    assert [(row.score, row.predicted) for row in predictions] == [
        (pytest.approx(score), 1)
    ] * docs_df.count()
