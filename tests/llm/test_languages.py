"""Tests for language identification and language model scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loantide.llm import queries
from loantide.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    trigram_bits,
)
from loantide.llm.language_model import (
    ModelSettings,
    fit_language_model,
    score_documents,
)
from loantide.llm.log_bilinear import LogBilinear, gradient
from loantide.llm.tables import read_corpus
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    index_by_doc_id,
    read_column_by_id,
    make_documents_df,
    assign_fold,
    make_df,
    make_edge_case_documents_df,
    read,
    run_sql,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def network() -> LogBilinear:
    rng = np.random.default_rng(0)
    return LogBilinear(
        rng.dirichlet(np.ones(7)), 4, rng.normal(0, 0.5, (7 + 4 + 2 * 3, 3))
    )


def assert_counts_match_sql(scores_df, folder, held_out_ids):
    tables = {
        "documents": read(folder),
        "held_out": pa.table({"doc_id": pa.array(held_out_ids, pa.int64())}),
    }
    expected = run_sql(queries.load_sql_statement("unigram_scores"), **tables)
    assert np.array(
        to_sorted_rows(scores_df.select(expected.column_names))
    ) == pytest.approx(np.array(to_sorted_rows(expected)), 1e-9)


def test_identifies_languages_of_held_out_documents(spark, sample_tables):
    predictions = index_by_doc_id(queries.languages(spark, sample_tables))
    labels = read_column_by_id(sample_tables, "lang")
    assert predictions.keys() == labels.keys()
    assert all(
        row.held_out == (assign_fold(doc_id, 4) == 2) and 0 <= row.score <= 1
        for doc_id, row in predictions.items()
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels[doc_id]
                for doc_id, row in predictions.items()
                if row.held_out
            ]
        )
        > 0.98
    )


def test_score_is_cosine_similarity_of_trigram_profiles(spark):
    def encode_character(character: str) -> np.ndarray:
        """Return a character's vector, up to a factor common to all trigrams."""
        return (
            1
            - 2.0
            * trigram_bits(np.array([0 if character == " " else ord(character)]), 256)[
                0
            ]
        )

    def build_profile(text: str) -> np.ndarray:
        trigrams = [text[start : start + 3] for start in range(len(text) - 2)]
        vector_sum = sum(
            trigrams.count(a + b + c) ** 0.5
            * np.roll(encode_character(a), 16)
            * np.roll(encode_character(b), 8)
            * encode_character(c)
            for a, b, c in set(trigrams)
        )
        return vector_sum / np.linalg.norm(vector_sum)

    profiles = fit_language_profiles(
        make_df(spark, LABELLED_SCHEMA, [(0, "Banana, 12 bändel", "aa")]), 256
    )
    prediction = identify_languages(
        make_documents_df(spark, ["...an ANANAS"]), profiles
    ).first()
    assert prediction.score == pytest.approx(
        build_profile(" banana bändel ") @ build_profile(" an ananas "), abs=1e-6
    )


def test_supports_non_latin_scripts_and_breaks_ties_alphabetically(spark):
    training_rows = [
        (0, "это просто пример", "ru"),
        (1, "これは例です", "ja"),
        (2, "twin text", "zz"),
        (3, "twin text", "aa"),
    ]
    profiles = fit_language_profiles(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*training_rows, (4, "123", "no"), (5, "пример", None)],
        )
    )
    predictions = index_by_doc_id(
        identify_languages(
            make_documents_df(spark, ["Простой пример", "例です", "twin"]), profiles
        )
    )
    assert profiles.languages == ("aa", "ja", "ru", "zz")
    assert [predictions[doc_id].lang_pred for doc_id in range(3)] == ["ru", "ja", "aa"]


def test_language_id_handles_edge_cases_and_empty_input(spark):
    df = make_edge_case_documents_df(spark)
    predictions_df = identify_languages(df, profiles := fit_language_profiles(df))
    assert to_sorted_rows(predictions_df.filter("lang_pred != 'aa'")) == [
        (doc_id, "und", 0) for doc_id in (0, 1, 2, 4)
    ]
    assert (
        predictions_df.count() == df.count()
        and identify_languages(df.limit(0), profiles).isEmpty()
    )
    untrained_predictions_df = identify_languages(
        df, fit_language_profiles(df.limit(0))
    )
    assert to_sorted_rows(untrained_predictions_df.drop("doc_id").distinct()) == [
        ("und", 0)
    ]


def test_gradient_matches_finite_differences(network):
    context = np.array([[0, 1], [6, 2], [2, 2], [3, 0]])
    tokens = np.array([4, 0, 4, 6])
    noise = np.array([[1, 4, 1], [5, 0, 2]])

    def objective(weights: np.ndarray) -> float:
        model = LogBilinear(network.unigram, network.contexts, weights)
        log_odds = model.predict(context)[1] @ model.target_vectors.T - np.log(3)
        noise_log_odds = np.take_along_axis(
            log_odds, np.repeat(noise, 2, axis=0), axis=1
        )
        return (
            -np.logaddexp(0, -log_odds[range(4), tokens]).sum()
            - np.logaddexp(0, noise_log_odds).sum()
        )

    actual = np.zeros_like(network.weights)
    np.add.at(actual, *gradient(network, context, tokens, noise))
    perturbations = 1e-6 * np.eye(actual.size).reshape(-1, *actual.shape)
    expected = [
        (objective(network.weights + delta) - objective(network.weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert actual.ravel() == pytest.approx(expected, abs=1e-6)


def test_probabilities_sum_to_one_for_every_context(network):
    for context in np.ndindex(7, 7):
        log_probs = network.log_probabilities(
            np.array([context] * 7), np.arange(7), network.log_normalisers()
        )
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_tables):
    scores_df = queries.language_model_scores(spark, sample_tables)
    held_out_ids = [
        doc_id
        for doc_id in read_column_by_id(sample_tables)
        if assign_fold(doc_id, 5) == 1
    ]
    assert_counts_match_sql(scores_df, sample_tables, held_out_ids)
    count, model_score, baseline_score = (
        scores_df.filter("held_out")
        .agg(F.count("*"), F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert count == len(held_out_ids) and baseline_score < model_score < 0


def test_scores_include_words_outside_in_memory_vocabulary(spark, odd_corpus):
    df = read_corpus(spark, odd_corpus)
    model = fit_language_model(
        df.filter("doc_id >= 6"), ModelSettings(carried_words=12, shortlist=3, stages=0)
    )
    model.network.weights[:] = 0
    scores_df = score_documents(df, model)
    assert 3 < len(model.vocabulary.words) <= 13
    assert_counts_match_sql(scores_df, odd_corpus, range(6))
    assert all(
        row.score == pytest.approx(row.base_score) for row in scores_df.collect()
    )


def test_model_learns_word_order(spark):
    model = fit_language_model(
        make_documents_df(spark, ["the cat sat on a mat"] * 30_000)
    )
    actual = index_by_doc_id(
        score_documents(
            make_documents_df(spark, ["The cat sat on a mat", "mat a on sat cat the"]),
            model,
        )
    )
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[1].score < actual[0].base_score < -1 < actual[0].score < 0


def test_scoring_handles_edge_cases_and_empty_input(spark):
    df = make_edge_case_documents_df(spark)
    scores_df = score_documents(df, model := fit_language_model(df))
    actual = {row.doc_id: row for row in scores_df.collect()}
    assert actual[0][1:] == pytest.approx(actual[2][1:]) and (
        actual[0].n_tokens,
        actual[100].n_tokens,
    ) == (1, 200_001)
    assert all(row.n_known == row.n_tokens and row.score < 0 for row in actual.values())
    assert (
        scores_df.count() == df.count()
        and score_documents(df.limit(0), model).isEmpty()
    )
    untrained_scores_df = score_documents(df, fit_language_model(df.limit(0)))
    assert to_sorted_rows(
        untrained_scores_df.select("n_known", "train_tokens").distinct()
    ) == [(0, 0)]
