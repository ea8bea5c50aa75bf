"""Test MinHash similarity estimates and compare near-duplicate clusters with a brute-force reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loantide.llm import queries
from loantide.llm.arrays import GOLDEN_GAMMA, mix64
from loantide.llm.components import connected_components
from loantide.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from loantide.llm.prob_minhash import Shingles, compute_signatures, probability_jaccard
from loantide.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    read_column_by_id,
    make_documents_df,
    make_df,
    make_edge_case_documents_df,
    generate_text,
    replace_random_words,
)


def count_shingles(text: str, size: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weights = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    shared = ((xi, yi, count) for (xi, yi), count in weights.items() if xi and yi)
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weights.items())
        for xi, yi, count in shared
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        components = {
            node: low if component == high else component
            for node, component in components.items()
        }
    return components


def cluster_by_brute_force(texts: dict) -> dict:
    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    hashes = {
        doc_id: set(map(hash, shingles)) for doc_id, shingles in shingle_counts.items()
    }
    pairs = (
        (a, b)
        for a, b in itertools.combinations(shingle_counts, 2)
        if not hashes[a].isdisjoint(hashes[b])
    )
    return find_connected_components(
        shingle_counts,
        [
            (a, b)
            for a, b in pairs
            if reference_probability_jaccard(shingle_counts[a], shingle_counts[b])
            >= 0.8 - 1e-9
        ],
    )


@pytest.mark.parametrize("seed", range(5))
def test_signature_match_rate_approximates_probability_jaccard(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(
            rng.choices("abcdefghij", [rng.random() ** 3 for _ in range(10)], k=60)
        )
        for _ in range(2)
    ]
    shingles = Shingles.of(pa.array(texts), 1)
    expected = reference_probability_jaccard(
        *(count_shingles(text, 1) for text in texts)
    )
    assert probability_jaccard(shingles, 0, 1) == pytest.approx(expected)
    assert np.equal(*compute_signatures(shingles, 4096)).mean() == pytest.approx(
        expected, abs=0.03
    )


def test_early_stopping_does_not_change_signatures():
    shingles = Shingles.of(
        pa.array(["", generate_text(0, 9), generate_text(1, 300) + " la" * 40]), 5
    )
    for text_index, signature in enumerate(compute_signatures(shingles, 16)):
        hashes, rates = shingles.of_text(text_index)
        random_bits = mix64(
            hashes + np.arange(1, 400, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        arrival_times = np.cumsum(
            -np.log(((random_bits >> 24) + 0.5) / 2**40) / rates, axis=0
        )
        min_indices = [
            np.where((random_bits >> 20) % 16 == register, arrival_times, np.inf)
            .min(0)
            .argmin()
            for register in range(16)
        ]
        assert list(signature) == list(hashes[min_indices])


def test_sample_clusters_match_brute_force(spark, sample_tables):
    expected = cluster_by_brute_force(read_column_by_id(sample_tables))
    assert dict(queries.near_duplicates(spark, sample_tables).collect()) == expected
    assert len(set(expected.values())) < len(expected)


def test_heavily_overlapping_documents_match_brute_force(spark, setting):
    base_text = generate_text(0, 150)
    passage = generate_text(1, 100)
    variants = [replace_random_words(base_text, 1 + n % 5, n) for n in range(60)]
    near_duplicates = [
        replace_random_words(text, 1, 100 + n) for n, text in enumerate(variants[4::5])
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(200 + n, 5 + 2 * n)}" for n in range(30)
    ]
    texts = [*variants, *near_duplicates, *shared_passage_texts, *[variants[0]] * 20]
    random.Random(0).shuffle(texts)
    with setting(BROADCAST_LIMIT_SETTING, 0):
        clusters_df = near_duplicate_classes(
            make_documents_df(spark, texts), NearDuplicateSettings(tile_documents=4)
        )
    assert dict(clusters_df.collect()) == cluster_by_brute_force(dict(enumerate(texts)))


def test_similarity_is_weighted_and_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(54)]
    other_words = [f"v{n}" for n in range(54)]
    shared_prefix = generate_text(0, 100)
    texts = [
        " ".join(part) for part in (words, words[:44], other_words, other_words[:43])
    ]
    clusters_df = near_duplicate_classes(
        make_documents_df(
            spark, [*texts, shared_prefix + " la" * 5, shared_prefix + " la" * 100]
        )
    )
    assert dict(clusters_df.collect()) == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n + 1, n) for n in range(40)] + [(199, n) for n in range(100, 160)]
    edges += [sorted(rng.sample(range(200, 300), 2), reverse=True) for _ in range(80)]
    expected = {
        node: component
        for node, component in find_connected_components(range(300), edges).items()
        if node != component
    }
    assert (
        dict(
            connected_components(
                make_df(spark, "doc_id long, class_id long", edges)
            ).collect()
        )
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents_df(spark)
    classes = near_duplicate_classes(docs_df).collect()
    assert len(classes) == docs_df.count()
    assert {doc_id: class_id for doc_id, class_id in classes if doc_id != class_id} == {
        1: 0,
        2: 0,
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter([0, *range(3, 9), 100, 101, None])
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()
