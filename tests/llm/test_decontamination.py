"""Tests that edited benchmark items are detected at the target recall with no false positives."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loantide.llm import queries
from loantide.llm.cgk import (
    STOP_BYTE,
    CgkEmbedding,
    extract_windows,
    substring_edit_distance,
)
from loantide.llm.decontamination import (
    DecontaminationSettings,
    ItemIndex,
    drop_contaminated,
    find_contamination,
    normalised,
)
from loantide.llm.tables import CORPUS_TABLES
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    read_column_by_id,
    make_documents_df,
    make_df,
    make_edge_case_documents_df,
    generate_text,
)

byte_strings = st.text("abc", max_size=40).map(str.encode)


def items(spark, *rows):
    return make_df(spark, CORPUS_TABLES["benchmark"], rows)


def reference_edit_distance(pattern: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for pattern_byte in pattern:
        previous_row, row = row, [row[0] + 1]
        for i, text_byte in enumerate(text):
            row.append(
                min(
                    previous_row[i] + (pattern_byte != text_byte),
                    previous_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def apply_random_edits(item: bytes, num_edits: int, rng: random.Random) -> bytes:
    symbols = [bytes([symbol]) for symbol in item]
    for pos in rng.sample(range(len(item)), num_edits):
        symbols[pos] = rng.choice([b"", b"q", b"q" + symbols[pos]])
    return b"".join(symbols)


@settings(deadline=None, database=None)
@given(byte_strings, byte_strings, st.integers(0, 20))
def test_substring_edit_distance_matches_reference(pattern, text, max_edits):
    expected = reference_edit_distance(pattern, text)
    assert substring_edit_distance(pattern, text, max_edits) == (
        expected if expected <= max_edits else None
    )


def test_cgk_embedding_matches_reference_random_walk():
    text = generate_text(0, 30).encode()
    embedding = CgkEmbedding.over(
        extract_windows(np.frombuffer(text, np.uint8), np.array([0, 7]), 40),
        np.random.default_rng(0),
    )
    for start, actual in zip((0, 7), embedding.embedded_items.T):
        window = [*text[start : start + 40], STOP_BYTE]
        pointer = 0
        expected = []
        for advance_bits in np.unpackbits(embedding.moves, axis=1).tolist():
            expected.append(window[pointer])
            pointer += advance_bits[window[pointer]]
        assert list(actual) == expected


@pytest.mark.parametrize("target", [0.95, 0.99])
def test_meets_target_recall_at_max_edits(sample_tables, target):
    rng = random.Random(0)
    benchmark_texts = [
        normalised(text)
        for text in read_column_by_id(sample_tables, name="benchmark").values()
    ]
    samples = [
        (
            generate_text(seed, 30).encode(),
            apply_random_edits(item, len(item) // 10, rng),
        )
        for seed, item in enumerate(benchmark_texts * 25)
    ]
    texts = [b" ".join([filler, passage, filler]) for filler, passage in samples]
    index = ItemIndex(benchmark_texts, DecontaminationSettings(target_recall=target))
    matches = {(text_idx, item_idx) for text_idx, item_idx, _ in index.matches(texts)}
    assert all(
        text_idx % len(benchmark_texts) == item_idx for text_idx, item_idx in matches
    )
    assert len(matches) >= target * len(texts)


def test_finds_all_sample_contamination_without_false_positives(spark, sample_tables):
    texts, benchmark_texts = (
        {
            row_id: normalised(text)
            for row_id, text in read_column_by_id(sample_tables, name=name).items()
        }
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc_id, item_id, 0)
        for doc_id, text in sorted(texts.items())
        for item_id in sorted(benchmark_texts)
        if benchmark_texts[item_id] in text
    ]
    assert (
        expected
        and to_sorted_rows(queries.benchmark_contamination(spark, sample_tables))
        == expected
    )


def test_normalises_text_and_enforces_max_edits_across_shards(spark):
    item = generate_text(0, 40).replace(" ", "")[:100]
    unicode_item = "Größe " + generate_text(1, 20)
    texts = [
        f"{generate_text(2, 50_000)}{item}",
        unicode_item.upper().replace(" ", " \n"),
        item[:90],
        item[:89],
        item[:50],
        item[50:],
        f"{item[2:]} {unicode_item}",
    ]
    benchmark_df = items(
        spark,
        (7, item),
        (8, unicode_item),
        *((item_id, generate_text(item_id, 20)) for item_id in range(10, 14)),
    )
    matches_df = find_contamination(
        make_documents_df(spark, texts),
        benchmark_df,
        DecontaminationSettings(shard_bytes=300),
    )
    assert to_sorted_rows(matches_df) == [
        (0, 7, 0),
        (1, 8, 0),
        (2, 7, 10),
        (6, 7, 2),
        (6, 8, 0),
    ]


def test_detects_excerpts_of_long_benchmark_item(spark):
    item = generate_text(0, 30_000)
    excerpts_df = make_documents_df(
        spark, [item[:400], item[-600:], item[90_000:91_100]]
    )
    matches_df = find_contamination(excerpts_df, items(spark, (7, item)))
    assert to_sorted_rows(matches_df) == [(1, 7, 0), (2, 7, 0)]


def test_handles_edge_cases_and_empty_input(spark):
    df = make_edge_case_documents_df(spark)
    leaked_item = (3, generate_text(2, 20))
    benchmark_df = items(
        spark,
        (0, None),
        (1, ""),
        (2, "one"),
        leaked_item,
        leaked_item,
        (None, generate_text(3, 20)),
        (4, "x" * 100),
    )
    assert to_sorted_rows(find_contamination(df, benchmark_df)) == [
        (None, None, 0),
        (7, 4, 0),
        (101, 3, 0),
    ]
    decontaminated_df = drop_contaminated(df, benchmark_df)
    assert (
        decontaminated_df.columns == df.columns
        and decontaminated_df.count() == df.count() - 4
    )
    assert find_contamination(df.limit(0), benchmark_df).isEmpty()
    assert drop_contaminated(df, benchmark_df.limit(0)).count() == df.count()
