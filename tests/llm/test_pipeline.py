"""Test that each corpus pipeline stage takes effect and that clean documents are preserved."""

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loantide.llm.tables import CORPUS_TABLES, read_corpus
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    make_arrow_table,
    make_edge_case_documents_df,
    generate_text,
    replace_random_words,
)


@pytest.fixture
def planted(spark, tmp_path):
    """Write a corpus with known defects and return its directory and the texts expected after cleaning."""
    clean_texts = {n: generate_text(n, 150 + 5 * n) for n in range(40)}
    benchmark_text = generate_text(99, 25)
    texts = {
        doc_id: f"{text}\nall rights reserved" if doc_id % 4 == 0 else text
        for doc_id, text in clean_texts.items()
    }
    texts |= {
        100 + n: generate_text(100 + n, 200).replace(" ", " ### ") for n in range(10)
    }
    texts |= {
        200: clean_texts[1],
        201: replace_random_words(clean_texts[2], 1, 0),
        202: f"{generate_text(202, 90)} {benchmark_text} {generate_text(203, 90)}",
    }
    tables = {
        "documents": [
            (doc_id, text, "aa", "site", len(text)) for doc_id, text in texts.items()
        ],
        "labels": [
            (doc_id, int(doc_id < 100)) for doc_id in [*range(30), *range(100, 107)]
        ],
        "benchmark": [(0, benchmark_text)],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(CORPUS_TABLES[name], rows), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path), clean_texts


def test_each_stage_removes_its_target_defects(spark, planted):
    corpus_dir, clean_texts = planted
    docs_df, removed_ids = read_corpus(spark, corpus_dir), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = stage(spark, docs_df, corpus_dir)
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            [
                doc_id
                for doc_id, in to_sorted_rows(
                    docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            ]
        )
        docs_df = spark.createDataFrame(output_df.toArrow())
    assert removed_ids == [list(range(100, 110)), [], [200, 201], [202]]
    assert to_sorted_rows(docs_df.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in clean_texts.items()
    ]


def test_pipeline_output_tokens_decode_to_clean_texts(spark, planted):
    corpus_dir, clean_texts = planted
    digests_df = corpus_pipeline.run(spark, corpus_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert to_sorted_rows(digests_df) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in clean_texts.items()
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, odd_corpus, name, stage):
    docs_df = make_edge_case_documents_df(spark)
    output_df = stage(spark, docs_df, odd_corpus)
    assert 0 < len(output_df.toArrow()) <= docs_df.count()
    assert (
        output_df.columns == corpus_pipeline.COLUMNS
        or name == corpus_pipeline.PIPELINE_STAGES[-1][0]
    )
    assert stage(spark, docs_df.limit(0), odd_corpus).isEmpty()
