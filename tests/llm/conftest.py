"""Fixtures that provide folders of corpus tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loantide.llm.tables import CORPUS_TABLES
from tests.llm.corpus import EDGE_CASE_TEXTS, make_arrow_table, generate_text


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> Path:
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(n, 45 + n)}\n\t menu \n{'# a b c ' * n}" for n in range(24)),
    ]
    tables = {
        "documents": [
            (doc_id, text, None, [None, "", "site"][doc_id % 3])
            for doc_id, text in enumerate(texts)
        ],
        "labels": [(doc_id, [1, 0, None][doc_id % 3]) for doc_id in range(40)],
        "benchmark": [(0, None), (1, ""), (None, generate_text(3, 20))],
    }
    folder = tmp_path_factory.mktemp("odd_corpus")
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(CORPUS_TABLES[name], rows), folder / f"{name}.parquet"
        )
    return folder


@pytest.fixture(params=["sample_tables", "odd_corpus"])
def corpus(request) -> str:
    return str(request.getfixturevalue(request.param))
