"""Test the BWT index against a naive suffix sort, and repeat removal against a brute-force search."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loantide.llm import queries
from loantide.llm.collection_bwt import END_MARKER, build_indexes
from loantide.llm.repeats import remove_repeats
from tests.llm.corpus import (
    index_by_doc_id,
    read_column_by_id,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)


def reference_remove_repeats(texts: dict, width: int) -> dict:
    """Return the original byte count, removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows, removal_mask = [
            data[offset : offset + width] for offset in range(len(data) - width + 1)
        ], bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + width] = b"x" * width
        seen.update(windows)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            remaining,
        )
    return results


def index_results_by_doc_id(df) -> dict:
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in index_by_doc_id(df).items()
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text("ab\x00é", max_size=12).map(str.encode), min_size=1, max_size=8
        ),
        max_size=3,
    )
)
def test_index_matches_suffix_sort_and_removes_temp_files(
    tmp_path_factory, collections
):
    temp_dir = tmp_path_factory.mktemp("steps")
    indexes = list(
        build_indexes(
            [pa.array(strings, pa.binary()) for strings in collections], str(temp_dir)
        )
    )
    for strings, index in zip(collections, indexes, strict=True):
        suffixes = [
            (text[offset:], n, offset)
            for n, text in enumerate(strings)
            for offset in range(len(text) + 1)
        ]
        suffixes.sort(key=lambda suffix: (suffix[0], -len(strings[suffix[1]])))
        assert list(index.bwt) == [
            strings[n][offset - 1] if offset else END_MARKER
            for _, n, offset in suffixes
        ]
        assert list(index.lcp[1:]) == [
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ]
        positions = [
            (n, offset) for n, text in enumerate(strings) for offset in range(len(text))
        ]
        assert [suffixes[rank][1:] for rank in index.ranks()] == positions
    assert not os.listdir(temp_dir)


def test_repeated_passages_query_matches_brute_force(spark, corpus):
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in reference_remove_repeats(
            read_column_by_id(corpus), 50
        ).items()
    }
    assert {
        doc_id: tuple(row)
        for doc_id, row in index_by_doc_id(
            queries.repeated_passages(spark, corpus)
        ).items()
    } == expected
    assert any(removed for _, _, removed, _, _ in expected.values())


@pytest.mark.parametrize(("width", "lane_rows"), [(2, 40), (9, 12), (14, 1024)])
def test_dense_repeats_match_brute_force(spark, width, lane_rows):
    rng = random.Random(width)
    texts = ["".join(rng.choices("aabé", k=rng.randrange(60))) for _ in range(150)] + [
        "ab" * 200
    ] * 3
    deduplicated_df = remove_repeats(
        make_documents_df(spark, texts).repartition(3), width, lane_rows
    )
    assert index_results_by_doc_id(deduplicated_df) == reference_remove_repeats(
        dict(enumerate(texts)), width
    )


def test_repeat_removal_boundary_conditions(spark):
    passage = generate_text(0, 30)[:50]
    other_passage = generate_text(1, 30)[:50]
    texts = [
        passage + passage,
        f"({passage[:49]})",
        f"<{passage}>",
        other_passage[:25],
        other_passage[25:],
        other_passage,
        f"é{other_passage}",
        f"©{other_passage}",
    ]
    results = index_results_by_doc_id(remove_repeats(make_documents_df(spark, texts)))
    assert [results[doc_id][1] for doc_id in range(8)] == [
        [],
        [],
        [(1, 51)],
        [],
        [],
        [],
        [(2, 52)],
        [(1, 52)],
    ]
    assert (results[2][2], results[7][2]) == (b"<>", b"\xc2")


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents_df(spark)
    texts = {doc_id: row.text for doc_id, row in index_by_doc_id(docs_df).items()}
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.count() == docs_df.count()
    assert index_results_by_doc_id(deduplicated_df) == {
        doc_id: reference_remove_repeats({0: text}, 50)[0]
        for doc_id, text in texts.items()
    }
    assert remove_repeats(docs_df.limit(0)).isEmpty()
