"""Tests for the vectorised array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loantide.llm import arrays

examples = settings(deadline=None, database=None)
text_lists = st.lists(st.text("ab \n\x0b\x00é ", max_size=30), min_size=1, max_size=8)


@examples
@given(text_lists)
def test_extracts_bytes_and_words_from_sliced_column(values):
    column = pa.array(["skipped", *values])[1:]
    assert arrays.binary_array(*arrays.flatten_to_bytes(column)).to_pylist() == [
        value.encode() for value in values
    ]
    words, row_indices = arrays.split_words(column)
    expected = [
        (i, word)
        for i, value in enumerate(values)
        for word in re.findall(r"[^\x20\x09-\x0D]+", value)
    ]
    assert list(zip(row_indices, words.to_pylist())) == expected


@examples
@given(text_lists)
def test_string_hashes_are_consistent_and_collision_free(values):
    hashes = arrays.string_hashes(pa.array(values * 2)).tolist()
    assert len(set(zip(values * 2, hashes))) == len(set(values)) == len(set(hashes))


@examples
@given(
    st.lists(st.sampled_from([0, 1, 128]), max_size=80).map(bytes), st.integers(1, 30)
)
def test_ngram_hashes_are_consistent_and_collision_free(data, size):
    ngrams = [data[start : start + size] for start in range(len(data) - size + 1)]
    hashes = arrays.ngram_hashes(np.frombuffer(data, np.uint8), size).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@examples
@given(st.lists(st.integers(0, 6), max_size=40).map(sorted), st.integers(1, 7))
def test_rebatch_preserves_rows_and_keeps_each_key_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert sum(groups, []) == keys
    assert all(
        group[-1] != next_group[0] for group, next_group in zip(groups, groups[1:])
    )
