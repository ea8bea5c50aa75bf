"""Tests that byte-level BPE token ids match a reference encoder and decode to the original bytes."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from loantide.llm import queries
from loantide.llm.byte_bpe import (
    SPLIT_PATTERN,
    bytes_to_unicode,
    decode_documents,
    encode_documents,
)
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    index_by_doc_id,
    read_column_by_id,
    make_documents_df,
    make_df,
    make_edge_case_documents_df,
)


@pytest.fixture(scope="module")
def codec():
    return queries.load_multilingual_codec()


@pytest.fixture(scope="module")
def encode():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_byte_alphabet_matches_tokenizers_library():
    assert sorted(bytes_to_unicode()) == sorted(pre_tokenizers.ByteLevel.alphabet())


def test_digests_match_reference_encoder(spark, corpus, encode):
    texts = {doc_id: text or "" for doc_id, text in read_column_by_id(corpus).items()}
    assert to_sorted_rows(queries.token_digests(spark, corpus)) == [
        (
            doc_id,
            len(encode(text)),
            sha256(",".join(map(str, encode(text)))),
            sha256(text),
            len(text),
        )
        for doc_id, text in sorted(texts.items())
    ]


def test_chunking_preserves_token_ids_and_offsets(spark, codec, encode):
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0   　'.1©€éяあ名🙂",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    actual = index_by_doc_id(encode_documents(make_documents_df(spark, texts), codec))
    reference_tokenizer = Tokenizer.from_str(codec.tokenizer_json)
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].ids == encode(text)
        assert (
            list(zip(actual[doc_id].starts, actual[doc_id].ends))
            == reference_tokenizer.encode(text).offsets
        )


def test_multi_token_character_round_trips_unless_truncated(spark, codec):
    tokens = encode_documents(make_documents_df(spark, ["a𓀀"]), codec).first()
    assert len(tokens.ids) > 2 and set(zip(tokens.starts[1:], tokens.ends[1:])) == {
        (1, 2)
    }
    id_sequences = [tokens.ids, tokens.ids[:-1], [None, -1, 10**6], [], None]
    actual = index_by_doc_id(
        decode_documents(
            make_df(spark, "doc_id long, ids array<int>", enumerate(id_sequences)),
            codec,
        )
    )
    assert [actual[doc_id].text for doc_id in range(5)] == ["a𓀀", "a�", "�" * 3, "", ""]
    assert "a𓀀".encode().startswith(actual[1].decoded)


def test_round_trips_edge_cases_and_empty_input(spark, codec):
    df = make_edge_case_documents_df(spark)
    decoded_df = decode_documents(encode_documents(df, codec), codec)
    assert to_sorted_rows(decoded_df.drop("decoded")) == to_sorted_rows(
        df.select("doc_id", "text").fillna("")
    )
    assert decode_documents(encode_documents(df.limit(0), codec), codec).isEmpty()
