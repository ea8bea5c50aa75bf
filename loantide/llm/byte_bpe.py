"""Byte-level BPE: encode texts to token ids and offsets with ``tokenizers``, and decode ids back to bytes.

The vocabulary is a rank file with one base64-encoded token and its id per line. The library operates on
text, so each byte is mapped to a printable character; decoding looks up the original bytes by id.

Words repeat heavily in a corpus, so each batch is split into *chunks* at boundaries where the split pattern
is guaranteed to split too. Each distinct chunk is encoded once, and the results are assembled with Arrow.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from loantide.llm.arrays import (
    BLOCK_BYTES,
    binary_array,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    ragged_range,
    split_ranges_by_size,
    iter_text_blocks,
)
from loantide.llm.columns import select_texts

# The standard byte-level BPE split pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The possible first bytes of a whitespace character in UTF-8.
WHITE_SPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
# Bytes of text whose chunks are deduplicated together. Larger values mean fewer chunks are re-encoded.
SHARED_BYTES = 20 << 20


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused = iter(range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else chr(next(unused))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class BytePairCodec:
    """A JSON-serialised tokenizer and a lookup table from token id to bytes."""

    tokenizer_json: str
    token_bytes: pa.Array

    @classmethod
    def from_ranks(cls, path: str | Path) -> BytePairCodec:
        """Load a local rank file. Two tokens merge if their concatenation is a token, lowest rank first."""
        byte_to_char = bytes_to_unicode()
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in lines
        }
        pairs = (
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in pairs if left in ranks and right in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        tokens = {
            rank: bytes(map(char_to_byte.get, token)) for token, rank in ranks.items()
        }
        return cls(
            tokenizer.to_str(),
            pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary()),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists are treated as empty, and null or unknown ids become U+FFFD."""
        table = pa.concat_arrays(
            [self.token_bytes, pa.nulls(1, pa.binary())]
        ).fill_null("�".encode())
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = flatten_to_bytes(
            table.take(
                np.where(
                    (flat_ids < 0) | (flat_ids >= len(table)), len(table) - 1, flat_ids
                )
            )
        )
        return binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )


def encode_documents(
    documents: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, token ``ids`` and their ``starts`` and ``ends`` in code points.

    When a character is split across tokens, each token's offsets span the whole character. No special tokens
    are added. With ``round_trip``, the same task also decodes the ids into the binary column ``decoded``.

    Null texts are treated as empty and have no tokens. Texts are never truncated. Duplicate rows and null ids
    pass through, other columns are ignored, and empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = None
        for block in iter_text_blocks(batches, SHARED_BYTES):
            tokenizer = tokenizer or Tokenizer.from_str(codec.tokenizer_json)
            for encoded in _encode_block(block, tokenizer):
                yield (
                    encoded.append_column("decoded", codec.decode(encoded["ids"]))
                    if round_trip
                    else encoded
                )

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return select_texts(documents).mapInArrow(
        encode_batches, f"{schema}, decoded binary" if round_trip else schema
    )


def decode_documents(tokens: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode token ``ids``, returning ``doc_id``, the exact bytes as ``decoded`` and the UTF-8 string as ``text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. Truncated
    characters and null or unknown ids become U+FFFD. A null list decodes to an empty text. Rows pass
    through as in ``encode_documents``.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_ranges_by_size(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), BLOCK_BYTES
            ):
                block = batch.slice(start, end - start)
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "decoded": codec.decode(block["ids"])}
                )

    token_ids = tokens.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    decoded = token_ids.mapInArrow(decode_batches, "doc_id long, decoded binary")
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _encode_block(
    block: pa.RecordBatch, tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    batches = list(iter_text_blocks([block]))
    distinct_chunks, codes_by_batch, bounds_by_batch = _deduplicate_chunks(batches)
    # Release the hash table's memory, which Arrow would otherwise retain while the output is assembled.
    pa.default_memory_pool().release_unused()
    token_counts, ids, starts, ends = _encode_chunks(distinct_chunks, tokenizer)
    token_offsets = lengths_to_offsets(token_counts)
    char_counts = pc.utf8_length(distinct_chunks).to_numpy()
    for batch, codes, text_bounds in zip(batches, codes_by_batch, bounds_by_batch):
        counts = token_counts[codes]
        char_offsets = lengths_to_offsets(char_counts[codes])
        indices, lengths = ragged_range(token_offsets[codes], counts), np.diff(
            lengths_to_offsets(counts)[text_bounds]
        )
        chunk_starts = char_offsets[:-1] - np.repeat(
            char_offsets[text_bounds[:-1]], np.diff(text_bounds)
        )
        shifts = np.repeat(chunk_starts.astype(np.int32), counts)
        columns = {
            "ids": ids[indices],
            "starts": starts[indices] + shifts,
            "ends": ends[indices] + shifts,
        }
        list_columns = {
            name: list_array(values, lengths) for name, values in columns.items()
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **list_columns})


def _deduplicate_chunks(
    batches: list[pa.RecordBatch],
) -> tuple[pa.Array, list[np.ndarray], tuple[np.ndarray, ...]]:
    """Dictionary-encode all chunks, returning the dictionary and each batch's indices and text boundaries."""
    chunks, bounds = zip(*(_split_into_chunks(batch["text"]) for batch in batches))
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    return (
        encoded.dictionary,
        np.split(
            encoded.indices.to_numpy(),
            lengths_to_offsets([len(array) for array in chunks])[1:-1],
        ),
        bounds,
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts and the index of each text's first chunk, followed by the end index.

    A pattern match always starts at a space followed by non-whitespace, and at a line feed after a
    visible character. Splitting at either does not change how the preceding whitespace is matched.
    """
    data, offsets = flatten_to_bytes(texts)
    may_be_space = np.zeros(256, bool)
    may_be_space[list(WHITE_SPACE_LEAD_BYTES)] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~may_be_space.take(data[1:])
    is_boundary[1:-1] |= (
        (data[1:] == ord("\n")) & (data[:-1] > ord(" ")) & (data[:-1] < 0x7F)
    )
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, chunk_offsets).view(pa.string()), np.searchsorted(
        chunk_offsets, offsets
    )


def _encode_chunks(chunks: pa.Array, tokenizer: Tokenizer) -> list[np.ndarray]:
    """Return the token count of each chunk and the flattened token ids, start offsets and end offsets."""
    results = [np.empty((4, 0), np.int32)]
    for start in range(0, len(chunks), 4096):
        words = chunks[start : start + 4096].to_pylist()
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int32)
        counts = np.bincount(
            np.fromiter(encoding.word_ids, np.int32), minlength=len(words)
        )
        results.append(
            (counts, np.fromiter(encoding.ids, np.int32), spans[::2], spans[1::2])
        )
    return [np.concatenate(column) for column in zip(*results)]
