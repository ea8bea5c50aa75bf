"""Exact substring deduplication: remove byte strings that already occur in an earlier document.

A suffix array of the whole corpus does not fit on one machine, so the corpus is partitioned into many
small collections in a way that colocates equal windows:

1. A window's *anchor* is its minimizer, the smallest hash of its n-grams, so equal windows have equal
   anchors. Adjacent windows usually share an anchor, and each such run is one *fragment*.
2. Fragments are shuffled by anchor, without their bytes. Those whose anchor occurs in only one document are
   dropped. The rest get a partition key (``meeting``) from their anchor's first occurrence. Adjacent fragments
   of a copied passage get the same key, so the passage is shuffled as a single row.
3. ``collection_bwt`` indexes the fragments, with each anchor replaced by a short code. Equal windows form
   a run of suffixes with long common prefixes, and all but those in the run's first document are duplicates.
4. Frequent anchors are salted into buckets (``lanes`` is the bucket count) to avoid skew. Windows that are
   first in their bucket go through the same steps again, each as its own anchor and with far fewer buckets.

Hashes, and the sample used to detect frequent anchors, only affect partitioning.
Duplicates are identified by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loantide.llm.arrays import (
    binary_array,
    byte_lengths,
    flatten_to_bytes,
    ngram_hashes,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ragged_range,
    run_starts,
    iter_text_blocks,
    rebatch_by_key,
)
from loantide.llm.collection_bwt import build_indexes
from loantide.llm.columns import let, select_texts
from loantide.llm.tables import stored
from loantide.operators.lookup import semi_join_on_keys, materialise_join_side
from loantide.session import get_shared_folder

WINDOW_WIDTH = 50
MAX_WIDTH = 128
# A second pass costs one row per window, so a salt bucket is sized at 1% of the documents, clamped to be
# large enough to justify salting and small enough to fit comfortably in one task.
MIN_LANE_ROWS = 512
MAX_LANE_ROWS = 8192
# Expected sample count of an anchor that exactly fills one salt bucket.
SAMPLED_ROWS = 8
# COLLECTION_STRINGS is sized to fit the CPU cache. FILE_BYTES is the amount of passage data per pair of files.
COLLECTION_STRINGS = 8192
FILE_BYTES = 2 << 20
HASHED_BYTES = 1 << 17
# An anchor code is this byte, which UTF-8 never uses, plus two base-128 digits (enough for one collection).
ANCHOR_CODE_MARKER = 0xFE
ANCHOR_CODE_BYTES = 3

LOCATION_SCHEMA = "doc_id long, start int, length int, lanes long, meeting long"
REPEAT_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "length": pa.int32(),
        "lanes": pa.int64(),
        "text": pa.binary(),
    }
)


def remove_repeats(
    documents: DataFrame,
    width: int = WINDOW_WIDTH,
    rows_per_bucket: int | None = None,
    work_folder: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, the original ``n_bytes``, ``spans`` (the maximal removed runs as ``start`` and
    ``end`` byte offsets) and ``kept``, which is binary because a removal may split a character. Substrings are
    matched against the original input and never cross documents. Repeats within one document are kept.

    Null text is treated as empty, and long texts are never truncated. Rows that share an id are treated as
    copies of one document, and each gets its result. Rows with a null id are excluded from matching
    and keep their text. Other columns are ignored, and empty input returns an empty result.

    Tasks write temporary files under ``work_folder``, which defaults to the session's shared folder and
    must be an absolute path or a URI that PyArrow can open. ``rows_per_bucket`` sets the salt bucket
    size; it affects load balancing, never the result.
    """
    if not 2 <= width <= MAX_WIDTH or (
        rows_per_bucket is not None and rows_per_bucket < 2
    ):
        raise ValueError(
            f"width must be from 2 to {MAX_WIDTH}, and lane_rows at least 2"
        )
    texts = select_texts(documents)
    rows_per_bucket = rows_per_bucket or min(
        max(texts.count() // 100, MIN_LANE_ROWS), MAX_LANE_ROWS
    )
    folder = work_folder or get_shared_folder(documents.sparkSession)
    repeated_spans = _find_repeated_spans(
        texts.dropna(subset="doc_id"), width, rows_per_bucket, folder
    )
    spans_by_doc = repeated_spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("cuts")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(_remove_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, width: int, rows_per_bucket: int, work_folder: str
) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``length`` of each span to remove. Spans may overlap."""
    gram = max(width // 2 - 1, 1)
    sample_modulus = max(rows_per_bucket // SAMPLED_ROWS, 1)
    text_spans = texts.withColumn("start", F.lit(0))
    sample_counts = (
        _split_into_fragments(
            text_spans.where(F.pmod(F.hash("doc_id"), sample_modulus) == 0), width, gram
        )
        .groupBy("anchor")
        .count()
    )
    num_buckets = F.pow(
        2, F.ceil(F.log2(F.col("count") * sample_modulus / rows_per_bucket))
    ).cast("long")
    hot_anchors = materialise_join_side(
        sample_counts.select("anchor", num_buckets.alias("lanes")).where(
            F.col("lanes") > 1
        )
    )

    fragments = (
        _split_into_fragments(text_spans, width, gram)
        .join(hot_anchors, "anchor", "left")
        .fillna(1, "lanes")
    )
    candidate_texts = texts
    detect_repeats = partial(
        _detect_repeats, width=width, gram=gram, work_folder=work_folder
    )
    span_dfs = []
    while True:
        passages = _repartition_and_sort(
            _find_candidate_passages(fragments, candidate_texts, width), "meeting"
        )
        results = stored(
            passages.mapInArrow(detect_repeats, from_arrow_schema(REPEAT_RESULT_SCHEMA))
        )
        span_dfs.append(
            results.where(F.isnull("text")).select("doc_id", "start", "length")
        )
        unresolved = results.where(F.isnotnull("text")).withColumn(
            "lanes", F.ceil(F.col("lanes") / rows_per_bucket)
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, span_dfs)
        fragments = _split_into_fragments(unresolved.drop("length"), width, width)
        candidate_texts = semi_join_on_keys(
            texts, unresolved.select("doc_id").distinct()
        )


def _split_into_fragments(text_spans: DataFrame, width: int, gram: int) -> DataFrame:
    """Split each ``text``, located at offset ``start`` in its document, into fragments. Other columns pass through."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, HASHED_BYTES):
            data, offsets = flatten_to_bytes(block["text"])
            anchors = _sliding_minimum(ngram_hashes(data, gram), width - gram + 1)
            row_indices, starts, lengths = _window_runs(anchors, offsets, width)
            doc_offsets = (
                starts + (block["start"].to_numpy() - offsets[:-1])[row_indices]
            ).astype(np.int32)
            passthrough_columns = {
                name: block[name].take(row_indices) for name in passthrough_names
            }
            fragment_columns = {
                "start": doc_offsets,
                "length": lengths.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
            }
            yield pa.record_batch(passthrough_columns | fragment_columns)

    passthrough_names = text_spans.drop("text", "start").columns
    fields = [
        *(f"{name} long" for name in passthrough_names),
        "start int",
        "length int",
        "anchor long",
    ]
    return text_spans.mapInArrow(split_batches, ", ".join(fields))


def _find_candidate_passages(
    fragments: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return passages that may contain a repeat, with ``doc_id``, ``start``, ``text``, ``meeting`` and ``lanes``."""
    salted_key = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), "lanes"))
    locations = stored(
        fragments.select(
            "doc_id", "start", "length", "lanes", salted_key.alias("meeting")
        )
        .transform(_repartition_and_sort, "meeting")
        .mapInArrow(_route_to_first_occurrence, LOCATION_SCHEMA)
        .transform(_repartition_and_sort, "doc_id")
        .mapInArrow(partial(_merge_adjacent_fragments, width=width), LOCATION_SCHEMA)
    )
    locations_by_doc = locations.groupBy("doc_id").agg(
        F.collect_list(F.struct(*locations.columns[1:])).alias("places")
    )

    def extract_passages(data: Column) -> Column:
        return F.transform(
            "places",
            lambda loc: loc.withField(
                "text", F.substring(data, loc.start + 1, loc.length)
            ),
        )

    return texts.join(locations_by_doc, "doc_id").select(
        "doc_id", F.inline(let(F.col("text").cast("binary"), extract_passages))
    )


def _repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key)


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _window_runs(
    keys: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of each run of windows with the same key in concatenated texts."""
    starts = np.sort(np.concatenate((run_starts(keys), offsets[:-1])), kind="stable")
    row_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    lengths = (
        np.minimum(
            np.append(starts[1:], offsets[-1]) + width - 1, offsets[row_indices + 1]
        )
        - starts
    )
    has_full_window = lengths >= width
    return (
        row_indices[has_full_window],
        starts[has_full_window],
        lengths[has_full_window],
    )


def _route_to_first_occurrence(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop unsalted anchors found in only one document, and key the rest by the 1 KiB block where they first occur."""
    for batch in rebatch_by_key(batches, "meeting"):
        group_starts = run_starts(batch["meeting"].to_numpy())
        doc_ids = batch["doc_id"].to_numpy()
        group_sizes = np.diff(group_starts, append=len(doc_ids))
        min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
        is_first_doc = doc_ids == np.repeat(min_doc_ids, group_sizes)
        kib_offsets = np.maximum.reduceat(
            batch["start"].to_numpy() // 1024 * is_first_doc, group_starts
        )
        partition_keys = np.repeat(
            mix64(min_doc_ids.view(np.uint64)).view(np.int64) ^ kib_offsets, group_sizes
        )
        is_candidate = np.repeat(
            min_doc_ids < np.maximum.reduceat(doc_ids, group_starts), group_sizes
        ) | (batch["lanes"].to_numpy() > 1)
        yield batch.drop_columns("meeting").append_column(
            "meeting", pa.array(partition_keys)
        ).filter(is_candidate)


def _merge_adjacent_fragments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive fragments of a document that share a partition key and salt bucket count."""
    for batch in rebatch_by_key(batches, "doc_id"):
        group_starts = run_starts(batch["doc_id"].to_numpy())
        positions = (
            lengths_to_parent_indices(np.diff(group_starts, append=len(batch))) << 32
        ) + batch["start"].to_numpy()
        order = np.argsort(positions)
        sorted_batch = batch.take(order)
        window_counts = batch["length"].to_numpy()[order] - (width - 1)
        cumulative_gaps = positions[order] - lengths_to_offsets(window_counts)[:-1]
        group_starts = run_starts(
            cumulative_gaps,
            sorted_batch["meeting"].to_numpy(),
            sorted_batch["lanes"].to_numpy(),
        )
        lengths = pa.array(
            np.add.reduceat(window_counts, group_starts) + width - 1, pa.int32()
        )
        yield sorted_batch.take(group_starts).set_column(2, "length", lengths)


def _detect_repeats(
    batches: Iterator[pa.RecordBatch], width: int, gram: int, work_folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans (null ``text``) and spans that are first in one of several salt buckets (with ``text``)."""
    for passages in rebatch_by_key(iter_text_blocks(batches, FILE_BYTES), "meeting"):
        blocks = list(iter_text_blocks([passages], HASHED_BYTES))
        doc_ids, anchor_offsets, fragments = zip(
            *(_split_at_anchors(block, width, gram) for block in blocks)
        )
        # Deduplicate fragments so that each is indexed only once.
        dict_array = pa.concat_arrays(fragments).dictionary_encode()
        unique_fragments = dict_array.dictionary
        fragment_indices = dict_array.indices.to_numpy()
        anchor_ids, encoded_fragments = _encode_anchors(
            unique_fragments,
            _min_by_group(fragment_indices, np.concatenate(anchor_offsets)),
            gram,
        )
        fragment_min_ids = _min_by_group(fragment_indices, np.concatenate(doc_ids))
        window_min_ids = _min_doc_id_per_window(
            encoded_fragments,
            anchor_ids,
            fragment_min_ids,
            width - gram + ANCHOR_CODE_BYTES,
            work_folder,
        )

        window_offsets = lengths_to_offsets(
            window_counts := byte_lengths(unique_fragments) - (width - 1)
        )
        for block, block_doc_ids, indices in zip(
            blocks,
            doc_ids,
            np.split(
                fragment_indices, lengths_to_offsets(list(map(len, doc_ids)))[1:-1]
            ),
        ):
            is_repeat = (
                np.repeat(block_doc_ids, window_counts[indices])
                > window_min_ids[
                    ragged_range(window_offsets[indices], window_counts[indices])
                ]
            )
            yield _build_repeat_results(block, is_repeat, width)


def _split_at_anchors(
    passages: pa.RecordBatch, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each fragment's document id, anchor offset and bytes. Ties resolve to the leftmost n-gram."""
    data, offsets = flatten_to_bytes(passages["text"])
    hashes = ngram_hashes(data, gram)
    minimizers = _sliding_minimum(
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64), width - gram + 1
    )
    row_indices, starts, lengths = _window_runs(minimizers, offsets, width)
    anchor_offsets = minimizers[starts].astype(np.uint32) - starts
    return (
        passages["doc_id"].to_numpy()[row_indices],
        anchor_offsets,
        _extract_spans(data, starts, lengths),
    )


def _encode_anchors(
    fragments: pa.Array, anchor_offsets: np.ndarray, gram: int
) -> tuple[np.ndarray, pa.Array]:
    """Return each fragment's anchor id, and the fragment with its anchor replaced by a short code for that id.

    Every window contains its entire anchor, at a position determined by its own bytes. Two windows are
    therefore equal if and only if their encodings are, and the index has a third fewer columns to insert.
    """
    data, offsets = flatten_to_bytes(fragments)
    anchor_starts = offsets[:-1] + anchor_offsets
    anchor_ids = (
        _extract_spans(data, anchor_starts, np.full(len(anchor_starts), gram))
        .dictionary_encode()
        .indices.to_numpy()
    )
    digits = np.column_stack(
        (
            np.full_like(anchor_ids, ANCHOR_CODE_MARKER),
            anchor_ids // 128 % 128,
            anchor_ids % 128,
        )
    )
    codes = binary_array(
        digits.astype(np.uint8).ravel(),
        ANCHOR_CODE_BYTES * np.arange(len(anchor_ids) + 1),
    )
    prefixes = _extract_spans(data, offsets[:-1], anchor_offsets)
    suffixes = _extract_spans(
        data, anchor_starts + gram, offsets[1:] - anchor_starts - gram
    )
    return anchor_ids, pc.binary_join_element_wise(prefixes, codes, suffixes, b"")


def _extract_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return binary_array(
        data[ragged_range(starts, lengths)], lengths_to_offsets(lengths)
    )


def _min_doc_id_per_window(
    strings: pa.Array,
    anchor_ids: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
    work_folder: str,
) -> np.ndarray:
    """Return, for each window, the smallest document id among the strings that contain it."""
    order = np.argsort(anchor_ids)
    window_counts = byte_lengths(strings) - (width - 1)
    group_starts = run_starts(anchor_ids[order])
    collections = np.split(
        order, group_starts[run_starts(group_starts // COLLECTION_STRINGS)][1:]
    )
    window_offsets = lengths_to_offsets(window_counts)
    min_doc_ids = np.empty(window_counts.sum(), np.int64)
    for index, members in zip(
        build_indexes([strings.take(members) for members in collections], work_folder),
        collections,
    ):
        run_ids = np.cumsum(index.lcp < width)[
            index.ranks()[ragged_range(index.offsets[:-1], window_counts[members])]
        ]
        min_doc_ids[ragged_range(window_offsets[members], window_counts[members])] = (
            _min_by_group(run_ids, np.repeat(doc_ids[members], window_counts[members]))[
                run_ids
            ]
        )
    return min_doc_ids


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def _build_repeat_results(
    passages: pa.RecordBatch, is_repeat: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build rows for repeated and unresolved spans. ``is_repeat`` has one flag per window of the passages."""
    data, offsets = flatten_to_bytes(passages["text"])
    window_counts = np.maximum(np.diff(offsets) - (width - 1), 0)
    group_starts = run_starts(
        parent_indices := lengths_to_parent_indices(window_counts), is_repeat
    )
    row_indices = parent_indices[group_starts]
    is_repeat_span = is_repeat[group_starts]
    lengths = np.diff(group_starts, append=len(parent_indices)) + width - 1
    doc_ids, starts, num_buckets = (
        passages[name].to_numpy()[row_indices] for name in ("doc_id", "start", "lanes")
    )
    span_offsets = group_starts - lengths_to_offsets(window_counts)[row_indices]
    is_unresolved = ~is_repeat_span & (num_buckets > 1)
    texts = _extract_spans(
        data, offsets[row_indices] + span_offsets, lengths * is_unresolved
    )
    columns = [
        doc_ids,
        starts + span_offsets,
        lengths,
        num_buckets,
        pc.if_else(is_unresolved, texts, None),
    ]
    return pa.record_batch(columns, schema=REPEAT_RESULT_SCHEMA).filter(
        is_repeat_span | is_unresolved
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        data, offsets = flatten_to_bytes(block["text"])
        raw_spans = block["cuts"].flatten()
        row_indices = lengths_to_parent_indices(
            block["cuts"].value_lengths().fill_null(0).to_numpy()
        )
        starts = offsets[row_indices] + raw_spans.field("start").to_numpy()
        ends = np.minimum(
            starts + raw_spans.field("length").to_numpy(), offsets[row_indices + 1]
        )
        order = np.flatnonzero(starts < ends)
        order = order[np.argsort(starts[order])]
        row_indices = row_indices[order]
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])

        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        row_indices = row_indices[is_new_span]
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]
        keep_mask = np.ones(len(data), bool)
        keep_mask[ragged_range(starts, ends - starts)] = False
        removed_bytes = np.bincount(row_indices, ends - starts, len(block)).astype(
            np.int64
        )
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_indices], ends - offsets[row_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": list_array(
                    spans, np.bincount(row_indices, minlength=len(block))
                ),
                "kept": binary_array(
                    data[keep_mask], offsets - lengths_to_offsets(removed_bytes)
                ),
            }
        )
