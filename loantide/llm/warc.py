"""Derive a metadata record and a plain-text record from each response in a web archive (WARC).

A records table has one WARC record per row, as bytes from ``WARC/1.x`` to the end of its block. Records are
parsed, hashed and serialised with built-in Spark functions. Only page content extraction runs in Python.
There is no shuffle, and ids are derived from the content, so a retried task writes identical records.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.llm.columns import let
from loantide.llm.html_text import extract_page_content

LINE_END = "\r\n"
BLANK_LINE = "\r\n\r\n"
# The base-32 alphabets used by ``conv`` and by RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CONTENT_LENGTH = re.compile(rb"^Content-Length:[ \t]*(\d{1,9})[ \t]*\r?$", re.I | re.M)


def derive_records(records: DataFrame) -> DataFrame:
    """Return a ``metadata`` and a ``conversion`` record for each response in the ``record`` column.

    Both reference the response in ``refers_to`` and keep its URI and date; the metadata record also references
    the conversion. The metadata is JSON with all of the response's WARC and HTTP headers in order, its
    digests, and the page's title and links. ``digests_match`` indicates whether the response's declared
    SHA-1 digests match its bytes; it is null if none are declared.

    A response without readable text gets only metadata, and an empty page gets an empty conversion. Null rows
    and non-response records are skipped. Missing headers are omitted, and a response without an id is
    referenced by its digest. Long records are never truncated, duplicate rows produce duplicate records, and
    empty input returns an empty result. Other columns pass through unless an output column has the same name.
    """
    responses = _parse_responses(records.select(F.struct("*").alias("row")))
    content_type = _get_header("http_headers", "Content-Type")
    body = F.col("body")
    encodings = F.concat_ws(
        ",",
        *(
            _get_header("http_headers", f"{kind}-Encoding")
            for kind in ("Transfer", "Content")
        ),
    )
    pages = responses.withColumn(
        "page", extract_page_content(body, content_type, encodings)
    ).drop("body")

    def build_record_struct(warc_type: str, media_type: str, content: Column) -> Column:
        return F.struct(
            F.lit(warc_type).alias("warc_type"),
            F.lit(media_type).alias("media_type"),
            content.alias("content"),
        )

    record_structs = F.array(
        build_record_struct("metadata", "application/json", _build_metadata_json()),
        build_record_struct(
            "conversion", "text/plain; charset=utf-8", F.col("page.text")
        ),
    )
    derived = pages.select("*", F.inline(record_structs)).dropna(subset="content")
    derived = derived.withColumns(
        {"record_id": _record_id(F.col("warc_type")), "block_digest": digest("content")}
    )
    has_conversion = (F.col("warc_type") == "metadata") & F.isnotnull("page.text")
    headers = {
        "WARC-Type": F.col("warc_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": _get_header("warc_headers", "WARC-Date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Concurrent-To": F.when(has_conversion, _record_id(F.lit("conversion"))),
        "WARC-Block-Digest": F.col("block_digest"),
        "Content-Type": F.col("media_type"),
    }
    column_names = [
        "warc_type",
        "record_id",
        "refers_to",
        "target_uri",
        "source_payload_digest",
        "digests_match",
    ]
    derived_columns = {
        name: F.col(name) for name in (*column_names, "block_digest")
    } | {"record": build_warc_record(headers, F.col("content"))}
    columns = {
        name: F.col("row")[name]
        for name in records.columns
        if name not in derived_columns
    } | derived_columns
    return derived.select(*(column.alias(name) for name, column in columns.items()))


def build_warc_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialise a WARC record to bytes, omitting null headers and adding ``Content-Length``."""
    block = block.cast("binary")
    fields = {**headers, "Content-Length": F.length(block)}
    lines = (
        F.concat(F.lit(f"{name}: "), F.translate(value, LINE_END, "  "))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws(LINE_END, F.lit("WARC/1.1"), *lines, F.lit(LINE_END)).cast(
            "binary"
        ),
        block,
    )


def digest(data: Column | str) -> Column:
    """Return the base-32 SHA-1 digest with the ``sha1:`` prefix used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Ten hexadecimal digits map to eight base-32 digits.
        groups = (
            F.lpad(F.conv(F.substring(hex_digest, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        )
        return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)

    return F.concat(F.lit("sha1:"), let(F.sha1(data), hex_to_base32))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path`` into ``file`` and ``record`` columns.

    A task loads a whole file, which Spark limits to 2 GB. A corrupt file yields the records before the corruption.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = _split_warc_records(content.as_py())
                while chunk := list(islice(records, 256)):
                    yield pa.record_batch(
                        {"file": [file_path] * len(chunk), "record": chunk}
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, record binary")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the ``record`` column as gzipped WARC files in the new folder ``path``, one per task."""
    records.select(F.col("record").cast("string")).dropna().write.text(
        path, compression="gzip", lineSep=BLANK_LINE
    )


def _parse_responses(df: DataFrame) -> DataFrame:
    """Filter ``row.record`` to response records and parse them into headers and body."""
    record = F.col("row.record").cast("binary")
    parsed = df.select(
        "row", _parse_message(record).alias("version", "warc_headers", "rest")
    )
    responses = parsed.filter(
        F.col("version").startswith("WARC/")
        & (_get_header("warc_headers", "WARC-Type") == "response")
    )
    length = F.coalesce(
        _get_header("warc_headers", "Content-Length").try_cast("int"), F.length("rest")
    )
    blocks = responses.select(
        "row", "warc_headers", F.substring("rest", 1, length).alias("block")
    )
    messages = blocks.select(
        "*", _parse_message(F.col("block")).alias("status_line", "http_headers", "body")
    )
    digests = F.struct(
        digest("block").alias("source_block_digest"),
        digest("body").alias("source_payload_digest"),
    )

    def digest_matches(kind: str) -> Column:
        declared = F.upper(_get_header("warc_headers", f"WARC-{kind}-Digest"))
        return F.when(
            declared.rlike("^SHA1:[A-Z2-7]{32}$"),
            declared == F.upper(f"source_{kind.lower()}_digest"),
        )

    fallback_id = F.concat(F.lit("<urn:"), "source_block_digest", F.lit(">"))
    return messages.select("*", F.inline(F.array(digests))).withColumns(
        {
            "refers_to": F.coalesce(
                _get_header("warc_headers", "WARC-Record-ID"), fallback_id
            ),
            "target_uri": _get_header("warc_headers", "WARC-Target-URI"),
            "digests_match": F.least(
                digest_matches("Block"), digest_matches("Payload")
            ),
        }
    )


def _parse_message(data: Column) -> Column:
    """Parse a WARC or HTTP message into its first line, header fields and remaining bytes.

    Returns a single-row generator expression, so it is evaluated once however many filters and columns use it.
    """

    def parse_header(line: Column) -> Column:
        parts = F.split(line, ":", 2)
        return F.struct(
            F.trim(parts[0]).alias("name"),
            F.btrim(F.get(parts, 1), F.lit(" \t")).alias("value"),
        )

    def split_message(head: Column) -> Column:
        # Unfold headers: a line that begins with whitespace continues the previous field.
        lines = F.split(
            F.regexp_replace(F.make_valid_utf8(head), f"{LINE_END}[ \t]+", " "),
            LINE_END,
        )
        body = F.substring(
            data, F.octet_length(head) + len(BLANK_LINE) + 1, F.length(data)
        )
        return let(
            lines,
            lambda all_lines: F.struct(
                all_lines[0], F.transform(_drop_first(all_lines), parse_header), body
            ),
        )

    return F.inline(
        F.transform(
            F.array(F.substring_index(data.cast("string"), BLANK_LINE, 1)),
            split_message,
        )
    )


def _drop_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def _get_header(headers_col: str, name: str) -> Column:
    """Return the value of the first header that matches ``name``, ignoring case."""
    return F.get(
        F.filter(headers_col, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def _record_id(warc_type: Column) -> Column:
    """Build a name-based UUID (version 8) from the record type and the source response."""
    name_hash = F.sha2(
        F.concat_ws(" ", warc_type, "refers_to", "source_block_digest"), 256
    )
    return F.regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_metadata_json() -> Column:
    def build_struct(fields: Mapping[str, Column]) -> Column:
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    response = {
        "Status-Line": F.col("status_line"),
        "Headers": F.col("http_headers"),
        "Entity-Digest": F.col("source_payload_digest"),
        "HTML-Metadata": build_struct(
            {"Title": F.col("page.title"), "Links": F.col("page.links")}
        ),
    }
    payload = build_struct(
        {
            "Block-Digest": F.col("source_block_digest"),
            "HTTP-Response-Metadata": build_struct(response),
        }
    )
    envelope = build_struct(
        {"WARC-Header-Metadata": F.col("warc_headers"), "Payload-Metadata": payload}
    )
    return F.to_json(build_struct({"Envelope": envelope}))


def _split_warc_records(content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                header_lines = [line]
                while header_lines[-1].strip():
                    header_lines.append(stream.readline())
                if length_match := _CONTENT_LENGTH.search(
                    head := b"".join(header_lines)
                ):
                    yield head + stream.read(int(length_match[1]))
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return
