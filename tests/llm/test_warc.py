"""Test that derived WARC records are well formed and reference their source responses. All test records are synthetic."""

import base64
import gzip
import hashlib
import json
import uuid

import pytest
from pyspark.sql import functions as F

from loantide.llm.warc import derive_records, read_warc, write_warc
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import make_df

SAMPLE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute;
 menu</title><style>p{}</style><script>var t="</p>";</script></head><body><!-- <a href="/hidden"> -->
<P>One <b>bold</b>ly &lt;said&gt; 1 < 2<br>naïve</p>
<a title="a > href=no" HREF='/x?a=1&amp;b=2&copy=3'>link</a><img src=pic.png><a name=top>""".encode()


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    name: str, body: bytes, *http_headers: str, **overrides
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2026-01-02T03:04:05Z",
        "WARC-Target-URI": f"https://bücher.example/{name}",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": sha1(body),
        "Content-Length": len(block),
    } | {key.replace("_", "-"): value for key, value in overrides.items()}
    lines = (f"{key}: {value}" for key, value in fields.items() if value is not None)
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block


def make_records_df(spark, *records):
    return make_df(spark, "record binary", zip(records))


def parts(record: bytes) -> tuple[dict, bytes]:
    header, block = bytes(record).split(b"\r\n\r\n", 1)
    return (
        dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]),
        block,
    )


def extract_conversion_texts(derived_df) -> dict:
    conversions = derived_df.filter("warc_type = 'conversion'").collect()
    return {
        row.refers_to.removeprefix("<urn:test:")[:-1]: parts(row.record)[1].decode()
        for row in conversions
    }


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    source = make_response_record(
        "a",
        SAMPLE_HTML,
        "Content-Type: text/html",
        "Link: one",
        "Link: two,",
        "\tfolded",
    )
    derived_df = derive_records(make_records_df(spark, source))
    rows_by_type = {row.warc_type: row for row in derived_df.collect()}
    for warc_type, row in rows_by_type.items():
        headers, block = parts(row.record)
        assert (
            headers.items()
            >= {
                "WARC-Type": warc_type,
                "WARC-Record-ID": row.record_id,
                "WARC-Refers-To": "<urn:test:a>",
                "WARC-Date": "2026-01-02T03:04:05Z",
                "WARC-Target-URI": "https://bücher.example/a",
                "WARC-Block-Digest": sha1(block),
                "Content-Length": str(len(block)),
            }.items()
        )
        assert uuid.UUID(row.record_id[1:-1]).version == 8
        assert row.digests_match and row.source_payload_digest == sha1(SAMPLE_HTML)

    headers, block = parts(rows_by_type["metadata"].record)
    envelope = json.loads(block)["Envelope"]
    assert (
        headers["WARC-Concurrent-To"]
        == rows_by_type["conversion"].record_id
        != rows_by_type["metadata"].record_id
    )
    assert {
        field["name"]: field["value"] for field in envelope["WARC-Header-Metadata"]
    } == parts(source)[0]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert [field["value"] for field in http_metadata["Headers"]] == [
        "text/html",
        "one",
        "two, folded",
    ]
    assert http_metadata["HTML-Metadata"] == {
        "Title": "Café menu",
        "Links": [
            {"path": "A@/href", "url": "/x?a=1&b=2&copy=3"},
            {"path": "IMG@/src", "url": "pic.png"},
        ],
    }
    assert extract_conversion_texts(derived_df) == {
        "a": "Café menu\nOne boldly <said> 1 < 2\nnaïve\nlink"
    }
    assert (
        "Exchange" not in get_physical_plan(derived_df)
        and get_physical_plan(derived_df).count("ArrowEvalPython") == 1
    )


def test_payloads_are_decompressed_and_decoded(spark):
    compressed = gzip.compress(b"<p>packed</p>")
    chunked = (
        b"5\r\n"
        + compressed[:5]
        + b"\r\n%x;ext\r\n" % (len(compressed) - 5)
        + compressed[5:]
        + b"\r\n0\r\n\r\n"
    )
    records = [
        make_response_record(
            "latin", b"caf\xe9", "content-type: TEXT/HTML; charset=ISO-8859-1"
        ),
        make_response_record("meta", b'<meta charset="koi8-r">\xc4\xc1'),
        make_response_record(
            "unknown", b"caf\xe9", "Content-Type: text/html; charset=nonsense"
        ),
        make_response_record(
            "chunked", chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        make_response_record("plain", b"<b>as\r\n\r\nis", "Content-Type: text/plain"),
        make_response_record("image", b"\x89PNG\xff", "Content-Type: image/png"),
        make_response_record("broken", b"no gzip", "Content-Encoding: gzip"),
    ]
    derived_df = derive_records(make_records_df(spark, *records))
    expected = {
        "latin": "café",
        "meta": "да",
        "unknown": "caf�",
        "chunked": "packed",
        "plain": "<b>as\r\n\r\nis",
    }
    assert extract_conversion_texts(derived_df) == expected
    assert derived_df.filter("warc_type = 'metadata' AND digests_match").count() == len(
        records
    )


@pytest.mark.parametrize("opening", [b"<a ", b"<!--", b"<script>", b'<a b="'])
def test_large_page_with_unclosed_markup_is_parsed_in_one_pass(spark, opening):
    assert extract_conversion_texts(
        derive_records(
            make_records_df(
                spark, make_response_record("a", b"seen" + opening * 300_000)
            )
        )
    ) == {"a": "seen"}


def test_handles_edge_cases_and_empty_input(spark):
    duplicate_record = make_response_record("twice", b"")
    minimal_record = make_response_record(
        "bare",
        b"x",
        **dict.fromkeys(["WARC_Record_ID", "WARC_Block_Digest", "WARC_Payload_Digest"]),
    )
    records = [
        None,
        b"",
        b"\xff junk",
        make_response_record("request", b"x", WARC_Type="request"),
        duplicate_record,
        duplicate_record,
        minimal_record,
    ]
    records_df = make_records_df(
        spark,
        *records,
        make_response_record("cut", b"whole")[:-2],
        make_response_record("longer", b"whole") + b"\r\n\r\n",
    )
    derived_df = derive_records(
        records_df.withColumns(
            dict.fromkeys(["row", "page", "body", "refers_to"], F.lit("extra"))
        )
    )
    fallback_record_id = f"<urn:{sha1(parts(minimal_record)[1])}>"
    assert to_sorted_rows(
        derived_df.filter("warc_type = 'conversion'").select(
            "refers_to", "digests_match", "page"
        )
    ) == [
        (fallback_record_id, None, "extra"),
        ("<urn:test:cut>", False, "extra"),
        ("<urn:test:longer>", True, "extra"),
        *[("<urn:test:twice>", True, "extra")] * 2,
    ]
    assert (derived_df.count(), derived_df.distinct().count()) == (
        10,
        8,
    ) and extract_conversion_texts(derived_df)["twice"] == ""
    assert derive_records(records_df.limit(0)).isEmpty()


def test_warc_files_round_trip_and_truncated_file_yields_complete_records(
    spark, tmp_path
):
    records = [
        make_response_record(str(n), SAMPLE_HTML + b"\r\n\r\nWARC/1.0\r\n")
        for n in range(3)
    ]
    gzip_members = [gzip.compress(record + b"\r\n\r\n") for record in records]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/cut.warc.gz").write_bytes(
        gzip_members[0] + gzip_members[1] + gzip_members[2][:40]
    )
    (tmp_path / "crawl/plain.warc").write_bytes(records[2] + b"\r\n\r\n")
    records_df = read_warc(spark, str(tmp_path / "crawl"))
    assert to_sorted_rows(records_df.select("record")) == sorted(zip(records))

    derived_df = derive_records(records_df)
    write_warc(derived_df, str(tmp_path / "derived"))
    assert to_sorted_rows(
        read_warc(spark, str(tmp_path / "derived")).select("record")
    ) == to_sorted_rows(derived_df.select("record"))
