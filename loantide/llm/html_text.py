"""Extract the title, visible text and links from HTTP payloads, tolerating malformed HTML."""

from __future__ import annotations

import re
import zlib
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

LINK_TYPE = pa.struct({"path": pa.string(), "url": pa.string()})
PAGE_TYPE = pa.struct(
    {"title": pa.string(), "text": pa.string(), "links": pa.list_(LINK_TYPE)}
)

# Tags that start a new line, and the URL attribute of each link tag.
BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th title tr ul"
).split()
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}
# Payloads that inflate beyond this limit are treated as decompression bombs and yield no text.
MAX_INFLATED_BYTES = 1 << 28

# Unclosed constructs extend to the end of the page, as in a browser. All patterns avoid excessive backtracking.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)
_TAG = re.compile(rf"<([/!?]?[a-zA-Z][^\s/>]*+)({_REST_OF_TAG})")
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?"""
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})(?:;[^\n]*)?\r?\n")
_TAG_LINE_BREAKS = {prefix + name: "\n" for name in BLOCK_TAGS for prefix in ("", "/")}


def extract_page_content(
    body: Column, content_type: Column, encodings: Column
) -> Column:
    """Return a struct of ``title``, ``text`` and ``links``, or null if the payload is not readable text.

    ``encodings`` lists the transfer and content encodings declared by the response.
    """

    @F.arrow_udf(from_arrow_type(PAGE_TYPE))
    def parse_pages(
        bodies: pa.Array, content_types: pa.Array, encoding_headers: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _parse_payload,
                bodies.to_pylist(),
                content_types.to_pylist(),
                encoding_headers.to_pylist(),
            ),
            PAGE_TYPE,
        )

    # Mark the UDF as nondeterministic so Spark does not re-parse the page for each reference to the result.
    return parse_pages.asNondeterministic()(
        body, F.lower(F.coalesce(content_type, F.lit(""))), F.lower(encodings)
    )


def _parse_payload(body: bytes, content_type: str, encodings: str) -> dict | None:
    is_html = "html" in content_type or not content_type
    if (
        not (is_html or content_type.startswith("text/plain"))
        or (body := _decompress_body(body, encodings)) is None
    ):
        return None
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        page = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
        page.encode()
    except (LookupError, UnicodeError):
        page = body.decode("utf-8", "replace")
    return _parse_html(page) if is_html else {"title": None, "text": page, "links": []}


def _decompress_body(body: bytes, encodings: str) -> bytes | None:
    if "chunked" in encodings and _CHUNK_SIZE.match(body):
        chunks, offset = [], 0
        while (chunk_header := _CHUNK_SIZE.match(body, offset)) and (
            size := int(chunk_header[1], 16)
        ):
            offset = chunk_header.end() + size
            chunks.append(body[chunk_header.end() : offset])
        body = b"".join(chunks)
    compression_codecs = set(re.findall(r"[\w-]+", encodings)) - {"chunked", "identity"}
    if not compression_codecs:
        return body
    try:
        inflated = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
            body, MAX_INFLATED_BYTES + 1
        )
    except zlib.error:
        return None
    return inflated if len(inflated) <= MAX_INFLATED_BYTES else None


def _parse_html(page: str) -> dict:
    parts = _TAG.split(_HIDDEN_CONTENT.sub("", page).replace("\n", " "))
    title, visible_text, links = None, [parts[0]], []
    for tag, attributes, text in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        visible_text += (_TAG_LINE_BREAKS.get(tag, ""), text)
        if tag == "title" and title is None:
            title = " ".join(_unescape_entities(text).split())
        elif link_attr := LINK_ATTRIBUTES.get(tag):
            values = (
                "".join(value)
                for key, *value in _ATTRIBUTE.findall(attributes)
                if key.lower() == link_attr
            )
            if url := next(values, None):
                links.append(
                    {
                        "path": f"{tag.upper()}@/{link_attr}",
                        "url": _unescape_entities(url, "&(#?\\w{1,32};)"),
                    }
                )
    lines = (
        " ".join(_unescape_entities(line).split())
        for line in "".join(visible_text).split("\n")
        if line
    )
    return {"title": title, "text": "\n".join(filter(None, lines)), "links": links}


def _unescape_entities(text: str, entity_pattern: str = "&(#?\\w{1,32};?)") -> str:
    """Decode HTML entities. For URLs, pass a pattern that requires the semicolon to preserve ``?a=1&copy=2``."""
    return (
        re.sub(entity_pattern, lambda match: unescape(match[0]), text)
        if "&" in text
        else text
    )
