"""Strict parsing of schemaless JSON documents."""

from __future__ import annotations

import json
import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel field name is random so that input documents cannot forge it.
_END_SENTINEL = f"end_{secrets.token_hex(16)}"


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one valid JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that content,
    the text is parsed as the first element of a two-element array whose second element must be
    the sentinel. ``schema`` must be a struct or a map. Declare a field as VARIANT or STRING if a
    type mismatch should not invalidate the whole document.

    The result is a single-row generator, so select it as a top-level column. The generator stops
    Catalyst from duplicating the parse expression in every downstream filter.
    """
    is_struct = schema.startswith("struct<")
    element_schema = (
        schema.replace("<", f"<{_END_SENTINEL} string, ", 1) if is_struct else schema
    )
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"end"}}]')),
        f"array<{element_schema}>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_object(elements: Column) -> Column:
        is_single_object = (F.size(elements) == 2) & F.get(elements, 1)[
            _END_SENTINEL
        ].isNotNull()
        return F.when(
            is_single_object,
            elements[0].dropFields(_END_SENTINEL) if is_struct else elements[0],
        )

    return F.explode(F.transform(F.array(parsed_array), extract_object))


def is_missing_or_null(value: Column) -> Column:
    """Return whether a VARIANT field is missing or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_integer(value: Column) -> Column:
    """Return whether a VARIANT is an integer literal that fits in 64 bits."""
    return F.schema_of_variant(value) == "BIGINT"


# Maps the first three letters of a VARIANT's Spark SQL type to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'object', 'array' or 'null', or SQL null for a missing VARIANT."""
    return string_map_literal(_JSON_TYPES)[
        F.substring(F.schema_of_variant(value), 1, 3)
    ]


def string_map_literal(mapping: Mapping[str, str]) -> Column:
    """Build a string-to-string map literal for lookups inside an expression."""
    return F.from_json(F.lit(json.dumps(mapping)), "map<string, string>")
