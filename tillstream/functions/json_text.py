"""Strict JSON decoding and null-preserving encoding.

``from_json`` stops at the end of the first value, so it accepts ``{"a": 1} junk``, and it cannot distinguish
malformed input from an object of nulls. These decoders parse ``[<text>,<sentinel>]`` instead: the input is one
complete value if and only if this yields two elements and the second is the sentinel. No second parse is needed.

The parser also rounds long fractions, reformats large and small ones, and rejects very long numbers. The few
inputs containing such a number are parsed with the number escaped as a marker-prefixed string.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process and never written out, so producers cannot forge it.
_ESCAPE_MARKER = f"m{secrets.token_hex(8)}"

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_LOSSY_NUMBER = (
    rf"(?=-?(?:[\d.]++[eE]|[\d.]{{16}}|\d{{8,}}+\.|0\.000)){_NUMBER}(?=\s*+[,\]}}])"
)


def encode(value: Column) -> Column:
    """Serialize to JSON, keeping null fields because consumers distinguish null from missing."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def parse_json_object(
    column: str, fields: Sequence[str], field_type: str = "string"
) -> Column:
    """Parse the given top-level fields into a struct, or null unless the input is one complete JSON object.

    Fractions read as strings use their shortest representation, in plain notation from 0.000001 up to 10^16.

    The result is a generator expression yielding exactly one row, so select it under an alias before using its
    fields. This keeps filters above the parse, where predicate pushdown would otherwise repeat the parsing.
    """
    schema = f"array<struct<{','.join(f'{field}:{field_type}' for field in fields)},{_ESCAPE_MARKER}:string>>"

    def parse_values(text: str) -> str:
        parsed = _from_json(
            f"""concat('[', {text}, ',{{"{_ESCAPE_MARKER}":""}}]')""",
            schema,
            STRICT_JSON_OPTIONS,
        )
        field_values = ", ".join(f"pair[0].{field}" for field in fields)
        is_complete = (
            f"size(pair) = 2 AND pair[0] IS NOT NULL AND pair[1].{_ESCAPE_MARKER} = ''"
        )
        return _bound("pair", parsed, f"if({is_complete}, array({field_values}), NULL)")

    reparsed = parse_values(_escape_numbers(column))
    needs_reparse = "found IS NULL"
    if field_type == "string":
        reparsed = f"transform({reparsed}, value -> {_normalize_member('value')})"
        is_reformatted = r"contains(value, 'E') AND value RLIKE r'\dE-?\d' OR contains(value, 'Infinity')"
        needs_reparse += f" OR exists(found, value -> {is_reformatted})"
    struct_fields = ", ".join(
        f"final[{index}] AS {field}" for index, field in enumerate(fields)
    )
    values = _bound(
        "found", parse_values(column), f"if({needs_reparse}, {reparsed}, found)"
    )
    return F.explode_outer(
        F.expr(
            f"transform(array({values}), final -> if(final IS NULL, NULL, struct({struct_fields})))"
        )
    )


def json_objects(column: str, *, floats: bool = False) -> Column:
    """Parse a JSON array into compact JSON strings, replacing non-object elements with null.

    Returns null unless the input is one complete JSON array. Numbers keep their exact value unless ``floats``
    is set, which also allows an unquoted ``NaN``.
    """
    options = {**STRICT_JSON_OPTIONS, "allowNonNumericNumbers": str(floats).lower()}
    parsed = _from_json(
        f"""concat('[', text, ',["{_ESCAPE_MARKER}"]]')""",
        "array<array<string>>",
        options,
    )
    # A string element starting with a brace decodes to the same text as an object. To distinguish them,
    # reparse only the inputs containing such a string, with that brace replaced by a space.
    masked = _from_json(
        r"""regexp_replace(text, r'"(\{|\\u007[bB])', '" ')""", "array<string>", options
    )
    type_probes = rf"""if(contains(text, '"{{') OR contains(text, r'"\u007'), {masked}, get(pair, 0))"""
    element = "element" if floats else _unescape_numbers("element")
    objects = f"zip_with(get(pair, 0), {type_probes}, (element, kind) -> if(startswith(kind, '{{'), {element}, NULL))"
    validated = f"CASE WHEN size(pair) = 2 AND get(get(pair, 1), 0) = '{_ESCAPE_MARKER}' THEN {objects} END"
    return F.expr(
        _bound(
            "text",
            column if floats else _escape_numbers(column),
            _bound("pair", parsed, validated),
        )
    )


def json_keys_sql(column: str) -> str:
    """Build a SQL expression that returns the top-level keys of a JSON object."""
    return f"coalesce(json_object_keys({column}), json_object_keys({_escape_numbers(column)}))"


def _escape_numbers(text: str) -> str:
    """Escape lossy numbers as strings. Matches are contiguous and skip string literals, leaving them intact."""
    skip_pattern = (
        rf"""(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LOSSY_NUMBER})[\d-][\d.eE+-]*+)*+"""
    )
    return rf"""regexp_replace({text}, r'\G({skip_pattern})({_LOSSY_NUMBER})', '$1"{_ESCAPE_MARKER}$2"')"""


def _unescape_numbers(text: str) -> str:
    return f"""if(contains({text}, '{_ESCAPE_MARKER}'), regexp_replace({text}, '"{_ESCAPE_MARKER}([^"]*)"', '$1'), {text})"""


def _normalize_member(value: str) -> str:
    """Unescape and normalize a decoded field. Integers and numbers that overflow a double are kept verbatim."""
    original = f"substr({value}, {len(_ESCAPE_MARKER) + 1})"
    rounded = f"string(double({original}))"
    plain = rf"regexp_replace(string(CAST({rounded} AS decimal(38,22))), r'(\.\d+?)0*$', '$1')"
    return rf"""CASE WHEN NOT startswith({value}, '{_ESCAPE_MARKER}') THEN {_unescape_numbers(value)}
        WHEN {original} RLIKE r'^-?\d+$' OR endswith({rounded}, 'Infinity') THEN {original}
        WHEN {rounded} RLIKE 'E(-[4-6]|[7-9]|1[0-5])$' THEN {plain} ELSE {rounded} END"""


def _bound(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in the SQL expression ``body``, so that ``value`` is evaluated only once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _from_json(text: str, schema: str, options: dict[str, str]) -> str:
    pairs = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({text}, '{schema}', map({pairs}))"
