"""JSON column helpers built on Spark's variant type.

``try_parse_json`` is strict (no single quotes, no truncation), so it decides
whether a text is JSON at all; field access then reads the parsed variant
instead of parsing the text a second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "end of the text"
_NEXT_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_START = r"^[ \t\n\r]*\{"


def parse_json(text: Column) -> Column:
    """Parse JSON text into a variant; null unless the whole text is one JSON value in valid UTF-8.

    The parser stops after the first value, so the text is read as the first
    element of a list, and the element after it shows that nothing else followed.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.try_validate_utf8(text), F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == _END, F.try_variant_get(listed, "$[0]", "variant"))


def tag_numbers(text: Column) -> Column:
    """The same JSON with each number as a string that keeps all its characters, after a mark.

    Parsed numbers lose zeros at the end, and digits where there are many. Each
    match starts where the one before ended and passes whole strings, so digits
    inside strings stay.
    """
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"\\\\u0001$2"')


def untag_numbers(text: Column) -> Column:
    """Undo ``tag_numbers``, also after the JSON was parsed and written again."""
    return F.regexp_replace(text, r'"\\u0001(-?[0-9][0-9.eE+-]*)"', "$1")


def number_text(text: Column, key: str) -> Column:
    """A number under a top-level key of a JSON object, as it is written there."""
    return F.ltrim(get_field(F.try_parse_json(tag_numbers(text)), key, dtype="string"), F.lit("\u0001"))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` parses (as ``parsed``) and its top value is an object."""
    return F.coalesce(parsed.isNotNull() & text.rlike(_OBJECT_START), F.lit(False))


def is_json_array(value: Column) -> Column:
    """True when a variant holds a JSON array."""
    return F.try_variant_get(value, "$", "array<variant>").isNotNull()


def read_document(text: Column, schema: str) -> Column:
    """The parts of a JSON document that ``schema`` names; those of type string keep nested JSON as text.

    The document may be larger than a variant can be.
    """
    return F.from_json(text, schema, _STRICT)


def is_document(text: Column) -> Column:
    """True when the whole text is one JSON value in valid UTF-8, of any size."""
    listed = F.from_json(F.concat(F.lit("["), F.try_validate_utf8(text), F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(listed) == 2) & (F.get(listed, 1) == _END), F.lit(False))


def key_path(*keys: str) -> str:
    """A variant path addressing object keys exactly, dots included."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


def get_field(value: Column, *keys: str, dtype: str = "variant") -> Column:
    """The value under nested object keys, cast to ``dtype``, or null."""
    return F.try_variant_get(value, key_path(*keys), dtype)


def first_or_scalar(field: Column, dtype: str = "string") -> Column:
    """A list's first element or a scalar as is; null for JSON null or ``[]``."""
    return F.when(
        is_json_array(field), F.try_variant_get(field, "$[0]", dtype)
    ).otherwise(F.try_variant_get(field, "$", dtype))


def number_list(field: Column) -> Column:
    """A list of numbers unchanged, a scalar ``x`` as ``[x]``; null otherwise."""
    return F.when(
        is_json_array(field), F.try_variant_get(field, "$", "array<double>")
    ).otherwise(
        F.when(
            F.try_variant_get(field, "$", "double").isNotNull(),
            F.array(F.try_variant_get(field, "$", "double")),
        )
    )


def is_integral(value: Column) -> Column:
    """True when a variant holds a JSON integer."""
    return F.schema_of_variant(value).isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def is_number(value: Column) -> Column:
    """True when a variant holds a JSON number."""
    return is_integral(value) | F.schema_of_variant(value).rlike("^(FLOAT|DOUBLE|DECIMAL)")


def to_json_text(value: Column) -> Column:
    """Serialize a variant or struct as compact JSON text."""
    return F.to_json(value)
