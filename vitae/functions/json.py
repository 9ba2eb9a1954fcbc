"""Column expressions over JSON documents held as text.

Documents are parsed once into VARIANT, which keeps a missing key apart from
a JSON null and lets one key hold values of several types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed, carriage return.
_WS = "[ \\t\\n\\r]*"
EMPTY_OBJECT_PATTERN = f"^{_WS}\\{{{_WS}\\}}{_WS}$"


def is_one_value(text: Column) -> Column:
    """True for text holding exactly one JSON value.

    Parsers stop after the first value.  Text after it is caught by
    reading the text as the first element of an array whose second is a mark
    made from the text's own hash, which the text can't contain: only a single
    whole value leads the parser there.
    """
    mark = F.hex(F.xxhash64(text))
    return F.get_json_object(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "$[1]") == mark


def parse_document(text: Column) -> Column:
    """VARIANT of text holding exactly one JSON value, else NULL."""
    return F.when(is_one_value(text), F.try_parse_json(text))


def parse_array(text: Column) -> Column:
    """The elements of text holding exactly one JSON array, else NULL.

    Every element is a VARIANT of its own, so only one element, not the whole
    array, must stay below the size limit of a VARIANT.
    """
    return F.when(is_one_value(text), F.from_json(text, "array<variant>"))


def txt(doc: Column, path: str) -> Column:
    """A value as text: strings as stored, other values as compact JSON.

    An absent key, a JSON null or a parent of the wrong kind gives NULL.
    """
    return F.try_variant_get(doc, path, "string")


def sub(doc: Column, path: str) -> Column:
    """A value as VARIANT; a JSON null is a non-NULL variant, an absent key NULL."""
    return F.try_variant_get(doc, path, "variant")


def as_array(value: Column) -> Column:
    """The elements of a variant holding an array, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_empty_object(text: Column) -> Column:
    """True for the text ``{}`` with any JSON white space inside or around it."""
    return text.rlike(EMPTY_OBJECT_PATTERN)


def document_kind(text: Column, doc: Column) -> Column:
    """JSON kind of a parsed document, read from its first significant character."""
    first = F.substring(F.regexp_replace(text, f"^{_WS}", ""), 1, 1)
    return (
        F.when(doc.isNull(), F.lit(None).cast("string"))
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )
