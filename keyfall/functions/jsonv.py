"""Typed access to JSON held as a VARIANT column.

Each raw line is parsed once with ``try_parse_json``; every later field access
reads the binary variant instead of re-parsing text.  Variant keeps the JSON
type of each value, so a getter can return NULL when the value has the wrong
JSON type (a number sent as a string, a string sent as an object), which a
plain ``from_json`` cast would silently coerce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def sub(v: Column, path: str) -> Column:
    """The variant at ``path`` (NULL when the path is absent)."""
    return F.variant_get(v, path, "variant")


def json_type(v: Column, path: str = "$") -> Column:
    """Spark's type name of the JSON value at ``path``.

    'OBJECT<...>', 'ARRAY<...>', 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE',
    'BOOLEAN', 'VOID' for a JSON null, or NULL when the path is absent.  It
    is cheap for scalars; for objects and arrays it walks the whole value.
    """
    target = v if path == "$" else sub(v, path)
    return F.schema_of_variant(target)


def _scalar_text(v: Column, path: str) -> Column:
    """The JSON text of the value at ``path`` (cheap for scalars; NULL when absent)."""
    return F.to_json(sub(v, path)) if path != "$" else F.to_json(v)


def is_object(v: Column, path: str = "$") -> Column:
    """True when the value is a JSON object (a cast to an empty struct only succeeds for objects)."""
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == "STRING", F.lit(False))


def is_absent_or_null(v: Column, path: str) -> Column:
    target = sub(v, path)
    return target.isNull() | F.coalesce(F.is_variant_null(target), F.lit(False))


def is_absent_null_or_object(v: Column, path: str) -> Column:
    return is_object(v, path) | is_absent_or_null(v, path)


def is_number(v: Column, path: str) -> Column:
    return F.coalesce(F.substring(_scalar_text(v, path), 1, 1).isin(*"-0123456789"), F.lit(False))


def is_integer_number(v: Column, path: str) -> Column:
    return F.coalesce(_scalar_text(v, path).rlike(r"^-?[0-9]+$"), F.lit(False))


def get_string(v: Column, path: str) -> Column:
    """String value, NULL when absent or not a JSON string."""
    return F.when(is_string(v, path), F.variant_get(v, path, "string"))


def get_long(v: Column, path: str) -> Column:
    """Integral JSON number as bigint, NULL otherwise (strings are not numbers)."""
    return F.when(is_integer_number(v, path), F.try_variant_get(v, path, "bigint"))


def get_double(v: Column, path: str) -> Column:
    """Any JSON number as double, NULL otherwise."""
    return F.when(is_number(v, path), F.try_variant_get(v, path, "double"))


def get_string_array(v: Column, path: str) -> Column:
    """JSON array as array<string>; non-string elements keep their JSON text."""
    return F.try_variant_get(v, path, "array<string>")


def get_array_text(v: Column, path: str) -> Column:
    """JSON array as compact JSON text with characters unescaped, NULL when absent or not an array."""
    return F.when(F.try_variant_get(v, path, "array<variant>").isNotNull(), F.to_json(sub(v, path)))


def get_text(v: Column, path: str) -> Column:
    """The value as text whatever its JSON type: strings unquoted, others as JSON.

    A JSON null and an absent key both give NULL.
    """
    return F.when(~is_absent_or_null(v, path), F.variant_get(v, path, "string"))
