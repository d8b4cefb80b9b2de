"""Encoding of the ``visible_words`` list in the attempts table.

The live load stores the list as compact JSON array text; the migration from
the legacy table stores it comma-joined.  Both read back to ``array<string>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words_to_comma(words: Column) -> Column:
    """Comma-joined text; an empty list gives '' and NULL stays NULL."""
    return F.array_join(words, ",")


def words_format(text: Column) -> Column:
    """'json' when the text starts with '[', 'comma' otherwise, NULL for NULL."""
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        text.startswith("["), F.lit("json")).otherwise(F.lit("comma"))


def words_decode(text: Column) -> Column:
    """Read either encoding back into a list ('' gives an empty list)."""
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(text.startswith("["), F.from_json(text, "array<string>"))
            .when(text == "", F.array().cast("array<string>"))
            .otherwise(F.split(text, ",", -1)))


def explode_indexed(items: Column, index_name: str, value_name: str) -> Column:
    """A generator giving one row per element with its 0-based position.

    Built as ``inline(transform(...))``: the position and the value come out
    as named columns of one generated struct.
    """
    return F.inline(F.transform(items, lambda x, i: F.struct(i.cast("long").alias(index_name),
                                                             x.alias(value_name))))
