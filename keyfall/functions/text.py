"""Word-matching expressions used by the game, re-computed over the event log.

All comparisons ignore case through Unicode default lower-casing (``lower``),
with no trimming and no Unicode normalization.  Lengths count code points.
Everything is a native higher-order expression, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def common_prefix_length(a: Column, b: Column) -> Column:
    """Number of leading code points two (already lower-cased) strings share.

    An integer fold over positions: the count grows only while every earlier
    position matched, so no per-step struct is allocated.
    """
    n = F.least(F.length(a), F.length(b))
    folded = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        F.lit(0),
        lambda acc, i: acc + F.when((acc == i - 1) & (i <= n) & (F.substring(a, i, 1) == F.substring(b, i, 1)),
                                    F.lit(1)).otherwise(F.lit(0)),
    )
    return F.when(n > 0, folded).otherwise(F.lit(0))


def ratio_rounded_2(p: Column, length: Column) -> Column:
    """``p / length`` as a double, rounded to 2 places of its exact binary value.

    Ties (the exact double sitting on .xx5) round up.  A decimal tie of
    ``p/length`` is rounded up only when the double ``p/length`` is not below
    it; the sign of ``d*length - p`` is found exactly with a Veltkamp split, so
    the result matches rounding of the IEEE value.
    """
    p_l = p.cast("long")
    len_l = length.cast("long")
    hundred_p = p_l * F.lit(100)
    base = F.floor(hundred_p / len_l).cast("long")
    rem2 = F.pmod(hundred_p, len_l) * F.lit(2)
    d = p_l.cast("double") / len_l.cast("double")
    c = d * F.lit(134217729.0)
    hi = c - (c - d)
    lo = d - hi
    err = (hi * len_l.cast("double") - p_l.cast("double")) + lo * len_l.cast("double")
    up = F.when(rem2 > len_l, F.lit(1)).when(rem2 < len_l, F.lit(0)).otherwise(
        F.when(err >= F.lit(0.0), F.lit(1)).otherwise(F.lit(0)))
    return F.when(len_l > 0, (base + up).cast("double") / F.lit(100.0))


def closest_match(attempted: Column, words: Column) -> Column:
    """Struct(word, chars, ratio): the visible word with the longest common prefix.

    A left fold in list order starting from (first word, 0, 0.0): a word
    replaces the best when its prefix is longer, or equal and its unrounded
    ratio beats the stored rounded ratio.  An empty or NULL list gives
    (NULL, 0, 0.0).  Prefix lengths are computed once per word (``transform``)
    before the fold, so the fold itself only compares numbers.
    """
    a = F.lower(attempted)
    scored = F.transform(words, lambda w: F.struct(w.alias("w"), common_prefix_length(a, F.lower(w)).alias("p"),
                                                   F.length(w).alias("n")))
    init = F.struct(F.element_at(words, 1).alias("word"), F.lit(0).alias("chars"), F.lit(0.0).alias("ratio"))

    def step(acc: Column, s: Column) -> Column:
        p, n = s["p"], s["n"]
        raw = F.when(n > 0, p.cast("double") / n.cast("double"))
        better = (p > acc["chars"]) | ((p == acc["chars"]) & F.coalesce(raw > acc["ratio"], F.lit(False)))
        return F.when(better, F.struct(s["w"].alias("word"), p.alias("chars"),
                                       ratio_rounded_2(p, n).alias("ratio"))).otherwise(acc)

    empty = F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).alias("chars"),
                     F.lit(0.0).alias("ratio"))
    return F.when(F.coalesce(F.array_size(words), F.lit(0)) <= 0, empty).otherwise(F.aggregate(scored, init, step))


def intended_word(attempted: Column, words: Column) -> Column:
    """The last visible word sharing the longest non-empty prefix with the attempt, else NULL."""
    a = F.lower(attempted)
    scored = F.transform(words, lambda w, i: F.struct(common_prefix_length(a, F.lower(w)).alias("p"),
                                                      i.alias("i"), w.alias("w")))
    best = F.array_max(scored)
    return F.when(F.coalesce(F.array_size(words), F.lit(0)) > 0,
                  F.when(best["p"] >= 1, best["w"]))


def first_case_insensitive_match(attempted: Column, words: Column) -> Column:
    """The first visible word equal to the attempt ignoring case, else NULL."""
    a = F.lower(attempted)
    return F.try_element_at(F.filter(words, lambda w: F.lower(w) == a), F.lit(1))


def prefix_candidates(attempted: Column, words: Column) -> Column:
    """Visible words (list order, repeats kept) starting with the attempt, ignoring case."""
    a = F.lower(attempted)
    return F.filter(words, lambda w: F.lower(w).startswith(a))


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (space, tab, U+3000, ...)."""
    return F.regexp_replace(text, r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$", "")
