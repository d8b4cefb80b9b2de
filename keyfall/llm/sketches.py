"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the sorted array of the K smallest distinct shingle hashes.  The
sketch of two texts' shingles together follows from their sketches, so parts
can be sketched apart and merged.  Sketches estimate how many distinct
shingles a text has, how alike two texts are and how much of one is in the
other; texts with fewer than K distinct shingles are compared exactly.

Everything here is a column expression that Spark evaluates itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
K = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _smallest(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, K)


def sketch(text: Column) -> Column:
    """Sketch of a text; a text of fewer than five words is one shingle, one without words has none."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    shingles = _bound(words, lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1))),
        lambda at: F.xxhash64(F.slice(w, at, SHINGLE_WORDS)))).otherwise(F.array().cast("array<bigint>")))
    return _smallest(F.array_distinct(shingles))


def merged(a: Column, b: Column) -> Column:
    """Sketch of what two sketches' texts hold together."""
    return _smallest(F.array_union(a, b))


def resemblance(a: Column, b: Column) -> Column:
    """Shared share of all distinct shingles of two texts, 0 to 1; two texts without words are alike."""
    return _bound(merged(a, b), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below K."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < K, F.size(a).cast("double")).otherwise((K - 1) / share)


def containment(a: Column, b: Column) -> Column:
    """Share of the first text's distinct shingles that the second has too; 1 if the first has none."""
    alike, own = resemblance(a, b), distinct_shingles(a)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), alike / (1 + alike) * (own + distinct_shingles(b)) / own))


def as_text(a: Column) -> Column:
    """A sketch in short text form: the upper halves of its hashes in base 64."""
    halves = F.transform(a, lambda h: F.lpad(F.hex(F.shiftrightunsigned(h, 32)), 8, "0"))
    return F.base64(F.unhex(F.array_join(halves, "")))


def merge_groups(sketches: DataFrame, keys: list[str], sketch_col: str = "sketch") -> DataFrame:
    """One merged sketch for each group of rows, such as all documents of a source.

    Each task first keeps only its K smallest hashes of a group, so a group
    that holds most of the rows sends no more than any other.
    """
    hashes = sketches.select(*keys, F.explode(sketch_col).alias("_hash"))
    ranked = hashes.withColumn("_rank", F.dense_rank().over(Window.partitionBy(*keys).orderBy("_hash")))
    return (ranked.where(F.col("_rank") <= K).groupBy(*keys)
            .agg(F.sort_array(F.collect_set("_hash")).alias(sketch_col)))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next larger id; the last row is followed by the first.

    Rows with equal ids follow each other in the order of ``columns``; a row
    without an id gets nulls.  Ids are whole numbers.  They are cut into ranges
    that hold about as many rows each, more with more shuffle partitions.  A
    range's first rows are also sent to the range before, which thus knows what
    follows it, so no task needs the order of all rows.
    """
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(ranges)]
    found = docs.agg(F.percentile_approx(id_col, shares, 10 * ranges), F.min(id_col)).first()
    cuts = sorted({*(found[0] or []), found[1] or 0})
    starts = F.from_json(F.lit(str(cuts)), "array<bigint>")
    # Binary search for the last range that starts at or before the id; ranges count from 1.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    at = F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        F.get(starts, low + step - 1) <= F.col(id_col), low + step).otherwise(low))
    before = F.when(F.get(starts, F.col("_range") - 1) == F.col(id_col),
                    F.when(F.col("_range") == 1, len(cuts)).otherwise(F.col("_range") - 1))
    ranged = docs.select(id_col, *columns, F.when(F.col(id_col).isNotNull(), at)
                         .otherwise(-F.pmod(F.xxhash64(*columns), F.lit(ranges))).cast("int").alias("_range"))
    placed = ranged.select(id_col, *columns, F.explode(F.array_compact(F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy")),
        F.when(before.isNotNull(), F.struct(before.cast("int").alias("range"), F.lit(True).alias("copy")))))
    ).alias("_place"))
    order = Window.partitionBy("_place.range").orderBy("_place.copy", id_col, *columns)
    following = [F.when(F.col(id_col).isNotNull(), F.lead(c).over(order)).alias(f"next_{c}") for c in columns]
    return placed.select(id_col, *columns, *following, "_place").where("not _place.copy").drop("_place")


def with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``text``, ``next_text`` and ``edited``: the text's second half replaced by the next text's beginning."""
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    return with_next(texts, id_col, ["text"]).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)))
