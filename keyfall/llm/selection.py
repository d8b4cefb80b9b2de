"""Picking rows by key without moving the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the map of keys, and of each of its rows as ``bitmap_construct_agg`` makes them.
MAP_BITS = 1 << 24
ROW_BITS = 1 << 15


def split_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys`` (one column of longs) and rows whose key is not.

    A join that concerns few rows then shuffles few rows.  The keys are marked
    in a map of fixed size, 2 MB at most, which is broadcast.  Some rows of the
    first part have other keys that share a mark, so join it as usual.
    """
    bit = F.pmod(F.col(keys.columns[0]), F.lit(MAP_BITS))
    marks = keys.groupBy(F.floor(bit / ROW_BITS).alias("map")).agg(F.bitmap_construct_agg(bit % ROW_BITS).alias("marks"))
    at = F.pmod(key, F.lit(MAP_BITS))
    byte = F.substring("marks", F.floor(F.col("at") / 8).cast("int") + 1, F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("bigint"), (F.col("at") % 8).cast("int")) == 1
    placed = (df.select(F.struct("*").alias("row"), F.floor(at / ROW_BITS).alias("map"), (at % ROW_BITS).alias("at"))
              .join(F.broadcast(marks), "map", "left").withColumn("marked", F.coalesce(marked, F.lit(False))))
    return tuple(placed.where(part).select("row.*") for part in ("marked", "not marked"))
