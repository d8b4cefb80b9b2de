"""Compacting the raw zone: many small files, one per game, into few large ones per day.

The copy is a Parquet table of the lines with the file, number and arrival
time of each, so a load from it gives what a load from the source files gives.
Source files are packed whole: each goes to exactly one file of the copy.  The
copy itself tells what it already holds, so a run adds only what is new, also
after a run that broke off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfall.operators.envelope import RAW_SUFFIX
from keyfall.sources.raw_zone import existing_paths, in_window, path_date, read_new_files

# Text in one file of the copy, about; it takes about a tenth of that on disk.
TARGET_BYTES = 1 << 30
LINE_COLUMNS = ("file_path", "landed_at", "line_no", "line")
COPY_SCHEMA = "file_path string, landed_at timestamp, line_no bigint, line string, path_date date"


def read_compacted(spark: SparkSession, target: str, after=None, until=None) -> DataFrame:
    """Lines of the copy that landed in ``(after, until]``, with the columns that the raw zone's readers give."""
    if not existing_paths(spark, [target]):
        return spark.createDataFrame([], COPY_SCHEMA).select(*LINE_COLUMNS)
    copy = spark.read.schema(COPY_SCHEMA).parquet(target)
    return copy.where(in_window(F.col("landed_at"), after, until)).select(*LINE_COLUMNS)


def packed_files(lines: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """``file_path``, ``path_date`` and ``bundle``, the number of the day's output file that the source file goes to."""
    sizes = lines.groupBy("file_path").agg(F.sum(F.octet_length("line") + 1).alias("bytes")).withColumn(
        "path_date", path_date(F.col("file_path")))
    before = Window.partitionBy("path_date").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("file_path", "path_date",
                        F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / target_bytes).alias("bundle"))


def compact(lines: DataFrame, target: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Add the lines of all ``*.json.gz`` files that the copy at ``target`` lacks; returns the copy's figures by day.

    Returns ``path_date`` (null for paths without a date), ``source_files``,
    ``lines``, ``first_landed``, ``last_landed`` and ``compacted_files``, all
    read back from the copy.
    """
    spark, target = lines.sparkSession, target.rstrip("/")
    done = read_compacted(spark, target).select("file_path").distinct()
    new = lines.where(F.col("file_path").endswith(RAW_SUFFIX)).select(*LINE_COLUMNS).join(done, "file_path", "left_anti")
    bundled = new.join(packed_files(new, target_bytes), "file_path").repartition("path_date", "bundle")
    (bundled.sortWithinPartitions("path_date", "bundle", "file_path", "line_no").select(*LINE_COLUMNS, "path_date")
     .write.partitionBy("path_date").mode("append").option("compression", "zstd").parquet(target))
    stored = spark.read.schema(COPY_SCHEMA).parquet(target).select("*", F.col("_metadata.file_path").alias("compacted"))
    return stored.groupBy("path_date").agg(
        F.count_distinct("file_path").alias("source_files"), F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
        F.count_distinct("compacted").alias("compacted_files"))


def compact_zone(spark: SparkSession, raw_root: str, after=None, until=None, target: str | None = None) -> DataFrame:
    """Compact the raw zone's files that landed in a window into ``compacted`` beside its day folders."""
    return compact(read_new_files(spark, raw_root, after, until), target or f"{raw_root.rstrip('/')}/compacted")
