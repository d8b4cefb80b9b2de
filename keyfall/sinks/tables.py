"""Partitioned writers for the curated tables, the legacy table, quarantine and the catalog.

Layout rules:

* Rows are dealt to tasks by partition date and cluster keys and sorted within
  each task, so Parquet statistics skip row groups on session_id.  The deal is
  a rebalance: Spark splits what is too large for a task, even rows of one key,
  and joins what is small, from the sizes that it measures.  Rows that come
  with their partition date stay in their tasks and are only sorted there,
  which costs nothing if they are in that order already.
* Given a ``batch_id``, all rows of the batch stand in its own folder,
  ``<table>/batch_id=<id>/``, which a rerun replaces as a whole, whatever days
  it covers.  Without a batch id the write appends.
* An empty input writes nothing, except that a rerun empties its batch.

Every writer returns what it stored, read back from the target.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfall.functions.time import utc_date
from keyfall.operators.catalog import catalog_problems


def batch_folder(path: str, batch_id: str) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def _has_batch(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.schema("x int").parquet(folder)
        return True
    except AnalysisException:
        return False


def read_batch(spark: SparkSession, path: str, batch_id: str, schema: StructType) -> DataFrame:
    """The stored rows of one batch; none if it was never stored."""
    if not _has_batch(spark, batch_folder(path, batch_id)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(path, batch_id))


def _write_partitioned(df: DataFrame, path: str, date_col: str, cluster: list[str], batch_id: str | None,
                       fmt: str = "parquet", dealt: bool = False) -> None:
    """Write ``df`` below ``path`` by date, replacing the batch's folder when there is a batch id."""
    rows = df if dealt else df.hint("rebalance", date_col, *cluster)
    writer = rows.sortWithinPartitions(date_col, *cluster).write.partitionBy(date_col).format(fmt).option("partitionOverwriteMode", "static")
    if batch_id is None:
        writer.mode("append").save(path)
    else:
        writer.mode("overwrite").save(batch_folder(path, batch_id))


def clear_batch(spark: SparkSession, path: str, batch_id: str | None, schema: StructType, date_col: str,
                fmt: str = "parquet") -> None:
    """Leave a batch that an earlier run stored without rows; does nothing if there is none."""
    if batch_id is not None and _has_batch(spark, batch_folder(path, batch_id)):
        _write_partitioned(spark.createDataFrame([], schema), path, date_col, [], batch_id, fmt)


def _stored_counts(df: DataFrame, path: str, date_col: str, batch_id: str | None) -> DataFrame:
    """Rows of each partition just written, counted from the stored files."""
    reader = df.sparkSession.read.schema(df.schema)
    if batch_id is not None:
        stored = reader.parquet(batch_folder(path, batch_id))
    else:
        written = df.select(date_col).distinct()
        stored = reader.parquet(path)
        stored = stored.join(written, stored[date_col].eqNullSafe(written[date_col]), "left_semi")
    return stored.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows")).select(
        date_col, F.lit(batch_id).cast("string").alias("batch_id"), "rows")


def _sink(df: DataFrame, path: str, date_col: str, time_col: str, cluster: list[str], batch_id: str | None,
          check_empty: bool, read_back: bool) -> DataFrame | None:
    spark = df.sparkSession
    dealt = date_col in df.columns
    dated = df if dealt else df.withColumn(date_col, utc_date(F.col(time_col)))
    keep = check_empty and not dealt
    if keep:
        dated.persist(StorageLevel.DISK_ONLY)  # so that looking for a row is not a second run of a long job
    try:
        if check_empty and dated.isEmpty():
            clear_batch(spark, path, batch_id, dated.schema, date_col)
            return spark.createDataFrame([], f"{date_col} date, batch_id string, rows bigint")
        _write_partitioned(dated, path, date_col, cluster, batch_id, dealt=dealt)
    finally:
        if keep:
            dated.unpersist()
    return _stored_counts(dated, path, date_col, batch_id) if read_back else None


def sessions_sink(df: DataFrame, path: str, batch_id: str | None = None,
                  check_empty: bool = True, read_back: bool = True) -> DataFrame | None:
    """Store sessions partitioned by UTC date of game_over_timestamp, clustered by session_id.

    Callers that already know the input is non-empty and its size (the batch
    load) pass ``check_empty=False, read_back=False`` to skip two extra jobs.
    Rows from ``build_sessions(..., to_store=True)`` are written by the tasks
    that pair them.
    """
    return _sink(df, path, "game_over_date", "game_over_timestamp", ["session_id"], batch_id, check_empty, read_back)


def attempts_sink(df: DataFrame, path: str, batch_id: str | None = None,
                  check_empty: bool = True, read_back: bool = True) -> DataFrame | None:
    """Store attempts partitioned by UTC date of timestamp, clustered by session_id, was_correct."""
    return _sink(df, path, "event_date", "timestamp", ["session_id", "was_correct"], batch_id, check_empty, read_back)


def word_results_sink(df: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Store the results of fallen words partitioned by UTC date of spawn_time, clustered by session_id."""
    return _sink(df, path, "spawn_date", "spawn_time", ["session_id"], batch_id, True, True)


def events_sink(flat: DataFrame, path: str) -> DataFrame:
    """Append flat legacy-style events by UTC event date, clustered by session_id, event_type."""
    return _sink(flat, path, "event_date", "timestamp", ["session_id", "event_type"], None, True, True).drop("batch_id")


QUARANTINE_SCHEMA = ("source_file string, line_no bigint, event_id string, event_type string, "
                     "error_type string, error_message string, timestamp string, raw_line string, "
                     "batch_timestamp timestamp, batch_id string, batch_date date")


def quarantine_rows(errors: DataFrame, batch_timestamp: Column, batch_id: str) -> DataFrame:
    """Error records (from ``quality.error_records``) in the stored quarantine layout."""
    return errors.select(
        F.col("file_path").alias("source_file"), "line_no", "event_id", "event_type", "error_type",
        "error_message", "timestamp", F.col("line").alias("raw_line"),
        batch_timestamp.alias("batch_timestamp"), F.lit(str(batch_id)).alias("batch_id"),
        utc_date(batch_timestamp).alias("batch_date"))


def quarantine_sink(rows: DataFrame, path: str, batch_id: str, check_empty: bool = True,
                    read_back: bool = True) -> DataFrame | None:
    """Store a batch's quarantine rows as JSON by batch date, replacing all that an earlier run of it stored."""
    spark = rows.sparkSession
    stored = rows.drop("batch_id")
    if check_empty and rows.isEmpty():
        clear_batch(spark, path, batch_id, stored.schema, "batch_date", "json")
        return spark.createDataFrame([], QUARANTINE_SCHEMA) if read_back else None
    _write_partitioned(stored, path, "batch_date", ["source_file", "line_no"], batch_id, "json")
    return read_quarantine(spark, path, batch_id=batch_id) if read_back else None


def read_quarantine(spark: SparkSession, path: str, day=None, batch_id: str | None = None) -> DataFrame:
    """Stored quarantine rows, optionally for one batch date and/or batch id (partition-pruned)."""
    stored = spark.read.schema(QUARANTINE_SCHEMA).json(path)
    if day is not None:
        stored = stored.filter(F.col("batch_date") == F.lit(str(day)).cast("date"))
    if batch_id is not None:
        stored = stored.filter(F.col("batch_id") == F.lit(str(batch_id)))
    return stored.select(*[c.split(" ")[0] for c in QUARANTINE_SCHEMA.split(", ")])


def catalog_sink(catalog: DataFrame, path: str) -> DataFrame:
    """Store the catalog partitioned by lang; a language's rows are replaced, never appended.

    Any bad row fails the whole load before anything is written.
    """
    bad = catalog_problems(catalog).limit(1).count()
    if bad:
        raise ValueError("word catalog has invalid rows; nothing was stored")
    (catalog.repartitionByRange("lang", "word").sortWithinPartitions("lang", "word")
     .write.partitionBy("lang").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))
    stored = catalog.sparkSession.read.parquet(path)
    return stored.select("id", "lang", "word", "length")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a whole table to a new folder and return it read back.

    Used for merged tables: the new version is complete before anyone reads
    it, and the previous version is left untouched.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result once to the shared folder and read it back.

    Jobs that use parsed events in several branches (a self-join, a join with
    their own aggregate) would otherwise re-scan and re-parse the raw lines in
    every branch.  A staged Parquet copy is parsed once, prunes columns on
    each read and cuts the lineage, so a lost executor re-reads the staged
    files instead of recomputing the parse.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
