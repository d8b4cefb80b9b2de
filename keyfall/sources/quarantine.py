"""Quarantine files of past loads: one row per file with its bad events and errors.

Files live under ``quarantine/YYYY/MM/DD/``; a day filter is a prefix filter
on ``file_path``, which Parquet can push into the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfall.functions.encode import explode_indexed

ERROR_FIELDS = ("event_id", "event_type", "error_type", "error_message", "timestamp")


def quarantine_scan(quarantine_files: DataFrame, day: _dt.date | str | None = None) -> DataFrame:
    """One row per quarantined event of one day (or all days), paired with its error record."""
    files = quarantine_files
    if day is not None:
        d = day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))
        files = files.filter(F.col("file_path").startswith(f"quarantine/{d:%Y/%m/%d}/"))
    exploded = files.select("file_path", "batch_timestamp", "validation_errors",
                            explode_indexed(F.col("invalid_events"), "position", "raw_event"))
    err = F.try_element_at(F.col("validation_errors"), (F.col("position") + 1).cast("int"))
    return exploded.select("file_path", F.col("position").cast("long"), "batch_timestamp", "raw_event",
                           *[err[f].alias(f) for f in ERROR_FIELDS])


QUARANTINE_SCAN_SQL = """
SELECT file_path, CAST(i - 1 AS BIGINT) AS position, batch_timestamp, invalid_events[i] AS raw_event,
       validation_errors[i].event_id AS event_id, validation_errors[i].event_type AS event_type,
       validation_errors[i].error_type AS error_type, validation_errors[i].error_message AS error_message,
       validation_errors[i].timestamp AS timestamp
FROM (SELECT *, generate_subscripts(invalid_events, 1) AS i FROM quarantine_batches)
"""


def quarantine_total(quarantine_files: DataFrame) -> DataFrame:
    """Files, summed invalid counts and listed bad events over all quarantine files."""
    return quarantine_files.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("invalid_count"), F.lit(0)).cast("long").alias("invalid_total"),
        F.coalesce(F.sum(F.coalesce(F.array_size("invalid_events"), F.lit(0))), F.lit(0)).cast("long")
        .alias("listed_events"))


QUARANTINE_TOTAL_SQL = """
SELECT COUNT(*) AS files, CAST(COALESCE(SUM(invalid_count), 0) AS BIGINT) AS invalid_total,
       CAST(COALESCE(SUM(COALESCE(len(invalid_events), 0)), 0) AS BIGINT) AS listed_events
FROM quarantine_batches
"""


def quarantine_errors_by_type(quarantine_files: DataFrame) -> DataFrame:
    """Error types over every stored error record, most frequent first."""
    errs = quarantine_files.select(F.explode("validation_errors").alias("e"))
    return (errs.groupBy(F.col("e.error_type").alias("error_type")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("error_type").asc_nulls_last()))


QUARANTINE_ERRORS_BY_TYPE_SQL = """
SELECT e.error_type AS error_type, COUNT(*) AS count
FROM (SELECT UNNEST(validation_errors) AS e FROM quarantine_batches)
GROUP BY 1 ORDER BY count DESC, error_type NULLS LAST
"""
