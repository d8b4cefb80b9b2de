"""Readers for the stored tables.

Every table is a Parquet dataset named ``<root>/<name>.parquet``.  The readers
only name the path; projections and filters applied later are pushed into the
scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(root, name))
