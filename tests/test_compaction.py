"""The compacted copy of the raw zone holds every line once and loads like the zone itself."""

import pytest
from pyspark.sql import functions as F
from keyfall.session import scratch_path
from keyfall.sinks.compaction import compact, read_compacted


def rows(df):
    return sorted(map(tuple, df.select("file_path", "landed_at", "line_no", "line").collect()))


@pytest.mark.parametrize("target_bytes", [1 << 30, 20_000])
def test_copy_holds_every_line_once(spark, data_dir, target_bytes):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_lines.parquet")
    first = raw.limit(1).select(F.lit("elsewhere/x.json.gz").alias("file_path"), "landed_at", "line_no", F.lit(" ").alias("line"))
    raw = raw.unionByName(first).unionByName(first.withColumn("file_path", F.lit("raw/2026/03/01/not.json")))
    zone, target = raw.where(F.col("file_path").endswith(".json.gz")), scratch_path(spark, "t_compact")
    # Half of the files, then all, twice.
    some = raw.where(F.xxhash64("file_path") % 2 == 0)
    compact(some, target, target_bytes).collect()
    for _ in range(2):
        days = compact(raw, target, target_bytes).collect()
    assert rows(read_compacted(spark, target)) == rows(zone)
    want = {r.d: r for r in zone.groupBy(F.regexp_extract("file_path", "^raw/(.{10})/", 1).alias("d")).agg(
        F.count_distinct("file_path").alias("files"), F.count("*").alias("lines"), F.min("landed_at").alias("low"),
        F.max("landed_at").alias("high")).collect()}
    assert {f"{r.path_date:%Y/%m/%d}" if r.path_date else "": r[1:5] for r in days} == {d: r[1:] for d, r in want.items()}
    assert all(1 <= r.compacted_files <= r.source_files for r in days)
    if target_bytes > 1 << 20:
        assert all(r.compacted_files <= 2 for r in days)
