"""Plan shapes the design relies on: JVM-only event path, bounded top-k, broadcast catalog, partition pruning."""

import pytest
from pyspark.sql import functions as F

from keyfall.operators import envelope, quality
from keyfall.plans import jobs
from keyfall.session import scratch_path
from keyfall.sinks import tables as sinks


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["validate_envelope", "build_attempts", "closest_match", "assign_games",
                                  "game_totals", "word_outcomes", "build_sessions"])
def test_event_path_has_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_top_rankings_is_bounded_top_k(spark, data_dir):
    plan = _plan(jobs.top_rankings(spark, f"{data_dir}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


def test_word_stats_broadcasts_the_small_side(spark, data_dir):
    plan = _plan(jobs.word_stats(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["build_sessions_per_game", "game_totals"])
def test_numbering_games_broadcasts_no_events(spark, data_dir, name):
    assert "Broadcast" not in _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_raw_scan_pushes_the_file_filter_and_prunes_columns(spark, data_dir):
    df = jobs.validate_envelope(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(file_path,.json.gz)" in plan
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_stored_quarantine_prunes_partitions(spark, data_dir):
    path = scratch_path(spark, "t_plan_quarantine")
    raw = spark.read.parquet(f"{data_dir}/sf0.01/raw_lines.parquet")
    rows = sinks.quarantine_rows(quality.error_records(quality.tag_lines(raw)),
                                 F.lit("2026-03-01 00:00:00").cast("timestamp"), "b7")
    sinks.quarantine_sink(rows, path, "b7")
    one = sinks.read_quarantine(spark, path, day="2026-03-01", batch_id="b7")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "batch_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert one.count() > 0


def test_envelope_strings_are_read_without_writing_json(spark):
    lines = spark.createDataFrame([("a.json.gz", 0, "{}")], "file_path string, line_no long, line string")
    plan = envelope.parse_envelope(lines)._jdf.queryExecution().analyzed().toString()
    assert "try_variant_get" in plan and "to_json" not in plan
