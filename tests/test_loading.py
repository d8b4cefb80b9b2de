"""Loads by game, checks for unloaded files, and the effects of schema and rule changes."""

import json

from pyspark.sql import functions as F

from keyfall.operators import envelope, games, quality
from keyfall.plans import jobs
from keyfall.session import scratch_path
from keyfall.sinks.tables import attempts_sink
from tests.test_reruns import event, lines


def test_games_are_loaded_once_with_their_attempts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.session_id, r.game_no): r for r in jobs.load_games(spark, root, "2026-07-20T00:00:00Z").collect()}
    want = jobs.build_sessions_per_game(spark, root).collect()
    assert {(r.session_id, r.game_no): r.final_score for r in want} == {k: r.final_score for k, r in got.items()}
    typed = jobs.assign_games(spark, root).where(F.col("event_type").isin(*envelope.ATTEMPT_TYPES)).groupBy(
        "session_id", "game_no").agg(F.count("*").alias("n"), F.count_if(F.col("event_type").endswith("_correct"))
                                     .alias("c")).collect()
    counts = {(r.session_id, r.game_no): (r.n, r.c) for r in typed}
    assert {k: (r.attempts, r.correct) for k, r in got.items()} == {k: counts.get(k, (0, 0)) for k in got}


def test_rule_changes(spark):
    raw = lines(spark, [event("a", "word_spawn", "2026-03-01", word="", spawn_x=1, initial_speed=0), "broken",
                        event("b", "word_spawn", "2026-03-01", word="x", spawn_x=1, initial_speed=1)])
    got = {(r.change, r.event_type, r.rule, r.events) for r in quality.rule_change_impact(raw).collect()}
    assert got == {("rejected", "word_spawn", "word", 1), ("rejected", "word_spawn", "initial_speed", 1)}
    back = {(r.change, r.rule) for r in quality.rule_change_impact(raw, 2, 1).collect()}
    assert back == {("accepted", "word"), ("accepted", "initial_speed")}
    assert quality.rule_change_impact(raw, 2, 2).count() == 0


def test_schema_drift_equals_reading_the_json(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_lines.parquet")
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array",
             type(None): "null"}
    want, totals = {}, {}
    for r in raw.where(F.col("file_path").endswith(".json.gz")).collect():
        try:
            parsed = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(parsed, dict):
            continue
        kind = parsed.get("event_type") if isinstance(parsed.get("event_type"), str) else None
        totals[kind] = totals.get(kind, 0) + 1
        for parent in ("", "metadata", "web_context"):
            fields = parsed if not parent else parsed.get(parent)
            for name, value in (fields.items() if isinstance(fields, dict) else ()):
                key = (kind, parent, name, kinds[type(value)])
                want[key] = want.get(key, 0) + 1
    got = {tuple(r[:4]): (r.events, r.share) for r in quality.schema_drift(raw).collect()}
    assert got == {k: (n, n / totals[k[0]]) for k, n in want.items()}


def test_storing_rows_makes_them_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    rows = spark.range(0, 100, 1, 2).selectExpr(
        "cast(id as string) session_id", "true was_correct", "timestamp_seconds(id) timestamp")
    stored = attempts_sink(rows.mapInPandas(counted, rows.schema), scratch_path(spark, "t_once"), "0")
    assert stored.first().rows == made.value == 100
