"""Reruns, repeated landings and restarts leave exactly the rows that they report."""

import json
from glob import glob

import pytest
from pyspark.sql import functions as F

from keyfall.operators import curate, envelope
from keyfall.plans import jobs
from keyfall.plans.landing import land_requests
from keyfall.session import scratch_path
from keyfall.sinks import tables as sinks


def event(event_id, kind, time, session="s1", **metadata):
    """An invented event line."""
    return json.dumps({"event_id": event_id, "session_id": session, "event_type": kind, "timestamp": time,
                       "metadata": metadata})


def lines(spark, texts, path="raw/2026/03/01/events_a.json.gz"):
    rows = [(path, i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string").withColumn(
        "landed_at", F.to_timestamp(F.lit("2026-03-01 01:00:00")))


def stored(spark, out):
    def count(table):
        return spark.read.parquet(f"{out}/{table}").count() if glob(f"{out}/{table}/*/*/*") else 0
    return count("sessions"), count("attempts"), sinks.read_quarantine(spark, f"{out}/quarantine").count()


def test_batch_id_stays_text(spark):
    rows = curate.build_attempts(envelope.valid_events(lines(spark, [
        event("d", "word_typed_correct", "2026-03-01", word="x")])))
    assert [r.batch_id for r in sinks.attempts_sink(rows, scratch_path(spark, "t_text"), "007").collect()] == ["007"]


def test_a_line_is_one_json_object(spark):
    good = event("a", "game_start", "2026-03-01")
    texts = [good, f"  {good}\t", good + " trailing", good + good, f"{good},{good}", good + "]", "7", "[1]", '"x"',
             good[:-1] + ', "event_id": "z"}', '{"a": 1, "a": 2}', event("a", "game_start", "2026-03-01\n"),
             event("a", "game_start", "2026-03-01T10:00Z\n"), good + ',"<end>"']
    codes = [r.error_codes for r in envelope.validate_envelope(lines(spark, texts)).orderBy("line_no").collect()]
    broken, missing = ["not_object"], ["event_id", "session_id", "event_type", "timestamp", "metadata"]
    assert codes == [[], []] + [broken] * 7 + [[], missing, ["timestamp"], ["timestamp"], broken]


@pytest.fixture
def seoul(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_staged_files_hold_only_what_the_job_reads(spark, data_dir):
    assert envelope.V not in jobs._staged_events(spark, f"{data_dir}/sf0.001").columns
    ends = jobs._staged_ends(spark, f"{data_dir}/sf0.001")
    assert {r[0] for r in ends.select("event_type").distinct().collect()} == {"game_start", "game_over"}


def test_migrations_store_what_they_return(spark, data_dir):
    for job in (jobs.migrate_sessions, jobs.migrate_attempts):
        target = scratch_path(spark, "t_migration")
        rows = job(spark, f"{data_dir}/sf0.001", "2026-07-20T00:00:00Z", target)
        assert spark.read.parquet(target).count() == rows.count() > 0
