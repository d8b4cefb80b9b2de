"""Round trips and reruns of the writers, the batch load, the catalog and the ingest side."""

import gzip
import json
import os

import pytest
from keyfall.operators import curate, envelope, ingest
from keyfall.plans.landing import land_requests
from keyfall.session import scratch_path
from keyfall.sinks import tables as sinks


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/raw_lines.parquet")


def test_sessions_sink_rerun_replaces_batch(spark, raw):
    path = scratch_path(spark, "t_sessions")
    rows = curate.build_sessions(envelope.valid_events(raw), "2026-07-20T00:00:00Z")
    first = sorted(sinks.sessions_sink(rows, path, "b1").collect())
    second = sorted(sinks.sessions_sink(rows, path, "b1").collect())
    assert first == second
    assert spark.read.parquet(path).count() == rows.count()


def test_empty_batch_writes_nothing(spark, raw):
    path = scratch_path(spark, "t_empty")
    empty = curate.build_attempts(envelope.valid_events(raw.limit(0)), None)
    assert sinks.attempts_sink(empty, path, "b1").count() == 0
    assert not os.path.exists(path)


def test_seed_word_catalog_job_is_idempotent(spark, data_dir):
    from keyfall.plans import jobs
    target = scratch_path(spark, "t_seed")
    first = sorted(map(tuple, jobs.seed_word_catalog(spark, f"{data_dir}/sf0.01", target).collect()))
    second = sorted(map(tuple, jobs.seed_word_catalog(spark, f"{data_dir}/sf0.01", target).collect()))
    assert first == second and len(first) == len({(r[1], r[2]) for r in first})
