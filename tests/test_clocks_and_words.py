"""Clock errors and nearest catalog words, compared with plain computations."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyfall.operators import envelope
from keyfall.plans import jobs


def plain_offsets(events):
    files, times = defaultdict(list), defaultdict(list)
    for e in events:
        files[e.session_id, e.file_path].append(e)
        times[e.session_id].append(e.event_time)
    gaps = defaultdict(list)
    for (session, _), own in files.items():
        gaps[session].append((own[0].landed_at - max(e.event_time for e in own)) // dt.timedelta(milliseconds=1))
    return {s: (len(g), min(g), len(times[s]), sum(
        t.date() != (t + dt.timedelta(milliseconds=min(g))).date() for t in times[s])) for s, g in gaps.items()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_clock_offsets(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    events = envelope.distinct_valid_events(spark.read.parquet(f"{root}/raw_lines.parquet"))
    want = plain_offsets(events.select("session_id", "file_path", "landed_at", "event_time").collect())
    assert {r[0]: r[1:] for r in jobs.clock_offsets(spark, root).collect()} == want
    assert any(row[3] for row in want.values())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_every_uncataloged_word_is_there(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = jobs.probable_catalog_words(spark, root)
    assert found.select("intended_word").distinct().count() == jobs.uncataloged_words(spark, root).count() > 0
    assert found.where(F.levenshtein("intended_word", "word") != F.col("distance")).count() == 0
