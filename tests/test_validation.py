"""Envelope and payload rules on made-up raw lines (all events here are invented for the tests)."""

import json

import pytest
from pyspark.sql import functions as F

from keyfall.operators import envelope as E
from keyfall.operators import payload as P
from keyfall.operators import quality as Q
from keyfall.operators.curate import build_attempts

GOOD = {"event_id": "e1", "session_id": "s1", "event_type": "word_spawn", "timestamp": "2026-03-02T10:30:45.123Z",
        "metadata": {"word": "cat", "spawn_x": 10, "initial_speed": 1.5, "page_url": "https://x.example/"},
        "web_context": {"timezone": "UTC", "language": "en-US", "country": "US", "region": "CA"}}


def _with(**changes):
    ev = json.loads(json.dumps(GOOD))
    for k, v in changes.items():
        if v is _DROP:
            ev.pop(k, None)
        else:
            ev[k] = v
    return json.dumps(ev)


_DROP = object()

ENVELOPE_CASES = [
    (json.dumps(GOOD), []),
    (_with(event_id=""), ["event_id"]),
    (_with(event_id=_DROP), ["event_id"]),
    (_with(session_id=""), ["session_id"]),
    (_with(event_type="bogus"), ["event_type"]),
    (_with(timestamp="not-a-time"), ["timestamp"]),
    (_with(timestamp="2026"), ["timestamp"]),
    (_with(timestamp="10:30:45"), ["timestamp"]),
    (_with(timestamp="2026-02-30T10:00:00Z"), ["timestamp"]),
    (_with(timestamp="2026-03-02T10:30:45Z"), []),
    (_with(timestamp="2026-03-02T19:30:45+09:00"), []),
    (_with(timestamp=None), ["timestamp"]),
    (_with(metadata=_DROP), ["metadata"]),
    (_with(metadata=None), ["metadata"]),
    (_with(metadata={}), []),
    (_with(web_context="KR"), ["web_context"]),
    (_with(web_context=_DROP), []),
    (_with(web_context=None), []),
    (_with(event_id="", event_type="x", metadata=None), ["event_id", "event_type", "metadata"]),
    ('{"event_id": "e1", "session_id": "s1", "event_ty', ["not_object"]),
    ("[1, 2]", ["not_object"]),
    ('"just text"', ["not_object"]),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [("raw/2026/03/02/events_a.json.gz", i, line) for i, (line, _) in enumerate(ENVELOPE_CASES)]
    rows += [("raw/2026/03/02/events_a.json.gz", 100, "   "),
             ("raw/2026/03/02/events_b.json", 0, json.dumps(GOOD))]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    return df.withColumn("landed_at", F.to_timestamp(F.lit("2026-03-02 12:00:00")))


def test_envelope_codes(raw):
    got = {r.line_no: r.error_codes for r in E.validate_envelope(raw).collect()}
    assert len(got) == len(ENVELOPE_CASES)
    for i, (_, codes) in enumerate(ENVELOPE_CASES):
        assert got[i] == codes, ENVELOPE_CASES[i][0]


def test_split_covers_every_line_once(raw):
    split = Q.split_valid_invalid(raw).collect()
    assert len(split) == len(ENVELOPE_CASES)
    valid = sum(1 for r in split if r.side == "valid")
    assert valid == sum(1 for _, c in ENVELOPE_CASES if not c)
    metrics = Q.validation_metrics(raw).first()
    assert (metrics.total, metrics.valid, metrics.invalid) == (len(split), valid, len(split) - valid)


def test_error_records_shape(raw):
    errors = {r.line_no: r for r in Q.validation_errors(raw).collect()}
    assert errors[1].event_id == "" and errors[1].error_type == "ValidationError"
    assert errors[2].event_id == "unknown"
    assert errors[19].event_id == "unknown" and errors[19].error_message == "not_object"
    assert errors[18].error_message == "event_id,event_type,metadata"


STRICT_CASES = [
    ({"event_type": "game_start", "metadata": {}}, []),
    ({"event_type": "game_start", "metadata": {"page_dwell_time_ms": -5}}, []),
    ({"event_type": "word_spawn", "metadata": {"word": "", "spawn_x": 1, "initial_speed": 1}}, ["word"]),
    ({"event_type": "word_spawn", "metadata": {"word": "a" * 101, "spawn_x": -1, "initial_speed": 0}},
     ["initial_speed", "spawn_x", "word"]),
    ({"event_type": "word_typed_correct", "metadata": {"word": "a", "time_to_type_ms": None, "current_speed": 1}},
     ["time_to_type_ms"]),
    ({"event_type": "word_typed_correct", "metadata": {"word": "a", "time_to_type_ms": "42", "current_speed": 1}}, []),
    ({"event_type": "word_typed_incorrect", "metadata": {"attempted": "", "match_ratio": 1}}, []),
    ({"event_type": "word_typed_incorrect", "metadata": {"attempted": "x", "match_ratio": 1.01}}, ["match_ratio"]),
    ({"event_type": "game_over", "metadata": {"final_score": 1, "words_typed": 1, "words_missed": -1,
                                              "active_play_time_ms": 5, "final_speed": 1.2}}, ["words_missed"]),
    ({"event_type": "word_missed", "metadata": {"word": "a", "speed": 0, "page_url": 5}}, ["page_url", "speed"]),
]


def test_payload_rules(spark):
    lines = []
    for i, (change, _) in enumerate(STRICT_CASES):
        ev = dict(GOOD, event_id=f"e{i}", **change)
        lines.append(("raw/2026/03/02/events_c.json.gz", i, json.dumps(ev)))
    raw = spark.createDataFrame(lines, "file_path string, line_no long, line string").withColumn(
        "landed_at", F.current_timestamp())
    got = {r.line_no: r.failed_fields for r in P.validate_metadata(raw).collect()}
    for i, (_, fields) in enumerate(STRICT_CASES):
        assert got[i] == fields, STRICT_CASES[i]
    strict_errors = Q.error_summary(raw, strict=True).collect()
    assert {r.error_type for r in strict_errors} == {"ValueError"}


def test_failure_rate_alert_threshold(spark):
    def batch(n_bad, n_total, hour):
        return [("raw/2026/03/02/events_d.json.gz", hour * 100 + i,
                 "{" if i < n_bad else json.dumps(dict(GOOD, event_id=f"h{hour}-{i}")), hour) for i in range(n_total)]
    rows = batch(5, 10, 1) + batch(6, 10, 7)
    raw = spark.createDataFrame(rows, "file_path string, line_no long, line string, h int").withColumn(
        "landed_at", F.timestamp_seconds(F.lit(1772409600) + F.col("h") * 3600)).drop("h")
    got = {r.total: (r.invalid, r.alert) for r in Q.failure_rate_alert(raw).collect()}
    alerts = sorted((r.invalid, r.alert) for r in Q.failure_rate_alert(raw).collect())
    assert alerts == [(5, False), (6, True)]
    assert got


def test_visible_words_keep_the_types_that_were_sent(spark):
    # Invented event whose list mixes a number and text.
    line = json.dumps({"event_id": "a", "session_id": "s", "event_type": "word_typed_correct",
                       "timestamp": "2026-03-01", "metadata": {"word": "x", "visible_words": [1, "a"]}})
    raw = spark.createDataFrame([("raw/a.json.gz", line)], "file_path string, line string")
    assert build_attempts(E.valid_events(raw)).first().visible_words == '[1,"a"]'
