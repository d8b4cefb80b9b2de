"""Game numbering, pairing and per-game metrics against brute-force Python versions.

The events are invented for the tests: two replayed games under one page
load, an event before any start, an unfinished game, and a long session that
crosses many one-minute chunks.
"""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyfall.operators import curate, envelope, games

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def line(eid, sid, etype, seconds, **md):
    ts = (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    return json.dumps({"event_id": eid, "session_id": sid, "event_type": etype, "timestamp": ts,
                       "metadata": md, "web_context": {"timezone": "UTC", "language": "en", "country": "US",
                                                       "region": "CA"}})


def over(eid, sid, seconds, score):
    return line(eid, sid, "game_over", seconds, final_score=score, words_typed=1, words_missed=0,
                final_speed=1.5, active_play_time_ms=1000, page_dwell_time_ms=2000, idle_time_ms=0)


def build_lines():
    out = [
        line("a0", "s1", "word_spawn", 0, word="early"),          # before any start: game 0
        line("a1", "s1", "game_start", 1, page_dwell_time_ms=500),
        line("a2", "s1", "word_spawn", 1, word="cat"),             # same instant as the start
        line("a3", "s1", "word_typed_correct", 2, word="cat", attempted="cat", current_speed=2.5,
             visible_words=["cat"]),
        over("a4", "s1", 9, 6),
        line("a5", "s1", "game_start", 20, page_dwell_time_ms=0),
        line("a6", "s1", "word_typed_incorrect", 21, attempted="do", visible_words=["dog"]),
        over("a7", "s1", 26.001, 0),                               # trailing gap 5001 ms
        over("a8", "s1", 27, 0),                                    # second game_over of game 2
        line("b1", "s2", "game_start", 0),
        line("b2", "s2", "word_missed", 3, word="x", speed=1.0),    # unfinished game
    ]
    # A long session: 30 games over about an hour, crossing many minute chunks.
    n = 0
    for g in range(30):
        base = g * 130
        out.append(line(f"m{n}", "mon", "game_start", base)); n += 1
        for k in range(5):
            out.append(line(f"m{n}", "mon", "word_spawn", base + 20 * k + 0.5, word="w")); n += 1
        out.append(over(f"m{n}", "mon", base + 125, g)); n += 1
    return out


@pytest.fixture(scope="module")
def events(spark):
    rows = [("raw/2026/03/02/events_g.json.gz", i, text) for i, text in enumerate(build_lines())]
    raw = spark.createDataFrame(rows, "file_path string, line_no long, line string").withColumn(
        "landed_at", F.to_timestamp(F.lit("2026-03-02 12:00:00")))
    return envelope.distinct_valid_events(raw)


def brute_games(rows):
    rank = {"game_start": 0, "game_over": 2}
    by_session = defaultdict(list)
    for r in rows:
        by_session[r.session_id].append(r)
    out = {}
    for evs in by_session.values():
        evs.sort(key=lambda r: (r.event_time, rank.get(r.event_type, 1), r.event_id))
        g = 0
        for r in evs:
            g += r.event_type == "game_start"
            out[r.event_id] = g
    return out


def test_assign_games_matches_brute_force(events):
    got = {r.event_id: r.game_no for r in games.assign_games(events).collect()}
    want = brute_games(events.select("event_id", "session_id", "event_type", "event_time").collect())
    assert got == want
    assert got["a0"] == 0 and got["a2"] == 1 and got["a6"] == 2


def test_assign_games_on_table_data(spark, data_dir):
    from keyfall.plans import jobs
    numbered = jobs.assign_games(spark, f"{data_dir}/sf0.01")
    got = {r.event_id: r.game_no for r in numbered.collect()}
    ev = envelope.distinct_valid_events(spark.read.parquet(f"{data_dir}/sf0.01/raw_lines.parquet"))
    want = brute_games(ev.select("event_id", "session_id", "event_type", "event_time").collect())
    assert got == want


def test_all_pairs_pairing_multiplies(events):
    rows = curate.build_sessions(events.filter(F.col("session_id") == "s1"), "2026-03-03T00:00:00Z").collect()
    assert len(rows) == 2 * 3


def test_per_game_sessions(events):
    rows = {(r.session_id, r.game_no): r for r in games.build_sessions_per_game(events).collect()}
    assert rows[("s1", 1)].final_score == 6
    assert rows[("s1", 2)].game_over_timestamp == T0 + dt.timedelta(seconds=26.001)
    assert ("s2", 1) not in rows
    assert len([k for k in rows if k[0] == "mon"]) == 30


def test_game_metrics(events):
    totals = {(r.session_id, r.game_no): r for r in games.game_totals(events).collect()}
    assert (totals[("s1", 1)].score, totals[("s1", 1)].typed, totals[("s1", 1)].reported_score) == (6, 1, 6)
    idle = {(r.session_id, r.game_no): (r.gap_ms, r.idle_ms) for r in games.idle_time(events).collect()}
    assert idle[("s1", 2)] == (5001, 5001)
    assert idle[("s1", 1)] == (7000, 7000)
    timing = {(r.session_id, r.game_no): r for r in games.game_timing(events).collect()}
    assert timing[("s1", 1)].active_ms == 8000 and timing[("s1", 1)].dwell_ms == 8500
    unfinished = [(r.session_id, r.game_no, r.events) for r in games.unfinished_games(events).collect()]
    assert unfinished == [("s2", 1, 2)]


def test_sessions_to_store_are_neither_moved_nor_sorted_after_pairing(spark, events):
    for tasks in (10_000_000, 1):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(curate, "TASK_PAIRS", tasks)
            rows = curate.build_sessions(events, "2026-03-03T00:00:00Z", to_store=True)
        plan = rows.sortWithinPartitions("game_over_date", "session_id")._jdf.queryExecution().executedPlan().toString()
        above = plan[:plan.index("SortMergeJoin")]
        assert "Sort " not in above and "Exchange" not in above
        plain = curate.build_sessions(events, "2026-03-03T00:00:00Z").withColumn(
            "game_over_date", F.to_date("game_over_timestamp"))
        assert sorted(map(str, rows.collect())) == sorted(map(str, plain.collect()))


def test_session_skew_report_ranks_the_long_session(spark):
    from keyfall.operators import quality
    rows = [("raw/2026/03/02/events_g.json.gz", i, text) for i, text in enumerate(build_lines())]
    raw = spark.createDataFrame(rows, "file_path string, line_no long, line string").withColumn(
        "landed_at", F.to_timestamp(F.lit("2026-03-02 12:00:00")))
    report = quality.session_skew_report(raw, top=2).orderBy("rank").collect()
    assert [(r.rank, r.session_id) for r in report] == [(1, "mon"), (2, "s1")]
    assert report[0].events == 210 and report[0].session_rows == 30 * 30
    assert report[1].session_rows == 2 * 3
    assert abs(sum(r.event_share for r in report) - (210 + 9) / (210 + 9 + 2)) < 1e-12


def test_attempts_by_game_language(spark):
    rows = [line("g1", "p1", "game_start", 0, game_language="ko"),
            line("g2", "p1", "word_typed_correct", 1, word="a", attempted="a"),
            line("g3", "p1", "word_typed_incorrect", 2, attempted="b"),
            line("g4", "p1", "game_start", 10),
            line("g5", "p1", "word_typed_correct", 11, word="c", attempted="c")]
    raw = spark.createDataFrame([("raw/2026/03/02/events_l.json.gz", i, t) for i, t in enumerate(rows)],
                                "file_path string, line_no long, line string").withColumn(
        "landed_at", F.to_timestamp(F.lit("2026-03-02 12:00:00")))
    got = {r.game_language: (r.games, r.correct, r.wrong, r.accuracy)
           for r in games.attempts_by_game_language(envelope.distinct_valid_events(raw)).collect()}
    assert got == {"ko": (1, 1, 1, 0.5), None: (1, 1, 0, 1.0)}


def test_game_end_reason_rules(spark):
    catalog = spark.createDataFrame([("x1", "en", "a", 1), ("x2", "en", "b", 1), ("x3", "en", "c", 1),
                                     ("x4", "ko", "가", 1), ("x5", "ko", "a", 1)],
                                    "id string, lang string, word string, length long")
    evs = [line("c1", "q", "game_start", 0)]
    evs += [line(f"c1s{i}", "q", "word_spawn", 1 + i, word=w) for i, w in enumerate(["a", "b", "c"])]
    evs += [line("c1m", "q", "word_missed", 5, word="b", speed=1.0), over("c1o", "q", 6, 1)]
    evs += [line("c2", "q", "game_start", 100), line("c2s", "q", "word_spawn", 101, word="zzz"),
            over("c2o", "q", 102, 0)]
    evs += [line("c3", "q", "game_start", 200)]
    evs += [line(f"c3m{i}", "q", "word_missed", 201 + i, word="a", speed=1.0) for i in range(10)]
    evs += [over("c3o", "q", 220, 0), line("c4", "q", "game_start", 300)]
    raw = spark.createDataFrame([("raw/2026/03/02/events_r.json.gz", i, t) for i, t in enumerate(evs)],
                                "file_path string, line_no long, line string").withColumn(
        "landed_at", F.to_timestamp(F.lit("2026-03-02 12:00:00")))
    got = {r.game_no: (r.misses, r.spawns, r.reason)
           for r in games.game_end_reason(envelope.distinct_valid_events(raw), catalog).collect()}
    assert got == {1: (1, 3, "completed"), 2: (0, 1, "timeout"), 3: (10, 0, "missed")}
