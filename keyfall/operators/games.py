"""Games within a session, and per-game metrics recomputed from events.

A session id is one page load and survives replays, so each ``game_start``
opens a new game under the same id.  ``game_no`` is the running count of
starts in event order (time, then start < other < game_over, then event_id).

A running count partitioned only by session would put a hot session (the
synthetic monitor plays continuously from one page load) in a single task.
Instead events are cut into one-minute chunks: the starts of each
(session, chunk) are counted and prefix-summed per session over chunks (a
table whose size is bounded by the session's time span, not its volume), and
the running count inside a chunk adds that offset.  The widest window is one
session-minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfall.functions.time import millis_between
from keyfall.operators.curate import SESSION_COLUMNS, game_over_projection, run_time_column
from keyfall.operators.envelope import md_double, md_long, md_string

CHUNK_MICROS = 60_000_000
ACTIVITY_TYPES = ("game_start", "word_typed_correct", "word_typed_incorrect")
IDLE_THRESHOLD_MS = 5000
MISS_LIMIT = 10


def type_rank() -> Column:
    return (F.when(F.col("event_type") == "game_start", F.lit(0))
            .when(F.col("event_type") == "game_over", F.lit(2)).otherwise(F.lit(1)))


def running_count(events: DataFrame, keys: list[str], event_type: str, name: str) -> DataFrame:
    """Add ``name``: how many events of a type there are up to each event, in event order, for equal ``keys``.

    Events and chunks both grow with the data, so neither is ever broadcast.  Without the hint Spark may do so: it
    judges stored events by the columns read, and one wide column that isn't makes the others look tiny.
    """
    counted = (F.col("event_type") == event_type).cast("long")
    base = events.withColumn("_chunk", F.floor(F.unix_micros("event_time") / F.lit(CHUNK_MICROS)).cast("long"))
    chunks = base.groupBy(*keys, "_chunk").agg(F.sum(counted).alias("_counted"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(*keys, "_chunk", F.coalesce(F.sum("_counted").over(before), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(*keys, "_chunk")
              .orderBy("event_time", type_rank(), "event_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (base.join(offsets.hint("merge"), [*keys, "_chunk"])
            .withColumn(name, (F.col("_offset") + F.sum(counted).over(within)).cast("long")).drop("_chunk", "_offset"))


def number_games(events: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Add ``game_no`` to (first-copy) valid events; ``extra`` columns ride along.

    Returns event_id, session_id, event_type, event_time, game_no and the extras.
    """
    base = events.select("event_id", "session_id", "event_type", "event_time", *(extra or []))
    return running_count(base, ["session_id"], "game_start", "game_no")


def assign_games(events: DataFrame) -> DataFrame:
    """One row per event with its game number (0 before the session's first start)."""
    return number_games(events).select("event_id", "session_id", "event_type", "event_time", "game_no")


def _first_over(figures: Column) -> Column:
    """The figures of a game's first game_over by event time, then event_id."""
    return F.min_by(figures, F.when(F.col("event_type") == "game_over",
                                    F.struct(F.col("event_time"), F.col("event_id"))))


def game_totals(events: DataFrame) -> DataFrame:
    """Per game (game_no >= 1): recomputed score, typed and missed beside the reported figures."""
    points = F.when((F.col("event_type") == "word_typed_correct"),
                    F.length(md_string("word")) * F.floor(md_double("current_speed")))
    figures = F.struct(md_long("final_score").alias("s"), md_long("words_typed").alias("t"),
                       md_long("words_missed").alias("m"))
    games = number_games(events, [points.cast("long").alias("_points"), figures.alias("_fig")])
    agg = games.filter(F.col("game_no") >= 1).groupBy("session_id", "game_no").agg(
        F.coalesce(F.sum("_points"), F.lit(0)).cast("long").alias("score"),
        F.count_if(F.col("event_type") == "word_typed_correct").alias("typed"),
        F.count_if(F.col("event_type") == "word_missed").alias("missed"),
        F.max(F.col("event_type") == "game_over").alias("_has_over"),
        _first_over(F.col("_fig")).alias("_rep"))
    return agg.select("session_id", "game_no", "score", "typed", "missed",
                      F.col("_rep.s").alias("reported_score"), F.col("_rep.t").alias("reported_typed"),
                      F.col("_rep.m").alias("reported_missed"), "_has_over")


def game_totals_audit(events: DataFrame) -> DataFrame:
    """Games with a game_over whose reported totals differ from the recomputed ones."""
    totals = game_totals(events).filter(F.col("_has_over"))

    def differs(mine: str, reported: str) -> Column:
        return F.coalesce(F.col(mine) != F.col(reported), F.lit(True))

    mismatched = F.array_compact(F.array(
        F.when(differs("score", "reported_score"), F.lit("score")),
        F.when(differs("typed", "reported_typed"), F.lit("typed")),
        F.when(differs("missed", "reported_missed"), F.lit("missed"))))
    return (totals.select("session_id", "game_no", mismatched.alias("mismatched"))
            .filter(F.size("mismatched") > 0))


def game_timing(events: DataFrame) -> DataFrame:
    """Per game: start and first game_over time, active and page-dwell milliseconds."""
    games = number_games(events, [md_long("page_dwell_time_ms").alias("_dwell")])
    agg = games.filter(F.col("game_no") >= 1).groupBy("session_id", "game_no").agg(
        F.min(F.when(F.col("event_type") == "game_start", F.col("event_time"))).alias("start_time"),
        F.min(F.when(F.col("event_type") == "game_over", F.col("event_time"))).alias("end_time"),
        F.min_by(F.col("_dwell"), F.when(F.col("event_type") == "game_start", F.col("event_time")))
        .alias("_dwell"))
    page_load_minus_end = millis_between(F.col("end_time"), F.col("start_time")) + F.col("_dwell")
    return agg.select("session_id", "game_no", "start_time", "end_time",
                      millis_between(F.col("end_time"), F.col("start_time")).alias("active_ms"),
                      page_load_minus_end.cast("long").alias("dwell_ms"))


def idle_time(events: DataFrame) -> DataFrame:
    """Per finished game: the trailing gap before game over, counted only above 5 s.

    One pass over the numbered events: a window per game (a game is a few
    hundred events at most) gives the first game_over time, then the latest
    activity not after it is aggregated.
    """
    games = number_games(events).filter(F.col("game_no") >= 1)
    per_game = Window.partitionBy("session_id", "game_no")
    with_over = games.withColumn(
        "_over", F.min(F.when(F.col("event_type") == "game_over", F.col("event_time"))).over(per_game))
    acts = with_over.filter(F.col("_over").isNotNull() & F.col("event_type").isin(*ACTIVITY_TYPES)
                            & (F.col("event_time") <= F.col("_over")))
    last = acts.groupBy("session_id", "game_no", "_over").agg(F.max("event_time").alias("_last"))
    gap = millis_between(F.col("_over"), F.col("_last"))
    return last.select("session_id", "game_no", gap.alias("gap_ms"),
                       F.when(gap > IDLE_THRESHOLD_MS, gap).otherwise(F.lit(0)).cast("long").alias("idle_ms"))


def unfinished_games(events: DataFrame) -> DataFrame:
    """Games that started but logged no game_over."""
    games = number_games(events).filter(F.col("game_no") >= 1)
    agg = games.groupBy("session_id", "game_no").agg(
        F.min(F.when(F.col("event_type") == "game_start", F.col("event_time"))).alias("start_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.col("event_type") == "game_over").alias("_has_over"))
    return agg.filter(~F.col("_has_over")).drop("_has_over")


def game_end_reason(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Why each finished game ended: 'missed', 'completed' or 'timeout'.

    ``list_size`` is the catalog size of the language of the game's first
    spawned word.
    """
    spawn_word = F.when(F.col("event_type") == "word_spawn", md_string("word"))
    games = number_games(events, [spawn_word.alias("_spawn_word")]).filter(F.col("game_no") >= 1)
    agg = games.groupBy("session_id", "game_no").agg(
        F.count_if(F.col("event_type") == "word_missed").alias("misses"),
        F.count_if(F.col("event_type") == "word_spawn").alias("spawns"),
        F.max(F.col("event_type") == "game_over").alias("_has_over"),
        F.min_by(F.col("_spawn_word"), F.when(F.col("_spawn_word").isNotNull(),
                                              F.struct("event_time", type_rank(), "event_id")))
        .alias("_first_word")).filter(F.col("_has_over"))
    sizes = catalog.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"))
    word_lang = (catalog.select("word", "lang").join(sizes, "lang")
                 .groupBy("word").agg(F.min_by("_size", "lang").alias("list_size")))
    out = agg.join(word_lang, agg["_first_word"] == word_lang["word"], "left")
    list_size = F.coalesce(F.col("list_size"), F.lit(0))
    reason = (F.when(F.col("misses") >= MISS_LIMIT, F.lit("missed"))
              .when((list_size > 0) & (F.col("spawns") >= list_size), F.lit("completed"))
              .otherwise(F.lit("timeout")))
    return out.select("session_id", "game_no", "misses", "spawns", reason.alias("reason"))


def build_sessions_per_game(events: DataFrame, run_time=None) -> DataFrame:
    """One sessions row per game: its start paired with its first game_over."""
    over_fields = F.struct(*game_over_projection())
    games = number_games(events, [over_fields.alias("_over")]).filter(F.col("game_no") >= 1)
    agg = games.groupBy("session_id", "game_no").agg(
        F.min(F.when(F.col("event_type") == "game_start", F.col("event_time"))).alias("game_start_timestamp"),
        F.max(F.col("event_type") == "game_start").alias("_has_start"),
        _first_over(F.struct(F.col("event_time").alias("t"), F.col("_over").alias("o"))).alias("_first"))
    agg = agg.filter(F.col("_has_start") & F.col("_first").isNotNull())
    cols = []
    for c in SESSION_COLUMNS:
        if c == "session_id" or c == "game_start_timestamp":
            cols.append(F.col(c))
        elif c == "game_over_timestamp":
            cols.append(F.col("_first.t").alias(c))
        elif c == "processing_timestamp":
            cols.append(run_time_column(run_time).alias(c))
        else:
            cols.append(F.col(f"_first.o.{c}").alias(c))
    return agg.select(*cols, "game_no")


def attempts_by_game_language(events: DataFrame) -> DataFrame:
    """Correct and wrong attempts per game language, as opposed to the browser locale.

    The game language is the ``game_language`` newer clients send on the
    game_start; games from older clients fall in a NULL group.  Counts are
    taken per game first, then per language, so no language's events are
    gathered in one place.
    """
    language = F.when(F.col("event_type") == "game_start", md_string("game_language"))
    games = number_games(events, [language.alias("_lang")]).filter(F.col("game_no") >= 1)
    per_game = games.groupBy("session_id", "game_no").agg(
        F.max("_lang").alias("game_language"),
        F.count_if(F.col("event_type") == "word_typed_correct").alias("_correct"),
        F.count_if(F.col("event_type") == "word_typed_incorrect").alias("_wrong"))
    out = per_game.groupBy("game_language").agg(
        F.count(F.lit(1)).alias("games"), F.sum("_correct").cast("long").alias("correct"),
        F.sum("_wrong").cast("long").alias("wrong"))
    total = F.col("correct") + F.col("wrong")
    return out.withColumn("accuracy", F.when(total > 0, F.col("correct") / total))


def mistake_streaks(events: DataFrame) -> DataFrame:
    """Per game with a wrong attempt: its runs of wrong attempts, and the longest of them.

    A run is what has the same number of correct attempts before it in its
    game.  Runs are counts by that number, so no task holds a session or game.
    """
    tried = number_games(events).where((F.col("game_no") >= 1) & F.col("event_type").isin(
        "word_typed_correct", "word_typed_incorrect", "game_over"))
    wrong = F.col("event_type") == "word_typed_incorrect"
    time = F.when(wrong, F.col("event_time"))
    runs = running_count(tried, ["session_id", "game_no"], "word_typed_correct", "_run").groupBy(
        "session_id", "game_no", "_run").agg(
        F.count_if(wrong).alias("_wrong"), F.struct(F.min(time).alias("first"), F.max(time).alias("last")).alias("_span"),
        F.max(F.col("event_type") == "game_over").alias("_over"))
    found = runs.groupBy("session_id", "game_no").agg(
        F.count_if(F.col("_wrong") > 0).alias("streaks"), F.max("_wrong").alias("longest"),
        F.max_by("_span", F.struct(F.col("_wrong"), -F.col("_run"))).alias("_span"),
        F.max_by("_wrong", "_run").alias("last_streak"), F.max("_over").alias("finished"))
    return found.where("streaks > 0").select(
        "session_id", "game_no", "streaks", "longest", F.col("_span.first").alias("longest_start"),
        F.col("_span.last").alias("longest_end"), "last_streak", "finished")


def game_results(events: DataFrame) -> DataFrame:
    """Per game: correct and wrong attempts, and the score that its first game_over reports."""
    score = F.when(F.col("event_type") == "game_over", F.struct(md_long("final_score").alias("score")))
    played = number_games(events, [score.alias("_score")]).where("game_no >= 1")
    return played.groupBy("session_id", "game_no").agg(
        F.count_if(F.col("event_type") == "word_typed_correct").alias("correct"),
        F.count_if(F.col("event_type") == "word_typed_incorrect").alias("wrong"),
        _first_over(F.col("_score"))["score"].alias("score"))


def returning_players(results: DataFrame) -> DataFrame:
    """Per number of a game: who plays it, who plays another one, and whether players get better.

    ``results`` are those of :func:`game_results`; three branches read them, so
    they should be stored.
    """
    first = results.where("game_no = 1").select("session_id", F.col("score").alias("_first"))
    by_number = results.join(first, "session_id", "left").groupBy("game_no").agg(
        F.count(F.lit(1)).alias("players"), F.sum("correct").alias("_correct"), F.sum("wrong").alias("_wrong"),
        F.avg(F.col("score") - F.col("_first")).alias("score_gain"))
    # Games are numbered without gaps, so who has the next number has this one too.
    following = results.groupBy((F.col("game_no") - 1).alias("game_no")).agg(F.count(F.lit(1)).alias("returned"))
    returned = F.coalesce("returned", F.lit(0))
    return by_number.join(following, "game_no", "left").select(
        "game_no", "players", returned.alias("returned"), (returned / F.col("players")).alias("return_rate"),
        F.try_divide(F.col("_correct").cast("double"), F.col("_correct") + F.col("_wrong")).alias("accuracy"),
        "score_gain")


# The game jobs stated in SQL over a view ``raw_lines`` (DuckDB dialect), used by the tests.  Here game
# numbers come from one running count per session, the plain statement the chunked plan above must equal.
def _games_cte_sql() -> str:
    from keyfall.operators.envelope import ENVELOPE_CTE_SQL
    return ENVELOPE_CTE_SQL + """
, firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_path, line_no) AS rn
    FROM tagged WHERE len(error_codes) = 0
  ) WHERE rn = 1
), numbered AS (
  SELECT *, CAST(sum(CASE WHEN event_type = 'game_start' THEN 1 ELSE 0 END) OVER (
      PARTITION BY session_id
      ORDER BY event_time, CASE event_type WHEN 'game_start' THEN 0 WHEN 'game_over' THEN 2 ELSE 1 END, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS game_no
  FROM firsts
), games AS (
  SELECT session_id, game_no,
         min(event_time) FILTER (WHERE event_type = 'game_start') AS start_time,
         min(event_time) FILTER (WHERE event_type = 'game_over') AS end_time,
         max(event_time) AS last_time, count(*) AS events
  FROM numbered WHERE game_no >= 1 GROUP BY session_id, game_no
)
"""


GAMES_CTE_SQL = _games_cte_sql()

ASSIGN_GAMES_SQL = GAMES_CTE_SQL + """
SELECT event_id, session_id, event_type, event_time, game_no FROM numbered
"""

UNFINISHED_GAMES_SQL = GAMES_CTE_SQL + """
SELECT session_id, game_no, start_time, last_time, events FROM games WHERE end_time IS NULL
"""

GAME_TIMING_SQL = GAMES_CTE_SQL + """
, dwell AS (
  SELECT session_id, game_no,
         CASE WHEN json_type(j, '$.metadata.page_dwell_time_ms') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.metadata.page_dwell_time_ms') AS BIGINT) END AS dwell_ms
  FROM numbered WHERE event_type = 'game_start' AND game_no >= 1
)
SELECT g.session_id, g.game_no, g.start_time, g.end_time,
       CAST(floor((epoch_us(g.end_time) - epoch_us(g.start_time)) / 1000.0) AS BIGINT) AS active_ms,
       CAST(floor((epoch_us(g.end_time) - epoch_us(g.start_time)) / 1000.0) AS BIGINT) + d.dwell_ms AS dwell_ms
FROM games g JOIN dwell d USING (session_id, game_no)
"""

IDLE_TIME_SQL = GAMES_CTE_SQL + """
, last_activity AS (
  SELECT n.session_id, n.game_no, g.end_time, max(n.event_time) AS last_time
  FROM numbered n JOIN games g USING (session_id, game_no)
  WHERE g.end_time IS NOT NULL AND n.event_type IN ('game_start', 'word_typed_correct', 'word_typed_incorrect')
    AND n.event_time <= g.end_time
  GROUP BY n.session_id, n.game_no, g.end_time
)
SELECT session_id, game_no,
       CAST(floor((epoch_us(end_time) - epoch_us(last_time)) / 1000.0) AS BIGINT) AS gap_ms,
       CASE WHEN floor((epoch_us(end_time) - epoch_us(last_time)) / 1000.0) > 5000
            THEN CAST(floor((epoch_us(end_time) - epoch_us(last_time)) / 1000.0) AS BIGINT) ELSE 0 END AS idle_ms
FROM last_activity
"""

GAME_TOTALS_CTE_SQL = GAMES_CTE_SQL + """
, points AS (
  SELECT session_id, game_no, event_type, event_time, event_id, j,
         CASE WHEN event_type = 'word_typed_correct' AND json_type(j, '$.metadata.word') = 'VARCHAR'
                   AND json_type(j, '$.metadata.current_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN length(json_extract_string(j, '$.metadata.word'))
                   * CAST(floor(CAST(json_extract(j, '$.metadata.current_speed') AS DOUBLE)) AS BIGINT) END AS pts
  FROM numbered WHERE game_no >= 1
), first_over AS (
  SELECT session_id, game_no,
         CASE WHEN json_type(j, '$.metadata.final_score') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.metadata.final_score') AS BIGINT) END AS reported_score,
         CASE WHEN json_type(j, '$.metadata.words_typed') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.metadata.words_typed') AS BIGINT) END AS reported_typed,
         CASE WHEN json_type(j, '$.metadata.words_missed') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.metadata.words_missed') AS BIGINT) END AS reported_missed,
         row_number() OVER (PARTITION BY session_id, game_no ORDER BY event_time, event_id) AS rn
  FROM points WHERE event_type = 'game_over'
), totals AS (
  SELECT p.session_id, p.game_no, CAST(coalesce(sum(p.pts), 0) AS BIGINT) AS score,
         count(*) FILTER (WHERE p.event_type = 'word_typed_correct') AS typed,
         count(*) FILTER (WHERE p.event_type = 'word_missed') AS missed,
         any_value(o.reported_score) AS reported_score, any_value(o.reported_typed) AS reported_typed,
         any_value(o.reported_missed) AS reported_missed, bool_or(p.event_type = 'game_over') AS has_over
  FROM points p LEFT JOIN (SELECT * FROM first_over WHERE rn = 1) o USING (session_id, game_no)
  GROUP BY p.session_id, p.game_no
)
"""

GAME_TOTALS_SQL = GAME_TOTALS_CTE_SQL + """
SELECT session_id, game_no, score, typed, missed, reported_score, reported_typed, reported_missed FROM totals
"""

GAME_TOTALS_AUDIT_SQL = GAME_TOTALS_CTE_SQL + """
SELECT session_id, game_no, list_filter([
         CASE WHEN reported_score IS NULL OR score <> reported_score THEN 'score' END,
         CASE WHEN reported_typed IS NULL OR typed <> reported_typed THEN 'typed' END,
         CASE WHEN reported_missed IS NULL OR missed <> reported_missed THEN 'missed' END],
       lambda x: x IS NOT NULL) AS mismatched
FROM totals
WHERE has_over AND (reported_score IS NULL OR score <> reported_score OR reported_typed IS NULL
                    OR typed <> reported_typed OR reported_missed IS NULL OR missed <> reported_missed)
"""

MISTAKE_STREAKS_SQL = GAMES_CTE_SQL + """
, tries AS (
  SELECT session_id, game_no, event_time, event_type, count(*) FILTER (WHERE event_type = 'word_typed_correct') OVER (
      PARTITION BY session_id, game_no ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM numbered WHERE game_no >= 1 AND event_type IN ('word_typed_correct', 'word_typed_incorrect')
), runs AS (
  SELECT session_id, game_no, run, count(*) AS n, min(event_time) AS s, max(event_time) AS e
  FROM tries WHERE event_type = 'word_typed_incorrect' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, game_no ORDER BY n DESC, run) AS rn,
         count(*) OVER (PARTITION BY session_id, game_no) AS streaks FROM runs
), ends AS (SELECT session_id, game_no, max(run) AS run FROM tries GROUP BY ALL)
SELECT r.session_id, r.game_no, r.streaks, r.n AS longest, r.s AS longest_start, r.e AS longest_end,
       coalesce(l.n, 0) AS last_streak, g.end_time IS NOT NULL AS finished
FROM ranked r JOIN games g USING (session_id, game_no) JOIN ends e USING (session_id, game_no)
LEFT JOIN runs l ON l.session_id = e.session_id AND l.game_no = e.game_no AND l.run = e.run
WHERE r.rn = 1
"""

RETURNING_PLAYERS_SQL = GAME_TOTALS_CTE_SQL + """
, tried AS (
  SELECT session_id, game_no, count(*) FILTER (WHERE event_type = 'word_typed_correct') AS correct,
         count(*) FILTER (WHERE event_type = 'word_typed_incorrect') AS wrong
  FROM numbered WHERE game_no >= 1 GROUP BY ALL
), results AS (
  SELECT t.*, o.reported_score AS score FROM tried t
  LEFT JOIN (SELECT * FROM first_over WHERE rn = 1) o USING (session_id, game_no)
)
SELECT r.game_no, count(*) AS players, count(n.session_id) AS returned, count(n.session_id) / count(*) AS return_rate,
       sum(r.correct) / nullif(sum(r.correct) + sum(r.wrong), 0) AS accuracy, avg(r.score - f.score) AS score_gain
FROM results r LEFT JOIN results n ON n.session_id = r.session_id AND n.game_no = r.game_no + 1
LEFT JOIN results f ON f.session_id = r.session_id AND f.game_no = 1
GROUP BY r.game_no
"""
