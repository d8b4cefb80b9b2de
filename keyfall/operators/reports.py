"""Dashboard and monitoring reports over the curated ``sessions`` and ``attempts`` tables.

Each report is a DataFrame function; where its result is plain SQL, the SQL
that states it (over views named ``sessions`` and ``attempts``) sits beside it
as a constant and the tests compare the two.

Scale notes: aggregations pre-aggregate map-side; joins between the two fact
tables are done on per-session pre-aggregates, so a hot session_id never fans
out inside one task; top-k reports use ``orderBy().limit()``, which Spark
plans as a bounded per-partition top-k (TakeOrderedAndProject).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfall.functions.encode import words_decode, words_format
from keyfall.functions.time import day_label, utc_date
from keyfall.operators.curate import ATTEMPT_COLUMNS, SESSION_COLUMNS

DEFAULT_TOP_K = 10
DEFAULT_MISTAKES_K = 20


def top_rankings(sessions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k session rows with the highest final score, ties broken deterministically."""
    return sessions.orderBy(F.col("final_score").desc_nulls_last(), F.col("session_id").asc_nulls_last(),
                            F.col("game_over_timestamp").asc_nulls_last(),
                            F.col("game_start_timestamp").asc_nulls_last(),
                            F.col("processing_timestamp").asc_nulls_last()).limit(k).select(*SESSION_COLUMNS)


TOP_RANKINGS_SQL = """
SELECT * FROM sessions
ORDER BY final_score DESC NULLS LAST, session_id ASC NULLS LAST, game_over_timestamp ASC NULLS LAST,
         game_start_timestamp ASC NULLS LAST, processing_timestamp ASC NULLS LAST
LIMIT 10
"""


def leaderboard(sessions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top rankings numbered 1..k by position, with a start-date label and the score.

    The window runs over at most k rows, so its single partition is bounded.
    """
    top = top_rankings(sessions, k).withColumn("_pos", F.monotonically_increasing_id())
    w = Window.orderBy(F.col("final_score").desc_nulls_last(), F.col("session_id").asc_nulls_last(),
                       F.col("game_over_timestamp").asc_nulls_last(),
                       F.col("game_start_timestamp").asc_nulls_last(),
                       F.col("processing_timestamp").asc_nulls_last(), "_pos")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      day_label(F.col("game_start_timestamp")).alias("date"),
                      F.col("final_score").alias("score"))


def word_stats(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mistakes per catalog word and language with the mean match ratio.

    Attempts are first reduced to one row per intended word (partial
    aggregation), so the join with the catalog handles a vocabulary-sized
    input; AQE picks a broadcast when the measured side is small.
    """
    per_word = (attempts.filter(F.col("intended_word").isNotNull())
                .groupBy("intended_word")
                .agg(F.count(F.lit(1)).alias("cnt"), F.sum("match_ratio").alias("_sum"),
                     F.count("match_ratio").alias("_n")))
    joined = per_word.join(catalog.select("lang", "word"), per_word["intended_word"] == F.col("word"))
    out = joined.groupBy("lang", "intended_word").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return (out.select("lang", "intended_word", "cnt",
                       F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_match_ratio"))
            .orderBy(F.col("lang").asc_nulls_last(), F.col("cnt").desc(), F.col("intended_word").asc_nulls_last()))


WORD_STATS_SQL = """
SELECT c.lang, a.intended_word, COUNT(*) AS cnt, AVG(a.match_ratio) AS avg_match_ratio
FROM attempts a JOIN catalog c ON a.intended_word = c.word
GROUP BY c.lang, a.intended_word ORDER BY c.lang NULLS LAST, cnt DESC, a.intended_word NULLS LAST
"""

WORD_ACCURACY_REPORT_SQL = """
SELECT c.lang, a.intended_word, COUNT(*) AS tries, ROUND(AVG(a.match_ratio) * 100, 1) AS accuracy_pct
FROM attempts a JOIN catalog c ON a.intended_word = c.word
WHERE c.lang IN ('en', 'ko')
GROUP BY c.lang, a.intended_word ORDER BY c.lang NULLS LAST, tries DESC, a.intended_word NULLS LAST
"""

UNCATALOGED_WORDS_SQL = """
SELECT intended_word, COUNT(*) AS attempts FROM attempts
WHERE intended_word IS NOT NULL AND intended_word NOT IN (SELECT word FROM catalog)
GROUP BY intended_word
"""


def word_accuracy_report(stats: DataFrame) -> DataFrame:
    """English and Korean word statistics with accuracy as a one-decimal percentage."""
    return (stats.filter(F.col("lang").isin("en", "ko"))
            .select("lang", "intended_word", F.col("cnt").alias("tries"),
                    F.round(F.col("avg_match_ratio") * 100, 1).alias("accuracy_pct"))
            .orderBy(F.col("lang").asc_nulls_last(), F.col("tries").desc(), F.col("intended_word").asc_nulls_last()))


def uncataloged_words(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Intended words no catalog language contains, with their attempt counts."""
    per_word = (attempts.filter(F.col("intended_word").isNotNull()).groupBy("intended_word")
                .agg(F.count(F.lit(1)).alias("attempts")))
    words = catalog.select(F.col("word").alias("intended_word")).distinct()
    return per_word.join(words, "intended_word", "left_anti")


def players_by_country(sessions: DataFrame) -> DataFrame:
    """Exact distinct session ids per country, most first."""
    return (sessions.groupBy("country").agg(F.count_distinct("session_id").alias("players"))
            .orderBy(F.col("players").desc(), F.col("country").asc_nulls_last()))


PLAYERS_BY_COUNTRY_SQL = """
SELECT country, COUNT(DISTINCT session_id) AS players FROM sessions GROUP BY country
ORDER BY players DESC, country NULLS LAST
"""


def approx_players_by_country(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct players per country (relative standard deviation ``rsd``)."""
    return sessions.groupBy("country").agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("players_estimate"))


def avg_score_by_language(sessions: DataFrame) -> DataFrame:
    """Mean final score per browser locale (not the game language)."""
    return sessions.groupBy("language").agg(F.avg("final_score").alias("avg_score"))


AVG_SCORE_BY_LANGUAGE_SQL = """
SELECT language, AVG(final_score) AS avg_score FROM sessions GROUP BY language
"""


def session_totals(sessions: DataFrame) -> DataFrame:
    """Rows, distinct countries and the sums of words typed and missed."""
    return sessions.agg(F.count(F.lit(1)).alias("total_sessions"),
                        F.count_distinct("country").alias("countries"),
                        F.sum("words_typed").cast("long").alias("total_correct"),
                        F.sum("words_missed").cast("long").alias("total_missed"))


SESSION_TOTALS_SQL = """
SELECT COUNT(*) AS total_sessions, COUNT(DISTINCT country) AS countries,
       CAST(SUM(words_typed) AS BIGINT) AS total_correct, CAST(SUM(words_missed) AS BIGINT) AS total_missed
FROM sessions
"""


def avg_visible_on_mistakes(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("was_correct") == F.lit(False)).agg(
        F.avg("visible_words_count").alias("avg_visible"))


AVG_VISIBLE_ON_MISTAKES_SQL = """
SELECT AVG(visible_words_count) AS avg_visible FROM attempts WHERE was_correct = false
"""


def attempts_by_correctness(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("was_correct").agg(F.count(F.lit(1)).alias("attempts"),
                                               F.avg("visible_words_count").alias("avg_visible"))


ATTEMPTS_BY_CORRECTNESS_SQL = """
SELECT was_correct, COUNT(*) AS attempts, AVG(visible_words_count) AS avg_visible
FROM attempts GROUP BY was_correct
"""


def top_mistakes(attempts: DataFrame, k: int = DEFAULT_MISTAKES_K) -> DataFrame:
    """The k most frequent (attempted word, closest match) pairs among wrong attempts."""
    return (attempts.filter(F.col("was_correct") == F.lit(False))
            .groupBy("attempted_word", "closest_match").agg(F.count(F.lit(1)).alias("mistakes"))
            .orderBy(F.col("mistakes").desc(), F.col("attempted_word").asc_nulls_last(),
                     F.col("closest_match").asc_nulls_last())
            .limit(k))


TOP_MISTAKES_SQL = """
SELECT attempted_word, closest_match, COUNT(*) AS mistakes FROM attempts WHERE was_correct = false
GROUP BY attempted_word, closest_match
ORDER BY mistakes DESC, attempted_word ASC NULLS LAST, closest_match ASC NULLS LAST LIMIT 20
"""


def correctness_by_country(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attempts by session country and outcome over the all-rows inner join.

    Equal to counting the joined rows, but computed as sum(s * a) over
    per-session pre-aggregates, so a session with many rows on both sides
    never materializes its s * a pairs.
    """
    s = sessions.groupBy("session_id", "country").agg(F.count(F.lit(1)).alias("_s"))
    a = attempts.groupBy("session_id", "was_correct").agg(F.count(F.lit(1)).alias("_a"))
    return (s.join(a, "session_id").groupBy("country", "was_correct")
            .agg(F.sum(F.col("_s") * F.col("_a")).cast("long").alias("count")))


CORRECTNESS_BY_COUNTRY_SQL = """
SELECT s.country, a.was_correct, COUNT(*) AS count
FROM sessions s JOIN attempts a ON s.session_id = a.session_id
GROUP BY s.country, a.was_correct
"""


def sessions_without_attempts(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Session rows (repeats kept) whose session_id has no attempt."""
    ids = attempts.select("session_id").distinct()
    return sessions.select("session_id").join(ids, "session_id", "left_anti")


SESSIONS_WITHOUT_ATTEMPTS_SQL = """
SELECT s.session_id FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM attempts a WHERE a.session_id = s.session_id)
"""


def attempts_without_sessions(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Session ids with attempts but no sessions row, with counts and time range."""
    per = attempts.groupBy("session_id").agg(F.count(F.lit(1)).alias("attempts"),
                                             F.min("timestamp").alias("first_ts"),
                                             F.max("timestamp").alias("last_ts"))
    return per.join(sessions.select("session_id").distinct(), "session_id", "left_anti")


ATTEMPTS_WITHOUT_SESSIONS_SQL = """
SELECT session_id, COUNT(*) AS attempts, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts
FROM attempts a WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = a.session_id)
GROUP BY session_id
"""


def visible_words_decode(attempts: DataFrame) -> DataFrame:
    """The stored visible-word text read back into a list, with its format."""
    words = words_decode(F.col("visible_words"))
    count = F.array_size(words).cast("int")
    return attempts.select("attempt_id", "processing_timestamp",
                           words_format(F.col("visible_words")).alias("format"), words.alias("words"),
                           count.alias("words_count"),
                           (count == F.col("visible_words_count")).alias("count_matches"))


VISIBLE_WORDS_DECODE_SQL = """
WITH decoded AS (
  SELECT attempt_id, processing_timestamp, visible_words_count,
         CASE WHEN visible_words IS NULL THEN NULL WHEN starts_with(visible_words, '[') THEN 'json'
              ELSE 'comma' END AS format,
         CASE WHEN visible_words IS NULL THEN NULL
              WHEN starts_with(visible_words, '[') THEN TRY_CAST(TRY_CAST(visible_words AS JSON) AS VARCHAR[])
              WHEN visible_words = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(visible_words, ',') END AS words
  FROM attempts
)
SELECT attempt_id, processing_timestamp, format, words, CAST(len(words) AS INTEGER) AS words_count,
       CAST(len(words) AS BIGINT) = visible_words_count AS count_matches
FROM decoded
"""


def typing_time_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: count and approximate p50, p90, p99 of typing time of correct attempts.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a busy day never gathers its values in one place.
    """
    rows = attempts.filter((F.col("was_correct") == F.lit(True)) & F.col("time_to_type_ms").isNotNull())
    agg = rows.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("time_to_type_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("date", "n", F.col("_q")[0].cast("long").alias("p50"),
                      F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99"))


def dedup_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id, from its earliest load.

    A keyed min over a struct aggregates map-side, so re-loaded ids collapse
    before the shuffle.
    """
    agg = attempts.groupBy("attempt_id").agg(
        F.min_by(F.struct(*ATTEMPT_COLUMNS), F.col("processing_timestamp")).alias("_r"))
    return agg.select(*[F.col(f"_r.{c}").alias(c) for c in ATTEMPT_COLUMNS])


DEDUP_ATTEMPTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY attempt_id ORDER BY processing_timestamp) AS rn FROM attempts
) WHERE rn = 1
"""


DEDUP_TIE_COLUMNS = ["timezone", "language", "country", "region", "final_score", "words_typed", "words_missed",
                     "final_speed", "active_play_time_ms", "page_dwell_time_ms", "idle_time_ms"]


def dedup_sessions(sessions: DataFrame) -> DataFrame:
    """One row per (session_id, game_over_timestamp), undoing reload repeats and start fan-out.

    Keeps the latest start not after the game over (else the earliest start,
    NULL starts last), then the earliest load.
    """
    start = F.unix_micros("game_start_timestamp")
    qualifies = F.coalesce(F.col("game_start_timestamp") <= F.col("game_over_timestamp"), F.lit(False))
    big = F.lit(9_000_000_000_000_000_000)
    # Rows equal on every rule above may still differ (a reload with changed figures); the remaining
    # columns, ascending with NULLs last, make the choice deterministic.
    rest = [F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in DEDUP_TIE_COLUMNS]
    order = F.struct(F.when(qualifies, F.lit(0)).otherwise(F.lit(1)).alias("q"),
                     F.when(qualifies, -start).otherwise(F.coalesce(start, big)).alias("s"),
                     F.coalesce(F.unix_micros("processing_timestamp"), big).alias("p"), *rest)
    agg = sessions.groupBy("session_id", "game_over_timestamp").agg(
        F.min_by(F.struct(*SESSION_COLUMNS), order).alias("_r"))
    return agg.select(*[F.col(f"_r.{c}").alias(c) for c in SESSION_COLUMNS])


DEDUP_SESSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY session_id, game_over_timestamp
    ORDER BY CASE WHEN game_start_timestamp <= game_over_timestamp THEN 0 ELSE 1 END,
             CASE WHEN game_start_timestamp <= game_over_timestamp THEN -epoch_us(game_start_timestamp)
                  ELSE epoch_us(game_start_timestamp) END NULLS LAST,
             processing_timestamp, timezone NULLS LAST, language NULLS LAST, country NULLS LAST,
             region NULLS LAST, final_score NULLS LAST, words_typed NULLS LAST, words_missed NULLS LAST,
             final_speed NULLS LAST, active_play_time_ms NULLS LAST, page_dwell_time_ms NULLS LAST,
             idle_time_ms NULLS LAST) AS rn
  FROM sessions
) WHERE rn = 1
"""


def daily_active_players(sessions: DataFrame) -> DataFrame:
    """Exact distinct players per UTC day of game start and country, over the deduplicated sessions.

    Rows without a start time are left out; a NULL country forms its own group.
    """
    games = dedup_sessions(sessions).filter(F.col("game_start_timestamp").isNotNull())
    return games.groupBy(utc_date(F.col("game_start_timestamp")).alias("date"), "country").agg(
        F.count_distinct("session_id").alias("players"))


DAILY_ACTIVE_PLAYERS_SQL = DEDUP_SESSIONS_SQL.replace("SELECT * EXCLUDE (rn) FROM (", "WITH games AS (SELECT * EXCLUDE (rn) FROM (", 1).rstrip() + """)
SELECT CAST(timezone('UTC', game_start_timestamp) AS DATE) AS date, country, COUNT(DISTINCT session_id) AS players
FROM games WHERE game_start_timestamp IS NOT NULL GROUP BY 1, 2
"""


def dashboard_data(sessions: DataFrame, attempts: DataFrame, catalog: DataFrame,
                   k: int = DEFAULT_TOP_K) -> DataFrame:
    """The dashboard response: leaderboard rows and word-accuracy rows in one frame.

    ``section`` says which part a row belongs to; unused columns are NULL.
    """
    board = leaderboard(sessions, k).select(
        F.lit("leaderboard").alias("section"), "rank", "date", "score",
        F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("word"),
        F.lit(None).cast("long").alias("tries"), F.lit(None).cast("double").alias("accuracy_pct"))
    words = word_accuracy_report(word_stats(attempts, catalog)).select(
        F.lit("word_stats").alias("section"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("date"), F.lit(None).cast("long").alias("score"),
        "lang", F.col("intended_word").alias("word"), "tries", "accuracy_pct")
    return board.unionByName(words)
