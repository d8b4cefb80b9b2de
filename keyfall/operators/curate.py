"""Curated tables built from validated events, and the legacy-table migration.

* ``build_sessions`` pairs every game_over with every game_start of the same
  session_id, as the live load does (replays multiply rows).  The pairs of a
  busy session spread over many tasks.
* ``build_attempts`` projects typed-word events to the attempts layout.
* ``flatten_events``, ``migrate_sessions`` and ``migrate_attempts`` read the
  old wide, nested event table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfall.functions.encode import words_to_comma
from keyfall.functions.jsonv import get_array_text
from keyfall.functions.time import parse_iso_utc, utc_date
from keyfall.operators.envelope import (ATTEMPT_TYPES, ctx_string, filter_event_types, md_double, md_long,
                                        md_string, v)
from keyfall.operators.skew import TASK_PAIRS, join_pairs

SESSION_COLUMNS = ["session_id", "game_start_timestamp", "game_over_timestamp", "timezone", "language",
                   "country", "region", "final_score", "words_typed", "words_missed", "final_speed",
                   "active_play_time_ms", "page_dwell_time_ms", "idle_time_ms", "processing_timestamp"]
ATTEMPT_COLUMNS = ["attempt_id", "session_id", "timestamp", "was_correct", "attempted_word", "matched_word",
                   "time_to_type_ms", "current_speed", "visible_words", "visible_words_count",
                   "closest_match", "chars_matched", "match_ratio", "intended_word", "processing_timestamp"]
GAME_OVER_FIGURES = [("final_score", "long"), ("words_typed", "long"), ("words_missed", "long"),
                     ("final_speed", "double"), ("active_play_time_ms", "long"),
                     ("page_dwell_time_ms", "long"), ("idle_time_ms", "long")]
CONTEXT_FIELDS = ["timezone", "language", "country", "region"]


def run_time_column(run_time) -> Column:
    """The load's processing time as a timestamp column (now when not given)."""
    if run_time is None:
        return F.current_timestamp()
    if isinstance(run_time, Column):
        return run_time
    if isinstance(run_time, _dt.datetime):
        if run_time.tzinfo is None:
            run_time = run_time.replace(tzinfo=_dt.timezone.utc)
        micros = int(run_time.timestamp() * 1_000_000)
        return F.timestamp_micros(F.lit(micros))
    return parse_iso_utc(F.lit(str(run_time)))


def game_over_projection() -> list[Column]:
    """Context and figures of a game_over event, typed (NULL when absent or mistyped)."""
    cols = [ctx_string(f).alias(f) for f in CONTEXT_FIELDS]
    for name, kind in GAME_OVER_FIGURES:
        cols.append((md_long(name) if kind == "long" else md_double(name)).alias(name))
    return cols


def build_sessions(events: DataFrame, run_time=None, within: tuple[str, ...] = (), to_store: bool = False) -> DataFrame:
    """Every valid game_over joined with every valid game_start of its session_id.

    ``within`` names further columns, such as ``file_path``, that both must share.

    The rows of a busy session grow with the square of its events.  With
    ``to_store`` they come ready for ``sessions_sink``, so that no task has to
    sort or move them: with ``game_over_date``, and in each task sorted by it
    and by session_id.  This counts the events first.
    """
    keys = ["session_id", *within]
    overs = filter_event_types(events, ["game_over"]).select(
        *keys, "event_id", F.col("event_time").alias("game_over_timestamp"), *game_over_projection())
    starts = filter_event_types(events, ["game_start"]).select(
        *keys, "event_id", F.col("event_time").alias("game_start_timestamp"))
    tasks = None
    if to_store:
        tasks = _pairing_tasks(events, keys)
        overs = overs.withColumn("game_over_date", utc_date(F.col("game_over_timestamp")))
        # A start meets the game overs of each day, which are at least one pair a day.
        starts = starts.join(overs.select("game_over_date", *keys).distinct().hint("merge"), keys)
        keys = ["game_over_date", *keys]
    pairs = join_pairs(overs.withColumnRenamed("event_id", "_over"),
                       starts.withColumnRenamed("event_id", "_start"), keys, tasks=tasks)
    return pairs.select(*[c if c != "processing_timestamp" else run_time_column(run_time).alias(c)
                          for c in SESSION_COLUMNS], *(["game_over_date"] if to_store else []))


def _pairing_tasks(events: DataFrame, keys: list[str]) -> int | None:
    """How many tasks should pair the starts and game overs of ``events``; None if one for each core will do."""
    starts, overs = (F.count_if(F.col("event_type") == kind) for kind in ("game_start", "game_over"))
    pairs = events.groupBy(*keys).agg((starts * overs).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    tasks = pairs // TASK_PAIRS
    return tasks if tasks > events.sparkSession.sparkContext.defaultParallelism else None


def build_attempts(events: DataFrame, run_time=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One attempts row per valid word_typed_correct / word_typed_incorrect event, with the ``keep`` columns."""
    typed = filter_event_types(events, ATTEMPT_TYPES)
    return typed.select(
        F.col("event_id").alias("attempt_id"),
        "session_id",
        F.col("event_time").alias("timestamp"),
        (F.col("event_type") == "word_typed_correct").alias("was_correct"),
        md_string("attempted").alias("attempted_word"),
        md_string("word").alias("matched_word"),
        md_long("time_to_type_ms").alias("time_to_type_ms"),
        F.round(md_double("current_speed"), 1).alias("current_speed"),
        get_array_text(v(), "$.metadata.visible_words").alias("visible_words"),
        md_long("visible_words_count").alias("visible_words_count"),
        md_string("closest_match").alias("closest_match"),
        md_long("chars_matched").alias("chars_matched"),
        md_double("match_ratio").alias("match_ratio"),
        md_string("intended_word").alias("intended_word"),
        run_time_column(run_time).alias("processing_timestamp"), *keep,
    )


# ---------------------------------------------------------------- legacy table
LEGACY_METADATA_FIELDS = ["page_url", "user_agent", "page_dwell_time_ms", "word", "spawn_x", "initial_speed",
                          "attempted", "time_to_type_ms", "current_speed", "visible_words",
                          "visible_words_count", "intended_word", "closest_match", "chars_matched",
                          "match_ratio", "speed", "final_score", "words_typed", "words_missed", "final_speed",
                          "active_play_time_ms", "idle_time_ms"]


def flatten_events(legacy: DataFrame) -> DataFrame:
    """Nested legacy events with every metadata and web_context field as its own column."""
    return legacy.select("event_id", "session_id", "event_type", "timestamp",
                         *[F.col(f"metadata.{f}").alias(f) for f in LEGACY_METADATA_FIELDS],
                         *[F.col(f"web_context.{f}").alias(f) for f in CONTEXT_FIELDS])


FLATTEN_EVENTS_SQL = """
SELECT event_id, session_id, event_type, timestamp,
       metadata.page_url AS page_url, metadata.user_agent AS user_agent,
       metadata.page_dwell_time_ms AS page_dwell_time_ms, metadata.word AS word, metadata.spawn_x AS spawn_x,
       metadata.initial_speed AS initial_speed, metadata.attempted AS attempted,
       metadata.time_to_type_ms AS time_to_type_ms, metadata.current_speed AS current_speed,
       metadata.visible_words AS visible_words, metadata.visible_words_count AS visible_words_count,
       metadata.intended_word AS intended_word, metadata.closest_match AS closest_match,
       metadata.chars_matched AS chars_matched, metadata.match_ratio AS match_ratio, metadata.speed AS speed,
       metadata.final_score AS final_score, metadata.words_typed AS words_typed,
       metadata.words_missed AS words_missed, metadata.final_speed AS final_speed,
       metadata.active_play_time_ms AS active_play_time_ms, metadata.idle_time_ms AS idle_time_ms,
       web_context.timezone AS timezone, web_context.language AS language, web_context.country AS country,
       web_context.region AS region
FROM legacy_events
"""


def migrate_sessions(legacy: DataFrame, run_time=None) -> DataFrame:
    """One sessions row per legacy session_id, unfinished sessions included.

    Start is the earliest game_start, end the latest game_over; context comes
    from the latest event carrying a web_context and figures from the latest
    game_over (ties broken by event_id), so repeated rows change nothing.
    """
    order = F.struct(F.col("timestamp"), F.col("event_id"))
    is_over = F.col("event_type") == "game_over"
    figures = F.struct(*[F.col(f"metadata.{name}").alias(name) for name, _ in GAME_OVER_FIGURES])
    agg = legacy.groupBy("session_id").agg(
        F.min(F.when(F.col("event_type") == "game_start", F.col("timestamp"))).alias("game_start_timestamp"),
        F.max(F.when(is_over, F.col("timestamp"))).alias("game_over_timestamp"),
        F.max_by(F.col("web_context"), F.when(F.col("web_context").isNotNull(), order)).alias("_ctx"),
        F.max_by(figures, F.when(is_over, order)).alias("_fig"),
    )
    return agg.select(
        "session_id", "game_start_timestamp", "game_over_timestamp",
        *[F.col(f"_ctx.{f}").alias(f) for f in CONTEXT_FIELDS],
        *[F.col(f"_fig.{name}").alias(name) for name, _ in GAME_OVER_FIGURES],
        run_time_column(run_time).alias("processing_timestamp"))


def migrate_attempts(legacy: DataFrame, run_time=None) -> DataFrame:
    """Attempts rows from legacy typed-word events with a timestamp, in the migration format.

    ``visible_words`` is comma-joined, speed is not rounded and
    ``intended_word`` is NULL.  Rows without a timestamp are skipped; count
    them with :func:`migrate_attempts_skipped`.
    """
    typed = legacy.filter(F.col("event_type").isin(*ATTEMPT_TYPES) & F.col("timestamp").isNotNull())
    return typed.select(
        F.col("event_id").alias("attempt_id"), "session_id", "timestamp",
        (F.col("event_type") == "word_typed_correct").alias("was_correct"),
        F.col("metadata.attempted").alias("attempted_word"),
        F.col("metadata.word").alias("matched_word"),
        F.col("metadata.time_to_type_ms").alias("time_to_type_ms"),
        F.col("metadata.current_speed").alias("current_speed"),
        words_to_comma(F.col("metadata.visible_words")).alias("visible_words"),
        F.col("metadata.visible_words_count").alias("visible_words_count"),
        F.col("metadata.closest_match").alias("closest_match"),
        F.col("metadata.chars_matched").alias("chars_matched"),
        F.col("metadata.match_ratio").alias("match_ratio"),
        F.lit(None).cast("string").alias("intended_word"),
        run_time_column(run_time).alias("processing_timestamp"))


def migrate_attempts_skipped(legacy: DataFrame) -> DataFrame:
    """How many legacy typed-word rows the attempts migration skips for a NULL timestamp."""
    return legacy.agg(F.count_if(F.col("event_type").isin(*ATTEMPT_TYPES)
                                 & F.col("timestamp").isNull()).alias("skipped_null_timestamp"))
