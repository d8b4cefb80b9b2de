"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs from ``<root>/<table>.parquet``, runs the
operators and returns a DataFrame.  Jobs that store data write below the
session's shared checkpoint folder (``spark.checkpoint.dir``) in a fresh
sub-folder per run and return what they stored, read back.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfall.operators import catalog as C
from keyfall.operators import (clocks, curate, envelope, games, ingest, legacy, loading, nearest_words, payload, quality,
                               reports, trends, typing_metrics, word_results)
from keyfall.operators.merge import merge_attempts, merge_sessions
from keyfall.operators.replay import replay_quarantine as _replay
from keyfall.plans import erasure, warehouse
from keyfall.plans.batch import load_games as _load_games
from keyfall.plans.batch import run_batch as _run_batch
from keyfall.session import scratch_path
from keyfall.sinks import tables as sinks
from keyfall.sinks.compaction import compact
from keyfall.sinks.raw_zone import write_raw_objects
from keyfall.sources import quarantine as Q
from keyfall.sources import raw_zone as R
from keyfall.sources.tables import read_table

log = logging.getLogger(__name__)


def _raw(spark, root):
    return read_table(spark, root, "raw_lines")


def _events(spark, root, payload=envelope.EVENT_TYPES):
    """Envelope-valid events with repeated event_ids reduced to their first copy.

    ``payload`` names the event types whose fields the job reads; the parsed
    form of all others is left out before copies are brought together.
    """
    kept = F.when(F.col("event_type").isin(*payload), F.col(envelope.V)).alias(envelope.V)
    events = envelope.valid_events(_raw(spark, root)).select(
        "file_path", "landed_at", "line_no", "event_id", "session_id", "event_type", "event_time",
        *([kept] if payload else []))
    return envelope.first_copies(events).drop("file_path", "landed_at", "line_no")


def _staged_events(spark, root, payload=()):
    """``_events``, parsed once and staged for jobs that use them in several branches.

    Staged folders stand below the session's shared folder and can go when the job's result is stored.
    """
    return sinks.stage(_events(spark, root, payload), scratch_path(spark, "events"))


def _staged_ends(spark, root):
    """All valid game starts and game overs (copies kept), parsed once and staged."""
    ends = envelope.filter_event_types(envelope.valid_events(_raw(spark, root)), ["game_start", "game_over"])
    return sinks.stage(ends.select("event_id", "session_id", "event_type", "event_time", envelope.V),
                       scratch_path(spark, "game_ends"))


def _catalog(spark, root):
    return C.catalog_from_lists(read_table(spark, root, "word_lists"))


# ------------------------------------------------------------ validation
def validate_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Tag every raw event line valid or invalid by the envelope rules, with rule codes."""
    return envelope.validate_envelope(_raw(spark, root))


def validate_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Check envelope-valid events against the per-type payload rules (strict mode)."""
    return payload.validate_metadata(_raw(spark, root))


def split_valid_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Route every raw event line to exactly one side, valid or invalid."""
    return quality.split_valid_invalid(_raw(spark, root))


def validation_errors(spark: SparkSession, root: str) -> DataFrame:
    """One error record per invalid raw line in the five-field error shape."""
    return quality.validation_errors(_raw(spark, root))


def validation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Total, valid and invalid raw lines and the valid rate."""
    return quality.validation_metrics(_raw(spark, root))


def failure_rate_alert(spark: SparkSession, root: str) -> DataFrame:
    """Per 6-hour load batch: invalid share and whether it is above the alert threshold."""
    return quality.failure_rate_alert(_raw(spark, root))


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Validation errors counted by error type."""
    return quality.error_summary(_raw(spark, root))


def batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per 6-hour load batch: valid events, session rows and attempt rows it produces."""
    return quality.batch_row_counts(_raw(spark, root))


def session_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch, the sessions holding the largest share of valid events."""
    return quality.session_skew_report(_raw(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Valid events that arrived after their event day, per event day and landing day."""
    return quality.late_arrivals(_raw(spark, root))


def unusual_failure_rates(spark: SparkSession, root: str, z: float = quality.UNUSUAL_SPREADS) -> DataFrame:
    """Landing hours with clearly more invalid lines than usual for that hour of the week; logs a warning for each."""
    hours = sinks.stage(quality.landed_hours(_raw(spark, root)), scratch_path(spark, "landed_hours"))
    found = quality.unusual_failure_rates(hours, z)
    for hour in found.where("unusual").toLocalIterator():
        log.warning("%s: %d of %d lines are invalid", hour.landed_hour, hour.invalid, hour.lines)
    return found


def clock_offsets(spark: SparkSession, root: str) -> DataFrame:
    """How wrong each session's clock is, and how many of its events this puts on the wrong day."""
    columns = ("event_id", "line_no", "session_id", "file_path", "landed_at", "event_time")
    events = envelope.first_copies(envelope.valid_events(_raw(spark, root)).select(*columns)).drop("event_id", "line_no")
    return clocks.clock_offsets(sinks.stage(events, scratch_path(spark, "events")))


def timestamp_validity(spark: SparkSession, root: str) -> DataFrame:
    """Every raw string timestamp tested against the accepted ISO-8601 form."""
    return envelope.timestamp_validity(_raw(spark, root))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope-valid line with its parsed UTC event time."""
    return envelope.parse_event_time(_raw(spark, root))


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct valid event id, from its first-landed copy."""
    return envelope.dedup_events(_raw(spark, root))


def duplicate_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Event ids found on two or more valid lines, with copy and file counts."""
    return envelope.duplicate_event_audit(_raw(spark, root))


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw timestamp values read as ISO text or epoch numbers, with a day label."""
    from keyfall.operators.timestamps import normalize_timestamps as _norm
    return _norm(_raw(spark, root))


# ------------------------------------------------------------ curated tables
def build_sessions(spark: SparkSession, root: str, run_time=None) -> DataFrame:
    """Session rows as the live load builds them: every game over paired with every start."""
    return curate.build_sessions(_staged_ends(spark, root), run_time)


def build_sessions_per_game(spark: SparkSession, root: str, run_time=None) -> DataFrame:
    """One session row per game: its start paired with its first game over."""
    return games.build_sessions_per_game(_staged_events(spark, root, ("game_over",)), run_time)


def build_attempts(spark: SparkSession, root: str, run_time=None) -> DataFrame:
    """One attempts row per valid typed-word event."""
    return curate.build_attempts(envelope.valid_events(_raw(spark, root)), run_time)


def sessions_sink(spark: SparkSession, root: str, run_time=None, batch_id: str | None = "0") -> DataFrame:
    """Store built sessions by game-over date and batch id; returns rows per partition."""
    rows = curate.build_sessions(_staged_ends(spark, root), run_time, to_store=True)
    return sinks.sessions_sink(rows, scratch_path(spark, "sessions"), batch_id)


def attempts_sink(spark: SparkSession, root: str, run_time=None, batch_id: str | None = "0") -> DataFrame:
    """Store built attempts by event date and batch id; returns rows per partition."""
    rows = curate.build_attempts(envelope.valid_events(_raw(spark, root)), run_time)
    return sinks.attempts_sink(rows, scratch_path(spark, "attempts"), batch_id)


def quarantine_sink(spark: SparkSession, root: str, batch_timestamp=None, batch_id: str = "0",
                    strict: bool = False) -> DataFrame:
    """Store every invalid raw line with its error record under the batch date."""
    errors = quality.error_records(quality.tag_lines(_raw(spark, root), strict))
    rows = sinks.quarantine_rows(errors, curate.run_time_column(batch_timestamp), batch_id)
    return sinks.quarantine_sink(rows, scratch_path(spark, "quarantine"), batch_id)


def run_batch(spark: SparkSession, root: str, after=None, until=None, run_time=None, batch_id: str = "0",
              strict: bool = False) -> DataFrame:
    """Scheduled load of a landing window: validate, build, store and report the batch figures."""
    return _run_batch(spark, _raw(spark, root), scratch_path(spark, "batch"), after, until, run_time,
                      batch_id, strict)


def load_games(spark: SparkSession, root: str, run_time=None, batch_id: str = "0") -> DataFrame:
    """Load one session row per game, with every attempt tied to its game; returns the games with their attempts."""
    return _load_games(_raw(spark, root), scratch_path(spark, "games"), run_time, batch_id)


def _word_results(spark, root):
    return word_results.word_results(_staged_events(spark, root, word_results.WORD_TYPES))


def load_word_results(spark: SparkSession, root: str, batch_id: str = "0", target: str | None = None) -> DataFrame:
    """Load one row per word that fell: when, how fast, and whether it was typed or missed; returns the stored rows."""
    # Staged, as the writer first looks whether there are any rows.
    rows = sinks.stage(_word_results(spark, root), scratch_path(spark, "word_results_new"))
    target = target or scratch_path(spark, "word_results")
    sinks.word_results_sink(rows, target, batch_id)
    return sinks.read_batch(spark, target, batch_id, rows.schema)


def difficulty_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per language and falling speed, how many words players type and miss, and how long they take."""
    return word_results.difficulty_curve(_word_results(spark, root), _catalog(spark, root))


def unloaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw files whose attempts or finished games are missing from the stored tables."""
    events = sinks.stage(envelope.valid_events(_raw(spark, root)).select(*loading.EVENT_COLUMNS),
                         scratch_path(spark, "events"))
    return loading.unloaded_files(events, _attempts(spark, root), _sessions(spark, root))


def rule_change_impact(spark: SparkSession, root: str, current: int = 1, proposed: int = 2) -> DataFrame:
    """Landed events that another version of the validation rules would newly reject or accept, and why."""
    return quality.rule_change_impact(_raw(spark, root), current, proposed)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that each event type has carried, and when."""
    return quality.schema_drift(_raw(spark, root))


def slowest_words_by_language(spark: SparkSession, root: str, k: int = 10, n: int = 5) -> DataFrame:
    """Per language, the catalog words that take longest to type, among words typed at least ``n`` times."""
    return trends.slowest_words_by_language(_attempts(spark, root), _catalog(spark, root), k, n)


def speed_and_error_trends(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, error rate and mean speed per day."""
    return trends.speed_and_error_trends(_attempts(spark, root))


def mistyped_characters(spark: SparkSession, root: str) -> DataFrame:
    """Which character players should have typed next in wrong attempts, and which one they typed."""
    return trends.mistyped_characters(_attempts(spark, root))


def upsert_sessions(spark: SparkSession, root: str, run_time=None) -> DataFrame:
    """Merge per-game sessions from the raw lines into the sessions table."""
    new_rows = games.build_sessions_per_game(_staged_events(spark, root, ("game_over",)), run_time).drop("game_no")
    new_rows = sinks.stage(new_rows, scratch_path(spark, "sessions_new"))
    merged = merge_sessions(read_table(spark, root, "sessions"), new_rows)
    return sinks.write_table(merged, scratch_path(spark, "sessions_merged"))


def upsert_attempts(spark: SparkSession, root: str, run_time=None) -> DataFrame:
    """Merge attempts from the raw lines into the attempts table by attempt id."""
    events = _staged_events(spark, root, envelope.ATTEMPT_TYPES)
    new_rows = curate.build_attempts(events, run_time)
    merged = merge_attempts(read_table(spark, root, "attempts"), new_rows)
    return sinks.write_table(merged, scratch_path(spark, "attempts_merged"))


def refresh_warehouse(spark: SparkSession, root: str, run_time=None, target: str | None = None) -> DataFrame:
    """Merge games and attempts from the raw lines into the current tables and put both in place together.

    The current tables are those published in ``target`` (a fresh folder by default), at first the stored tables.
    """
    events = _staged_events(spark, root, ("game_over", *envelope.ATTEMPT_TYPES))
    return warehouse.refresh_warehouse(
        spark, target or scratch_path(spark, "warehouse"),
        {"sessions": _sessions(spark, root), "attempts": _attempts(spark, root)},
        {"sessions": games.build_sessions_per_game(events, run_time).drop("game_no"),
         "attempts": curate.build_attempts(events, run_time)})


def publish_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish repaired sessions, repaired attempts and the word catalog as one version."""
    return warehouse.publish_snapshot(spark, target or scratch_path(spark, "warehouse"), {
        "sessions": dedup_sessions(spark, root), "attempts": dedup_attempts(spark, root),
        "word_catalog": _catalog(spark, root)})


def erase_sessions(spark: SparkSession, root: str, session_ids: list[str] | None = None,
                   target: str | None = None) -> DataFrame:
    """Publish all tables without the given sessions (by default the one with the most valid lines)."""
    if session_ids is None:
        busiest = envelope.valid_events(_raw(spark, root)).groupBy("session_id").agg(F.count("*").alias("lines"))
        session_ids = [r.session_id for r in busiest.orderBy(F.desc("lines"), "session_id").limit(1).collect()]
    names = (*erasure.TEXT_COLUMNS, *erasure.ID_COLUMNS, erasure.QUARANTINE)
    return erasure.erase_sessions(spark, target or scratch_path(spark, "erased"),
                                  {name: read_table(spark, root, name) for name in names}, session_ids)


def raw_zone_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw lines out as one gzip JSON-lines object per file path."""
    target = scratch_path(spark, "raw_zone")
    manifest = write_raw_objects(_raw(spark, root), target)
    return sinks.write_table(manifest, f"{target}/_manifest")


def compact_raw_zone(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compact the raw lines' many small files into few large ones per day; returns the copy's figures by day."""
    return compact(_raw(spark, root), target or scratch_path(spark, "compacted"))


def incremental_file_scan(spark: SparkSession, root: str, after=None, until=None) -> DataFrame:
    """Raw files that landed in a window after the progress cursor."""
    return R.incremental_file_scan(_raw(spark, root), after, until)


def lookback_scan(spark: SparkSession, root: str, as_of=None, days: int = R.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Raw files of the day folders in the last days before an as-of date."""
    raw = _raw(spark, root)
    if as_of is None:
        as_of = raw.select(F.coalesce(F.max(R.path_date(F.col("file_path"))), F.current_date())).first()[0]
    return R.lookback_scan(raw, as_of, days)


# ------------------------------------------------------------ games and typing
def assign_games(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its game number within its session."""
    return games.assign_games(_staged_events(spark, root))


def game_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per game: recomputed score, words typed and missed beside the reported figures."""
    return games.game_totals(_staged_events(spark, root, ("word_typed_correct", "game_over"))).drop("_has_over")


def game_totals_audit(spark: SparkSession, root: str) -> DataFrame:
    """Games whose reported totals disagree with the recomputed ones."""
    return games.game_totals_audit(_staged_events(spark, root, ("word_typed_correct", "game_over")))


def game_timing(spark: SparkSession, root: str) -> DataFrame:
    """Per game: start, first game over, active and page-dwell milliseconds."""
    return games.game_timing(_staged_events(spark, root, ("game_start",)))


def idle_time(spark: SparkSession, root: str) -> DataFrame:
    """Per finished game: the trailing idle gap, counted only above five seconds."""
    return games.idle_time(_staged_events(spark, root))


def unfinished_games(spark: SparkSession, root: str) -> DataFrame:
    """Games that started but logged no game over."""
    return games.unfinished_games(_staged_events(spark, root))


def mistake_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per game, the longest run of wrong attempts and whether the player gave up in one."""
    return games.mistake_streaks(_staged_events(spark, root))


def returning_players(spark: SparkSession, root: str) -> DataFrame:
    """Per number of a game in its session: players, those who play another one, accuracy and gain in score."""
    results = games.game_results(_staged_events(spark, root, ("game_over",)))
    return games.returning_players(sinks.stage(results, scratch_path(spark, "game_results")))


def attempts_by_game_language(spark: SparkSession, root: str) -> DataFrame:
    """Games, correct and wrong attempts and accuracy per game language."""
    return games.attempts_by_game_language(_staged_events(spark, root, ("game_start",)))


def game_end_reason(spark: SparkSession, root: str) -> DataFrame:
    """Why each finished game ended: misses, exhausted word list or timeout."""
    return games.game_end_reason(_staged_events(spark, root, ("word_spawn",)), _catalog(spark, root))


def judge_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed correctness of each submitted word, ignoring case."""
    return typing_metrics.judge_attempts(_events(spark, root, envelope.ATTEMPT_TYPES))


def closest_match(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed closest visible word, shared prefix and ratio for each wrong attempt."""
    return typing_metrics.closest_match(_events(spark, root, envelope.ATTEMPT_TYPES))


def infer_intended_word(spark: SparkSession, root: str) -> DataFrame:
    """The word each wrong attempt most likely aimed at."""
    return typing_metrics.infer_intended_word(_events(spark, root, envelope.ATTEMPT_TYPES))


def prefix_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Visible words each attempt is a prefix of, and typed progress."""
    return typing_metrics.prefix_candidates(_events(spark, root, envelope.ATTEMPT_TYPES))


def score_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Points for each correct word: length times the floor of the speed."""
    return typing_metrics.score_attempts(_events(spark, root, envelope.ATTEMPT_TYPES))


def attempt_judgement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Submitted words whose logged outcome contradicts the recomputation."""
    return typing_metrics.attempt_judgement_audit(_events(spark, root, envelope.ATTEMPT_TYPES))


def match_fields_audit(spark: SparkSession, root: str) -> DataFrame:
    """Wrong attempts whose logged match fields differ from the recomputation."""
    return typing_metrics.match_fields_audit(_events(spark, root, envelope.ATTEMPT_TYPES))


def word_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog word and language: spawns, misses, correct typings and median typing time."""
    events = _events(spark, root, ("word_spawn", "word_typed_correct", "word_missed"))
    return typing_metrics.word_difficulty(events, _catalog(spark, root))


def word_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per word: spawns, correct typings, misses and miss rate."""
    return typing_metrics.word_outcomes(_events(spark, root, ("word_spawn", "word_typed_correct", "word_missed")))


# ------------------------------------------------------------ word catalog
def extract_words(spark: SparkSession, root: str) -> DataFrame:
    """Every quoted literal of the word-list sources after removing comments."""
    return C.extract_words(read_table(spark, root, "word_lists"))


def dedupe_words(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, non-empty words, first occurrence per language."""
    return C.dedupe_words(C.extract_words(read_table(spark, root, "word_lists")))


def build_word_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The word catalog: id, language, word and length."""
    return _catalog(spark, root)


def catalog_sink(spark: SparkSession, root: str) -> DataFrame:
    """Store the catalog by language, replacing a language's rows on reseed."""
    return sinks.catalog_sink(_catalog(spark, root), scratch_path(spark, "word_catalog"))


def seed_word_catalog(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Seed the word catalog from the word-list sources into ``target`` (a fresh folder by default).

    Seeding again with the same texts leaves the stored catalog unchanged: each language's
    partition is replaced, never appended to.
    """
    return sinks.catalog_sink(_catalog(spark, root), target or scratch_path(spark, "word_catalog"))


# ------------------------------------------------------------ reports
def _sessions(spark, root):
    return read_table(spark, root, "sessions")


def _attempts(spark, root):
    return read_table(spark, root, "attempts")


def top_rankings(spark: SparkSession, root: str, k: int = reports.DEFAULT_TOP_K) -> DataFrame:
    """The session rows with the highest final score."""
    return reports.top_rankings(_sessions(spark, root), k)


def leaderboard(spark: SparkSession, root: str, k: int = reports.DEFAULT_TOP_K) -> DataFrame:
    """The top rankings as numbered rows with a start-date label and score."""
    return reports.leaderboard(_sessions(spark, root), k)


def word_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mistakes per catalog word and language with the mean match ratio."""
    return reports.word_stats(_attempts(spark, root), _catalog(spark, root))


def word_accuracy_report(spark: SparkSession, root: str) -> DataFrame:
    """English and Korean word statistics with accuracy as a percentage."""
    return reports.word_accuracy_report(reports.word_stats(_attempts(spark, root), _catalog(spark, root)))


def uncataloged_words(spark: SparkSession, root: str) -> DataFrame:
    """Intended words that no catalog language contains."""
    return reports.uncataloged_words(_attempts(spark, root), _catalog(spark, root))


def probable_catalog_words(spark: SparkSession, root: str) -> DataFrame:
    """The nearest catalog words for each intended word that the catalog lacks."""
    words = sinks.stage(uncataloged_words(spark, root), scratch_path(spark, "uncataloged_words"))
    return nearest_words.probable_catalog_words(words, _catalog(spark, root))


def dashboard_data(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard response: leaderboard rows and word-accuracy rows."""
    return reports.dashboard_data(_sessions(spark, root), _attempts(spark, root), _catalog(spark, root))


def players_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct players per country, most first."""
    return reports.players_by_country(_sessions(spark, root))


def approx_players_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players per country (HyperLogLog++)."""
    return reports.approx_players_by_country(_sessions(spark, root))


def avg_score_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Mean final score per browser locale."""
    return reports.avg_score_by_language(_sessions(spark, root))


def session_totals(spark: SparkSession, root: str) -> DataFrame:
    """Session rows, countries, words typed and missed."""
    return reports.session_totals(_sessions(spark, root))


def correctness_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Attempts by session country and outcome."""
    return reports.correctness_by_country(_sessions(spark, root), _attempts(spark, root))


def sessions_without_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Session rows whose session id has no attempt."""
    return reports.sessions_without_attempts(_sessions(spark, root), _attempts(spark, root))


def attempts_without_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session ids with attempts but no sessions row."""
    return reports.attempts_without_sessions(_sessions(spark, root), _attempts(spark, root))


def avg_visible_on_mistakes(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of visible words on wrong attempts."""
    return reports.avg_visible_on_mistakes(_attempts(spark, root))


def attempts_by_correctness(spark: SparkSession, root: str) -> DataFrame:
    """Attempt count and mean visible words per outcome."""
    return reports.attempts_by_correctness(_attempts(spark, root))


def top_mistakes(spark: SparkSession, root: str, k: int = reports.DEFAULT_MISTAKES_K) -> DataFrame:
    """The most frequent (attempted word, closest match) pairs among wrong attempts."""
    return reports.top_mistakes(_attempts(spark, root), k)


def visible_words_decode(spark: SparkSession, root: str) -> DataFrame:
    """Stored visible-word text read back into a list, with its format."""
    return reports.visible_words_decode(_attempts(spark, root))


def typing_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile typing time per day."""
    return reports.typing_time_quantiles(_attempts(spark, root))


def dedup_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The attempts table with one row per attempt id, from its first load."""
    return reports.dedup_attempts(_attempts(spark, root))


def daily_active_players(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct players per UTC day of game start and country."""
    return reports.daily_active_players(_sessions(spark, root))


def dedup_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions table with one row per game."""
    return reports.dedup_sessions(_sessions(spark, root))


# ------------------------------------------------------------ legacy table
def _appended(rows: DataFrame, sink, target: str) -> DataFrame:
    """Append rows to the table at ``target`` under a batch id of their own and return them as stored."""
    batch_id = f"migration-{uuid.uuid4().hex[:12]}"
    sink(rows, target, batch_id, read_back=False)
    return sinks.read_batch(rows.sparkSession, target, batch_id, rows.schema)


def _legacy(spark, root):
    return read_table(spark, root, "legacy_events")


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Legacy events with every nested field as its own column."""
    return curate.flatten_events(_legacy(spark, root))


def events_sink(spark: SparkSession, root: str) -> DataFrame:
    """Store flat legacy events by event day; returns rows per partition."""
    return sinks.events_sink(curate.flatten_events(_legacy(spark, root)), scratch_path(spark, "events"))


def migrate_sessions(spark: SparkSession, root: str, run_time=None, target: str | None = None) -> DataFrame:
    """Sessions backfilled from legacy events, one per session id."""
    return _appended(curate.migrate_sessions(_legacy(spark, root), run_time), sinks.sessions_sink,
                     target or scratch_path(spark, "sessions"))


def migrate_attempts(spark: SparkSession, root: str, run_time=None, target: str | None = None) -> DataFrame:
    """Attempts backfilled from legacy events in the migration format."""
    legacy_rows = _legacy(spark, root)
    log.info("%d attempts skipped for a missing timestamp", curate.migrate_attempts_skipped(legacy_rows).first()[0])
    return _appended(curate.migrate_attempts(legacy_rows, run_time), sinks.attempts_sink,
                     target or scratch_path(spark, "attempts"))


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Legacy events per day and type, newest day first."""
    return legacy.daily_event_counts(curate.flatten_events(_legacy(spark, root)))


def frequent_mistakes(spark: SparkSession, root: str, min_count: int = legacy.DEFAULT_MIN_COUNT) -> DataFrame:
    """Frequent (attempted, closest match) pairs among wrong legacy events."""
    return legacy.frequent_mistakes(curate.flatten_events(_legacy(spark, root)), min_count)


def wrap_events(spark: SparkSession, root: str) -> DataFrame:
    """Re-nest the flattened legacy events into raw-zone envelope lines."""
    flat = curate.flatten_events(_legacy(spark, root))
    payload_fields = [f for f in curate.LEGACY_METADATA_FIELDS if f not in ("page_url", "user_agent")]
    return ingest.wrap_events(flat, payload_fields).select("event_id", "session_id", "event_type", "line")


# ------------------------------------------------------------ quarantine
def _quarantine(spark, root):
    return read_table(spark, root, "quarantine_batches")


def quarantine_scan(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Quarantined events of one day or all days, with their error records."""
    return Q.quarantine_scan(_quarantine(spark, root), day)


def quarantine_total(spark: SparkSession, root: str) -> DataFrame:
    """Files, invalid counts and listed events over all quarantine files."""
    return Q.quarantine_total(_quarantine(spark, root))


def quarantine_errors_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Error types over all quarantine files, most frequent first."""
    return Q.quarantine_errors_by_type(_quarantine(spark, root))


def replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined events re-validated, with whether each is valid now."""
    from keyfall.plans.maintenance import replay_and_load as _replay_load
    _replay_load(spark, _quarantine(spark, root), scratch_path(spark, "replay"))
    return _replay(_quarantine(spark, root))


# ------------------------------------------------------------ ingest
def enrich_geo(spark: SparkSession, root: str) -> DataFrame:
    """Every event of every request with the server geo headers."""
    return ingest.enrich_geo(read_table(spark, root, "ingest_requests"))


def land_requests(spark: SparkSession, root: str) -> DataFrame:
    """Land every non-empty request as one gzip JSON-lines object and return its lines."""
    from keyfall.plans.landing import land_requests as _land
    return _land(spark, read_table(spark, root, "ingest_requests"), scratch_path(spark, "landing"))


# ------------------------------------------------------------ maintenance loads
def replay_and_load(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Replay every quarantined event (no fix) and load the now-valid ones as one batch."""
    from keyfall.plans.maintenance import replay_and_load as _replay_load
    return _replay_load(spark, _quarantine(spark, root), scratch_path(spark, "replay"), batch_id=batch_id)


def migrate_legacy(spark: SparkSession, root: str, run_time=None) -> DataFrame:
    """Backfill sessions and attempts from the legacy table into fresh curated tables."""
    from keyfall.plans.maintenance import migrate_legacy as _migrate
    return _migrate(spark, _legacy(spark, root), scratch_path(spark, "migration"), run_time)
