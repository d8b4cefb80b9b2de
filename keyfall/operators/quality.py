"""Validation outcomes and data-quality metrics over raw lines.

Every line is routed to exactly one side (valid or invalid); nothing here
fails a batch because of a bad line.  Metrics are single-pass aggregations
with map-side partial aggregation; batch-level figures group by the 6-hour
UTC load window of each file's ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfall.functions import jsonv
from keyfall.functions.time import utc_date, utc_hour, utc_window_start
from keyfall.operators.envelope import ATTEMPT_TYPES, V, event_lines, parse_envelope
from keyfall.operators.payload import with_strict

BATCH_HOURS = 6
DEFAULT_ALERT_THRESHOLD = 0.5


def _field_text_or_unknown(path: str) -> Column:
    """The line's value as text; 'unknown' when absent or the line is not an object."""
    v = F.col(V)
    t = jsonv.json_type(v, path)
    return F.when(t.isNull(), F.lit("unknown")).when(t == "VOID", F.lit(None).cast("string")).otherwise(
        F.variant_get(v, path, "string"))


def tag_lines(raw_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Raw event lines with their validation outcome.

    Adds ``valid`` (envelope, and payload when ``strict``), ``error_type``
    ('ValidationError' for envelope failures, which take precedence, else
    'ValueError') and ``error_message`` (failing codes joined by ',').
    """
    return tag_given_lines(event_lines(raw_lines), strict)


def tag_given_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """:func:`tag_lines` for lines that the caller has chosen."""
    parsed = parse_envelope(lines)
    if strict:
        parsed = with_strict(parsed)
        valid = F.col("is_valid") & F.col("strict_valid")
        message = F.when(~F.col("is_valid"), F.array_join("error_codes", ",")).when(
            ~F.col("strict_valid"), F.array_join("failed_fields", ","))
    else:
        valid = F.col("is_valid")
        message = F.when(~F.col("is_valid"), F.array_join("error_codes", ","))
    error_type = F.when(~F.col("is_valid"), F.lit("ValidationError")).when(~valid, F.lit("ValueError"))
    return parsed.select("*", valid.alias("valid"), error_type.alias("error_type"),
                         message.alias("error_message"))


def split_valid_invalid(raw_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Each line on exactly one side, 'valid' or 'invalid', with its text."""
    tagged = tag_lines(raw_lines, strict)
    return tagged.select("file_path", "line_no",
                         F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("invalid")).alias("side"),
                         "event_id", "line")


def error_records(tagged: DataFrame) -> DataFrame:
    """Invalid lines in the five-field error shape, keeping location and raw text."""
    return tagged.filter(~F.col("valid")).select(
        "file_path", "line_no", "landed_at", "line",
        _field_text_or_unknown("$.event_id").alias("event_id"),
        _field_text_or_unknown("$.event_type").alias("event_type"),
        "error_type", "error_message",
        _field_text_or_unknown("$.timestamp").alias("timestamp"))


def validation_errors(raw_lines: DataFrame, strict: bool = False) -> DataFrame:
    """One error record per invalid line."""
    return error_records(tag_lines(raw_lines, strict)).select(
        "file_path", "line_no", "event_id", "event_type", "error_type", "error_message", "timestamp")


def metrics_of(tagged: DataFrame) -> DataFrame:
    """Total, valid and invalid counts with the valid rate (1.0 for no lines)."""
    agg = tagged.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("valid")).alias("valid"))
    return agg.select("total", "valid", (F.col("total") - F.col("valid")).alias("invalid"),
                      F.coalesce(F.try_divide(F.col("valid").cast("double"), F.col("total")),
                                 F.lit(1.0)).alias("valid_rate"))


def validation_metrics(raw_lines: DataFrame, strict: bool = False) -> DataFrame:
    return metrics_of(tag_lines(raw_lines, strict))


def alert_flag(invalid: Column, total: Column, threshold: float = DEFAULT_ALERT_THRESHOLD) -> Column:
    """True when the invalid share is strictly above the threshold (a warning, never an abort)."""
    return F.coalesce(F.try_divide(invalid.cast("double"), total) > F.lit(threshold), F.lit(False))


def failure_rate_alert(raw_lines: DataFrame, threshold: float = DEFAULT_ALERT_THRESHOLD,
                       strict: bool = False) -> DataFrame:
    """Per 6-hour load batch: totals, failure percentage and the alert flag."""
    tagged = tag_lines(raw_lines, strict).withColumn(
        "batch_start", utc_window_start(F.col("landed_at"), BATCH_HOURS))
    agg = tagged.groupBy("batch_start").agg(F.count(F.lit(1)).alias("total"),
                                            F.count_if(~F.col("valid")).alias("invalid"))
    return agg.select("batch_start", "total", "invalid",
                      (F.lit(100.0) * F.col("invalid") / F.col("total")).alias("failure_pct"),
                      alert_flag(F.col("invalid"), F.col("total"), threshold).alias("alert"))


def error_summary(raw_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Error counts by error type; types without errors are absent."""
    return (tag_lines(raw_lines, strict).filter(~F.col("valid"))
            .groupBy("error_type").agg(F.count(F.lit(1)).alias("errors")))


def session_pair_count(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: the number of (game_over, game_start) pairs of a session.

    This is the row count of the all-pairs session join, computed as a sum of
    starts * overs per session, so no quadratic join is materialized.
    """
    per_session = events.groupBy(*keys, "session_id").agg(
        F.count_if(F.col("event_type") == "game_start").alias("_starts"),
        F.count_if(F.col("event_type") == "game_over").alias("_overs"))
    return per_session.groupBy(*keys).agg(
        F.sum(F.col("_starts") * F.col("_overs")).cast("long").alias("session_rows"))


def batch_row_counts(raw_lines: DataFrame) -> DataFrame:
    """Per 6-hour load batch: valid events, session rows and attempt rows it produces.

    One pass: counts per (batch, session) first (invalid lines fall in a NULL
    session group so a batch with only bad lines still appears), then per
    batch, with session rows as the sum of starts * overs.
    """
    tagged = parse_envelope(event_lines(raw_lines)).withColumn(
        "batch_start", utc_window_start(F.col("landed_at"), BATCH_HOURS))
    ok = F.col("is_valid")
    per_session = tagged.groupBy("batch_start", F.when(ok, F.col("session_id")).alias("_sid")).agg(
        F.count_if(ok).alias("_events"),
        F.count_if(ok & F.col("event_type").isin(*ATTEMPT_TYPES)).alias("_attempts"),
        F.count_if(ok & (F.col("event_type") == "game_start")).alias("_starts"),
        F.count_if(ok & (F.col("event_type") == "game_over")).alias("_overs"))
    return per_session.groupBy("batch_start").agg(
        F.sum("_events").cast("long").alias("events"),
        F.sum(F.col("_starts") * F.col("_overs")).cast("long").alias("session_rows"),
        F.sum("_attempts").cast("long").alias("attempt_rows"))


def late_arrivals(raw_lines: DataFrame) -> DataFrame:
    """Valid events whose UTC event day is before the UTC day their file landed."""
    valid = parse_envelope(event_lines(raw_lines)).filter(F.col("is_valid"))
    dated = valid.select(utc_date(F.col("event_time")).alias("event_date"),
                         utc_date(F.col("landed_at")).alias("landed_date"), "session_id")
    return (dated.filter(F.col("event_date") < F.col("landed_date"))
            .groupBy("event_date", "landed_date")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions")))


HOURS_PER_WEEK = 168
UNUSUAL_SPREADS = 3.0


def landed_hours(raw_lines: DataFrame) -> DataFrame:
    """Lines and invalid lines per UTC hour of landing."""
    return parse_envelope(event_lines(raw_lines)).groupBy(utc_hour(F.col("landed_at")).alias("landed_hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("is_valid")).alias("invalid"))


def unusual_failure_rates(hours: DataFrame, z: float = UNUSUAL_SPREADS) -> DataFrame:
    """Compare each landing hour's invalid lines with what is usual for that hour of the week.

    Usual is the median share over all weeks.  An hour is unusual if it has
    more invalid lines than expected from that by over ``z`` times the spread
    of a count; an hour that is bad every week isn't.  ``hours`` are those of
    :func:`landed_hours`; two branches read them, so they should be stored.
    """
    of_week = F.pmod(F.floor(F.unix_seconds("landed_hour") / 3600), F.lit(HOURS_PER_WEEK))
    rates = hours.withColumn("_of_week", of_week)
    usual = rates.groupBy("_of_week").agg(F.median(F.col("invalid") / F.col("lines")).alias("usual_rate"))
    expected = F.col("usual_rate") * F.col("lines")
    return rates.join(usual, "_of_week").select(
        "landed_hour", "lines", "invalid", "usual_rate",
        (F.col("invalid") > expected + F.lit(z) * F.sqrt(expected + 1)).alias("unusual"))


DEFAULT_SKEW_TOP = 5


def session_skew_report(raw_lines: DataFrame, top: int = DEFAULT_SKEW_TOP) -> DataFrame:
    """Per 6-hour load batch, the sessions holding the largest share of valid events.

    For each batch: the ``top`` sessions by valid events with their share of
    the batch's events and the all-pairs session rows they produce (starts *
    overs), the figures that size salting and flag synthetic traffic.  The
    ranking keeps ``row_number() <= top``, which Spark pre-limits inside every
    map task, so a batch's sessions are never gathered in one task.
    """
    valid = parse_envelope(event_lines(raw_lines)).filter(F.col("is_valid")).withColumn(
        "batch_start", utc_window_start(F.col("landed_at"), BATCH_HOURS))
    per_session = valid.groupBy("batch_start", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        (F.count_if(F.col("event_type") == "game_start") * F.count_if(F.col("event_type") == "game_over"))
        .cast("long").alias("session_rows"))
    totals = per_session.groupBy("batch_start").agg(F.sum("events").alias("_batch_events"))
    rank = Window.partitionBy("batch_start").orderBy(F.col("events").desc(), F.col("session_id"))
    ranked = per_session.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= top)
    return ranked.join(totals, "batch_start").select(
        "batch_start", F.col("rank").cast("int"), "session_id", "events",
        (F.col("events") / F.col("_batch_events")).alias("event_share"), "session_rows")


# SQL statements of the metrics over the envelope rules (DuckDB dialect), used by the tests.
def _envelope_sql() -> str:
    from keyfall.operators.envelope import ENVELOPE_CTE_SQL
    return ENVELOPE_CTE_SQL


VALIDATION_METRICS_SQL = _envelope_sql() + """
SELECT count(*) AS total, count(*) FILTER (WHERE len(error_codes) = 0) AS valid,
       count(*) FILTER (WHERE len(error_codes) > 0) AS invalid,
       coalesce(count(*) FILTER (WHERE len(error_codes) = 0) / nullif(count(*), 0), 1.0) AS valid_rate
FROM tagged
"""

ERROR_SUMMARY_SQL = _envelope_sql() + """
SELECT 'ValidationError' AS error_type, count(*) AS errors FROM tagged WHERE len(error_codes) > 0
HAVING count(*) > 0
"""

SPLIT_VALID_INVALID_SQL = _envelope_sql() + """
SELECT file_path, line_no, CASE WHEN len(error_codes) = 0 THEN 'valid' ELSE 'invalid' END AS side, event_id, line
FROM tagged
"""

FAILURE_RATE_ALERT_SQL = _envelope_sql() + """
SELECT time_bucket(INTERVAL 6 HOUR, landed_at) AS batch_start, count(*) AS total,
       count(*) FILTER (WHERE len(error_codes) > 0) AS invalid,
       100.0 * count(*) FILTER (WHERE len(error_codes) > 0) / count(*) AS failure_pct,
       count(*) FILTER (WHERE len(error_codes) > 0) / count(*) > 0.5 AS alert
FROM tagged GROUP BY 1
"""

BATCH_ROW_COUNTS_SQL = _envelope_sql() + """
, per_session AS (
  SELECT time_bucket(INTERVAL 6 HOUR, landed_at) AS batch_start,
         CASE WHEN len(error_codes) = 0 THEN session_id END AS sid,
         count(*) FILTER (WHERE len(error_codes) = 0) AS events,
         count(*) FILTER (WHERE len(error_codes) = 0
                          AND event_type IN ('word_typed_correct', 'word_typed_incorrect')) AS attempts,
         count(*) FILTER (WHERE len(error_codes) = 0 AND event_type = 'game_start') AS starts,
         count(*) FILTER (WHERE len(error_codes) = 0 AND event_type = 'game_over') AS overs
  FROM tagged GROUP BY 1, 2
)
SELECT batch_start, CAST(sum(events) AS BIGINT) AS events, CAST(sum(starts * overs) AS BIGINT) AS session_rows,
       CAST(sum(attempts) AS BIGINT) AS attempt_rows
FROM per_session GROUP BY batch_start
"""

UNUSUAL_FAILURE_RATES_SQL = _envelope_sql() + """
, hours AS (
  SELECT date_trunc('hour', timezone('UTC', landed_at)) AS landed_hour, count(*) AS lines,
         count(*) FILTER (WHERE len(error_codes) > 0) AS invalid
  FROM (SELECT * REPLACE (CAST(landed_at AS TIMESTAMPTZ) AS landed_at) FROM tagged) GROUP BY 1
), rated AS (
  SELECT *, median(invalid / lines) OVER (PARTITION BY dayofweek(landed_hour), hour(landed_hour)) AS usual_rate FROM hours
)
SELECT *, invalid > usual_rate * lines + 3 * sqrt(usual_rate * lines + 1) AS unusual FROM rated
"""

LATE_ARRIVALS_SQL = _envelope_sql() + """
SELECT CAST(event_time AS DATE) AS event_date, CAST(landed_at AS DATE) AS landed_date, count(*) AS events,
       count(DISTINCT session_id) AS sessions
FROM tagged WHERE len(error_codes) = 0 AND CAST(event_time AS DATE) < CAST(landed_at AS DATE)
GROUP BY 1, 2
"""


# Validation rules by version: each gives the codes or fields that fail, given the parsed line.
RULE_VERSIONS = {
    1: lambda: F.col("error_codes"),
    2: lambda: F.when(F.col("is_valid"), F.col("failed_fields")).otherwise(F.col("error_codes")),
}


def rule_change_impact(raw_lines: DataFrame, current: int = 1, proposed: int = 2) -> DataFrame:
    """Events whose verdict differs between two versions of the rules, counted by failing rule."""
    judged = with_strict(parse_envelope(event_lines(raw_lines))).select(
        "event_type", "landed_at", RULE_VERSIONS[current]().alias("_now"), RULE_VERSIONS[proposed]().alias("_then"))
    rejected = (F.size("_now") == 0) & (F.size("_then") > 0)
    accepted = (F.size("_now") > 0) & (F.size("_then") == 0)
    changed = judged.select(
        F.when(rejected, "rejected").when(accepted, "accepted").alias("change"), "event_type", "landed_at",
        F.explode(F.when(rejected, F.col("_then")).otherwise(F.col("_now"))).alias("rule"))
    return changed.where("change is not null").groupBy("change", "event_type", "rule").agg(
        F.count(F.lit(1)).alias("events"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))


def schema_drift(raw_lines: DataFrame) -> DataFrame:
    """Per event type, every field and JSON type seen at the top level and in metadata and web_context."""
    parsed = parse_envelope(event_lines(raw_lines)).where(~F.array_contains("error_codes", "not_object"))

    def fields(path: str, parent: str) -> Column:
        entries = F.map_entries(F.try_variant_get(V, path, "map<string,variant>"))
        return F.coalesce(F.transform(entries, lambda e: F.struct(
            F.lit(parent).alias("parent"), e["key"].alias("field"), _json_kind(e["value"]).alias("json_type"))),
            F.array().cast("array<struct<parent:string,field:string,json_type:string>>"))

    # A field without a name or parent stands for the line itself, so that lines are counted in the same pass.
    line = F.array(F.struct(*(F.lit(None).cast("string").alias(c) for c in ("parent", "field", "json_type"))))
    seen = parsed.select("event_type", "landed_at", F.explode(F.concat(
        line, fields("$", ""), fields("$.metadata", "metadata"), fields("$.web_context", "web_context"))).alias("f"))
    counts = seen.groupBy("event_type", "f").agg(
        F.count(F.lit(1)).alias("events"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    lines = F.max(F.when(F.col("f.parent").isNull(), F.col("events"))).over(Window.partitionBy("event_type"))
    return counts.withColumn("_lines", lines).where("f.parent is not null").select(
        "event_type", "f.parent", "f.field", "f.json_type", "events",
        (F.col("events") / F.col("_lines")).alias("share"), "first_landed", "last_landed")


def _json_kind(value: Column) -> Column:
    """'string', 'number', 'boolean', 'object', 'array' or 'null', from the first character of the JSON text."""
    first = F.substring(F.coalesce(F.to_json(value), F.lit("null")), 1, 1)
    return (F.when(first == '"', "string").when(first == "{", "object").when(first == "[", "array")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))
