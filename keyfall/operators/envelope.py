"""Raw lines to typed, envelope-validated events.

A raw line is parsed once into a VARIANT (``_v``).  The envelope rules are
evaluated as native column expressions, so a bad line never fails the job: it
gets rule codes instead.  Later operators read metadata fields from ``_v``
with the typed getters of :mod:`keyfall.functions.jsonv`.

Envelope rules, in the order their codes are listed:

* ``not_object`` -- the line is not a JSON object (nothing else is checked)
* ``event_id``, ``session_id`` -- present, a string, at least one character
* ``event_type`` -- one of the six event types
* ``timestamp`` -- a string in the accepted ISO-8601 form naming a real instant
* ``metadata`` -- an object (it may be empty)
* ``web_context`` -- absent, null or an object
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfall.functions import jsonv
from keyfall.functions.time import parse_iso_utc

EVENT_TYPES = ("game_start", "word_spawn", "word_typed_correct", "word_typed_incorrect",
               "word_missed", "game_over")
ATTEMPT_TYPES = ("word_typed_correct", "word_typed_incorrect")
RAW_SUFFIX = ".json.gz"
ENVELOPE_CODES = ("not_object", "event_id", "session_id", "event_type", "timestamp", "metadata",
                  "web_context")
V = "_v"


def v() -> Column:
    return F.col(V)


PARSE_PARTITIONS = "spark.keyfall.parsePartitions"


def spread_for_parse(df: DataFrame) -> DataFrame:
    """Deal rows to as many tasks as the session setting ``spark.keyfall.parsePartitions`` says, if it is set.

    A raw zone of many files is read by many tasks and needs no setting.  Set
    it where the lines come from few large row groups, each read by one task.
    """
    count = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df if df.isStreaming or not count else df.repartition(int(count))


def has_text() -> Column:
    """Whether a line is not blank."""
    return ~F.col("line").rlike(r"^[\s\p{Z}]*$")


def event_lines(raw_lines: DataFrame) -> DataFrame:
    """Lines of the raw zone's ``*.json.gz`` files that are not blank."""
    return spread_for_parse(raw_lines.filter(F.col("file_path").endswith(RAW_SUFFIX) & has_text()))


def materialize(df: DataFrame, *cols: Column) -> DataFrame:
    """Append ``cols`` computed once per row, behind an optimizer barrier.

    Catalyst substitutes a derived column's definition into every filter and
    projection that uses it, so an expensive parse referenced by many checks
    would run once per reference.  Producing the columns through a one-row
    ``inline`` generator keeps them as real values: filters on them cannot be
    pushed below the generator and the parse runs exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def allow_repeated_names(df: DataFrame) -> None:
    """Let the session parse objects with a repeated name, keeping its last value, as browsers do."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_line(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``_v``, the one JSON value that makes up the line (or other text), or NULL.

    The parser stops after the first value.  So that text after it is noticed,
    the line is parsed as the first of two elements: the second must be the
    mark put there.
    """
    allow_repeated_names(lines)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit(',"<end>"]')))
    parsed = materialize(lines, pair.alias("_pair"))
    alone = (F.try_variant_get("_pair", "$[1]", "string") == "<end>") & F.variant_get(
        "_pair", "$[2]", "variant").isNull()
    return materialize(parsed, F.when(alone, F.variant_get("_pair", "$[0]", "variant")).alias(V)).drop("_pair")


def parse_envelope(lines: DataFrame) -> DataFrame:
    """Parse each line and tag it with envelope rule codes.

    Adds ``_v`` (the parsed line), ``event_id``, ``session_id``, ``event_type``
    and ``timestamp`` (each the line's value when it is a JSON string, else
    NULL), ``event_time`` (parsed UTC instant), ``error_codes`` and ``is_valid``.
    """
    parsed = parse_line(lines)
    parsed = materialize(
        parsed,
        jsonv.get_string(v(), "$.event_id").alias("event_id"),
        jsonv.get_string(v(), "$.session_id").alias("session_id"),
        jsonv.get_string(v(), "$.event_type").alias("event_type"),
        jsonv.get_string(v(), "$.timestamp").alias("timestamp"),
        jsonv.is_object(v()).alias("_is_object"),
        jsonv.is_object(v(), "$.metadata").alias("_md_ok"),
        jsonv.is_absent_null_or_object(v(), "$.web_context").alias("_wc_ok"))
    parsed = materialize(parsed, parse_iso_utc(F.col("timestamp")).alias("event_time"))
    checks = [
        ("event_id", F.coalesce(F.length("event_id") >= 1, F.lit(False))),
        ("session_id", F.coalesce(F.length("session_id") >= 1, F.lit(False))),
        ("event_type", F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))),
        ("timestamp", F.col("event_time").isNotNull()),
        ("metadata", F.col("_md_ok")),
        ("web_context", F.col("_wc_ok")),
    ]
    codes = F.array_compact(F.array(*[F.when(~ok, F.lit(code)) for code, ok in checks]))
    error_codes = F.when(~F.col("_is_object"), F.array(F.lit("not_object"))).otherwise(codes)
    parsed = materialize(parsed, error_codes.alias("error_codes"))
    return (parsed.withColumn("is_valid", F.size("error_codes") == 0)
            .drop("_is_object", "_md_ok", "_wc_ok"))


def valid_events(raw_lines: DataFrame) -> DataFrame:
    """Envelope-valid events of the raw zone, one row per line (copies repeat)."""
    return parse_envelope(event_lines(raw_lines)).filter(F.col("is_valid"))


def first_copies(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest landed_at, then file_path, line_no.

    Event ids are almost unique (re-sent files give a few copies), so the
    shuffle on event_id is even; Spark pushes the rank filter below the sort.
    """
    w = Window.partitionBy("event_id").orderBy("landed_at", "file_path", "line_no")
    return (events.withColumn("_copy", F.row_number().over(w))
            .filter(F.col("_copy") == 1).drop("_copy"))


def distinct_valid_events(raw_lines: DataFrame) -> DataFrame:
    """Envelope-valid events with repeated event_ids reduced to their first copy."""
    return first_copies(valid_events(raw_lines))


def filter_event_types(events: DataFrame, types) -> DataFrame:
    """Events of the given types only (starts, game overs, or both kinds of attempt)."""
    return events.filter(F.col("event_type").isin(*types))


# Typed metadata and context accessors over ``_v``.
def md_string(field: str) -> Column:
    return jsonv.get_string(v(), f"$.metadata.{field}")


def md_long(field: str) -> Column:
    return jsonv.get_long(v(), f"$.metadata.{field}")


def md_double(field: str) -> Column:
    return jsonv.get_double(v(), f"$.metadata.{field}")


def md_words(field: str = "visible_words") -> Column:
    return jsonv.get_string_array(v(), f"$.metadata.{field}")


def ctx_string(field: str) -> Column:
    return jsonv.get_string(v(), f"$.web_context.{field}")


def validate_envelope(raw_lines: DataFrame) -> DataFrame:
    """One row per raw event line: file_path, line_no, event_id, is_valid, error_codes."""
    return parse_envelope(event_lines(raw_lines)).select(
        "file_path", "line_no", "event_id", "is_valid", "error_codes")


def parse_event_time(raw_lines: DataFrame) -> DataFrame:
    """Every envelope-valid line with its parsed UTC event time; nothing is dropped for age."""
    return valid_events(raw_lines).select(
        "file_path", "line_no", "timestamp", F.col("event_time").alias("timestamp_parsed"))


def timestamp_validity(raw_lines: DataFrame) -> DataFrame:
    """Every object line with a string timestamp, tested against the accepted ISO form."""
    parsed = parse_envelope(event_lines(raw_lines))
    return (parsed.filter(F.col("timestamp").isNotNull())
            .select("file_path", "line_no", "timestamp",
                    F.col("event_time").isNotNull().alias("is_iso"),
                    F.col("event_time").alias("parsed")))


def dedup_events(raw_lines: DataFrame) -> DataFrame:
    """One row per distinct event_id of envelope-valid lines, from its first copy."""
    return distinct_valid_events(raw_lines).select(
        "event_id", "file_path", "line_no", "session_id", "event_type", "timestamp")


def duplicate_event_audit(raw_lines: DataFrame) -> DataFrame:
    """Event ids found on two or more valid lines, with copy and file counts.

    ``identical`` compares two independent 64-bit hashes of each copy's text
    (min equals max for both), so the aggregation buffer stays fixed-size and
    hash-aggregated however long the lines are.
    """
    events = valid_events(raw_lines).select(
        "event_id", "file_path", F.xxhash64("line").alias("_h1"),
        F.xxhash64(F.lit("keyfall"), "line").alias("_h2"))
    return (events.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("file_path").alias("files"),
                 ((F.min("_h1") == F.max("_h1")) & (F.min("_h2") == F.max("_h2"))).alias("identical"))
            .filter(F.col("copies") >= 2))


# The envelope rules stated in SQL over a view ``raw_lines`` (DuckDB dialect), used by the tests as an
# independent statement of what validation returns; ``tagged`` holds one row per event line.
ENVELOPE_CTE_SQL = r"""
WITH lines AS (
  SELECT file_path, landed_at, line_no, line FROM raw_lines
  WHERE file_path LIKE '%.json.gz' AND NOT regexp_full_match(line, '[\s\p{Z}]*')
), parsed AS (
  SELECT *, TRY_CAST(line AS JSON) AS j FROM lines
), objects AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM parsed
), fields AS (
  SELECT *,
    CASE WHEN is_object AND json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END AS event_id,
    CASE WHEN is_object AND json_type(j, '$.session_id') = 'VARCHAR' THEN json_extract_string(j, '$.session_id') END AS session_id,
    CASE WHEN is_object AND json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
    CASE WHEN is_object AND json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS ts_text,
    is_object AND coalesce(json_type(j, '$.metadata') = 'OBJECT', false) AS md_ok,
    is_object AND coalesce(json_type(j, '$.web_context') IN ('OBJECT', 'NULL'), true) AS wc_ok
  FROM objects
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text,
      '(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?')
    THEN TRY_CAST(
      CASE WHEN length(ts_text) = 10 THEN ts_text || 'T00:00:00Z'
           WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$')
             THEN CASE WHEN substr(ts_text, 17, 1) <> ':' THEN substr(ts_text, 1, 16) || ':00' || substr(ts_text, 17) ELSE ts_text END
           ELSE CASE WHEN length(ts_text) = 16 THEN ts_text || ':00Z' ELSE ts_text || 'Z' END
      END AS TIMESTAMPTZ) END AS event_time
  FROM fields
), tagged AS (
  SELECT *,
    CASE WHEN NOT is_object THEN ['not_object']
         ELSE list_filter([
           CASE WHEN NOT coalesce(length(event_id) >= 1, false) THEN 'event_id' END,
           CASE WHEN NOT coalesce(length(session_id) >= 1, false) THEN 'session_id' END,
           CASE WHEN NOT coalesce(event_type IN ('game_start', 'word_spawn', 'word_typed_correct',
                'word_typed_incorrect', 'word_missed', 'game_over'), false) THEN 'event_type' END,
           CASE WHEN event_time IS NULL THEN 'timestamp' END,
           CASE WHEN NOT md_ok THEN 'metadata' END,
           CASE WHEN NOT wc_ok THEN 'web_context' END], lambda x: x IS NOT NULL)
    END AS error_codes
  FROM timed
)
"""

VALIDATE_ENVELOPE_SQL = ENVELOPE_CTE_SQL + """
SELECT file_path, line_no, event_id, len(error_codes) = 0 AS is_valid, error_codes FROM tagged
"""

PARSE_EVENT_TIME_SQL = ENVELOPE_CTE_SQL + """
SELECT file_path, line_no, ts_text AS timestamp, event_time AS timestamp_parsed FROM tagged
WHERE len(error_codes) = 0
"""

TIMESTAMP_VALIDITY_SQL = ENVELOPE_CTE_SQL + """
SELECT file_path, line_no, ts_text AS timestamp, event_time IS NOT NULL AS is_iso, event_time AS parsed
FROM tagged WHERE ts_text IS NOT NULL
"""

DEDUP_EVENTS_SQL = ENVELOPE_CTE_SQL + """
SELECT event_id, file_path, line_no, session_id, event_type, ts_text AS timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_path, line_no) AS rn
  FROM tagged WHERE len(error_codes) = 0
) WHERE rn = 1
"""

DUPLICATE_EVENT_AUDIT_SQL = ENVELOPE_CTE_SQL + """
SELECT event_id, count(*) AS copies, count(DISTINCT file_path) AS files, count(DISTINCT line) = 1 AS identical
FROM tagged WHERE len(error_codes) = 0 GROUP BY event_id HAVING count(*) >= 2
"""
