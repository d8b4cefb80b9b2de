"""The ingest side: client records to envelopes, requests to raw-zone lines.

* ``wrap_events`` nests flat client records into the event envelope.
* ``enrich_geo`` attaches the server's geo headers to every event of a request.
* ``request_lines`` turns each received request into the lines of its raw
  file, with ``web_context`` created when absent and country and region
  always overwritten by the headers (``UNKNOWN`` when a header is missing).

Request bodies are parsed once into a VARIANT; events are rewritten as a map
of their top-level fields, so every field the client sent passes through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfall.functions.encode import explode_indexed
from keyfall.functions import jsonv
from keyfall.functions.time import iso_utc_text, utc_date
from keyfall.operators.envelope import V, parse_line

UNKNOWN = "UNKNOWN"
CLIENT_CONTEXT = ("timezone", "language")


def wrap_events(records: DataFrame, payload_fields: list[str]) -> DataFrame:
    """Nest flat client records into the envelope and render each as one JSON line.

    ``records`` carries event_id, session_id, event_type, timestamp (an
    instant), page_url, user_agent, timezone, language and the payload columns
    named in ``payload_fields``.  NULL payload fields are left out of the
    metadata object, as the client only sends the fields of the event's type.
    """
    metadata = F.struct(*[F.col(f) for f in payload_fields], F.col("page_url"), F.col("user_agent"))
    web_context = F.struct(*[F.col(f) for f in CLIENT_CONTEXT])
    envelope = F.struct(F.col("event_id"), F.col("session_id"), F.col("event_type"),
                        iso_utc_text(F.col("timestamp")).alias("timestamp"),
                        metadata.alias("metadata"), web_context.alias("web_context"))
    return records.select("event_id", "session_id", "event_type", envelope.alias("event"),
                          F.to_json(envelope).alias("line"))


def _request_events(requests: DataFrame) -> DataFrame:
    """One row per event of each request whose body is a JSON array, with its position."""
    events = F.try_variant_get(V, "$", "array<variant>")
    return parse_line(requests, "body").select(*requests.columns, explode_indexed(events, "event_index", "_e"))


def _header(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN))


def enrich_geo(requests: DataFrame) -> DataFrame:
    """Every event of every request with the server's country and region headers."""
    ev = _request_events(requests)
    e = F.col("_e")
    return ev.select("request_id", F.col("event_index").cast("long"),
                     jsonv.get_text(e, "$.event_id").alias("event_id"),
                     *[jsonv.get_text(e, f"$.web_context.{f}").alias(f) for f in CLIENT_CONTEXT],
                     _header("country_header").alias("country"), _header("region_header").alias("region"))


def request_lines(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The raw-zone lines of each non-empty request, geo fields enforced.

    Columns: request_id, received_at, raw_date (UTC receive date), line_no,
    event_id, session_id, event_type, timezone, language, country, region,
    ``line`` (the event rendered as compact JSON) and the ``keep`` columns.
    """
    ev = _request_events(requests)
    e = F.col("_e")
    fields = F.try_variant_get(e, "$", "map<string,variant>")
    is_obj = jsonv.is_object(e)
    sent = F.coalesce(F.try_variant_get(e, "$.web_context", "map<string,variant>"),
                      F.create_map().cast("map<string,variant>"))
    ctx = F.to_variant_object(F.map_concat(
        F.map_filter(sent, lambda k, x: ~k.isin("country", "region")),
        F.create_map(F.lit("country"), _header("country_header").cast("variant"),
                     F.lit("region"), _header("region_header").cast("variant"))))
    rebuilt = F.map_concat(F.map_filter(fields, lambda k, x: k != "web_context"),
                           F.create_map(F.lit("web_context"), ctx))
    line = F.when(is_obj, F.to_json(rebuilt)).otherwise(F.to_json(e))
    return ev.select(
        "request_id", "received_at", utc_date(F.col("received_at")).alias("raw_date"),
        F.col("event_index").cast("long").alias("line_no"),
        jsonv.get_text(e, "$.event_id").alias("event_id"),
        jsonv.get_text(e, "$.session_id").alias("session_id"),
        jsonv.get_text(e, "$.event_type").alias("event_type"),
        *[F.when(is_obj, jsonv.get_text(e, f"$.web_context.{f}")).alias(f) for f in CLIENT_CONTEXT],
        F.when(is_obj, _header("country_header")).alias("country"),
        F.when(is_obj, _header("region_header")).alias("region"),
        line.alias("line"), *keep)


# The geo enrichment stated in SQL over a view ``ingest_requests`` (DuckDB dialect), used by the tests.
ENRICH_GEO_SQL = """
WITH parsed AS (
  SELECT request_id, country_header, region_header, TRY_CAST(body AS JSON) AS j FROM ingest_requests
), events AS (
  SELECT request_id, country_header, region_header, CAST(j AS JSON[]) AS evs FROM parsed
  WHERE json_type(j) = 'ARRAY'
), exploded AS (
  SELECT request_id, country_header, region_header, generate_subscripts(evs, 1) - 1 AS event_index,
         unnest(evs) AS e FROM events
)
SELECT request_id, CAST(event_index AS BIGINT) AS event_index, json_extract_string(e, '$.event_id') AS event_id,
       json_extract_string(e, '$.web_context.timezone') AS timezone,
       json_extract_string(e, '$.web_context.language') AS language,
       coalesce(country_header, 'UNKNOWN') AS country, coalesce(region_header, 'UNKNOWN') AS region
FROM exploded
"""
