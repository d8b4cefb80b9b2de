"""Reading raw timestamp values of any form the dashboard accepts.

A JSON number, or a string that is entirely a decimal number, is epoch
milliseconds when above 10^10 and epoch seconds otherwise; other strings are
read by the ISO-8601 rule of the envelope.  Each value gets a day label such
as 'Dec 1' (UTC), or '-' when it cannot be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfall.functions import jsonv
from keyfall.functions.time import day_label, epoch_to_instant, parse_iso_utc
from keyfall.operators.envelope import V, event_lines, parse_line

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def normalize_value(v: Column, path: str) -> Column:
    """The instant named by the JSON value at ``path`` (number, numeric text or ISO text)."""
    is_num = jsonv.is_number(v, path)
    text = jsonv.get_string(v, path)
    numeric_text = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    number = F.when(is_num, F.try_variant_get(v, path, "decimal(38,6)")).when(
        numeric_text, text.try_cast("decimal(38,6)"))
    return F.when(is_num | numeric_text, epoch_to_instant(number)).otherwise(parse_iso_utc(text))


def normalize_timestamps(raw_lines: DataFrame) -> DataFrame:
    """Every object line with a non-null timestamp: raw text, UTC instant and day label."""
    parsed = parse_line(event_lines(raw_lines))
    v = F.col(V)
    present = jsonv.is_object(v) & ~jsonv.is_absent_or_null(v, "$.timestamp")
    ts = normalize_value(v, "$.timestamp")
    return parsed.filter(present).select("file_path", "line_no", jsonv.get_text(v, "$.timestamp").alias("raw_value"),
                                         ts.alias("ts"), day_label(ts).alias("label"))


# The same reading stated in SQL over a view ``raw_lines`` (DuckDB dialect), used by the tests.
def _normalize_sql() -> str:
    from keyfall.operators.envelope import ENVELOPE_CTE_SQL
    return ENVELOPE_CTE_SQL + """
, raw_values AS (
  SELECT file_path, line_no, event_time, json_type(j, '$.timestamp') AS t,
         CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp')
              ELSE CAST(json_extract(j, '$.timestamp') AS VARCHAR) END AS raw_value
  FROM tagged WHERE is_object AND json_type(j, '$.timestamp') IS NOT NULL AND json_type(j, '$.timestamp') <> 'NULL'
), numbers AS (
  SELECT *, CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (t = 'VARCHAR' AND regexp_full_match(raw_value, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))
                 THEN TRY_CAST(raw_value AS DECIMAL(38, 6)) END AS num,
            t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (t = 'VARCHAR' AND regexp_full_match(raw_value, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')) AS numeric
  FROM raw_values
), instants AS (
  SELECT file_path, line_no, raw_value,
         CASE WHEN numeric THEN CASE WHEN num > 10000000000 THEN make_timestamp(CAST(floor(num * 1000) AS BIGINT))
                                     ELSE make_timestamp(CAST(floor(num * 1000000) AS BIGINT)) END
              ELSE CAST(timezone('UTC', event_time) AS TIMESTAMP) END AS ts
  FROM numbers
)
SELECT file_path, line_no, raw_value, ts, coalesce(strftime(ts, '%b %-d'), '-') AS label FROM instants
"""


NORMALIZE_TIMESTAMPS_SQL = _normalize_sql()
