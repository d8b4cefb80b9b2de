"""Strict mode: per-event-type payload rules over the metadata object.

The envelope rules accept any metadata object.  Strict mode additionally
checks the payload each event type should carry.  Required means present and
not null; optional fields are checked only when not null; extra fields are
allowed.  Integer fields take integral JSON numbers or digit strings, decimal
fields take JSON numbers or numeric strings.  Lengths count code points.

Rules are data: ``PAYLOAD_RULES`` maps an event type to (field, kind,
required, bound) entries, and ``payload_failures`` compiles them into one
``array_sort(array_compact(...))`` column, so adding a rule needs no new code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfall.functions import jsonv
from keyfall.operators.envelope import V, event_lines, materialize, parse_envelope

# kind: "int" | "num" | "word" (string of 1-100 code points) | "text100" (string of at
# most 100 code points) | "str" | "str_list"; bound: (op, value) or None.
PAYLOAD_RULES: dict[str, list[tuple[str, str, bool, tuple[str, float] | None]]] = {
    "game_start": [("page_dwell_time_ms", "int", False, None)],
    "word_spawn": [("word", "word", True, None), ("spawn_x", "num", True, (">=", 0)),
                   ("initial_speed", "num", True, (">", 0))],
    "word_typed_correct": [("word", "word", True, None), ("time_to_type_ms", "int", True, (">=", 0)),
                           ("current_speed", "num", True, (">", 0))],
    "word_typed_incorrect": [("attempted", "text100", True, None), ("available_words", "str_list", False, None),
                             ("chars_matched", "int", False, (">=", 0)),
                             ("match_ratio", "num", False, ("[0,1]", 0))],
    "word_missed": [("word", "word", True, None), ("speed", "num", True, (">", 0))],
    "game_over": [("final_score", "int", True, (">=", 0)), ("words_typed", "int", True, (">=", 0)),
                  ("words_missed", "int", True, (">=", 0)), ("active_play_time_ms", "int", True, (">=", 0)),
                  ("final_speed", "num", True, (">", 0)), ("page_dwell_time_ms", "int", False, (">=", 0)),
                  ("idle_time_ms", "int", False, (">=", 0))],
}
COMMON_RULES = [("page_url", "str", False, None), ("user_agent", "str", False, None)]


def _number_value(path: str, integral: bool) -> tuple[Column, Column]:
    """(ok, value) for a numeric field that may also arrive as a numeric string."""
    v = F.col(V)
    as_num = F.try_variant_get(v, path, "double")
    text = jsonv.get_string(v, path)
    if integral:
        num_ok = jsonv.is_integer_number(v, path) | (
            jsonv.is_number(v, path) & (as_num == F.floor(as_num)))
        str_ok = F.coalesce(text.rlike(r"^[+-]?[0-9]+\z"), F.lit(False))
        value = F.when(num_ok, as_num).when(str_ok, text.try_cast("double"))
    else:
        num_ok = jsonv.is_number(v, path)
        str_ok = F.coalesce(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"), F.lit(False))
        value = F.when(num_ok, as_num).when(str_ok, text.try_cast("double"))
    return (num_ok | str_ok), value


def _rule_ok(field: str, kind: str, bound) -> Column:
    path = f"$.metadata.{field}"
    v = F.col(V)
    if kind in ("int", "num"):
        ok, value = _number_value(path, kind == "int")
        if bound is not None:
            op, b = bound
            if op == ">=":
                ok = ok & (value >= F.lit(b))
            elif op == ">":
                ok = ok & (value > F.lit(b))
            else:
                ok = ok & (value >= F.lit(0.0)) & (value <= F.lit(1.0))
        return F.coalesce(ok, F.lit(False))
    if kind == "str":
        return jsonv.is_string(v, path)
    if kind == "word":
        return jsonv.is_string(v, path) & F.coalesce(
            F.length(jsonv.get_string(v, path)).between(1, 100), F.lit(False))
    if kind == "text100":
        return jsonv.is_string(v, path) & F.coalesce(
            F.length(jsonv.get_string(v, path)) <= 100, F.lit(False))
    if kind == "str_list":
        items = F.try_variant_get(v, path, "array<variant>")
        all_strings = F.forall(items, lambda x: F.coalesce(F.to_json(x).startswith('"'), F.lit(False)))
        return F.coalesce(all_strings, F.lit(False))
    raise ValueError(f"unknown rule kind {kind}")


def payload_failures(event_type: Column) -> Column:
    """Sorted names of the metadata fields that break the rules of the event's type."""
    v = F.col(V)
    failures = []
    for field, kind, required, bound in COMMON_RULES:
        failures.append(F.when(~jsonv.is_absent_or_null(v, f"$.metadata.{field}")
                               & ~_rule_ok(field, kind, bound), F.lit(field)))
    for etype, rules in PAYLOAD_RULES.items():
        for field, kind, required, bound in rules:
            absent = jsonv.is_absent_or_null(v, f"$.metadata.{field}")
            bad = absent if required else F.lit(False)
            bad = bad | (~absent & ~_rule_ok(field, kind, bound))
            failures.append(F.when((event_type == etype) & bad, F.lit(field)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*failures))))


def with_strict(parsed: DataFrame) -> DataFrame:
    """Add ``failed_fields`` and ``strict_valid`` to envelope-parsed rows.

    Rows that fail the envelope get an empty list and ``strict_valid`` NULL.
    """
    failed = F.when(F.col("is_valid"), payload_failures(F.col("event_type")))
    return (materialize(parsed, failed.alias("failed_fields"))
            .withColumn("strict_valid", F.size("failed_fields") == 0))


def validate_metadata(raw_lines: DataFrame) -> DataFrame:
    """One row per envelope-valid line with its failing payload fields."""
    parsed = with_strict(parse_envelope(event_lines(raw_lines))).filter(F.col("is_valid"))
    return parsed.select("file_path", "line_no", "event_id", "event_type", "strict_valid",
                         "failed_fields")
