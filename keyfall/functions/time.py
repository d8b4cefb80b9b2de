"""Time expressions that do not depend on the session time zone.

Raw events carry client time as ISO-8601 text.  The accepted form is
``YYYY-MM-DD``, optionally followed by ``T`` or a space and ``HH:MM``,
``HH:MM:SS`` or ``HH:MM:SS.fraction``, optionally ending in ``Z`` or
``+HH:MM``/``-HH:MM``; it must name a real date and time.  Everything here
computes UTC instants, dates and buckets from epoch microseconds, so results
are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = (r"^(\d{4})-(\d{2})-(\d{2})"
               r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z")

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_iso_utc(text: Column) -> Column:
    """The UTC instant named by ISO text, or NULL when it is not of the accepted form.

    ``Z`` or no offset means UTC, an offset is applied, missing seconds are 0
    and the fraction is kept to microseconds (truncated).  Invalid calendar
    dates (30 February), hours above 23 and seconds above 59 give NULL.
    Offsets up to 23:59 either way count, whether or not a real zone uses them.

    The shape is checked with one regular expression; the text without its
    offset is then read by Spark's own timestamp parser as UTC, and the offset
    is subtracted.  The expression stays small, so it compiles into the
    surrounding generated code even when Spark inlines it several times.
    """
    offset = F.when(text.endswith("Z"), "").otherwise(F.regexp_extract(text, r"^.{16,}([+-]\d{2}:\d{2})\z", 1))
    local = F.when(offset != "", F.substring(text, F.lit(1), F.length(text) - 6)).otherwise(F.rtrim(text, F.lit("Z")))
    full = F.concat(local, F.when(F.length(local) == 10, "T00:00:00").when(F.length(local) == 16, ":00").otherwise(""),
                    F.lit("Z"))
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    shift = F.when(offset == "", 0).when(offset.startswith("-"), -minutes).otherwise(minutes)
    instant = F.try_to_timestamp(F.when(text.rlike(ISO_PATTERN), full))
    return F.timestamp_micros(F.unix_micros(instant) - shift.cast("bigint") * 60_000_000)


def _floor_micros(ts: Column, unit: int) -> Column:
    m = F.unix_micros(ts)
    return m - F.pmod(m, F.lit(unit))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def utc_window_start(ts: Column, hours: int) -> Column:
    """Start of the ``hours``-long UTC window holding the instant (aligned to midnight)."""
    return F.timestamp_micros(_floor_micros(ts, hours * MICROS_PER_HOUR))


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (floor of the micro difference)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return ((diff - F.pmod(diff, F.lit(1000))) / F.lit(1000)).cast("long")


def day_label(ts: Column) -> Column:
    """English short month and day of month in UTC, like 'Mar 2'; '-' when NULL."""
    return F.coalesce(F.date_format(utc_date(ts), "MMM d"), F.lit("-"))


def epoch_to_instant(number: Column) -> Column:
    """Epoch milliseconds when above 10^10, else epoch seconds, as an instant.

    Fractions are kept to microseconds; out-of-range values give NULL.
    """
    num = number.cast("decimal(38,6)")
    micros = F.when(num > F.lit(10_000_000_000), num * F.lit(1000)).otherwise(num * F.lit(1_000_000))
    bounded = F.when(F.abs(micros) < F.lit(9.0e18), micros)
    return F.timestamp_micros(F.floor(bounded).cast("long"))


def iso_utc_text(ts: Column) -> Column:
    """An instant as ISO text in UTC with milliseconds and 'Z', like the browser writes it.

    Built from epoch microseconds, so the session time zone plays no part.
    """
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    ms = F.pmod(F.floor(of_day / F.lit(1000)), F.lit(1000))
    secs = F.floor(of_day / F.lit(1_000_000))
    hh, mm, ss = F.floor(secs / 3600), F.floor(F.pmod(secs, F.lit(3600)) / 60), F.pmod(secs, F.lit(60))
    return F.when(ts.isNotNull(), F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"),
        F.lpad(hh.cast("string"), 2, "0"), F.lit(":"), F.lpad(mm.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"), F.lit("."), F.lpad(ms.cast("string"), 3, "0"), F.lit("Z")))
