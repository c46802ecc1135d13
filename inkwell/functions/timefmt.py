"""Time rendering as native column expressions.

All renderings work from epoch microseconds, so they do not depend on the
session time zone: the calendar date comes from whole days since 1970-01-01
and the clock from the remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def _wall_clock(micros: Column):
    """Split wall-clock epoch microseconds into (date, seconds of day, microseconds)."""
    rem = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    days = _div(micros - rem, _MICROS_PER_DAY).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    seconds = _div(rem, _MICROS_PER_SECOND)
    fraction = F.pmod(rem, F.lit(_MICROS_PER_SECOND))
    return day, seconds, fraction


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


def _hms(seconds: Column) -> Column:
    return F.format_string("%02d:%02d:%02d", _div(seconds, 3600),
                           F.pmod(_div(seconds, 60), F.lit(60)), F.pmod(seconds, F.lit(60)))


def local_micros(ts: Column, time_zone: Column | str = "UTC") -> Column:
    """Wall-clock microseconds of ``ts`` in ``time_zone`` (an IANA name)."""
    tz = F.lit(time_zone) if isinstance(time_zone, str) else time_zone
    return F.unix_micros(F.from_utc_timestamp(ts, F.coalesce(tz, F.lit("UTC"))))


def ctime_text(ts: Column, time_zone: Column | str = "UTC") -> Column:
    """``ts`` as ctime text in ``time_zone``: ``Mon Jan  1 00:00:00 2024``.

    The day of month is right-aligned in two places with a space; fractions of a
    second are dropped.
    """
    day, seconds, _ = _wall_clock(local_micros(ts, time_zone))
    text = F.concat(F.date_format(day, "EEE MMM "), F.lpad(F.dayofmonth(day).cast("string"), 2, " "),
                    F.lit(" "), _hms(seconds), F.lit(" "), F.date_format(day, "yyyy"))
    return F.when(ts.isNotNull(), text)


def utc_compact_micros(ts: Column) -> Column:
    """``ts`` in UTC as ``yyyyMMddHHmmss`` followed by six microsecond digits."""
    day, seconds, fraction = _wall_clock(F.unix_micros(ts))
    text = F.concat(F.date_format(day, "yyyyMMdd"),
                    F.format_string("%02d%02d%02d%06d", _div(seconds, 3600),
                                    F.pmod(_div(seconds, 60), F.lit(60)),
                                    F.pmod(seconds, F.lit(60)), fraction))
    return F.when(ts.isNotNull(), text)


def processing_timestamp(clock: Column | None = None) -> Column:
    """Processing time as ``yyyy-MM-dd'T'HH:mm:ss.SSS+0000`` in UTC."""
    clock = F.current_timestamp() if clock is None else clock
    day, seconds, fraction = _wall_clock(F.unix_micros(clock))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), _hms(seconds), F.lit("."),
                    F.lpad(_div(fraction, 1000).cast("string"), 3, "0"), F.lit("+0000"))


# The processing-time text form: milliseconds and a +hhmm or -hhmm offset.
_STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$"


def parse_processing_timestamp(text: Column) -> Column:
    """Parse processing-time text back to a timestamp; NULL when it lacks the form."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ"))
    return F.when(text.rlike(_STAMP_PATTERN), parsed)


def utc_day(ts: Column) -> Column:
    """Calendar day of ``ts`` in UTC, whatever the session time zone."""
    day, _, _ = _wall_clock(F.unix_micros(ts))
    return F.when(ts.isNotNull(), day)
