"""Time arithmetic and report formatting, all as built-in column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request bounds are local wall-clock time at a fixed UTC+3 (no daylight saving).
REQUEST_OFFSET_HOURS = 3
# Gap bands: a gap of at least RED_SECONDS is red, of at least ORANGE_SECONDS orange.
RED_SECONDS = 10
ORANGE_SECONDS = 5

# A bound is year-month-dayThour:minute; month, day, hour and minute may be unpadded.
MINUTE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2})\z"

# Duration text, in the report's language: "H saat M dakika S saniye".
DURATION_TEMPLATE = "%d saat %d dakika %d saniye"


def wall_clock(moment: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; passed as text, it keeps its value in every time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_minute(text: Column) -> Column:
    """TIMESTAMP_NTZ of a ``YYYY-M-DTH:M`` bound; NULL if malformed or impossible."""
    parts = [F.regexp_extract(text, MINUTE_PATTERN, i) for i in range(1, 6)]
    ok = text.rlike(MINUTE_PATTERN)
    nums = [p.try_cast("int") for p in parts]
    return F.when(ok, F.try_make_timestamp_ntz(*nums, F.lit(0)))


def shift_hours(ts: Column, hours: int = REQUEST_OFFSET_HOURS) -> Column:
    """Subtract a fixed number of hours."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(hours))


def whole_seconds(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    return F.timestamp_diff("SECOND", earlier, later)


def gap_band(seconds: Column, red: int = RED_SECONDS, orange: int = ORANGE_SECONDS) -> Column:
    """'red', 'orange' or 'green' for a gap in seconds; NULL for NULL."""
    return (F.when(seconds >= red, "red").when(seconds >= orange, "orange")
            .when(seconds.isNotNull(), "green"))


def duration_label(seconds: Column) -> Column:
    """'H saat M dakika S saniye' for whole seconds; hours may pass 23."""
    s = seconds.cast("long")
    return F.format_string(DURATION_TEMPLATE, F.floor(s / 3600).cast("long"),
                           F.floor(F.pmod(s, F.lit(3600)) / 60).cast("long"), F.pmod(s, F.lit(60)))


def round6(x: Column) -> Column:
    """Round to 6 decimals, half to even on the exact binary value."""
    return F.call_function("format_number", x, F.lit("0.000000")).cast("double")


def day_of(ts: Column) -> Column:
    """Calendar date of a TIMESTAMP_NTZ."""
    return F.to_date(ts)


def hour_of(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour (independent of the session zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def minute_of(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its minute (independent of the session zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def month_of(ts: Column) -> Column:
    """First day of the month of a TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(ts), "month")
