"""Time expressions over epoch-millisecond columns.

Every conversion produces ``timestamp_ntz`` values on the UTC wall clock, built with
``timestampadd`` from a constant epoch, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_seconds(ts: Column | str) -> Column:
    """Whole seconds of an epoch-millisecond value, rounded toward negative infinity."""
    return F.floor(_col(ts) / F.lit(1000)).cast("bigint")


def seconds_to_ntz(seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp without time zone."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(EPOCH_NTZ))


def epoch_to_second(ts: Column | str) -> Column:
    """The second in which an epoch-millisecond event happened, as ``timestamp_ntz``."""
    return seconds_to_ntz(millis_to_seconds(ts))


def epoch_to_millis_ntz(ts: Column | str) -> Column:
    """An epoch-millisecond value as ``timestamp_ntz`` with millisecond precision."""
    return F.timestamp_add("MILLISECOND", _col(ts), F.expr(EPOCH_NTZ))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return epoch_to_second(ts).cast("date")


def utc_month(ts: Column | str) -> Column:
    """UTC month of an epoch-millisecond value as ``YYYY-MM`` text."""
    return F.date_format(epoch_to_second(ts), "yyyy-MM")


def weekday_sunday0(t: Column | str) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(_col(t)) - 1).cast("int")


def iso_week(t: Column | str) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(_col(t)).cast("int")


def week_monday(d: Column | str) -> Column:
    """The Monday that starts the ISO week of a date or timestamp, as a date."""
    return F.trunc(_col(d).cast("date"), "week")


def calendar_parts(start_time: Column | str) -> list[Column]:
    """Hour, day, ISO week, month, calendar year and weekday of a timestamp, in that order."""
    t = _col(start_time)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        iso_week(t).alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday_sunday0(t).alias("weekday"),
    ]
