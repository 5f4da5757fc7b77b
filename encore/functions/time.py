"""Time conversions shared by every job.

Event times are epoch milliseconds. The warehouse stores whole seconds as a
timestamp without time zone, so conversions never depend on the session zone:
they add a number of seconds to the literal ``1970-01-01 00:00:00``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """``1970-01-01 00:00:00`` as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_seconds(ts: Column | str) -> Column:
    """Integer division of epoch milliseconds by 1000, truncating (996 ms drops)."""
    ts = _c(ts).cast("bigint")
    # Integer arithmetic only: subtracting the remainder truncates toward zero exactly.
    return ((ts - ts % F.lit(1000)) / F.lit(1000)).cast("bigint")


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a zone-less timestamp (UTC wall time)."""
    return F.timestamp_add("SECOND", _c(seconds), epoch())


def from_epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds truncated to the second, as TIMESTAMP_NTZ."""
    return seconds_to_timestamp(millis_to_seconds(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of epoch milliseconds in UTC."""
    return F.to_date(from_epoch_millis(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of epoch milliseconds in UTC."""
    return F.hour(from_epoch_millis(ts))


def weekday_sunday0(t: Column) -> Column:
    """Day of week with Sunday 0 to Saturday 6 (Spark's dayofweek counts Sunday as 1)."""
    return (F.dayofweek(t) - 1).cast("int")


def iso_week(t: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(t).cast("int")


def iso_year(d: Column) -> Column:
    """ISO 8601 week-based year of a date or timestamp: the year of that week's Thursday."""
    d = F.to_date(d)
    iso_dow = ((F.dayofweek(d) + 5) % 7) + 1  # Monday 1 .. Sunday 7
    return F.year(F.date_add(d, (F.lit(4) - iso_dow).cast("int"))).cast("int")


def calendar_parts(start_time: Column | str) -> dict[str, Column]:
    """The six calendar columns of the time dimension for a zone-less timestamp."""
    t = _c(start_time)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": iso_week(t),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "weekday": weekday_sunday0(t),
    }


def hour_start(ts: Column | str) -> Column:
    """Epoch milliseconds truncated to the UTC clock hour, as TIMESTAMP_NTZ."""
    ts = _c(ts).cast("bigint")
    return seconds_to_timestamp(((ts - ts % F.lit(3600000)) / F.lit(1000)).cast("bigint"))


def week_start(d: Column) -> Column:
    """Monday of the ISO week of a date."""
    d = F.to_date(d)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))
