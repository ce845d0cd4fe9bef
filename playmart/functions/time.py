"""Time functions on epoch-millisecond log times.

Log times are epoch milliseconds.  The warehouse stores them as
zone-less wall-clock seconds: 1970-01-01 00:00:00 plus ``ts / 1000``
seconds with the division truncating toward zero.  Everything here is a
built-in Spark expression, so it stays inside whole-stage codegen and is
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_seconds(ts: Column | str) -> Column:
    """Integer division by 1000, truncating toward zero, as SQL's ``div``.

    Spark's ``/`` returns a double and ``floor`` rounds negative times
    the other way, so a column name goes through ``div`` and a column
    expression through exact decimal arithmetic.
    """
    if isinstance(ts, str):
        return F.expr(f"`{ts}` div 1000")
    return (ts.cast("decimal(20,0)") / F.lit(1000)).cast("bigint")


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``seconds`` seconds, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def start_time(ts: Column | str = "ts") -> Column:
    """The wall-clock second of an epoch-millisecond log time."""
    return epoch_to_timestamp(millis_to_seconds(ts))


def day_of(ts: Column | str = "ts") -> Column:
    """Calendar date of the log time's wall-clock second."""
    return F.to_date(start_time(ts))


def extract_hour(t: Column | str) -> Column:
    return F.hour(_col(t)).cast("smallint")


def extract_day(t: Column | str) -> Column:
    return F.dayofmonth(_col(t)).cast("smallint")


def extract_week(t: Column | str) -> Column:
    """ISO-8601 week: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_col(t)).cast("smallint")


def extract_month(t: Column | str) -> Column:
    return F.month(_col(t)).cast("smallint")


def extract_year(t: Column | str) -> Column:
    return F.year(_col(t)).cast("smallint")


def extract_weekday(t: Column | str) -> Column:
    """Day of the week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(t)) - 1).cast("smallint")


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week holding date ``d``."""
    return F.date_trunc("week", _col(d)).cast("date")
