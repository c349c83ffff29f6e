"""Event-time expressions.

Log times are epoch milliseconds (``ts``).  Every derived time is a
``TIMESTAMP_NTZ`` built by adding to the literal epoch, so no value depends on
the session time zone: the calendar parts of a play are those of UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_time(ts: str | Column = "ts") -> Column:
    """Whole seconds of an epoch-millisecond value as a zone-free timestamp.

    Milliseconds are dropped toward zero (integer division by 1000), so
    1541376000999 becomes 2018-11-05 00:00:00.  ``ts - ts % 1000`` keeps the
    arithmetic integral: ``%`` takes the sign of the dividend.
    """
    c = _col(ts)
    return F.timestamp_add("MILLISECOND", c - c % F.lit(1000), F.expr(EPOCH_NTZ))


def event_time(ts: str | Column = "ts") -> Column:
    """Epoch milliseconds as a zone-free timestamp, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts), F.expr(EPOCH_NTZ))


def event_time_utc(ts: str | Column = "ts") -> Column:
    """Epoch milliseconds as an instant (``TIMESTAMP``), for watermarks and windows."""
    return F.timestamp_millis(_col(ts))


def instant_to_ntz(t: str | Column) -> Column:
    """An instant (``TIMESTAMP``) as the zone-free UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(t)), F.expr(EPOCH_NTZ))


def event_date(ts: str | Column = "ts") -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(event_time(ts))


def weekday_number(t: str | Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(t)) - 1


def calendar_parts(t: str | Column = "start_time") -> list[Column]:
    """hour, day, week (ISO-8601), month, year (calendar) and weekday ('0'-'6')."""
    c = _col(t)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        weekday_number(c).cast("string").alias("weekday"),
    ]
