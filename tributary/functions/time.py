"""Epoch-millisecond times and calendar parts, free of any time zone.

Log times are epoch milliseconds in UTC.  They are turned into
``TIMESTAMP_NTZ`` values by adding an interval to the epoch's wall clock, so
the session time zone never shifts a value and daylight-saving gaps do not
exist.  Hour, day, week and so on are then read off that wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_second(ms: Column | str) -> Column:
    """Epoch plus whole seconds of ``ms`` (milliseconds dropped, floor)."""
    ms = _col(ms).cast("long")
    seconds = ((ms - F.pmod(ms, F.lit(1000))) / 1000).cast("long")
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch plus exactly ``ms`` milliseconds, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("long"), F.expr(_EPOCH_NTZ))


def epoch_ms_to_date(ms: Column | str) -> Column:
    """Calendar date of the epoch plus ``ms`` milliseconds (no zone)."""
    return F.to_date(epoch_ms_to_second(ms))


def calendar_parts(ts: Column | str) -> list[Column]:
    """hour, day, week, month, year, weekday of a ``TIMESTAMP_NTZ`` column.

    week is the ISO-8601 week number, year the calendar year of the value
    (not the ISO week year), weekday runs from 0 = Sunday to 6 = Saturday.
    """
    ts = _col(ts)
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        (F.dayofweek(ts) - 1).alias("weekday"),
    ]
