"""Time expressions, surrogate keys, identity numbering and schema binding."""

from __future__ import annotations

import datetime as dt

import pytest

from tributary.functions import (
    calendar_parts,
    epoch_millis_to_timestamp,
    epoch_ms_to_date,
    epoch_ms_to_second,
)


def _ms(*args) -> int:
    return int((dt.datetime(*args) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_seconds_drop_milliseconds_and_ignore_session_zone(spark):
    # 2025-03-09 02:30 does not exist in America/Los_Angeles (DST gap).
    rows = [(_ms(2025, 3, 9, 2, 30, 15) + 999,), (_ms(1999, 12, 31, 23, 59, 59) + 1,), (None,)]
    df = spark.createDataFrame(rows, "ts bigint")
    got = df.select(
        epoch_ms_to_second("ts").alias("s"),
        epoch_millis_to_timestamp("ts").alias("ms"),
        epoch_ms_to_date("ts").alias("d"),
    ).collect()
    assert got[0]["s"] == dt.datetime(2025, 3, 9, 2, 30, 15)
    assert got[0]["ms"] == dt.datetime(2025, 3, 9, 2, 30, 15, 999000)
    assert got[0]["d"] == dt.date(2025, 3, 9)
    assert got[1]["s"] == dt.datetime(1999, 12, 31, 23, 59, 59)
    assert got[2]["s"] is None


def test_negative_epoch_floors(spark):
    df = spark.createDataFrame([(-1,)], "ts bigint")
    assert df.select(epoch_ms_to_second("ts")).first()[0] == dt.datetime(1969, 12, 31, 23, 59, 59)


def test_calendar_parts_iso_week_calendar_year_sunday_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 12, 31, 5, 0, 0),), (dt.datetime(2025, 10, 12, 23, 0, 0),)],
        "t timestamp_ntz",
    )
    rows = df.select(*calendar_parts("t")).collect()
    # 2018-12-31 is a Monday in ISO week 1 of 2019, but its calendar year is 2018.
    assert tuple(rows[0]) == (5, 31, 1, 12, 2018, 1)
    # 2025-10-12 is a Sunday.
    assert tuple(rows[1]) == (23, 12, 41, 10, 2025, 0)
