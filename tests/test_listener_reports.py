"""Suggestions, tolerant matching, churn and exercise sessions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from tests.test_activity import _events
from tributary.operators import activity, profiling, zones
from tributary.schemas import CUSTOMER, STAGING_SONGS

WEEK = 7 * 24 * 3_600_000


def at(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_unmatched_plays_find_the_nearest_fitting_song(spark):
    """Lengths just inside and outside the tolerance, on both sides of bucket borders, and ties."""
    catalog = [("A", "t", 100.0, "S2", "R1"), ("A", "t", 100.0, "S1", "R2"), ("A", "t", 100.0, "S1", "R1"),
               (" A", "t ", 100.02, "S3", "R3"), ("A", "T", 100.001, "S0", "R0"), ("B", "u", 0.0, "S4", "R4")]
    names = [f.name for f in STAGING_SONGS.fields]
    songs = spark.createDataFrame(
        [tuple(dict(artist_name=a, title=t, duration=d, song_id=s, artist_id=r).get(n) for n in names) for a, t, d, s, r in catalog],
        STAGING_SONGS,
    )
    lengths = {100.0: None, 99.991: "S1", 99.989: None, 100.009: "S1", 100.0101: "S3", 100.011: "S3", 100.029: "S3", 100.031: None}
    rows = [dict(artist="A", song="t", length=x, page="NextSong") for x in lengths]
    rows += [dict(artist="A ", song=" t", length=100.0, page="NextSong")] * 3  # spaces only, three plays
    rows += [dict(artist=None, song="t", length=100.0, page="NextSong"), dict(artist="B", song="u", length=-0.009, page="NextSong")]
    got = {(r.artist, r.song, r.length): (r.play_count, r.song_id, r.artist_id)
           for r in profiling.resolve_unmatched_plays(_events(spark, rows), songs).collect()}
    ids = {"S1": "R1", "S3": "R3", None: None}
    expected = {("A", "t", x): (1, s, ids[s]) for x, s in lengths.items() if x != 100.0}
    expected |= {("A ", " t", 100.0): (3, "S1", "R1"), (None, "t", 100.0): (1, None, None), ("B", "u", -0.009): (1, "S4", "R4")}
    assert got == expected


def test_churn_candidates(spark):
    def act(user, ts, page="NextSong", level="free"):
        return dict(userId=user, ts=ts, page=page, level=level)

    rows = [
        act(1, 10), act(1, 20, "Downgrade"), act(1, 20),  # one of two last actions
        act(2, 10, "Downgrade"), act(2, 20),  # came back
        act(3, 0, level="paid"), act(3, 5),  # silent for exactly a week
        act(4, 6, level="paid"),  # a millisecond less
        act(5, 0), act(6, 0, "Home", "paid"),  # never paid while playing
        act(7, 1, "Submit Downgrade"),  # never played
        act(None, WEEK + 5, "Home"),
    ]
    got = {tuple(r) for r in activity.churn_candidates(_events(spark, rows + rows)).collect()}
    assert got == {(1, at(20), at(20), True, False), (3, at(5), at(5), False, True), (7, at(1), None, True, False)}


def test_exercise_sessions_close_after_a_minute(spark):
    times = [0, 60_000, 120_001, 120_001, 86_400_000, 86_400_000 + 60_001]
    pairs = [("u", t, 3.0, 4.0, 0.0, t, "s", i) for i, t in enumerate(times)] + [("v", 0, 0.0, 0.0, 1.0, 0, "s", 9)]
    frame = spark.createDataFrame(
        pairs, "user string, timeStamp long, x float, y float, z float, sensorReadingTime long, serialNumber string, distanceFromObject int"
    )
    got = sorted((r.user, r.started_at, r.ended_at, r.pairs, r.max_acceleration, r.min_distance, r.max_distance, r.avg_distance)
                 for r in zones.exercise_sessions(frame).collect())
    day = 86_400_000
    assert got == [
        ("u", at(0), at(60_000), 2, 5.0, 0, 1, 0.5), ("u", at(120_001), at(120_001), 2, 5.0, 2, 3, 2.5),
        ("u", at(day), at(day), 1, 5.0, 4, 4, 4.0), ("u", at(day + 60_001), at(day + 60_001), 1, 5.0, 5, 5, 5.0),
        ("v", at(0), at(0), 1, 1.0, 9, 9, 9.0),
    ]


def test_retention_counts_weeks_from_monday(spark):
    day = 24 * 3_600_000
    monday = 4 * day  # 1970-01-05
    plays = [(1, monday), (1, monday + 7 * day - 1), (1, monday + 7 * day), (2, monday), (2, monday + 21 * day), (3, monday - 1)]
    rows = [dict(userId=u, ts=t, page="NextSong") for u, t in plays + plays[:3]] + [dict(userId=3, ts=monday, page="Home")]
    got = {tuple(r) for r in activity.listener_retention_by_week(_events(spark, rows)).collect()}
    first, second = dt.date(1969, 12, 29), dt.date(1970, 1, 5)
    assert got == {(first, 0, 1, 1, 1.0), (second, 0, 2, 2, 1.0), (second, 1, 2, 1, 0.5), (second, 3, 2, 1, 0.5)}


def test_skips_end_with_the_next_later_play(spark):
    def play(ts, song, length=10.0, session=1, artist="A"):
        return dict(sessionId=session, ts=ts, artist=artist, song=song, length=length, page="NextSong")

    rows = [
        play(0, "cut"), play(0, "same time"), play(4_000, "whole"), play(14_000, None), play(15_000, "last", 3.5),
        play(0, "cut", session=2), play(20_000, "no length", None, session=2), play(21_000, "cut", float("inf"), session=2),
    ]
    got = {tuple(r) for r in activity.song_skip_report(_events(spark, rows + rows)).collect()}
    assert got == {("A", "cut", 2, 1, 14.0), ("A", "same time", 1, 1, 4.0), ("A", "whole", 1, 0, 10.0), ("A", "last", 1, 0, 3.5)}


def test_skewed_readings_take_all_nearest_partners(spark):
    accel = spark.createDataFrame(
        [(u, t, 0.0, 0.0, 0.0) for u, t in [("u", 1_000), ("v", 1_040), ("u", 2_000), ("u", 3_000), ("v", 3_001), ("w", 5_010), ("u", 99)]],
        "user string, timeStamp long, x float, y float, z float")
    steps = spark.createDataFrame([(t, "s", 1) for t in (1_020, 2_051, 2_050, 3_000, 5_000, 100, 100)],
                                  "sensorReadingTime long, serialNumber string, distanceFromObject int")
    curated = spark.createDataFrame([("u", "s"), ("v", "s"), ("w", "other")], "email string, serialNumber string")
    got = sorted((r.user, r.timeStamp, r.sensorReadingTime) for r in zones.recover_skewed_readings(accel, steps, curated).collect())
    assert got == [("u", 99, 100), ("u", 1_000, 1_020), ("u", 2_000, 2_050), ("v", 1_040, 1_020)]


def test_serials_are_repaired_from_shared_reading_times(spark):
    """One shared minute with many devices, a tie, exactly half of the times, and rows without readings."""
    crowd = [(60, f"X{i:02}") for i in range(30)]
    accel = [("a", t) for t in (60, 61, 62, 63)] * 2 + [("b", 60), ("b", 71), ("c", 60), ("d", 81), ("d", 82), ("d", None), (None, 61)]
    steps = crowd + [(t, "S2") for t in (61, 62, 63)] * 2 + [(t, "S1") for t in (61, 62)] + [(81, "T2"), (82, "T1"), (None, "S9")]
    held = {
        ("a", "S9"): "S2", ("a", "S1"): "S1",  # S1 has half of the times, so it stays
        ("a", None): "S2", ("b", "S9"): "X00", ("c", "X07"): "X07", ("c", "S1"): "X00", ("d", "S9"): "T1",
        ("A", "S9"): "S9", (None, "S9"): "S9", (None, None): None,
    }
    names = zones.CUSTOMER_COLUMNS
    rows = [tuple(dict(email=e, serialNumber=s, customerName="n").get(n) for n in names) for e, s in [*held, ("a", "S9")]]
    customers = spark.createDataFrame(rows, CUSTOMER)
    accel = spark.createDataFrame(accel, "user string, timeStamp long")
    steps = spark.createDataFrame(steps, "sensorReadingTime long, serialNumber string")
    repaired = zones.repair_customer_serials(customers, accel, steps)
    got = [(r.email, r.registered_serial, r.serialNumber) for r in repaired.collect()]
    assert Counter(got) == Counter([(*k, v) for k, v in held.items()] + [("a", "S9", "S2")])
    again = zones.repair_customer_serials(repaired, accel, steps).collect()
    assert all(r.registered_serial == r.serialNumber for r in again)
