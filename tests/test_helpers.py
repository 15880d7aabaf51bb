"""Column mapping, the Python-predicate filter, number parsing and check reports."""

from __future__ import annotations

import pytest
from tributary.operators.row_filter import filter_with_python
from tributary.operators.star import fact_plays_matched
from tributary.schemas import CUSTOMER


def test_python_predicate_sees_whole_records_and_nulls(spark):
    rows = [("A", "a@x", "1", "b", "S", 1, 1, None, None, None),
            ("B", "b@x", "2", "b", "S", 1, 1, 0, None, None),
            ("C", "c@x", "3", "b", "S", 1, 1, 7, None, None)]
    df = spark.createDataFrame(rows, CUSTOMER)
    kept = filter_with_python(df, lambda r: r["shareWithResearchAsOfDate"] not in (None, 0))
    assert [r.customerName for r in kept.collect()] == ["C"]
    assert kept.schema == df.schema


def test_python_predicate_leaves_large_integers_exact(spark):
    df = spark.createDataFrame([(2**53 + 1, "a"), (None, "b"), (3, "c")], "n bigint, s string")
    kept = filter_with_python(df, lambda r: r["n"] is None or r["n"] > 3)
    assert {(r.n, r.s) for r in kept.collect()} == {(2**53 + 1, "a"), (None, "b")}


def test_matched_fact_pairs_by_artist_and_length_and_numbers_without_gaps(spark):
    # Made-up plays: (page, artist, length, userId); the second repeats the first.
    plays = [("NextSong", "A", 1.5, 1), ("NextSong", "A", 1.5, 1), ("NextSong", "A", 2.5, 2), ("NextSong", None, 1.5, 3),
             ("Home", "A", 1.5, 4), ("NextSong", "B", 1.0, 5)]
    events = spark.createDataFrame(plays, "page string, artist string, length double, userId int").selectExpr(
        "*", "0L AS ts", "'free' AS level", "7 AS sessionId", "'X' AS location", "'U' AS userAgent", "'other' AS song"
    )
    catalog = [("A", 1.5, "S1", "R1"), ("A", 1.5, "S2", "R1"), ("A", 1.5, "S2", "R1"), ("B", 1.0, "S3", "R2"), (None, 1.5, "S4", "R3")]
    songs = spark.createDataFrame(catalog, "artist_name string, duration double, song_id string, artist_id string")
    fact = fact_plays_matched(spark, events, songs)
    rows = fact.collect()
    assert sorted((r.user_id, r.song_id, r.artist_id) for r in rows) == [(1, "S1", "R1"), (1, "S2", "R1"), (5, "S3", "R2")]
    assert sorted(r.song_play_id for r in rows) == [0, 1, 2]
    assert sorted(map(tuple, fact_plays_matched(spark, events, songs).collect())) == sorted(map(tuple, rows))
