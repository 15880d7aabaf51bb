"""Sketch-based estimates: distinct listeners and plays-per-session quantiles.

A HyperLogLog sketch holds a fixed number of registers per group instead of the
set of users, and ``percentile_approx`` keeps a bounded summary per group; both
merge partial results from every task, so neither needs the values of a group in
one place.  The sketch keeps the first few values of a group as they are, so its
relative error is also small for groups of a few users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.time import epoch_ms_to_date
from tributary.operators.dedup import distinct_events
from tributary.operators.star import song_plays


def sketched_count_distinct(value: str, size: int) -> Column:
    """Estimated distinct non-NULL values of a group, from 2**size registers."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, size)), F.lit(0)).cast("double")


def approx_distinct_listeners_per_song(events: DataFrame, size: int = 12) -> DataFrame:
    """Estimated distinct users per played (artist, song); a song whose plays
    carry no user id gets 0."""
    plays = song_plays(events).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    return plays.groupBy("artist", "song").agg(sketched_count_distinct("userId", size).alias("approx_listeners"))


def approx_daily_active_listeners(events: DataFrame, size: int = 14) -> DataFrame:
    """Estimated distinct logged-in users active per day (every page)."""
    active = events.where(F.col("userId").isNotNull()).groupBy(epoch_ms_to_date("ts").alias("day"))
    return active.agg(sketched_count_distinct("userId", size).alias("approx_active_users"))


def plays_per_session(events: DataFrame) -> DataFrame:
    """(sessionId, plays) over distinct events, 0 for sessions without plays."""
    return (
        distinct_events(events)
        .where(F.col("sessionId").isNotNull())
        .groupBy("sessionId")
        .agg(F.count_if(F.col("page") == F.lit("NextSong")).alias("plays"))
    )


def approx_plays_per_session_quantiles(
    events: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Estimated quantiles of plays per session; rank error about 1/accuracy."""
    qs = [float(q) for q in quantiles]
    est = plays_per_session(events).agg(
        F.percentile_approx("plays", qs, accuracy).alias("_est")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_est").alias("plays"))
    return est.select(F.inline(pairs)).select(
        F.col("quantile").cast("double").alias("quantile"), F.col("plays").cast("double").alias("plays")
    )


# Exact values the estimates are judged against (DuckDB).
EXACT_DISTINCT_LISTENERS_PER_SONG_SQL = """
SELECT artist, song, CAST(count(DISTINCT userId) AS DOUBLE) AS approx_listeners
FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
"""

EXACT_DAILY_ACTIVE_LISTENERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       CAST(count(DISTINCT userId) AS DOUBLE) AS approx_active_users
FROM listen_events WHERE userId IS NOT NULL GROUP BY 1
"""

EXACT_PLAYS_PER_SESSION_SQL = """
SELECT sessionId, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM (SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level,
             location, method, page, registration, sessionId, song, status, ts, userAgent, userId
      FROM listen_events)
WHERE sessionId IS NOT NULL GROUP BY sessionId
"""
