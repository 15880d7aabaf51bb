"""Listening-activity reports over the log.

Reports that count distinct events first collapse repeated deliveries with
``distinct_events``; all groupings use partial (map-side) aggregation, so a
very active listener or a popular song does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.time import epoch_millis_to_timestamp, epoch_ms_to_date, epoch_ms_to_second
from tributary.operators.dedup import distinct_events
from tributary.operators.star import PLAY_PAGE, song_plays


def _is_play():
    return F.col("page") == F.lit(PLAY_PAGE)


def session_summary(events: DataFrame) -> DataFrame:
    """One row per non-NULL session over distinct events: listener (greatest
    userId), first and last action time, action, play and distinct-song counts."""
    ev = distinct_events(events).where(F.col("sessionId").isNotNull())
    song_pair = F.when(
        _is_play() & F.col("artist").isNotNull() & F.col("song").isNotNull(),
        F.struct("artist", "song"),
    )
    return ev.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max("userId").alias("user_id"),
        epoch_millis_to_timestamp(F.min("ts")).alias("started_at"),
        epoch_millis_to_timestamp(F.max("ts")).alias("ended_at"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(_is_play()).alias("plays"),
        F.count_distinct(song_pair).alias("distinct_songs"),
    )


def play_counts_by_song(events: DataFrame) -> DataFrame:
    """(artist, song, play_count) over distinct plays naming both."""
    plays = song_plays(distinct_events(events)).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull()
    )
    return plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("play_count"))


def top_songs_by_plays(events: DataFrame, k: int = 10) -> DataFrame:
    """Songs ranked by plays with rank <= k, ties at the cut included.

    rank = 1 + the number of songs with strictly more plays.  Ranks are
    computed on the histogram of play counts (one row per distinct count,
    at most sqrt(2 * plays) rows), not on the songs; the at most k counts
    with rank <= k are broadcast back to the song counts by an equi-join.
    """
    counts = play_counts_by_song(events)
    histogram = counts.groupBy("play_count").agg(F.count(F.lit(1)).alias("_songs"))
    higher = F.sum("_songs").over(
        Window.orderBy(F.desc("play_count")).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = histogram.select(
        "play_count", (F.lit(1) + F.coalesce(higher, F.lit(0))).cast("int").alias("rank")
    ).where(F.col("rank") <= F.lit(k))
    return counts.join(F.broadcast(ranks), "play_count").select("artist", "song", "play_count", "rank")


def plays_by_hour_of_day(events: DataFrame) -> DataFrame:
    """Distinct plays per hour of the log's own clock, with distinct listeners."""
    plays = song_plays(distinct_events(events))
    return plays.groupBy(F.hour(epoch_ms_to_second("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("play_count"),
        F.count_distinct("userId").alias("listeners"),
    )


def daily_active_listeners(events: DataFrame) -> DataFrame:
    """Per day: distinct logged-in users with any action, and those who played.

    Reduced first to one row per (day, user) with a played flag, so both
    counts are plain counts of a small grouped table.
    """
    per_user = (
        events.where(F.col("userId").isNotNull())
        .groupBy(epoch_ms_to_date("ts").alias("day"), "userId")
        .agg(F.max(_is_play().cast("int")).alias("_played"))
    )
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("_played").cast("long").alias("playing_users"),
    )


def plays_by_level_per_day(events: DataFrame) -> DataFrame:
    """Distinct plays per (day, level), NULL level its own group, with listeners."""
    plays = song_plays(distinct_events(events))
    return plays.groupBy(epoch_ms_to_date("ts").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.count_distinct("userId").alias("listeners"),
    )


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per delivery file: rows, and rows whose event date is before (late) or
    after (early) the date in the file name."""
    file_date = F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    day = epoch_ms_to_date("ts")
    return (
        events.select("src_file", file_date.alias("file_date"), day.alias("_day"))
        .groupBy("src_file", "file_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("_day") < F.col("file_date")).alias("late_rows"),
            F.count_if(F.col("_day") > F.col("file_date")).alias("early_rows"),
        )
    )


def user_level_history(events: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Periods during which each user stayed on one level (gaps and islands).

    A per-user window over all of a user's rows would put a very active user
    in a single task.  Rows are instead cut into (user, time chunk) groups
    and ordered by (ts, level) inside each group with one window pass, which
    also records each chunk's first and last level and first internal
    change.  A per-chunk summary (its size grows with users times time span,
    not with rows) stitches neighbouring chunks: whether a chunk's first row
    starts a new period, and where the last period of a chunk ends.
    """
    rows = events.where(F.col("userId").isNotNull() & F.col("level").isNotNull()).select(
        F.col("userId").alias("user_id"), "level", "ts",
        F.floor(F.col("ts") / F.lit(chunk_ms)).cast("long").alias("_chunk"),
    )
    keys = ["user_id", "_chunk"]
    ordered = Window.partitionBy(*keys).orderBy("ts", "level")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag("level").over(ordered)
    changed = prev.isNotNull() & (prev != F.col("level"))
    marked = rows.select(
        *keys, "level", "ts",
        changed.alias("_changed"),
        (F.row_number().over(ordered) == 1).alias("_first"),
        F.first("level").over(whole).alias("_first_level"),
        F.last("level").over(whole).alias("_last_level"),
        F.first("ts").over(whole).alias("_first_ts"),
    )
    summary = marked.groupBy(*keys).agg(
        F.first("_first_level").alias("_first_level"),
        F.first("_last_level").alias("_last_level"),
        F.first("_first_ts").alias("_first_ts"),
        F.min(F.when(F.col("_changed"), F.col("ts"))).alias("_first_change"),
    )
    by_chunk = Window.partitionBy("user_id").orderBy("_chunk")
    carry = F.lag("_last_level").over(by_chunk)
    opens = carry.isNull() | (carry != F.col("_first_level"))
    stitched = summary.select(
        *keys,
        opens.alias("_opens"),
        F.when(opens, F.col("_first_ts")).otherwise(F.col("_first_change")).alias("_chunk_start"),
    ).select(
        *keys, "_opens",
        F.min("_chunk_start").over(by_chunk.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
    )
    starts = (
        marked.join(stitched, keys)
        .where(F.col("_changed") | (F.col("_first") & F.col("_opens")))
        .select(*keys, "level", "ts", "_later")
    )
    next_start = F.lead("ts").over(Window.partitionBy(*keys).orderBy("ts", "level"))
    return starts.select(
        "user_id", "level",
        epoch_millis_to_timestamp("ts").alias("valid_from"),
        epoch_millis_to_timestamp(F.coalesce(next_start, F.col("_later"))).alias("valid_to"),
    )


_DAY_SQL = "CAST(make_timestamp(ts * 1000) AS DATE)"
_DISTINCT_EVENTS_SQL = """(SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName,
        length, level, location, method, page, registration, sessionId, song, status, ts,
        userAgent, userId FROM listen_events)"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, max(userId) AS user_id,
       make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at,
       count(*) AS actions, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
                           THEN (artist, song) END) AS distinct_songs
FROM {_DISTINCT_EVENTS_SQL}
WHERE sessionId IS NOT NULL
GROUP BY sessionId
"""

TOP_SONGS_BY_PLAYS_SQL = f"""
SELECT artist, song, play_count, rank FROM (
  SELECT artist, song, play_count, CAST(rank() OVER (ORDER BY play_count DESC) AS INTEGER) AS rank
  FROM (SELECT artist, song, count(*) AS play_count FROM {_DISTINCT_EVENTS_SQL}
        WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
        GROUP BY artist, song))
WHERE rank <= 10
"""

PLAYS_BY_HOUR_OF_DAY_SQL = f"""
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS play_count,
       count(DISTINCT userId) AS listeners
FROM {_DISTINCT_EVENTS_SQL} WHERE page = 'NextSong'
GROUP BY 1
"""

DAILY_ACTIVE_LISTENERS_SQL = f"""
SELECT {_DAY_SQL} AS day, count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE page = 'NextSong') AS playing_users
FROM listen_events WHERE userId IS NOT NULL
GROUP BY 1
"""

PLAYS_BY_LEVEL_PER_DAY_SQL = f"""
SELECT {_DAY_SQL} AS day, level, count(*) AS play_count, count(DISTINCT userId) AS listeners
FROM {_DISTINCT_EVENTS_SQL} WHERE page = 'NextSong'
GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT src_file, file_date, count(*) AS row_count,
       count(*) FILTER (WHERE day < file_date) AS late_rows,
       count(*) FILTER (WHERE day > file_date) AS early_rows
FROM (SELECT src_file, CAST(regexp_extract(src_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date,
             {_DAY_SQL} AS day FROM listen_events)
GROUP BY src_file, file_date
"""

USER_LEVEL_HISTORY_SQL = """
WITH m AS (
  SELECT userId AS user_id, level, ts,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev
  FROM listen_events WHERE userId IS NOT NULL AND level IS NOT NULL),
s AS (SELECT user_id, level, ts FROM m WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, level) * 1000) AS valid_to
FROM s
"""


def plays_per_user_per_day(events: DataFrame) -> DataFrame:
    """Per (listener, day) over distinct events: actions, plays, sessions
    and distinct (artist, song) pairs played.  Engagement input for churn
    and retention reporting; logged-out rows (no user id) are left out."""
    ev = distinct_events(events).where(F.col("userId").isNotNull())
    played = F.when(
        _is_play() & F.col("artist").isNotNull() & F.col("song").isNotNull(), F.struct("artist", "song")
    )
    return ev.groupBy(F.col("userId").alias("user_id"), epoch_ms_to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(_is_play()).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct(played).alias("distinct_songs"),
    )


# Pages on which a listener confirms a level change.
LEVEL_CHANGE_PAGES = ["Submit Upgrade", "Submit Downgrade"]


def level_change_submissions(events: DataFrame) -> DataFrame:
    """Per day and confirmed level change (upgrade or downgrade): distinct
    submissions and distinct listeners, from distinct events."""
    ev = distinct_events(events).where(F.col("page").isin(*LEVEL_CHANGE_PAGES))
    change = F.when(F.col("page") == F.lit("Submit Upgrade"), F.lit("upgrade")).otherwise(F.lit("downgrade"))
    return ev.groupBy(epoch_ms_to_date("ts").alias("day"), change.alias("change")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("userId").alias("listeners"),
    )


PLAYS_PER_USER_PER_DAY_SQL = f"""
SELECT userId AS user_id, {_DAY_SQL} AS day, count(*) AS actions,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS sessions,
       count(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
                           THEN (artist, song) END) AS distinct_songs
FROM {_DISTINCT_EVENTS_SQL} WHERE userId IS NOT NULL
GROUP BY 1, 2
"""

LEVEL_CHANGE_SUBMISSIONS_SQL = f"""
SELECT {_DAY_SQL} AS day, CASE WHEN page = 'Submit Upgrade' THEN 'upgrade' ELSE 'downgrade' END AS change,
       count(*) AS submissions, count(DISTINCT userId) AS listeners
FROM {_DISTINCT_EVENTS_SQL} WHERE page IN ('Submit Upgrade', 'Submit Downgrade')
GROUP BY 1, 2
"""


def sessions_by_inactivity_gap(
    events: DataFrame, gap_ms: int = 30 * 60 * 1000, chunk_ms: int = 3_600_000
) -> DataFrame:
    """Listening sessions rebuilt from each listener's distinct actions: a new
    session starts when more than ``gap_ms`` passed since the listener's
    previous action.  One row per session: start and end time, actions,
    plays, and how many logged session ids it spans.

    As in ``user_level_history`` the per-user order is cut into (user, time
    chunk) groups: session starts inside a chunk come from a window over the
    chunk, the gap across a chunk boundary from a per-chunk summary (first
    and last action time), and each action's session is the latest start at
    or before it, carried across chunks through that summary.  Counting per
    session is a grouped aggregate with map-side combining.
    """
    rows = distinct_events(events).where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts", "page", "sessionId",
        F.floor(F.col("ts") / F.lit(chunk_ms)).cast("long").alias("_chunk"),
    )
    keys = ["user_id", "_chunk"]
    ordered = Window.partitionBy(*keys).orderBy("ts")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gap_before = F.col("ts") - F.lag("ts").over(ordered)
    marked = rows.select(
        "user_id", "_chunk", "ts", "page", "sessionId",
        (gap_before > F.lit(gap_ms)).alias("_gap"),
        F.min("ts").over(whole).alias("_chunk_first"),
    ).withColumn("_first", F.col("ts") == F.col("_chunk_first"))
    summary = marked.groupBy(*keys).agg(
        F.first("_chunk_first").alias("_chunk_first"),
        F.max("ts").alias("_chunk_last"),
        F.max(F.when(F.col("_gap"), F.col("ts"))).alias("_last_gap_start"),
    )
    by_chunk = Window.partitionBy("user_id").orderBy("_chunk")
    previous_last = F.lag("_chunk_last").over(by_chunk)
    opens = previous_last.isNull() | ((F.col("_chunk_first") - previous_last) > F.lit(gap_ms))
    stitched = summary.select(*keys, "_chunk_first", "_last_gap_start", opens.alias("_opens")).select(
        *keys, "_opens",
        F.last(F.greatest(F.when(F.col("_opens"), F.col("_chunk_first")), F.col("_last_gap_start")),
               ignorenulls=True)
        .over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried_start"),
    )
    starts_here = F.when(F.col("_gap") | (F.col("_first") & F.col("_opens")), F.col("ts"))
    # A RANGE frame includes every action at the same time, so actions sharing
    # a millisecond always land in the same session.
    running = F.max(starts_here).over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    assigned = marked.join(stitched, keys).select(
        "user_id", "ts", "page", "sessionId",
        F.coalesce(running, F.col("_carried_start")).alias("_start"),
    )
    return assigned.groupBy("user_id", "_start").agg(
        epoch_millis_to_timestamp(F.min("ts")).alias("session_start"),
        epoch_millis_to_timestamp(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(_is_play()).alias("plays"),
        F.count_distinct("sessionId").alias("logged_sessions"),
    ).drop("_start")


SESSIONS_BY_INACTIVITY_GAP_SQL = f"""
WITH e AS (SELECT userId AS user_id, ts, page, sessionId FROM {_DISTINCT_EVENTS_SQL} WHERE userId IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS s
      FROM e),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS actions, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS logged_sessions
FROM n GROUP BY user_id, k
"""


# Pages on which a listener turns to the free level.
DOWNGRADE_PAGES = ["Downgrade", "Submit Downgrade"]


def churn_candidates(events: DataFrame, silent_ms: int = 7 * 24 * 3_600_000) -> DataFrame:
    """Listeners about to leave: the last action is a downgrade (any of several
    at the same time), or they once played at the paid level and have not played
    for ``silent_ms`` before the last action of the whole log.

    One aggregate with map-side combining; a very active listener is no hot key.
    """
    played = F.when(_is_play(), F.col("ts"))
    downgrade = F.coalesce(F.col("page").isin(*DOWNGRADE_PAGES), F.lit(False))
    users = events.where(F.col("userId").isNotNull()).groupBy(F.col("userId").alias("user_id")).agg(
        F.max(F.struct("ts", downgrade.alias("downgrade"))).alias("last"),
        F.max(played).alias("last_play"),
        F.coalesce(F.bool_or(_is_play() & (F.col("level") == "paid")), F.lit(False)).alias("paid"),
    )
    log_end = events.agg(F.max("ts")).scalar()
    silent = F.coalesce(F.col("paid") & (log_end - F.col("last_play") >= silent_ms), F.lit(False))
    return users.select(
        "user_id",
        epoch_millis_to_timestamp("last.ts").alias("last_action_at"),
        epoch_millis_to_timestamp("last_play").alias("last_play_at"),
        F.col("last.downgrade").alias("downgraded_last"),
        silent.alias("stopped_after_paid"),
    ).where("downgraded_last OR stopped_after_paid")


CHURN_CANDIDATES_SQL = """
WITH u AS (
  SELECT userId AS user_id, max(ts) AS last_ts, max(ts) FILTER (WHERE page = 'NextSong') AS last_play,
         count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') > 0 AS paid
  FROM listen_events WHERE userId IS NOT NULL GROUP BY userId),
f AS (
  SELECT *, EXISTS (SELECT 1 FROM listen_events e WHERE e.userId = u.user_id AND e.ts = u.last_ts
                    AND e.page IN ('Downgrade', 'Submit Downgrade')) AS downgraded_last,
         coalesce(paid AND (SELECT max(ts) FROM listen_events) - last_play >= 604800000, false) AS stopped_after_paid
  FROM u)
SELECT user_id, make_timestamp(last_ts * 1000) AS last_action_at, make_timestamp(last_play * 1000) AS last_play_at,
       downgraded_last, stopped_after_paid
FROM f WHERE downgraded_last OR stopped_after_paid
"""


def listener_retention_by_week(events: DataFrame) -> DataFrame:
    """For the listeners who first played in one week, how many played in each later one.

    Weeks begin on Monday.  The log is reduced to distinct (listener, week) first;
    the rest works on that.
    """
    day = epoch_ms_to_date("ts")
    weeks = events.where(_is_play() & F.col("userId").isNotNull()).select(
        "userId", F.date_sub(day, F.weekday(day)).alias("week")
    ).distinct()
    first = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(first, "userId").groupBy(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("active_listeners"))
    # Every listener is active in the week of the cohort, so that row has the cohort's size.
    size = active.where("weeks_later = 0").select("cohort_week", F.col("active_listeners").alias("cohort_listeners"))
    return active.join(size, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_listeners", "active_listeners",
        (F.col("active_listeners") / F.col("cohort_listeners")).alias("retention"),
    )


def song_skip_report(events: DataFrame) -> DataFrame:
    """Per song: distinct plays, those left for another song before the end, and seconds really heard.

    A play ends with the session's next play at a later time, or with the song.
    Seconds are rounded to the microsecond.
    """
    plays = distinct_events(events.where(_is_play())).select("sessionId", "ts", "artist", "song", "length")
    # Backwards in time, the frame holds all later times, and its smallest is the next one.
    later = Window.partitionBy("sessionId").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, -1)
    gap = (F.min("ts").over(later) - F.col("ts")) / 1000
    counted = plays.withColumn("gap", gap).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull() & (F.col("length") > 0) & (F.col("length") < float("inf"))
    )
    skipped = F.coalesce(F.col("gap") < F.col("length"), F.lit(False))
    return counted.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(skipped).alias("skipped_plays"),
        F.round(F.sum(F.when(skipped, F.col("gap")).otherwise(F.col("length"))), 6).alias("heard_seconds"),
    )


LISTENER_RETENTION_BY_WEEK_SQL = f"""
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', {_DAY_SQL}) AS DATE) AS week
           FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL),
f AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS cohort_listeners FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later,
       any_value(cohort_listeners) AS cohort_listeners, count(*) AS active_listeners,
       count(*) / any_value(cohort_listeners) AS retention
FROM w JOIN f USING (userId) JOIN s USING (cohort_week) GROUP BY 1, 2
"""

SONG_SKIP_REPORT_SQL = f"""
WITH p AS (SELECT * FROM {_DISTINCT_EVENTS_SQL} WHERE page = 'NextSong'),
t AS (SELECT sessionId, ts, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts) AS next_ts
      FROM (SELECT DISTINCT sessionId, ts FROM p)),
g AS (SELECT p.*, (t.next_ts - p.ts) / CAST(1000 AS DOUBLE) AS gap FROM p JOIN t USING (sessionId, ts)
      WHERE artist IS NOT NULL AND song IS NOT NULL AND length > 0 AND isfinite(length))
SELECT artist, song, count(*) AS plays, count(*) FILTER (WHERE gap < length) AS skipped_plays,
       round(sum(CASE WHEN gap < length THEN gap ELSE length END), 6) AS heard_seconds
FROM g GROUP BY 1, 2
"""
