"""Lookup-keyed play tables and their lookups.

Each build writes its table under the session's work folder, then returns the
stored rows or a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import plays
from tributary.schemas import PLAY_EXTRACT
from tributary.session import run_dir
from tributary.sinks import keyed
from tributary.sinks.files import read_quoted_csv, write_quoted_csv
from tributary.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listen_events")


def build_session_item_table(
    spark: SparkSession, events: DataFrame, path: str, buckets: int = keyed.DEFAULT_BUCKETS
) -> keyed.KeyedTable:
    pk, ck = plays.SESSION_ITEM_LAYOUT
    return keyed.write_keyed_table(
        spark, plays.session_item_rows(events), path, pk, ck, buckets,
        order=plays.WRITE_ORDER,
    )


def build_user_session_table(
    spark: SparkSession, events: DataFrame, path: str, buckets: int = keyed.DEFAULT_BUCKETS
) -> keyed.KeyedTable:
    pk, ck = plays.USER_SESSION_LAYOUT
    return keyed.write_keyed_table(
        spark, plays.user_session_rows(events), path, pk, ck, buckets,
        order=plays.WRITE_ORDER,
    )


def build_song_listener_table(
    spark: SparkSession, events: DataFrame, path: str, buckets: int = keyed.DEFAULT_BUCKETS
) -> keyed.KeyedTable:
    pk, ck = plays.SONG_LISTENER_LAYOUT
    return keyed.write_keyed_table(
        spark, plays.song_listener_rows(events), path, pk, ck, buckets,
        order=plays.WRITE_ORDER,
    )


def extract_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows naming an artist, in the eleven extract columns."""
    return plays.extract_plays(_events(spark, tables_dir))


def write_play_extract_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play extract written as fully quoted CSV and read back."""
    path = run_dir(spark, "play_extract_csv")
    write_quoted_csv(plays.extract_plays(_events(spark, tables_dir)), path)
    return read_quoted_csv(spark, path, PLAY_EXTRACT)


def plays_by_session_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed table: what played at (sessionId, itemInSession)."""
    table = build_session_item_table(spark, _events(spark, tables_dir), run_dir(spark, "plays_by_session_item"),
                                     keyed.DEFAULT_BUCKETS)
    return keyed.read_keyed_table(spark, table)


def plays_by_user_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed table: plays of (userId, sessionId) by itemInSession."""
    table = build_user_session_table(spark, _events(spark, tables_dir), run_dir(spark, "plays_by_user_session"),
                                     keyed.DEFAULT_BUCKETS)
    return keyed.read_keyed_table(spark, table)


def listeners_by_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed table: listeners of a song title by user id."""
    table = build_song_listener_table(spark, _events(spark, tables_dir), run_dir(spark, "listeners_by_song"),
                                      keyed.DEFAULT_BUCKETS)
    return keyed.read_keyed_table(spark, table)


def lookup_session_item(
    spark: SparkSession, tables_dir: str, session: int | None = None, item: int | None = None
) -> DataFrame:
    """Artist, song and length at one (session, item); without arguments the
    lowest key present in the log is looked up."""
    events = _events(spark, tables_dir)
    table = build_session_item_table(spark, events, run_dir(spark, "plays_by_session_item"),
                                     keyed.DEFAULT_BUCKETS)
    if session is None or item is None:
        first = keyed.read_keyed_table(spark, table).agg(F.min(F.struct("sessionId", "itemInSession"))).first()[0]
        session, item = (first["sessionId"], first["itemInSession"]) if first else (0, 0)
    return keyed.lookup(spark, table, sessionId=session, itemInSession=item).select(
        "artist", "song", "song_length"
    )


def lookup_user_session(
    spark: SparkSession, tables_dir: str, user: int | None = None, session: int | None = None
) -> DataFrame:
    """One user's plays in one session in item order; without arguments the
    (user, session) with the most plays is looked up."""
    events = _events(spark, tables_dir)
    table = build_user_session_table(spark, events, run_dir(spark, "plays_by_user_session"),
                                     keyed.DEFAULT_BUCKETS)
    if user is None or session is None:
        top = (
            keyed.read_keyed_table(spark, table).groupBy("userId", "sessionId").count()
            .orderBy(F.desc("count"), "userId", "sessionId").first()
        )
        user, session = (top["userId"], top["sessionId"]) if top else (0, 0)
    return (
        keyed.lookup(spark, table, userId=user, sessionId=session)
        .orderBy("itemInSession")
        .select("itemInSession", "artist", "song", "firstName", "lastName")
    )


def lookup_song_listeners(spark: SparkSession, tables_dir: str, title: str | None = None) -> DataFrame:
    """Users who listened to one title, by user id; without an argument the
    title with the most listeners is looked up."""
    events = _events(spark, tables_dir)
    table = build_song_listener_table(spark, events, run_dir(spark, "listeners_by_song"),
                                      keyed.DEFAULT_BUCKETS)
    if title is None:
        top = (
            keyed.read_keyed_table(spark, table).groupBy("song").count()
            .orderBy(F.desc("count"), "song").first()
        )
        title = top["song"] if top else ""
    return (
        keyed.lookup(spark, table, song=title)
        .orderBy("user_id")
        .select("user_id", "first_name", "last_name")
    )


# What the lookups return with their default arguments (DuckDB).
LOOKUP_SESSION_ITEM_SQL = f"""
SELECT artist, song, song_length FROM ({plays.PLAYS_BY_SESSION_ITEM_SQL})
ORDER BY sessionId, itemInSession LIMIT 1
"""

LOOKUP_USER_SESSION_SQL = f"""
WITH t AS ({plays.PLAYS_BY_USER_SESSION_SQL}),
top AS (SELECT userId, sessionId FROM t GROUP BY userId, sessionId
        ORDER BY count(*) DESC, userId, sessionId LIMIT 1)
SELECT itemInSession, artist, song, firstName, lastName
FROM t JOIN top USING (userId, sessionId)
"""

LOOKUP_SONG_LISTENERS_SQL = f"""
WITH t AS ({plays.LISTENERS_BY_SONG_SQL}),
top AS (SELECT song FROM t GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
SELECT user_id, first_name, last_name FROM t JOIN top USING (song)
"""
