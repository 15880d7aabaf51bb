"""Star schema over the listening log: play facts and four dimensions.

Plays are log rows whose page is exactly ``NextSong``.  Two fact variants
exist: ``fact_plays`` keeps every play, left-matched to the catalog on title,
artist and length with an MD5 key; ``fact_plays_matched`` keeps only plays
matching on artist and length, deduplicated, with a gap-free integer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import hash_surrogate_key, with_identity_key
from tributary.operators.dedup import distinct_events, pick_one_per_key
from tributary.functions.time import calendar_parts, epoch_ms_to_second

PLAY_PAGE = "NextSong"


def song_plays(events: DataFrame) -> DataFrame:
    """Log rows that are plays (page exactly ``NextSong``)."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def fact_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play, left-joined to catalog rows with equal title, artist name and
    duration (exact text, exact double), keyed by MD5 of session and second.

    Repeated plays and repeated catalog rows multiply, as an inner match does.
    Only the nine needed columns leave each scan.  The catalog side is left to
    Spark's size-checked broadcast choice, falling back to a sort-merge join
    when it is large; AQE splits a skewed popular-song key.
    """
    plays = song_plays(events).select(
        "song", "artist", "length", "ts", "userId", "level", "sessionId", "location", "userAgent"
    )
    catalog = songs.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist"),
        F.col("duration").alias("_duration"),
        "song_id",
        "artist_id",
    )
    joined = plays.join(
        catalog,
        (plays.song == catalog._title)
        & (plays.artist == catalog._artist)
        & (plays.length == catalog._duration),
        "left",
    )
    start_time = epoch_ms_to_second("ts")
    return joined.select(
        hash_surrogate_key(F.col("sessionId"), start_time).alias("song_play_id"),
        start_time.alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def matched_play_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct fact rows of plays pairing with catalog rows of equal artist
    name and duration; the title is ignored and unmatched plays are dropped.

    Both sides are projected and deduplicated before the join: the join fans
    out (one play meets every recording of the same artist and length), so
    shrinking its inputs first bounds the rows that reach the final DISTINCT.
    """
    plays = (
        song_plays(events)
        .select(
            epoch_ms_to_second("ts").alias("start_time"),
            F.col("userId").alias("user_id"),
            "level",
            F.col("sessionId").alias("session_id"),
            "location",
            F.col("userAgent").alias("user_agent"),
            "artist",
            "length",
        )
        .where(F.col("artist").isNotNull() & F.col("length").isNotNull())
        .distinct()
    )
    catalog = (
        songs.select(
            F.col("artist_name").alias("artist"),
            F.col("duration").alias("length"),
            "song_id",
            "artist_id",
        )
        .where(F.col("artist").isNotNull() & F.col("length").isNotNull())
        .distinct()
    )
    return (
        plays.join(catalog, ["artist", "length"], "inner")
        .select(
            "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
            "location", "user_agent",
        )
        .distinct()
    )


def fact_plays_matched(spark: SparkSession, events: DataFrame, songs: DataFrame) -> DataFrame:
    """``matched_play_rows`` numbered 0, 1, 2, ... in ``song_play_id``."""
    return with_identity_key(spark, matched_play_rows(events, songs), "song_play_id")


def fact_plays_once(spark: SparkSession, events: DataFrame, songs: DataFrame) -> DataFrame:
    """One fact row per distinct play, numbered 0, 1, 2, ... in ``song_play_id``.

    A play takes its song and artist id from one catalog row of equal title,
    artist name and duration: the smallest song id, then the smallest artist id
    (NULL last); both are NULL without a match.  The catalog is reduced to one
    row per recording before the join, so no play is ever multiplied.
    """
    ids = F.struct(F.col("song_id").isNull(), F.col("song_id"), F.col("artist_id").isNull(), F.col("artist_id"))
    recordings = songs.groupBy(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).agg(F.min(ids).alias("ids"))
    plays = distinct_events(song_plays(events)).join(recordings, ["song", "artist", "length"], "left")
    rows = plays.select(
        epoch_ms_to_second("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "ids.song_id",
        "ids.artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    return with_identity_key(spark, rows, "song_play_id")


def dim_users(events: DataFrame) -> DataFrame:
    """Distinct (user id, names, gender, level) combinations seen on plays."""
    return (
        song_plays(events)
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct (song id, title, artist id, year, duration) catalog combinations."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist attribute combinations of the catalog."""
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def dim_time_all_events(events: DataFrame) -> DataFrame:
    """Distinct whole seconds over every logged action with calendar parts.

    The seconds are deduplicated before the calendar parts are computed, so
    the expressions run once per distinct second.
    """
    seconds = events.select(epoch_ms_to_second("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *calendar_parts("start_time"))


def dim_time_from_fact(fact: DataFrame) -> DataFrame:
    """One time row per fact row (no deduplication) with calendar parts."""
    return fact.select("start_time", *calendar_parts("start_time"))


# Reference SQL (DuckDB) stating what the queries above return, over views
# named like the landed tables.

_START_TIME_SQL = "make_timestamp((ts // 1000) * 1000000)"

FACT_PLAYS_SQL = f"""
SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime({_START_TIME_SQL}, '%Y-%m-%d %H:%M:%S')) AS song_play_id,
       {_START_TIME_SQL} AS start_time,
       e.userId AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM listen_events e
LEFT JOIN song_catalog s
  ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong'
"""

DIM_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""

DIM_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

_CALENDAR_SQL = """
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday"""

DIM_TIME_ALL_EVENTS_SQL = f"""
SELECT start_time,{_CALENDAR_SQL}
FROM (SELECT DISTINCT {_START_TIME_SQL} AS start_time FROM listen_events)
"""

DIM_TIME_FROM_FACT_SQL = f"""
SELECT start_time,{_CALENDAR_SQL}
FROM (SELECT {_START_TIME_SQL} AS start_time
      FROM listen_events e
      LEFT JOIN song_catalog s
        ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
      WHERE e.page = 'NextSong')
"""

# Rows of the matched fact without their key: which row gets which number is
# free, so tests compare these rows and check the keys are 0..n-1 separately.
MATCHED_PLAY_ROWS_SQL = f"""
SELECT DISTINCT {_START_TIME_SQL} AS start_time, e.userId AS user_id, e.level,
       s.song_id, s.artist_id, e.sessionId AS session_id, e.location,
       e.userAgent AS user_agent
FROM listen_events e
JOIN song_catalog s ON e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong'
"""


def latest_user_dimension(events: DataFrame) -> DataFrame:
    """One row per user id from its most recent play: greatest ts, then
    greatest src_file, then greatest itemInSession."""
    plays = song_plays(events).where(F.col("userId").isNotNull())
    picked = pick_one_per_key(
        plays.select("userId", "firstName", "lastName", "gender", "level", "ts", "src_file", "itemInSession"),
        ["userId"],
        [("ts", "desc"), ("src_file", "desc"), ("itemInSession", "desc")],
        values=["firstName", "lastName", "gender", "level"],
    )
    return picked.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def artist_dimension_resolved(songs: DataFrame) -> DataFrame:
    """One row per artist id: the attribute variant (name, location,
    coordinates) carried by the most catalog rows.  Ties go to the variant
    with both coordinates present, then the smallest name, then the smallest
    location (NULL lowest).

    The catalog repeats artists with drifting locations, so the plain
    artist dimension repeats its key; this one can serve as a keyed lookup.
    Variant counts are a grouped count; the pick is a ``max_by`` per artist.
    """
    variants = songs.where(F.col("artist_id").isNotNull()).groupBy(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = variants.withColumn(
        "_located", (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("int")
    ).withColumn("_neg_rows", -F.col("_rows")).withColumn("_neg_located", -F.col("_located"))
    picked = pick_one_per_key(
        ranked,
        ["artist_id"],
        [("_neg_rows", "asc"), ("_neg_located", "asc"), ("name", "asc"), ("location", "asc")],
        values=["name", "location", "latitude", "longitude"],
    )
    return picked.select("artist_id", "name", "location", "latitude", "longitude")


ARTIST_DIMENSION_RESOLVED_SQL = """
SELECT artist_id, name, location, latitude, longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC,
              (latitude IS NOT NULL AND longitude IS NOT NULL) DESC,
              name ASC NULLS FIRST, location ASC NULLS FIRST) AS rn
      FROM (SELECT artist_id, artist_name AS name, artist_location AS location,
                   artist_latitude AS latitude, artist_longitude AS longitude, count(*) AS n
            FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY ALL))
WHERE rn = 1
"""


def song_dimension_resolved(songs: DataFrame) -> DataFrame:
    """One row per song id: the (title, artist id, year, duration) variant
    carried by the most catalog rows; ties go to a known year (non-zero),
    then the smallest title, then the smallest duration (NULL lowest)."""
    variants = (
        songs.where(F.col("song_id").isNotNull())
        .groupBy("song_id", "title", "artist_id", "year", "duration")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_neg_rows", -F.col("_rows"))
        .withColumn("_unknown_year", (F.coalesce(F.col("year"), F.lit(0)) == 0).cast("int"))
    )
    picked = pick_one_per_key(
        variants,
        ["song_id"],
        [("_neg_rows", "asc"), ("_unknown_year", "asc"), ("title", "asc"), ("duration", "asc")],
        values=["title", "artist_id", "year", "duration"],
    )
    return picked.select("song_id", "title", "artist_id", "year", "duration")


SONG_DIMENSION_RESOLVED_SQL = """
SELECT song_id, title, artist_id, year, duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY n DESC,
              (coalesce(year, 0) = 0) ASC, title ASC NULLS FIRST, duration ASC NULLS FIRST) AS rn
      FROM (SELECT song_id, title, artist_id, year, duration, count(*) AS n
            FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL))
WHERE rn = 1
"""


LATEST_USER_DIMENSION_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, src_file DESC,
              itemInSession DESC, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
              gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
      FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL)
WHERE rn = 1
"""


# The rows of ``fact_plays_once`` without their key, whose numbering is free.
PLAYS_ONCE_SQL = f"""
SELECT {_START_TIME_SQL} AS start_time, e.userId AS user_id, e.level, s.ids.song_id AS song_id,
       s.ids.artist_id AS artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM listen_events WHERE page = 'NextSong') e
LEFT JOIN (SELECT title, artist_name, duration,
                  first({{'song_id': song_id, 'artist_id': artist_id}}
                        ORDER BY song_id NULLS LAST, artist_id NULLS LAST) AS ids
           FROM song_catalog GROUP BY ALL) s
  ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
"""
