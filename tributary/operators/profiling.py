"""Profiles of the landed data: mismatches, duplicates, orphans and links.

Each profile is an aggregate report; the reports explain why the warehouse
and zone tables multiply or lose rows (duplicate recordings, shared serial
numbers, readings without an owner, changing user attributes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.star import song_plays


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """(artist, song, length, play_count) of plays matching no catalog row on
    title, artist and duration; repeats count, NULL is a value."""
    catalog = songs.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"),
    ).distinct()
    plays = song_plays(events).groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("play_count"))
    return plays.join(catalog, ["artist", "song", "length"], "left_anti")


def unmatched_plays_report(events: DataFrame, songs: DataFrame) -> DataFrame:
    """(artist, song) pairs of plays matching no catalog row, with their play counts."""
    return unmatched_plays(events, songs).groupBy("artist", "song").agg(F.sum("play_count").alias("play_count"))


def resolve_unmatched_plays(events: DataFrame, songs: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Unmatched plays with the catalog song they mean: equal artist and title
    without the spaces around them, and the nearest duration less than
    ``tolerance`` seconds away (ties: smallest song id, then artist id).

    Lengths are cut into buckets twice as wide as the tolerance, and a catalog
    row is looked up from its own bucket and both neighbours.  The bucket is part
    of the join key, and plays are counted before the join, so neither a
    popular title nor one with many lengths fills a task.
    """
    def bucket(length: str):
        return F.floor(F.col(length) / F.lit(2 * tolerance))

    catalog = songs.select(
        F.trim("artist_name").alias("_artist"), F.trim("title").alias("_song"), "duration", "song_id", "artist_id"
    ).distinct()
    near = catalog.select("*", F.explode(F.sequence(bucket("duration") - 1, bucket("duration") + 1)).alias("_bucket"))
    plays = unmatched_plays(events, songs).select(
        "*", F.trim("artist").alias("_artist"), F.trim("song").alias("_song"), bucket("length").alias("_bucket")
    )
    distance = F.abs(F.col("length") - F.col("duration"))
    same = [plays[c] == near[c] for c in ("_artist", "_song", "_bucket")]
    fits = plays.join(near, [*same, distance < tolerance], "left")
    nearest = F.min(F.when(F.col("duration").isNotNull(), F.struct(distance.alias("distance"), "song_id", "artist_id")))
    return fits.groupBy("artist", "song", "length", "play_count").agg(nearest.alias("_found")).select(
        "artist", "song", "length", "play_count", "_found.song_id", "_found.artist_id"
    )


def catalog_duplicate_recordings(songs: DataFrame) -> DataFrame:
    """Recordings (artist, title, duration) listed under two or more song ids."""
    return (
        songs.groupBy("artist_name", "title", "duration")
        .agg(
            F.count_distinct("song_id").alias("song_ids"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("song_ids") >= 2)
    )


def user_attribute_conflicts(events: DataFrame) -> DataFrame:
    """Users whose plays carry two or more (names, gender, level) combinations."""
    combos = (
        song_plays(events)
        .where(F.col("userId").isNotNull())
        .select("userId", "firstName", "lastName", "gender", "level")
        .distinct()
    )
    return (
        combos.groupBy(F.col("userId").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("variants"), F.count_distinct("level").alias("levels"))
        .where(F.col("variants") >= 2)
    )


def shared_serial_numbers(customers: DataFrame) -> DataFrame:
    """Serial numbers held by two or more distinct customer emails."""
    owners = (
        customers.where(F.col("serialNumber").isNotNull() & F.col("email").isNotNull())
        .select("serialNumber", "email")
        .distinct()
    )
    return (
        owners.groupBy("serialNumber")
        .agg(F.count(F.lit(1)).alias("owner_count"))
        .where(F.col("owner_count") >= 2)
    )


def count_distinct_emails(customers: DataFrame) -> DataFrame:
    """Number of distinct non-NULL emails, compared exactly."""
    return customers.agg(F.count_distinct("email").alias("distinct_emails"))


def duplicate_reading_keys(steps: DataFrame) -> DataFrame:
    """(reading time, serial number) pairs on more than one device row."""
    return (
        steps.groupBy("sensorReadingTime", "serialNumber")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def readings_without_owner(customers: DataFrame, accel: DataFrame, steps: DataFrame) -> DataFrame:
    """Per feed: total readings and readings whose owner key matches no
    customer record (a NULL key is an orphan).  Owner keys are reduced to
    their distinct values before the anti-joins."""
    emails = customers.select(F.col("email").alias("user")).where(F.col("user").isNotNull()).distinct()
    serials = customers.select("serialNumber").where(F.col("serialNumber").isNotNull()).distinct()

    def feed(name: str, readings: DataFrame, owners: DataFrame, key: str) -> DataFrame:
        flagged = readings.select(key).join(
            owners.select(F.col(key).alias("_k"), F.lit(True).alias("_owned")),
            F.col(key) == F.col("_k"),
            "left",
        )
        return flagged.agg(
            F.lit(name).alias("feed"),
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("_owned").isNull()).alias("orphan_rows"),
        )

    return feed("accelerometer", accel, emails, "user").unionByName(
        feed("step_trainer", steps, serials, "serialNumber")
    )


def connected_row_count(customers: DataFrame, accel: DataFrame, steps: DataFrame) -> DataFrame:
    """Number of (customer, accelerometer, step-trainer) row triples with
    email = user, equal serial numbers and equal reading times, for customer
    rows whose research consent date is not NULL (0 counts).

    Each side is first collapsed to its join keys with a multiplicity, so the
    joins move key counts rather than rows and repeated readings multiply
    arithmetically instead of materialising every triple.
    """
    c = (
        customers.where(F.col("shareWithResearchAsOfDate").isNotNull())
        .groupBy(F.col("email").alias("user"), "serialNumber")
        .agg(F.count(F.lit(1)).alias("_nc"))
    )
    a = accel.groupBy("user", F.col("timeStamp").alias("t")).agg(F.count(F.lit(1)).alias("_na"))
    s = steps.groupBy("serialNumber", F.col("sensorReadingTime").alias("t")).agg(
        F.count(F.lit(1)).alias("_ns")
    )
    ca = (
        c.join(a, "user")
        .groupBy("serialNumber", "t")
        .agg(F.sum(F.col("_nc") * F.col("_na")).alias("_nca"))
    )
    return ca.join(s, ["serialNumber", "t"]).agg(
        F.coalesce(F.sum(F.col("_nca") * F.col("_ns")), F.lit(0)).cast("long").alias("connected_rows")
    )


UNMATCHED_PLAYS_REPORT_SQL = """
SELECT e.artist, e.song, count(*) AS play_count
FROM listen_events e
WHERE e.page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM song_catalog s
  WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
GROUP BY e.artist, e.song
"""

CATALOG_DUPLICATE_RECORDINGS_SQL = """
SELECT artist_name, title, duration, count(DISTINCT song_id) AS song_ids, count(*) AS row_count
FROM song_catalog GROUP BY artist_name, title, duration
HAVING count(DISTINCT song_id) >= 2
"""

USER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT userId AS user_id, count(*) AS variants, count(DISTINCT level) AS levels
FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM listen_events
      WHERE page = 'NextSong' AND userId IS NOT NULL)
GROUP BY userId HAVING count(*) >= 2
"""

SHARED_SERIAL_NUMBERS_SQL = """
SELECT serialNumber, count(DISTINCT email) AS owner_count
FROM customer_records WHERE serialNumber IS NOT NULL AND email IS NOT NULL
GROUP BY serialNumber HAVING count(DISTINCT email) >= 2
"""

COUNT_DISTINCT_EMAILS_SQL = """
SELECT count(DISTINCT email) AS distinct_emails FROM customer_records
"""

DUPLICATE_READING_KEYS_SQL = """
SELECT sensorReadingTime, serialNumber, count(*) AS row_count
FROM step_trainer_records GROUP BY sensorReadingTime, serialNumber HAVING count(*) > 1
"""

READINGS_WITHOUT_OWNER_SQL = """
SELECT 'accelerometer' AS feed, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.email = a.user)) AS orphan_rows
FROM accelerometer_records a
UNION ALL
SELECT 'step_trainer', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.serialNumber = s.serialNumber))
FROM step_trainer_records s
"""

CONNECTED_ROW_COUNT_SQL = """
SELECT count(*) AS connected_rows
FROM customer_records c
JOIN accelerometer_records a ON c.email = a.user
JOIN step_trainer_records s ON c.serialNumber = s.serialNumber AND a.timeStamp = s.sensorReadingTime
WHERE c.shareWithResearchAsOfDate IS NOT NULL
"""


def recording_merge_map(songs: DataFrame) -> DataFrame:
    """For recordings (artist, title, duration; NULL a value) listed under
    several song ids: each song id with the id kept for its recording (the
    smallest), so facts matched to a duplicate id can be re-keyed."""
    recording = ["artist_name", "title", "duration"]
    ids = songs.where(F.col("song_id").isNotNull()).select(*recording, "song_id").distinct()
    kept = (
        ids.groupBy(*[F.col(c).alias(f"_k_{c}") for c in recording])
        .agg(F.min("song_id").alias("kept_song_id"), F.count(F.lit(1)).alias("_ids"))
        .where(F.col("_ids") >= 2)
    )
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in recording]
    return ids.join(kept, same[0] & same[1] & same[2]).select(
        "song_id", "kept_song_id", *recording
    )


RECORDING_MERGE_MAP_SQL = """
WITH ids AS (SELECT DISTINCT artist_name, title, duration, song_id FROM song_catalog WHERE song_id IS NOT NULL),
kept AS (SELECT artist_name, title, duration, min(song_id) AS kept_song_id FROM ids
         GROUP BY artist_name, title, duration HAVING count(*) >= 2)
SELECT i.song_id, k.kept_song_id, i.artist_name, i.title, i.duration
FROM ids i JOIN kept k ON i.artist_name IS NOT DISTINCT FROM k.artist_name
  AND i.title IS NOT DISTINCT FROM k.title AND i.duration IS NOT DISTINCT FROM k.duration
"""

RESOLVE_UNMATCHED_PLAYS_SQL = """
WITH unmatched AS (
  SELECT artist, song, length, count(*) AS play_count FROM listen_events e
  WHERE page = 'NextSong' AND NOT EXISTS (SELECT 1 FROM song_catalog c
    WHERE c.title = e.song AND c.artist_name = e.artist AND c.duration = e.length)
  GROUP BY ALL),
fits AS (
  SELECT u.artist, u.song, u.length, c.song_id, c.artist_id,
         row_number() OVER (PARTITION BY u.artist, u.song, u.length
                            ORDER BY abs(u.length - c.duration), c.song_id, c.artist_id) AS rn
  FROM unmatched u JOIN song_catalog c
    ON trim(u.artist, ' ') = trim(c.artist_name, ' ') AND trim(u.song, ' ') = trim(c.title, ' ')
   AND abs(u.length - c.duration) < 0.01)
SELECT u.artist, u.song, u.length, u.play_count, f.song_id, f.artist_id
FROM unmatched u LEFT JOIN fits f
  ON f.rn = 1 AND f.artist = u.artist AND f.song = u.song AND f.length = u.length
"""
