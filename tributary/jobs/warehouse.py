"""Warehouse loads and quality checks over the star tables.

The star tables are built from the landed log and catalog (``fact_plays``
and the dimensions) and loaded into catalog tables of a per-run database
under the session's work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import quality, star, zones
from tributary.schemas import (
    ARTIST_TABLE,
    SONG_TABLE,
    SONGPLAY_TABLE,
    SONGPLAY_TABLE_IDENTITY,
    STARTER_TIME_TABLE,
    TIME_TABLE,
    USER_TABLE,
)
from tributary.session import database_name, run_dir
from tributary.sinks.tables import load_table, reset_tables
from tributary.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "listen_events"), read_table(spark, tables_dir, "song_catalog")


def star_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five star tables of the left-joined load, by warehouse name."""
    events, songs = _inputs(spark, tables_dir)
    fact = star.fact_plays(events, songs)
    return {
        "songplay_table": fact,
        "user_table": star.dim_users(events),
        "song_table": star.dim_songs(songs),
        "artist_table": star.dim_artists(songs),
        "time_table": star.dim_time_from_fact(fact),
    }


STAR_SCHEMAS = {
    "songplay_table": SONGPLAY_TABLE,
    "user_table": USER_TABLE,
    "song_table": SONG_TABLE,
    "artist_table": ARTIST_TABLE,
    "time_table": TIME_TABLE,
}


def stored_star(spark: SparkSession, tables: dict[str, DataFrame], schemas: dict) -> dict[str, DataFrame]:
    """Load frames into new catalog tables of the same names; return these as stored."""
    db = database_name("star")
    names = dict(zip(schemas, reset_tables(spark, db, run_dir(spark, "star"), schemas)))
    for name, table in names.items():
        load_table(tables[name], table)
    return {name: spark.table(table) for name, table in names.items()}


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per star table; fails naming the first empty table."""
    return quality.check_not_empty(spark, star_tables(spark, tables_dir))


# Expected-value cases run against the loaded star: (name, SQL, expected).
# Braced names are the star tables, passed to the SQL as DataFrames.
EXPECTED_VALUE_CASES = [
    ("songplay_null_start_time", "SELECT count(*) FROM {songplay_table} WHERE start_time IS NULL", 0),
    ("user_null_user_id", "SELECT count(*) FROM {user_table} WHERE user_id IS NULL", 0),
    ("song_null_song_id", "SELECT count(*) FROM {song_table} WHERE song_id IS NULL", 0),
    ("artist_null_artist_id", "SELECT count(*) FROM {artist_table} WHERE artist_id IS NULL", 0),
    ("time_null_start_time", "SELECT count(*) FROM {time_table} WHERE start_time IS NULL", 0),
]


def check_expected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star, run the expected-value cases over its stored tables; fail on any mismatch."""
    stored = stored_star(spark, star_tables(spark, tables_dir), STAR_SCHEMAS)
    return quality.check_expected_values(spark, EXPECTED_VALUE_CASES, stored)


STAR_CONSTRAINTS = [
    ("songplay_table", "song_play_id", "primary_key"),
    ("songplay_table", "start_time", "not_null"),
    ("user_table", "user_id", "primary_key"),
    ("song_table", "song_id", "primary_key"),
    ("artist_table", "artist_id", "primary_key"),
    ("time_table", "start_time", "primary_key"),
]


def check_star_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the star's NOT NULL and primary-key declarations; a
    NOT NULL violation blocks the load, key duplicates are reported."""
    tables = star_tables(spark, tables_dir)
    report = quality.constraint_report([(t, tables[t], c, r) for t, c, r in STAR_CONSTRAINTS])
    rows = report.collect()
    quality.enforce_not_null(rows)
    return spark.createDataFrame(rows, report.schema)


def star_schema_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a star whose primary keys are unique; return its fact.

    Each play joins at most one row of every dimension.  A key that is NULL or
    repeats in a stored table fails the run.
    """
    events, songs = _inputs(spark, tables_dir)
    tables = {
        "songplay_table": star.fact_plays_once(spark, events, songs),
        "user_table": star.latest_user_dimension(events),
        "song_table": star.song_dimension_resolved(songs),
        "artist_table": star.artist_dimension_resolved(songs),
        "time_table": star.dim_time_all_events(events),
    }
    stored = stored_star(spark, tables, STAR_SCHEMAS | {"songplay_table": SONGPLAY_TABLE_IDENTITY})
    keys = [(t, stored[t], c, rule) for t, c, rule in STAR_CONSTRAINTS if rule == "primary_key"]
    quality.enforce_all(quality.constraint_report(keys).collect())
    return stored["songplay_table"]


def check_consent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and non-consenting rows per zone, landing zone included."""
    customers = read_table(spark, tables_dir, "customer_records")
    accel = read_table(spark, tables_dir, "accelerometer_records")
    trusted = zones.customer_trusted(customers)
    accel_trusted = zones.accelerometer_trusted(accel, trusted)
    curated = zones.customer_curated(trusted, zones.accelerometer_trusted_once(accel, trusted))
    return quality.consent_report(
        {"customer_landing": customers, "customer_trusted": trusted, "customer_curated": curated},
        {"accelerometer_trusted": accel_trusted},
        trusted,
    )


def load_truncate_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the user dimension with 'append', then again with
    'truncate-data'; the table ends equal to the dimension, not doubled."""
    events, _ = _inputs(spark, tables_dir)
    db = database_name("loads")
    (table,) = reset_tables(spark, db, run_dir(spark, "loads"), {"user_table": USER_TABLE})
    users = star.dim_users(events)
    load_table(users, table, "append")
    load_table(users, table, "truncate-data")
    return spark.table(table)


def _file_day(src_file_col: str = "src_file"):
    return F.to_date(F.regexp_extract(src_file_col, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def load_fact_append(spark: SparkSession, tables_dir: str, cut_date: dt.date | None = None) -> DataFrame:
    """Append the play fact of deliveries before ``cut_date``, then of the
    rest, into an empty fact table (positional binding); return the table.

    Without a cut date the middle day between the first and last delivery
    files is used.
    """
    events, songs = _inputs(spark, tables_dir)
    if cut_date is None:
        lo, hi = events.agg(F.min(_file_day()), F.max(_file_day())).first()
        cut_date = lo + (hi - lo) / 2 if lo and hi else dt.date(1970, 1, 1)
    db = database_name("loads")
    (table,) = reset_tables(spark, db, run_dir(spark, "loads"), {"songplay_table": SONGPLAY_TABLE})
    early = _file_day() < F.lit(cut_date)
    load_table(star.fact_plays(events.where(early), songs), table, "append")
    load_table(star.fact_plays(events.where(~early), songs), table, "append")
    return spark.table(table)


def conform_to_starter_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the fact-derived time rows into a time table whose month and
    weekday are text, converting by position; return the loaded table."""
    events, songs = _inputs(spark, tables_dir)
    db = database_name("starter")
    (table,) = reset_tables(spark, db, run_dir(spark, "starter"), {"time": STARTER_TIME_TABLE})
    load_table(star.dim_time_from_fact(star.fact_plays(events, songs)), table, "append")
    return spark.table(table)


_FACT_SQL = star.FACT_PLAYS_SQL
_TIME_SQL = star.DIM_TIME_FROM_FACT_SQL

CHECK_NOT_EMPTY_SQL = f"""
WITH counts AS (
  SELECT 'songplay_table' AS table_name, (SELECT count(*) FROM ({_FACT_SQL})) AS row_count
  UNION ALL SELECT 'user_table', (SELECT count(*) FROM ({star.DIM_USERS_SQL}))
  UNION ALL SELECT 'song_table', (SELECT count(*) FROM ({star.DIM_SONGS_SQL}))
  UNION ALL SELECT 'artist_table', (SELECT count(*) FROM ({star.DIM_ARTISTS_SQL}))
  UNION ALL SELECT 'time_table', (SELECT count(*) FROM ({_TIME_SQL})))
SELECT table_name, row_count, row_count > 0 AS passed FROM counts
"""

CHECK_EXPECTED_VALUES_SQL = f"""
SELECT check_name, actual, expected, actual IS NOT DISTINCT FROM expected AS passed FROM (
SELECT 'songplay_null_start_time' AS check_name,
       (SELECT count(*) FROM ({_FACT_SQL}) WHERE start_time IS NULL) AS actual, 0::BIGINT AS expected
UNION ALL SELECT 'user_null_user_id', (SELECT count(*) FROM ({star.DIM_USERS_SQL}) WHERE user_id IS NULL), 0
UNION ALL SELECT 'song_null_song_id', (SELECT count(*) FROM ({star.DIM_SONGS_SQL}) WHERE song_id IS NULL), 0
UNION ALL SELECT 'artist_null_artist_id', (SELECT count(*) FROM ({star.DIM_ARTISTS_SQL}) WHERE artist_id IS NULL), 0
UNION ALL SELECT 'time_null_start_time', (SELECT count(*) FROM ({_TIME_SQL}) WHERE start_time IS NULL), 0)
"""


def _pk_sql(table_sql: str, column: str) -> str:
    return (f"(SELECT coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT FROM "
            f"(SELECT {column} AS k, count(*) AS n FROM ({table_sql}) GROUP BY {column}))")


CHECK_STAR_CONSTRAINTS_SQL = f"""
SELECT 'songplay_table' AS table_name, 'song_play_id' AS column_name, 'primary_key' AS rule,
       {_pk_sql(_FACT_SQL, 'song_play_id')} AS violations
UNION ALL SELECT 'songplay_table', 'start_time', 'not_null',
       (SELECT count(*) FROM ({_FACT_SQL}) WHERE start_time IS NULL)
UNION ALL SELECT 'user_table', 'user_id', 'primary_key', {_pk_sql(star.DIM_USERS_SQL, 'user_id')}
UNION ALL SELECT 'song_table', 'song_id', 'primary_key', {_pk_sql(star.DIM_SONGS_SQL, 'song_id')}
UNION ALL SELECT 'artist_table', 'artist_id', 'primary_key', {_pk_sql(star.DIM_ARTISTS_SQL, 'artist_id')}
UNION ALL SELECT 'time_table', 'start_time', 'primary_key', {_pk_sql(_TIME_SQL, 'start_time')}
"""

CHECK_CONSENT_SQL = f"""
WITH consenting AS ({zones.CUSTOMER_LANDING_TO_TRUSTED_SQL}),
accel AS ({zones.ACCELEROMETER_LANDING_TO_TRUSTED_SQL})
SELECT 'customer_landing' AS zone, count(*) AS row_count,
       count(*) FILTER (WHERE shareWithResearchAsOfDate IS NULL OR shareWithResearchAsOfDate = 0) AS without_consent
FROM customer_records
UNION ALL SELECT 'customer_trusted', count(*),
       count(*) FILTER (WHERE shareWithResearchAsOfDate IS NULL OR shareWithResearchAsOfDate = 0) FROM consenting
UNION ALL SELECT 'customer_curated', (SELECT count(*) FROM ({zones.CUSTOMER_CURATED_KEYS_SQL})), 0
UNION ALL SELECT 'accelerometer_trusted', count(*),
       count(*) FILTER (WHERE user NOT IN (SELECT email FROM consenting)) FROM accel
"""

LOAD_TRUNCATE_INSERT_SQL = star.DIM_USERS_SQL
LOAD_FACT_APPEND_SQL = star.FACT_PLAYS_SQL

CONFORM_TO_STARTER_SCHEMA_SQL = f"""
SELECT start_time, hour, day, week, CAST(month AS VARCHAR) AS month, year,
       CAST(weekday AS VARCHAR) AS weekday
FROM ({_TIME_SQL})
"""
