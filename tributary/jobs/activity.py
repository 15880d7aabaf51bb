"""Listening-log reports and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import activity, dedup, profiling, star, suggestions
from tributary.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listen_events")


def dedup_listen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events with first delivery file and copy count."""
    return dedup.dedup_events(_events(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: rows, late rows and early rows."""
    return activity.late_arrival_report(_events(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per listening session."""
    return activity.session_summary(_events(spark, tables_dir))


def top_songs_by_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most played songs, ties at the cut included."""
    return activity.top_songs_by_plays(_events(spark, tables_dir), 10)


def plays_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners per hour of the day."""
    return activity.plays_by_hour_of_day(_events(spark, tables_dir))


def daily_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and playing listeners per day."""
    return activity.daily_active_listeners(_events(spark, tables_dir))


def plays_by_level_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners per day and level."""
    return activity.plays_by_level_per_day(_events(spark, tables_dir))


def user_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free / paid periods of each user."""
    return activity.user_level_history(_events(spark, tables_dir))


def unmatched_plays_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played (artist, title) pairs with no catalog match."""
    return profiling.unmatched_plays_report(
        _events(spark, tables_dir), read_table(spark, tables_dir, "song_catalog")
    )


def catalog_duplicate_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings listed under several song ids."""
    return profiling.catalog_duplicate_recordings(read_table(spark, tables_dir, "song_catalog"))


def user_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with several attribute combinations on their plays."""
    return profiling.user_attribute_conflicts(_events(spark, tables_dir))


def latest_user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user from the user's most recent play."""
    return star.latest_user_dimension(_events(spark, tables_dir))


def plays_per_user_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions, plays, sessions and distinct songs per listener and day."""
    return activity.plays_per_user_per_day(_events(spark, tables_dir))


def level_change_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed upgrades and downgrades per day."""
    return activity.level_change_submissions(_events(spark, tables_dir))


def sessions_by_inactivity_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions rebuilt from a 30-minute inactivity gap per listener."""
    return activity.sessions_by_inactivity_gap(_events(spark, tables_dir))


def recording_merge_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate song ids of one recording mapped to the id kept for it."""
    return profiling.recording_merge_map(read_table(spark, tables_dir, "song_catalog"))


def resolve_unmatched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays that miss the catalog by spaces or rounding, with the song they mean."""
    return profiling.resolve_unmatched_plays(
        _events(spark, tables_dir), read_table(spark, tables_dir, "song_catalog")
    )


def songs_heard_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every played song, the ten songs that share most sessions with it."""
    return suggestions.songs_heard_together(_events(spark, tables_dir))


def song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten songs for each listener to play next, from the tastes that all plays show."""
    return suggestions.song_recommendations(_events(spark, tables_dir))


def churn_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners who downgraded last or fell silent after a paid period."""
    return activity.churn_candidates(_events(spark, tables_dir))


def listener_retention_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's new listeners who played again in later weeks."""
    return activity.listener_retention_by_week(_events(spark, tables_dir))


def song_skip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song, how long it was heard and how often it was skipped."""
    return activity.song_skip_report(_events(spark, tables_dir))
