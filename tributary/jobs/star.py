"""Warehouse queries: play facts, dimensions and loads into catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import star
from tributary.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listen_events")


def _songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_catalog")


def fact_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play fact: every play left-matched to the catalog, MD5 key."""
    return star.fact_plays(_events(spark, tables_dir), _songs(spark, tables_dir))


def fact_plays_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play fact of catalog-matched plays only, deduplicated, integer key."""
    return star.fact_plays_matched(spark, _events(spark, tables_dir), _songs(spark, tables_dir))


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension: distinct user attribute combinations on plays."""
    return star.dim_users(_events(spark, tables_dir))


def dim_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension: distinct song attribute combinations of the catalog."""
    return star.dim_songs(_songs(spark, tables_dir))


def dim_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension: distinct artist attribute combinations of the catalog."""
    return star.dim_artists(_songs(spark, tables_dir))


def dim_time_all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension over every logged action, one row per distinct second."""
    return star.dim_time_all_events(_events(spark, tables_dir))


def dim_time_from_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension taken row for row from the play fact."""
    return star.dim_time_from_fact(fact_plays(spark, tables_dir))


def artist_dimension_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension with one row per artist id (most common variant)."""
    return star.artist_dimension_resolved(_songs(spark, tables_dir))


def song_dimension_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension with one row per song id (most common variant)."""
    return star.song_dimension_resolved(_songs(spark, tables_dir))
