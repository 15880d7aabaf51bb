"""Estimates, identity clusters and the step-distance model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import approx, identity, model, zones
from tributary.sources.tables import read_table


def approx_distinct_listeners_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listeners per played song."""
    return approx.approx_distinct_listeners_per_song(read_table(spark, tables_dir, "listen_events"))


def approx_daily_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active listeners per day."""
    return approx.approx_daily_active_listeners(read_table(spark, tables_dir, "listen_events"))


def approx_plays_per_session_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of plays per session."""
    return approx.approx_plays_per_session_quantiles(read_table(spark, tables_dir, "listen_events"))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails grouped into identities linked by shared serial numbers."""
    return identity.customer_identity_clusters(spark, read_table(spark, tables_dir, "customer_records"))


def step_distance_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear model of device distance from accelerometer axes, trained on the
    curated training pairs and scored on held-out pairs."""
    customers = read_table(spark, tables_dir, "customer_records")
    accel = read_table(spark, tables_dir, "accelerometer_records")
    steps = read_table(spark, tables_dir, "step_trainer_records")
    trusted = zones.customer_trusted(customers)
    accel_once = zones.accelerometer_trusted_once(accel, trusted)
    curated = zones.customer_curated(trusted, accel_once)
    pairs = zones.machine_learning_curated(accel_once, zones.step_trainer_trusted(steps, curated))
    return model.train_step_distance_model(spark, pairs)
