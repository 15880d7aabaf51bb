"""Sensor-zone queries: consent-filtered promotion of customers and readings.

Each promotion query writes its zone as JSON lines under the session's work
folder and returns the zone read back, as the next promotion step sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import profiling, zones
from tributary.schemas import ACCELEROMETER_TRUSTED, CUSTOMER, STEP_TRAINER, TRAINING_PAIRS
from tributary.session import run_dir
from tributary.sinks.files import read_json_zone, write_json_zone
from tributary.sources.tables import read_table


def _landing(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "customer_records"),
        read_table(spark, tables_dir, "accelerometer_records"),
        read_table(spark, tables_dir, "step_trainer_records"),
    )


def _write_zone(spark: SparkSession, df: DataFrame, label: str, schema) -> DataFrame:
    path = run_dir(spark, label)
    write_json_zone(df, path)
    return read_json_zone(spark, path, schema)


def _curated(customers: DataFrame, accel: DataFrame) -> DataFrame:
    trusted = zones.customer_trusted(customers)
    return zones.customer_curated(trusted, zones.accelerometer_trusted_once(accel, trusted))


def customer_landing_to_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted customer zone: customers with research consent."""
    customers, _, _ = _landing(spark, tables_dir)
    return _write_zone(spark, zones.customer_trusted(customers), "customer_trusted", CUSTOMER)


def accelerometer_landing_to_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted accelerometer zone: readings of consenting customers."""
    customers, accel, _ = _landing(spark, tables_dir)
    df = zones.accelerometer_trusted(accel, zones.customer_trusted(customers))
    return _write_zone(spark, df, "accelerometer_trusted", ACCELEROMETER_TRUSTED)


def accelerometer_trusted_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted accelerometer readings without multiplication by customer rows."""
    customers, accel, _ = _landing(spark, tables_dir)
    return zones.accelerometer_trusted_once(accel, zones.customer_trusted(customers))


def customer_trusted_to_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated customer zone: consenting customers with readings."""
    customers, accel, _ = _landing(spark, tables_dir)
    return _write_zone(spark, _curated(customers, accel), "customer_curated", CUSTOMER)


def step_trainer_landing_to_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted device zone: readings of serials held by curated customers."""
    customers, accel, steps = _landing(spark, tables_dir)
    df = zones.step_trainer_trusted(steps, _curated(customers, accel))
    return _write_zone(spark, df, "step_trainer_trusted", STEP_TRAINER)


def machine_learning_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table: trusted readings of both devices paired by time."""
    customers, accel, steps = _landing(spark, tables_dir)
    trusted = zones.customer_trusted(customers)
    accel_once = zones.accelerometer_trusted_once(accel, trusted)
    curated = zones.customer_curated(trusted, accel_once)
    df = zones.machine_learning_curated(accel_once, zones.step_trainer_trusted(steps, curated))
    return _write_zone(spark, df, "machine_learning_curated", TRAINING_PAIRS)


def owner_aware_training_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training pairs restricted to devices of the same curated customer."""
    customers, accel, steps = _landing(spark, tables_dir)
    trusted = zones.customer_trusted(customers)
    accel_once = zones.accelerometer_trusted_once(accel, trusted)
    curated = zones.customer_curated(trusted, accel_once)
    return zones.owner_aware_training_pairs(
        accel_once, zones.step_trainer_trusted(steps, curated), curated
    )


def latest_customer_per_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer row per email: the most recent registration."""
    customers, _, _ = _landing(spark, tables_dir)
    return zones.latest_customer_per_email(customers)


def reduced_connected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest customer per email joined to both reading feeds at equal times."""
    return zones.reduced_connected_rows(*_landing(spark, tables_dir))


def connected_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of customer-accelerometer-device row triples for consenting rows."""
    return profiling.connected_row_count(*_landing(spark, tables_dir))


def count_distinct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer emails in the landing data."""
    customers, _, _ = _landing(spark, tables_dir)
    return profiling.count_distinct_emails(customers)


def shared_serial_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial numbers registered to more than one email."""
    customers, _, _ = _landing(spark, tables_dir)
    return profiling.shared_serial_numbers(customers)


def duplicate_reading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device (time, serial) pairs occurring more than once."""
    _, _, steps = _landing(spark, tables_dir)
    return profiling.duplicate_reading_keys(steps)


def readings_without_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: readings whose owner key matches no customer."""
    return profiling.readings_without_owner(*_landing(spark, tables_dir))


def consent_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per email: registrations, serials and first consent grants."""
    customers, _, _ = _landing(spark, tables_dir)
    return zones.consent_timeline(customers)


def reading_cadence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accelerometer user: reading counts, median interval and owned
    step-trainer matches."""
    return zones.reading_cadence_profile(*_landing(spark, tables_dir))


def device_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step-trainer serial: readings, longest gap and unpaired days."""
    return zones.device_gap_report(*_landing(spark, tables_dir))


def exercise_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance exercises of consenting customers, one row per session."""
    return zones.exercise_sessions(owner_aware_training_pairs(spark, tables_dir))


def owner_pairing_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of device readings that pair with an owner's phone, per day."""
    return zones.owner_pairing_rate_by_day(*_landing(spark, tables_dir))


def recover_skewed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training pairs of device readings whose clock was slightly off."""
    customers, accel, steps = _landing(spark, tables_dir)
    accel_once = zones.accelerometer_trusted_once(accel, zones.customer_trusted(customers))
    curated = _curated(customers, accel)
    return zones.recover_skewed_readings(accel_once, zones.step_trainer_trusted(steps, curated), curated)


def repair_customer_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with the serial numbers of the devices they really recorded with."""
    return zones.repair_customer_serials(*_landing(spark, tables_dir))
