"""Consent zones, their invariants, and the load checks."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tributary.operators import zones
from tributary.schemas import ACCELEROMETER, CUSTOMER, STEP_TRAINER
from tributary.sources.tables import read_table

# Made-up customers: consent missing (NULL), zero, set; a repeated email.
CUSTOMERS = [
    ("Ann", "ann@x.test", "1", "1990-01-01", "S1", 10, 11, None, None, None),
    ("Bob", "bob@x.test", "2", "1990-01-01", "S2", 10, 11, 0, 5, 5),
    ("Cy", "cy@x.test", "3", "1990-01-01", "S3", 10, 11, 7, None, None),
    ("Cy", "cy@x.test", "3", "1990-01-01", "S3", 12, 13, 8, None, None),
    ("Dee", "dee@x.test", "4", "1990-01-01", "S3", 10, 11, 9, None, None),
    ("Eve", "eve@x.test", "5", "1990-01-01", "S5", 10, 11, 9, None, None),
]
READINGS = [("ann@x.test", 100, 0.1, 0.2, 0.3), ("cy@x.test", 100, 1.0, 1.0, 1.0),
            ("cy@x.test", 100, 1.0, 1.0, 1.0), ("CY@x.test", 200, 0.0, 0.0, 0.0)]
DEVICE = [(100, "S3", 7), (100, "S3", 7), (200, "S1", 1), (100, "S9", 2)]


@pytest.fixture
def landing(spark):
    return (spark.createDataFrame(CUSTOMERS, CUSTOMER), spark.createDataFrame(READINGS, ACCELEROMETER),
            spark.createDataFrame(DEVICE, STEP_TRAINER))


def test_consent_rejects_null_and_zero(landing):
    customers, _, _ = landing
    assert sorted(r.email for r in zones.customer_trusted(customers).collect()) == [
        "cy@x.test", "cy@x.test", "dee@x.test", "eve@x.test"]


def test_trusted_readings_multiply_by_customer_rows_and_once_does_not(landing):
    customers, accel, _ = landing
    trusted = zones.customer_trusted(customers)
    assert zones.accelerometer_trusted(accel, trusted).count() == 4  # 2 readings x 2 customer rows
    once = zones.accelerometer_trusted_once(accel, trusted)
    assert once.count() == 2
    assert dict(once.dtypes)["x"] == "float"


def test_curated_is_one_row_per_key_and_a_subset_of_trusted(landing):
    customers, accel, steps = landing
    trusted = zones.customer_trusted(customers)
    curated = zones.customer_curated(trusted, zones.accelerometer_trusted(accel, trusted))
    keys = sorted((r.email, r.registrationDate) for r in curated.collect())
    assert keys == [("cy@x.test", 10), ("cy@x.test", 12)]
    assert curated.subtract(trusted).count() == 0
    device = zones.step_trainer_trusted(steps, curated)
    # Serial S3 is held by two curated rows, so each S3 reading appears twice.
    assert device.count() == 4


def test_training_pairs_and_owner_aware_subset(landing):
    customers, accel, steps = landing
    trusted = zones.customer_trusted(customers)
    a = zones.accelerometer_trusted(accel, trusted)
    curated = zones.customer_curated(trusted, a)
    s = zones.step_trainer_trusted(steps, curated)
    pairs = zones.machine_learning_curated(a, s)
    owned = zones.owner_aware_training_pairs(a, s, curated)
    assert pairs.count() == 1 and owned.count() == 1
    assert owned.subtract(pairs).count() == 0


def test_latest_customer_breaks_ties(spark):
    rows = [
        ("B", "e@x", "2", "d", "S2", 5, 1, None, None, None),
        ("A", "e@x", "2", "d", "S1", 5, 1, None, None, None),  # tie on dates: smaller serial wins
        ("Z", "e@x", "9", "d", "S0", 4, 9, 1, 1, 1),
        ("Q", "f@x", "1", "d", "S1", 1, 1, None, None, None),
        ("Q", "f@x", "1", "d", "S1", 1, 1, 3, None, None),  # later consent wins, NULL ranks lowest
    ]
    got = {r.email: (r.customerName, r.shareWithResearchAsOfDate)
           for r in zones.latest_customer_per_email(spark.createDataFrame(rows, CUSTOMER)).collect()}
    assert got == {"e@x": ("A", None), "f@x": ("Q", 3)}


def test_left_joined_fact_loses_no_play(spark):
    from pyspark.sql import functions as F

    from tributary.functions.time import epoch_ms_to_second
    from tributary.operators import star

    folder = data_dir("odd")
    events = read_table(spark, folder, "listen_events")
    fact = star.fact_plays(events, read_table(spark, folder, "song_catalog"))
    plays = star.song_plays(events)
    assert fact.count() >= plays.count()
    # Every play shows up under its session, second and user (NULL equal to NULL).
    play_keys = plays.select(F.col("sessionId").alias("s"), epoch_ms_to_second("ts").alias("t"),
                             F.col("userId").alias("u"))
    fact_keys = fact.select(F.col("session_id").alias("fs"), F.col("start_time").alias("ft"),
                            F.col("user_id").alias("fu")).distinct()
    same = (F.col("s").eqNullSafe(F.col("fs")) & F.col("t").eqNullSafe(F.col("ft"))
            & F.col("u").eqNullSafe(F.col("fu")))
    assert play_keys.join(fact_keys, same, "left_anti").count() == 0


def test_device_gaps_do_not_depend_on_chunk_size(spark):
    from tests.conftest import as_multiset

    folder = data_dir("sf0.01")
    tables = [read_table(spark, folder, t) for t in ("customer_records", "accelerometer_records",
                                                      "step_trainer_records")]
    small = zones.device_gap_report(*tables, chunk_ms=10_000).collect()
    large = zones.device_gap_report(*tables, chunk_ms=86_400_000 * 40).collect()
    assert as_multiset(small) == as_multiset(large)
