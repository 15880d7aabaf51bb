"""Sketch estimates within their error bounds, identity clusters against a
brute-force union-find, and the model against a direct least-squares fit."""

from __future__ import annotations

import math

import numpy as np

from tests.conftest import data_dir, duck, most_join_rows
from tributary.operators import approx, identity, model
from tributary.schemas import CUSTOMER
from tributary.sources.tables import read_table


def test_sketch_error_is_small_for_groups_of_any_size(spark):
    users = spark.range(9000).selectExpr("id", "explode(array(1, 9, 100, 9000)) as n").where("id < n")
    got = dict(users.groupBy("n").agg(approx.sketched_count_distinct("id", 12)).collect())
    assert all(abs(got[n] - n) <= 0.05 * n for n in (1, 9, 100, 9000))


def test_distinct_listener_estimates_within_bounds(spark):
    folder = data_dir("sf0.01")
    events = read_table(spark, folder, "listen_events")
    exact = {(a, s): n for a, s, n in duck(folder).execute(approx.EXACT_DISTINCT_LISTENERS_PER_SONG_SQL).fetchall()}
    got = {(r.artist, r.song): r.approx_listeners for r in approx.approx_distinct_listeners_per_song(events).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.10 * exact[k] for k in exact)
    daily_exact = dict(duck(folder).execute(approx.EXACT_DAILY_ACTIVE_LISTENERS_SQL).fetchall())
    daily = {r.day: r.approx_active_users for r in approx.approx_daily_active_listeners(events).collect()}
    assert set(daily) == set(daily_exact)
    assert all(abs(daily[d] - daily_exact[d]) <= 0.05 * daily_exact[d] for d in daily_exact)


def test_quantile_estimates_within_rank_bounds(spark):
    folder = data_dir("sf0.01")
    events = read_table(spark, folder, "listen_events")
    plays = sorted(n for _, n in duck(folder).execute(approx.EXACT_PLAYS_PER_SESSION_SQL).fetchall())
    n = len(plays)

    def exact(q):
        return plays[max(0, math.ceil(q * n) - 1)]

    got = {r.quantile: r.plays for r in approx.approx_plays_per_session_quantiles(events).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert exact(q - 0.01) <= v <= exact(min(q + 0.01, 1.0))


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_serial = {}
    for email, serial in pairs:
        find(email)
        if serial is not None:
            by_serial.setdefault(serial, []).append(email)
    for emails in by_serial.values():
        for e in emails[1:]:
            parent[find(e)] = find(emails[0])
    groups = {}
    for e in parent:
        groups.setdefault(find(e), []).append(e)
    return {e: (min(g), len(g)) for g in groups.values() for e in g}


def test_identity_clusters_match_union_find(spark):
    # Made-up customers: a long chain through serials, a shared hot serial,
    # an email without serial links, case variants counted as different emails.
    pairs = [(f"c{i:02d}@x", f"S{i}") for i in range(12)] + [(f"c{i + 1:02d}@x", f"S{i}") for i in range(11)]
    pairs += [(f"h{i}@x", "HOT") for i in range(30)] + [("c05@x", "HOT"), ("solo@x", "S-solo"),
                                                        ("Solo@x", None), ("solo@x ", "S-other")]
    rows = [("n", e, "p", "b", s, 1, 1, None, None, None) for e, s in pairs]
    got = {r.email: (r.cluster_id, r.cluster_size)
           for r in identity.customer_identity_clusters(spark, spark.createDataFrame(rows, CUSTOMER)).collect()}
    assert got == _union_find(pairs)


def test_model_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = 5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.1, size=400)
    rows = [("u", i, float(a), float(b), float(c), i, "S", int(round(v * 100))) for i, ((a, b, c), v) in
            enumerate(zip(x, y))]
    pairs = spark.createDataFrame(
        rows, "user string, timeStamp bigint, x double, y double, z double, sensorReadingTime bigint, "
              "serialNumber string, distanceFromObject int")
    report = model.train_step_distance_model(spark, pairs).first()
    train, _ = model.split_pairs(pairs)
    t = np.array([tuple(r) for r in train.select("x", "y", "z", "distanceFromObject").collect()], dtype=float)
    coef, *_ = np.linalg.lstsq(np.c_[np.ones(len(t)), t[:, :3]], t[:, 3], rcond=None)
    assert np.allclose([report.intercept, report.coef_x, report.coef_y, report.coef_z], coef, atol=1e-6)
    assert report.train_rows + report.test_rows == 400 and report.test_rmse < report.baseline_rmse


def test_reading_cadence_profile_against_exact_intervals(spark):
    from tributary.operators import zones

    folder = data_dir("sf0.01")
    con = duck(folder)
    gaps = {}
    for user, gap in con.execute(zones.EXACT_READING_INTERVALS_SQL).fetchall():
        if gap is not None:
            gaps.setdefault(user, []).append(gap)
    counts = {r[0]: r[1:] for r in con.execute(zones.EXACT_READING_COUNTS_SQL).fetchall()}
    tables = [read_table(spark, folder, t) for t in ("customer_records", "accelerometer_records",
                                                      "step_trainer_records")]
    # A small chunk size forces many chunk boundaries.
    got = {r.user: r for r in zones.reading_cadence_profile(*tables, chunk_ms=60_000).collect()}
    assert set(got) == set(counts)
    for user, (readings, distinct_times, paired) in counts.items():
        r = got[user]
        assert (r.readings, r.distinct_times, r.paired_times) == (readings, distinct_times, paired)
        if user not in gaps:
            assert r.median_interval_ms is None
            continue
        g = sorted(gaps[user])
        n = len(g)
        lo, hi = g[max(0, math.ceil(0.49 * n) - 1)], g[min(n - 1, math.ceil(0.51 * n) - 1)]
        assert lo <= r.median_interval_ms <= hi


def test_paired_times_of_a_device_with_many_holders_need_few_rows(spark):
    """Fifty customers hold one device with 200 readings; made up for the test."""
    from tributary.operators import zones
    from tributary.schemas import ACCELEROMETER, CUSTOMER, STEP_TRAINER

    customers = [(f"n{i}", f"u{i}", "1", "1990-01-01", "S", i, i, 1, None, None) for i in range(50)]
    motion = [(f"u{i}", t, 0.0, 0.0, 0.0) for i in range(50) for t in (i, 1000 + i)]
    got = zones.reading_cadence_profile(
        spark.createDataFrame(customers, CUSTOMER), spark.createDataFrame(motion, ACCELEROMETER),
        spark.createDataFrame([(t, "S", 1) for t in range(200)], STEP_TRAINER),
    )
    assert {(r.readings, r.distinct_times, r.paired_times) for r in got.collect()} == {(2, 2, 1)}
    assert most_join_rows(got) <= 200
