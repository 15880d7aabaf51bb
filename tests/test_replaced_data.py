"""Dated backfills and consent purges: equal to a fresh load, repeatable, and harmless when stopped halfway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset, data_dir, most_join_rows
from tributary.operators import star, zones
from tributary.schemas import ACCELEROMETER, CUSTOMER, EVENT_COLUMNS, STEP_TRAINER
from tributary.sources.tables import read_table

DAYS = [dt.date(2025, 10, 7), dt.date(2025, 10, 8), dt.date(2025, 10, 9)]


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Three days of event files, one object per line, and the song catalog."""
    root = str(tmp_path_factory.mktemp("deliveries"))
    events = read_table(spark, data_dir("sf0.001"), "listen_events")
    songs = read_table(spark, data_dir("sf0.001"), "song_catalog")
    for day in DAYS:
        rows = events.where(F.col("src_file").contains(str(day))).select(*EVENT_COLUMNS)
        rows.coalesce(1).write.json(f"{root}/log_data/2025/10/{day}-events.json")
    songs.write.json(f"{root}/songs")
    return root, events.where(F.col("src_file").rlike("2025-10-0[789]")), songs


def assert_star(spark, db, events, songs):
    fact = star.fact_plays(events, songs)
    expected = {"songplay_table": fact, "user_table": star.dim_users(events), "song_table": star.dim_songs(songs),
                "artist_table": star.dim_artists(songs), "time_table": star.dim_time_from_fact(fact)}
    for name, rows in expected.items():
        assert as_multiset(spark.table(f"{db}.{name}").collect()) == as_multiset(rows.collect()), name


CUSTOMERS = [  # name, email, serial, registered, research consent
    ("stays", "a@x", "S1", 1, 5), ("stays again", "a@x", "S2", 2, 6),
    ("withdrew", "b@x", "S1", 1, 5), ("withdrew", "b@x", "S3", 2, None),
    ("withdrew by zero", "c@x", "S4", 1, 5), ("withdrew by zero", "c@x", "S4", 3, 0),
    ("other case", "B@x", "S3", 1, 5), ("never agreed", "d@x", "S1", 1, None),
]


def landing(spark, root, withdrawn=()):
    rows = [(n, e, "1", "1990-01-01", s, r, r, c, None, None) for n, e, s, r, c in CUSTOMERS if e not in withdrawn]
    times = [100, 200, 200, 300]
    tables = [
        (rows, CUSTOMER), ([(e, t, 0.5, 0.25, 1.0) for e in ("a@x", "b@x", "B@x", "c@x", "d@x") for t in times], ACCELEROMETER),
        ([(t, s, 7) for s in ("S1", "S2", "S3", "S4", "S9") for t in times], STEP_TRAINER),
    ]
    paths = [f"{root}/{i}" for i in range(3)]
    for (table, schema), path in zip(tables, paths):
        values = [tuple(dict(zip(schema.names, r))[c] for c in schema.names) for r in table]
        spark.createDataFrame(values, schema).write.json(path)
    return paths


def test_repeats_are_counted_before_rows_are_joined(spark):
    rows = spark.createDataFrame([("a", 1)] * 50 + [("b", None)] * 3 + [(None, 2)] * 2, "k string, v int")
    kept = zones.keep_other_keys(rows, "k", spark.createDataFrame([("a",)], "k string"))
    assert as_multiset(kept.collect()) == as_multiset([("b", None)] * 3 + [(None, 2)] * 2)
    assert most_join_rows(kept) == 2


def test_unseen_rows_are_found_without_a_join(spark):
    """A join may send the earlier rows, which look small in their files, through Spark's driver."""
    new = spark.createDataFrame([("a", 1)] * 5 + [("b", None), ("c", 3), ("c", 3)], "k string, v int")
    earlier = spark.createDataFrame([("a", 1), ("b", None), ("d", 4)], "k string, v int")
    found = zones.unseen(new, earlier)
    assert [tuple(r) for r in found.collect()] == [("c", 3)]
    assert "Join" not in found._jdf.queryExecution().toString()
