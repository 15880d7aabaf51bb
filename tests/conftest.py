"""Shared fixtures: one local Spark session and the landed test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
The session runs in a non-UTC time zone to show no result depends on it.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["listen_events", "song_catalog", "customer_records", "accelerometer_records",
          "step_trainer_records"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tributary-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tributary-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def most_join_rows(df) -> int:
    """The most rows that one join of the collected ``df`` gave."""
    def walk(plan):
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(plan.executedPlan())
        below = [plan.plan()] if kind.endswith("QueryStageExec") else [plan.children().apply(i) for i in range(plan.children().size())]
        own = plan.metrics().apply("numOutputRows").value() if "Join" in kind else 0
        return max([own, *map(walk, below)])

    return walk(df._jdf.queryExecution().executedPlan())


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, con, sql: str) -> None:
    got = [tuple(r) for r in df.collect()]
    cur = con.execute(sql)
    exp = cur.fetchall()
    assert list(df.columns) == [d[0] for d in cur.description]
    a, b = as_multiset(got), as_multiset(exp)
    assert a == b, (
        f"{len(got)} vs {len(exp)} rows; only ours: {list((a - b).elements())[:3]}; "
        f"only in SQL: {list((b - a).elements())[:3]}"
    )
