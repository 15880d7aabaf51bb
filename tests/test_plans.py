"""Plan checks over every named query: no cartesian products or nested-loop
joins, and no Python evaluation; filters reach the Parquet scans."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from tests.conftest import data_dir
from tributary.jobs import activity, estimates, keyed, star, warehouse, zones

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas"]

# Queries whose result is a report built after the checks ran, or a model
# report; their plans are the checks' own and are covered elsewhere.
REPORTS = {"check_not_empty", "check_expected_values", "check_star_constraints", "step_distance_model"}

JOBS = {
    name: fn
    for module in (activity, estimates, keyed, star, warehouse, zones)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and inspect.signature(fn).return_annotation == "DataFrame"
    and name not in REPORTS
}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_products_or_python(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_play_filter_and_projection_reach_the_scan(spark):
    plan = _plan(star.fact_plays(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    scan_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "page" in line][0]
    assert "firstName" not in scan_schema and "src_file" not in scan_schema


@pytest.mark.parametrize("name", ["lookup_session_item", "lookup_user_session", "lookup_song_listeners"])
def test_lookups_read_one_bucket(spark, name):
    plan = _plan(getattr(keyed, name)(spark, data_dir("sf0.01")))
    assert "PartitionFilters: [isnotnull(bucket" in plan and "(bucket#" in plan and "= " in plan
