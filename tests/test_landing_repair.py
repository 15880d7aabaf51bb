"""Broken landing files, made up for the tests: every complete record is recovered, nothing else."""

from __future__ import annotations

import json
import os

from tests.conftest import as_multiset
from tributary.plans.landing_repair import clean_landing
from tributary.schemas import ACCELEROMETER
from tributary.session import database_name

SCHEMA = "name string, n long, x double, inner struct<a: int, b: string>"
RECORDS = [
    {"name": "plain", "n": 1, "x": 0.5},
    {"name": 'quote " brace } { and \\', "n": 2},
    {"name": "nested", "n": 3, "inner": {"a": 1, "b": "}\"{"}},
    {"name": "é\tü  ", "n": 9007199254740993, "x": -1e-7},
    {},
]


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def clean(spark, scratch, text, schema=SCHEMA):
    schema = spark.createDataFrame([], schema).schema
    write(f"{scratch}/in/nested/a.json", text)
    db = database_name("repair")
    (report,) = clean_landing(spark, {"feed": (f"{scratch}/in", schema)}, db, f"{scratch}/out").collect()
    cleaned, quarantine = spark.table(f"{db}.feed_cleaned_landing"), spark.table(f"{db}.feed_quarantine")
    assert cleaned.schema == schema and open(f"{scratch}/in/nested/a.json", encoding="utf-8").read() == text
    lines = sorted(r.broken_line for r in quarantine.collect())
    assert tuple(report) == ("feed_cleaned_landing", cleaned.count(), len(lines))
    return cleaned, lines


def test_records_are_recovered_and_broken_lines_set_aside(spark, scratch):
    whole = [json.dumps(r, ensure_ascii=False) for r in RECORDS]
    broken = [w[: len(w) // 2] for w in whole[:4]] + [
        '{"name": "nested", "inner": {"a": 1}, "n"', "no object", "[1, 2]", '{"n": "not a number"}', '{"n" 5}',
        '{"inner": {"a": {"b": {"c": {"d": {"e": {"f": 1}}}}}}}',
    ]
    mixed = [whole[0] + whole[1] + ' {"n": 7', whole[2] + " , " + whole[0]]
    text = "\n".join(["".join(whole), *broken, "  ", whole[0] + " \t " + whole[2], *mixed, whole[3]])
    cleaned, lines = clean(spark, scratch, text)
    assert lines == sorted(broken + mixed)
    expected = RECORDS + [RECORDS[i] for i in (0, 2, 0, 1, 2, 3)]
    rows = [(r.get("name"), r.get("n"), r.get("x"), r.get("inner") and tuple(r["inner"].values())) for r in expected]
    assert as_multiset((*r[:3], r.inner and tuple(r.inner)) for r in cleaned.collect()) == as_multiset(rows)


def test_clean_and_wholly_broken_files(spark, scratch):
    reading = '{"user": "u@x", "timeStamp": 1, "x": 0.5, "y": 1.0, "z": 2.0}'
    cleaned, lines = clean(spark, f"{scratch}/a", f"{reading}\n{reading}\n", ACCELEROMETER)
    assert (cleaned.count(), lines) == (2, [])
    cleaned, lines = clean(spark, f"{scratch}/b", reading[:20], ACCELEROMETER)
    assert (cleaned.count(), lines) == (0, [reading[:20]])


def test_very_long_lines(spark, scratch):
    """One line of many objects, and a cut-off object with a long text."""
    cleaned, lines = clean(spark, scratch, '{"n": 1}' * 50_000 + '\n{"name": "' + '\\"a{' * 100_000)
    assert cleaned.count() == 50_000 and len(lines) == 1
