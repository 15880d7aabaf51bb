"""File sources and sinks: CSV, JSON lines, external tables, compaction."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tributary.schemas import CUSTOMER, EVENT_CSV, STAGING_EVENTS, STAGING_SONGS
from tributary.sinks.tables import load_table, reset_tables
from tributary.sources import files
from tributary.streaming.runner import drain_to_files, file_stream

CSV_HEADER = ",".join(f.name for f in EVENT_CSV.fields)


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_scan_handles_quotes_padding_nesting_and_scientific_times(spark, scratch):
    # Made-up rows shaped like a daily event export.
    _write(f"{scratch}/2018/11/2018-11-01-events.csv", CSV_HEADER + "\n"
           '"Sigur Rós",Logged In,Ann,F,0,Lee,266.1,free,"Tampa, FL",PUT,NextSong,1.54E+12,5,"He said ""hi""",200,1.54111E+12,8\n'
           ',Logged Out,,,1,,,free,,GET,Home,,5,,200,1.54111E+12,\n')
    _write(f"{scratch}/2018/11/sub/2018-11-02-events.csv", CSV_HEADER + "\n"
           '"  padded ",Logged In,Bo,M,2,Ng,1.5,paid,"A, B",PUT,NextSong,1.0,6,"",200,1541110000000,9\n')
    df = files.scan_csv_directory(spark, scratch, with_source_file=True)
    rows = sorted(df.collect(), key=lambda r: (r.sessionId, r.itemInSession))
    assert len(rows) == 3
    assert rows[0].artist == "Sigur Rós" and rows[0].song == 'He said "hi"' and rows[0].location == "Tampa, FL"
    assert rows[0].ts == 1.54111e12 and rows[1].artist is None and rows[1].userId is None
    assert rows[2].artist == "  padded " and rows[2].song is None
    assert rows[2].source_file.endswith("2018-11-02-events.csv")


def test_csv_scan_fails_on_unparsable_id(spark, scratch):
    _write(f"{scratch}/d.csv", CSV_HEADER + "\nA,Logged In,Ann,F,zero,Lee,1.0,free,X,PUT,NextSong,1,5,S,200,1,8\n")
    with pytest.raises(Exception):
        files.scan_csv_directory(spark, scratch).collect()


def test_json_by_name_ignores_unknown_keys_and_fails_on_malformed_lines(spark, scratch):
    _write(f"{scratch}/ok/a.json", '{"song_id": "S1", "title": "T", "extra": 1, "duration": 1.5}\n')
    rows = files.load_json_by_name(spark, f"{scratch}/ok", STAGING_SONGS).collect()
    assert rows[0].song_id == "S1" and rows[0].duration == 1.5 and rows[0].year is None
    _write(f"{scratch}/bad/a.json", '{"song_id": "S1"}\nnot json\n')
    with pytest.raises(Exception):
        files.load_json_by_name(spark, f"{scratch}/bad", STAGING_SONGS).collect()


def test_json_by_paths_checks_length_and_reads_nested_paths(spark, scratch):
    schema = StructType([StructField("a", STAGING_EVENTS["ts"].dataType), StructField("b", STAGING_EVENTS["song"].dataType)])
    _write(f"{scratch}/e.json", '{"x": {"y": 7}, "b": "s"}\n{"b": null}\n')
    with pytest.raises(ValueError):
        files.load_json_by_paths(spark, scratch, ["$.x.y"], schema)
    rows = files.load_json_by_paths(spark, scratch, ["$.x.y", "$['b']"], schema).collect()
    assert sorted((r.a, r.b) for r in rows if r.a) == [(7, "s")]


def test_external_table_matches_keys_case_insensitively(spark, scratch):
    _write(f"{scratch}/c.json",
           '{"customerName": "Ann", "EMAIL": "a@x.test", "serialnumber": "S", "registrationDate": 5}\n')
    lower = StructType([StructField(f.name.lower(), f.dataType) for f in CUSTOMER.fields])
    row = files.external_json_table(spark, "ext_customers_test", scratch, lower).first()
    assert (row.customername, row.email, row.serialnumber, row.registrationdate) == ("Ann", "a@x.test", "S", 5)
    assert row.phone is None
    _write(f"{scratch}/bad/c.json", '{"email": "b@x.test"}\n\n{broken\n')
    with pytest.raises(Exception):
        files.external_json_table(spark, "ext_customers_bad", f"{scratch}/bad", lower).collect()


def test_load_modes(spark, scratch):
    from tributary.schemas import USER_TABLE

    (table,) = reset_tables(spark, "loads_test", scratch, {"user_table": USER_TABLE})
    users = spark.createDataFrame([(1, "A", "B", "F", "free")], USER_TABLE)
    load_table(users, table, "append")
    load_table(users, table, "append")
    assert spark.table(table).count() == 2
    with pytest.raises(ValueError):
        load_table(users, table, "delete-insert")
    assert spark.table(table).count() == 2
    for _ in range(3):
        load_table(users, table, "truncate-data")
    assert spark.table(table).count() == 1


def test_scanning_several_batches_keeps_repeated_rows(spark, scratch):
    from tributary.schemas import ACCELEROMETER

    # Made-up readings delivered in two daily batches, one row delivered twice.
    _write(f"{scratch}/d1/a.json", '{"user": "u@x", "timeStamp": 1, "x": 0.5, "y": 1.0, "z": 2.0}\n')
    _write(f"{scratch}/d2/b.json", '{"user": "u@x", "timeStamp": 1, "x": 0.5, "y": 1.0, "z": 2.0}\n'
                                   '{"user": "v@x", "timeStamp": 2, "x": 1.5, "y": 0.0, "z": -1.0}\n')
    both = files.scan_json_lines(spark, [f"{scratch}/d1", f"{scratch}/d2"], ACCELEROMETER)
    assert both.count() == 3 and both.distinct().count() == 2


@pytest.mark.parametrize("line", [
    '[{"song_id": "A"}, {"song_id": "B"}]', "[]", '{"song_id": "A"}{"song_id": "B"}', '{"song_id": "A"}, {"song_id": "B"}',
    '{"song_id": "A"} rest', '{"song_id": "A"', "7", "null",
    '{"song_id": "A"}] rest', '{"song_id": "A"}] [{"song_id": "B"}', '{"song_id": "A"}]] rest', '{"song_id": "A"}], [{"song_id": "B"}',
])
def test_a_line_that_is_not_one_object_fails_every_reader(spark, scratch, line):
    # Deliberately broken lines, made up for this test.
    _write(f"{scratch}/in/a.json", '{"song_id": "S"}\n\n' + line + "\n")
    schema = StructType([STAGING_SONGS["song_id"]])
    table = f"broken_{abs(hash(line))}"
    readers = [
        lambda: files.load_json_by_name(spark, f"{scratch}/in", schema),
        lambda: files.load_json_by_paths(spark, f"{scratch}/in", ["$.song_id"], schema),
        lambda: files.load_json_by_paths(spark, f"{scratch}/in", ["$.song_id[0]"], schema),
        lambda: files.external_json_table(spark, table, f"{scratch}/in", schema),
    ]
    for read in readers:
        with pytest.raises(Exception):
            read().count()
    with pytest.raises(Exception):
        drain_to_files(file_stream(spark, f"{scratch}/in", schema), f"{scratch}/out", f"{scratch}/state")


def test_not_null_stops_an_append_before_the_table_changes(spark, scratch):
    schema = StructType([STAGING_EVENTS["ts"], STAGING_EVENTS["song"]])
    (table,) = reset_tables(spark, "not_null_test", scratch, {"plays": schema})
    load_table(spark.createDataFrame([(1, None)], schema), table, not_null=["ts"])
    with pytest.raises(Exception, match="NOT NULL violated"):
        load_table(spark.createDataFrame([(2, "a"), (None, "b")], schema), table, not_null=["ts"])
    assert [r.ts for r in spark.table(table).collect()] == [1]
