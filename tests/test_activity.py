"""Activity reports on small made-up logs: ties at the top-k cut, level
periods across time chunks, session summaries and repeated deliveries."""

from __future__ import annotations

from tests.conftest import as_multiset, data_dir, duck
from tributary.operators import activity
from tributary.schemas import LISTEN_EVENTS
from tributary.sources.tables import read_table


def _events(spark, rows):
    full = []
    for r in rows:
        values = {f.name: None for f in LISTEN_EVENTS.fields}
        values.update(r)
        full.append(tuple(values[f.name] for f in LISTEN_EVENTS.fields))
    return spark.createDataFrame(full, LISTEN_EVENTS)


def test_top_k_keeps_ties_at_the_cut(spark):
    rows = []
    counts = {"a": 5, "b": 4, "c": 4, "d": 2, "e": 2, "f": 1}
    ts = 0
    for song, n in counts.items():
        for _ in range(n):
            ts += 1
            rows.append(dict(artist="X", song=song, page="NextSong", ts=ts, sessionId=1, src_file="f"))
    got = activity.top_songs_by_plays(_events(spark, rows), k=3).collect()
    assert sorted((r.song, r.play_count, r.rank) for r in got) == [("a", 5, 1), ("b", 4, 2), ("c", 4, 2)]
    got = activity.top_songs_by_plays(_events(spark, rows), k=4).collect()
    assert sorted((r.song, r.rank) for r in got) == [("a", 1), ("b", 2), ("c", 2), ("d", 4), ("e", 4)]


def test_repeated_deliveries_count_once(spark):
    play = dict(artist="X", song="s", page="NextSong", ts=5, sessionId=1, userId=2)
    rows = [dict(play, src_file="d1"), dict(play, src_file="d2"), dict(play, src_file="d1")]
    got = activity.top_songs_by_plays(_events(spark, rows), k=10).collect()
    assert [(r.song, r.play_count) for r in got] == [("s", 1)]


def test_level_periods_cross_chunks_and_ignore_repeats(spark):
    hour = 3_600_000
    rows = [dict(userId=1, level=lv, ts=t, page="Home", src_file="f") for lv, t in [
        ("free", 0), ("free", 10), ("free", 10), ("free", hour + 5),   # run spans two chunks
        ("paid", 2 * hour), ("paid", 5 * hour),                          # change at a chunk start
        ("free", 5 * hour + 1)]] + [dict(userId=2, level="paid", ts=7, page="Home", src_file="f")]
    got = sorted(
        (r.user_id, r.level, r.valid_from, r.valid_to)
        for r in activity.user_level_history(_events(spark, rows), chunk_ms=hour).collect()
    )
    import datetime as dt

    def t(ms):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)

    assert got == [
        (1, "free", t(0), t(2 * hour)),
        (1, "free", t(5 * hour + 1), None),
        (1, "paid", t(2 * hour), t(5 * hour + 1)),
        (2, "paid", t(7), None),
    ]


def test_level_history_does_not_depend_on_chunk_size(spark):
    events = read_table(spark, data_dir("sf0.01"), "listen_events")
    a = as_multiset(activity.user_level_history(events, chunk_ms=600_000).collect())
    b = as_multiset(activity.user_level_history(events, chunk_ms=86_400_000 * 40).collect())
    con = duck(data_dir("sf0.01"))
    assert a == b == as_multiset(con.execute(activity.USER_LEVEL_HISTORY_SQL).fetchall())


def test_session_summary_counts(spark):
    rows = [
        dict(sessionId=9, userId=None, page="Home", ts=1000, src_file="f"),
        dict(sessionId=9, userId=4, page="NextSong", artist="A", song="s", ts=3000, src_file="f"),
        dict(sessionId=9, userId=4, page="NextSong", artist="A", song="s", ts=4000, src_file="f"),
        dict(sessionId=9, userId=4, page="NextSong", artist="A", song="s", ts=4000, src_file="g"),
        dict(sessionId=None, userId=5, page="Home", ts=1, src_file="f"),
    ]
    (r,) = activity.session_summary(_events(spark, rows)).collect()
    assert (r.session_id, r.user_id, r.actions, r.plays, r.distinct_songs) == (9, 4, 3, 2, 1)
    assert r.ended_at.second == 4 and r.started_at.second == 1


def test_sessions_do_not_depend_on_chunk_size(spark):
    events = read_table(spark, data_dir("sf0.01"), "listen_events")
    small = as_multiset(activity.sessions_by_inactivity_gap(events, chunk_ms=300_000).collect())
    large = as_multiset(activity.sessions_by_inactivity_gap(events, chunk_ms=86_400_000 * 40).collect())
    assert small == large


def test_session_gap_across_chunk_boundaries(spark):
    minute = 60_000
    times = [0, 10 * minute, 50 * minute, 55 * minute, 61 * minute, 200 * minute]
    rows = [dict(userId=1, ts=t, page="NextSong", sessionId=1, src_file="f") for t in times]
    got = sorted((r.actions, r.session_start.minute + 60 * r.session_start.hour)
                 for r in activity.sessions_by_inactivity_gap(_events(spark, rows), chunk_ms=20 * minute).collect())
    assert got == [(1, 200), (2, 0), (3, 50)]
