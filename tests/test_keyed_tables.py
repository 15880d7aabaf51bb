"""Keyed tables: last write wins, lookups read one bucket, upserts."""

from __future__ import annotations

from pyspark.sql import Row
from tributary.schemas import LISTEN_EVENTS


def _event(session, item, artist, song, length, src, ts, user=1, first="Ann", last="Lee"):
    values = {f.name: None for f in LISTEN_EVENTS.fields}
    values.update(artist=artist, song=song, length=length, sessionId=session, itemInSession=item,
                  src_file=src, ts=ts, userId=user, firstName=first, lastName=last, page="NextSong")
    return Row(**values)


def _events(spark, rows):
    return spark.createDataFrame([tuple(r) for r in rows], LISTEN_EVENTS)


def test_lookups_return_rows_in_clustering_order(spark):
    from tests.conftest import data_dir
    from tributary.jobs import keyed as keyed_jobs

    folder = data_dir("sf0.01")
    items = [r.itemInSession for r in keyed_jobs.lookup_user_session(spark, folder).collect()]
    assert len(items) > 1 and items == sorted(items)
    users = [r.user_id for r in keyed_jobs.lookup_song_listeners(spark, folder).collect()]
    assert len(users) > 1 and users == sorted(users)
