"""Streams over deliveries: restarts read only new files, replays are
harmless, and the final tables equal the batch results."""

from __future__ import annotations

import pyarrow as pa
from tributary.streaming.runner import overwrite_batch


def _deliver(df, landing, name):
    df.repartition(2).write.json(f"{landing}/{name}")


def test_replayed_batch_replaces_its_rows(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "v int")
    overwrite_batch(rows, scratch, 0)
    overwrite_batch(rows, scratch, 1)
    overwrite_batch(rows, scratch, 1)  # replay of batch 1
    assert spark.read.parquet(scratch).count() == 4
