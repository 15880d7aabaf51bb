"""Starting a stream that drains its input and stops."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tributary.sinks.files import JSON_ZONE_OPTIONS
from tributary.sources.files import parse_json_lines

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


@contextlib.contextmanager
def state_store(spark: SparkSession, provider: str | None) -> Iterator[None]:
    """Start streams inside this block with state store ``provider``.

    A query keeps the provider it was first started with (the checkpoint
    records it), so this only chooses the store of new checkpoints.  The
    session setting is restored afterwards.
    """
    if provider is None:
        yield
        return
    previous = spark.conf.get(_STATE_STORE_KEY, None)
    spark.conf.set(_STATE_STORE_KEY, provider)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_STATE_STORE_KEY)
        else:
            spark.conf.set(_STATE_STORE_KEY, previous)


def file_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "json", files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the files landing under ``path`` (globs allowed).

    A JSON line that is not one object fails the stream, as it fails a bulk load.
    """
    reader = spark.readStream.format("text") if fmt == "json" else spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return parse_json_lines(reader.load(path), schema) if fmt == "json" else reader.load(path)


def drain_to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "json",
                   partition_by: tuple[str, ...] = ()) -> None:
    """Append the stream's rows to the file sink at ``path`` until the input
    available now is processed.  The file sink's commit log makes each row
    land exactly once across restarts."""
    writer = (
        df.writeStream.format(fmt).outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if fmt == "json":
        writer = writer.options(**JSON_ZONE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def drain_with(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its id to ``handle`` until the input
    available now is processed."""
    (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def overwrite_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as the rows of batch ``batch_id`` under ``path``,
    replacing whatever an earlier attempt of that batch wrote.

    The batch's folder is replaced as a whole, so a batch without rows leaves
    an empty table with its columns."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")


def with_batch_id(schema: StructType) -> StructType:
    """The columns of a table that ``overwrite_batch`` wrote with ``schema``."""
    return StructType([*schema.fields, StructField("batch_id", LongType())])
