"""Token-id files: every text's ids in document order, compressed and checked.

The texts are range-partitioned by doc_id and tokenised in that order.  Each
task gathers whole documents into runs of about ``RUN_IDS`` ids and writes each
run as one row of a Parquet data set: the documents' ids and lengths, and the
run itself as one self-contained compressed block sequence.  A reader can take
any run alone; no run depends on another.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.byte_pairs import encoded
from tributary.llm.interleaved_ans import compress, decompress
from tributary.llm.text import whole_text

#: Ids gathered into one run; a longer text fills a run alone.
RUN_IDS = 1 << 21


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int) -> None:
    """Write the ids of all texts to ``path`` in ascending doc_id order, ``end_id`` after each text.

    Null texts count as empty and are written as their end id alone.  Null
    doc_ids come first; rows that share a doc_id are ordered by a hash of
    their text.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches):
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, lengths, runs, held = [], [], [], 0

        def run():
            ids = np.concatenate(runs)
            return pa.record_batch(
                [
                    pa.array([part], pa.int32()),
                    pa.array([start], pa.int64()),
                    pa.array([pa.concat_arrays(doc_ids).to_pylist()], pa.list_(doc_ids[0].type)),
                    pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                    pa.array([compress(ids)], pa.binary()),
                ],
                ["part", "start_in_part", "doc_ids", "lengths", "ids"],
            )

        for docs_part, ids, offsets in encoded(batches, vocabulary):
            doc_ids.append(docs_part.column("doc_id"))
            lengths.append(np.diff(offsets) + 1)
            runs.append(np.insert(ids, offsets[1:], end_id))
            held += len(runs[-1])
            if held >= RUN_IDS:
                yield run()
                start += held
                doc_ids, lengths, runs, held = [], [], [], 0
        if doc_ids:
            yield run()

    (
        docs.select("doc_id", whole_text().alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write, f"part int, start_in_part long, doc_ids array<{kind}>, lengths array<long>, ids binary")
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it.  Damaged files raise.
    """
    return _read(spark, path, keep_ids=True)


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """``read_token_files`` without the ids themselves."""
    return _read(spark, path, keep_ids=False)


def _read(spark: SparkSession, path: str, keep_ids: bool) -> DataFrame:
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType
    names = ["doc_id", "part", "start", "n_tokens", "ids_crc32", *["ids"] * keep_ids]

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = decompress(row["ids"]), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                lists = [ids[a:b] for a, b in zip(starts, ends)]
                columns = [
                    pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    pa.array(np.full(len(ends), row["part"]), pa.int32()),
                    pa.array(starts + row["start_in_part"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([crc32(x.astype("<u4").tobytes()) for x in lists], pa.int64()),
                ]
                if keep_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in lists], pa.list_(pa.int64())))
                yield pa.record_batch(columns, names)

    schema = f"doc_id {kind.simpleString()}, part int, start long, n_tokens long, ids_crc32 long"
    rows = files.mapInArrow(read, schema + ", ids array<long>" * keep_ids)
    # One row for each written part, not for each document.
    parts = files.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = parts.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part",
        (F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"),
    )
    return rows.join(before, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), *names[3:]
    )
