"""Column expressions and staging shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import run_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = r"[\x20\x09-\x0D]+"
#: Bits of the filter that keeps rows nobody asks for out of a join; its size is the same for any corpus.
FILTER_BITS = 1 << 25


def whole_text(text: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text as an array."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def staged(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write a frame once below the shared work folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = run_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def may_be_in(rows: DataFrame, *columns: str) -> Column:
    """A condition true for every row whose ``columns`` occur in ``rows``, and for few others.

    The columns must have the same types on both sides.
    It holds one bit for each of ``FILTER_BITS`` hash values, so it never grows; for
    very many rows it lets more through and still leaves none out.
    """
    place = F.pmod(F.xxhash64(F.lit("filter"), *columns), F.lit(FILTER_BITS))
    known = rows.select(place.alias("place")).groupBy(F.expr("place div 32").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(place % 32))")).alias("bits")
    ).toArrow()  # at most FILTER_BITS / 32 rows
    words = np.zeros(FILTER_BITS // 32, np.uint32)
    words[known.column("word").to_numpy()] = known.column("bits").to_numpy().astype(np.uint32)

    @F.arrow_udf("boolean")
    def known_place(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((words[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool))

    return known_place(place)
