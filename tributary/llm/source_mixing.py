"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed place between 0 and 2**36, a hash of its content.
A source gives all documents below a threshold place once more than the rest.
The threshold comes from a histogram of words by source and leading place bits;
only the bucket in which the budget ends is looked at again, by the next bits.
A larger budget keeps all that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.text import staged, whole_text, words

#: Leading bits of a document's place used in each of the three histograms.
LEVEL_BITS = 12
LEVELS = 3


def place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVEL_BITS * LEVELS)


def size_in_words() -> Column:
    return F.size(words(whole_text())).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """(source, source_size, target): the sum of all sizes shared by weight.

    The weights go to the sources in code-point order, null last, and repeat.
    No target exceeds ``max_repeats`` times its source; what that cuts off goes to
    the others by weight.  Takes one row for each source.
    """
    order = F.col("source").asc_nulls_last()
    weight = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.select(
        "source",
        "source_size",
        weight[(F.row_number().over(Window.orderBy(order)) - 1) % len(weights)].alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most"),
    )
    # With the sources that reach their limit first in front, the level that shares
    # out the rest rises up to the last limited source and falls behind it.
    from_here = Window.orderBy(F.col("most") / F.col("weight"), order)
    before = F.coalesce(F.sum("most").over(from_here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(from_here.rowsBetween(0, Window.unboundedFollowing))
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        ranked.withColumn("level", (F.sum("source_size").over(every) - before) / left)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def mixing_thresholds(
    spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3
) -> DataFrame:
    """(source, source_size, target, whole_copies, threshold), one row for each source."""
    sized = staged(spark, docs.select("source", size_in_words().alias("size"), place().alias("place")), "sized")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats).withColumn(
        "whole_copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    bounds = targets.select(
        "*", F.lit(0).cast("long").alias("prefix"),
        (F.col("target") - F.col("whole_copies") * F.col("source_size")).alias("budget"),
    )
    for level in range(1, LEVELS + 1):
        bounds = staged(spark, bounds, "bounds")  # its known size lets the join below pick its strategy
        shift = LEVEL_BITS * (LEVELS - level)
        inside = F.shiftright("place", shift + LEVEL_BITS) == F.col("prefix")
        histogram = (
            sized.withColumnRenamed("source", "of")
            .join(bounds, F.col("of").eqNullSafe(F.col("source")) & inside)
            .groupBy("source", F.shiftright("place", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.first("budget").alias("budget"))
        )
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        ending = (
            histogram.withColumn("left", F.col("budget") - (upto - F.col("size")))
            .where((F.col("left") >= 0) & (F.col("size") > F.col("left")))
            .groupBy(F.col("source").alias("of"))
            .agg(F.min_by(F.struct("bucket", "left", "size"), "bucket").alias("end"))
        )
        # At the last level the bucket is taken whole where that comes nearer to the budget.
        over = F.when(2 * F.col("end.left") >= F.col("end.size"), 1).otherwise(0) if level == LEVELS else F.lit(0)
        bounds = bounds.join(ending, F.col("of").eqNullSafe(F.col("source")), "left").select(
            *[c for c in bounds.columns if c not in ("prefix", "budget")],
            F.coalesce(F.col("end.bucket") + over, F.lit(0)).cast("long").alias("prefix"),
            F.coalesce("end.left", F.lit(0.0)).alias("budget"),
        )
    return staged(spark, bounds.drop("budget").withColumnRenamed("prefix", "threshold"), "thresholds")


def copies_taken(
    spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3
) -> DataFrame:
    """(document, size, source_size, target, copies): how often the mix takes each document.

    ``document`` holds the row with all its columns.  Sizes count words; a null
    text has none.  Null sources form a source of their own, ranked last.  Rows
    equal in doc_id and text share their place and are taken together.
    """
    thresholds = mixing_thresholds(spark, docs, weights, max_repeats)
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.col("source").alias("of"), size_in_words().alias("size"), place().alias("place"),
    )
    return sized.join(thresholds, F.col("of").eqNullSafe(F.col("source"))).select(
        "document", "size", "source_size", "target",
        (F.col("whole_copies") + (F.col("place") < F.col("threshold")).cast("long")).alias("copies"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: each document's row as often as the mix takes it, columns unchanged."""
    taken = copies_taken(spark, docs, weights, max_repeats).where("copies > 0")
    return taken.select("document", F.explode_outer(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
