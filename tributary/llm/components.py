"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text import staged


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (a, b).

    Every round, a node takes the smallest label among its neighbours, then the
    label of that label, so that long chains take few rounds.  Each round is
    written out, and a lost executor costs no earlier round.
    """
    both = staged(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("component")
    )
    labels = staged(spark, labels, "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        stepped = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("old")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jumped"))
        moved = staged(
            spark, stepped.join(jump, "next").select("node", F.least("next", "jumped").alias("component"), "old"), "moved"
        )
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels
