"""Customer identity clusters: emails linked through shared device serials.

Connected components of the graph whose nodes are emails and whose edges
join two emails carrying the same serial number.  Computed by min-label
propagation: every email starts labelled with itself; each round, a serial
takes the smallest label among its emails and every email takes the
smallest label among its serials; a label also jumps to its own label
(pointer jumping), which shortens long chains.  A round is a few grouped
aggregations and joins, and its result is checkpointed to the shared work
folder, so the plan stays small however many rounds run and a lost executor
recomputes only the last round.  Labels only ever
decrease, so the iteration ends, when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import work_root


def customer_identity_clusters(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """(email, cluster_id = smallest email of its cluster, cluster_size)."""
    work_root(spark)  # checkpoints need the shared folder
    emails = customers.where(F.col("email").isNotNull()).select("email").distinct()
    edges = (
        customers.where(F.col("email").isNotNull() & F.col("serialNumber").isNotNull())
        .select("email", "serialNumber")
        .distinct()
        .checkpoint()
    )
    labels = emails.select("email", F.col("email").alias("label")).checkpoint()
    while True:
        per_serial = edges.join(labels, "email").groupBy("serialNumber").agg(F.min("label").alias("_s"))
        proposed = edges.join(per_serial, "serialNumber").groupBy("email").agg(F.min("_s").alias("_p"))
        stepped = labels.join(proposed, "email", "left").select(
            "email", F.least("label", F.coalesce("_p", "label")).alias("label")
        )
        # Pointer jumping: a label is itself an email; take that email's label too.
        jumped = stepped.alias("a").join(
            stepped.select(F.col("email").alias("_l"), F.col("label").alias("_ll")),
            F.col("a.label") == F.col("_l"),
            "left",
        ).select("email", F.least("label", F.coalesce("_ll", "label")).alias("label"))
        nxt = jumped.checkpoint()
        changed = (
            nxt.join(labels.withColumnRenamed("label", "_old"), "email")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = nxt
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "email", F.col("label").alias("cluster_id"), "cluster_size"
    )


# Exact components by recursive closure over the serial links (DuckDB).
CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
  nodes AS (SELECT DISTINCT email FROM customer_records WHERE email IS NOT NULL),
  edges AS (SELECT DISTINCT a.email AS src, b.email AS dst
            FROM customer_records a JOIN customer_records b ON a.serialNumber = b.serialNumber
            WHERE a.email IS NOT NULL AND b.email IS NOT NULL),
  reach(src, dst) AS (
    SELECT email, email FROM nodes
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
  clusters AS (SELECT src AS email, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT email, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
"""
