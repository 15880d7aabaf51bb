"""Where the library keeps the files it writes.

Zones, keyed tables, staged copies and streaming checkpoints live under the
folder Spark names in ``spark.checkpoint.dir``, which on a cluster must be a
shared file system every executor can reach.  Each run takes its own
sub-folder so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder: the session's checkpoint directory.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a private folder is created and installed as the checkpoint directory.
    On a cluster an absent setting is an error: a machine-local folder would
    not be visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions have no local context; the
        # setting is the only source.
        if conf_dir:
            return conf_dir
        raise RuntimeError("spark.checkpoint.dir is not set on this remote session") from None
    root = sc.getCheckpointDir()
    if root:
        return root
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-work-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS, object store) that every executor can write"
    )


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the work root for one run of a job."""
    root = work_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def database_name(label: str) -> str:
    """A unique catalog database name for one run of a warehouse job."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
