"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from tributary.session import database_name, run_dir, work_root


def test_work_root_is_the_checkpoint_dir(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "zone"), run_dir(spark, "zone")
    assert a != b and a.startswith(root.rstrip("/") + "/zone-")
    assert database_name("star") != database_name("star")
