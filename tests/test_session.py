"""Working folders come from the session's shared checkpoint folder."""

from __future__ import annotations

from skyrank.session import checkpoint_root, work_folder


def test_work_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = work_folder(spark, "x"), work_folder(spark, "x")
    assert first != second
    assert first.startswith(root + "/skyrank-x-") and second.startswith(root + "/skyrank-x-")
