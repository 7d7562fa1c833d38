"""Session settings the jobs rely on.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach.  They take it from the session's ``spark.checkpoint.dir`` (or the
checkpoint directory set on the SparkContext).  Only a session with a local
master, where driver and executors share one machine, gets a fresh local
folder when none is set; on a cluster an unset folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, or an error if none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            # DataFrame.checkpoint() reads the folder from the SparkContext.
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skyrank-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


#: Tasks that list the files of many paths.  By default each path, even a single file, is a task of its own.
LISTING = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000")


def list_in_few_tasks(spark: SparkSession) -> None:
    """Make the session list many files or folders in one task a core, unless it has its own number.

    A running stream lists files with the settings that its session has at that time.
    """
    setting, default = LISTING
    if spark.conf.get(setting) == default:
        spark.conf.set(setting, str(spark.sparkContext.defaultParallelism))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder, which the caller must have made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created; Spark creates it on first write.  Each call
    returns a fresh path, so no earlier output is ever overwritten.
    """
    return f"{checkpoint_root(spark)}/skyrank-{purpose}-{uuid.uuid4().hex[:12]}"
