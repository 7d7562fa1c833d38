"""Driving streaming queries: production triggers and bounded runs.

A production job starts its query with a processing-time trigger and waits
for termination.  A bounded run processes what is there and stops:

* file sources stop by themselves with ``availableNow``;
* the replay source generates rows forever, so ``run_batches`` stops the
  query once a given micro-batch has committed.

Both resume from the query's checkpoint when started again, so a stopped
and restarted job neither loses nor repeats input.
"""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


#: Rows of input for which one partition keeps the state, about.
ROWS_PER_STATE_PARTITION = 1_000_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """State partitions for a query with the state of ``rows`` rows: one a core, or more if they are many.

    Every micro-batch loads and commits each partition, which takes far longer
    than the few rows that a small one holds.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_STATE_PARTITION))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start queries inside this block with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint.  The setting is applied only while the query starts (the
    query keeps a snapshot of the session settings) and then restored.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_batches(query: StreamingQuery, last_batch_id: int, timeout_seconds: float | None = None,
                poll_seconds: float = 0.05) -> None:
    """Wait until micro-batch ``last_batch_id`` has committed, then stop ``query``.

    Raises the query's error if it fails, and ``TimeoutError`` if the batch
    is not reached within ``timeout_seconds``; by default there is no limit.
    """
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while True:
            error = query.exception()
            if error is not None:
                raise error
            progress = query.lastProgress
            if progress is not None and progress["batchId"] >= last_batch_id:
                return
            if not query.isActive:
                if query.exception() is not None:  # it failed since the first look
                    raise query.exception()
                raise RuntimeError("streaming query stopped before reaching its last batch")
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"micro-batch {last_batch_id} not reached in time")
            time.sleep(poll_seconds)
    finally:
        if query.isActive:
            query.stop()


def run_available(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError("streaming query did not finish in time")
    error = query.exception()
    if error is not None:
        raise error
