"""Approximate frequency and cardinality with bounded memory.

``frequent_items`` keeps at most ``capacity`` counters per task
(``approx_top_k``, a DataSketches frequent-items sketch).  Only these sketches
cross the shuffle, however many distinct keys the input holds, and a hot key
is just one counter.

``approx_distinct`` is a DataSketches HyperLogLog sketch (``hll_sketch_agg``):
it counts exactly while a group holds few distinct values, then switches to
2^lg_config_k registers (standard error about 1.04 / sqrt(2^lg_config_k),
0.8% at the default of 14).  Sketches are mergeable, so per-task partial
sketches are combined after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CAPACITY = 10_000


def frequent(key: str, capacity: int = DEFAULT_CAPACITY) -> Column:
    """Aggregate: the frequent values of ``key``, null among them, as ``array<struct<item, count>>``.

    Of N rows, every value with more than 2.7 N / ``capacity`` rows is there,
    and each count is at most that far from the true one.  Counts are exact
    while there are no more than ``capacity`` values.
    """
    if capacity <= 0:
        raise ValueError("capacity must be positive")
    # All counters are returned, so that callers can order ties themselves.
    return F.expr(f"approx_top_k(`{key}`, {int(capacity)}, {int(capacity)})")


def frequent_items(df: DataFrame, key: str, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Estimated counts of the frequent values of column ``key`` (see ``frequent``), nulls left out."""
    items = df.where(F.col(key).isNotNull()).agg(frequent(key, capacity).alias("items"))
    return items.select(F.inline("items").alias(key, "count"))


def approx_distinct(col: str | Column, lg_config_k: int = 14) -> Column:
    """HyperLogLog estimate of the number of distinct non-null values (a bigint)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))
