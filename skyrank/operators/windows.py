"""Event-time windows.

Windows are aligned to the epoch and hold times in ``[start, end)``.  With a
slide shorter than the length, every row lies in ``length / slide`` windows;
Spark expands the rows before the partial aggregation, so the shuffle still
carries one partial count per task, window and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_bounds(ts: str | Column, length: str, slide: str | None = None) -> Column:
    """The ``window`` struct for ``ts``: sliding when ``slide`` is given, else tumbling."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts, length, slide) if slide else F.window(ts, length)


def assign_windows(
    df: DataFrame,
    ts: str,
    length: str,
    slide: str | None = None,
    start_col: str = "windowStart",
    end_col: str = "windowEnd",
) -> DataFrame:
    """One row per input row and window containing its time; rows without a time are dropped."""
    w = window_bounds(ts, length, slide)
    return (
        df.filter(F.col(ts).isNotNull())
        .withColumn("_window", w)
        .withColumn(start_col, F.col("_window.start"))
        .withColumn(end_col, F.col("_window.end"))
        .drop("_window")
    )


def windowed_counts(
    df: DataFrame,
    ts: str,
    keys: str | list[str],
    length: str,
    slide: str | None = None,
    start_col: str = "windowStart",
    end_col: str = "windowEnd",
) -> DataFrame:
    """Rows per window and key, for windows with at least one row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = window_bounds(ts, length, slide)
    return (
        df.filter(F.col(ts).isNotNull())
        .groupBy(w.alias("_window"), *keys)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("_window.start").alias(start_col),
            F.col("_window.end").alias(end_col),
            *keys,
            "count",
        )
    )
