"""Dealing rows out to as many tasks as their number asks for.

A session has one number of shuffle partitions for all tables, so the memory
that a task needs to sort its share grows with the table.  ``spread`` raises the
number for large tables; smaller ones keep that of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a table that a task sorts at once, about.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks among which to deal out ``rows``, which are counted for it."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-rows.count() // ROWS_PER_TASK))


def spread(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` with those of equal ``keys`` in one of ``tasks`` partitions.

    Grouping and windows by ``keys``, and by more columns, then need no other shuffle.
    """
    return rows.repartition(tasks, *keys)
