"""Checks of at-least-once delivery: keys delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value held by more than one row.

    Columns: the key, ``deliveries`` (rows with that key) and ``identical``
    (all those rows are equal in every column, nulls equal to nulls).

    Repeated keys are found first by counting the key column alone (a
    combining aggregate over 8 bytes per row); only the rows of those keys
    are then compared in full, through a semi join that adaptive execution
    broadcasts when the repeated keys are few.  Equality is checked with the
    smallest and the largest whole-row struct per key, so each key keeps two
    values of state however many copies it has.
    """
    repeated = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(key)
    )
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    copies = df.join(repeated, key, "left_semi")
    return copies.groupBy(key).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    ).select(key, "deliveries", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
