"""As-of join: give each event the state that was in force when it happened.

Both tables are laid side by side in time and each event takes the last state
before it.  Time is cut into buckets, so this ordered merge runs in many tasks;
a bucket starts with the last state of the ones before it, which is looked up
in a table with one row a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    events: DataFrame, states: DataFrame, event_time: str, state_time: str, tie: str,
    name: str = "state", bucket_seconds: int = 3600,
) -> DataFrame:
    """``events`` with ``name``, a struct of the columns of the latest of ``states`` not after each.

    Of states with the same time the one with the highest ``tie`` counts.  Events
    before the first state or without a time get null; states without a time are
    passed over.
    """
    bucket = lambda time: F.floor(F.unix_micros(time) / (bucket_seconds * 1_000_000))
    known = states.where(F.col(state_time).isNotNull()).select(
        F.col(state_time).alias("_time"), F.col(tie).alias("_tie"), F.struct(*states.columns).alias(name)
    )
    given = events.select(F.struct(*events.columns).alias("_event"), F.col(event_time).alias("_time"))

    last = known.groupBy(bucket("_time").alias("_bucket")).agg(
        F.max_by(name, F.struct("_time", "_tie")).alias(name)
    )
    times = last.unionByName(given.select(bucket("_time").alias("_bucket")).distinct(), True)
    earlier = Window.orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    starts = times.withColumn(name, F.last(name, True).over(earlier)).where(F.col(name).isNotNull())
    starts = starts.dropDuplicates(["_bucket"]).select("_bucket", F.col(name).alias("_start"))

    side = known.unionByName(given, allowMissingColumns=True).withColumn("_bucket", bucket("_time"))
    merged = Window.partitionBy("_bucket").orderBy(
        "_time", F.col("_event").isNotNull(), "_tie"
    ).rowsBetween(Window.unboundedPreceding, 0)
    found = side.withColumn(name, F.last(name, True).over(merged)).where("_event is not null")
    return found.join(starts, "_bucket", "left").select(
        "_event.*", F.when(F.col("_time").isNotNull(), F.coalesce(name, "_start")).alias(name)
    )
