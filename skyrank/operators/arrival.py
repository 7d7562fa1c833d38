"""Arrival-order analysis: how far behind the stream's event-time front a row arrives.

For a row in arrival order (ascending sequence number), the front ``M`` is
the latest event time among rows with a smaller sequence number.  A row is
late when its event time is more than the allowed lateness behind ``M``;
this sizes the watermark delay a streaming job needs.

``M`` is a running maximum over a global order.  It is computed on
fixed-width sequence buckets: each bucket's maximum is folded into a running
maximum over the (small) bucket table, and inside a bucket a windowed running
maximum adds the part of the front that lies in the same bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def _bucket_of(col: str, width: int) -> F.Column:
    # Exact integer division; buckets are contiguous, ordered ranges of the key.
    return F.expr(f"`{col}` div {int(width)}").cast("bigint")


def with_event_time_front(
    df: DataFrame,
    seq: str,
    ts: str,
    front_col: str = "latest_seen",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """``df`` with ``front_col`` = max ``ts`` over rows with a smaller ``seq`` (null if none).

    Rows with null ``ts`` do not move the front.  Rows with equal ``seq``
    do not see each other.
    """
    if bucket_width <= 0:
        raise ValueError("bucket_width must be positive")
    rows = df.withColumn("_bucket", _bucket_of(seq, bucket_width))
    bucket_max = rows.groupBy("_bucket").agg(F.max(ts).alias("_bucket_max"))
    before = bucket_max.select(
        "_bucket",
        F.max("_bucket_max")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_front_before_bucket"),
    )
    # rangeBetween on the integral sequence: strictly smaller sequence numbers only.
    inside = Window.partitionBy("_bucket").orderBy(F.col(seq)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        rows.withColumn("_front_inside", F.max(ts).over(inside))
        .join(before, "_bucket")
        .withColumn(front_col, F.greatest("_front_before_bucket", "_front_inside"))
        .drop("_bucket", "_front_before_bucket", "_front_inside")
    )


def late_rows(
    df: DataFrame,
    seq: str,
    ts: str,
    lateness_seconds: int = 3600,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Rows whose ``ts`` is more than ``lateness_seconds`` behind the front.

    Adds ``latest_seen`` (the front) and ``delay_seconds`` (front minus
    ``ts`` in whole seconds, rounded down).
    """
    with_front = with_event_time_front(df.filter(F.col(ts).isNotNull()), seq, ts,
                                       bucket_width=bucket_width)
    delay_micros = F.unix_micros("latest_seen") - F.unix_micros(ts)
    return with_front.filter(
        delay_micros > F.lit(lateness_seconds * 1_000_000)
    ).withColumn("delay_seconds", F.floor(delay_micros / F.lit(1_000_000)).cast("bigint"))
