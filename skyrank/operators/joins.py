"""Joining a large (possibly streaming) table to a reference table.

Batch queries leave the join strategy to adaptive execution, which measures
both sides at run time.  Streaming micro-batches are planned without it, so
``join_reference`` decides up front: it counts the reference rows (a small
static table) and broadcasts them only below ``max_broadcast_rows``.  Beyond
that it joins by shuffle with the key salted: every large-side row gets one
of ``salt_buckets`` salts from a hash of ``spread_by`` columns, and every
reference row is copied once per salt, so a key holding a large share of
the rows is spread over ``salt_buckets`` tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_reference(
    large: DataFrame,
    reference: DataFrame,
    on: str | Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = 1_000_000,
    salt_buckets: int = 32,
) -> DataFrame:
    """``large`` joined to the static ``reference`` on ``on``, skew-safe either way.

    ``how`` is one of ``JOIN_TYPES``: those that never return a reference row
    by itself, so copying reference rows cannot change the result.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(JOIN_TYPES)}")
    keys = [on] if isinstance(on, str) else list(on)
    if reference.count() <= max_broadcast_rows:
        return large.join(F.broadcast(reference), keys, how)
    salted_large = large.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salt_buckets))
    )
    salted_reference = reference.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long")))
    )
    return salted_large.join(salted_reference, keys + ["_salt"], how).drop("_salt")
