"""Counting and top-N ranking on any key.

Every ranking orders by count descending and breaks ties by the key columns
ascending (strings compare by code point), so results are deterministic.

Plans:

* ``count_by`` is a hash aggregate with a map-side partial count, so a hot
  key is combined inside each task before the shuffle.
* ``top_n`` keeps the N best rows with ``TakeOrderedAndProject`` (a bounded
  heap per task) instead of a full sort; only N rows reach the last task.
* ``top_n_per_group`` ranks inside each group with ``row_number``; Spark
  inserts a ``WindowGroupLimit`` on both sides of the shuffle, so at most N
  rows per group and task are moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _check_n(n: int) -> None:
    if n < 0:
        raise ValueError(f"a ranking needs a non-negative size, got {n}")


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Number of rows per key (one or more columns)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _order(count_col: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(count_col).desc()] + [F.col(k).asc() for k in keys]


def top_n(
    counts: DataFrame,
    keys: str | Sequence[str],
    n: int = 10,
    count_col: str = "count",
    place_col: str | None = "place",
) -> DataFrame:
    """The ``n`` rows with the highest count, with their 1-based place.

    ``counts`` holds one row per key.  Fewer keys give fewer rows; ``n == 0``
    gives an empty result.
    """
    _check_n(n)
    keys = _names(keys)
    best = counts.orderBy(*_order(count_col, keys)).limit(n)
    if place_col is None:
        return best
    return best.withColumn(
        place_col, F.row_number().over(Window.orderBy(*_order(count_col, keys)))
    )


def top_n_per_group(
    counts: DataFrame,
    groups: str | Sequence[str],
    keys: str | Sequence[str],
    n: int = 10,
    count_col: str = "count",
    place_col: str = "place",
) -> DataFrame:
    """For every group, its ``n`` keys with the highest count, with their place."""
    _check_n(n)
    groups, keys = _names(groups), _names(keys)
    w = Window.partitionBy(*groups).orderBy(*_order(count_col, keys))
    return counts.withColumn(place_col, F.row_number().over(w)).filter(F.col(place_col) <= n)


def nest_ranking(
    ranked: DataFrame,
    groups: str | Sequence[str],
    fields: Sequence[str],
    place_col: str = "place",
    name: str = "ranking",
) -> DataFrame:
    """One row per group with its ranked rows as an ordered ``array<struct<fields>>``.

    ``ranked`` must already hold at most N rows per group (as from
    ``top_n_per_group``), so each array is bounded by N.
    """
    groups = _names(groups)
    entry = F.struct(F.col(place_col).alias("_place"), *[F.col(f) for f in fields])
    nested = ranked.groupBy(*groups).agg(F.sort_array(F.collect_list(entry)).alias("_ranked"))
    strip = F.transform(
        F.col("_ranked"), lambda e: F.struct(*[e[f].alias(f) for f in fields])
    )
    return nested.select(*groups, strip.alias(name))
