"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node each node is linked to, for columns ``a, b``.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then itself and its smaller neighbours at
    the smallest.  Each path halves, so the rounds grow with the logarithm of
    the longest path.  Only sums reach the driver.  Nodes are never null.
    """
    links = stored(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        links = (
            both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        )
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = stored(
            links.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
            .where("a <> b").distinct(), "components"
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
