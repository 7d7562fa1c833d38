"""Mix sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's target repetition rate: the source's share of the wanted corpus
over its share of the given one.  The count inverts the Poisson distribution at
a uniform number hashed from the document and a seed, so a rerun or a retried
task draws the same corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm.tables import read_table
from skyrank.session import checkpoint_root

TEMPERING = 0.5
#: Larger means are drawn as sums of parts with at most this mean.
PART_MEAN = 8.0
#: P(N > 60) is below 1e-30 for a mean of 8, far under the resolution of the hash.
PART_COUNTS = 60
#: The table of rates holds about 600 bytes a source; up to this many are broadcast.
BROADCAST_SOURCES = 10_000


def uniform(*parts: Column) -> Column:
    """A number in (0, 1) hashed from ``parts``."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double")
    return (bits + 0.5) / F.lit(float(2**53))


def poisson_steps(mean: Column) -> Column:
    """P(N <= 0), P(N <= 1), ...: the steps at which the inverted count goes up."""
    logs = [math.lgamma(k + 1) for k in range(PART_COUNTS)]
    terms = F.array(*[
        F.exp(-mean) if k == 0 else F.exp(F.lit(float(k)) * F.log(mean) - mean - F.lit(logs[k]))
        for k in range(PART_COUNTS)
    ])
    start = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("steps"))
    return F.aggregate(
        terms, start,
        lambda acc, p: F.struct(
            (acc["sum"] + p).alias("sum"),
            F.concat(acc["steps"], F.array(acc["sum"] + p)).alias("steps"),
        ),
    )["steps"]


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    total_chars: int | None = None,
    seed: int = 17,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """``docs`` replicated so that each source has its target share of characters, in random order.

    ``weights`` gives each source's share (any scale); sources it leaves out
    get none.  Without it the shares are tempered: proportional to the square
    root of a source's size, which lifts small sources.  ``total_chars`` is the
    expected size of the result, by default that of ``docs``.

    Adds ``copy``, counted from 1 (a column of that name is replaced).  A null
    source is a source of its own, weighted under the key ``""`` together with
    the empty name.  A source without any text gets mean 1.  Rows that repeat
    id and text draw the same count.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.drop("copy")
    named = rows.withColumn("mix_source", F.coalesce(F.col(source).cast("string"), F.lit("")))
    sizes = named.groupBy("mix_source").agg(
        F.coalesce(F.sum(F.char_length(text)), F.lit(0)).cast("double").alias("mix_size")
    )
    if weights is None:
        weight = F.pow("mix_size", F.lit(TEMPERING))
    else:
        pairs = [F.lit(x) for k, v in weights.items() for x in (k, float(v))]
        table = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
        weight = F.coalesce(table[F.col("mix_source")], F.lit(0.0))
    sizes = sizes.withColumn("mix_weight", weight).checkpoint()
    sources, size_sum, weight_sum = sizes.agg(
        F.count("*"), F.sum("mix_size"), F.sum("mix_weight")
    ).first()
    total = float(size_sum or 0 if total_chars is None else total_chars)
    mean = F.when(F.col("mix_size") == 0, 1.0).otherwise(
        F.col("mix_weight") / F.lit(weight_sum or 1.0) * total / F.col("mix_size")
    )
    rates = (
        sizes.withColumn("mix_mean", mean)
        .where("mix_mean > 0")
        .withColumn("mix_parts", F.ceil(F.col("mix_mean") / PART_MEAN).cast("int"))
        .select(
            "mix_source", "mix_parts",
            poisson_steps(F.col("mix_mean") / F.col("mix_parts")).alias("mix_steps"),
        )
    )
    if sources <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    draws = F.transform(
        F.sequence(F.lit(1), F.col("mix_parts")), lambda part: uniform(F.col("mix_key"), part)
    )
    copies = F.aggregate(
        draws, F.lit(0),
        lambda n, draw: n + F.size(F.filter("mix_steps", lambda step: step <= draw)),
    )
    return (
        named.withColumn("mix_key", F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)))
        .join(rates, "mix_source")
        .withColumn("mix_copies", copies)
        .where("mix_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
        .withColumn("mix_order", F.xxhash64("mix_key", "copy"))
        .repartition("mix_order")
        .sortWithinPartitions("mix_order")
        .select(*rows.columns, "copy")
    )


def run_mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed to tempered source weights."""
    return mix_sources(read_table(spark, sf_dir, "documents"))
