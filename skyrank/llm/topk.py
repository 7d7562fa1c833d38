"""Exact top-k search by the three-phase uniform threshold method.

A score is the sum of the products over two halves of the dimensions, so each
half ranks the vectors by its share of the score.  First, both halves list
their best entries for each query; the k-th best full score among those is a
lower bound of the final k-th score.  Second, half of that bound goes out as
the cutoff: a vector below it in both halves cannot reach the bound.  Third, the
full scores of the vectors that pass are resolved and ranked.

Vectors are compared in blocks of rows, so no task holds the whole table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrank.llm.tables import read_table, stored

BLOCK_ROWS = 2048
#: Queries that a task compares with a block, in steps that bound the score matrix.
QUERY_ROWS = 8192
STEP = 64
HALVES = 2


def scaled_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """Columns ``id, vector`` with the components as floor(scale * x).

    Leaves out null ids, null vectors and those with a null or non-finite
    component.  Of rows that share an id the smallest vector counts.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )
    return (
        rows.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).where(finite)
        .select(F.col(vec_id).cast("long").alias("id"), whole.alias("vector"))
        .groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _compare(candidates: DataFrame, queries: DataFrame, k: int, dimensions: int) -> DataFrame:
    """Local lists of ``query_id, vec_id, score`` from every pair of blocks.

    A query without a ``cutoff`` gets the k best entries of each half.  With
    one it gets the k best of all vectors that reach half of it in some half.
    """
    cut = dimensions // HALVES

    def run(block: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if block.num_rows and asked.num_rows:
            ids, vectors = block["id"].to_numpy(), _matrix(block["vector"], dimensions)
            query_ids = asked["id"].to_numpy()
            wanted = _matrix(asked["vector"], dimensions)
            cutoffs = asked["cutoff"].to_numpy()
            for start in range(0, len(query_ids), STEP):
                part = slice(start, start + STEP)
                halves = [
                    wanted[part, :cut] @ vectors[:, :cut].T, wanted[part, cut:] @ vectors[:, cut:].T
                ]
                for i, query in enumerate(query_ids[part]):
                    shares = np.stack([half[i] for half in halves])
                    others = ids != query
                    if np.isnan(cutoffs[start + i]):
                        shares[:, ~others] = -np.inf
                        size = min(k, len(ids))
                        chosen = np.unique(np.argpartition(-shares, size - 1, axis=1)[:, :size])
                        chosen = chosen[others[chosen]]
                    else:
                        reach = (HALVES * shares >= cutoffs[start + i]).any(axis=0)
                        chosen = np.flatnonzero(reach & others)
                    scores = shares[:, chosen].sum(axis=0)
                    if not np.isnan(cutoffs[start + i]):
                        best = np.lexsort((ids[chosen], -scores))[:k]
                        chosen, scores = chosen[best], scores[best]
                    found.append((np.full(len(chosen), query), ids[chosen], scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 3
        names = ["query_id", "vec_id", "score"]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names)

    key = ["block", "part"]
    queries = queries.toDF(*queries.columns)  # both sides come from one table
    return candidates.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(
        run, "query_id long, vec_id long, score long"
    )


def top_k(
    rows: DataFrame,
    is_query,
    k: int = 5,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query row.

    ``is_query`` is a condition on the column ``id``.  A query is compared with
    every vector but its own; ties go to the smaller id.  Vectors are taken as
    ``scaled_vectors`` describes, shorter ones filled up with zeros.  Scores
    are exact while they stay below 2^53.
    """
    vectors = stored(scaled_vectors(rows, vec_id, vector, scale), "vectors")
    count, asked, dimensions = vectors.agg(
        F.count("*"), F.count(F.when(is_query, 1)), F.max(F.size("vector"))
    ).first()
    blocks, parts = -(-count // BLOCK_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    numbers = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    candidates = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    candidates = candidates.withColumn("part", F.explode(numbers(parts)))
    queries = vectors.where(is_query).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    )
    spread = lambda df: df.withColumn("block", F.explode(numbers(blocks)))

    first = _compare(
        candidates, spread(queries.withColumn("cutoff", F.lit(float("nan")))), k, dimensions or 0
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bounds = (
        first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
        .select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("cutoff"))
    )
    # Fewer than k vectors: everything passes.
    cutoff = F.coalesce("cutoff", F.lit(float("-inf")))
    safe = queries.join(stored(bounds, "cutoffs"), "id", "left").withColumn("cutoff", cutoff)
    return (
        _compare(candidates, spread(safe), k, dimensions or 0)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return top_k(read_table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0)
