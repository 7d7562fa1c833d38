"""Labelled texts to fit classifiers on, and the rows held out to measure them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is in the fifth of all ids that no classifier learns from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, sizes: tuple[int, int]
) -> DataFrame:
    """Columns ``text`` and ``label`` (0 or 1) of at most ``sizes[label]`` texts of each label.

    The documents are those whose hashed ids sort first among the labelled
    ones that are not held out, so the choice is repeatable.  Null labels and
    labels without a document are passed over.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        ~held_out() & F.col("label").isin(0, 1)
    )
    totals = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}

    def first(value: int, size: int) -> DataFrame:
        rows = known.where(F.col("label") == value)
        # Twice as many as needed are within this bound, so few meet in the task that picks them.
        bound = 2 * (size + 100) / max(totals.get(value, 0), 1)
        if bound < 1:
            rows = rows.where(F.xxhash64("doc_id") < int(bound * 2**64) - 2**63)
        return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)

    chosen = [first(value, size) for value, size in enumerate(sizes)]
    # At most sum(sizes) pairs of an id and a label are broadcast.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"
    ).select("text", "label")
