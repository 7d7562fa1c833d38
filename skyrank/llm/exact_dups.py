"""Exact deduplication by distributed most-significant-digit radix partitioning.

Texts are split by their length and then by successive blocks of bytes.  A
group that holds one text leaves after the round that isolated it; a group
whose bytes have all been compared holds equal texts.  The blocks grow, so the
number of rounds is logarithmic in the longest text.  Texts are compared byte
for byte: no digest decides equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm.tables import read_table, stored, with_groups

FIRST_BLOCK = 64
BLOCK_GROWTH = 16


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Adds ``keep_id`` (largest id of the group), ``group_size`` and ``kept``; a
    column of ``docs`` with one of these names is replaced.  A null text counts
    as empty.  Of rows that repeat both id and text exactly one is kept.  A
    null id is kept only when the whole group has no other.
    """
    own = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    body = F.coalesce(F.col("row")[text].cast("string"), F.lit("")).cast("binary")
    rows = (
        docs.select(F.struct(*own).alias("row"))
        .withColumn("uid", F.monotonically_increasing_id())
        .withColumn("size", F.octet_length(body).cast("long"))
    )
    # First digit: the length, and the first bytes.
    split = stored(
        _split(rows.withColumn("name", F.col("size")), F.substring(body, 1, FIRST_BLOCK)),
        "radix",
    )
    done = [split.where("members = 1 or size <= %d" % FIRST_BLOCK)]
    offset, width = FIRST_BLOCK, FIRST_BLOCK * BLOCK_GROWTH
    open_groups = split.where(f"members > 1 and size > {offset}")
    while not open_groups.isEmpty():
        block = F.substring(body, offset + 1, width)
        offset, width = offset + width, width * BLOCK_GROWTH
        split = stored(_split(open_groups.drop("members"), block), "radix")
        done.append(split.where(f"members = 1 or size <= {offset}"))
        open_groups = split.where(f"members > 1 and size > {offset}")

    alone, shared = [], []
    for part in done:
        alone.append(part.where("members = 1"))
        shared.append(part.where("members > 1"))
    key = F.struct(F.col(f"row.{doc_id}").alias("id"), "uid")
    copies = _union(shared).withColumn("key", key)
    # A struct that starts with null sorts lowest, so a real id always wins.
    best = copies.groupBy("name").agg(F.max("key").alias("best"))
    columns = [F.col("row")[c].alias(c) for c in own]
    return _union(alone).select(
        *columns,
        F.col("row")[doc_id].alias("keep_id"),
        F.col("members").alias("group_size"),
        F.lit(True).alias("kept"),
    ).unionByName(
        with_groups(copies, best, "name").select(
            *columns,
            F.col("best.id").alias("keep_id"),
            F.col("members").alias("group_size"),
            (F.col("best.uid") == F.col("uid")).alias("kept"),
        )
    )


def _split(rows: DataFrame, block) -> DataFrame:
    """Split each named group by one more block of bytes; count and name the parts."""
    rows = rows.withColumn("block", block)
    parts = rows.groupBy("name", "block").agg(
        F.count("*").alias("members"), F.min("uid").alias("part")
    )
    return with_groups(rows.drop("members"), parts, "name", "block").select(
        "row", "uid", "size", F.col("part").alias("name"), "members"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts."""
    return exact_duplicates(docs).where("kept").select(*docs.columns)


def run_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group, survivor and text digest of every document."""
    return exact_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"),
    )
