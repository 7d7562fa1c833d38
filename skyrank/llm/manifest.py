"""A Merkle manifest of a corpus: one root digest, and for each document a proof that it is part of it.

Each language has a tree whose leaves are its documents by ascending id.  Places
in that order come from an index, not from a sort: ids are kept as a compressed
bitmap (its 64-bit words that are not empty) under a directory of counts, and a
document's place is the count before its word plus the bits below its own.

Nodes then meet by place in arrays of 512, which one row reduces by three
levels.  A second pass goes back down and gives every document the siblings on
its way to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.llm.tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes that become one: 8; levels that a row reduces, and the nodes it holds for that.
ARITY_BITS = 3
LEVELS = 3
BLOCK_BITS = ARITY_BITS * LEVELS
#: Bits of an id within a word, and of a directory entry's number within the one above.
WORD_BITS = 6
ENTRY_BITS = 12
LOWEST_ID = -(2**63)


def digest(*fields: Column) -> Column:
    """SHA-256 of some values, each with its length in bytes, so that no two lists of values look alike."""
    def marked(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(marked, fields)), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the ``slot`` of each ``id`` among those of its ``tree``, and the tree's ``size``.

    Leaves with equal ids follow each other by digest.
    """
    same = Window.partitionBy("tree", "id").orderBy("digest")
    leaves = stored(leaves.withColumn("twin", F.row_number().over(same) - 1), "leaves")
    place = f"cast(id & {2**WORD_BITS - 1} as int)"
    bit, below = F.expr(f"shiftleft(1L, {place})"), F.expr(f"~shiftleft(-1L, {place})")
    word = F.shiftright("id", WORD_BITS)
    words = stored(
        leaves.groupBy("tree", "id").agg(F.count("*").alias("n"))
        .groupBy("tree", word.alias("entry")).agg(
            F.bit_or(bit).alias("bits"), F.sum("n").alias("n"),
            F.collect_list(F.when(F.col("n") > 1, F.struct("id", (F.col("n") - 1).alias("more")))).alias("again"),
        ), "id-words",
    )
    low, high = words.agg(F.min("entry"), F.max("entry")).first()
    above, directory = words.select("tree", "entry", "n"), []
    while low != high:
        # Counted from the lowest entry, because negative numbers never shift to 0.
        parent = F.shiftright(F.col("entry") - low, ENTRY_BITS)
        low, high = 0, (high - low) >> ENTRY_BITS
        earlier = Window.partitionBy("tree", "parent").orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
        entries = stored(
            above.withColumn("parent", parent)
            .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "id-directory",
        )
        directory.append(entries)
        above = entries.groupBy("tree", F.col("parent").alias("entry")).agg(F.sum("n").alias("n"))
    starts = above.select("tree", "entry", F.col("n").alias("size"), F.lit(0).cast("long").alias("start"))
    for entries in reversed(directory):
        starts = entries.join(starts.withColumnRenamed("entry", "parent"), ["tree", "parent"]).select(
            "tree", "entry", "size", (F.col("start") + F.col("before")).alias("start")
        )
    repeats = F.aggregate(
        F.filter("again", lambda other: other["id"] < F.col("id")), F.lit(0).cast("long"),
        lambda total, other: total + other["more"],
    )
    slot = F.col("start") + F.bit_count(F.col("bits").bitwiseAND(below)) + repeats + F.col("twin")
    return leaves.withColumn("entry", word).join(
        words.drop("n").join(starts, ["tree", "entry"]), ["tree", "entry"]
    ).select("tree", "size", "digest", "item", slot.alias("slot"))


def _grows(level: str) -> Column:
    """Whether a block's ``level`` has another one above: its tree is larger, or it holds several nodes."""
    return (F.col("size") > 2**BLOCK_BITS) | (F.size(level) > 1)


def _reduced(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of nodes from the leaves up, and the one node that is left of each tree."""
    passes = []
    while True:
        blocks = nodes.groupBy("tree", "size", F.shiftright("slot", BLOCK_BITS).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("slot", "digest", "item"))).alias("members")
        ).withColumn("level_0", F.col("members.digest"))
        for number in range(LEVELS):
            level = f"level_{number}"
            runs = F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, ARITY_BITS))
            parents = F.transform(runs, lambda run: F.sha2(
                F.array_join(F.slice(level, F.shiftleft(run, ARITY_BITS) + 1, 2**ARITY_BITS), ""), 256
            ))
            blocks = blocks.withColumn(
                f"level_{number + 1}", F.when(_grows(level), parents).otherwise(F.col(level))
            )
        passes.append(stored(blocks, "tree-blocks"))
        nodes = passes[-1].select(
            "tree", F.ceil(F.col("size") / 2**BLOCK_BITS).alias("size"), F.col("block").alias("slot"),
            F.col(f"level_{LEVELS}")[0].alias("digest"), F.lit(None).alias("item"),
        )
        if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
            return passes, nodes


def _siblings(at: Column, number: int) -> Column:
    """Digests left and right of the ancestor that leaf ``at`` of a block has on a level."""
    level, at = f"level_{number}", F.shiftright(at, ARITY_BITS * number)
    within = at.bitwiseAND(2**ARITY_BITS - 1)
    return F.when(_grows(level), F.struct(
        F.array_join(F.slice(level, at - within + 1, within), "").alias("left"),
        F.array_join(F.slice(level, at + 2, F.lit(2**ARITY_BITS - 1) - within), "").alias("right"),
    ))


def _with_paths(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves' ``digest`` and ``item`` with the siblings on their ``path``, bottom up.

    ``tops`` gives each ``tree`` the path above it and any other columns to pass on.
    """
    passed = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(passes):
        members = F.transform("members", lambda node, at: F.struct(
            node["slot"].alias("block"), node["digest"].alias("digest"), node["item"].alias("item"),
            F.concat(
                F.array_compact(F.array(*(_siblings(at, number) for number in range(LEVELS)))), "path"
            ).alias("path"),
        ))
        above = blocks.join(above.drop("digest", "item"), ["tree", "block"]).select(
            "tree", *passed, F.inline(members).alias("block", "digest", "item", "path")
        )
    return above.drop("block")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings on its ``path`` lead to."""
    return F.aggregate(
        path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256)
    )


def audit(
    docs: DataFrame, current: str = "current", fields: tuple[str, ...] = FIELDS,
    text: str = "text", doc_id: str = "doc_id", lang: str = "lang",
) -> DataFrame:
    """The manifest of ``docs``, and which of them still match it with the text they have now.

    ``current`` holds that text, ``text`` the one the manifest is made of.
    Returns ``doc_id``, ``leaf``, ``subroot`` (of the language), ``root``,
    ``proof_sha256`` (digest of all siblings), ``folded_root`` (from the current
    text and the siblings) and ``verified``.

    Every row is a leaf, repeated rows too; leaves with the same id follow each
    other by digest, and a null id comes first.  Null languages have a tree of
    their own, the first.  There is one row a language on the way to the root.
    Nulls differ from empty values.
    """
    now = [F.col(current if field == text else field) for field in fields]
    nodes = _placed(docs.select(
        # No null in keys; texts sort as before, after the null.
        F.coalesce(F.concat(F.lit("="), F.col(lang)), F.lit("")).alias("tree"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(LOWEST_ID)).alias("id"),
        digest(*map(F.col, fields)).alias("digest"),
        F.struct(F.col(doc_id).alias("doc_id"), digest(*now).alias("now")).alias("item"),
    ))
    passes, subroots = _reduced(nodes)
    by_name = Window.orderBy("tree")
    root_passes, root = _reduced(subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(by_name) - 1).cast("long").alias("slot"),
        F.count("*").over(Window.partitionBy()).alias("size"), "digest", F.col("tree").alias("item"),
    ))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    tops = _with_paths(root_passes, root.select("tree", F.col("digest").alias("root"), no_path.alias("path")))
    proofs = _with_paths(
        passes, tops.select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    )
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return proofs.select(
        F.col("item.doc_id").alias(doc_id), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("item.now"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
