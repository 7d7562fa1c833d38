"""Remove the lines that many documents share: menus, footers, notices.

Lines are compared by a key without outer blanks and in lower case, as 128 bits
of hash.  How many documents hold each key is kept in levelled sorted runs:
each batch of documents drops the keys that the runs already know to be common
(a merge anti-join) and adds the counts of the others as a run of its own.
When a level is full, its runs are merged into one of the next level, so a key
is rewritten only as often as there are levels.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm.tables import read_table, stored

MIN_DOCS = 10
MIN_CHARS = 1
BLANKS = " \t\n\x0b\f\r"
#: Batches a table is divided into, and runs that make a level full.
BATCHES = 4
FANOUT = 2
#: Of numbers with a given sum, at most this many reach a share of 1/HOT_KEYS, so the
#: most frequent keys fit a broadcast of 32 bytes each at every size of corpus.
HOT_KEYS = 100_000

KEY = ["key_0", "key_1"]
ROW = ["row_0", "row_1"]


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def _hashes(names: list[str], *values: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(names)]


def _split(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Each row as ``row`` with its ``lines`` and a hash of its id and text to find it by."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(
        F.struct(*docs.columns).alias("row"), F.split(body, "\n").alias("lines"),
        *_hashes(ROW, F.col(doc_id), body),
    )


def _keys(rows: DataFrame, min_chars: int) -> DataFrame:
    """Key and place of every line, the batch of its row, and whether it is the row's first with that key."""
    long_enough = F.filter(
        F.transform(
            F.transform("lines", line_key),
            lambda key, at: F.struct(
                *_hashes(KEY, key), at.alias("at"), (F.char_length(key) >= min_chars).alias("counts")
            ),
        ),
        lambda line: line["counts"],
    )
    ranked = rows.select(*ROW, F.sort_array(long_enough).alias("ranked"))
    before = lambda at, name: F.get("ranked", at - 1)[name]
    return ranked.select(
        *ROW, F.pmod("row_0", F.lit(BATCHES)).alias("batch"),
        F.inline(F.transform("ranked", lambda line, at: F.struct(
            *(line[name].alias(name) for name in (*KEY, "at")),
            ~(reduce(Column.__and__, [line[k].eqNullSafe(before(at, k)) for k in KEY])).alias("first"),
        ))).alias(*KEY, "at", "first"),
    )


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy(KEY).agg(F.sum("n").alias("n"))


def _run(counts: DataFrame) -> DataFrame:
    return stored(counts.sortWithinPartitions(KEY), "line-run")


def add_batch(levels: list[list[DataFrame]], keys: DataFrame, min_docs: int) -> None:
    """Count the documents that hold each of ``keys`` (one row per key and document) into ``levels``.

    Keys that a run knows to be in ``min_docs`` documents need no more counting.
    """
    counts = keys.groupBy(KEY).agg(F.count("*").alias("n"))
    for run in (run for level in levels for run in level):
        counts = counts.join(run.where(F.col("n") >= min_docs).hint("merge"), KEY, "left_anti")
    new = _run(counts)
    for level in levels:
        level.append(new)
        if len(level) < FANOUT:
            return
        new = _run(_merged(level))
        level.clear()
    levels.append([new])


def drop_common_lines(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    min_docs: int = MIN_DOCS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """``docs`` with ``kept``: the text without lines whose key is in at least ``min_docs`` documents.

    Adds ``n_lines`` (before) and ``n_dropped`` too; columns of these names are
    replaced.  Every copy of a common line goes; keys under ``min_chars``
    characters never do.  A null or empty text is one empty line.  A line
    repeated within a document counts once; documents that repeat id and text
    each count.
    """
    docs = docs.drop("kept", "n_lines", "n_dropped")
    rows = _split(docs, text, doc_id)
    keys = stored(_keys(rows, min_chars), "line-keys", "batch")
    levels: list[list[DataFrame]] = []
    for batch in range(BATCHES):
        add_batch(levels, keys.where((F.col("batch") == batch) & F.col("first")), min_docs)
    common = stored(
        _merged([run for level in levels for run in level]).where(F.col("n") >= min_docs), "common-lines"
    )

    held = common.agg(F.sum("n")).first()[0] or 0
    is_hot = F.col("n") * HOT_KEYS >= held
    found = keys.join(F.broadcast(common.where(is_hot)), KEY).unionByName(
        keys.join(common.where(~is_hot).hint("merge"), KEY)
    )
    dropped = found.groupBy(ROW).agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    # The lines between each dropped one and the next, whole slices at a time.
    edges = F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size("lines")))
    kept = F.flatten(F.transform(
        F.arrays_zip(F.slice(edges, 1, F.size("dropped") + 1).alias("last"),
                     F.slice(edges, 2, F.size("dropped") + 1).alias("next")),
        lambda gap: F.slice("lines", gap["last"] + 2, gap["next"] - gap["last"] - 1),
    ))
    return rows.join(dropped.hint("merge"), ROW, "left").select(
        "row",
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("kept"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select("row.*", "kept", "n_lines", "n_dropped")


def run_drop_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document, how many of them are common, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
