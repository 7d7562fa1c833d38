"""Near-duplicate classes by Order MinHash and banded alignment.

Texts are sequences of five-word shingles, each labelled with how often it has
occurred before.  A sketch takes the few labelled shingles with the smallest
hash values and keeps them in the order of the text, so it also tells texts
apart that hold the same shingles in another order.  Texts that agree in one of
several sketches are candidates.  An alignment decides: two texts are near
duplicates if the shingles they share in the same order are at least 0.8 of all
their shingles.  Classes are the connected components of such pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm.components import connected_components
from skyrank.llm.tables import finished, read_table, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingles in a sketch, and sketches of a text.  At a similarity of 0.8 a sketch agrees
#: in about two of three cases, so a pair misses all twelve about once in 400,000.
SKETCH_SIZE = 2
SKETCHES = 12
ROWS = 1024
#: Members of a bucket that are centres in its first turn; every turn takes so many times more.
TURN = 8
#: Members of a bucket that meet its centres in one task.
BLOCK = 1000
#: 64-bit numbers in a text's parities.
PARITIES = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


SEEDS = _mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * _MIX)


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of the words of each text; words are runs of letters and digits in lower case."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    texts = pc.utf8_trim_whitespace(pc.replace_substring_regex(texts, r"[^\pL\pN]+", " "))
    words = pc.utf8_split_whitespace(texts)
    coded = pc.list_flatten(words).dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    flat = pd.util.hash_array(names.astype(object), categorize=False)[coded.indices.to_numpy()]
    # Splitting an empty text gives one empty word.
    empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(words).to_numpy())
    parts = np.split(flat, ends[:-1]) if len(ends) else []
    return [part[:0] if none else part for part, none in zip(parts, empty)]


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the occurrence-labelled shingles in text order; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = _mix(out * _MIX + words[i:i + count] + np.uint64(width))
    order = np.argsort(out, kind="stable")
    ranked = out[order]
    again = np.concatenate([[False], ranked[1:] == ranked[:-1]])
    if again.any():
        place = np.arange(count)
        first = np.maximum.accumulate(np.where(again, 0, place))
        out[order] = ranked + _mix((place - first).astype(np.uint64))
    return out


def order_sketches(labelled: np.ndarray) -> np.ndarray:
    """One number for each sketch: the smallest shingles under its hash function, in text order."""
    hashed = _mix(labelled[None, :] ^ SEEDS[:, None])
    size = min(SKETCH_SIZE, len(labelled))
    if size < len(labelled):
        chosen = np.sort(np.argpartition(hashed, size - 1, axis=1)[:, :size], axis=1)
    else:
        chosen = np.tile(np.arange(size), (SKETCHES, 1))
    out = SEEDS.copy()
    for i in range(size):
        out = _mix(out * _MIX + labelled[chosen[:, i]])
    return out


def parities(labelled: np.ndarray) -> np.ndarray:
    """For each value of the low bits, whether an odd number of shingles has it.

    Every shingle that only one of two texts holds changes one bit, so the texts
    differ in at least as many shingles as their parities differ in bits.
    """
    bits = np.bincount((labelled % np.uint64(64 * PARITIES)).astype(np.int64), minlength=64 * PARITIES)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that an alignment within a band matches, as a share of all; 0 if below 0.8 for sure.

    Labelled shingles are unique within a text, so the best alignment is the
    longest increasing run of matched places.  With a similarity of 0.8 no match
    lies further from the diagonal than the shingles left over, which bounds the
    band without loss.
    """
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return float(total == 0)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = total * (1 - SIMILARITY) / (1 + SIMILARITY)
    close = np.abs(at_a - at_b) <= band + 1e-9
    at_a, at_b = at_a[close], at_b[close]
    if len(at_a) < SIMILARITY * (total - len(at_a)):
        return 0.0
    places = at_b[np.argsort(at_a)]
    if (np.diff(places) > 0).all():
        matched = len(places)
    else:
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        matched = len(ends)
    return matched / (total - matched)


def _sketched(docs: DataFrame) -> DataFrame:
    """Each row's word-sequence digest ``same``, sketches, shingle count and parities, for ``id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                same, sketches, lengths, bits = [], [], [], []
                for words in word_hashes(part["text"]):
                    own = words * (np.arange(len(words), dtype=np.uint64) * _MIX + np.uint64(1))
                    low, high = _mix(own).sum(dtype=np.uint64), _mix(own + _MIX).sum(dtype=np.uint64)
                    same.append(f"{low:x}.{high:x}.{len(words)}")
                    labelled = shingles(words)
                    found = order_sketches(labelled) if len(words) else words
                    sketches.append(found.astype(np.int64))
                    lengths.append(len(labelled))
                    bits.append(parities(labelled))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(same), pa.array(sketches, pa.list_(pa.int64())),
                     pa.array(lengths, pa.int64()), pa.array(bits, pa.list_(pa.int64()))],
                    ["id", "same", "sketches", "length", "bits"],
                )

    return docs.mapInArrow(run, "id long, same string, sketches array<long>, length long, bits array<long>")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                keep = []
                centres = part["b"].to_pylist()
                for i, words in enumerate(word_hashes(part["text_a"])):
                    if centres[i] != last:
                        last = centres[i]
                        other = shingles(word_hashes(part["text_b"].slice(i, 1))[0])
                    keep.append(aligned_similarity(shingles(words), other) >= SIMILARITY)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")
    )


def _open_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``members`` of buckets that hold several classes, each with the ``root`` of its class.

    ``n`` is the size of the bucket, and ``main`` tells the members of its largest class.
    """
    members = (
        members.select("sketch", "first").join(roots, F.col("first") == F.col("node"), "left")
        .select("sketch", "first", F.coalesce("root", "first").alias("root"))
    )
    buckets = (
        members.groupBy("sketch", "root").agg(F.count("*").alias("n"))
        .groupBy("sketch").agg(
            F.sum("n").alias("n"), F.max_by("root", "n").alias("largest"),
            F.count("*").alias("classes"),
        ).where("classes > 1")
    )
    return stored(
        members.join(buckets, "sketch").select(
            "sketch", "first", "root", "n", (F.col("root") == F.col("largest")).alias("main")
        ), "open",
    )


def _turn(members: DataFrame, marks: DataFrame, low: int, high: int) -> DataFrame:
    """Pairs ``a, b`` of different classes in a bucket, one of them among its centres ``low`` to ``high``.

    Two members of the largest class are never apart, so they do not meet.
    Pairs whose lengths or parities, the ``marks``, rule out a similarity of 0.8
    are left out.
    """
    members = members.join(marks, "first").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    centres = (
        members.where(F.pmod(F.xxhash64("first", "sketch"), "n").between(low, high - 1))
        .withColumn("of_main", F.explode(F.expr("if(main, array(false), array(false, true))")))
        .select(
            "sketch", F.col("of_main").alias("main"), F.col("first").alias("centre"),
            F.col("root").alias("centre_root"), F.col("length").alias("centre_length"),
            F.col("bits").alias("centre_bits"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        )
    )
    differing = reduce(add, [
        F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("centre_bits")[i])) for i in range(PARITIES)
    ])
    total = F.col("length") + F.col("centre_length")
    most = total * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (
        members.withColumn("block", F.pmod(F.xxhash64("first"), "blocks"))
        .join(centres, ["sketch", "main", "block"])
        .where(F.col("root") != F.col("centre_root"))
        .where((F.abs(F.col("length") - F.col("centre_length")) <= most) & (differing <= most))
        .select(F.greatest("first", "centre").alias("a"), F.least("first", "centre").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row of ``docs``.

    A class is named by its smallest id, whose document is the one kept.  Texts
    with the same words form one class without an alignment; null counts as
    empty, and all texts without words form one class.  Rows that repeat an id
    share its class.  Rows with a null id form no class: they come back with a
    null ``class_id`` and are kept.

    All texts in a bucket of equal sketches are compared unless they are in one
    class already.  A first pass compares each text with the smallest of its
    centres only, the smallest ids of its buckets, which joins large groups at
    little cost; a second one compares all pairs of text and centre that are
    still apart.  Then the other members of a bucket take turns as centres, a
    few at first and more each time, until all have been.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    classes = finished(docs.sparkSession, lambda: _classes(rows.where("id is not null")), "classes")
    return classes.select(
        F.col("id").alias(doc_id), "class_id", "class_size",
        (F.col("id") == F.col("class_id")).alias("kept"),
    ).unionByName(
        rows.where("id is null").select(
            F.col("id").alias(doc_id), F.lit(None).cast("long").alias("class_id"),
            F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"),
        )
    )


def _classes(known: DataFrame) -> DataFrame:
    """``id``, ``class_id`` and ``class_size`` of all rows of ``known``, which has ``id, text``."""
    sketched = stored(_sketched(known), "sketches")
    firsts = sketched.groupBy("same").agg(
        F.min("id").alias("first"), F.any_value("sketches").alias("sketches")
    )
    keys = firsts.select("first", F.explode("sketches").alias("sketch"))
    centres = keys.groupBy("sketch").agg(F.min("first").alias("centre"), F.count("*").alias("n"))
    pairs = stored(
        keys.join(centres.where("n > 1").drop("n"), "sketch").where("first <> centre")
        .select(F.col("first").alias("a"), F.col("centre").alias("b")).distinct(),
        "pairs",
    )
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # The ids grow with the corpus, so texts and ids always meet by a shuffle.
    texts = stored(known.join(involved.hint("merge"), "id").dropDuplicates(["id"]), "texts")

    nearest = pairs.groupBy("a").agg(F.min("b").alias("b"))
    links = stored(_verified(nearest, texts), "links")
    roots = connected_components(links)
    root_of = lambda name: roots.select(
        F.col("node").alias(name), F.col("root").alias(f"root_{name}")
    )
    apart = (
        pairs.join(nearest, ["a", "b"], "left_anti")
        .join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
        .where("coalesce(root_a, a) <> coalesce(root_b, b)").select("a", "b")
    )
    links = links.unionByName(stored(_verified(apart, texts), "links"))
    roots = connected_components(links)

    # Rows that repeat an id may differ in text; the one compared is any of them.
    marks = sketched.select(F.col("id").alias("first"), "length", "bits").dropDuplicates(["first"])
    members, compared, low, high = keys, pairs, 0, TURN
    while True:
        members = _open_buckets(members, roots)
        if (members.agg(F.max("n")).first()[0] or 0) <= low:
            break
        apart = stored(_turn(members, marks, low, high).join(compared, ["a", "b"], "left_anti"), "pairs")
        compared = compared.unionByName(apart)
        found = stored(_verified(apart, texts), "links")
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = connected_components(links)
        low, high = high, high * TURN

    classes = (
        firsts.select("same", "first").join(roots, F.col("first") == F.col("node"), "left")
        .select("same", F.coalesce("root", "first").alias("class_id"))
    )
    members = sketched.select("id", "same").join(classes, "same").select("id", "class_id")
    sizes = members.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return members.join(sizes, "class_id").select("id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose class keeps another one."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
