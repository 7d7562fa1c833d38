"""Find and shorten periodic runs: passages that say the same words again and again.

A run is a stretch of words that repeats with a period and goes on for at least
four periods.  Suffixes of a text are sorted, and classes of suffixes are united
in the order of their longest common prefixes, longest first, as Kruskal's
algorithm unites trees.  Each class keeps its positions in order.  When two
classes with a common prefix of L words meet, each two positions that become
neighbours at a distance p of at most L start a stretch of L + p words with
smallest period p.

No run crosses texts, so each text is searched where it lies and nothing is
shuffled.  Most texts say no five words twice and need no suffix array.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
#: Every run has two places a period apart that share at least this many words.
MIN_SHARED = MIN_WORDS - 1
ROWS = 256


def says_twice(words: np.ndarray) -> bool:
    """Whether ``MIN_SHARED`` successive words may occur twice; never wrong when it says no."""
    count = len(words) - MIN_SHARED + 1
    if count < 2:
        return False
    mixed = np.zeros(count, np.uint64)
    for i in range(MIN_SHARED):
        mixed = (mixed + words[i:i + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``words`` in suffix order, and the common prefix of each suffix with the next.

    Ranks by the first 1, 2, 4, ... words; common prefixes are read off the same
    ranks, longest power of two first.
    """
    size = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max() < size - 1:
        width = 1 << (len(ranks) - 1)
        pairs = (ranks[-1] + 1) * (size + 1)
        pairs[:size - width] += ranks[-1][width:] + 1
        ranks.append(np.unique(pairs, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    shared = np.zeros(size - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = order[:-1] + shared, order[1:] + shared
        # Ranks of the last words of a text count its end, so only whole widths compare.
        inside = np.flatnonzero(np.maximum(a, b) + (1 << level) <= size)
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        shared[same] += 1 << level
    return order, shared


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in a text of numbered words, by start and period."""
    if not says_twice(words):
        return []
    order, shared = suffix_order(words)
    edges = np.flatnonzero(shared >= MIN_SHARED)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    runs = []
    for a, b, common in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        large, small = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        last = -1
        for i, place in enumerate(small):
            at = bisect_left(large, place)
            after = small[i + 1] if i + 1 < len(small) else len(words)
            # Neighbours within the small class have met before.
            if at and large[at - 1] > last:
                runs.append((large[at - 1], place - large[at - 1], common))
            if at < len(large) and large[at] < after:
                runs.append((place, large[at] - place, common))
            last = place
        for place in small:
            insort(large, place)
            classes[place] = large
    return sorted(
        (start, common + period, period) for start, period, common in runs
        if common + period >= max(MIN_WORDS, MIN_PERIODS * period)
        and (start == 0 or words[start - 1] != words[start - 1 + period])
    )


def shorten_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``shortened``, the text with each run cut to its first period.

    ``runs`` lists ``start``, ``length`` and ``period`` in words, which are
    separated by ASCII blanks; ``shortened`` joins the words that are left by one
    space.  Columns of these names are replaced.  A null text has no words.
    """
    rows = docs.drop("runs", "shortened")
    kind = "array<struct<start:bigint,length:bigint,period:bigint>>"
    schema = rows.select(
        "*", F.array().cast(kind).alias("runs"), F.lit("").alias("shortened")
    ).schema
    names = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, ROWS):
                part = batch.slice(offset, ROWS)
                found, texts = [], []
                for value in part.column(text):
                    words = (value.as_py() or "").encode().split()
                    numbers: dict[bytes, int] = {}
                    runs = find_runs(np.fromiter(
                        (numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words)
                    ))
                    if runs:
                        change = np.zeros(len(words) + 1, np.int64)
                        for start, length, period in runs:
                            change[start + period] += 1
                            change[start + length] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                    found.append([dict(zip(names, one)) for one in runs])
                    texts.append(b" ".join(words).decode())
                lists = pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in names])))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists, pa.array(texts, pa.string())],
                    [*part.schema.names, "runs", "shortened"],
                )

    return rows.mapInArrow(run, schema)


def digest_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest one, and digests of all runs and of the shortened text."""
    # The longest run; of equal ones the first, then the one with the smallest period.
    rank = lambda run: F.struct(-run["length"], run["start"], run["period"], run["length"].alias("words"))
    longest = F.array_min(F.transform("runs", rank))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", *(run[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n")
    ))
    return shorten_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start",
        F.col("longest.words").alias("length"), "longest.period",
        F.expr("1000 * longest.words div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("shortened", 256).alias("collapsed_sha256"),
    )
