"""Remove long byte strings that a corpus holds more than once.

The corpus is parsed into phrases at rolling-hash triggers, places that the text
itself decides, so equal passages have equal phrases.  Each string of 200 bytes
is led by one trigger well inside it, and a phrase is all that the strings led
by its trigger cover.  The dictionary holds every phrase once, however often it
occurs; phrases that occur twice are repeated as a whole.

What else is repeated lies at the ends of passages.  There, dictionary phrases
with a common core are sorted twice: by the bytes leading up to their trigger,
and by those that follow.  A string is a piece of each, so the two orders together
give the order of all strings, in which equal ones are neighbours.  Bytes are
compared, not hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm.tables import read_table, stored, with_groups

LENGTH = 200
#: The trigger of a string is the smallest rolling hash among SPAN places from MARGIN on.
MARGIN = 32
SPAN = 136
HASHED = 8
#: Bytes before and after a trigger within which all strings lie that it can lead.
OUTER = (MARGIN + SPAN - 1, LENGTH - MARGIN)
#: Those that begin at least this far ahead of it all hold LEFT, the others RIGHT.
HALF = LENGTH // 2
LEFT = (HALF, LENGTH - OUTER[0])
RIGHT = (MARGIN, HALF)
#: A trigger's place among those compared with it takes so many bits; longer texts go in parts.
PLACE_BITS = 24
BATCH_ROWS = 1 << 18
#: Bytes of a phrase, and how many of them lie before its trigger.
PHRASE, BEFORE = sum(OUTER), OUTER[0]
#: Phrases sorted at once, handed on at once, and the most that may have a common core.  Larger
#: groups are split by longer cores.
SORTED_ROWS = 1 << 15
PHRASE_ROWS = 1 << 12
GROUP = 1 << 15

_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, as many as the longest text needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            steps = [np.full(size, base, np.uint64) for base in (_ODD, pow(_ODD, -1, 2**64))]
            for step in steps:
                step[0] = 1
            cls.up, cls.down = (np.multiply.accumulate(step) for step in steps)
        return cls.up, cls.down


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Parsed:
    """A text of at least LENGTH bytes with its triggers."""

    def __init__(self, data: bytes):
        self.size = len(data)
        self.up, down = _Powers.upto(self.size + 1)
        terms = _BYTES[np.frombuffer(data, np.uint8)] * down[:self.size]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        count, part = self.size - LENGTH + 1, 1 << (PLACE_BITS - 1)
        #: The trigger that leads the string at each place.
        self.leads = np.concatenate([
            self._leads(start, min(start + part, count)) for start in range(0, count, part)
        ])

    def _leads(self, start: int, end: int) -> np.ndarray:
        """The triggers of the strings that begin from ``start`` to before ``end``."""
        places = np.arange(start + MARGIN, end + MARGIN + SPAN - 1)
        rolling = self.hashes(places, places + HASHED)
        # The low bits hold the place, falling, so that the last of equal hashes is the smallest.
        mask = (1 << PLACE_BITS) - 1
        keys = (rolling >> np.uint64(PLACE_BITS)) << np.uint64(PLACE_BITS)
        keys |= (mask - (places - places[0])).astype(np.uint64)
        least = _sliding_min(keys, SPAN)
        return places[0] + mask - (least & np.uint64(mask)).astype(np.int64)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.up[start])

    def triggers(self) -> np.ndarray:
        return self.leads[np.flatnonzero(np.diff(self.leads, prepend=-1))]

    def around(self, places: np.ndarray, reach: tuple[int, int]) -> np.ndarray:
        """Hashes of the bytes around places, cut off at the ends of the text."""
        start = np.maximum(places - reach[0], 0)
        end = np.minimum(places + reach[1], self.size)
        cut = (places - start) * 1024 + end - places
        return _mix(self.hashes(start, end) + cut.astype(np.uint64))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    rows = -(-len(values) // width)
    blocks = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _long(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _batched(
    rows: Iterator[list[np.ndarray]], names: list[str], most: int = BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for columns in rows:
        held.append(columns)
        size += len(columns[0])
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)


def _side_keys(text: Parsed, at: np.ndarray) -> np.ndarray:
    """Hashes of what is left and right of each trigger; the last bit tells the side."""
    left = text.around(at, LEFT) & ~np.uint64(1)
    return _long(np.concatenate([left, text.around(at, RIGHT) | np.uint64(1)]))


def _triggers(texts: DataFrame, whole: bool) -> DataFrame:
    """Both ``side`` keys of every trigger; with ``whole`` also its id, place and ``outer`` hash."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for doc, data in zip(batch["id"].to_pylist(), batch["data"]):
                text = Parsed(data.as_py())
                at = text.triggers()
                rest = [np.full(2 * len(at), doc), np.tile(at, 2),
                        np.tile(_long(text.around(at, OUTER)), 2)] if whole else []
                yield [_side_keys(text, at), *rest]

    names = ["side", "id", "place", "outer"] if whole else ["side"]
    return texts.mapInArrow(
        lambda batches: _batched(rows(batches), names), ", ".join(f"{n} long" for n in names)
    )


def _phrases(texts: DataFrame) -> DataFrame:
    """The phrases at the triggers ``left`` and ``right`` of each text, once for each side.

    ``low`` and ``high`` bound how far ahead of the trigger the strings in question
    begin; ``least`` and ``most`` how far any string of the text can.  Beyond the
    ends of the text a phrase is filled up with zeros.
    """
    names = ["id", "place", "low", "high", "least", "most", "phrase"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for doc, data, *sides in zip(batch["id"].to_pylist(), batch["data"],
                                         batch["left"].to_pylist(), batch["right"].to_pylist()):
                data = data.as_py()
                padded = memoryview(bytes(BEFORE) + data + bytes(PHRASE))
                places = np.array(sides[0] + sides[1], np.int64)
                far = np.arange(len(places)) < len(sides[0])
                phrases = [padded[at:at + PHRASE].tobytes() for at in places.tolist()]
                yield [
                    np.full(len(places), doc), places, np.where(far, HALF, MARGIN),
                    np.where(far, BEFORE + 1, HALF), places + LENGTH - len(data), places,
                    np.array(phrases, object),
                ]

    return texts.mapInArrow(
        lambda batches: _batched(rows(batches), names, PHRASE_ROWS),
        ", ".join(f"{n} long" for n in names[:-1]) + ", phrase binary",
    )


def _classes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of equally long byte rows, and how many bytes each shares with the one before it."""
    if not rows.shape[1]:
        return np.arange(len(rows)), np.zeros(len(rows), np.int64)
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
    ranked = rows[order]
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = ranked[1:] != ranked[:-1]
    shared = differs.argmax(axis=1)
    shared[0] = 0
    return order, shared


def repeated_strings(
    phrases: np.ndarray, least: np.ndarray, most: np.ndarray, low: int, high: int
) -> np.ndarray:
    """Whether the string that begins ``low``, ``low + 1``, ... before ``high`` bytes ahead of each
    trigger is also in another of the ``phrases``."""
    middle = BEFORE + LENGTH + 1 - high
    back, behind = _classes(phrases[:, middle - LENGTH:middle][:, ::-1])
    ahead, following = _classes(phrases[:, middle:BEFORE + LENGTH - low])
    out = np.zeros((len(phrases), high - low), bool)
    before, after = np.empty(len(phrases), np.int64), np.empty(len(phrases), np.int64)
    for start in range(low, high):
        before[back] = np.cumsum(behind < LENGTH + 1 - high + start)
        after[ahead] = np.cumsum(following < high - 1 - start)
        inside = np.flatnonzero((least <= start) & (start <= most))
        place = before[inside] * (len(phrases) + 1) + after[inside]
        order = np.argsort(place)
        equal = np.diff(place[order]) == 0
        out[inside[order[1:][equal]], start - low] = True
        out[inside[order[:-1][equal]], start - low] = True
    return out


def _sorted_spans(phrases: DataFrame) -> DataFrame:
    """``id, start, end`` of what the phrases share with others of the same ``core``."""
    names = ["id", "start", "end"]

    def spans(table: pa.Table) -> pa.RecordBatch:
        column = lambda name: table[name].to_numpy()
        low, found = column("low"), []
        text = np.frombuffer(b"".join(table["phrase"].to_pylist()), np.uint8).reshape(-1, PHRASE)
        for first, last in set(zip(low.tolist(), column("high").tolist())):
            mine = np.flatnonzero((low == first) & (column("high") == last))
            again = repeated_strings(
                text[mine], column("least")[mine], column("most")[mine], first, last
            )
            edges = np.diff(again.astype(np.int8), axis=1, prepend=0, append=0)
            (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            at = column("place")[mine[row]]
            found.append([column("id")[mine[row]], at - first - end + 1, at - first - begin + LENGTH])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            if len(held) >= SORTED_ROWS:
                # The last core may go on in the next batch.
                cores = held["core"].to_numpy()
                done = int(np.searchsorted(cores, cores[-1]))
                if done:
                    yield spans(held.slice(0, done))
                    held = held.slice(done)
        if held is not None and len(held):
            yield spans(held)

    return phrases.repartition("core").sortWithinPartitions("core").mapInArrow(
        run, "id long, start long, end long"
    )


def _shared_spans(phrases: DataFrame) -> DataFrame:
    """``id, start, end`` of the strings that different phrases share."""
    core = F.substring("phrase", BEFORE + 1 - F.col("low"), LENGTH + 1 - F.col("high") + F.col("low"))
    found = []
    while True:
        phrases = stored(
            phrases.where("least < high and low <= most")
            .withColumn("core", F.xxhash64("low", "high", core)), "phrases",
        )
        sizes = phrases.groupBy("core").count()
        large = stored(sizes.where(F.col("count") > GROUP).select("core"), "large")
        found.append(_sorted_spans(
            phrases.join(sizes.where(F.col("count").between(2, GROUP)).select("core"), "core")
        ))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found)
        phrases = phrases.join(large, "core").drop("core")
        # A core as long as a string is one, and all that have it repeat it.
        found.append(phrases.where("high - low = 1").select(
            "id", (F.col("place") - F.col("low")).alias("start"),
            (F.col("place") - F.col("low") + LENGTH).alias("end"),
        ))
        middle = F.expr("(low + high) div 2")
        halves = F.array(
            F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high"))
        )
        phrases = phrases.where("high - low > 1").withColumn("half", F.explode(halves)).select(
            "id", "place", "half.*", "least", "most", "phrase"
        )


def repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``id, start, end`` of byte ranges that repeated strings cover; ranges may overlap."""
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").cast("binary").alias("data")
    ).where(f"id is not null and octet_length(data) >= {LENGTH}")
    common = _triggers(texts, False).groupBy("side").count().where("count > 1").drop("count")
    found = stored(with_groups(_triggers(texts, True), common, "side"), "triggers")

    place = F.struct("id", "place")
    kinds = stored(
        found.groupBy("side", "outer").agg(F.min(place).alias("first"), F.count("*").alias("n")),
        "surroundings",
    )
    equal = found.join(kinds.where("n > 1").select("side", "outer"), ["side", "outer"])
    # Of equal surroundings one stands for all when they are compared with others.
    mixed = kinds.groupBy("side").count().where("count > 1").drop("count")
    on = lambda bit: F.collect_set(F.when(F.col("side").bitwiseAND(1) == bit, F.col("place")))
    open_places = (
        kinds.join(mixed, "side").select("side", "first.*")
        .groupBy("id").agg(on(0).alias("left"), on(1).alias("right"))
    )
    shared = _shared_spans(_phrases(texts.join(open_places.hint("merge"), "id")))
    return equal.select(
        "id", F.greatest(F.col("place") - OUTER[0], F.lit(0)).alias("start"),
        (F.col("place") + OUTER[1]).alias("end"),
    ).unionByName(shared)


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the bytes that lie in a 200-byte string found twice in the corpus.

    Adds ``kept`` (binary: the rest may cut a character), ``n_bytes`` and
    ``removed``, the maximal runs taken out; columns of these names are
    replaced.  All copies of a string go.  A null text counts as empty.  Rows
    that repeat an id must repeat its text; they are copies of each other.  A
    row with a null id keeps its text.
    """
    spans = repeated_spans(docs, text, doc_id)
    spans = stored(
        # Start and length in one number: no range is as long as 1024 bytes.
        spans.select("id", (F.shiftleft("start", 10) + F.col("end") - F.col("start")).alias("span"))
        .groupBy("id").agg(F.collect_set("span").alias("spans")), "spans",
    )
    names = [c for c in docs.columns if c not in ("kept", "n_bytes", "removed")]
    rows = docs.select(*names, F.col(doc_id).cast("long").alias("_id")).join(
        spans.withColumnRenamed("id", "_id").hint("merge"), "_id", "left"
    ).select(*names, "spans")
    runs = "array<struct<start:bigint,end:bigint>>"
    schema = rows.select(
        *names, F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("n_bytes"),
        F.array().cast(runs).alias("removed"),
    ).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for value, found in zip(batch[text].to_pylist(), batch["spans"]):
                data = (value or "").encode()
                runs = []
                if found.is_valid:
                    spans = found.values.to_numpy()
                    starts = spans >> 10
                    ends = starts + (spans & 1023)
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.minimum(ends, len(data)), -1)
                    gone = np.cumsum(change)[:-1] > 0
                    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                    runs = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                    kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                else:
                    kept.append(data)
                sizes.append(len(data))
                removed.append(runs)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, kind)],
                [*names, "kept", "n_bytes", "removed"],
            )

    return rows.mapInArrow(cut, schema)


def run_remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    length = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"]
    )
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
