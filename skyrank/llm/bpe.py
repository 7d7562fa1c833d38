"""Byte-pair encoding with a memory-mapped transducer for frequent words.

The most frequent words of a corpus are encoded once and compiled into a
minimal acyclic automaton that shares prefixes and suffixes.  Each arc carries
the number of words that sort before those behind it, so that the outputs along
a word's path add up to its place in a table of token ids.  The file is sent to
every executor and memory-mapped, so all its workers share one copy.  Words
outside the lexicon are merged pair by pair, by the ranks of the vocabulary.

The vocabulary file is one of the ``tokenizers`` library, of the kind that
drops white space and marks word ends.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm.tables import read_table, stored
from skyrank.session import work_folder

VOCABULARY = "word_bpe_49k.json"
LEXICON_WORDS = 150_000
#: Words that a worker remembers; beyond this it forgets them all and starts again.
REMEMBERED_WORDS = 400_000
#: Rows in an output batch, which bounds the memory of ids and decoded texts.
ROWS = 512

#: Letters and digits that ``regex`` knows, but not the tables of the ``tokenizers`` library:
#: those newer than Unicode 16.  A range may take in code points that are neither.
NEWER = "".join(
    "-".join(chr(int(end, 16)) for end in part.split("-")) for part in """
    558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd-a7f1 ab6c-ab6d 107bb-107bf
    10940-10959 10ec5-10eee 11b0a 11db0-11df1 1246f-1247f 12550-12686 16ea0-16ed3 16ff2-16ff6
    187f8-187ff 18cd6-18cda 18d09-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1dfff
    1e6c0-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-3fc3f
    """.split()
)
#: Capitals newer than Python's tables, with their small letters.
NEWER_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5,
    0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
    **{capital: capital + 0x20 for capital in range(0x10D50, 0x10D66)},
    **{capital: capital + 0x1B for capital in range(0x16EA0, 0x16EB9)},
}

#: White space as the vocabulary's normaliser knows it.
SPACE = r"[\t-\r \x85\xa0  -     　]+"


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


BYTE_LETTERS = _byte_letters()
#: Above the rank of every merge, and above every id.
NO_RANK = 1 << 30
ID_BITS = 24
NO_ID = (1 << ID_BITS) - 1
#: Longer units, in bytes, are merged one by one.
SHORT = 64


class Vocabulary:
    """Merge ranks, ids and special tokens of a vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.suffix: str = model["end_of_word_suffix"] or ""
        merges = np.array([(self.ids[a], self.ids[b]) for a, b in model["merges"]], np.int64)
        merges = merges.reshape(-1, 2)
        pairs = merges[:, 0] << ID_BITS | merges[:, 1]
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]
        #: The id that each rank makes of its pair.
        self.merged = np.array([self.ids[a + b] for a, b in model["merges"]], np.int64)
        code = lambda suffix: np.array([
            self.ids.get(chr(c) + suffix, NO_ID) for c in range(0x200)
        ])
        self.letters, self.last_letters = code(""), code(self.suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
            if p["type"] == "Split"
        )
        for kind in (r"\p{L}", r"\p{N}"):
            split = split.replace(kind, f"[{kind}--[{NEWER}]]")
        self.units = regex.compile(split, regex.V1)
        self.special_tokens = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None

    def tokens(self) -> list[str]:
        """Each id's token."""
        ids = {**self.ids, **self.special}
        out = [""] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            out[token_id] = token
        return out

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids; NO_RANK where a pair does not merge."""
        pairs = left << ID_BITS | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NO_RANK)

    def merge(self, units: list[str]) -> list[bytes]:
        """Token ids of each unit as 32-bit integers.

        In every unit the leftmost pair of the lowest rank merges, until none
        does.  Units of similar length take their steps together.
        """
        lettered = [
            u if u.isascii() and u.isprintable() else "".join(BYTE_LETTERS[b] for b in u.encode())
            for u in units
        ]
        sizes = np.array([len(u) for u in lettered], np.int64)
        out = [b""] * len(units)
        for width in (8, 16, 32, SHORT):
            chosen = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 8 else 0)))
            for start in range(0, len(chosen), 4096):
                part = chosen[start:start + 4096]
                found = self._merge_rows([lettered[i] for i in part], sizes[part], width)
                for i, ids in zip(part.tolist(), found):
                    out[i] = ids
        for i in np.flatnonzero(sizes > SHORT).tolist():
            out[i] = self._merge_long(lettered[i])
        return out

    def _merge_rows(self, units: list[str], sizes: np.ndarray, width: int) -> list[bytes]:
        text = "".join(u.ljust(width, "\0") for u in units)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, width)
        rows, places = np.arange(len(units)), np.arange(width)
        ids = np.where(places < sizes[:, None], self.letters[codes], NO_ID)
        ids[rows, sizes - 1] = self.last_letters[codes[rows, sizes - 1]]
        ranks = np.full(ids.shape, NO_RANK)
        ranks[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        done = ids.copy()
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            merges = lowest < NO_RANK
            done[rows[~merges]] = ids[~merges]
            rows, ids, ranks, at = rows[merges], ids[merges], ranks[merges], at[merges]
            each, cut = np.arange(len(rows)), at[:, None]
            # Close the gap behind the merged pair, then rank its new neighbours.
            ids[:, :-1] = np.where(places[:-1] <= cut, ids[:, :-1], ids[:, 1:])
            ranks[:, :-1] = np.where(places[:-1] < cut, ranks[:, :-1], ranks[:, 1:])
            ids[:, -1], ranks[:, -1] = NO_ID, NO_RANK
            ids[each, at] = new = self.merged[lowest[merges]]
            ranks[each, at] = self.rank(new, ids[each, at + 1])
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            ranks[inner, before] = self.rank(ids[inner, before], new[inner])
        counts = (done != NO_ID).sum(axis=1).tolist()
        data, step = done.astype(np.int32).tobytes(), 4 * width
        return [data[i * step:i * step + 4 * n] for i, n in enumerate(counts)]

    def _merge_long(self, unit: str) -> bytes:
        """The same for a unit of any length: a queue of pairs over linked letters."""
        codes = np.frombuffer(unit.encode("utf-32-le"), np.uint32)
        ids = self.letters[codes]
        ids[-1] = self.last_letters[codes[-1]]
        ranks = self.rank(ids[:-1], ids[1:])
        waiting = [(r, i) for i, r in enumerate(ranks.tolist()) if r < NO_RANK]
        heapq.heapify(waiting)
        known = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
        ids, count = ids.tolist(), len(ids)
        after, before = [*range(1, count), -1], [-1, *range(count - 1)]
        while waiting:
            rank, at = heapq.heappop(waiting)
            gone = after[at]
            if ids[at] < 0 or gone < 0 or known.get(ids[at] << ID_BITS | ids[gone]) != rank:
                continue
            ids[at], ids[gone] = int(self.merged[rank]), -1
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0:
                    new = known.get(ids[left] << ID_BITS | ids[after[left]])
                    if new is not None:
                        heapq.heappush(waiting, (new, left))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def encode(self, words: list[str]) -> list[bytes]:
        """Token ids of each word without white space, as 32-bit integers."""
        words = [w if w.isascii() else w.translate(NEWER_CAPITALS) for w in words]
        # Most words are one unit; only the others are taken apart.
        parts = {w: self.units.findall(w) for w in words if not w.isalpha()}
        distinct = list({w for w in words if w.isalpha()}.union(*parts.values()))
        ids = dict(zip(distinct, self.merge(distinct)))
        return [
            b"".join(map(ids.__getitem__, parts[w])) if w in parts else ids[w] for w in words
        ]


def normal_words(text: str) -> list[str]:
    """The words of a text between white space, composed and in lower case."""
    if text.isascii():
        text = text.lower()
    else:
        text = unicodedata.normalize("NFC", text)
        # Letter by letter: no special form for a sigma that ends a word.
        text = text.replace("Σ", "σ").lower()
    for separator in "\x1c\x1d\x1e\x1f":
        if separator in text:
            return [w for w in regex.split(SPACE, text) if w]
    return text.split()


class Lexicon:
    """A minimal acyclic transducer from words to token ids, in one file.

    Layout, in 32-bit integers: the counts of arcs, states, words and ids, and
    the first state; the arcs' keys (state and byte), targets and outputs;
    whether a word ends in each state; each word's first id; the ids.
    """

    @staticmethod
    def compile(words: dict[str, bytes]) -> bytes:
        ordered = sorted((w.encode(), ids) for w, ids in words.items())
        known: dict[tuple, int] = {}
        states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
        sizes: list[int] = []

        def close(node: list) -> int:
            """Number of the state equal to ``node``, whose arcs lead to closed states."""
            key = (node[0], tuple(node[1]))
            if key not in known:
                known[key] = len(states)
                states.append(key)
                sizes.append(node[0] + sum(sizes[to] for _, to in node[1]))
            return known[key]

        # The states along the last word stay open until the next word leaves its path.
        path_open, last = [[False, []]], b""
        for word, _ in [*ordered, (b"", None)]:
            shared = len(os.path.commonprefix([word, last]))
            while len(path_open) > shared + 1:
                node = path_open.pop()
                path_open[-1][1].append((last[len(path_open) - 1], close(node)))
            path_open += [[False, []] for _ in word[shared:]]
            if word:
                path_open[-1][0] = True
            last = word
        root = close(path_open[0])

        arcs = []
        for state, (ends, moves) in enumerate(states):
            before = int(ends)
            for byte, to in moves:
                arcs.append((state << 8 | byte, to, before))
                before += sizes[to]
        starts = np.cumsum([0, *(len(ids) // 4 for _, ids in ordered)])
        parts = [
            [len(arcs), len(states), len(ordered), starts[-1], root],
            *np.array(arcs, np.int32).reshape(-1, 3).T, [ends for ends, _ in states], starts,
            np.frombuffer(b"".join(ids for _, ids in ordered), np.int32),
        ]
        return b"".join(np.asarray(part, np.int32).tobytes() for part in parts)

    def __init__(self, path: str):
        data = np.memmap(path, np.int32, mode="r").view(np.ndarray)
        arcs, states, words, ids, self.root = data[:5].tolist()
        cuts = np.cumsum([5, arcs, arcs, arcs, states, words + 1, ids]).tolist()
        (self.keys, self.targets, self.outputs, self.ends, self.starts,
         self.ids) = (data[a:b] for a, b in zip(cuts, cuts[1:]))

    def find(self, words: list[str]) -> list[bytes | None]:
        """Each word's ids as 32-bit integers, or None if it is not in the lexicon."""
        coded = [w.encode() for w in words]
        sizes = np.array([len(w) for w in coded], np.int64)
        first = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(coded), np.uint8).astype(np.int32)
        state, place = np.full(len(words), self.root, np.int32), np.zeros(len(words), np.int64)
        walking = np.arange(len(words)) if len(self.keys) else np.zeros(0, int)
        if not len(self.keys):
            place[:] = -1
        for step in range(sizes.max(initial=0)):
            walking = walking[sizes[walking] > step]
            if not len(walking):
                break
            key = state[walking] << 8 | text[first[walking] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[arc] == key
            place[walking[~there]] = -1
            walking, arc = walking[there], arc[there]
            place[walking] += self.outputs[arc]
            state[walking] = self.targets[arc]
        hit = (place >= 0) & (self.ends[state] == 1)
        at = np.where(hit, place, 0)
        bounds = zip(hit.tolist(), self.starts[at].tolist(), self.starts[at + 1 - ~hit].tolist())
        return [self.ids[a:b].tobytes() if found else None for found, a, b in bounds]


class Encoder(dict):
    """Ids of the words met so far, as bytes; new words come from the lexicon or are merged."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon

    def words(self, text: str | None) -> list[str]:
        """The text's words; a special token is marked by a blank before it."""
        text = text or ""
        if not any(token in text for token in self.vocabulary.special):
            return normal_words(text)
        parts = self.vocabulary.special_tokens.split(text)
        return [
            word for i, part in enumerate(parts)
            for word in ([" " + part] if i % 2 else normal_words(part))
        ]

    def learn(self, words: set[str]) -> None:
        new = list(words - self.keys())
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = list(words)
        for token, token_id in self.vocabulary.special.items():
            self[" " + token] = np.int32(token_id).tobytes()
        new = [w for w in new if w not in self]
        found = self.lexicon.find(new)
        self.update((w, ids) for w, ids in zip(new, found) if ids is not None)
        unseen = [w for w, ids in zip(new, found) if ids is None]
        self.update(zip(unseen, self.vocabulary.encode(unseen)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as 32-bit integers."""
        split = [self.words(text) for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.__getitem__, words)) for words in split]


def frequent_words(docs: DataFrame, text: str, count: int) -> list[str]:
    """The most frequent words of all texts, ``count`` at most, by descending frequency.

    Each task counts its own words before the shuffle.  How many words there are of
    each order of frequency then tells from which one on they number ``count`` at
    most, so no task gathers more.  Words found once are never among them.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "")
            words = pc.list_flatten(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
            table = pc.value_counts(words)
            yield pa.RecordBatch.from_arrays(
                [table.field("values").cast(pa.string()), table.field("counts")], ["word", "n"]
            )

    rows = (
        docs.select(text).mapInArrow(counts, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n"))
        .where("word <> '' and length(word) < 64 and n > 1")
    )
    # Orders of frequency 5% apart: under a thousand at every size of corpus.
    counted = stored(rows.withColumn("order", F.floor(F.log("n") * 20)), "words")
    least, total = None, 0
    for row in sorted(counted.groupBy("order").count().collect(), key=lambda row: -row["order"]):
        total += row["count"]
        if total > count:
            break
        least = row["order"]
    if least is None:
        return []
    frequent = counted.where(F.col("order") >= least).select("word", "n").collect()
    return [row["word"] for row in sorted(frequent, key=lambda row: (-row["n"], row["word"]))]


def share_lexicon(spark: SparkSession, vocabulary: Vocabulary, words: list[str]) -> str:
    """Compile ``words`` and send the file to all executors, later ones too; returns its name."""
    normal = sorted({w for word in words for w in normal_words(word)})
    data = Lexicon.compile(dict(zip(normal, vocabulary.encode(normal))))
    path = spark._jvm.org.apache.hadoop.fs.Path(work_folder(spark, "lexicon"))
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


def encode(
    docs: DataFrame, vocabulary_file: str, text: str = "text", lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text; replaces a column of that name.

    A null text counts as empty and has no ids.  Strings of special tokens
    become those tokens.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    words = frequent_words(docs, text, lexicon_words)
    lexicon = share_lexicon(spark, Vocabulary(spec.value), words)
    rows = docs.drop("ids")
    schema = rows.select("*", F.array().cast("array<int>").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(spec.value), Lexicon(SparkFiles.get(lexicon)))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                found = encoder.encode(part.column(text).to_pylist())
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
                values = pa.Array.from_buffers(
                    pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))]
                )
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(ends), values)],
                    [*part.schema.names, "ids"],
                )

    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the tokens of each row's ids joined by blanks.

    The vocabulary has no decoder of its own, so tokens keep their word-end
    marks.  Null ids count as none and decode to the empty text; a column named
    ``decoded`` is replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        tokens = encoded.sparkSession.sparkContext.broadcast(Vocabulary(file.read()).tokens())
    rows = encoded.drop("decoded")
    schema = rows.select("*", F.lit("").alias("decoded")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(tokens.value, pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                lists = part.column(ids)
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                words = pa.ListArray.from_arrays(ends, known.take(pc.list_flatten(lists)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pc.binary_join(words, " ")], [*part.schema.names, "decoded"]
                )

    return rows.mapInArrow(run, schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_encode_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the decoded text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ids = encode(docs, vocabulary_path()).select("doc_id", "ids")
    return decode(ids, vocabulary_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
