"""Toxicity by a subsequence string kernel, a support vector machine and Nyström landmarks.

Two words are as similar as the letter triples they share, in order but with
gaps: ``loser``, ``lo-ser``, ``looser`` and ``l o s e r`` have most triples in
common.  A triple may span up to five places, and each skipped place lowers its
weight.  The machine learns from the words of labelled sentences, compared with
a few landmark words.  Since the triples are finitely many, the landmarks'
weights fold into one table of triples, and a text is scored by looking up its
triples.  The two most toxic words of a text decide how toxic it is: most insults
do not come alone, and a single odd word of a clean text may look like one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm.labels import held_out, labelled_sample
from skyrank.llm.tables import read_table

#: Most labelled texts to learn from, clean and toxic; and most of their words, those in most
#: sentences first.  Nearly all others occur once.
SAMPLE = (6000, 2000)
TRAINING_WORDS = 20_000
LANDMARKS = 512
THRESHOLD = 0.5
GAP_DECAY = 0.6
#: Value of a word that a text does not have.
NO_WORD = -3.0
#: Places of the second and third letter after the first.
TRIPLES = [(j, k) for k in range(2, 5) for j in range(1, k)]
LETTER_BITS = 6
#: Code points processed at once.
CHUNK = 1 << 20

#: Single letters set apart by blanks or marks, as in "l o s e r".
SPACED = r"(?:\b\pL[ .*_\-]+){3,}\pL\b"
SPACED_PYTHON = re.compile(r"(?:\b[^\W\d_][ .*_\-]+){3,}[^\W\d_]\b")
#: Marks between two letters, as in "lo-ser" or "lo*ser".
INNER_MARKS = r"(\pL)[.*_\-'’]+(\pL)"


def _letters() -> np.ndarray:
    """Code point to a number below 64: 0 for what ends a word, a to z, then all other letters."""
    out = np.zeros(0x10000, np.uint32)
    for code in range(len(out)):
        letter = chr(code)
        if letter.isalpha():
            own = "a" <= letter <= "z"
            out[code] = 1 + code - ord("a") if own else 27 + code % 37
    return out


LETTERS = _letters()


def plain_texts(texts: pa.Array) -> pa.Array:
    """Lower case, null as empty, letters joined that blanks or marks set apart."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    spaced = pc.match_substring_regex(texts, SPACED)
    if pc.any(spaced).as_py():
        join = lambda found: re.sub(r"[ .*_\-]+", "", found.group())
        texts = pa.array(
            [SPACED_PYTHON.sub(join, t) if s else t
             for t, s in zip(texts.to_pylist(), spaced.to_pylist())],
            pa.string(),
        )
    return pc.replace_substring_regex(texts, INNER_MARKS, r"\1\2")


def word_values(codes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in ``codes`` (letters; 0 between words) and its value by ``table``.

    ``codes`` begins and ends with 0; a word's triples take in the 0 at its ends.
    """
    codes = np.concatenate([codes, np.zeros(4, np.uint32)])
    n = len(codes) - 4
    zeros = np.flatnonzero(codes == 0)
    after = zeros[np.searchsorted(zeros, np.arange(n), side="right")] - np.arange(n)
    total = np.zeros(n, np.float32)
    for j, k in TRIPLES:
        first, second, third = codes[:n], codes[j:n + j], codes[k:n + k]
        triple = (first << (2 * LETTER_BITS)) | (second << LETTER_BITS) | third
        total += np.where(k <= after, table[triple] * np.float32(GAP_DECAY ** (k - 2)), 0)
    starts = np.flatnonzero((codes[:n] == 0) & (codes[1:n + 1] != 0))
    if not len(starts):
        return starts, np.zeros(0, np.float32)
    return starts, np.add.reduceat(total, starts) / np.sqrt(after[starts] + 1)


def triple_table(word: np.ndarray) -> np.ndarray:
    """The triples of one word with their weights: its image in feature space."""
    table = np.zeros(1 << (3 * LETTER_BITS), np.float32)
    codes = np.concatenate([[0], word, [0]]).astype(np.int64)
    for start in range(len(codes)):
        for j, k in TRIPLES:
            if start + k < len(codes):
                a, b, c = codes[start], codes[start + j], codes[start + k]
                triple = (a << (2 * LETTER_BITS)) | (b << LETTER_BITS) | c
                table[triple] += GAP_DECAY ** (k - 2)
    return table / np.sqrt(len(word) + 2)


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter numbers of all texts, each set between zeros, and where each text starts."""
    points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    return LETTERS[np.minimum(points, len(LETTERS) - 1)], starts


@dataclass
class ToxicWords:
    """The folded kernel machine, and what turns the values of a text's top words into a chance."""

    table: np.ndarray
    slopes: tuple[float, float] = (1.0, 0.0)
    offset: float = 0.0

    @classmethod
    def fit(cls, words: list[str], toxic: np.ndarray, clean: np.ndarray) -> ToxicWords:
        """Learn from words and the numbers of toxic and of clean sentences that hold them."""
        codes, starts = letters_of(words)
        ends = np.append(starts[1:], len(codes) - 1)
        # Half of the landmarks are the words most typical of toxic sentences, half are others.
        expected = (toxic + clean) * (toxic.sum() / max(toxic.sum() + clean.sum(), 1))
        order = np.argsort((expected - toxic) / np.sqrt(expected + 0.5), kind="stable")
        rest = order[LANDMARKS // 2:]
        spread = rest[:: max(1, len(rest) // (LANDMARKS // 2))][: LANDMARKS // 2]
        landmarks = np.concatenate([order[: LANDMARKS // 2], spread])
        table_of = lambda i: triple_table(codes[starts[i] + 1:ends[i]])
        kernel = np.stack([word_values(codes, table_of(i))[1] for i in landmarks], 1).astype(float)
        # Nyström: features in which the landmarks' own products are exact.
        values, axes = np.linalg.eigh(kernel[landmarks])
        root = axes / np.sqrt(np.maximum(values, 1e-3 * values.max()))
        weights = _svm(kernel @ root, toxic.astype(float), clean.astype(float))
        per_landmark = root @ weights[:-1]
        table = sum(w * table_of(i) for w, i in zip(per_landmark, landmarks)).astype(np.float32)
        return cls(table)

    def values(self, texts: pa.Array) -> np.ndarray:
        """Values of the two most toxic words of each text.

        A word said twice counts twice, and so does the only word of a text.
        """
        out, group, size = [], [], 0
        for text in plain_texts(texts).to_pylist():
            group.append(text)
            size += len(text)
            if size > CHUNK:
                out.append(self._values(group))
                group, size = [], 0
        return np.concatenate([*out, self._values(group)])

    def _values(self, texts: list[str]) -> np.ndarray:
        codes, starts = letters_of(texts)
        words, values = word_values(codes, self.table)
        owners = np.searchsorted(starts, words, side="right") - 1
        out = np.full((len(texts), 2), NO_WORD)
        np.maximum.at(out[:, 0], owners, values)
        top = np.flatnonzero(values >= out[owners, 0])
        first = top[np.diff(owners[top], prepend=-1) > 0]
        np.maximum.at(out[:, 1], np.delete(owners, first), np.delete(values, first))
        alone = np.bincount(owners, minlength=len(texts)) == 1
        out[alone, 1] = out[alone, 0]
        return out

    def chances(self, texts: pa.Array) -> np.ndarray:
        power = np.clip(self.values(texts) @ np.array(self.slopes) + self.offset, -30, 30)
        return 1 / (1 + np.exp(-power))


def _svm(x: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss by Newton steps; each row may bear both labels.

    Sentences of toxic texts are mostly harmless, so words found on both sides
    must count as harmless: each side is scaled to one sum, the clean one to half as much again.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    positive = positive / max(positive.sum(), 1) * len(x)
    negative = 1.5 * negative / max(negative.sum(), 1) * len(x)
    weights = np.zeros(x.shape[1])
    weights[-1] = -1
    ridge = 1e-2 * np.eye(x.shape[1])
    for _ in range(30):
        value = x @ weights
        up, down = positive * (value < 1), negative * (value > -1)
        new = np.linalg.solve((x * (up + down)[:, None]).T @ x + ridge, x.T @ (up - down))
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = 0.5 * (weights + new)
    return weights


def _calibrate(model: ToxicWords, values: np.ndarray, labels: np.ndarray) -> ToxicWords:
    """Logistic regression of the label on a text's values, by Newton steps."""
    x = np.hstack([values, np.ones((len(values), 1))])
    weights = np.array([*model.slopes, model.offset])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - 0.1 * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(3)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return ToxicWords(model.table, tuple(weights[:2].tolist()), float(weights[2]))


def fit_toxicity(sample: DataFrame) -> ToxicWords:
    """Fit on a bounded sample of texts with columns ``text`` and ``label``.

    Every sentence bears the label of its text.  With nothing to learn from, no text is toxic.
    """

    def sentence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, labels = [], []
            for text, label in zip(plain_texts(batch["text"]).to_pylist(),
                                   batch["label"].to_pylist()):
                for sentence in re.split(r"[.!?\n]+", text):
                    found = set(re.findall(r"[^\W\d_]+", sentence))
                    words += found
                    labels += [label] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(labels, pa.int32())], ["word", "label"]
            )

    counts = (
        sample.mapInArrow(sentence_words, "word string, label int")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .orderBy(F.greatest(F.col("toxic") * 3, "clean").desc(), "word")
        .limit(TRAINING_WORDS)
        .toPandas()
    )
    if counts.empty:
        return ToxicWords(np.zeros(1 << (3 * LETTER_BITS), np.float32), (0.0, 0.0), -30.0)
    model = ToxicWords.fit(
        counts["word"].tolist(), counts["toxic"].to_numpy(), counts["clean"].to_numpy()
    )

    def text_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, model.values(batch["text"]).T.copy()), batch["label"]],
                ["first", "second", "label"],
            )

    rows = sample.mapInArrow(text_values, "first double, second double, label int").toPandas()
    return _calibrate(model, rows[["first", "second"]].to_numpy(), rows["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicWords, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance that a text is toxic; replaces a column of that name.

    Whole texts are scored, equal texts alike.  Null counts as empty; a text without words
    scores near 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("score")
    schema = rows.select("*", F.lit(0.0).alias("score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(shared.value.chances(batch.column(text)).astype(float))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, found], [*batch.schema.names, "score"]
            )

    return rows.mapInArrow(score, schema)


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", SAMPLE))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
