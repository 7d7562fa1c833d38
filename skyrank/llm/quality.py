"""Text quality by nearest-neighbour voting in a latent-semantic space.

Terms describe the form of a text, so they carry over between languages:
trigrams of character shapes, and how often a word follows itself.  The terms
of a bounded sample of labelled texts are weighted by tf-idf and reduced by a
truncated singular value decomposition.  The sample's vectors are broadcast;
every document is compared with all of them by exact cosine products, one block
of documents at a time, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm.labels import held_out, labelled_sample
from skyrank.llm.tables import read_table

#: Most labelled texts to learn from, of quality 0 and of quality 1.
SAMPLE = (1500, 2500)
THRESHOLD = 0.3
RANK = 32
POWER_STEPS = 20
NEIGHBOURS = 7
SHARPNESS = 8
SHAPE_TERMS = 2048
#: Shares of words equal to the word before them at which a text counts as more repetitive.
REPEAT_LEVELS = np.array([0.05, 0.2, 0.5])
TERMS = SHAPE_TERMS + len(REPEAT_LEVELS) + 1
BLOCK = 1024


def _shapes() -> np.ndarray:
    """Byte to shape: letters by case, digits as one; punctuation stands for itself."""
    shape = np.arange(256)
    shape[ord("a"):ord("z") + 1] = ord("a")
    shape[ord("A"):ord("Z") + 1] = ord("A")
    shape[ord("0"):ord("9") + 1] = ord("0")
    shape[128:] = ord("a")
    return shape.astype(np.uint32)


SHAPES = _shapes()


def term_weights(text: str | None) -> np.ndarray:
    """Term frequencies of one text, as square roots of shares; an empty text has one space."""
    text = text or ""
    shape = SHAPES[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    out = np.zeros(TERMS, np.float32)
    if len(shape) > 2:
        trigram = (shape[:-2] * np.uint32(66179) + shape[1:-1] * np.uint32(257) + shape[2:])
        bins = (trigram * np.uint32(2654435761)) >> np.uint32(21)
        out[:SHAPE_TERMS] = np.sqrt(np.bincount(bins, minlength=SHAPE_TERMS) / len(bins))
    words = text.split()
    repeats = sum(map(str.__eq__, words, words[1:])) / max(len(words), 1)
    out[SHAPE_TERMS + np.searchsorted(REPEAT_LEVELS, repeats, side="right")] = 0.5
    return out


@dataclass
class NeighbourVote:
    """Labelled latent vectors and the projection that leads to them."""

    projection: np.ndarray  # terms x rank, with the idf weights in it
    vectors: np.ndarray  # labelled texts x rank, of length 1
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        """With one label only, every score is that label; with no rows it is 0.5."""
        if not len(terms):
            none = np.zeros((0, RANK), np.float32)
            return cls(np.zeros((TERMS, RANK), np.float32), none, none[:, 0])
        idf = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))) + 1
        idf = idf.astype(np.float32)[:, None]
        projection = idf * _main_axes(terms, idf)
        return cls(projection, _unit(terms @ projection), labels.astype(np.float32))

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by similarity."""
        if not len(self.vectors):
            return np.full(len(terms), 0.5)
        cosines = _unit(terms @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(cosines, nearest, 1), 1e-3, 1) ** SHARPNESS
        return np.clip((votes * self.labels[nearest]).sum(1) / votes.sum(1), 0, 1)


def _main_axes(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The first RANK right singular vectors of the weighted terms, as columns.

    Repeated multiplication turns random vectors towards them, which takes a few
    megabytes where a full decomposition takes several copies of the matrix.
    """
    axes = np.random.default_rng(0).standard_normal((len(idf), 2 * RANK), np.float32)
    for _ in range(POWER_STEPS):
        axes, _ = np.linalg.qr(idf * (terms.T @ (terms @ (idf * axes))))
    _, _, turn = np.linalg.svd(terms @ (idf * axes), full_matrices=False)
    return axes @ turn[:RANK].T


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(sample: DataFrame) -> NeighbourVote:
    """Fit on a bounded sample with columns ``text`` and ``label``."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_weights(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.binary()), batch["label"]], ["terms", "label"]
            )

    rows = sample.mapInArrow(terms, "terms binary, label int").toArrow()
    matrix = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float32).reshape(-1, TERMS)
    labels = rows["label"].to_numpy()
    # The same order whatever the order of tasks, so that equal runs give equal scores.
    order = np.lexsort((matrix @ np.arange(TERMS, dtype=np.float32), labels))
    return NeighbourVote.fit(matrix[order], labels[order])


def score_quality(docs: DataFrame, model: NeighbourVote, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for better text; replaces a column of that name.

    Whole texts are scored, equal texts alike.  Null counts as empty, and empty texts are
    scored as well.  Of equally near labelled texts any may vote.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("score")
    schema = rows.select("*", F.lit(0.0).alias("score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                texts = part.column(text).to_pylist()
                found = shared.value.scores(np.stack([term_weights(t) for t in texts]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found.astype(np.float64))],
                    [*part.schema.names, "score"],
                )

    return rows.mapInArrow(score, schema)


def fit_from_tables(spark: SparkSession, sf_dir: str) -> NeighbourVote:
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return fit_quality(labelled_sample(docs, labels, "quality", SAMPLE))


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_from_tables(spark, sf_dir)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the texts that score below the threshold."""
    scored = score_quality(
        docs.withColumnRenamed("score", "own_score"), fit_from_tables(spark, sf_dir)
    )
    kept = scored.where(F.col("score") >= THRESHOLD).drop("score")
    return kept.withColumnRenamed("own_score", "score").select(*docs.columns)
