"""Classifiers by held-out accuracy, top-k search and mixing by brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skyrank.llm.mixing import mix_sources
from skyrank.llm.quality import fit_quality, run_quality_scores, score_quality
from skyrank.llm.toxicity import fit_toxicity, run_toxicity_scores, score_toxicity
from skyrank.llm.topk import top_k
from tests.conftest import data_dir


@pytest.mark.parametrize("run, label, least", [
    (run_quality_scores, "quality", 0.95), (run_toxicity_scores, "toxic", 0.9),
])
def test_held_out_accuracy(spark, run, label, least):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = run(spark, folder).where("held_out").join(labels, "doc_id")
    right = held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_most_toxic_texts_are_found_and_clean_ones_left_alone(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = run_toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    flagged = dict(held.groupBy("toxic").agg(F.avg("predicted")).where("toxic is not null").collect())
    assert flagged[1] >= 0.9 and flagged[0] <= 0.01


def test_odd_texts_are_scored(spark):
    # Made up: an insult that is not a word of any language.
    sample = spark.createDataFrame(
        [(f"you gromblex {i}. a fine day", 1) for i in range(30)]
        + [(f"a fine day number {i}", 0) for i in range(60)], "text string, label int"
    )
    rows = [("you gromblex", "x"), ("g r o m b l e x", "x"), ("grom-blex", "x"), ("a fine day", "x"),
            (None, None), ("", "x"), ("!!!", "x"), ("a day " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "text string, score string")
    toxic = [r.score for r in score_toxicity(docs, fit_toxicity(sample)).collect()]
    assert min(toxic[:3]) > 0.5 > max(toxic[3:]) and min(toxic) >= 0
    quality = [r.score for r in score_quality(docs, fit_quality(sample)).collect()]
    assert len(quality) == len(rows) and all(0 <= s <= 1 for s in quality)
    assert score_quality(docs.limit(0), fit_quality(sample)).count() == 0


def test_top_k_with_ties_and_odd_vectors(spark):
    vectors = {i: [((i * 7 + j * j) % 11 - 5) / 8 for j in range(6)] for i in range(60)}
    vectors[3], vectors[4], vectors[50] = vectors[5], vectors[5], [0.0] * 6
    rows = [*vectors.items(), (7, vectors[7]), (70, None), (71, [None, 1.0]), (72, [float("nan")] * 6),
            (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, score int")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(df, F.col("id") % 10 == 0).collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    expected = {}
    for query in range(0, 60, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i)
                        for i, v in whole.items() if i != query)
        expected |= {(query, n): (i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert found == expected
    few = top_k(df.where("vec_id in (10, 20, 21)"), F.col("id") % 10 == 0)
    assert few.count() == 4
    assert top_k(df.limit(0), F.col("id") % 10 == 0).count() == 0


def test_mixing_reaches_its_weights(spark):
    rows = [(i, "t" * 50, "big" if i % 10 else "rare", "clash") for i in range(20_000)]
    rows += [(-1, None, None, "x"), (None, "", "empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    mixed = mix_sources(docs, {"big": 1, "rare": 3})
    sizes = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert abs(sizes["rare"] / (sizes["rare"] + sizes["big"]) - 0.75) < 0.02
    counts = mixed.where("source = 'rare'").groupBy("doc_id").agg(F.max("copy").alias("n"))
    mean, none = 7.5, 2000 - counts.count()
    assert abs(counts.agg(F.sum("n")).first()[0] / 2000 - mean) < 0.3 and none <= 2000 * 0.01
    key = F.struct("doc_id", "copy")
    assert mixed.select(key).exceptAll(mix_sources(docs, {"big": 1, "rare": 3}).select(key)).isEmpty()
    assert mix_sources(docs.limit(0)).count() == 0
