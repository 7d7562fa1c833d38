"""The corpus pipeline on small tables."""

from __future__ import annotations

import random

import corpus_pipeline
from skyrank.llm.quality import run_quality_scores
from skyrank.llm.toxicity import run_toxicity_scores

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
LABELS = "doc_id long, quality int, toxic int"


def write(spark, folder, docs, labels) -> str:
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_one_document_of_a_large_group_is_left(spark, tmp_path):
    """Most rows are near copies of one text; of each group one text reaches the tokens."""
    rng = random.Random(3)
    # Made-up prose, and made-up junk that is labelled as bad.
    prose = lambda n: " ".join("".join(rng.choice("aeiourstln") for _ in range(6)) for _ in range(n))
    base = prose(120).split()
    texts = []
    for copy in range(300):
        edited = list(base)
        edited[rng.randrange(len(base))] = f"edit{'abcdefghij'[copy % 10]}"
        texts.append(" ".join(edited))
    others = [prose(100) for _ in range(60)]
    junk = ["#$%! 0101 >>> " * 40 + str(i) for i in range(60)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate([*texts, *others, *others, *junk])]
    rows.append((len(rows), others[0], None, None, None))
    labels = [(i, int(i < 420), 0) for i in range(len(rows) - 1)]
    tokens = corpus_pipeline.run(spark, write(spark, tmp_path, rows, labels)).collect()
    found = {row.doc_id for row in tokens}
    assert len(found & set(range(300))) <= 1 and not found & set(range(420, 480))
    assert all(row.n_tokens == len(row.ids) > 0 for row in tokens)
    # Mixing draws how often each text comes, so a few are absent.
    assert len(found) > 30


def test_no_documents_and_no_labels(spark, tmp_path):
    folder = write(spark, tmp_path / "none", [], [])
    for run in (corpus_pipeline.run, run_quality_scores, run_toxicity_scores):
        assert run(spark, folder).count() == 0
    folder = write(spark, tmp_path / "unlabelled", [(1, "fine", "en", "web", 4), (2, None, None, None, None)], [])
    assert {row.predicted for row in run_quality_scores(spark, folder).collect()} == {1}
    assert {row.predicted for row in run_toxicity_scores(spark, folder).collect()} == {0}
