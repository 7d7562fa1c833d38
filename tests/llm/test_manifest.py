"""Merkle manifests against trees built node by node."""

from __future__ import annotations

import hashlib

import pytest

from skyrank.llm.manifest import audit

DOCS = "doc_id long, source string, lang string, n_chars int, text string, current string, tree string"


def combined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row[0], row[1], row[2], row[3], text]
    return combined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [combined(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def table(ids, langs):
    """Rows whose texts have changed where the id is odd."""
    return [
        (i, None if (i or 0) % 3 else "web", lang, 5, f"text {i}", f"text {i}" + "!" * ((i or 0) % 2), "clash")
        for lang in langs for i in ids
    ]


@pytest.mark.parametrize("ids,langs", [
    (range(1, 2), ["en"]), (range(9), ["en", None, "", "é"]), (range(0, 6000, 7), ["en", "de"]),
    ([None, -(2**62), -5, -1, 0, 63, 64, 2**40, 2**62], ["en"]), (range(3), [f"l{i}" for i in range(20)]),
])
def test_roots_and_changed_texts(spark, ids, langs):
    rows = table(ids, langs)
    found = audit(spark.createDataFrame(rows, DOCS)).collect()
    trees = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        trees.setdefault(row[2], []).append(leaf(row, row[4]))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    root = top([top(trees[lang]) for lang in order])
    changed = {leaf(row, row[4]): row[4] != row[5] for row in rows}
    assert len(found) == len(rows)
    for row in found:
        assert row.root == root
        assert row.verified != changed[row.leaf]
        assert row.subroot in {top(nodes) for nodes in trees.values() if row.leaf in nodes}


def test_repeated_rows_and_no_rows(spark):
    rows = table([1, 2, 2, 2, 3], ["en"])
    found = audit(spark.createDataFrame(rows, DOCS)).collect()
    assert {row.root for row in found} == {top([leaf(row, row[4]) for row in rows])}
    assert sorted(row.verified for row in found) == [False, False, True, True, True]
    assert audit(spark.createDataFrame([], DOCS)).count() == 0
