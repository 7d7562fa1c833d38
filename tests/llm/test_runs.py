"""Periodic runs against a search for every period."""

from __future__ import annotations

import random

import numpy as np

from skyrank.llm.runs import digest_runs, find_runs, shorten_runs


def every_run(words: list[int]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_a_search_for_every_period():
    rng = random.Random(5)
    total = 0
    for _ in range(1500):
        letters, words = rng.choice([1, 2, 3, 5]), []
        while len(words) < rng.choice([3, 8, 30, 80]):
            piece = [rng.randrange(letters) for _ in range(rng.randrange(1, 6))]
            words += piece * rng.choice([1, 1, rng.randrange(1, 8)])
        expected = every_run(words)
        total += len(expected)
        assert find_runs(np.array(words, np.int64)) == expected
    assert total > 500


def test_texts_lose_all_but_the_first_period(spark):
    texts = [None, "", " \n", "no no no no no", "no\tno no no no no  no no no no", "go " * 6,
             "so a b a b a b a b end", "x " * 50_000 + "end"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(5, "go " * 6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {row.doc_id: (row.shortened, [tuple(run) for run in row.runs]) for row in shorten_runs(docs).collect()}
    assert found == {
        0: ("", []), 1: ("", []), 2: ("", []), 3: ("no no no no no", []),
        4: ("no no no no no", [(3, 6, 1)]), 5: ("go", [(0, 6, 1)]),
        6: ("so a b end", [(1, 8, 2)]), 7: ("x end", [(0, 50_000, 1)]),
    }
    digests = {row.doc_id: row for row in digest_runs(docs).collect()}
    assert digests[6][1:6] == (1, 1, 8, 2, 4000)
    assert digests[0][1:6] == (0, None, None, None, None)
    assert digest_runs(docs.limit(0)).count() == 0
