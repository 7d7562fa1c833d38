"""Exact copies, near duplicates and repeated strings against brute force on small rows."""

from __future__ import annotations

import random

import pytest

from skyrank.llm import repeats
from skyrank.llm.exact_dups import drop_exact_duplicates, exact_duplicates
from skyrank.llm.near_dups import drop_near_duplicates, near_duplicates
from skyrank.llm.repeats import LENGTH, remove_repeats

DOCS = "doc_id long, text string, kept string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(count)]


def test_exact_groups(spark):
    long = " ".join(words(1, 3000))
    texts = [None, "", "short", "short", "short ", long, long, long + "x", long[:-1] + "!", "x" * 64,
             "x" * 64, "x" * 65]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows += [(3, "short", "clash"), (None, "short", None), (None, "alone", None)]
    found = exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault(text or "", []).append(doc)
    for row in found:
        group = groups[row.text or ""]
        assert row.group_size == len(group)
        assert row.keep_id == max((d for d in group if d is not None), default=None)
    assert sum(row.kept for row in found) == len(groups)
    left = drop_exact_duplicates(spark.createDataFrame(rows, DOCS))
    assert left.count() == len(groups)
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_near_duplicate_classes(spark):
    base = words(2, 300)
    changed = [*base[:100], "other", *base[101:]]
    turned = base[150:] + base[:150]
    half = base[:150] + words(3, 150)
    texts = [base, changed, [w.upper() + "," for w in base], turned, half, words(4, 300), ["one"],
             ["one"], []]
    rows = [(i, " ".join(t), None) for i, t in enumerate(texts)] + [(20, None, None), (None, "one", None)]
    docs = spark.createDataFrame(rows, DOCS)
    classes = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 20: 8, None: None}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {0, 3, 4, 5, 6, 8, None}
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_near_duplicates_meet_when_their_original_has_the_largest_id(spark):
    """Copies edited in different places are similar to their original, but not to each other."""
    original = words(6, 600)
    texts = []
    for copy in range(40):
        edited = list(original)
        for at in random.Random(copy).sample(range(0, 600, 5), 10):
            edited[at] = f"edit{copy}"
        texts.append(edited)
    rows = [(i, " ".join(t), None) for i, t in enumerate([*texts, original])]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: 0 for i in range(41)}


def brute_force_removed(texts: dict) -> dict:
    """Bytes to remove in each text, by a table of all strings."""
    places = {}
    for doc, data in texts.items():
        for start in range(len(data) - LENGTH + 1):
            places.setdefault(data[start:start + LENGTH], []).append((doc, start))
    gone = {doc: set() for doc in texts}
    for found in places.values():
        if len(found) > 1:
            for doc, start in found:
                gone[doc].update(range(start, start + LENGTH))
    return gone


@pytest.mark.parametrize("group", [repeats.GROUP, 2])
def test_repeated_strings(spark, monkeypatch, group):
    """Also when more phrases have a common core than are sorted at once."""
    monkeypatch.setattr(repeats, "GROUP", group)
    passage = " ".join(words(5, 60))
    texts = {i: " ".join(words(10 + i, 40 + i)) for i in range(6)}
    texts[0] += passage
    texts[1] = passage + texts[1]
    texts[2] += passage[:LENGTH - 1]
    texts[3] = texts[3] + passage[50:50 + LENGTH] + "é" * 150
    texts[4] = "ab" * 400
    texts[6], texts[7], texts[8] = "x" * LENGTH, "x" * LENGTH, "y" * LENGTH
    # A form filled in differently each time, with too little in common and with just enough.
    for i in range(12):
        texts[20 + i] = f"{i % 3}{i}" * 40 + passage[:190 + i % 4] + f"{i % 5}{i}" * 40
    rows = [*((i, t, "clash") for i, t in texts.items()), (9, None, None), (10, "", None)]
    found = remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    gone = brute_force_removed({i: t.encode() for i, t in texts.items()})
    assert len(found) == len(rows)
    for row in found:
        data = (row.text or "").encode()
        mine = {b for run in row.removed for b in range(run.start, run.end)}
        assert mine == gone.get(row.doc_id, set())
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in mine)
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_that_repeat_id_and_text_are_copies(spark):
    rows = [(1, " ".join(words(20, 90)), None)] * 2 + [(2, " ".join(words(21, 90)), None)]
    found = remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in found) == [(1, 0), (1, 0), (2, len(rows[2][1]))]


def test_triggers_do_not_depend_on_where_a_passage_lies(monkeypatch):
    """Long texts are searched in parts; a passage across their border has the triggers of its copy."""
    monkeypatch.setattr(repeats, "PLACE_BITS", 10)
    passage = (" ".join(words(9, 20)) + " again" * 300).encode()
    alone = repeats.Parsed(passage).leads
    for before in (1, 400, 511, 777):
        moved = repeats.Parsed(b"x" * before + passage).leads[before:]
        assert (moved - before == alone).all()
