"""Ranking operators: the asserted top-3 cases, ties, limits, per-group ranks and plans."""

from __future__ import annotations

import contextlib
import io
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyrank.operators.ranking import count_by, nest_ranking, top_n, top_n_per_group
from skyrank.plans.rankings import top_airports, top_destinations_per_source
from tests.test_fields import raw_rows

# Made-up traffic between four airfields: how often each pair is flown.
FLOWN = {("QAD", "LUM"): 4, ("QAD", "VOS"): 2, ("LUM", "QAD"): 3, ("VOS", "LUM"): 3,
         ("VOS", "QAD"): 1, ("ZIR", "LUM"): 1}


def flown_routes(spark):
    """One row per flight; every other one lacks the airport ids."""
    flights = [pair for pair, times in FLOWN.items() for _ in range(times)]
    return raw_rows(spark, [
        (i, "K7", None, src, str(len(src) + i) if i % 2 else None, dst, None, None, "0", None)
        for i, (src, dst) in enumerate(flights)
    ])


def ranking(df, key="airportCode"):
    return [(r[key], r["count"], r["place"]) for r in df.orderBy("place").collect()]


def test_top_three_sources_and_destinations(spark):
    routes = flown_routes(spark)
    assert ranking(top_airports(routes, 3, "source")) == [
        ("QAD", 6, 1), ("VOS", 4, 2), ("LUM", 3, 3),
    ]
    assert ranking(top_airports(routes, 3, "destination")) == [
        ("LUM", 8, 1), ("QAD", 4, 2), ("VOS", 2, 3),
    ]


def test_ties_break_by_key_and_limit_holds(spark):
    counts = spark.createDataFrame(
        [("b", 2), ("a", 2), ("c", 2), ("d", 5), ("", 2)], "airportCode string, count bigint"
    )
    assert ranking(top_n(counts, "airportCode", 3)) == [("d", 5, 1), ("", 2, 2), ("a", 2, 3)]
    assert top_n(counts, "airportCode", 0).count() == 0
    assert top_n(counts, "airportCode", 100).count() == 5
    with pytest.raises(ValueError):
        top_n(counts, "airportCode", -1)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.sampled_from("pqrstuvw")), min_size=1,
                max_size=60), st.integers(min_value=1, max_value=4))
def test_top_n_per_group_matches_counter(spark, pairs, n):
    df = spark.createDataFrame(pairs, "g string, k string")
    ranked = top_n_per_group(count_by(df, "g", "k"), "g", "k", n)
    got = sorted((r["g"], r["place"], r["k"], r["count"]) for r in ranked.collect())
    expected = []
    for g in sorted({g for g, _ in pairs}):
        counts = Counter(k for gg, k in pairs if gg == g)
        best = sorted(counts.items(), key=lambda kc: (-kc[1], kc[0]))[:n]
        expected += [(g, i + 1, k, c) for i, (k, c) in enumerate(best)]
    assert got == sorted(expected)


def test_ranking_does_not_depend_on_partitioning(spark):
    rng = random.Random(7)
    rows = [(i, "XX", None, rng.choice("ABCDEFG"), None, "ZZZ", None, None, "0", None)
            for i in range(400)]
    raw = raw_rows(spark, rows)
    baseline = ranking(top_airports(raw, 5))
    for parts in (1, 3, 17):
        assert ranking(top_airports(raw.repartition(parts), 5)) == baseline


def test_nest_ranking_orders_lists(spark):
    df = spark.createDataFrame([("g", "x", 1), ("g", "y", 3)], "g string, k string, count bigint")
    nested = nest_ranking(top_n_per_group(df, "g", "k", 5), "g", ["k", "count"]).collect()
    assert [(e["k"], e["count"]) for e in nested[0]["ranking"]] == [("y", 3), ("x", 1)]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_plans_stay_in_the_jvm_and_use_bounded_top_n(spark):
    routes = flown_routes(spark)
    flat = plan_text(top_airports(routes, 3))
    assert "TakeOrderedAndProject" in flat
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
    for python_node in python_nodes:
        assert python_node not in flat
    grouped = plan_text(top_destinations_per_source(routes, 3))
    assert "WindowGroupLimit" in grouped


def test_top_by_any_key(spark):
    from pyspark.sql import functions as F

    from skyrank.plans.rankings import top_by

    routes = flown_routes(spark)
    key = {"route": lambda c: F.concat_ws(">", c["source_code"], c["destination_code"])}
    got = ranking(top_by(routes, key, 2), key="route")
    counts = {f"{s}>{d}": times for (s, d), times in FLOWN.items()}
    best = sorted(counts.items(), key=lambda kc: (-kc[1], kc[0]))[:2]
    assert got == [(k, c, i + 1) for i, (k, c) in enumerate(best)]
