"""Approximate queries checked against exact answers within their stated error bounds."""

from __future__ import annotations

import tempfile

import pytest

from skyrank.plans import rankings, windowed
from skyrank.sources.tables import route_lines
from tests.conftest import data_dir


def test_approx_top_source_airports_bounds(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        exact = {r["airportCode"]: r["count"]
                 for r in rankings.run_count_by_source_airport(spark, folder).collect()}
        n = sum(exact.values())
        tenth = sorted(exact.values(), reverse=True)[9] if len(exact) >= 10 else 0
        got = rankings.run_approx_top_source_airports(spark, folder).collect()
        reported = {r["airportCode"]: r["count"] for r in got}
        assert len(got) <= 10
        assert sorted(r["place"] for r in got) == list(range(1, len(got) + 1))
        for code, est in reported.items():
            assert abs(est - exact[code]) <= 0.001 * n
        for code, true in exact.items():
            if true > tenth + 0.002 * n:
                assert code in reported
            if true < tenth - 0.002 * n:
                assert code not in reported


def test_approx_top_with_tiny_capacity_keeps_its_bound(spark):
    raw = route_lines(spark, data_dir("sf0.01"))
    capacity = 50
    exact = {r["airportCode"]: r["count"] for r in rankings.count_by_source_airport(raw).collect()}
    n = sum(exact.values())
    got = rankings.approx_top_source_airports(raw, 10, capacity).collect()
    for r in got:
        assert abs(r["count"] - exact[r["airportCode"]]) <= 2.7 * n / capacity


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_per_window_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = {r["windowStart"]: (r["airports"], r["routes"])
             for r in windowed.run_windowed_distinct_source_airports(spark, folder).collect()}
    got = windowed.run_approx_distinct_source_airports_per_window(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        airports, routes = exact[r["windowStart"]]
        assert r["routes"] == routes
        assert abs(r["airports"] - airports) <= round(0.05 * airports)
        assert (r["windowEnd"] - r["windowStart"]).total_seconds() == 7200
