"""Current routes, airline profiles and airport importance."""

from __future__ import annotations

import numpy as np
import pytest

from skyrank.operators import spreading
from skyrank.plans import history, network
from skyrank.plans.routes import VALID_ROUTES_SQL
from skyrank.sources.tables import ROUTE_LINES_DDL, route_lines
from tests.conftest import data_dir, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_routes_match_duckdb(spark, scale):
    folder = data_dir(scale)
    assert spark_rows(network.run_current_routes(spark, folder)) == duck_rows(
        folder, network.CURRENT_ROUTES_SQL
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_airline_networks_match_duckdb(spark, scale):
    folder = data_dir(scale)
    found = spark_rows(network.run_airline_networks(spark, folder))
    expected = duck_rows(folder, network.AIRLINE_NETWORKS_SQL)
    assert [row[:4] for row in found] == [row[:4] for row in expected]
    for row, other in zip(found, expected):
        assert row[4:] == tuple(km if km is None else pytest.approx(km) for km in other[4:])


def dense_importance(pairs: list[tuple[str, str]]) -> dict[str, float]:
    """The same shares from a dense linear system."""
    codes = sorted({code for pair in pairs for code in pair})
    at = {code: i for i, code in enumerate(codes)}
    n = len(codes)
    steps = np.zeros((n, n))
    for source, destination in pairs:
        steps[at[destination], at[source]] += 1
    totals = steps.sum(axis=0)
    steps = np.where(totals > 0, steps / np.maximum(totals, 1), 1 / n)
    shares = np.linalg.solve(np.eye(n) - 0.85 * steps, np.full(n, 0.15 / n))
    return dict(zip(codes, shares))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_importance_matches_a_dense_solution(spark, scale):
    folder = data_dir(scale)
    found = dict(network.run_airport_importance(spark, folder).collect())
    pairs = duck_rows(folder, VALID_ROUTES_SQL + "SELECT n_source_code, n_destination_code FROM valid")
    assert found == pytest.approx(dense_importance(pairs), rel=1e-6)
    assert sum(found.values()) == pytest.approx(1)


def test_importance_is_the_same_when_every_row_comes_twice(spark):
    raw = route_lines(spark, data_dir("sf0.001"))
    once = dict(network.airport_importance(raw).collect())
    twice = dict(network.airport_importance(raw.unionAll(raw)).collect())
    assert twice == pytest.approx(once)


def test_empty_feed_has_no_network(spark):
    raw = spark.createDataFrame([], ROUTE_LINES_DDL)
    assert network.current_routes(raw).count() == 0
    assert network.airport_importance(raw).count() == 0


@pytest.mark.parametrize("plan", [network.current_routes, history.route_history])
def test_large_tables_are_dealt_out_to_more_tasks(spark, monkeypatch, plan):
    raw = route_lines(spark, data_dir("sf0.001"))
    expected = spark_rows(plan(raw))
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", raw.count() // 20)
    spread = plan(raw)
    assert spread.rdd.getNumPartitions() >= 20
    assert spark_rows(spread) == expected
