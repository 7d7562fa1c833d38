"""Connections between airports and changes in time, against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from skyrank.plans import connections, history, reference
from skyrank.plans.connections import nearby_airports
from tests.conftest import data_dir, duck_rows, spark_rows

PLANS = {
    connections.run_fewest_flights_per_airline: connections.FEWEST_FLIGHTS_PER_AIRLINE_SQL,
    connections.run_airport_trios: connections.AIRPORT_TRIOS_SQL,
    history.run_route_history: history.ROUTE_HISTORY_SQL,
    history.run_airline_activity_periods: history.AIRLINE_ACTIVITY_PERIODS_SQL,
    history.run_rising_source_airports: history.RISING_SOURCE_AIRPORTS_SQL,
    reference.run_resolved_route_airports: reference.RESOLVED_ROUTE_AIRPORTS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run", PLANS, ids=lambda run: run.__name__)
def test_plans_match_duckdb(spark, run, scale):
    folder = data_dir(scale)
    found = spark_rows(run(spark, folder))
    assert found and found == duck_rows(folder, PLANS[run])


def test_nearby_airports_match_all_pairs(spark):
    folder = data_dir("sf0.1")
    found = sorted(map(tuple, connections.run_nearby_airports(spark, folder).collect()))
    expected = sorted(duck_rows(folder, connections.NEARBY_AIRPORTS_SQL))
    assert [row[:2] for row in found] == [row[:2] for row in expected]
    assert [row[2] for row in found] == pytest.approx([row[2] for row in expected])


def test_nearby_airports_at_poles_and_the_date_line(spark):
    # Made-up places.
    places = [(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 89.9, 0.0), (4, 89.9, 180.0), (5, 10.0, 10.0),
              (6, 10.0, 10.0), (7, None, 10.0), (8, -90.0, 5.0), (9, -90.0, 90.0)]
    table = spark.createDataFrame(places, "airport_id int, latitude double, longitude double")
    pairs = lambda km: {(row[0], row[1]) for row in nearby_airports(table, km).collect()}
    assert pairs(500.0) == {(1, 2), (3, 4), (5, 6), (8, 9)}
    assert pairs(0.0) >= {(5, 6)}
    assert len(pairs(21_000.0)) == 8 * 7 // 2
