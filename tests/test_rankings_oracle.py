"""Rankings and per-record readings checked against DuckDB on the same tables."""

from __future__ import annotations

import pytest

from skyrank.plans import rankings
from tests.conftest import data_dir, duck_rows, spark_rows

CASES = [
    (rankings.run_count_by_source_airport, rankings.COUNT_BY_SOURCE_AIRPORT_SQL),
    (rankings.run_top_source_airports, rankings.TOP_SOURCE_AIRPORTS_SQL),
    (rankings.run_top_destination_airports, rankings.TOP_DESTINATION_AIRPORTS_SQL),
    (rankings.run_top_airlines, rankings.TOP_AIRLINES_SQL),
    (rankings.run_top_source_airports_distinct_records,
     rankings.TOP_SOURCE_AIRPORTS_DISTINCT_RECORDS_SQL),
    (rankings.run_top_equipment_codes, rankings.TOP_EQUIPMENT_CODES_SQL),
    (rankings.run_top_routes, rankings.TOP_ROUTES_SQL),
    (rankings.run_top_destinations_per_source, rankings.TOP_DESTINATIONS_PER_SOURCE_SQL),
    (rankings.run_top_source_airports_per_airline, rankings.TOP_SOURCE_AIRPORTS_PER_AIRLINE_SQL),
    (rankings.run_top_airports_by_degree, rankings.TOP_AIRPORTS_BY_DEGREE_SQL),
    (rankings.run_top_source_airports_by_codeshare,
     rankings.TOP_SOURCE_AIRPORTS_BY_CODESHARE_SQL),
    (rankings.run_stops_distribution, rankings.STOPS_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    folder = data_dir(scale)
    assert spark_rows(query(spark, folder)) == duck_rows(folder, sql)
