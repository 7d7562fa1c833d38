"""Reference-table, feed-health and windowed queries checked against DuckDB."""

from __future__ import annotations

import pytest

from skyrank.plans import quality, reference, windowed
from tests.conftest import data_dir, duck_rows, spark_rows

CASES = [
    (reference.run_top_source_countries, reference.TOP_SOURCE_COUNTRIES_SQL),
    (reference.run_top_destination_countries, reference.TOP_DESTINATION_COUNTRIES_SQL),
    (reference.run_top_airlines_by_id, reference.TOP_AIRLINES_BY_ID_SQL),
    (reference.run_unresolved_airport_codes, reference.UNRESOLVED_AIRPORT_CODES_SQL),
    (reference.run_code_id_conflicts, reference.CODE_ID_CONFLICTS_SQL),
    (reference.run_airport_code_collisions, reference.AIRPORT_CODE_COLLISIONS_SQL),
    (quality.run_redelivered_lines, quality.REDELIVERED_LINES_SQL),
    (quality.run_row_index, quality.ROW_INDEX_SQL),
    (quality.run_late_route_rows, quality.LATE_ROUTE_ROWS_SQL),
    (quality.run_hourly_route_counts, quality.HOURLY_ROUTE_COUNTS_SQL),
    (windowed.run_sliding_window_assignment, windowed.SLIDING_WINDOW_ASSIGNMENT_SQL),
    (windowed.run_windowed_counts_by_source, windowed.WINDOWED_COUNTS_BY_SOURCE_SQL),
    (windowed.run_windowed_top_source_airports, windowed.WINDOWED_TOP_SOURCE_AIRPORTS_SQL),
    (windowed.run_windowed_top_destination_airports,
     windowed.WINDOWED_TOP_DESTINATION_AIRPORTS_SQL),
    (windowed.run_windowed_top_routes, windowed.WINDOWED_TOP_ROUTES_SQL),
    (windowed.run_daily_top_airlines, windowed.DAILY_TOP_AIRLINES_SQL),
    (windowed.run_windowed_distinct_source_airports,
     windowed.WINDOWED_DISTINCT_SOURCE_AIRPORTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    folder = data_dir(scale)
    assert spark_rows(query(spark, folder)) == duck_rows(folder, sql)


def test_daily_days_are_utc_in_any_session_time_zone(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = spark_rows(windowed.run_daily_top_airlines(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == duck_rows(folder, windowed.DAILY_TOP_AIRLINES_SQL)
