"""Event-time window analytics of valid routes, in batch.

Windows are epoch-aligned and hold event times in ``[start, end)``; the
defaults are 2 hours long, sliding by 1 hour, so every record with an event
time lies in exactly two windows.  Records without an event time are in no
window.  Lateness does not matter in batch: every record counts in its
windows.

Plans expand each record into its windows before the partial aggregation,
so the shuffle carries one partial count per task, window and key; per-window
rankings then use a ``row_number`` bounded by ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.operators.ranking import count_by, top_n_per_group
from skyrank.operators.sketches import approx_distinct
from skyrank.operators.windows import assign_windows, window_bounds, windowed_counts
from skyrank.plans.routes import VALID_ROUTES_SQL, KeySpec, valid_keyed, valid_routes
from skyrank.sources.tables import route_lines

LENGTH = "2 hours"
SLIDE = "1 hour"


def sliding_window_assignment(raw: DataFrame, length: str = LENGTH,
                              slide: str = SLIDE) -> DataFrame:
    """Every record (valid or not) once per window that contains its event time."""
    placed = assign_windows(raw.select("record_id", "event_time"), "event_time", length, slide)
    return placed.select("record_id", "windowStart", "windowEnd")


def windowed_counts_by_source(raw: DataFrame, length: str = LENGTH,
                              slide: str = SLIDE) -> DataFrame:
    """Valid records per window and source code."""
    routes = valid_routes(raw, "source_code", keep=("event_time",)).withColumnRenamed(
        "source_code", "airportCode"
    )
    return windowed_counts(routes, "event_time", "airportCode", length, slide)


def windowed_top_by(raw: DataFrame, keys: KeySpec, n: int = 10, length: str = LENGTH,
                    slide: str = SLIDE) -> DataFrame:
    """Per window, the ``n`` values of any key (see ``key_columns``) with the most valid records."""
    routes = valid_keyed(raw, keys, keep=("event_time",))
    names = list(keys)
    counts = windowed_counts(routes, "event_time", names, length, slide)
    ranked = top_n_per_group(counts, ["windowStart", "windowEnd"], names, n)
    return ranked.select("windowStart", "windowEnd", "place", *names, "count")


def windowed_top_airports(raw: DataFrame, by: str = "source", n: int = 10,
                          length: str = LENGTH, slide: str = SLIDE) -> DataFrame:
    """Per window, its ``n`` busiest source (or destination) airports."""
    if by not in ("source", "destination"):
        raise ValueError("by must be 'source' or 'destination'")
    return windowed_top_by(raw, {"airportCode": f"{by}_code"}, n, length, slide)


def windowed_top_routes(raw: DataFrame, n: int = 10, length: str = LENGTH,
                        slide: str = SLIDE) -> DataFrame:
    """Per window, its ``n`` most frequent (source, destination) pairs."""
    return windowed_top_by(
        raw, {"sourceCode": "source_code", "destinationCode": "destination_code"}, n, length, slide
    )


def daily_top_airlines(raw: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC calendar day of event time, its ``n`` airlines with the most valid records."""
    routes = valid_routes(raw, "airline_code", keep=("event_time",)).filter(
        F.col("event_time").isNotNull()
    )
    # The UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("event_time") / F.lit(86_400)).cast("int")
    ).alias("day")
    counts = count_by(routes, day, F.col("airline_code").alias("airlineCode"))
    ranked = top_n_per_group(counts, "day", "airlineCode", n)
    return ranked.select("day", "place", "airlineCode", "count")


def windowed_distinct_source_airports(raw: DataFrame, length: str = LENGTH,
                                      slide: str = SLIDE) -> DataFrame:
    """Per window: exact number of distinct source codes and of valid records.

    Counted in two aggregations (per window and code, then per window), so a
    window's distinct codes are never gathered into one collection.
    """
    routes = valid_routes(raw, "source_code", keep=("event_time",))
    per_code = windowed_counts(routes, "event_time", "source_code", length, slide)
    return per_code.groupBy("windowStart", "windowEnd").agg(
        F.count(F.lit(1)).alias("airports"),
        F.sum("count").cast("bigint").alias("routes"),
    )


def approx_distinct_source_airports_per_window(raw: DataFrame, length: str = LENGTH,
                                               slide: str = SLIDE,
                                               lg_config_k: int = 14) -> DataFrame:
    """Per window: valid records (exact) and a HyperLogLog estimate of distinct source codes.

    One aggregation with a fixed-size sketch per window and task: memory and
    shuffle do not grow with the number of distinct codes.
    """
    routes = valid_routes(raw, "source_code", keep=("event_time",)).filter(
        F.col("event_time").isNotNull()
    )
    w = window_bounds("event_time", length, slide)
    return routes.groupBy(w.alias("_w")).agg(
        F.count(F.lit(1)).alias("routes"),
        approx_distinct("source_code", lg_config_k).alias("airports"),
    ).select(
        F.col("_w.start").alias("windowStart"),
        F.col("_w.end").alias("windowEnd"),
        "routes",
        "airports",
    )


def run_sliding_window_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return sliding_window_assignment(route_lines(spark, folder))


def run_windowed_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_counts_by_source(route_lines(spark, folder))


def run_windowed_top_source_airports(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_top_airports(route_lines(spark, folder), "source")


def run_windowed_top_destination_airports(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_top_airports(route_lines(spark, folder), "destination")


def run_windowed_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_top_routes(route_lines(spark, folder))


def run_daily_top_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return daily_top_airlines(route_lines(spark, folder))


def run_windowed_distinct_source_airports(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_distinct_source_airports(route_lines(spark, folder))


def run_approx_distinct_source_airports_per_window(spark: SparkSession,
                                                   folder: str) -> DataFrame:
    return approx_distinct_source_airports_per_window(route_lines(spark, folder))


# DuckDB statements of the same queries, for checking the Spark plans.
_WINDOWS_SQL = """
, offsets AS (SELECT unnest([0, 1]) AS k)
, placed AS (
  SELECT v.*, date_trunc('hour', v.event_time) - k * INTERVAL 1 HOUR AS windowStart
  FROM valid v, offsets WHERE v.event_time IS NOT NULL
)
"""

SLIDING_WINDOW_ASSIGNMENT_SQL = """
SELECT record_id, date_trunc('hour', event_time) - k * INTERVAL 1 HOUR AS windowStart,
  date_trunc('hour', event_time) - k * INTERVAL 1 HOUR + INTERVAL 2 HOUR AS windowEnd
FROM route_lines, (SELECT unnest([0, 1]) AS k) WHERE event_time IS NOT NULL
"""

WINDOWED_COUNTS_BY_SOURCE_SQL = VALID_ROUTES_SQL + _WINDOWS_SQL + """
SELECT windowStart, windowStart + INTERVAL 2 HOUR AS windowEnd, n_source_code AS airportCode,
  count(*) AS "count"
FROM placed GROUP BY 1, 2, 3
"""


def _windowed_top_sql(code: str) -> str:
    return VALID_ROUTES_SQL + _WINDOWS_SQL + f"""
SELECT windowStart, windowEnd, place, airportCode, "count" FROM (
  SELECT windowStart, windowStart + INTERVAL 2 HOUR AS windowEnd, {code} AS airportCode,
    count(*) AS "count",
    CAST(row_number() OVER (PARTITION BY windowStart ORDER BY count(*) DESC, {code})
      AS INTEGER) AS place
  FROM placed GROUP BY windowStart, {code}
) WHERE place <= 10
"""


WINDOWED_TOP_SOURCE_AIRPORTS_SQL = _windowed_top_sql("n_source_code")

WINDOWED_TOP_DESTINATION_AIRPORTS_SQL = _windowed_top_sql("n_destination_code")

DAILY_TOP_AIRLINES_SQL = VALID_ROUTES_SQL + """
SELECT day, place, airlineCode, "count" FROM (
  SELECT CAST(date_trunc('day', event_time) AS DATE) AS day, n_airline_code AS airlineCode,
    count(*) AS "count",
    CAST(row_number() OVER (PARTITION BY CAST(date_trunc('day', event_time) AS DATE)
                            ORDER BY count(*) DESC, n_airline_code) AS INTEGER) AS place
  FROM valid WHERE event_time IS NOT NULL GROUP BY 1, 2
) WHERE place <= 10
"""

WINDOWED_DISTINCT_SOURCE_AIRPORTS_SQL = VALID_ROUTES_SQL + _WINDOWS_SQL + """
SELECT windowStart, windowStart + INTERVAL 2 HOUR AS windowEnd,
  count(DISTINCT n_source_code) AS airports, count(*) AS routes
FROM placed GROUP BY 1, 2
"""

WINDOWED_TOP_ROUTES_SQL = VALID_ROUTES_SQL + _WINDOWS_SQL + """
SELECT windowStart, windowEnd, place, sourceCode, destinationCode, "count" FROM (
  SELECT windowStart, windowStart + INTERVAL 2 HOUR AS windowEnd,
    n_source_code AS sourceCode, n_destination_code AS destinationCode, count(*) AS "count",
    CAST(row_number() OVER (PARTITION BY windowStart
      ORDER BY count(*) DESC, n_source_code, n_destination_code) AS INTEGER) AS place
  FROM placed GROUP BY windowStart, n_source_code, n_destination_code
) WHERE place <= 10
"""
