"""Rankings of valid routes: airports, airlines, routes and equipment.

Every ranking counts valid records only, counts repeated records each time
(unless stated otherwise) and orders by count descending, then by key
ascending by code point.  Keys are normalised codes, never ids: one airport
code appears with several ids (and without one), so grouping by id or by the
whole (id, code) pair would split an airport.

Plans: a validating filter and a projection of the few fields each ranking
reads, a hash aggregate with a map-side partial count (a hub airport holding
a large share of the rows is pre-counted inside each task), then a bounded
top-N (``TakeOrderedAndProject``) or a per-group ``row_number`` limited by a
``WindowGroupLimit`` before and after its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.operators.ranking import count_by, top_n, top_n_per_group
from skyrank.operators.sketches import DEFAULT_CAPACITY, frequent_items
from skyrank.plans.routes import (
    ROUTE_LINES,
    VALID_ROUTES_SQL,
    KeySpec,
    RawLayout,
    valid_keyed,
    valid_routes,
)
from skyrank.sources.tables import route_lines


def top_by(raw: DataFrame, keys: KeySpec, n: int = 10,
           layout: RawLayout = ROUTE_LINES) -> DataFrame:
    """The ``n`` values of any key (see ``key_columns``) with the most valid records."""
    routes = valid_keyed(raw, keys, layout=layout)
    return top_n(count_by(routes, *keys), list(keys), n)


def count_by_source_airport(raw: DataFrame, layout: RawLayout = ROUTE_LINES) -> DataFrame:
    """Valid records per normalised source airport code, for every code."""
    routes = valid_routes(raw, "source_code", layout=layout)
    return count_by(routes, F.col("source_code").alias("airportCode"))


def top_airports(
    raw: DataFrame, n: int = 10, by: str = "source", layout: RawLayout = ROUTE_LINES
) -> DataFrame:
    """The ``n`` airports with the most valid records as source (``by="source"``) or destination."""
    if by not in ("source", "destination"):
        raise ValueError("by must be 'source' or 'destination'")
    routes = valid_routes(raw, f"{by}_code", layout=layout)
    counts = count_by(routes, F.col(f"{by}_code").alias("airportCode"))
    return top_n(counts, "airportCode", n)


def top_airlines(raw: DataFrame, n: int = 10, layout: RawLayout = ROUTE_LINES) -> DataFrame:
    """The ``n`` normalised airline codes with the most valid records."""
    routes = valid_routes(raw, "airline_code", layout=layout)
    return top_n(count_by(routes, F.col("airline_code").alias("airlineCode")), "airlineCode", n)


def top_source_airports_distinct_records(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` source airports with the most distinct record ids.

    A redelivered line counts once.
    """
    routes = valid_routes(raw, "source_code", keep=("record_id",))
    counts = routes.groupBy(F.col("source_code").alias("airportCode")).agg(
        F.countDistinct("record_id").alias("count")
    )
    return top_n(counts, "airportCode", n)


def top_equipment_codes(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` aircraft type codes listed most often in valid records' equipment."""
    routes = valid_routes(raw, "equipment_pieces")
    pieces = routes.select(F.explode("equipment_pieces").alias("equipmentCode"))
    return top_n(count_by(pieces, "equipmentCode"), "equipmentCode", n)


def top_routes(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (source, destination) pairs with the most valid records; direction matters."""
    routes = valid_routes(raw, "source_code", "destination_code")
    counts = count_by(
        routes,
        F.col("source_code").alias("sourceCode"),
        F.col("destination_code").alias("destinationCode"),
    )
    return top_n(counts, ["sourceCode", "destinationCode"], n)


def top_destinations_per_source(raw: DataFrame, n: int = 10) -> DataFrame:
    """For every source airport, its ``n`` most frequent destinations."""
    routes = valid_routes(raw, "source_code", "destination_code")
    counts = count_by(
        routes,
        F.col("source_code").alias("sourceCode"),
        F.col("destination_code").alias("destinationCode"),
    )
    ranked = top_n_per_group(counts, "sourceCode", "destinationCode", n)
    return ranked.select("sourceCode", "place", "destinationCode", "count")


def top_source_airports_per_airline(raw: DataFrame, n: int = 10) -> DataFrame:
    """For every airline code, its ``n`` most frequent source airports."""
    routes = valid_routes(raw, "airline_code", "source_code")
    counts = count_by(
        routes,
        F.col("airline_code").alias("airlineCode"),
        F.col("source_code").alias("airportCode"),
    )
    ranked = top_n_per_group(counts, "airlineCode", "airportCode", n)
    return ranked.select("airlineCode", "place", "airportCode", "count")


def airport_degrees(raw: DataFrame) -> DataFrame:
    """Per airport code: departures (as source), arrivals (as destination) and their sum."""
    routes = valid_routes(raw, "source_code", "destination_code")
    ends = routes.select(
        F.explode(
            F.array(
                F.struct(F.col("source_code").alias("airportCode"),
                         F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("destination_code").alias("airportCode"),
                         F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("end")
    ).select("end.*")
    return ends.groupBy("airportCode").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
        F.count(F.lit(1)).alias("count"),
    )


def top_airports_by_degree(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` airports appearing most often at either end of valid records."""
    ranked = top_n(airport_degrees(raw), "airportCode", n)
    return ranked.select("airportCode", "departures", "arrivals", "count", "place")


def top_source_airports_by_codeshare(raw: DataFrame, n: int = 10) -> DataFrame:
    """For codeshare and own-operated records separately, the ``n`` busiest source airports."""
    routes = valid_routes(raw, "code_share", "source_code")
    counts = count_by(
        routes, F.col("code_share").alias("codeShare"), F.col("source_code").alias("airportCode")
    )
    ranked = top_n_per_group(counts, "codeShare", "airportCode", n)
    return ranked.select("codeShare", "place", "airportCode", "count")


def stops_distribution(raw: DataFrame) -> DataFrame:
    """Valid records per stops value (direct, one stop, ...), negative values included."""
    routes = valid_routes(raw, "stops")
    return routes.groupBy("stops").agg(F.count(F.lit(1)).alias("routes"))


def approx_top_source_airports(raw: DataFrame, n: int = 10,
                               capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Approximate ``n`` busiest source airports with ``capacity`` counters per task.

    With the default capacity estimates are at most 0.03% of the valid records
    off, and only the counters are shuffled however many codes the input has.
    """
    routes = valid_routes(raw, "source_code")
    estimates = frequent_items(routes, "source_code", capacity).withColumnRenamed(
        "source_code", "airportCode"
    )
    return top_n(estimates, "airportCode", n)


def run_count_by_source_airport(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_source_airport(route_lines(spark, folder))


def run_top_source_airports(spark: SparkSession, folder: str) -> DataFrame:
    return top_airports(route_lines(spark, folder), 10, "source")


def run_top_destination_airports(spark: SparkSession, folder: str) -> DataFrame:
    return top_airports(route_lines(spark, folder), 10, "destination")


def run_top_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return top_airlines(route_lines(spark, folder))


def run_top_source_airports_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    return top_source_airports_distinct_records(route_lines(spark, folder))


def run_top_equipment_codes(spark: SparkSession, folder: str) -> DataFrame:
    return top_equipment_codes(route_lines(spark, folder))


def run_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return top_routes(route_lines(spark, folder))


def run_top_destinations_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return top_destinations_per_source(route_lines(spark, folder))


def run_top_source_airports_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    return top_source_airports_per_airline(route_lines(spark, folder))


def run_top_airports_by_degree(spark: SparkSession, folder: str) -> DataFrame:
    return top_airports_by_degree(route_lines(spark, folder))


def run_top_source_airports_by_codeshare(spark: SparkSession, folder: str) -> DataFrame:
    return top_source_airports_by_codeshare(route_lines(spark, folder))


def run_stops_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return stops_distribution(route_lines(spark, folder))


def run_approx_top_source_airports(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_source_airports(route_lines(spark, folder))


# DuckDB statements of the same rankings, for checking the Spark plans.
def _top_sql(key_expr: str, key_name: str, n: int = 10) -> str:
    return VALID_ROUTES_SQL + f"""
SELECT {key_name}, "count", place FROM (
  SELECT {key_expr} AS {key_name}, count(*) AS "count",
    CAST(row_number() OVER (ORDER BY count(*) DESC, {key_expr}) AS INTEGER) AS place
  FROM valid GROUP BY {key_expr}
) WHERE place <= {n}
"""


COUNT_BY_SOURCE_AIRPORT_SQL = VALID_ROUTES_SQL + """
SELECT n_source_code AS airportCode, count(*) AS "count" FROM valid GROUP BY 1
"""

TOP_SOURCE_AIRPORTS_SQL = _top_sql("n_source_code", "airportCode")

TOP_DESTINATION_AIRPORTS_SQL = _top_sql("n_destination_code", "airportCode")

TOP_AIRLINES_SQL = _top_sql("n_airline_code", "airlineCode")

TOP_SOURCE_AIRPORTS_DISTINCT_RECORDS_SQL = VALID_ROUTES_SQL + """
SELECT airportCode, "count", place FROM (
  SELECT n_source_code AS airportCode, count(DISTINCT record_id) AS "count",
    CAST(row_number() OVER (ORDER BY count(DISTINCT record_id) DESC, n_source_code) AS INTEGER)
      AS place
  FROM valid GROUP BY n_source_code
) WHERE place <= 10
"""

TOP_EQUIPMENT_CODES_SQL = VALID_ROUTES_SQL + r"""
, pieces AS (
  SELECT unnest(string_split(upper(trim(nullif(equipment, '\N'), ' ')), ' ')) AS equipmentCode
  FROM valid
)
SELECT equipmentCode, "count", place FROM (
  SELECT equipmentCode, count(*) AS "count",
    CAST(row_number() OVER (ORDER BY count(*) DESC, equipmentCode) AS INTEGER) AS place
  FROM pieces WHERE equipmentCode <> '' GROUP BY equipmentCode
) WHERE place <= 10
"""

TOP_ROUTES_SQL = VALID_ROUTES_SQL + """
SELECT sourceCode, destinationCode, "count", place FROM (
  SELECT n_source_code AS sourceCode, n_destination_code AS destinationCode, count(*) AS "count",
    CAST(row_number() OVER (ORDER BY count(*) DESC, n_source_code, n_destination_code)
      AS INTEGER) AS place
  FROM valid GROUP BY 1, 2
) WHERE place <= 10
"""

TOP_DESTINATIONS_PER_SOURCE_SQL = VALID_ROUTES_SQL + """
SELECT sourceCode, place, destinationCode, "count" FROM (
  SELECT n_source_code AS sourceCode, n_destination_code AS destinationCode, count(*) AS "count",
    CAST(row_number() OVER (PARTITION BY n_source_code
                            ORDER BY count(*) DESC, n_destination_code) AS INTEGER) AS place
  FROM valid GROUP BY 1, 2
) WHERE place <= 10
"""

TOP_SOURCE_AIRPORTS_PER_AIRLINE_SQL = VALID_ROUTES_SQL + """
SELECT airlineCode, place, airportCode, "count" FROM (
  SELECT n_airline_code AS airlineCode, n_source_code AS airportCode, count(*) AS "count",
    CAST(row_number() OVER (PARTITION BY n_airline_code
                            ORDER BY count(*) DESC, n_source_code) AS INTEGER) AS place
  FROM valid GROUP BY 1, 2
) WHERE place <= 10
"""

TOP_AIRPORTS_BY_DEGREE_SQL = VALID_ROUTES_SQL + """
, ends AS (
  SELECT n_source_code AS code, 1 AS dep, 0 AS arr FROM valid
  UNION ALL
  SELECT n_destination_code, 0, 1 FROM valid
)
SELECT airportCode, departures, arrivals, "count", place FROM (
  SELECT code AS airportCode, CAST(sum(dep) AS BIGINT) AS departures,
    CAST(sum(arr) AS BIGINT) AS arrivals, count(*) AS "count",
    CAST(row_number() OVER (ORDER BY count(*) DESC, code) AS INTEGER) AS place
  FROM ends GROUP BY code
) WHERE place <= 10
"""

TOP_SOURCE_AIRPORTS_BY_CODESHARE_SQL = VALID_ROUTES_SQL + """
SELECT codeShare, place, airportCode, "count" FROM (
  SELECT n_code_share AS codeShare, n_source_code AS airportCode, count(*) AS "count",
    CAST(row_number() OVER (PARTITION BY n_code_share
                            ORDER BY count(*) DESC, n_source_code) AS INTEGER) AS place
  FROM valid GROUP BY 1, 2
) WHERE place <= 10
"""

STOPS_DISTRIBUTION_SQL = VALID_ROUTES_SQL + """
SELECT n_stops AS stops, count(*) AS routes FROM valid GROUP BY 1
"""
