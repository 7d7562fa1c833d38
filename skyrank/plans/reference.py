"""Routes against the airport and airline reference tables.

A route code matches an airport when it equals the airport's IATA or its
ICAO code exactly.  Reference tables are small next to the route feed, but
the joins below never rely on that: route records are first aggregated per
code (one row per distinct code), and only those aggregates are joined.
Adaptive execution then broadcasts whichever side its runtime size check
allows and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.operators.ranking import count_by, top_n
from skyrank.plans.routes import ROUTE_LINES, VALID_ROUTES_SQL, route_columns, valid_routes
from skyrank.sources.tables import airlines, airports, route_lines


def airport_codes(airports_df: DataFrame) -> DataFrame:
    """(code, airport_id, country): each airport under its IATA and under its ICAO code."""
    by_iata = airports_df.filter(F.col("iata").isNotNull()).select(
        F.col("iata").alias("code"), "airport_id", "country"
    )
    by_icao = airports_df.filter(F.col("icao").isNotNull()).select(
        F.col("icao").alias("code"), "airport_id", "country"
    )
    return by_iata.unionByName(by_icao).distinct()


def top_countries(raw: DataFrame, airports_df: DataFrame, n: int = 10,
                  end: str = "source") -> DataFrame:
    """The ``n`` countries whose airports are the ``end`` (source or destination)
    of the most valid records.

    A record counts once for each airport its code matches; records matching
    none are left out.
    """
    if end not in ("source", "destination"):
        raise ValueError("end must be 'source' or 'destination'")
    code = f"{end}_code"
    per_code = count_by(valid_routes(raw, code), F.col(code).alias("code"))
    per_country = (
        per_code.join(airport_codes(airports_df), "code")
        .groupBy("country")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )
    return top_n(per_country, "country", n)


def top_source_countries(raw: DataFrame, airports_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries whose airports are the source of the most valid records."""
    return top_countries(raw, airports_df, n, "source")


def top_destination_countries(raw: DataFrame, airports_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries whose airports are the destination of the most valid records."""
    return top_countries(raw, airports_df, n, "destination")


def top_airlines_by_id(raw: DataFrame, airlines_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` airline ids with the most valid records, named from the airline table."""
    routes = valid_routes(raw, "airline_id").filter(F.col("airline_id").isNotNull())
    best = top_n(count_by(routes, F.col("airline_id").alias("airlineId")), "airlineId", n)
    names = airlines_df.select(F.col("airline_id").alias("airlineId"), "name")
    # The ranking holds at most n rows, so joining the names after ranking is cheap.
    return best.join(names, "airlineId", "left").select("airlineId", "name", "count", "place")


def unresolved_airport_codes(raw: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Codes of valid records (either end) matching no airport.

    Each comes with its number of uses as source and as destination.
    """
    routes = valid_routes(raw, "source_code", "destination_code")
    ends = routes.select(
        F.explode(
            F.array(
                F.struct(F.col("source_code").alias("code"),
                         F.lit(1).alias("s"), F.lit(0).alias("d")),
                F.struct(F.col("destination_code").alias("code"),
                         F.lit(0).alias("s"), F.lit(1).alias("d")),
            )
        ).alias("end")
    ).select("end.*")
    per_code = ends.groupBy("code").agg(
        F.sum("s").cast("bigint").alias("as_source"),
        F.sum("d").cast("bigint").alias("as_destination"),
    )
    known = airport_codes(airports_df).select("code").distinct()
    return per_code.join(known, "code", "left_anti")


def code_id_conflicts(raw: DataFrame) -> DataFrame:
    """Codes that valid records pair with two or more distinct airport ids.

    Counting per (code, id) first keeps the final per-code lists to the
    distinct ids of a code, however many records use it.
    """
    routes = valid_routes(raw, "source_code", "source_id", "destination_code", "destination_id")
    ends = routes.select(
        F.explode(
            F.array(
                F.struct(F.col("source_code").alias("code"), F.col("source_id").alias("id")),
                F.struct(F.col("destination_code").alias("code"),
                         F.col("destination_id").alias("id")),
            )
        ).alias("end")
    ).select("end.*").filter(F.col("id").isNotNull())
    pairs = ends.groupBy("code", "id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("code")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"),
             F.sum("n").cast("bigint").alias("rows"))
        .filter(F.size("ids") >= 2)
    )


def airport_code_collisions(airports_df: DataFrame) -> DataFrame:
    """IATA codes held by two or more airports, with their ids ascending."""
    return (
        airports_df.filter(F.col("iata").isNotNull())
        .groupBy("iata")
        .agg(
            F.sort_array(F.collect_list("airport_id")).alias("airport_ids"),
            F.count(F.lit(1)).alias("airports"),
        )
        .filter(F.col("airports") >= 2)
    )


def resolved_route_airports(raw: DataFrame, airports_df: DataFrame) -> DataFrame:
    """The one airport at each end of every record, valid or not, and what it was found by.

    An end's code and id may contradict each other.  The airport that both fit
    comes first (``both``), then the lowest id that the code fits (``code``), then
    the one with the id (``id``), else none (``none``).  Each different pair of
    code and id is looked up once.
    """
    columns = route_columns(ROUTE_LINES)
    end = lambda name: F.struct(columns[f"{name}_code"].alias("code"), columns[f"{name}_id"].alias("id"))
    ends = raw.select(
        "record_id", end("source").alias("source"), end("destination").alias("destination")
    ).dropDuplicates(["record_id"])
    pairs = ends.select(F.explode(F.array("source", "destination")).alias("end")).distinct()
    codes = airport_codes(airports_df)
    fits = lambda *on: [F.col(f"end.{a}") == F.col(b) for a, b in on]
    both = codes.select(F.col("code").alias("both_code"), F.col("airport_id").alias("both_id")).distinct()
    by_code = codes.groupBy(F.col("code").alias("own_code")).agg(F.min("airport_id").alias("code_id"))
    by_id = airports_df.select(F.col("airport_id").alias("own_id")).distinct()
    found = (
        pairs.join(both, fits(("code", "both_code"), ("id", "both_id")), "left")
        .join(by_code, fits(("code", "own_code")), "left").join(by_id, fits(("id", "own_id")), "left")
        .select(
            "end", F.coalesce("both_id", "code_id", "own_id").alias("id"),
            F.when(F.col("both_id").isNotNull(), "both").when(F.col("code_id").isNotNull(), "code")
            .when(F.col("own_id").isNotNull(), "id").otherwise("none").alias("basis"),
        )
    )
    for name in ("source", "destination"):
        ends = ends.join(found.select(
            F.col("end").alias("_end"), F.col("id").alias(f"{name}_id"), F.col("basis").alias(f"{name}_basis")
        ), F.col(name).eqNullSafe(F.col("_end"))).drop("_end")
    return ends.select("record_id", "source_id", "source_basis", "destination_id", "destination_basis")


def run_resolved_route_airports(spark: SparkSession, folder: str) -> DataFrame:
    return resolved_route_airports(route_lines(spark, folder), airports(spark, folder))


def run_top_source_countries(spark: SparkSession, folder: str) -> DataFrame:
    return top_source_countries(route_lines(spark, folder), airports(spark, folder))


def run_top_destination_countries(spark: SparkSession, folder: str) -> DataFrame:
    return top_destination_countries(route_lines(spark, folder), airports(spark, folder))


def run_top_airlines_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return top_airlines_by_id(route_lines(spark, folder), airlines(spark, folder))


def run_unresolved_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    return unresolved_airport_codes(route_lines(spark, folder), airports(spark, folder))


def run_code_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return code_id_conflicts(route_lines(spark, folder))


def run_airport_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return airport_code_collisions(airports(spark, folder))


# DuckDB statements of the same queries, for checking the Spark plans.
_AIRPORT_CODES_SQL = """
, codes AS (
  SELECT DISTINCT code, airport_id, country FROM (
    SELECT iata AS code, airport_id, country FROM airports WHERE iata IS NOT NULL
    UNION ALL
    SELECT icao, airport_id, country FROM airports WHERE icao IS NOT NULL)
)
"""

TOP_SOURCE_COUNTRIES_SQL = VALID_ROUTES_SQL + _AIRPORT_CODES_SQL + """
SELECT country, "count", place FROM (
  SELECT c.country, count(*) AS "count",
    CAST(row_number() OVER (ORDER BY count(*) DESC, c.country) AS INTEGER) AS place
  FROM valid v JOIN codes c ON v.n_source_code = c.code GROUP BY c.country
) WHERE place <= 10
"""

TOP_DESTINATION_COUNTRIES_SQL = VALID_ROUTES_SQL + _AIRPORT_CODES_SQL + """
SELECT country, "count", place FROM (
  SELECT c.country, count(*) AS "count",
    CAST(row_number() OVER (ORDER BY count(*) DESC, c.country) AS INTEGER) AS place
  FROM valid v JOIN codes c ON v.n_destination_code = c.code GROUP BY c.country
) WHERE place <= 10
"""

TOP_AIRLINES_BY_ID_SQL = VALID_ROUTES_SQL + """
SELECT t.airlineId, a.name, t."count", t.place FROM (
  SELECT n_airline_id AS airlineId, count(*) AS "count",
    CAST(row_number() OVER (ORDER BY count(*) DESC, n_airline_id) AS INTEGER) AS place
  FROM valid WHERE n_airline_id IS NOT NULL GROUP BY 1
) t LEFT JOIN airlines a ON a.airline_id = t.airlineId WHERE t.place <= 10
"""

UNRESOLVED_AIRPORT_CODES_SQL = VALID_ROUTES_SQL + _AIRPORT_CODES_SQL + """
, ends AS (
  SELECT n_source_code AS code, 1 AS s, 0 AS d FROM valid
  UNION ALL SELECT n_destination_code, 0, 1 FROM valid
)
SELECT code, CAST(sum(s) AS BIGINT) AS as_source, CAST(sum(d) AS BIGINT) AS as_destination
FROM ends WHERE code NOT IN (SELECT code FROM codes) GROUP BY code
"""

CODE_ID_CONFLICTS_SQL = VALID_ROUTES_SQL + """
, ends AS (
  SELECT n_source_code AS code, n_source_id AS id FROM valid
  UNION ALL SELECT n_destination_code, n_destination_id FROM valid
)
SELECT code, list_sort(list(DISTINCT id)) AS ids, count(*) AS "rows"
FROM ends WHERE id IS NOT NULL GROUP BY code HAVING count(DISTINCT id) >= 2
"""

AIRPORT_CODE_COLLISIONS_SQL = """
SELECT iata, list_sort(list(airport_id)) AS airport_ids, count(*) AS airports
FROM airports WHERE iata IS NOT NULL GROUP BY iata HAVING count(*) >= 2
"""

RESOLVED_ROUTE_AIRPORTS_SQL = VALID_ROUTES_SQL + """
, codes AS (
  SELECT iata AS code, airport_id AS id FROM airports UNION SELECT icao, airport_id FROM airports
),
lowest AS (SELECT code, min(id) AS id FROM codes GROUP BY code),
ends AS (
  SELECT DISTINCT record_id, 's' AS side, n_source_code AS code, n_source_id AS id FROM raw
  UNION SELECT record_id, 'd', n_destination_code, n_destination_id FROM raw
),
found AS (
  SELECT record_id, side, coalesce(b.id, l.id, a.airport_id) AS id,
    CASE WHEN b.id IS NOT NULL THEN 'both' WHEN l.id IS NOT NULL THEN 'code'
      WHEN a.airport_id IS NOT NULL THEN 'id' ELSE 'none' END AS basis
  FROM ends e LEFT JOIN codes b ON b.code = e.code AND b.id = e.id
  LEFT JOIN lowest l ON l.code = e.code LEFT JOIN airports a ON a.airport_id = e.id
)
SELECT s.record_id, s.id AS source_id, s.basis AS source_basis, d.id AS destination_id,
  d.basis AS destination_basis
FROM found s JOIN found d ON s.record_id = d.record_id AND s.side = 's' AND d.side = 'd'
"""
