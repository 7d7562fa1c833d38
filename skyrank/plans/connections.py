"""How airports are connected: who lies near, how few flights lead there, how tightly neighbours link up.

The feed is first reduced to distinct connections, so what is joined again and
again grows with the network and not with the number of feed records.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.operators.indexing import with_row_index
from skyrank.operators.spreading import spread, tasks_for
from skyrank.plans.network import EARTH_RADIUS_KM, great_circle_km
from skyrank.plans.routes import VALID_ROUTES_SQL, valid_routes
from skyrank.session import checkpoint_root
from skyrank.sources.tables import airports, route_lines


def nearby_airports(airports_df: DataFrame, max_km: float = 500.0) -> DataFrame:
    """Pairs of airports at most ``max_km`` apart on the sphere, with their ``distance_km``.

    Airports are sorted into cubes as wide as the straight line through the earth
    between two points that far apart.  Near airports are then in the same or in
    touching cubes, at the poles and across the 180th meridian too.
    """
    if max_km < 0:
        raise ValueError("max_km must not be negative")
    arc = min(max_km / EARTH_RADIUS_KM, math.pi)
    # A little wider, so that rounding never puts a pair further apart; a metre at least.
    width = max(2 * EARTH_RADIUS_KM * math.sin(arc / 2) * (1 + 1e-6), 1e-3)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    placed = airports_df.where("latitude is not null and longitude is not null").select(
        "airport_id", "latitude", "longitude",
        *(F.floor(EARTH_RADIUS_KM * part / width).alias(axis) for part, axis in zip(point, "xyz")),
    )
    around = placed
    for axis in "xyz":
        reach = F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1))))
        around = around.withColumn(axis, reach)
    others = placed.select(
        F.col("airport_id").alias("other_id"), F.col("latitude").alias("other_latitude"),
        F.col("longitude").alias("other_longitude"), "x", "y", "z",
    )
    km = great_circle_km(*map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude")))
    return (
        around.join(others, ["x", "y", "z"]).where("airport_id < other_id")
        .select("airport_id", "other_id", km.alias("distance_km")).where(F.col("distance_km") <= max_km)
    )


def fewest_flights_per_airline(raw: DataFrame) -> DataFrame:
    """The fewest flights of an airline that lead from its base to each airport it names.

    The base is the airline's most frequent source.  Airports are reached one
    flight further each round, for all airlines at once, until no new one is
    found; those never reached have null ``flights``.
    """
    checkpoint_root(raw.sparkSession)
    keys = ("airline_code", "source_code", "destination_code")
    counts = valid_routes(raw, *keys).groupBy(*keys).agg(F.count("*").alias("n")).checkpoint()
    departures = counts.groupBy("airline_code", "source_code").agg(F.sum("n").alias("n"))
    bases = departures.groupBy("airline_code").agg(
        F.min(F.struct(-F.col("n"), F.col("source_code").alias("code")))["code"].alias("code")
    )
    reached = bases.withColumn("flights", F.lit(0)).checkpoint()
    newest, flights = reached, 0
    while not newest.isEmpty():
        flights += 1
        newest = (
            newest.select("airline_code", F.col("code").alias("source_code"))
            .join(counts, ["airline_code", "source_code"])
            .select("airline_code", F.col("destination_code").alias("code")).distinct()
            .join(reached, ["airline_code", "code"], "left_anti")
            .withColumn("flights", F.lit(flights)).checkpoint()
        )
        reached = reached.unionByName(newest)
    served = counts.select(
        "airline_code", F.explode(F.array("source_code", "destination_code")).alias("code")
    ).distinct()
    return served.join(reached, ["airline_code", "code"], "left").select(
        F.col("airline_code").alias("airlineCode"), F.col("code").alias("airportCode"), "flights"
    )


def airport_trios(raw: DataFrame) -> DataFrame:
    """Neighbours of each airport, trios of connected airports it is in, and its ``clustering``.

    Airports are numbered by their neighbours, and each connection points from
    the lower number to the higher.  Every trio is then found once, from its least
    connected airport, and no hub has many connections pointing away from it.
    What two connected airports both point at closes a trio, so lists of numbers
    meet, one pair for each connection, and not a row for each pair of neighbours.
    """
    checkpoint_root(raw.sparkSession)
    ends = valid_routes(raw, "source_code", "destination_code").distinct().checkpoint()
    links = ends.where("source_code <> destination_code").select(
        F.least("source_code", "destination_code").alias("a"),
        F.greatest("source_code", "destination_code").alias("b"),
    ).distinct()
    degrees = with_row_index(
        links.select(F.explode(F.array("a", "b")).alias("code")).groupBy("code").agg(
            F.count("*").alias("neighbours")
        ), "neighbours", "number",
    ).withColumn("number", F.col("number").cast("int")).checkpoint()
    number = lambda name: degrees.select(F.col("code").alias(name), F.col("number").alias(f"number_{name}"))
    ahead = links.join(number("a"), "a").join(number("b"), "b").groupBy(
        F.least("number_a", "number_b").alias("low")
    ).agg(F.sort_array(F.collect_list(F.greatest("number_a", "number_b"))).alias("ahead")).checkpoint()
    tasks = tasks_for(ahead.select(F.explode("ahead")))
    pairs = ahead.select("low", "ahead", F.posexplode("ahead").alias("at", "middle")).select(
        "low", "middle", F.slice("ahead", F.col("at") + 2, F.size("ahead")).alias("others")
    ).where(F.size("others") > 0)
    closed = spread(pairs, tasks, "middle").join(
        spread(ahead.withColumnRenamed("low", "middle"), tasks, "middle").hint("merge"), "middle"
    ).select("low", "middle", F.array_intersect("others", "ahead").alias("last"))
    found = F.size("last").cast("long")
    members = closed.where(F.size("last") > 0).select(F.inline(F.concat(
        F.array(*(F.struct(F.col(name).alias("number"), found.alias("trios")) for name in ("low", "middle"))),
        F.transform("last", lambda last: F.struct(last.alias("number"), F.lit(1).cast("long").alias("trios"))),
    ))).groupBy("number").agg(F.sum("trios").alias("trios")).join(degrees, "number").select("code", "trios")
    degrees = degrees.drop("number")
    codes = ends.select(F.explode(F.array("source_code", "destination_code")).alias("code")).distinct()
    pairs = F.col("neighbours") * (F.col("neighbours") - 1)
    return codes.join(degrees, "code", "left").join(members, "code", "left").na.fill(
        0, ["neighbours", "trios"]
    ).select(
        F.col("code").alias("airportCode"), "neighbours", "trios",
        F.when(pairs > 0, 2 * F.col("trios") / pairs).alias("clustering"),
    )


def run_nearby_airports(spark: SparkSession, folder: str) -> DataFrame:
    return nearby_airports(airports(spark, folder))


def run_fewest_flights_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    return fewest_flights_per_airline(route_lines(spark, folder))


def run_airport_trios(spark: SparkSession, folder: str) -> DataFrame:
    return airport_trios(route_lines(spark, folder))


# DuckDB statements of the same results, for checking.
NEARBY_AIRPORTS_SQL = """
SELECT * FROM (
  SELECT a.airport_id, b.airport_id AS other_id,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM airports a JOIN airports b ON a.airport_id < b.airport_id
  WHERE a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL
) WHERE distance_km <= 500
"""

FEWEST_FLIGHTS_PER_AIRLINE_SQL = VALID_ROUTES_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, flown AS (
  SELECT DISTINCT n_airline_code AS airline, n_source_code AS s, n_destination_code AS d FROM valid
),
bases AS (
  SELECT DISTINCT ON (airline) airline, code FROM (
    SELECT n_airline_code AS airline, n_source_code AS code, count(*) AS n FROM valid GROUP BY ALL
  ) ORDER BY airline, n DESC, code
),
steps AS (
  SELECT airline, code, 0 AS flights FROM bases
  UNION
  SELECT airline, d, flights + 1 FROM steps JOIN flown USING (airline)
  WHERE s = code AND flights < 40
)
SELECT airline AS airlineCode, code AS airportCode, min(flights) AS flights
FROM (SELECT airline, s AS code FROM flown UNION SELECT airline, d FROM flown)
LEFT JOIN steps USING (airline, code) GROUP BY ALL
"""

AIRPORT_TRIOS_SQL = VALID_ROUTES_SQL + """
, links AS (
  SELECT n_source_code AS a, n_destination_code AS b FROM valid WHERE a <> b
  UNION SELECT n_destination_code, n_source_code FROM valid WHERE n_source_code <> n_destination_code
),
trios AS (
  SELECT x.a AS code, count(*) // 2 AS trios
  FROM links x JOIN links y ON x.b = y.a JOIN links z ON y.b = z.a AND z.b = x.a GROUP BY ALL
),
degrees AS (SELECT a AS code, count(*) AS neighbours FROM links GROUP BY ALL)
SELECT code AS airportCode, coalesce(neighbours, 0) AS neighbours, coalesce(trios, 0) AS trios,
  CASE WHEN neighbours > 1 THEN 2 * coalesce(trios, 0) / (neighbours * (neighbours - 1)) END AS clustering
FROM (SELECT n_source_code AS code FROM valid UNION SELECT n_destination_code FROM valid)
LEFT JOIN degrees USING (code) LEFT JOIN trios USING (code)
"""
