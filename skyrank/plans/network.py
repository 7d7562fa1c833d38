"""The route network behind the raw feed: current routes, airline profiles, airport importance.

Every plan first reduces the feed to one row per route (airline, source and
destination, or source and destination), so what is joined and iterated
afterwards grows with the network and not with the number of feed records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.operators.spreading import spread, tasks_for
from skyrank.plans.routes import VALID_ROUTES_SQL, valid_routes
from skyrank.session import checkpoint_root
from skyrank.sources.tables import airports, route_lines

EARTH_RADIUS_KM = 6371.0
#: Parts of a route's records, by record id.
SHARES = 8


def current_routes(raw: DataFrame) -> DataFrame:
    """One row per airline, source and destination with the details of its latest record.

    The latest record has the highest event time, then the highest record id;
    a record without an event time counts as the earliest.  Each route is first
    worked on in ``SHARES`` parts, so that a busy one does not end up in one task.
    """
    route, tasks = ("airline_code", "source_code", "destination_code"), tasks_for(raw)
    routes = valid_routes(
        raw, *route, "code_share", "stops", "equipment", keep=("record_id", "event_time"),
    ).withColumn("share", F.pmod("record_id", F.lit(SHARES)))
    # Structs compare field by field with null first, which is the order wanted here.
    latest = F.max(F.struct("event_time", "record_id", "code_share", "stops", "equipment"))
    shares = spread(routes, tasks, *route, "share").groupBy(*route, "share").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct("record_id").alias("records"),
        latest.alias("latest"),
    )
    return spread(shares, tasks, *route).groupBy(*route).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("records").alias("records"), F.max("latest").alias("latest"),
    ).select(
        F.col("airline_code").alias("airlineCode"),
        F.col("source_code").alias("sourceCode"),
        F.col("destination_code").alias("destinationCode"),
        "first_seen", "last_seen", "records",
        F.col("latest.code_share").alias("codeShare"), "latest.stops", "latest.equipment",
    )


def airport_places(airports_df: DataFrame) -> DataFrame:
    """(code, country, latitude, longitude) of the airport with the lowest id under each code."""
    place = F.struct(F.col("airport_id").isNull(), "airport_id", "country", "latitude", "longitude")
    return (
        airports_df.select(F.explode(F.array("iata", "icao")).alias("code"), place.alias("place"))
        .where("code is not null")
        .groupBy("code").agg(F.min("place").alias("place"))
        .select("code", "place.country", "place.latitude", "place.longitude")
    )


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two points in degrees on a sphere; null if a coordinate is missing."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    h = (
        F.pow(F.sin((lat_b - lat_a) / 2), 2)
        + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    )
    # `least` skips nulls, so a missing coordinate has to be passed on by hand.
    return F.when(h.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def airline_networks(raw: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Airport pairs, airports, countries and distances that each airline serves."""
    pairs = valid_routes(raw, "airline_code", "source_code", "destination_code").distinct()
    places = airport_places(airports_df)
    end = lambda name: places.select(
        F.col("code").alias(f"{name}_code"), F.struct("country", "latitude", "longitude").alias(name)
    )
    placed = pairs.join(end("source"), "source_code", "left").join(
        end("destination"), "destination_code", "left"
    )
    km = great_circle_km(
        F.col("source.latitude"), F.col("source.longitude"),
        F.col("destination.latitude"), F.col("destination.longitude"),
    )
    distances = placed.groupBy("airline_code").agg(
        F.count("*").alias("pairs"), F.avg(km).alias("mean_km"), F.max(km).alias("longest_km")
    )
    served = placed.select("airline_code", F.explode(F.array(
        F.struct(F.col("source_code").alias("code"), F.col("source.country").alias("country")),
        F.struct(F.col("destination_code").alias("code"),
                 F.col("destination.country").alias("country")),
    )).alias("end")).groupBy("airline_code").agg(
        F.count_distinct("end.code").alias("airports"),
        F.count_distinct("end.country").alias("countries"),
    )
    return distances.join(served, "airline_code").select(
        F.col("airline_code").alias("airlineCode"),
        "pairs", "airports", "countries", "mean_km", "longest_km",
    )


def airport_importance(raw: DataFrame, follow: float = 0.85, tolerance: float = 1e-11) -> DataFrame:
    """The long-run share of steps that end at each airport (``airportCode``, ``importance``).

    A traveller follows a route record from the present airport with
    probability ``follow`` and otherwise, or where no route starts, goes to any
    airport.  Shares are passed along the routes until one more step moves less
    than ``tolerance`` of the total.  Only sums reach the driver.
    """
    checkpoint_root(raw.sparkSession)
    counts = valid_routes(raw, "source_code", "destination_code").groupBy(
        "source_code", "destination_code"
    ).agg(F.count("*").alias("n")).checkpoint()
    starting = counts.groupBy("source_code").agg(F.sum("n").alias("total"))
    routes = counts.join(starting, "source_code").select(
        "source_code", "destination_code", (F.col("n") / F.col("total")).alias("share")
    ).checkpoint()
    ends = counts.select(F.explode(F.array(
        F.struct(F.col("source_code").alias("code"), F.lit(False).alias("last")),
        F.struct(F.col("destination_code").alias("code"), F.lit(True).alias("last")),
    )).alias("end"))
    nodes = ends.groupBy("end.code").agg(F.min("end.last").alias("last")).checkpoint()
    size = nodes.count()
    if not size:
        return nodes.select(F.col("code").alias("airportCode"), F.lit(0.0).alias("importance"))

    state = nodes.withColumn("importance", F.lit(1.0 / size))
    stuck = state.agg(F.sum(F.when(F.col("last"), F.col("importance")))).first()[0] or 0.0
    moved = 1.0
    while moved > tolerance:
        received = routes.join(state, F.col("source_code") == F.col("code")).groupBy(
            "destination_code"
        ).agg(F.sum(F.col("share") * F.col("importance")).alias("received"))
        anywhere = (1 - follow + follow * stuck) / size
        state = state.join(received, F.col("code") == F.col("destination_code"), "left").select(
            "code", "last", F.col("importance").alias("before"),
            (F.coalesce("received", F.lit(0.0)) * follow + anywhere).alias("importance"),
        ).checkpoint()
        stuck, moved = state.agg(
            F.coalesce(F.sum(F.when(F.col("last"), F.col("importance"))), F.lit(0.0)),
            F.sum(F.abs(F.col("importance") - F.col("before"))),
        ).first()
        state = state.drop("before")
    return state.select(F.col("code").alias("airportCode"), "importance")


def run_current_routes(spark: SparkSession, folder: str) -> DataFrame:
    return current_routes(route_lines(spark, folder))


def run_airline_networks(spark: SparkSession, folder: str) -> DataFrame:
    return airline_networks(route_lines(spark, folder), airports(spark, folder))


def run_airport_importance(spark: SparkSession, folder: str) -> DataFrame:
    return airport_importance(route_lines(spark, folder))


# DuckDB statements of the same results, for checking.
CURRENT_ROUTES_SQL = VALID_ROUTES_SQL + r"""
SELECT n_airline_code AS airlineCode, n_source_code AS sourceCode,
  n_destination_code AS destinationCode, min(event_time) AS first_seen,
  max(event_time) AS last_seen, count(DISTINCT record_id) AS records,
  first(n_code_share ORDER BY event_time DESC NULLS LAST, record_id DESC) AS codeShare,
  first(n_stops ORDER BY event_time DESC NULLS LAST, record_id DESC) AS stops,
  first(coalesce(list_transform(
      string_split(upper(trim(nullif(equipment, '\N'), ' ')), ' '), lambda c: {'code': c}), [])
    ORDER BY event_time DESC NULLS LAST, record_id DESC) AS equipment
FROM valid GROUP BY ALL
"""

AIRLINE_NETWORKS_SQL = VALID_ROUTES_SQL + r"""
, pairs AS (
  SELECT DISTINCT n_airline_code AS airline, n_source_code AS s, n_destination_code AS d FROM valid
),
places AS (
  SELECT DISTINCT ON (code) code, country, latitude AS lat, longitude AS lon
  FROM (SELECT iata AS code, * FROM airports UNION ALL SELECT icao AS code, * FROM airports)
  WHERE code IS NOT NULL ORDER BY code, airport_id NULLS LAST
),
flown AS (
  SELECT airline, s, d, a.country AS s_country, b.country AS d_country,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
      + 0 * (a.lat + a.lon + b.lat + b.lon) AS km
  FROM pairs LEFT JOIN places a ON a.code = s LEFT JOIN places b ON b.code = d
),
served AS (
  SELECT airline, s AS code, s_country AS country FROM flown
  UNION ALL SELECT airline, d, d_country FROM flown
)
SELECT airline AS airlineCode, pairs, airports, countries, mean_km, longest_km
FROM (SELECT airline, count(*) AS pairs, avg(km) AS mean_km, max(km) AS longest_km
      FROM flown GROUP BY airline)
JOIN (SELECT airline, count(DISTINCT code) AS airports, count(DISTINCT country) AS countries
      FROM served GROUP BY airline) USING (airline)
"""
