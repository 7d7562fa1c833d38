"""How routes and feeds change in time: versions of a route, active periods, rising airports.

Records count in the order of their event times, whenever they arrived; those
without one are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrank.operators.ranking import top_n_per_group
from skyrank.operators.spreading import spread, tasks_for
from skyrank.plans.routes import VALID_ROUTES_SQL, valid_routes
from skyrank.sources.tables import route_lines

DAY_MICROS = 24 * 3600 * 1_000_000


def day_number(time: str) -> Column:
    """UTC days since 1970, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / DAY_MICROS).cast("int")


def day_date(number: str) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.col(number))


def route_history(raw: DataFrame) -> DataFrame:
    """One row for each stretch of time in which a route kept its codeshare flag, stops and equipment.

    ``valid_to`` is the start of the route's next version, null for the last.  Of
    records with the same event time the one with the highest id counts.
    """
    route, state = ("airline_code", "source_code", "destination_code"), ("code_share", "stops", "equipment")
    records = valid_routes(raw, *route, *state, keep=("record_id", "event_time")).where("event_time is not null")
    moments = spread(records, tasks_for(raw), *route).groupBy(*route, "event_time").agg(
        F.max(F.struct("record_id", F.struct(*state).alias("state")))["state"].alias("state")
    )
    in_time = Window.partitionBy(*route).orderBy("event_time")
    versions = moments.withColumn("before", F.lag("state").over(in_time)).where(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    return versions.select(
        F.col("airline_code").alias("airlineCode"), F.col("source_code").alias("sourceCode"),
        F.col("destination_code").alias("destinationCode"), F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(in_time).alias("valid_to"),
        F.col("state.code_share").alias("codeShare"), "state.stops", "state.equipment",
    )


def _joined(periods: DataFrame, groups: list[str], silence_seconds: int) -> DataFrame:
    """Periods of each group with those joined that no longer silence parts."""
    in_time = Window.partitionBy(*groups).orderBy("period_start", "period_end")
    gap = F.unix_micros("period_start") - F.unix_micros(F.lag("period_end").over(in_time))
    starts = F.coalesce(gap > silence_seconds * 1_000_000, F.lit(True)).cast("int")
    return (
        periods.withColumn("_starts", starts)
        .withColumn("_period", F.sum("_starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*groups, "_period").agg(
            F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
            F.sum("routes").alias("routes"),
        ).drop("_period")
    )


def airline_activity_periods(raw: DataFrame, silence_seconds: int = 1800) -> DataFrame:
    """Periods in which an airline's records came at most ``silence_seconds`` apart, with their number.

    Records are first joined into periods within each hour, so that an airline
    with a large share of the feed is worked on by many tasks; then the few
    periods left of each airline are joined across hours.
    """
    moments = valid_routes(raw, "airline_code", keep=("event_time",)).where("event_time is not null").groupBy(
        F.col("airline_code").alias("airlineCode"), F.col("event_time").alias("period_start")
    ).agg(F.count("*").alias("routes")).withColumn("period_end", F.col("period_start"))
    hourly = moments.withColumn("_hour", F.floor(F.unix_micros("period_start") / 3_600_000_000))
    within = _joined(hourly, ["airlineCode", "_hour"], silence_seconds).drop("_hour")
    return _joined(within, ["airlineCode"], silence_seconds).select(
        "airlineCode", "period_start", "period_end", "routes"
    )


def rising_source_airports(raw: DataFrame, n: int = 10) -> DataFrame:
    """Each day's ``n`` source airports whose count rose most above their average of the week before.

    The rise is seven times the day's count less that of the seven days before.
    The first seven days have no full week before them and are left out.
    """
    days = valid_routes(raw, "source_code", keep=("event_time",)).where("event_time is not null").groupBy(
        F.col("source_code").alias("airportCode"), day_number("event_time").alias("_day")
    ).agg(F.count("*").alias("count"))
    first = days.agg(F.min("_day").alias("_first"))
    week = Window.partitionBy("airportCode").orderBy("_day").rangeBetween(-7, -1)
    rises = (
        days.withColumn("previous_week", F.coalesce(F.sum("count").over(week), F.lit(0)))
        .withColumn("rise", 7 * F.col("count") - F.col("previous_week"))
        .join(F.broadcast(first), (F.col("_day") >= F.col("_first") + 7) & (F.col("rise") > 0))
    )
    return top_n_per_group(rises, "_day", "airportCode", n, count_col="rise").select(
        day_date("_day").alias("day"), "place", "airportCode", "count", "previous_week"
    )


def run_route_history(spark: SparkSession, folder: str) -> DataFrame:
    return route_history(route_lines(spark, folder))


def run_airline_activity_periods(spark: SparkSession, folder: str) -> DataFrame:
    return airline_activity_periods(route_lines(spark, folder))


def run_rising_source_airports(spark: SparkSession, folder: str) -> DataFrame:
    return rising_source_airports(route_lines(spark, folder))


# DuckDB statements of the same results, for checking.
ROUTE_HISTORY_SQL = VALID_ROUTES_SQL + r"""
, moments AS (
  SELECT DISTINCT ON (a, s, d, event_time) n_airline_code AS a, n_source_code AS s, n_destination_code AS d,
    event_time, {'share': n_code_share, 'stops': n_stops, 'equipment': coalesce(list_transform(
      string_split(upper(trim(nullif(equipment, '\N'), ' ')), ' '), lambda c: {'code': c}), [])} AS state
  FROM valid WHERE event_time IS NOT NULL ORDER BY a, s, d, event_time, record_id DESC
),
versions AS (
  SELECT * FROM moments
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY a, s, d ORDER BY event_time)
)
SELECT a AS airlineCode, s AS sourceCode, d AS destinationCode, event_time AS valid_from,
  lead(event_time) OVER (PARTITION BY a, s, d ORDER BY event_time) AS valid_to,
  state.share AS codeShare, state.stops AS stops, state.equipment AS equipment
FROM versions
"""

AIRLINE_ACTIVITY_PERIODS_SQL = VALID_ROUTES_SQL + """
, gaps AS (
  SELECT n_airline_code AS airline, event_time, coalesce(event_time - lag(event_time) OVER w
    > INTERVAL 30 MINUTES, true) AS starts
  FROM valid WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY n_airline_code ORDER BY event_time)
),
numbered AS (
  SELECT *, sum(starts::int) OVER (PARTITION BY airline ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS p
  FROM gaps
)
SELECT airline AS airlineCode, min(event_time) AS period_start, max(event_time) AS period_end,
  count(*) AS routes FROM numbered GROUP BY airline, p
"""

RISING_SOURCE_AIRPORTS_SQL = VALID_ROUTES_SQL + """
, days AS (
  SELECT event_time::DATE AS day, n_source_code AS code, count(*) AS n
  FROM valid WHERE event_time IS NOT NULL GROUP BY ALL
),
weeks AS (
  SELECT x.day, x.code, x.n, coalesce(sum(y.n), 0)::BIGINT AS previous_week FROM days x
  LEFT JOIN days y ON x.code = y.code AND y.day BETWEEN x.day - 7 AND x.day - 1 GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY 7 * n - previous_week DESC, code) AS place,
  code AS airportCode, n AS count, previous_week
FROM weeks WHERE 7 * n > previous_week AND day >= (SELECT min(day) FROM days) + 7
QUALIFY place <= 10
"""
