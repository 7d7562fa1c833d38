"""Feed health: redelivery, arrival order, lateness and per-file and per-hour quality.

These queries watch the raw feed before anything is counted: which lines
were delivered twice, how far behind the event-time front rows arrive (to
size a streaming job's lateness allowance), how each feed file parses and how
many valid and invalid records every hour holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.functions.validation import failure_checks, is_valid
from skyrank.operators.arrival import late_rows
from skyrank.operators.delivery import repeated_keys
from skyrank.operators.indexing import with_row_index
from skyrank.plans.routes import ROUTE_LINES, VALID_ROUTES_SQL
from skyrank.operators.asof import join_as_of
from skyrank.sources.avro_schema import avro_schema_fields
from skyrank.sources.route_csv import field_count, parse_route_line
from skyrank.sources.tables import feed_lines, route_lines, route_schemas


def redelivered_lines(raw: DataFrame) -> DataFrame:
    """Record ids delivered more than once, with the count and whether all copies are equal."""
    return repeated_keys(raw, "record_id")


def row_index(raw: DataFrame) -> DataFrame:
    """record_id and a gap-free 0..n-1 number in ascending record_id (arrival order).

    ``raw`` is expected to be the route_lines scan, whose splits are stable.
    """
    return with_row_index(raw.select("record_id"), "record_id", input_is_scan=True)


def late_route_rows(raw: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Records arriving more than ``lateness_seconds`` behind the latest earlier event time.

    Redelivered copies are identical and share a record id, so they are
    merged first (a combining aggregate, safe for any number of copies).
    """
    once = raw.select("record_id", "event_time").dropDuplicates(["record_id"])
    late = late_rows(once, "record_id", "event_time", lateness_seconds)
    return late.select("record_id", "event_time", "latest_seen", "delay_seconds")


def hourly_route_counts(raw: DataFrame) -> DataFrame:
    """Valid and invalid records per UTC hour of event time (hours with records only)."""
    valid = is_valid(ROUTE_LINES.checks())
    return (
        raw.filter(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", "1 hour").start.alias("hourStart"))
        .agg(
            F.count(F.when(valid, F.lit(1))).alias("validRoutes"),
            F.count(F.when(~valid, F.lit(1))).alias("invalidRoutes"),
        )
    )


def feed_layout_check(lines: DataFrame, schemas: DataFrame) -> DataFrame:
    """How many lines of each feed file fit the record layout in force when the file arrived.

    That layout is the latest accepted schema registered by then, whatever its
    subject.  Files from before any have null ``schema_id``, ``fields`` and
    ``fitting_lines``.
    """
    layouts = (
        avro_schema_fields(schemas).where("accepted").groupBy("schema_id")
        .agg(F.count("*").cast("int").alias("fields"))
        .join(schemas.select("schema_id", "registered_at"), "schema_id")
    )
    widths = lines.groupBy(
        "feed_file", F.when(F.col("line") != "", field_count("line")).alias("width")
    ).agg(F.count("*").alias("n"), F.min("received_at").alias("received_at"))
    width = F.struct("width", "n")
    files = widths.groupBy("feed_file").agg(
        F.min("received_at").alias("received_at"), F.collect_list(width).alias("widths")
    )
    total = lambda rows: F.aggregate(rows, F.lit(0).cast("long"), lambda sum_, row: sum_ + row["n"])
    fitting = F.filter("widths", lambda row: row["width"] == F.col("layout.fields"))
    return join_as_of(files, layouts, "received_at", "registered_at", "schema_id", "layout").select(
        "feed_file", "layout.schema_id", "layout.fields",
        total(F.filter("widths", lambda row: row["width"].isNotNull())).alias("lines"),
        F.when(F.col("layout").isNotNull(), total(fitting)).alias("fitting_lines"),
    )


def feed_file_quality(lines: DataFrame) -> DataFrame:
    """Per feed file: lines, blank, short and long lines, and invalid and valid lines.

    Lines are parsed with the route-file rules (quoted commas do not split,
    missing trailing fields are null).  blank + invalid + valid = lines.
    """
    fields = parse_route_line("line")
    checks = failure_checks(
        fields["airlineCode"], fields["sourceAirport"], fields["destinationAirport"],
        fields["stops"],
    )
    blank = F.col("line") == F.lit("")
    n_fields = field_count("line")
    valid = ~blank & is_valid(checks)
    return lines.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(blank, F.lit(1))).alias("blank_lines"),
        F.count(F.when(~blank & (n_fields < 9), F.lit(1))).alias("short_lines"),
        F.count(F.when(~blank & (n_fields > 9), F.lit(1))).alias("long_lines"),
        F.count(F.when(~blank & ~valid, F.lit(1))).alias("invalid_lines"),
        F.count(F.when(valid, F.lit(1))).alias("valid_lines"),
    )


def run_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return redelivered_lines(route_lines(spark, folder))


def run_row_index(spark: SparkSession, folder: str) -> DataFrame:
    return row_index(route_lines(spark, folder))


def run_late_route_rows(spark: SparkSession, folder: str) -> DataFrame:
    return late_route_rows(route_lines(spark, folder))


def run_hourly_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_route_counts(route_lines(spark, folder))


def run_feed_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    return feed_layout_check(feed_lines(spark, folder), route_schemas(spark, folder))


def run_feed_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return feed_file_quality(feed_lines(spark, folder))


# DuckDB statements of the same queries, for checking the Spark plans.
REDELIVERED_LINES_SQL = """
SELECT record_id, count(*) AS deliveries,
  count(DISTINCT (feed_file, line_no, event_time, airline_code, airline_id, source_airport,
    source_airport_id, destination_airport, destination_airport_id, codeshare, stops,
    equipment)) = 1 AS identical
FROM route_lines GROUP BY record_id HAVING count(*) > 1
"""

ROW_INDEX_SQL = """
SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS row_index FROM route_lines
"""

LATE_ROUTE_ROWS_SQL = """
WITH once AS (SELECT DISTINCT record_id, event_time FROM route_lines),
front AS (
  SELECT record_id, event_time,
    max(event_time) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS latest_seen
  FROM once WHERE event_time IS NOT NULL
)
SELECT record_id, event_time, latest_seen,
  CAST(floor((epoch_us(latest_seen) - epoch_us(event_time)) / 1000000) AS BIGINT)
    AS delay_seconds
FROM front WHERE event_time < latest_seen - INTERVAL 1 HOUR
"""

HOURLY_ROUTE_COUNTS_SQL = VALID_ROUTES_SQL + """
SELECT date_trunc('hour', event_time) AS hourStart,
  count(*) FILTER (WHERE n_airline_code IS NOT NULL AND n_source_code IS NOT NULL
    AND n_destination_code IS NOT NULL AND n_stops IS NOT NULL) AS validRoutes,
  count(*) FILTER (WHERE NOT (n_airline_code IS NOT NULL AND n_source_code IS NOT NULL
    AND n_destination_code IS NOT NULL AND n_stops IS NOT NULL)) AS invalidRoutes
FROM raw WHERE event_time IS NOT NULL GROUP BY 1
"""
