"""Stored Parquet tables of a route dataset folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``route_lines`` (raw route records), ``feed_lines`` (raw feed text),
``airports``, ``airlines`` and ``route_schemas``.  Reads are lazy, so filters
and column selections of the queries reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skyrank.session import list_in_few_tasks


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of dataset ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def route_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "route_lines")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def airlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airlines")


def route_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "route_schemas")


# Layout of the route_lines table, needed up front to read its files as a stream.
ROUTE_LINES_DDL = (
    "record_id bigint, feed_file string, line_no int, event_time timestamp, "
    "airline_code string, airline_id string, source_airport string, source_airport_id string, "
    "destination_airport string, destination_airport_id string, codeshare string, "
    "stops string, equipment string"
)


def file_stream_reader(spark: SparkSession, max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = None) -> DataStreamReader:
    """A reader of arriving files whose micro-batches take at most so many files or bytes.

    A limit in bytes keeps micro-batches few however small the files are.  Only one of the two limits can be given.
    """
    list_in_few_tasks(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader


def route_lines_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of route_lines arriving under ``path``, read as a stream."""
    reader = file_stream_reader(spark, max_files_per_trigger, max_bytes_per_trigger)
    return reader.schema(ROUTE_LINES_DDL).parquet(path)
