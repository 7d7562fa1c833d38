"""Keep each day's busiest source airports up to date without counting old days again.

Files come in over several runs and may hold late records of any day.  Every run
stores its own counts by day and then ranks only the days it touched, from the
counts of all runs.  Files taken in are listed at the very end of a run, so a
run that broke off can be repeated with the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.operators.ranking import count_by, top_n_per_group
from skyrank.plans.history import day_date, day_number
from skyrank.plans.routes import valid_routes


def _finished_runs(spark: SparkSession, ledger: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{ledger}/run=*/_SUCCESS")
    return len(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def refresh_daily_top(spark: SparkSession, raw: DataFrame, folder: str, n: int = 10) -> list:
    """Take in the files (``feed_file``) of ``raw`` that are new, and rank again the days they touch.

    Returns these days.  Below ``folder``: ``files`` lists what each run took in,
    ``counts`` holds its valid records by day and source, and ``top`` the
    rankings by day, of which all other days stay as they are.
    """
    run = _finished_runs(spark, f"{folder}/files")
    new = raw
    if run:
        new = raw.join(spark.read.parquet(f"{folder}/files").select("feed_file"), "feed_file", "left_anti")
    days = valid_routes(new, "source_code", keep=("event_time",)).where("event_time is not null").select(
        day_number("event_time").alias("_day"), F.col("source_code").alias("airportCode")
    )
    count_by(days, "_day", "airportCode").select(day_date("_day").alias("day"), "airportCode", "count").write.mode(
        "overwrite"
    ).parquet(f"{folder}/counts/run={run}")
    # A day is a few bytes, and a feed holds a few thousand of them at most.
    counts = spark.read.parquet(f"{folder}/counts").where(F.col("run") <= run)
    touched = [row.day for row in counts.where(F.col("run") == run).select("day").distinct().collect()]
    if touched:
        total = counts.where(F.col("day").isin(touched)).groupBy("day", "airportCode").agg(
            F.sum("count").alias("count")
        )
        top_n_per_group(total, "day", "airportCode", n).repartition("day").write.partitionBy("day").mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").parquet(f"{folder}/top")
    new.select("feed_file").distinct().write.mode("overwrite").parquet(f"{folder}/files/run={run}")
    return sorted(touched)


def daily_top(spark: SparkSession, folder: str) -> DataFrame:
    """The rankings that ``refresh_daily_top`` keeps: ``day``, ``place``, ``airportCode``, ``count``."""
    return spark.read.parquet(f"{folder}/top").select(
        F.col("day").cast("date").alias("day"), "place", "airportCode", "count"
    )
