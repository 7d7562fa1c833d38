"""Batch job, CSV export and streaming jobs, including stop-and-restart runs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
import time

import pytest
from skyrank.plans.rankings import run_top_source_airports
from skyrank.sources.tables import route_lines
from skyrank.streaming.runner import partitions_for

# Made-up route lines: spelling variants of two airfields, and two lines with one defect each.
VALID = [
    "K7,12,QAD,501,LUM,502,,0,J41",
    "K7,\\N,qad ,\\N,VOS,503,Y,1,J41 D38",
    "K7,12, Qad,501,ZIR,\\N,N,0,\\N",
    "WX,9,VOS,503,QAD,501,\\N,2,",
    "WX,9,vos,7,LUM,502,Y,0,D38",
    "WX,,HELIPAD NORTH,,QAD,501,,0,H50",
]
INVALID = [
    "K7,12,QAD,501,LUM,502,,direct,J41",
    '"",12,QAD,501,LUM,502,,0,J41',
]


def folder_with(lines) -> str:
    folder = tempfile.mkdtemp(prefix="skyrank-job-")
    with open(os.path.join(folder, "routes.dat"), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Made-up (seconds after BASE, key) rows per arriving file; the last file arrives after a
# restart.
TIMED_FILES = [
    [(10.1, "P"), (10.2, "Q"), (11.1, "Q")],
    [(11.5, "P"), (11.6, "P"), (20.0, "R")],
    [(21.0, "R")],
    [(10.3, "LATE"), (22.0, "R")],
    [(50.0, "FLUSH")],
]


def write_timed(spark, folder, rows):
    data = [(BASE + dt.timedelta(seconds=s), k) for s, k in rows]
    spark.createDataFrame(data, "ts timestamp, k string").coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def test_state_partitions_follow_the_input(spark):
    cores = spark.sparkContext.defaultParallelism
    assert partitions_for(spark, 0) == partitions_for(spark, 1_000_000) == cores
    assert partitions_for(spark, 1_000_000 * cores + 1) == cores + 1


REPLAY_TOP_SQL = """
WITH numbered AS (
  SELECT record_id, upper(trim(source_airport, ' ')) AS code,
    row_number() OVER (ORDER BY record_id) - 1 AS seq
  FROM route_lines
  WHERE nullif(airline_code, '\\N') IS NOT NULL AND nullif(source_airport, '\\N') IS NOT NULL
    AND nullif(destination_airport, '\\N') IS NOT NULL
    AND regexp_full_match(nullif(stops, '\\N'), '-?[0-9]+')
    AND try_cast(stops AS INTEGER) IS NOT NULL
),
placed AS (
  SELECT code, floor(seq / 100) - k AS w FROM numbered, (SELECT unnest([0, 1]) AS k)
)
SELECT w, place, code, cnt FROM (
  SELECT w, code, count(*) AS cnt,
    row_number() OVER (PARTITION BY w ORDER BY count(*) DESC, code) AS place
  FROM placed GROUP BY w, code
) WHERE place <= 10
"""
