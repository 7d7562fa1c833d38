"""Redelivered, late and returning records, layouts in force, and days ranked again, on small rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from skyrank.operators.asof import join_as_of
from skyrank.plans.quality import feed_layout_check
from skyrank.plans.refresh import daily_top, refresh_daily_top
from skyrank.sources.tables import ROUTE_LINES_DDL, route_lines_stream

START = dt.datetime(2024, 1, 1)


def record(number, minutes, source="AAA", destination="BBB", stops="0", file="f"):
    time = None if minutes is None else START + dt.timedelta(minutes=minutes)
    return (number, file, 1, time, "XX", None, source, None, destination, None, None, stops, None)


def stream_in(spark, folder, job, batches, **options) -> str:
    """Run a job on one batch after another, started again for each."""
    for rows in batches:
        spark.createDataFrame(rows, ROUTE_LINES_DDL).write.mode("append").parquet(f"{folder}/in")
        stream = route_lines_stream(spark, f"{folder}/in")
        job(spark, stream, f"{folder}/out", f"{folder}/checkpoint", bounded=True, **options)
    return f"{folder}/out"


def test_events_take_the_latest_state_before_them(spark):
    rng = random.Random(2)
    time = lambda: rng.choice([None, *(START + dt.timedelta(minutes=10 * rng.randrange(300)) for _ in range(9))])
    events = [(i, time()) for i in range(200)]
    states = [(i, time()) for i in range(40)]
    found = join_as_of(
        spark.createDataFrame(events, "event int, at timestamp"),
        spark.createDataFrame(states, "number int, since timestamp"), "at", "since", "number",
    ).collect()
    assert len(found) == len(events)
    for row in found:
        known = [(since, number) for number, since in states if row.at and since and since <= row.at]
        assert (row.state and row.state.number) == (max(known)[1] if known else None)
    none = spark.createDataFrame([], "number int, since timestamp")
    alone = join_as_of(spark.createDataFrame(events, "event int, at timestamp"), none, "at", "since", "number")
    assert alone.where("state is null").count() == len(events)


def test_files_are_checked_against_the_layout_in_force(spark):
    layout = lambda *names: '{"type": "record", "name": "r", "fields": [%s]}' % ", ".join(
        '{"name": "%s", "type": "string"}' % name for name in names
    )
    day = lambda number: START + dt.timedelta(days=number)
    schemas = spark.createDataFrame([
        (1, "s", 1, day(1), layout("a", "b")), (2, "s", 2, day(3), layout("a", "b", "c")),
        (3, "t", 1, day(3), layout("a")), (4, "s", 3, day(4), "no schema"),
    ], "schema_id int, subject string, version int, registered_at timestamp, avsc string")
    lines = [("early", 0, "a,b"), ("two", 2, "a,b"), ("two", 2, '"a,b",'), ("two", 2, "a"), ("two", 2, ""),
             ("one", 3, "a"), ("one", 3, ","), ("late", 5, " "), ("blank", 5, "")]
    table = spark.createDataFrame(
        [(i, file, i, day(at), line) for i, (file, at, line) in enumerate(lines)],
        "line_id long, feed_file string, line_no int, received_at timestamp, line string",
    )
    assert sorted(map(tuple, feed_layout_check(table, schemas).collect())) == [
        ("blank", 3, 1, 0, 0), ("early", None, None, 1, None), ("late", 3, 1, 1, 1), ("one", 3, 1, 2, 1),
        ("two", 1, 2, 3, 2),
    ]


def test_only_touched_days_are_ranked_again(spark, tmp_path):
    day = 24 * 60
    table = lambda rows: spark.createDataFrame(rows, ROUTE_LINES_DDL)
    first = [record(1, 0, file="a"), record(2, 1, "CCC", file="a"), record(3, day, file="a"),
             record(4, None, file="a")]
    late = [record(5, 2, "CCC", file="b"), record(6, 3 * day, file="b"), record(7, 3, stops="x", file="b")]
    folder = str(tmp_path / "top")
    days = [START.date() + dt.timedelta(days=number) for number in range(4)]
    assert refresh_daily_top(spark, table(first), folder) == [days[0], days[1]]
    untouched = {path: path.stat().st_mtime_ns for path in tmp_path.glob(f"top/top/day={days[1]}/*")}
    assert refresh_daily_top(spark, table(first + late), folder) == [days[0], days[3]]
    assert refresh_daily_top(spark, table(late), folder) == []
    assert untouched == {path: path.stat().st_mtime_ns for path in tmp_path.glob(f"top/top/day={days[1]}/*")}
    found = daily_top(spark, folder).orderBy("day", "place").collect()
    assert [tuple(row) for row in found] == [
        (days[0], 1, "CCC", 2), (days[0], 2, "AAA", 1), (days[1], 1, "AAA", 1), (days[3], 1, "AAA", 1)
    ]
    assert spark.read.parquet(f"{folder}/counts").agg(F.sum("count")).first()[0] == 5
