"""Row index, event-time front, delivery checks and sketches against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
import pytest
from pyspark.sql import functions as F

from skyrank.operators.arrival import late_rows
from skyrank.operators.delivery import repeated_keys
from skyrank.operators.sketches import frequent_items


def brute_late(rows, lateness):
    out = []
    for seq, ts in rows:
        if ts is None:
            continue
        before = [t for s, t in rows if s < seq and t is not None]
        if before and ts < max(before) - dt.timedelta(seconds=lateness):
            front = max(before)
            out.append((seq, ts, front, int((front - ts).total_seconds() // 1)))
    return sorted(out)


def test_late_rows_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows, clock = [], base
    for seq in range(300):
        clock += dt.timedelta(seconds=rng.randint(0, 400))
        ts = clock - dt.timedelta(seconds=rng.choice([0, 0, 0, 5000, 9000]))
        rows.append((seq * 3, None if rng.random() < 0.05 else ts))
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp_ntz").select(
        "seq", F.col("ts").cast("timestamp").alias("ts")
    )
    got = late_rows(df, "seq", "ts", 3600, bucket_width=16).select(
        "seq", F.col("ts").cast("timestamp_ntz"), F.col("latest_seen").cast("timestamp_ntz"),
        "delay_seconds",
    )
    assert sorted(tuple(r) for r in got.collect()) == brute_late(rows, 3600)


def test_repeated_keys_identical_with_nulls(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "b", 1), (2, "b", 2), (3, "c", None)]
    df = spark.createDataFrame(rows, "id bigint, x string, y int")
    got = sorted(tuple(r) for r in repeated_keys(df, "id").collect())
    assert got == [(1, 2, True), (2, 2, False)]


@pytest.mark.parametrize("capacity", [40, 200, 1000])
def test_frequent_items_error_bound(spark, capacity):
    rng = random.Random(11)
    # A skewed key set: one hot key with a third of the rows and a long tail.
    values = ["HOT"] * 3000 + [f"K{rng.randint(0, 400)}" for _ in range(6000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "code string").repartition(5)
    estimates = {r["code"]: r["count"] for r in frequent_items(df, "code", capacity).collect()}
    exact = Counter(values)
    bound = 2.7 * len(values) / capacity if capacity < len(exact) else 0
    for code, true in exact.items():
        assert abs(estimates.get(code, 0) - true) <= bound
    assert estimates["HOT"] >= 3000 - bound


def test_join_reference_both_strategies_agree(spark):
    from skyrank.operators.joins import join_reference

    rng = random.Random(5)
    large = spark.createDataFrame(
        [(i, "HUB" if i % 3 == 0 else f"C{rng.randint(0, 30)}") for i in range(900)],
        "id bigint, code string",
    )
    ref = spark.createDataFrame(
        [(f"C{i}", i) for i in range(0, 31, 2)] + [("HUB", 100), ("HUB", 101)],
        "code string, airport int",
    )
    broadcast = join_reference(large, ref, "code", spread_by=["id"])
    salted = join_reference(large, ref, "code", spread_by=["id"], max_broadcast_rows=0,
                            salt_buckets=7)
    plain = large.join(ref, "code")
    expected = sorted(tuple(r) for r in plain.collect())
    assert sorted(tuple(r) for r in broadcast.select(*plain.columns).collect()) == expected
    assert sorted(tuple(r) for r in salted.select(*plain.columns).collect()) == expected


def test_row_index_of_a_scan_ignores_file_splits(spark):
    import tempfile

    from skyrank.plans.quality import row_index
    from tests.conftest import data_dir

    source = spark.read.parquet(f"{data_dir('odd')}/route_lines.parquet")
    folder = tempfile.mkdtemp(prefix="skyrank-split-")
    source.repartition(5, F.rand(seed=3)).write.mode("overwrite").parquet(folder)
    expected = sorted(r["record_id"] for r in source.select("record_id").collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = row_index(spark.read.parquet(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_index = sorted(got, key=lambda r: r["row_index"])
    assert [r["row_index"] for r in by_index] == list(range(len(expected)))
    assert [r["record_id"] for r in by_index] == expected
