"""Field parsing and validation rules on small hand-made rows, odd ones included."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyrank.functions import (
    codeshare_flag,
    equipment_list,
    equipment_pieces,
    normalize_code,
    optional_int,
    strict_int,
)
from skyrank.plans.routes import ROUTE_LINES, invalid_routes, normalize_routes


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_normalize_code(spark):
    # Made-up code texts with the defects seen in feeds.
    values = ["abc", "  VMV", "VMV  ", "   ", "VMV\t", "\\N", None, "bué", " a b "]
    assert one_column(spark, values, normalize_code) == [
        "ABC", "VMV", "VMV", "", "VMV\t", None, None, "BUÉ", "A B",
    ]


def test_optional_int(spark):
    values = ["12", " 12 ", "\\N", None, "1.5", "3000000000", "8a", "+5", "-3", "", "12\t"]
    assert one_column(spark, values, optional_int) == [
        12, 12, None, None, None, None, None, None, -3, None, None,
    ]


def test_strict_int_rejects_padding(spark):
    assert one_column(spark, ["0", " 1", "-1", "2147483647", "2147483648", "x"], strict_int) == [
        0, None, -1, 2147483647, None, None,
    ]


def test_codeshare_flag(spark):
    values = ["Y", "y", " Y", "N", "\\N", "", None, "YY"]
    assert one_column(spark, values, codeshare_flag) == [
        True, True, False, False, False, False, False, False,
    ]


def test_equipment_list(spark):
    values = ["320", " 320 738 ", "320  e90", None, "\\N", "   "]
    got = one_column(spark, values, equipment_list)
    assert [[e["code"] for e in row] for row in got] == [
        ["320"], ["320", "738"], ["320", "", "E90"], [], [], [""],
    ]
    pieces = one_column(spark, values, equipment_pieces)
    assert pieces == [["320"], ["320", "738"], ["320", "E90"], [], [], []]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aBc \tX1é", max_size=6), min_size=1, max_size=8))
def test_normalize_is_idempotent_and_case_blind(spark, values):
    once = one_column(spark, values, normalize_code)
    twice = one_column(spark, once, normalize_code)
    lowered = one_column(spark, [v.lower() for v in values], normalize_code)
    assert once == twice == lowered


RAW_DDL = (
    "record_id bigint, airline_code string, airline_id string, source_airport string, "
    "source_airport_id string, destination_airport string, destination_airport_id string, "
    "codeshare string, stops string, equipment string"
)


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


def test_first_failing_column_order(spark):
    # Made-up raw records, one defect each.
    rows = [
        (1, None, "1", "AAA", "1", "BBB", "2", None, "0", None),
        (2, "XX", "1", "\\N", "1", None, "2", None, "x", None),
        (3, "XX", "1", "AAA", "1", None, "2", None, "x", None),
        (4, "XX", "1", "AAA", "1", "BBB", "2", None, "-", None),
        (5, "XX", "1", "AAA", "1", "BBB", "2", None, None, None),
        (6, "XX", "1", "   ", "z", "BBB", "2", "q", "-1", "\\N"),
    ]
    bad = invalid_routes(raw_rows(spark, rows), keep=("record_id",)).orderBy("record_id")
    assert [tuple(r) for r in bad.collect()] == [
        (1, "airline_code"), (2, "source_airport"), (3, "destination_airport"),
        (4, "stops"), (5, "stops"),
    ]
    good = normalize_routes(raw_rows(spark, rows), keep=("record_id",)).collect()
    assert len(good) == 1
    route = good[0]
    assert route["sourceAirport"]["code"] == "" and route["sourceAirport"]["id"] is None
    assert route["stops"] == -1 and route["codeShare"] is False and route["equipment"] == []


def test_validation_is_a_filter_not_pruned(spark):
    # A bad stops value must fail the strict path even when stops is not read later.
    from skyrank.plans.routes import normalize_routes_strict

    rows = [(1, "XX", "1", "AAA", "1", "BBB", "2", None, "x", None)]
    strict = normalize_routes_strict(raw_rows(spark, rows)).select("sourceAirport.code")
    with pytest.raises(PySparkException, match="stops"):
        strict.groupBy("code").count().collect()


def test_layout_names(spark):
    assert ROUTE_LINES.source_code == "source_airport"


def test_normalize_routes_sets_invalid_rows_aside(spark):
    import tempfile

    from skyrank.plans.routes import normalize_routes_quarantined

    rows = [
        (1, "XX", "1", "AAA", "1", "BBB", "2", None, "0", None),
        (2, "XX", "1", "AAA", "1", "\\N", "2", None, "0", None),
        (3, "XX", "1", "AAA", "1", "BBB", "2", None, "1.0", None),
    ]
    quarantine = tempfile.mkdtemp(prefix="skyrank-q-") + "/bad"
    good = normalize_routes_quarantined(raw_rows(spark, rows), quarantine, keep=("record_id",))
    assert [r["record_id"] for r in good.collect()] == [1]
    bad = sorted(tuple(r) for r in spark.read.parquet(quarantine).collect())
    assert bad == [(2, "destination_airport"), (3, "stops")]
