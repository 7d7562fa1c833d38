"""Validation of raw route records.

A record is valid when its airline code, source airport and destination
airport are present and its stops field is a whole int.  Bad ids, unknown
codeshare text and codes of only spaces do not make a record invalid.

Invalid records can be handled three ways:

* ``is_valid`` keeps the valid ones (the quarantine pattern, with
  ``first_failure`` naming why the others were set aside);
* ``require_valid`` fails the whole query on the first invalid record, with an
  error that names the failing column.  It is a filter on purpose: a check
  inside a projected column is pruned by the optimizer when nothing reads that
  column, while a filter always runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.functions.fields import is_missing, strict_int

# The required fields, in the order in which a failure is reported.
REQUIRED_FIELDS = ("airline_code", "source_airport", "destination_airport", "stops")


def failure_checks(
    airline_code: Column, source_airport: Column, destination_airport: Column, stops: Column
) -> list[tuple[str, Column]]:
    """(field name, "this field fails") pairs, in reporting order, for raw text columns."""
    return [
        ("airline_code", is_missing(airline_code)),
        ("source_airport", is_missing(source_airport)),
        ("destination_airport", is_missing(destination_airport)),
        ("stops", is_missing(stops) | strict_int(stops).isNull()),
    ]


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failing field, or null when every check passes."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(list(checks)):
        expr = F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def is_valid(checks: Sequence[tuple[str, Column]]) -> Column:
    """True when no check fails; never null."""
    failed = F.lit(False)
    for _, bad in checks:
        failed = failed | bad
    return ~failed


def require_valid(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """``df`` unchanged, but the query fails on the first row where a check fails.

    The error message names the failing field.
    """
    failure = first_failure(checks)
    guard = F.when(
        failure.isNotNull(),
        F.raise_error(F.concat(F.lit("invalid route record: field "), failure,
                               F.lit(" is missing or not readable"))),
    ).otherwise(F.lit(True))
    return df.filter(guard.cast("boolean"))
