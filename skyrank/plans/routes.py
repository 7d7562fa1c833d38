"""Validation and normalisation of raw route records.

Raw routes come in two layouts with the same nine text fields: the
``route_lines`` table (snake_case names, plus ``record_id`` and
``event_time``) and headerless route files (the camelCase names of
``skyrank.sources.route_csv``).  ``RawLayout`` names the fields of either, so
every function here works on both.

A valid record has an airline code, a source and a destination airport code
and a stops field that is a whole int.  ``valid_routes`` keeps those and
returns flat, normalised columns for rankings; ``normalize_routes`` returns
the nested route record; ``invalid_routes`` is the quarantine, naming the
first failing field of every other record.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrank.functions.fields import (
    codeshare_flag,
    equipment_list,
    equipment_pieces,
    normalize_code,
    null_marker,
    optional_int,
    strict_int,
)
from skyrank.functions.validation import (
    failure_checks,
    first_failure,
    is_valid,
    require_valid,
)


@dataclass(frozen=True)
class RawLayout:
    """Column names of the nine raw route fields in one input layout."""

    airline_code: str
    airline_id: str
    source_code: str
    source_id: str
    destination_code: str
    destination_id: str
    codeshare: str
    stops: str
    equipment: str

    def checks(self) -> list[tuple[str, Column]]:
        return failure_checks(
            F.col(self.airline_code),
            F.col(self.source_code),
            F.col(self.destination_code),
            F.col(self.stops),
        )


# The route_lines table.
ROUTE_LINES = RawLayout(
    airline_code="airline_code",
    airline_id="airline_id",
    source_code="source_airport",
    source_id="source_airport_id",
    destination_code="destination_airport",
    destination_id="destination_airport_id",
    codeshare="codeshare",
    stops="stops",
    equipment="equipment",
)

# Headerless route files, scanned as text.
ROUTE_FILES = RawLayout(
    airline_code="airlineCode",
    airline_id="airlineID",
    source_code="sourceAirport",
    source_id="sourceAirportID",
    destination_code="destinationAirport",
    destination_id="destinationAirportID",
    codeshare="codeShare",
    stops="stops",
    equipment="equipment",
)


def route_columns(layout: RawLayout) -> dict[str, Column]:
    """Flat normalised columns of a raw route, by name."""
    return {
        "airline_code": normalize_code(layout.airline_code),
        "airline_id": optional_int(layout.airline_id),
        "source_code": normalize_code(layout.source_code),
        "source_id": optional_int(layout.source_id),
        "destination_code": normalize_code(layout.destination_code),
        "destination_id": optional_int(layout.destination_id),
        "code_share": codeshare_flag(layout.codeshare),
        "stops": strict_int(null_marker(layout.stops)),
        "equipment": equipment_list(layout.equipment),
        "equipment_pieces": equipment_pieces(layout.equipment),
    }


def valid_routes(
    raw: DataFrame,
    *columns: str,
    keep: tuple[str, ...] = (),
    layout: RawLayout = ROUTE_LINES,
) -> DataFrame:
    """Valid records only, as ``keep`` columns unchanged plus the named normalised columns.

    Only the raw fields that the validity check and the requested columns
    need are read from the source.
    """
    exprs = route_columns(layout)
    return raw.filter(is_valid(layout.checks())).select(
        *keep, *[exprs[name].alias(name) for name in columns]
    )


# Output name -> name of a normalised column, or a function of the column dict.
KeySpec = dict[str, str | Callable[[dict[str, Column]], Column]]


def key_columns(keys: KeySpec, layout: RawLayout = ROUTE_LINES) -> list[Column]:
    """Ranking keys as columns over a raw route.

    ``keys`` maps each output name to the name of a normalised column
    (``route_columns``) or to a function that takes the dict of normalised
    columns and returns a column, so any key derived from a route can be
    ranked, e.g. ``{"route": lambda c: F.concat_ws("-", c["source_code"],
    c["destination_code"])}``.
    """
    exprs = route_columns(layout)
    out = []
    for name, spec in keys.items():
        column = exprs[spec] if isinstance(spec, str) else spec(exprs)
        out.append(column.alias(name))
    return out


def valid_keyed(raw: DataFrame, keys: KeySpec, keep: tuple[str, ...] = (),
                layout: RawLayout = ROUTE_LINES) -> DataFrame:
    """Valid records as ``keep`` columns plus the ranking keys of ``keys``."""
    return raw.filter(is_valid(layout.checks())).select(*keep, *key_columns(keys, layout))


def nested_route_columns(layout: RawLayout) -> list[Column]:
    """The nested route record: airline and airports as (id, code), flag, stops, equipment."""
    c = route_columns(layout)
    return [
        F.struct(c["airline_id"].alias("id"), c["airline_code"].alias("code")).alias("airline"),
        F.struct(c["source_id"].alias("id"), c["source_code"].alias("code")).alias(
            "sourceAirport"
        ),
        F.struct(c["destination_id"].alias("id"), c["destination_code"].alias("code")).alias(
            "destinationAirport"
        ),
        c["code_share"].alias("codeShare"),
        c["stops"].alias("stops"),
        c["equipment"].alias("equipment"),
    ]


def normalize_routes(
    raw: DataFrame, keep: tuple[str, ...] = (), layout: RawLayout = ROUTE_LINES
) -> DataFrame:
    """Valid records as nested routes; invalid records are left out (see ``invalid_routes``)."""
    return raw.filter(is_valid(layout.checks())).select(*keep, *nested_route_columns(layout))


def normalize_routes_quarantined(
    raw: DataFrame,
    quarantine: str,
    keep: tuple[str, ...] = (),
    layout: RawLayout = ROUTE_LINES,
) -> DataFrame:
    """Valid records as nested routes; invalid ones are written to ``quarantine``.

    Each record is tagged once with its first failing field; records with a
    tag go to ``quarantine`` (Parquet: ``keep`` columns and
    ``failed_column``), the others are returned normalised.
    """
    tagged = with_failure(raw, layout)
    tagged.filter(F.col("failed_column").isNotNull()).select(*keep, "failed_column").write.mode(
        "errorifexists"
    ).parquet(quarantine)
    return tagged.filter(F.col("failed_column").isNull()).select(
        *keep, *nested_route_columns(layout)
    )


def normalize_routes_strict(
    raw: DataFrame, keep: tuple[str, ...] = (), layout: RawLayout = ROUTE_LINES
) -> DataFrame:
    """Nested routes; the query fails on the first invalid record, naming its field."""
    return require_valid(raw, layout.checks()).select(*keep, *nested_route_columns(layout))


def with_failure(raw: DataFrame, layout: RawLayout = ROUTE_LINES,
                 name: str = "failed_column") -> DataFrame:
    """``raw`` with the first failing field of each record (null for valid records)."""
    return raw.withColumn(name, first_failure(layout.checks()))


def invalid_routes(
    raw: DataFrame, keep: tuple[str, ...] = (), layout: RawLayout = ROUTE_LINES
) -> DataFrame:
    """Invalid records only: ``keep`` columns and ``failed_column``."""
    failure = first_failure(layout.checks())
    return raw.select(*keep, failure.alias("failed_column")).filter(
        F.col("failed_column").isNotNull()
    )


# DuckDB text of the same rules, used to check the Spark plans against an
# independent engine.  ``valid`` holds every valid route_lines record with
# its normalised fields.
VALID_ROUTES_SQL = r"""
WITH raw AS (
  SELECT *,
    upper(trim(nullif(airline_code, '\N'), ' ')) AS n_airline_code,
    upper(trim(nullif(source_airport, '\N'), ' ')) AS n_source_code,
    upper(trim(nullif(destination_airport, '\N'), ' ')) AS n_destination_code,
    CASE WHEN regexp_full_match(trim(nullif(airline_id, '\N'), ' '), '-?[0-9]+')
         THEN try_cast(trim(nullif(airline_id, '\N'), ' ') AS INTEGER) END AS n_airline_id,
    CASE WHEN regexp_full_match(trim(nullif(source_airport_id, '\N'), ' '), '-?[0-9]+')
         THEN try_cast(trim(nullif(source_airport_id, '\N'), ' ') AS INTEGER) END AS n_source_id,
    CASE WHEN regexp_full_match(trim(nullif(destination_airport_id, '\N'), ' '), '-?[0-9]+')
         THEN try_cast(trim(nullif(destination_airport_id, '\N'), ' ') AS INTEGER) END
         AS n_destination_id,
    CASE WHEN regexp_full_match(nullif(stops, '\N'), '-?[0-9]+')
         THEN try_cast(stops AS INTEGER) END AS n_stops,
    coalesce(upper(codeshare) = 'Y', false) AS n_code_share
  FROM route_lines
),
valid AS (
  SELECT * FROM raw
  WHERE n_airline_code IS NOT NULL AND n_source_code IS NOT NULL
    AND n_destination_code IS NOT NULL AND n_stops IS NOT NULL
)
"""
