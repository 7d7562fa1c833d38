"""Parsing of raw route fields.

Raw route fields arrive as text exactly as split from a feed line.  The text
``\\N`` stands for a missing value, codes may be padded, lower case or end in
a tab, and numbers may be malformed.  These expressions turn such text into
typed values without ever failing the query: they are plain Catalyst
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that marks a missing field in route feeds.
NULL_TEXT = "\\N"

# A whole number: an optional minus sign followed by ASCII digits only.
WHOLE_INT_PATTERN = r"^-?[0-9]+\z"

EQUIPMENT_TYPE = "array<struct<code:string>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_marker(c: Column | str) -> Column:
    """The field, or null when it holds the missing-value text ``\\N``."""
    c = _col(c)
    return F.when(c == F.lit(NULL_TEXT), F.lit(None).cast("string")).otherwise(c)


def is_missing(c: Column | str) -> Column:
    """True when the field is null or holds ``\\N``; never null.

    Written as a plain disjunction so that its negation reaches the Parquet
    scan as ``IsNotNull`` and ``Not(EqualTo)`` filters.
    """
    c = _col(c)
    return c.isNull() | (c == F.lit(NULL_TEXT))


def strict_int(c: Column | str) -> Column:
    """Text that is a whole int (optional minus, digits, in int range), else null.

    ``1.5``, ``+3``, ``3000000000``, letters and padded text all give null.
    """
    c = _col(c)
    return F.when(c.rlike(WHOLE_INT_PATTERN), c.try_cast("int"))


def optional_int(c: Column | str) -> Column:
    """An optional id: ``\\N`` or unreadable text is null; outer spaces are ignored."""
    return strict_int(F.trim(null_marker(c)))


def normalize_code(c: Column | str) -> Column:
    """A code with outer spaces (U+0020 only) removed, then upper-cased.

    Tabs and inner spaces stay.  A code of only spaces becomes the empty code,
    which is a valid key.  ``\\N`` and null stay null.  Normalising twice gives
    the same result as normalising once.
    """
    return F.upper(F.trim(null_marker(c)))


def codeshare_flag(c: Column | str) -> Column:
    """True only when the untrimmed field, upper-cased, is exactly ``Y``; never null."""
    return F.upper(_col(c)).eqNullSafe(F.lit("Y"))


def _equipment_split(c: Column | str) -> Column:
    # Split at each single space, so a double space yields an empty piece.
    return F.split(F.upper(F.trim(null_marker(c))), " ")


def equipment_list(c: Column | str) -> Column:
    """Equipment text as ``array<struct<code>>``, order and repeats kept; null gives ``[]``."""
    pieces = F.transform(_equipment_split(c), lambda x: F.struct(x.alias("code")))
    return F.coalesce(pieces, F.array().cast(EQUIPMENT_TYPE))


def equipment_pieces(c: Column | str) -> Column:
    """The non-empty aircraft type codes of an equipment field, as ``array<string>``."""
    return F.coalesce(
        F.filter(_equipment_split(c), lambda x: x != F.lit("")),
        F.array().cast("array<string>"),
    )
