"""Column expressions for parsing and validating raw route fields."""

from skyrank.functions.fields import (
    codeshare_flag,
    equipment_list,
    equipment_pieces,
    is_missing,
    normalize_code,
    null_marker,
    optional_int,
    strict_int,
)
from skyrank.functions.validation import (
    REQUIRED_FIELDS,
    first_failure,
    is_valid,
    require_valid,
)

__all__ = [
    "REQUIRED_FIELDS",
    "equipment_list",
    "equipment_pieces",
    "first_failure",
    "is_missing",
    "is_valid",
    "normalize_code",
    "null_marker",
    "optional_int",
    "require_valid",
    "strict_int",
]
