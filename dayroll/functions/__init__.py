"""Column-level functions: lenient number parsing and day keys."""

from dayroll.functions.dates import day_key, day_start, key_to_date, validate_day, day_range
from dayroll.functions.parsing import (
    NUMBER_PATTERN,
    SUM_TYPE,
    VALUE_TYPE,
    classify_text,
    coerce_measures,
    is_number,
    nvl,
    parse_number,
)

__all__ = [
    "NUMBER_PATTERN", "SUM_TYPE", "VALUE_TYPE", "classify_text", "coerce_measures",
    "is_number", "nvl", "parse_number", "day_key", "day_start", "key_to_date",
    "validate_day", "day_range",
]
