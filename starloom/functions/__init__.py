"""Column expressions used to clean, parse, label and summarise columns.

Every function returns a built-in Spark ``Column`` so that the work stays in
the JVM and inside whole-stage code generation.
"""

from starloom.functions.text import (
    blank_to_null,
    code_or_default,
    full_name,
    mask_prefix,
    normalize_code,
    normalize_email,
    trim_spaces,
)
from starloom.functions.numbers import (
    EXACT,
    exact_mean,
    fits_decimal,
    parse_decimal,
    parse_int_id,
    parse_percent,
    rounded_mean,
    to_measure,
)
from starloom.functions.dates import (
    date_parts,
    half_of_year,
    is_weekend,
    iso_weekday,
    month_name,
    parse_us_date,
    weekday_name,
)

__all__ = [
    "EXACT",
    "blank_to_null",
    "code_or_default",
    "date_parts",
    "exact_mean",
    "fits_decimal",
    "full_name",
    "half_of_year",
    "is_weekend",
    "iso_weekday",
    "mask_prefix",
    "month_name",
    "normalize_code",
    "normalize_email",
    "parse_decimal",
    "parse_int_id",
    "parse_percent",
    "parse_us_date",
    "rounded_mean",
    "to_measure",
    "trim_spaces",
    "weekday_name",
]
