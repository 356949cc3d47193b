"""Exact numeric parsing and rounding.

Amounts are parsed into ``decimal(38,18)`` so that comparisons (for instance
against band bounds) use the unrounded value; they are narrowed to the
stored precision only when written.  Means are computed as an exact
``sum / count`` and rounded half away from zero, which avoids the
intermediate rounding of ``avg`` on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import ColumnOrName, _col, trim_spaces

# Type used for every comparison of parsed amounts.
EXACT = "decimal(38,18)"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_int_id(c: ColumnOrName) -> Column:
    """Integer value of trimmed digit text within 32 bits, else NULL.

    ``'017'`` and ``'17'`` give the same id; ``'12.5'`` or ``'E-77'`` give NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def parse_decimal(c: ColumnOrName) -> Column:
    """Exact decimal value of trimmed number text, else NULL (NaN, words, blanks)."""
    t = trim_spaces(c)
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast(EXACT))


def parse_percent(c: ColumnOrName) -> Column:
    """Number in a percentage text such as ``'21%'`` (21, not 0.21).

    Every ``%`` is removed from the trimmed text; what is left empty means NULL.
    """
    stripped = F.replace(trim_spaces(c), F.lit("%"), F.lit(""))
    return parse_decimal(F.nullif(stripped, F.lit("")))


def fits_decimal(value: ColumnOrName, precision: int, scale: int) -> Column:
    """True when an exact value, rounded to ``scale`` places, fits ``decimal(p,s)``."""
    return _col(value).try_cast(f"decimal({precision},{scale})").isNotNull()


def to_measure(value: ColumnOrName, precision: int, scale: int = 2) -> Column:
    """Narrow an exact value to ``decimal(p,s)``, rounding halves away from zero."""
    return _col(value).try_cast(f"decimal({precision},{scale})")


def exact_mean(c: ColumnOrName) -> Column:
    """Exact mean of the non-NULL values of a decimal column (aggregate)."""
    col = _col(c)
    return F.sum(col) / F.count(col)


def rounded_mean(c: ColumnOrName, scale: int = 2, precision: int = 16) -> Column:
    """Exact mean rounded to ``scale`` places, halves away from zero (aggregate)."""
    return F.round(exact_mean(c), scale).cast(f"decimal({precision},{scale})")
