"""Calendar parsing and attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import ColumnOrName, _col, trim_spaces

_US_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Month names, January to December, per supported locale.
MONTH_NAMES = {
    "en": [
        "January", "February", "March", "April", "May", "June",
        "July", "August", "September", "October", "November", "December",
    ],
    "pt_BR": [
        "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
        "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
    ],
}

# Weekday names, Monday (ISO 1) to Sunday (ISO 7), per supported locale.
WEEKDAY_NAMES = {
    "en": ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"],
    "pt_BR": [
        "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira",
        "Sábado", "Domingo",
    ],
}


def parse_us_date(c: ColumnOrName) -> Column:
    """Date from trimmed month/day/4-digit-year text; NULL when malformed or invalid.

    One- or two-digit month and day are accepted (``1/5/2001``, ``01/05/2001``);
    impossible dates such as ``2/30/2026`` give NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(_US_DATE_TEXT), F.try_to_date(t, "M/d/yyyy"))


def iso_weekday(d: ColumnOrName) -> Column:
    """ISO day of week: Monday 1 ... Sunday 7."""
    return F.weekday(_col(d)) + F.lit(1)


def is_weekend(d: ColumnOrName) -> Column:
    """True on Saturdays and Sundays."""
    return iso_weekday(d).isin(6, 7)


def half_of_year(d: ColumnOrName) -> Column:
    """1 for January-June, 2 for July-December."""
    return F.when(F.month(_col(d)) <= 6, F.lit(1)).otherwise(F.lit(2))


def _name_lookup(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def month_name(d: ColumnOrName, locale: str = "en") -> Column:
    """Full month name in ``locale`` (``en`` or ``pt_BR``)."""
    return _name_lookup(MONTH_NAMES[locale], F.month(_col(d)))


def weekday_name(d: ColumnOrName, locale: str = "en") -> Column:
    """Full weekday name in ``locale`` (``en`` or ``pt_BR``)."""
    return _name_lookup(WEEKDAY_NAMES[locale], iso_weekday(d))


def date_parts(d: ColumnOrName, locale: str = "en") -> list[Column]:
    """The calendar attributes of the date dimension, as named columns."""
    col = _col(d)
    return [
        F.year(col).alias("year"),
        half_of_year(col).alias("half"),
        F.quarter(col).alias("quarter"),
        F.month(col).alias("month"),
        month_name(col, locale).alias("month_name"),
        F.dayofmonth(col).alias("day"),
        iso_weekday(col).alias("iso_weekday"),
        weekday_name(col, locale).alias("weekday_name"),
        is_weekend(col).alias("is_weekend"),
    ]
