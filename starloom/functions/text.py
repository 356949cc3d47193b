"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing space characters (tabs are kept)."""
    return F.trim(_col(c))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, or NULL when nothing but spaces is left."""
    return F.nullif(trim_spaces(c), F.lit(""))


def normalize_code(c: ColumnOrName) -> Column:
    """Upper-cased trimmed code, NULL when blank (state and gender codes)."""
    return F.nullif(F.upper(trim_spaces(c)), F.lit(""))


def code_or_default(c: ColumnOrName, default: str) -> Column:
    """Normalized code, with NULL or blank text mapped to ``default``."""
    return F.coalesce(normalize_code(c), F.lit(default))


def normalize_email(c: ColumnOrName) -> Column:
    """Lower-cased trimmed e-mail address (full Unicode lower case)."""
    return F.lower(trim_spaces(c))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, a space and last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def mask_prefix(c: ColumnOrName, keep: int = 3, suffix: str = "***") -> Column:
    """Keep the first ``keep`` characters and append ``suffix``; NULL stays NULL."""
    return F.concat(F.left(_col(c), F.lit(keep)), F.lit(suffix))
