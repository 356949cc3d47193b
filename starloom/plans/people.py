"""Which employees records without an employee number mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.linkage import link_records

LINK_FIELDS = ["first_name", "last_name", "mothers_name", "gender", "date_of_birth", "city", "state", "zip"]

#: Disjoint, and each rare enough in a large register: with one or two misspelt fields, one stays intact.
_BLOCKS = [["date_of_birth", "zip"], ["first_name", "last_name", "state"], ["mothers_name", "city", "gender"]]


def _normal(people: DataFrame) -> DataFrame:
    """Lower case, single spaces, dates without padding, and zip codes without their extension."""
    text = {f: F.lower(F.trim(F.regexp_replace(F.coalesce(f, F.lit("")), r"\s+", " "))) for f in LINK_FIELDS}
    text["date_of_birth"] = F.regexp_replace(text["date_of_birth"], r"(^|/)0+(?=\d)", "$1")
    text["zip"] = F.regexp_replace(text["zip"], r"-.*", "")
    return people.withColumns(text)


def link_people(records: DataFrame, register: DataFrame, record_id: str, register_id: str) -> DataFrame:
    """(``record_id``, matched_id, probability): the employee each record means, NULL if nobody fits."""
    return link_records(_normal(records), _normal(register), record_id, register_id, LINK_FIELDS, _BLOCKS)
