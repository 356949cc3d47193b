"""Each query with reference SQL returns exactly what the SQL returns."""

import pytest

from compare import canon, duckdb_rows, sort_key
from starloom.plans import queries as Q
from starloom.plans import sql

ORDERED = {"hires_report_sorted", "band_gender_report_sorted", "top_payroll_states"}


@pytest.mark.parametrize("name", sql.available())
def test_query_matches_reference_sql(spark, sf_mid, name):
    df = getattr(Q, name)(spark, sf_mid)
    got_names = df.columns
    got = canon([tuple(r) for r in df.collect()])
    want_names, want = duckdb_rows(sf_mid, sql.statement(name))
    want = canon(want)
    assert got_names == want_names
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key)


# Queries that need no warehouse also run on the odd tables (nulls, repeats,
# ambiguous locations) and must still equal their reference SQL there.
WITHOUT_WAREHOUSE = [
    "state_spelling_variants", "unknown_gender_codes", "shared_ssn_ids", "shared_email_ids",
    "duplicate_staging_rows", "staging_column_profile", "check_unique_location", "band_gap_report",
    "employee_attribute_conflicts", "late_deliveries", "resent_files", "role_access_matrix",
    "check_type_fit_staging",
]


@pytest.mark.parametrize("name", WITHOUT_WAREHOUSE)
def test_query_matches_reference_sql_on_odd_tables(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    got = canon([tuple(r) for r in getattr(Q, name)(spark, odd).collect()])
    _, want = duckdb_rows(odd, sql.statement(name))
    assert sorted(got, key=sort_key) == sorted(canon(want), key=sort_key)
