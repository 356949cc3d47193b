"""Reporting marts and role-scoped datasets over a built warehouse.

Each dataset joins the fact only to the dimensions it shows (Catalyst keeps
unused inner joins, so nothing is built on top of the flat mart).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import full_name, mask_prefix, rounded_mean
from starloom.operators import (
    group_count_mean,
    group_salary_stats,
    role_playing_join,
    snowflake_join,
    top_k,
)
from starloom.plans.hr_model import DATASET_COLUMNS
from starloom.plans.warehouse import Warehouse


def locations(wh: Warehouse) -> DataFrame:
    """location_key, city, region, state (snowflake walk to the state code)."""
    states = wh.table("dim_state").select("state_key", "state")
    return wh.dims.location.join(states, "state_key").select(
        "location_key", "city", "region", "state"
    )


def _with_location(fact: DataFrame, wh: Warehouse, cols=("city", "region", "state")) -> DataFrame:
    """``fact`` with ``cols`` of its location; two small joins leave its rows in place, one with all locations' states might not."""
    place = wh.dims.location.select("location_key", "state_key", *[c for c in cols if c != "state"])
    state = wh.dims.state.select("state_key", *[c for c in cols if c == "state"])
    return fact.join(place, "location_key").join(state, "state_key").drop("state_key")


def _with_gender(fact: DataFrame, wh: Warehouse, cols=("gender",)) -> DataFrame:
    g = wh.table("dim_gender").select("gender_key", *cols)
    return fact.join(g, "gender_key")


def _with_salary_band(fact: DataFrame, wh: Warehouse) -> DataFrame:
    b = wh.table("dim_salary_band").select("salary_band_key", "salary_band")
    return fact.join(b, "salary_band_key")


def _with_age_band(fact: DataFrame, wh: Warehouse) -> DataFrame:
    b = wh.table("dim_age_band").select("age_band_key", "age_band")
    return fact.join(b, "age_band_key")


def _with_date(fact: DataFrame, wh: Warehouse, role: str, cols: dict) -> DataFrame:
    d = wh.table("dim_date").select(
        F.col("date_key").alias(f"{role}_date_key"),
        *[F.col(src).alias(dst) for src, dst in cols.items()],
    )
    return fact.join(d, f"{role}_date_key")


#: What the published datasets show of an employee beside the fact's own columns.
EMPLOYEE_COLUMNS = ["name_prefix", "first_name", "last_name", "email", "ssn"]


def fact_with_employees(wh: Warehouse) -> DataFrame:
    """The fact with ``EMPLOYEE_COLUMNS``; datasets over such a fact do not join the employees again."""
    return _with_employee(wh.fact, wh, EMPLOYEE_COLUMNS)


def _with_employee(fact: DataFrame, wh: Warehouse, cols) -> DataFrame:
    if set(cols) <= set(fact.columns):
        return fact
    e = wh.table("dim_employee").select("employee_key", *cols)
    return fact.join(e, "employee_key")


# ---------------------------------------------------------------------------
# The fact in natural values
# ---------------------------------------------------------------------------
def fact_rows(wh: Warehouse) -> DataFrame:
    """The fact with its keys spelled out as natural values."""
    f = _with_location(wh.fact, wh, ("city", "state"))
    f = _with_gender(f, wh, ("gender_code",))
    f = _with_age_band(f, wh)
    f = _with_salary_band(f, wh)
    f = _with_date(f, wh, "hire", {"full_date": "hire_date"})
    f = _with_date(f, wh, "birth", {"full_date": "birth_date"})
    return f.select(
        "fact_key", "emp_id", "state", "city", "gender_code", "age_band", "salary_band",
        "hire_date", "birth_date", "salary", "weight_kg", "age_years", "tenure_years",
        "last_hike_pct",
    )


def fact_keys(wh: Warehouse) -> DataFrame:
    """Fact rows resolved to all their surrogate keys."""
    return wh.fact.select(
        "fact_key", "employee_key", "location_key", "gender_key", "age_band_key",
        "salary_band_key", "hire_date_key", "birth_date_key",
    )


# ---------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------
def _geography(f: DataFrame, wh: Warehouse, cols) -> DataFrame:
    """Walk location -> state -> country and keep ``cols``."""
    chain = [
        (wh.dims.location.select("location_key", "city", "region", "state_key"), "location_key"),
        (wh.dims.state.select("state_key", "state", "country_key"), "state_key"),
        (wh.dims.country, "country_key"),
    ]
    keep = [c for c in f.columns if c not in ("location_key",)]
    return snowflake_join(f, chain).select(*keep, *cols)


def _both_dates(f: DataFrame, wh: Warehouse, columns) -> DataFrame:
    """The date dimension joined as hire date and as birth date (role-playing)."""
    return role_playing_join(
        f, wh.dims.date, "date_key", {"hire": "hire_date_key", "birth": "birth_date_key"}, columns
    ).withColumnRenamed("hire_full_date", "hire_date").withColumnRenamed(
        "birth_full_date", "birth_date"
    )


def mart_employee_flat(wh: Warehouse) -> DataFrame:
    """Each fact row with employee, gender, bands, geography and both dates."""
    f = _with_employee(wh.fact, wh, ["first_name", "last_name", "name_prefix"])
    f = _with_gender(f, wh)
    f = _with_age_band(f, wh)
    f = _with_salary_band(f, wh)
    f = _geography(f, wh, ["city", "region", "state", "country"])
    f = _both_dates(f, wh, ["full_date", "year", "quarter", "month_name"])
    f = f.withColumn("full_name", full_name("first_name", "last_name"))
    return f.select(*DATASET_COLUMNS["mart_employee_flat"])


def mart_salary_by_state(wh: Warehouse) -> DataFrame:
    """Headcount and salary statistics per (state, region) of the location."""
    f = _with_location(wh.fact.select("location_key", "salary"), wh, ("region", "state"))
    return group_salary_stats(f, ["state", "region"], "salary").select(
        *DATASET_COLUMNS["mart_salary_by_state"]
    )


def top_payroll_states(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` state and region groups with the largest total payroll."""
    return top_k(
        mart_salary_by_state(wh),
        [F.col("total_payroll").desc(), F.col("state").asc(), F.col("region").asc_nulls_last()],
        k,
    )


def mart_hires_by_quarter(wh: Warehouse) -> DataFrame:
    """Hires and mean starting salary per hire year and quarter."""
    f = _with_date(wh.fact.select("hire_date_key", "salary"), wh, "hire",
                   {"year": "hire_year", "quarter": "hire_quarter"})
    return group_count_mean(f, ["hire_year", "hire_quarter"], "salary", "hires")


def hires_report_sorted(wh: Warehouse) -> DataFrame:
    """The yearly hires report, by year and then quarter."""
    return mart_hires_by_quarter(wh).orderBy("hire_year", "hire_quarter")


def mart_band_by_gender(wh: Warehouse) -> DataFrame:
    """Headcount and mean salary per salary band and gender label."""
    f = _with_salary_band(wh.fact.select("salary_band_key", "gender_key", "salary"), wh)
    f = _with_gender(f, wh)
    return group_count_mean(f, ["salary_band", "gender"], "salary", "headcount")


def band_gender_report_sorted(wh: Warehouse) -> DataFrame:
    """The band by gender report, sorted as text (by code point) on both labels."""
    return mart_band_by_gender(wh).orderBy("salary_band", "gender")


def mart_preview(wh: Warehouse, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the flat mart.

    Every fact row has its dimension members, so the rows are taken before the joins.
    """
    few = replace(wh, fact=wh.fact.limit(n))
    return mart_employee_flat(few).select("fact_key", "emp_id", "full_name", "state", "salary")


def marts(wh: Warehouse) -> dict[str, DataFrame]:
    """The four published marts, by name."""
    return {
        "mart_employee_flat": mart_employee_flat(wh),
        "mart_salary_by_state": mart_salary_by_state(wh),
        "mart_hires_by_quarter": mart_hires_by_quarter(wh),
        "mart_band_by_gender": mart_band_by_gender(wh),
    }


# ---------------------------------------------------------------------------
# Further workforce reports
# ---------------------------------------------------------------------------
def headcount_by_age_band_gender(wh: Warehouse) -> DataFrame:
    """Workforce pyramid: headcount and mean salary per age band and gender."""
    f = _with_age_band(wh.fact.select("age_band_key", "gender_key", "salary"), wh)
    f = _with_gender(f, wh)
    return group_count_mean(f, ["age_band", "gender"], "salary", "headcount")


def payroll_by_region(wh: Warehouse) -> DataFrame:
    """Headcount, states and payroll per region."""
    f = _with_location(wh.fact.select("location_key", "salary"), wh, ("region", "state"))
    return f.groupBy("region").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_distinct("state").alias("states"),
        F.sum("salary").cast("decimal(22,2)").alias("total_payroll"),
        rounded_mean("salary").alias("avg_salary"),
    )


def raise_by_salary_band(wh: Warehouse) -> DataFrame:
    """Mean last raise and rows without one, per salary band."""
    f = _with_salary_band(wh.fact.select("salary_band_key", "last_hike_pct"), wh)
    return f.groupBy("salary_band").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("last_hike_pct").alias("with_raise"),
        rounded_mean("last_hike_pct", 2, 9).alias("avg_raise"),
    )


CUBE_ATTRIBUTES = ["state", "gender", "age_band", "salary_band", "hire_year"]


def workforce_cube(wh: Warehouse) -> DataFrame:
    """Headcount, employees and pay for every combination of five attributes, with all subtotals.

    An attribute that is NULL stands for all its values.  Rows are first reduced
    to one per employee and combination, which the 32 groupings then share.  Employees
    with a single combination are merely added up; only the others' ids must be told apart.
    """
    f = wh.fact.select("emp_id", "location_key", "gender_key", "age_band_key", "salary_band_key",
                       "hire_date_key", "salary")
    f = _with_age_band(_with_salary_band(_with_gender(_with_location(f, wh, ("state",)), wh), wh), wh)
    f = _with_date(f, wh, "hire", {"year": "hire_year"})
    per_employee = f.groupBy(*CUBE_ATTRIBUTES, "emp_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("salary").alias("paid"))
    alone = F.count(F.lit(1)).over(Window.partitionBy("emp_id")) == 1
    per_combination = per_employee.withColumn("alone", alone).groupBy(
        *CUBE_ATTRIBUTES, F.when(~F.col("alone"), F.col("emp_id")).alias("several")).agg(
        F.sum("n").alias("n"), F.sum("paid").alias("paid"), F.count_if("alone").alias("single"))
    cube = per_combination.cube(*CUBE_ATTRIBUTES).agg(
        F.sum("n").alias("headcount"), (F.count_distinct("several") + F.sum("single")).alias("employees"),
        F.sum("paid").cast("decimal(22,2)").alias("total_payroll"))
    mean = F.round(F.col("total_payroll") / F.col("headcount"), 2).cast("decimal(16,2)")
    # An empty fact still has a grand total, of no rows.
    return cube.filter("headcount > 0").select(
        *CUBE_ATTRIBUTES, "headcount", "employees", mean.alias("avg_salary"), "total_payroll")


def pay_gap_by_state(wh: Warehouse) -> DataFrame:
    """Mean salary of men and women per state and the female-to-male ratio."""
    f = _with_location(wh.fact.select("location_key", "gender_key", "salary"), wh, ("state",))
    f = _with_gender(f, wh, ("gender_code",))
    male = F.col("gender_code") == "M"
    female = F.col("gender_code") == "F"
    out = f.groupBy("state").agg(
        F.count_if(male).alias("male_headcount"),
        F.count_if(female).alias("female_headcount"),
        (F.sum(F.when(male, F.col("salary"))) / F.count_if(male)).alias("m"),
        (F.sum(F.when(female, F.col("salary"))) / F.count_if(female)).alias("f"),
    )
    return out.select(
        "state",
        "male_headcount",
        "female_headcount",
        F.col("m").cast("double").alias("male_avg"),
        F.col("f").cast("double").alias("female_avg"),
        (F.col("f").cast("double") / F.col("m").cast("double")).alias("ratio"),
    )


def tenure_by_state_band(wh: Warehouse) -> DataFrame:
    """Mean tenure and age per state and salary band."""
    f = _with_location(
        wh.fact.select("location_key", "salary_band_key", "tenure_years", "age_years"),
        wh, ("state",),
    )
    f = _with_salary_band(f, wh)
    return f.groupBy("state", "salary_band").agg(
        F.count(F.lit(1)).alias("headcount"),
        rounded_mean("tenure_years", 2, 9).alias("avg_tenure"),
        rounded_mean("age_years", 2, 9).alias("avg_age"),
    )


def hires_by_weekday(wh: Warehouse) -> DataFrame:
    """Hires and mean salary per ISO weekday of the hire date."""
    f = _with_date(wh.fact.select("hire_date_key", "salary"), wh, "hire",
                   {"iso_weekday": "iso_weekday", "weekday_name": "weekday_name",
                    "is_weekend": "is_weekend"})
    return f.groupBy("iso_weekday", "weekday_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("hires"),
        rounded_mean("salary").alias("avg_salary"),
    )


def distinct_employees_by_state(wh: Warehouse) -> DataFrame:
    """Fact rows, distinct employees and repeated ids per state."""
    f = _with_location(wh.fact.select("location_key", "emp_id"), wh, ("state",))
    per_id = f.groupBy("state", "emp_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("state").agg(
        F.sum("n").cast("long").alias("fact_rows"),
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("n") >= 2).alias("repeated_ids"),
    )


def city_case_variants(wh: Warehouse) -> DataFrame:
    """Locations that differ only by the letter case of the city."""
    loc = locations(wh).withColumn("city_folded", F.lower("city"))
    groups = (
        loc.groupBy("city_folded", "state")
        .agg(F.count_distinct("city").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    members = loc.join(groups.select("city_folded", "state"), ["city_folded", "state"])
    per_loc = wh.fact.groupBy("location_key").agg(F.count(F.lit(1)).alias("n"))
    used = members.join(per_loc, "location_key", "left").groupBy("city_folded", "state").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fact_rows")
    )
    return groups.join(used, ["city_folded", "state"]).select(
        "city_folded", "state", "spellings", "fact_rows"
    )


def unused_dimension_members(wh: Warehouse) -> DataFrame:
    """Per dimension, members and members no fact row references."""
    fact = wh.fact
    dates_used = fact.select(F.col("hire_date_key").alias("k")).union(
        fact.select(F.col("birth_date_key").alias("k"))
    )
    states_used = fact.select("location_key").distinct().join(
        wh.dims.location.select("location_key", "state_key"), "location_key"
    ).select(F.col("state_key").alias("k"))
    specs = [
        ("dim_employee", wh.dims.employee, "employee_key", fact.select(F.col("employee_key").alias("k"))),
        ("dim_location", wh.dims.location, "location_key", fact.select(F.col("location_key").alias("k"))),
        ("dim_state", wh.dims.state, "state_key", states_used),
        ("dim_gender", wh.dims.gender, "gender_key", fact.select(F.col("gender_key").alias("k"))),
        ("dim_age_band", wh.dims.age_band, "age_band_key", fact.select(F.col("age_band_key").alias("k"))),
        ("dim_salary_band", wh.dims.salary_band, "salary_band_key",
         fact.select(F.col("salary_band_key").alias("k"))),
        ("dim_date", wh.dims.date, "date_key", dates_used),
    ]
    parts = []
    for name, dim, key, used in specs:
        keys = dim.select(F.col(key).alias("k"))
        unused = keys.join(used.distinct(), "k", "left_anti")
        members = keys.agg(F.count(F.lit(1)).alias("members")).withColumn("dimension", F.lit(name))
        unused_n = unused.agg(F.count(F.lit(1)).alias("unused")).withColumn("dimension", F.lit(name))
        parts.append(members.join(unused_n, "dimension"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "members", "unused")


# ---------------------------------------------------------------------------
# Role-scoped datasets
# ---------------------------------------------------------------------------
def role_view_employee(wh: Warehouse) -> DataFrame:
    """Directory for employees: name, gender, city, state and hire date only."""
    f = _with_employee(wh.fact, wh, ["first_name", "last_name"])
    f = _with_gender(f, wh)
    f = _with_location(f, wh, ("city", "state"))
    f = _with_date(f, wh, "hire", {"full_date": "hire_date"})
    f = f.withColumn("full_name", full_name("first_name", "last_name"))
    return f.select(*DATASET_COLUMNS["role_view_employee"])


def role_view_hr(wh: Warehouse) -> DataFrame:
    """HR dataset: pay, raise, e-mail and age, with the SSN masked."""
    f = _with_employee(wh.fact, wh, ["first_name", "last_name", "email", "ssn"])
    f = _with_gender(f, wh)
    f = _with_location(f, wh, ("city", "state"))
    f = f.withColumn("full_name", full_name("first_name", "last_name")).withColumn(
        "ssn_masked", mask_prefix("ssn", 3, "***")
    )
    return f.select(*DATASET_COLUMNS["role_view_hr"])


def role_view_director(wh: Warehouse) -> DataFrame:
    """Director dataset: every attribute, including the full SSN and both dates."""
    f = _with_employee(wh.fact, wh, ["first_name", "last_name", "email", "ssn"])
    f = _with_gender(f, wh)
    f = _geography(f, wh, ["city", "state", "country"])
    f = _both_dates(f, wh, ["full_date"])
    f = f.withColumn("full_name", full_name("first_name", "last_name"))
    return f.select(*DATASET_COLUMNS["role_view_director"])


def published_datasets(wh: Warehouse) -> dict[str, DataFrame]:
    """All seven published datasets, by name."""
    out = dict(marts(wh))
    out["role_view_director"] = role_view_director(wh)
    out["role_view_hr"] = role_view_hr(wh)
    out["role_view_employee"] = role_view_employee(wh)
    return out
