"""Named jobs over an input folder holding ``hr_raw``, ``hr_files`` and ``hr_access``.

Every function takes ``(spark, source_dir)`` and returns a DataFrame.  Jobs
that write (builds, publications, merges) write into the versioned store
under the session's warehouse folder (see :mod:`starloom.session`) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import parse_int_id
from starloom.operators import QualityError, key_numbers, labelled_counts, require_empty, same_rows
from starloom.operators.overlap import column_value_overlap as value_overlap
from starloom.plans import access as A
from starloom.plans import analytics as AN
from starloom.plans import checks as C
from starloom.plans import deliveries as D
from starloom.plans import delivery_summaries as DS
from starloom.plans import identity as I
from starloom.plans import marts as M
from starloom.plans import month_end as ME
from starloom.plans import retention as R
from starloom.plans import staging_reports as S
from starloom.plans import views as V
from starloom.plans import warehouse as W
from starloom.plans.context import remember, store_for, warehouse_for
from starloom.plans.hr_model import LAYERS, REJECT_REASONS
from starloom.plans.load_changes import fact_changes
from starloom.plans.pay_periods import salary_cost_by_month as month_costs
from starloom.plans.pay_release import write_pay_release
from starloom.sources.staging import STAGING_COLUMNS, as_staging, load_csv_files, read_table


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "hr_raw")


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "hr_files")


def _access(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "hr_access")


def _wh(spark, source_dir):
    return warehouse_for(spark, source_dir)


def _newest(spark, source_dir):
    """The newest published version of the warehouse, whose keys a delivery must keep."""
    return W.read_warehouse(store_for(spark, source_dir), _wh(spark, source_dir).group)


def _fitting(spark, source_dir, *columns):
    """The cleaned extract, after checking only the columns that the caller depends on."""
    staging = as_staging(_raw(spark, source_dir))
    if columns:
        require_empty(W.type_violations(staging, columns), "staged values that do not fit their type")
    return W.clean_extract(staging)


# -- dimensions and fact ------------------------------------------------------
def dim_country(spark, source_dir):
    """The country dimension: its single member."""
    return W.dim_country(spark)


def dim_state(spark, source_dir):
    """The state dimension: normalized state codes under the country."""
    return W.dim_state(_fitting(spark, source_dir))


def dim_location(spark, source_dir):
    """The location dimension with each location's state code."""
    return M.locations(_wh(spark, source_dir)).join(
        _wh(spark, source_dir).dims.location.select("location_key", "state_key"), "location_key"
    ).select("location_key", "city", "region", "state", "state_key")


def dim_gender(spark, source_dir):
    """The gender dimension: M, F and the not-stated member U."""
    return W.dim_gender(spark)


def dim_age_band(spark, source_dir):
    """The age band dimension with inclusive whole-year bounds."""
    return W.dim_age_band(spark)


def dim_salary_band(spark, source_dir):
    """The salary band dimension with inclusive bounds."""
    return W.dim_salary_band(spark)


def dim_date(spark, source_dir):
    """The date dimension: every hire or birth date seen, with calendar attributes."""
    return W.dim_date(_fitting(spark, source_dir, "date_of_joining", "date_of_birth"))


def dim_date_portuguese(spark, source_dir):
    """The date dimension with Brazilian Portuguese month and weekday names."""
    clean = _fitting(spark, source_dir, "date_of_joining", "date_of_birth")
    return W.dim_date(clean, "pt_BR")


def dim_employee(spark, source_dir):
    """The employee dimension: one merged row per integer id."""
    return W.dim_employee(_fitting(spark, source_dir, "emp_id", "last_hike_percent"))


def fact_hr(spark, source_dir):
    """The fact in natural values (codes, labels and dates instead of keys)."""
    return M.fact_rows(_wh(spark, source_dir))


def fact_rejects(spark, source_dir):
    """Staged rows that miss the fact, with the first reason each fails."""
    return _wh(spark, source_dir).rejects


def fact_employee_keys(spark, source_dir):
    """The fact's surrogate keys into every dimension."""
    return M.fact_keys(_wh(spark, source_dir))


def layer_row_counts(spark, source_dir):
    """Rows in staging, the fact and the eight dimensions."""
    wh = _wh(spark, source_dir)
    return labelled_counts({layer: wh.table(layer) for layer in LAYERS}, "layer", "row_count")


def hr_load_reconciliation(spark, source_dir):
    """Staged, loaded and rejected rows; fails when they do not add up."""
    wh = _wh(spark, source_dir)
    parts = labelled_counts({"staging": wh.staging, "fact": wh.fact}, "measure", "row_count")
    reasons = spark.createDataFrame([(r,) for r in REJECT_REASONS], "measure string")
    per_reason = wh.rejects.groupBy(F.col("reason").alias("measure")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rejected = reasons.join(per_reason, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).cast("long").alias("row_count")
    )
    out = parts.unionByName(rejected)
    counts = {r["measure"]: r["row_count"] for r in out.collect()}
    if counts["staging"] != counts["fact"] + sum(counts[r] for r in REJECT_REASONS):
        raise QualityError(f"staging does not equal fact plus rejects: {counts}")
    return out


# -- marts and reports --------------------------------------------------------
def mart_employee_flat(spark, source_dir):
    """The flat mart: every fact row with all its dimensions spelled out."""
    return M.mart_employee_flat(_wh(spark, source_dir))


def mart_salary_by_state(spark, source_dir):
    """Headcount and salary statistics per state and region."""
    return M.mart_salary_by_state(_wh(spark, source_dir))


def top_payroll_states(spark, source_dir):
    """The ten state and region groups with the largest payroll."""
    return M.top_payroll_states(_wh(spark, source_dir))


def mart_hires_by_quarter(spark, source_dir):
    """Hires and mean salary per hire year and quarter."""
    return M.mart_hires_by_quarter(_wh(spark, source_dir))


def hires_report_sorted(spark, source_dir):
    """The hires mart ordered by year, then quarter."""
    return M.hires_report_sorted(_wh(spark, source_dir))


def mart_band_by_gender(spark, source_dir):
    """Headcount and mean salary per salary band and gender."""
    return M.mart_band_by_gender(_wh(spark, source_dir))


def band_gender_report_sorted(spark, source_dir):
    """The band by gender mart ordered as text on both labels."""
    return M.band_gender_report_sorted(_wh(spark, source_dir))


def mart_preview(spark, source_dir):
    """Any ten rows of the flat mart."""
    return M.mart_preview(_wh(spark, source_dir))


def headcount_by_age_band_gender(spark, source_dir):
    """Workforce pyramid: headcount and mean salary per age band and gender."""
    return M.headcount_by_age_band_gender(_wh(spark, source_dir))


def payroll_by_region(spark, source_dir):
    """Headcount, states and payroll per region."""
    return M.payroll_by_region(_wh(spark, source_dir))


def raise_by_salary_band(spark, source_dir):
    """Mean last raise and rows with a raise per salary band."""
    return M.raise_by_salary_band(_wh(spark, source_dir))


def workforce_cube(spark, source_dir):
    """Headcount and pay for every combination of state, gender, bands and hire year."""
    return M.workforce_cube(_wh(spark, source_dir))


def pay_gap_by_state(spark, source_dir):
    """Mean pay of men and women per state and the ratio of the means."""
    return M.pay_gap_by_state(_wh(spark, source_dir))


def tenure_by_state_band(spark, source_dir):
    """Mean tenure and age per state and salary band."""
    return M.tenure_by_state_band(_wh(spark, source_dir))


def hires_by_weekday(spark, source_dir):
    """Hires and mean salary per ISO weekday of the hire date."""
    return M.hires_by_weekday(_wh(spark, source_dir))


def distinct_employees_by_state(spark, source_dir):
    """Fact rows, distinct employees and repeated ids per state."""
    return M.distinct_employees_by_state(_wh(spark, source_dir))


def city_case_variants(spark, source_dir):
    """Locations that differ only in the letter case of the city."""
    return M.city_case_variants(_wh(spark, source_dir))


def unused_dimension_members(spark, source_dir):
    """Per dimension, its members and those no fact row uses."""
    return M.unused_dimension_members(_wh(spark, source_dir))


def role_view_employee(spark, source_dir):
    """The employee role's directory: no pay, e-mail or SSN."""
    return M.role_view_employee(_wh(spark, source_dir))


def role_view_hr(spark, source_dir):
    """The HR role's dataset: pay and contact data, SSN masked."""
    return M.role_view_hr(_wh(spark, source_dir))


def role_view_director(spark, source_dir):
    """The director role's dataset: every attribute, full SSN included."""
    return M.role_view_director(_wh(spark, source_dir))


# -- checks -------------------------------------------------------------------
def check_unique_keys(spark, source_dir):
    """Repeated values of every primary or unique key."""
    return C.unique_key_violations(_wh(spark, source_dir))


def check_not_null(spark, source_dir):
    """NULL counts of every required column."""
    return C.not_null_counts(_wh(spark, source_dir))


def check_foreign_key(spark, source_dir):
    """Child key values without a parent row, for every reference."""
    return C.foreign_key_violations(_wh(spark, source_dir))


def check_type_fit_staging(spark, source_dir):
    """Staged values that cannot take their warehouse type."""
    return W.type_violations(_raw(spark, source_dir))


def check_unique_location(spark, source_dir):
    """City and state pairs whose rows name more than one region."""
    return W.location_conflicts(W.clean_extract(_raw(spark, source_dir)))


def check_type_fit_deliveries(spark, source_dir):
    """Delivered values that cannot take their warehouse type, by file and line."""
    return D.delivery_type_violations(_files(spark, source_dir))


# -- staging reports ----------------------------------------------------------
def staging_column_profile(spark, source_dir):
    """NULLs, blanks, distinct values and lengths of all 37 staged columns."""
    return S.staging_column_profile(_raw(spark, source_dir))


def duplicate_staging_rows(spark, source_dir):
    """Staged rows repeated exactly, with their counts."""
    return S.duplicate_staging_rows(_raw(spark, source_dir))


def state_spelling_variants(spark, source_dir):
    """Raw spellings of each state code and their rows."""
    return S.state_spelling_variants(_raw(spark, source_dir))


def unknown_gender_codes(spark, source_dir):
    """Raw gender texts that map to no gender member."""
    return S.unknown_gender_codes(_raw(spark, source_dir))


def band_gap_report(spark, source_dir):
    """Ages and salaries that fall between or outside the bands."""
    return S.band_gap_report(_raw(spark, source_dir))


def shared_ssn_ids(spark, source_dir):
    """SSNs held by two or more employee ids."""
    return S.shared_identifier_ids(_raw(spark, source_dir), "ssn")


def shared_email_ids(spark, source_dir):
    """E-mail addresses held by two or more employee ids."""
    return S.shared_identifier_ids(_raw(spark, source_dir), "email")


def employee_attribute_conflicts(spark, source_dir):
    """Ids whose staged rows disagree on an attribute, and the value kept."""
    return S.employee_attribute_conflicts(_raw(spark, source_dir))


def employee_merge_report(spark, source_dir):
    """Ids that several staged rows collapse into, with the counts behind them."""
    return S.employee_merge_report(_raw(spark, source_dir), _wh(spark, source_dir))


def employee_identity_clusters(spark, source_dir):
    """Ids linked into one person through shared SSNs or e-mail addresses."""
    return I.employee_identity_clusters(_raw(spark, source_dir))


def approx_staging_cardinality(spark, source_dir):
    """Estimated distinct ids, SSNs and e-mail addresses in staging."""
    return S.approx_staging_cardinality(_raw(spark, source_dir))


# -- estimates and models -----------------------------------------------------
def approx_distinct_employees_by_state(spark, source_dir):
    """Estimated distinct employees per state."""
    return AN.approx_distinct_employees_by_state(_wh(spark, source_dir))


def approx_salary_quantiles_by_state(spark, source_dir):
    """Approximate salary quartiles and 90th percentile per state."""
    return AN.approx_salary_quantiles_by_state(_wh(spark, source_dir))


def approx_top_cities(spark, source_dir):
    """Locations holding at least one percent of the fact rows."""
    return AN.approx_top_cities(_wh(spark, source_dir))


def equal_count_salary_bands(spark, source_dir):
    """Five data-driven salary bands with about equal row counts."""
    return AN.equal_count_salary_bands(_wh(spark, source_dir))


def salary_prediction(spark, source_dir):
    """Salary predicted from age, tenure and location for every fact row."""
    return AN.salary_prediction(_wh(spark, source_dir))


def salary_outliers(spark, source_dir):
    """Fact rows whose salary is implausible for their age band and state."""
    return AN.salary_outliers(_wh(spark, source_dir))


# -- builds and publications --------------------------------------------------
def hr_warehouse_build(spark, source_dir):
    """Full rebuild: check, write every layer as a new version, report row counts."""
    store = store_for(spark, source_dir)
    wh = W.write_warehouse(store, _raw(spark, source_dir), group="warehouse")
    remember(spark, source_dir, wh)
    return spark.createDataFrame(W.layer_counts(wh), "layer string, row_count long")


def hr_csv_to_mart(spark, csv_folder, name="from_csv"):
    """Stage the extract's CSV files, build and check the warehouse, and publish the marts.

    Returns the flat mart as read back.  Any fault leaves earlier versions as they were.
    """
    store = store_for(spark, csv_folder)
    wh = W.write_warehouse(store, load_csv_files(spark, csv_folder, multiline=True), group=name)
    A.publish_marts(store, wh, group=f"{name}_marts")
    return A.read_published(store, "mart_employee_flat", group=f"{name}_marts")


def _dealt_anew(df):
    """The same rows in twice as many partitions, where each has other neighbours than before.

    The table is read as two halves, by a hash of the id, so no row moves between tasks.
    """
    second = F.xxhash64("emp_id") % 2 == 0
    return df.filter(~second).union(df.filter(second))


def hr_warehouse_rerun(spark, source_dir):
    """Build twice (the second time with other partitioning) and compare every layer."""
    store = store_for(spark, source_dir)
    raw = _raw(spark, source_dir)
    first = W.write_warehouse(store, raw, group="rerun")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(max(2, int(partitions) * 2 + 1)))
        second = W.write_warehouse(store, _dealt_anew(raw), group="rerun")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    rows = []
    for layer in LAYERS:
        a, b = first.table(layer), second.table(layer)
        rows.append((layer, int(second.rows[layer]), same_rows(a, b)))
    return spark.createDataFrame(rows, "layer string, row_count long, same_as_first boolean")


def surrogate_keys_stable(spark, source_dir):
    """Key statistics per table, and whether two differently partitioned builds agree."""
    store = store_for(spark, source_dir)
    raw = _raw(spark, source_dir)
    first = W.write_warehouse(store, raw, group="keys_a", copy_staging=False)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(max(2, int(partitions) * 2 + 1)))
        second = W.write_warehouse(store, _dealt_anew(raw), group="keys_b", copy_staging=False)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    keys = {name: cols[0][0] for name, cols in C.UNIQUE_KEYS.items()}
    parts = []
    for table, key in keys.items():
        a, b = first.table(table), second.table(table)
        same = same_rows(a, b)
        stats = key_numbers(a, key).select(F.lit(table).alias("table_name"), "*", F.lit(same).alias("same_keys"))
        parts.append(stats)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hr_mart_publish(spark, source_dir):
    """Publish the four marts and report each as read back from its published name."""
    store = store_for(spark, source_dir)
    A.publish_marts(store, _wh(spark, source_dir))
    names = list(M.marts(_wh(spark, source_dir)))
    parts = [
        A.read_published(store, n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("dataset"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_for_role(spark, source_dir):
    """Write each role's granted datasets to its own location; returns the grants written."""
    store = store_for(spark, source_dir)
    rows = A.publish_for_role(store, _wh(spark, source_dir), _access(spark, source_dir))
    return spark.createDataFrame(rows, "role string, dataset string, row_count long")


def secret_columns_check(spark, source_dir):
    """Publish for every role (which fails on a secret), then list secrets in what was published."""
    store = store_for(spark, source_dir)
    grants = A.publish_for_role(store, _wh(spark, source_dir), _access(spark, source_dir))
    published = A.role_publications(store, sorted({r for r, _, _ in grants}))
    return A.check_publication(published, _raw(spark, source_dir))


def role_access_matrix(spark, source_dir):
    """Every role and published dataset, and whether the role may read it."""
    return A.role_access_matrix(_access(spark, source_dir))


def role_column_exposure(spark, source_dir):
    """Every column each role can read, and whether it is sensitive."""
    return A.role_column_exposure(_access(spark, source_dir))


# -- deliveries ---------------------------------------------------------------
def hr_csv_ingest(spark, source_dir):
    """Parse and publish the delivery lines; returns the staged rows."""
    return D.write_ingest(store_for(spark, source_dir), _files(spark, source_dir))


def csv_quarantine_lines(spark, source_dir):
    """Delivery lines that cannot be staged, with the reason."""
    return D.ingest_deliveries(_files(spark, source_dir))[1]


def delivery_file_inventory(spark, source_dir):
    """Per file arrival: line counts, bad lines, header check and lag."""
    return D.delivery_file_inventory(_files(spark, source_dir))


def late_deliveries(spark, source_dir):
    """File arrivals that came late or after a later extract."""
    return D.late_deliveries(_files(spark, source_dir))


def resent_files(spark, source_dir):
    """Files delivered more than once, and whether the copies agree."""
    return D.resent_files(_files(spark, source_dir))


def delivered_salary_history(spark, source_dir):
    """Salary changes per employee across delivery files."""
    return D.delivered_salary_history(_raw(spark, source_dir), _files(spark, source_dir))


def employee_transfers(spark, source_dir):
    """Ids whose latest delivered location is new to them."""
    return D.employee_transfers(_raw(spark, source_dir), _files(spark, source_dir))


def new_hires_by_state_month(spark, source_dir):
    """Ids first seen in deliveries, per state and month."""
    return D.new_hires_by_state_month(_raw(spark, source_dir), _files(spark, source_dir))


def salary_band_moves(spark, source_dir):
    """Ids whose latest delivered salary falls in another band."""
    return D.salary_band_moves(_raw(spark, source_dir), _files(spark, source_dir),
                               W.dim_salary_band(spark))


def headcount_changes_by_month(spark, source_dir):
    """Joiners and salary changes per extract month and state."""
    return D.headcount_changes_by_month(_raw(spark, source_dir), _files(spark, source_dir))


def payroll_month_end(spark, source_dir):
    """Month-end headcount and payroll per state, as reported and as restated by late files."""
    return ME.payroll_month_end(_wh(spark, source_dir), _raw(spark, source_dir), _files(spark, source_dir))


def location_moves_by_region(spark, source_dir):
    """Employees moved between regions by their latest record."""
    return D.location_moves_by_region(_raw(spark, source_dir), _files(spark, source_dir))


def hr_delivery_upsert(spark, source_dir):
    """Publish the extract merged with the latest delivered records."""
    store = store_for(spark, source_dir)
    return D.write_merged_staging(store, _raw(spark, source_dir), _files(spark, source_dir))


def _merged(spark, source_dir):
    return D.merge_deliveries(_raw(spark, source_dir), _files(spark, source_dir))


def delivered_employees_by_period(spark, source_dir):
    """Estimated distinct delivered employees per state in every period of months."""
    return DS.employees_by_period(DS.write_summaries(store_for(spark, source_dir), _files(spark, source_dir)))


def column_value_overlap(spark, source_dir):
    """Which staged or delivered columns hold the values of which others."""
    return value_overlap({
        "staged": _raw(spark, source_dir).select(*STAGING_COLUMNS),
        "delivered": D.ingest_deliveries(_files(spark, source_dir))[0].select(*STAGING_COLUMNS)})


def anonymous_pay_release(spark, source_dir):
    """Publish every salary in groups of at least ten employees."""
    return write_pay_release(store_for(spark, source_dir), M.fact_rows(_wh(spark, source_dir)))


# -- retention ----------------------------------------------------------------
def _own_warehouse(spark, source_dir, purpose):
    """A warehouse of this run alone, whose older versions may therefore be deleted."""
    store, group = store_for(spark, source_dir), f"{purpose}-{uuid.uuid4().hex}"
    return store, group, W.write_warehouse(store, _raw(spark, source_dir), group=group)


def employee_erasure(spark, source_dir):
    """Erase every hundredth employee id from all layers and all their stored versions."""
    store, group, wh = _own_warehouse(spark, source_dir, "erasure")
    ids = wh.staging.select(parse_int_id("emp_id").alias("emp_id")).filter("emp_id % 100 = 0")
    return R.erase_employees(store, R.publish_with_flat_mart(store, group), ids)


__all__ = [name for name in dir() if not name.startswith("_")]
