"""The HR warehouse: staging -> eight dimensions and the fact.

The load follows the warehouse's declared rules:

* states are trimmed, upper-cased codes under the single country;
* locations are distinct (city, region) under a known state, unique on
  (city, state) -- a city and state naming two regions stops the load;
* the date dimension holds every distinct hire or birth date seen;
* employees are one row per integer id, each attribute the minimum of its
  cleaned values;
* a staged row reaches the fact when id, salary and both dates are present
  and every lookup succeeds; gender NULL or blank means not stated ('U');
  ages and salaries are matched to inclusive bands by their unrounded value,
  so a value between two bands matches none.  Repeated rows stay repeated.

Every staged row that misses the fact is kept with the first reason it
fails, so staging always equals fact plus rejects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import (
    blank_to_null,
    code_or_default,
    date_parts,
    fits_decimal,
    normalize_code,
    normalize_email,
    parse_decimal,
    parse_int_id,
    parse_percent,
    parse_us_date,
    to_measure,
    trim_spaces,
)
from starloom.operators import (
    QualityError,
    assign_surrogate_keys,
    band_join,
    distinct_members,
    failing_values,
    lookup_key,
    min_survivor,
    require_empty,
    seed_dimension,
)
from starloom.plans.hr_model import (
    AGE_BAND_SEED,
    COUNTRY_SEED,
    GENDER_SEED,
    LAYERS,
    SALARY_BAND_SEED,
    UNKNOWN_GENDER,
)
from starloom.session import in_parallel
from starloom.sources.staging import LOADED_COLUMNS, as_staging

# Natural columns of a fact row; their order defines the fact's key order.
FACT_NATURAL = [
    "emp_id", "state", "city", "gender_code", "age_band", "salary_band", "hire_date",
    "birth_date", "salary", "weight_kg", "age_years", "tenure_years", "last_hike_pct",
]

FACT_COLUMNS = [
    "fact_key", "emp_id", "employee_key", "location_key", "gender_key", "age_band_key",
    "salary_band_key", "hire_date_key", "birth_date_key", "salary", "weight_kg", "age_years",
    "tenure_years", "last_hike_pct",
]

# Raw text that identifies a rejected row.
REJECT_TEXT = ["emp_id", "state", "city", "gender", "age_in_yrs", "salary"]


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------
def _optional_number(c: str):
    """Number text where the empty string means NULL."""
    return parse_decimal(F.nullif(F.col(c), F.lit("")))


def clean_extract(staging: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The loaded columns, raw and cleaned, computed once per staged row, and columns to ``keep``.

    Raw text keeps its column name; cleaned values are prefixed ``c_``.
    Parsing never raises: malformed text becomes NULL here and is reported
    by :func:`type_violations`, which gates the load.
    """
    return staging.select(
        *keep,
        *LOADED_COLUMNS,
        parse_int_id("emp_id").alias("c_emp_id"),
        trim_spaces("name_prefix").alias("c_name_prefix"),
        trim_spaces("first_name").alias("c_first_name"),
        trim_spaces("last_name").alias("c_last_name"),
        normalize_email("email").alias("c_email"),
        trim_spaces("ssn").alias("c_ssn"),
        normalize_code("state").alias("c_state"),
        blank_to_null("city").alias("c_city"),
        trim_spaces("region").alias("c_region"),
        code_or_default("gender", UNKNOWN_GENDER).alias("c_gender"),
        parse_decimal("age_in_yrs").alias("c_age"),
        parse_decimal("salary").alias("c_salary"),
        _optional_number("weight_in_kgs").alias("c_weight"),
        _optional_number("age_in_company").alias("c_tenure"),
        parse_percent("last_hike_percent").alias("c_hike"),
        parse_us_date("date_of_joining").alias("c_hire_date"),
        parse_us_date("date_of_birth").alias("c_birth_date"),
    )


def type_rules(prefix: str = "") -> dict:
    """Acceptance rule per staged column, as boolean expressions.

    A value passes when it can take its warehouse type: 32-bit integer ids,
    salaries fitting ``decimal(12,2)``, ages, weights, tenures and raises
    fitting ``decimal(5,2)`` (empty weight, tenure or raise means NULL),
    and real month/day/4-digit-year dates.  NaN and infinity are malformed.
    """
    def c(name):
        return F.col(f"{prefix}{name}")

    def number_fits(name, p, s):
        v = parse_decimal(c(name))
        return v.isNotNull() & fits_decimal(v, p, s)

    def optional_fits(name, p, s):
        return (c(name) == F.lit("")) | number_fits(name, p, s)

    hike = F.replace(trim_spaces(c("last_hike_percent")), F.lit("%"), F.lit(""))
    hike_value = parse_decimal(hike)
    return {
        "emp_id": parse_int_id(c("emp_id")).isNotNull(),
        "salary": number_fits("salary", 12, 2),
        "age_in_yrs": number_fits("age_in_yrs", 5, 2),
        "weight_in_kgs": optional_fits("weight_in_kgs", 5, 2),
        "age_in_company": optional_fits("age_in_company", 5, 2),
        "last_hike_percent": (hike == F.lit(""))
        | (hike_value.isNotNull() & fits_decimal(hike_value, 5, 2)),
        "date_of_birth": parse_us_date(c("date_of_birth")).isNotNull(),
        "date_of_joining": parse_us_date(c("date_of_joining")).isNotNull(),
    }


def misfit() -> Column:
    """Whether a staged row holds a value that cannot take its warehouse type."""
    return reduce(lambda a, b: a | b, [
        F.col(column).isNotNull() & ~F.coalesce(fits, F.lit(False)) for column, fits in type_rules().items()])


def load_extract(staging: DataFrame) -> DataFrame:
    """What a load reads of each staged row: the cleaned values, the raw text that
    rejects show, and ``misfit``, whether a value cannot take its type."""
    clean = clean_extract(staging.withColumn("misfit", misfit()), keep=["misfit"])
    return clean.drop(*[c for c in LOADED_COLUMNS if c not in REJECT_TEXT])


def type_violations(staging: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Staged values that cannot take their warehouse type: column_name, value, rows.

    ``columns`` limits the check to the columns that a step depends on.
    """
    rules = type_rules()
    return failing_values(staging, {c: rules[c] for c in columns or rules})


def location_conflicts(clean: DataFrame) -> DataFrame:
    """(city, state) pairs whose rows name more than one region (NULL counts).

    Such a pair would become two location members and multiply fact rows.
    """
    located = clean.filter(F.col("c_state").isNotNull() & F.col("c_city").isNotNull())
    return (
        located.groupBy(F.col("c_city").alias("city"), F.col("c_state").alias("state"))
        .agg(
            (F.count_distinct("c_region") + F.max(F.col("c_region").isNull().cast("int")))
            .cast("long")
            .alias("regions")
        )
        .filter(F.col("regions") > 1)
    )


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------
def dim_country(spark: SparkSession) -> DataFrame:
    return seed_dimension(spark, "country_key", "country string", COUNTRY_SEED)


def dim_gender(spark: SparkSession) -> DataFrame:
    return seed_dimension(spark, "gender_key", "gender_code string, gender string", GENDER_SEED)


def dim_age_band(spark: SparkSession) -> DataFrame:
    return seed_dimension(
        spark, "age_band_key", "age_band string, age_min int, age_max int", AGE_BAND_SEED
    )


def dim_salary_band(spark: SparkSession) -> DataFrame:
    rows = [(label, lo, hi) for label, lo, hi in SALARY_BAND_SEED]
    df = seed_dimension(
        spark, "salary_band_key", "salary_band string, salary_min int, salary_max int", rows
    )
    return df.select(
        "salary_band_key",
        "salary_band",
        F.col("salary_min").cast("decimal(12,2)").alias("salary_min"),
        F.col("salary_max").cast("decimal(12,2)").alias("salary_max"),
    )


def dim_state(clean: DataFrame) -> DataFrame:
    """Distinct normalized state codes, each under the single country (key 1)."""
    states = distinct_members(clean.filter(F.col("c_state").isNotNull()),
                              {"state": F.col("c_state")})
    keyed = assign_surrogate_keys(states, "state_key", ["state"])
    return keyed.select("state_key", "state", F.lit(1).cast("long").alias("country_key"))


def dim_location(clean: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct (city, region, state) under a known state; keyed by (state, city)."""
    members = distinct_members(
        clean.filter(F.col("c_city").isNotNull() & F.col("c_state").isNotNull()),
        {"city": F.col("c_city"), "region": F.col("c_region"), "state": F.col("c_state")},
    )
    with_state = lookup_key(members, states, {"state": F.col("state")}, "state_key")
    keyed = assign_surrogate_keys(with_state, "location_key", ["state", "city"])
    return keyed.select("location_key", "city", "region", "state_key")


def dim_date(clean: DataFrame, locale: str = "en") -> DataFrame:
    """One row per distinct hire or birth date, with calendar attributes."""
    # The union of both roles' dates from one scan: explode the pair, then distinct.
    dates = (
        clean.select(F.explode(F.array("c_hire_date", "c_birth_date")).alias("full_date"))
        .filter(F.col("full_date").isNotNull())
        .distinct()
    )
    keyed = assign_surrogate_keys(dates, "date_key", ["full_date"])
    return keyed.select("date_key", "full_date", *date_parts("full_date", locale))


def merged_employees(clean: DataFrame) -> DataFrame:
    """One row per integer id, each attribute the minimum of its cleaned values."""
    return min_survivor(
        clean.filter(F.col("c_emp_id").isNotNull()),
        F.col("c_emp_id"),
        "emp_id",
        {
            "name_prefix": F.col("c_name_prefix"),
            "first_name": F.col("c_first_name"),
            "last_name": F.col("c_last_name"),
            "email": F.col("c_email"),
            "ssn": F.col("c_ssn"),
            "last_hike_pct": F.col("c_hike"),
        },
    ).withColumn("last_hike_pct", to_measure("last_hike_pct", 5, 2))


def dim_employee(clean: DataFrame) -> DataFrame:
    """The merged employees with their keys.

    Only the ids are numbered; names and addresses stay where they were merged.
    """
    ids = distinct_members(clean.filter(F.col("c_emp_id").isNotNull()), {"emp_id": F.col("c_emp_id")})
    keys = assign_surrogate_keys(ids, "employee_key", ["emp_id"])
    merged = merged_employees(clean)
    return merged.join(keys, "emp_id").select("employee_key", *merged.columns)


# ---------------------------------------------------------------------------
# Fact
# ---------------------------------------------------------------------------
def resolve_rows(clean: DataFrame, dims: "Dimensions") -> DataFrame:
    """Every staged row with its lookups resolved and its first failing reason.

    Lookups are left joins, so a row that fails one keeps NULL keys; the
    dimensions are unique on their lookup columns and bands do not overlap,
    so no row is multiplied.
    """
    out = clean
    out = lookup_key(out, dims.state, {"state": F.col("c_state")}, "state_key", "left")
    out = lookup_key(
        out,
        dims.location,
        {"city": F.col("c_city"), "state_key": F.col("state_key")},
        "location_key",
        "left",
    )
    out = lookup_key(out, dims.gender, {"gender_code": F.col("c_gender")}, "gender_key",
                     "left")
    out = band_join(out, dims.age_band, F.col("c_age"), "age_min", "age_max", "age_band_key",
                    "left", extra=["age_band"])
    out = band_join(out, dims.salary_band, F.col("c_salary"), "salary_min", "salary_max",
                    "salary_band_key", "left", extra=["salary_band"])
    # The load gates on type checks, so present text always parses here;
    # testing the parsed values keeps unparseable text out when it does not.
    required = (
        F.col("c_emp_id").isNotNull()
        & F.col("salary").isNotNull()
        & F.col("c_hire_date").isNotNull()
        & F.col("c_birth_date").isNotNull()
    )
    reason = (
        F.when(~required, F.lit("missing_required"))
        .when(F.col("state_key").isNull(), F.lit("no_state"))
        .when(F.col("location_key").isNull(), F.lit("no_city"))
        .when(F.col("gender_key").isNull(), F.lit("unknown_gender"))
        .when(F.col("age_band_key").isNull(), F.lit("no_age_band"))
        .when(F.col("salary_band_key").isNull(), F.lit("no_salary_band"))
    )
    return out.withColumn("reason", reason)


def fact_rejects(resolved: DataFrame) -> DataFrame:
    """Staged rows that miss the fact, with their raw identifying text."""
    return resolved.filter(F.col("reason").isNotNull()).select(
        "reason", *REJECT_TEXT
    )


def fact_natural(resolved: DataFrame) -> DataFrame:
    """Loaded rows in natural values, with the small-dimension keys resolved."""
    return resolved.filter(F.col("reason").isNull()).select(
        F.col("c_emp_id").alias("emp_id"),
        F.col("c_state").alias("state"),
        F.col("c_city").alias("city"),
        F.col("c_gender").alias("gender_code"),
        "age_band",
        "salary_band",
        F.col("c_hire_date").alias("hire_date"),
        F.col("c_birth_date").alias("birth_date"),
        to_measure("c_salary", 12, 2).alias("salary"),
        to_measure("c_weight", 5, 2).alias("weight_kg"),
        to_measure("c_age", 5, 2).alias("age_years"),
        to_measure("c_tenure", 5, 2).alias("tenure_years"),
        to_measure("c_hike", 5, 2).alias("last_hike_pct"),
        "location_key",
        "gender_key",
        "age_band_key",
        "salary_band_key",
    )


def fact_hr(resolved: DataFrame, dims: "Dimensions") -> DataFrame:
    """The fact with surrogate keys for all six joined dimensions.

    Keys are assigned on natural values first, so counting rows per key
    bucket needs only the map-side lookups; the employee and date keys are
    joined afterwards.
    """
    natural = fact_natural(resolved)
    spelled_out = ["state", "city", "gender_code", "age_band", "salary_band"]  # their keys are known already
    keyed = assign_surrogate_keys(natural, "fact_key", FACT_NATURAL, repeated=True,
                                  columns=[c for c in natural.columns if c not in spelled_out])
    out = lookup_key(keyed, dims.employee, {"emp_id": F.col("emp_id")}, "employee_key")
    out = lookup_key(out, dims.date.withColumnRenamed("date_key", "hire_date_key"),
                     {"full_date": F.col("hire_date")}, "hire_date_key")
    out = lookup_key(out, dims.date.withColumnRenamed("date_key", "birth_date_key"),
                     {"full_date": F.col("birth_date")}, "birth_date_key")
    return out.select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Whole warehouse
# ---------------------------------------------------------------------------
@dataclass
class Dimensions:
    country: DataFrame
    state: DataFrame
    location: DataFrame
    gender: DataFrame
    age_band: DataFrame
    salary_band: DataFrame
    date: DataFrame
    employee: DataFrame
    rows: dict = field(default_factory=dict)


@dataclass
class Warehouse:
    """Tables of one warehouse build, as DataFrames, and their row counts."""

    staging: DataFrame
    dims: Dimensions
    fact: DataFrame
    rejects: DataFrame
    rows: dict = field(default_factory=dict)
    group: str | None = None
    publication: object = None

    def table(self, name: str) -> DataFrame:
        return {
            "staging": self.staging,
            "fact_hr": self.fact,
            "fact_rejects": self.rejects,
            "dim_country": self.dims.country,
            "dim_state": self.dims.state,
            "dim_location": self.dims.location,
            "dim_gender": self.dims.gender,
            "dim_age_band": self.dims.age_band,
            "dim_salary_band": self.dims.salary_band,
            "dim_date": self.dims.date,
            "dim_employee": self.dims.employee,
        }[name]


def check_inputs(staging: DataFrame, clean: DataFrame) -> None:
    """Stop the load on values that cannot be typed or on ambiguous locations.

    ``clean`` is what :func:`load_extract` makes of ``staging``, whose text is read again only to name misfits.
    """
    def check_types():
        if not clean.filter("misfit").isEmpty():
            require_empty(type_violations(staging), "staged values that do not fit their type")

    in_parallel(
        check_types,
        lambda: require_empty(location_conflicts(clean), "city and state with more than one region"),
    )


def build_dimensions(spark: SparkSession, clean: DataFrame) -> Dimensions:
    """Build the eight dimensions (lazy, apart from the key-counting jobs)."""
    states = dim_state(clean)
    return Dimensions(
        country=dim_country(spark),
        state=states,
        location=dim_location(clean, states),
        gender=dim_gender(spark),
        age_band=dim_age_band(spark),
        salary_band=dim_salary_band(spark),
        date=dim_date(clean),
        employee=dim_employee(clean),
        rows={
            "dim_country": len(COUNTRY_SEED),
            "dim_gender": len(GENDER_SEED),
            "dim_age_band": len(AGE_BAND_SEED),
            "dim_salary_band": len(SALARY_BAND_SEED),
        },
    )


def verify_warehouse(wh: Warehouse) -> None:
    """Raise when any key, not-null or reference rule of ``wh`` is broken.

    The checks are independent small jobs, so they are submitted together.
    """
    from starloom.plans import checks

    gapless = checks.gapless_keys(wh)
    in_parallel(
        lambda: require_empty(checks.unique_key_violations(wh, gapless), "repeated keys"),
        lambda: require_empty(checks.not_null_counts(wh).filter("null_count > 0"),
                              "NULLs in required columns"),
        lambda: require_empty(checks.foreign_key_violations(wh, gapless), "orphan references"),
    )


def build_warehouse(spark: SparkSession, staging: DataFrame) -> Warehouse:
    """Check staging, then build dimensions, fact and rejects (not yet written)."""
    staging = as_staging(staging)
    clean = load_extract(staging)
    check_inputs(staging, clean)
    dims = build_dimensions(spark, clean)
    resolved = resolve_rows(clean, dims)
    return Warehouse(
        staging=staging,
        dims=dims,
        fact=fact_hr(resolved, dims),
        rejects=fact_rejects(resolved),
    )


_DIM_ATTRS = {
    "dim_country": "country",
    "dim_state": "state",
    "dim_location": "location",
    "dim_gender": "gender",
    "dim_age_band": "age_band",
    "dim_salary_band": "salary_band",
    "dim_date": "date",
    "dim_employee": "employee",
}


def write_warehouse(store, staging: DataFrame, group: str = "warehouse",
                    copy_staging: bool = True, verify: bool = True) -> Warehouse:
    """Build, check and publish the warehouse as one new version in ``store``.

    Input checks run before any layer is written.  Tables are then written
    into an unpublished version; key, not-null and reference checks run on
    what was written, and only a clean build is committed.  Readers keep
    seeing the previous build until the commit, and a failed build leaves
    nothing behind.  Dimensions are written first, so the fact's lookups use
    the written tables and their measured sizes.

    The cleaned extract feeds the checks, four dimensions, the fact and the
    rejects.  It is written once into the new version, where each step reads
    the columns it needs, and removed when the build ends.  ``verify=False`` skips the post-write integrity
    checks, which guard against defects of the build itself rather than of
    the data.
    """
    spark = store.spark
    staging = as_staging(staging)
    tx = store.begin(group)
    try:
        if copy_staging:
            staging = tx.write("staging", staging)
        else:
            tx.record_count("staging", staging.count())
        clean = tx.work_table("clean_extract", load_extract(staging))
        check_inputs(staging, clean)
        seeds = {
            "dim_country": dim_country(spark),
            "dim_gender": dim_gender(spark),
            "dim_age_band": dim_age_band(spark),
            "dim_salary_band": dim_salary_band(spark),
        }

        def geography():
            states = tx.write("dim_state", dim_state(clean))
            locations = tx.write("dim_location",
                                 dim_location(clean, states))
            return states, locations

        steps = [geography,
                 lambda: tx.write("dim_date", dim_date(clean)),
                 lambda: tx.write("dim_employee", dim_employee(clean))]
        steps += [lambda n=n, df=df: tx.write(n, df) for n, df in seeds.items()]
        (states, locations), dates, employees, country, gender, age, salary = in_parallel(*steps)
        dims = Dimensions(country=country, state=states, location=locations, gender=gender,
                          age_band=age, salary_band=salary, date=dates, employee=employees,
                          rows={n: tx.row_counts[n] for n in _DIM_ATTRS})
        resolved = resolve_rows(clean, dims)
        fact, rejects = in_parallel(
            lambda: tx.write("fact_hr", fact_hr(resolved, dims)),
            lambda: tx.write("fact_rejects", fact_rejects(resolved)),
        )
        wh = Warehouse(staging=staging, dims=dims, fact=fact,
                       rejects=rejects, rows=dict(tx.row_counts))
        if verify:
            verify_warehouse(wh)
        if wh.rows["staging"] != wh.rows["fact_hr"] + wh.rows["fact_rejects"]:
            raise QualityError("staging rows differ from fact rows plus rejects")
    except BaseException:
        tx.abort()
        raise
    wh.publication = tx.commit()
    wh.group = group
    return wh


def read_warehouse(store, group: str = "warehouse") -> Warehouse:
    """The newest committed warehouse in ``store``."""
    pub = store.latest(group)
    if pub is None:
        raise LookupError(f"no warehouse published under {store.root}/{group}")
    spark = store.spark

    def read(name):
        return spark.read.parquet(pub.table_path(name))

    dims = Dimensions(**{attr: read(name) for name, attr in _DIM_ATTRS.items()},
                      rows={n: pub.row_counts[n] for n in _DIM_ATTRS})
    staging = read("staging") if pub.paths.get("staging") else None
    return Warehouse(staging=staging, dims=dims, fact=read("fact_hr"),
                     rejects=read("fact_rejects"), rows=dict(pub.row_counts), group=group,
                     publication=pub)


def layer_counts(wh: Warehouse) -> list[tuple[str, int]]:
    """(layer, row_count) for the ten warehouse layers, in reporting order."""
    return [(layer, int(wh.rows[layer])) for layer in LAYERS]
