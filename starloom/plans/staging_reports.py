"""Reports over the staged extract: profiles, variants, repeats and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import EXACT, normalize_code, to_measure
from starloom.operators import row_digest
from starloom.plans.hr_model import AGE_BAND_SEED, SALARY_BAND_SEED, UNKNOWN_GENDER
from starloom.plans.warehouse import Warehouse, clean_extract
from starloom.sources.staging import STAGING_COLUMNS, as_staging


def staging_column_profile(staging: DataFrame) -> DataFrame:
    """NULLs, blanks, distinct values, longest value and untrimmed values per column.

    The columns are unpivoted into (position, value) and reduced by value
    first, so each distinct value is counted once per task before the
    shuffle, whatever the skew of a column.
    """
    cells = staging.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("pos"), F.col(c).alias("v"))
                    for i, c in enumerate(STAGING_COLUMNS)
                ]
            )
        ).alias("cell")
    ).select("cell.pos", "cell.v")
    per_value = cells.groupBy("pos", "v").agg(F.count(F.lit(1)).alias("n"))
    names = F.element_at(F.array(*[F.lit(c) for c in STAGING_COLUMNS]), F.col("pos"))
    v = F.col("v")
    return per_value.groupBy("pos").agg(
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(F.trim(v) == "", F.col("n")).otherwise(0)).cast("long").alias("blanks"),
        F.count(v).alias("distinct_values"),
        F.max(F.length(v)).alias("max_length"),
        F.sum(F.when(v.rlike("^ | $"), F.col("n")).otherwise(0)).cast("long").alias("untrimmed"),
    ).select(
        F.col("pos").cast("int").alias("column_position"),
        names.alias("column_name"),
        "nulls", "blanks", "distinct_values", "max_length", "untrimmed",
    )


def duplicate_staging_rows(staging: DataFrame) -> DataFrame:
    """Rows repeated exactly (NULL equal to NULL) and how often."""
    return (
        as_staging(staging)
        .groupBy(*STAGING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select("emp_id", "last_name", "salary", "occurrences")
    )


def state_spelling_variants(staging: DataFrame) -> DataFrame:
    """Raw state spellings, the code each normalizes to, and their rows."""
    return (
        staging.filter(F.col("state").isNotNull())
        .groupBy(F.col("state").alias("raw_state"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_state", normalize_code("raw_state").alias("state"), "rows")
    )


def unknown_gender_codes(staging: DataFrame) -> DataFrame:
    """Raw gender texts whose code is no gender member, with their rows."""
    clean = clean_extract(as_staging(staging))
    known = [code for code in ("M", "F", UNKNOWN_GENDER)]
    return (
        clean.filter(~F.col("c_gender").isin(*known))
        .groupBy(F.col("gender").alias("raw_gender"), F.col("c_gender").alias("code"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def _gap_bounds(value, bands, cast):
    uppers = F.array(*[F.lit(hi).cast(EXACT) for _, _, hi in bands])
    lowers = F.array(*[F.lit(lo).cast(EXACT) for _, lo, _ in bands])
    inside = None
    for _, lo, hi in bands:
        term = (value >= F.lit(lo).cast(EXACT)) & (value <= F.lit(hi).cast(EXACT))
        inside = term if inside is None else inside | term
    below = F.array_max(F.filter(uppers, lambda u: u < value))
    above = F.array_min(F.filter(lowers, lambda lo: lo > value))
    return inside, below.cast(cast), above.cast(cast)


def band_gap_report(staging: DataFrame) -> DataFrame:
    """Ages and salaries that fall between or outside the bands, with neighbours."""
    clean = clean_extract(as_staging(staging))
    parts = []
    for measure, col, bands in (("age", "c_age", AGE_BAND_SEED), ("salary", "c_salary", SALARY_BAND_SEED)):
        v = F.col(col)
        inside, below, above = _gap_bounds(v, bands, "decimal(12,2)")
        parts.append(
            clean.filter(v.isNotNull() & ~inside).select(
                F.lit(measure).alias("measure"),
                v.cast(EXACT).alias("value"),
                below.alias("lower_bound"),
                above.alias("upper_bound"),
                "emp_id",
            )
        )
    return parts[0].unionByName(parts[1])


def shared_identifier_ids(staging: DataFrame, column: str) -> DataFrame:
    """Identifiers (cleaned ``ssn`` or ``email``) held by two or more integer ids."""
    clean = clean_extract(as_staging(staging))
    ident = F.col(f"c_{column}")
    return (
        clean.filter(F.col("emp_id").isNotNull() & ident.isNotNull() & (ident != ""))
        .groupBy(ident.alias(column))
        .agg(
            F.count_distinct("c_emp_id").alias("ids"),
            F.min("c_emp_id").alias("min_emp_id"),
            F.max("c_emp_id").alias("max_emp_id"),
        )
        .filter(F.col("ids") >= 2)
    )


def employee_attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Ids whose rows disagree on a cleaned attribute, and the value kept.

    Attributes are unpivoted to (id, attribute, value) and reduced in two
    steps, so a heavily repeated id is combined per task before shuffling.
    """
    clean = clean_extract(as_staging(staging)).filter(F.col("emp_id").isNotNull())
    clean = clean.filter(F.col("c_emp_id").isNotNull())

    def item(name, cmp, num, text):
        return F.struct(
            F.lit(name).alias("attribute"),
            cmp.cast("string").alias("cmp"),
            num.cast(EXACT).alias("num"),
            text.cast("string").alias("text"),
        )

    none = F.lit(None)
    items = [
        item(a, F.col(f"c_{a}"), none, F.col(f"c_{a}"))
        for a in ("name_prefix", "first_name", "last_name", "email", "ssn")
    ]
    items.append(item("last_hike_pct", F.col("c_hike").cast(EXACT), F.col("c_hike"),
                      to_measure("c_hike", 5, 2)))
    items.append(item("salary", F.col("c_salary").cast(EXACT), F.col("c_salary"),
                      F.trim(F.col("salary"))))
    cells = clean.select(
        F.col("c_emp_id").alias("emp_id"), F.explode(F.array(*items)).alias("a")
    ).select("emp_id", "a.*").filter(F.col("cmp").isNotNull())
    per_value = cells.groupBy("emp_id", "attribute", "cmp").agg(
        F.min("num").alias("num"), F.min("text").alias("text")
    )
    grouped = per_value.groupBy("emp_id", "attribute").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("cmp").alias("min_cmp"),
        F.min_by("text", "num").alias("text_of_min_number"),
    )
    numeric = F.col("attribute").isin("last_hike_pct", "salary")
    return grouped.filter(F.col("distinct_values") > 1).select(
        "emp_id",
        "attribute",
        "distinct_values",
        F.when(numeric, F.col("text_of_min_number")).otherwise(F.col("min_cmp")).alias("kept"),
    )


def employee_merge_report(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Ids that several staged rows collapse into, with the counts behind each.

    ``mixed`` is true when the merged employee (each attribute's minimum)
    equals no single staged row's cleaned attributes.
    """
    staging = as_staging(staging)
    ids = clean_extract(staging).filter(
        F.col("emp_id").isNotNull() & F.col("c_emp_id").isNotNull()
    )
    return _merge_report(staging, ids, wh)


def _merge_report(staging: DataFrame, ids: DataFrame, wh: Warehouse) -> DataFrame:
    from starloom.functions import parse_int_id

    with_id = staging.filter(F.col("emp_id").isNotNull()).withColumn("_id", parse_int_id("emp_id"))
    with_id = with_id.filter(F.col("_id").isNotNull())
    # Equal rows have equal digests, which are far shorter than the rows.
    per_full_row = with_id.select("_id", "emp_id", row_digest(STAGING_COLUMNS).alias("digest")).groupBy(
        "_id", "emp_id", "digest").agg(F.count(F.lit(1)).alias("n"))
    counts = per_full_row.groupBy(F.col("_id").alias("emp_id")).agg(
        F.sum("n").cast("long").alias("staged_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("emp_id").alias("spellings"),
    ).filter(F.col("staged_rows") > 1)

    fact_rows = wh.fact.groupBy("emp_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    dim = wh.dims.employee
    attrs = ["name_prefix", "first_name", "last_name", "email", "ssn", "last_hike_pct"]
    staged_attrs = ids.select(
        F.col("c_emp_id").alias("emp_id"),
        *[F.col(f"c_{a}").alias(f"s_{a}") for a in attrs[:-1]],
        to_measure("c_hike", 5, 2).alias("s_last_hike_pct"),
    ).join(counts.select("emp_id"), "emp_id")
    matched = staged_attrs.join(dim.select("emp_id", *attrs), "emp_id")
    same = None
    for a in attrs:
        term = F.col(f"s_{a}").eqNullSafe(F.col(a))
        same = term if same is None else same & term
    mixed = matched.groupBy("emp_id").agg((~F.bool_or(same)).alias("mixed"))
    return (
        counts.join(fact_rows, "emp_id", "left")
        .join(mixed, "emp_id", "left")
        .select(
            "emp_id", "staged_rows", "distinct_rows", "spellings",
            F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
            F.coalesce(F.col("mixed"), F.lit(False)).alias("mixed"),
        )
    )


def approx_staging_cardinality(staging: DataFrame, log_registers: int = 16) -> DataFrame:
    """Estimated distinct ids, SSNs and e-mail addresses.

    One HyperLogLog sketch per measure; 2^16 registers keep the standard error near 0.4%.
    """
    clean = clean_extract(as_staging(staging))
    measures = {"emp_id": F.col("c_emp_id"), "ssn": F.nullif(F.col("c_ssn"), F.lit("")),
                "email": F.nullif(F.col("c_email"), F.lit(""))}
    est = clean.agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, log_registers)), F.lit(0)).cast("double").alias(m)
        for m, c in measures.items()])
    return est.unpivot([], list(measures), "measure", "estimate")
