"""Employee delivery files: parsing, quarantine, arrival reports and merges.

Delivery files land as one ``hr_files`` row per line (file_name,
extracted_at, received_at, line_no, line).  Line 1 of a file is its header;
every other line is a CSV record of the 37 staging columns.  A line that is
empty or does not split into exactly 37 fields is quarantined with its
reason, so that header rows + staged rows + quarantined rows always equal
the rows received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import normalize_code, parse_decimal, parse_int_id, trim_spaces
from starloom.operators import without_ids
from starloom.plans.warehouse import type_rules
from starloom.sources.csv_lines import parse_csv_line
from starloom.sources.staging import LOADED_COLUMNS, STAGING_COLUMNS

# The header line every delivery file must start with.
HEADER_LINE = ",".join(STAGING_COLUMNS)
N_FIELDS = len(STAGING_COLUMNS)


def parse_deliveries(files: DataFrame) -> DataFrame:
    """hr_files rows with parsed ``fields``, their count and the row's ``kind``.

    ``kind`` is ``header`` (line 1), ``empty``, ``field_count`` or ``staged``.
    """
    is_header = F.col("line_no") == 1
    fields = F.when(~is_header, parse_csv_line("line"))
    n = F.when(is_header, F.lit(None)).otherwise(F.size(fields))
    kind = (
        F.when(is_header, F.lit("header"))
        .when(F.col("line") == "", F.lit("empty"))
        .when(F.col("n_fields") != N_FIELDS, F.lit("field_count"))
        .otherwise(F.lit("staged"))
    )
    return files.withColumn("fields", fields).withColumn("n_fields", n).withColumn("kind", kind)


def staged_lines(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records that parse into 37 fields, as file_name, line_no and the 37 text columns."""
    return parsed.filter(F.col("kind") == "staged").select(
        "file_name",
        "line_no",
        *keep,
        *[F.col("fields")[i].alias(c) for i, c in enumerate(STAGING_COLUMNS)],
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be staged: file_name, received_at, line_no, reason, fields."""
    return parsed.filter(F.col("kind").isin("empty", "field_count")).select(
        "file_name",
        "received_at",
        "line_no",
        F.col("kind").alias("reason"),
        F.col("n_fields").cast("int").alias("fields"),
    )


def ingest_deliveries(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows, quarantined lines) of the delivered files."""
    parsed = parse_deliveries(files)
    return staged_lines(parsed), quarantined_lines(parsed)


def write_ingest(store, files: DataFrame, group: str = "deliveries") -> DataFrame:
    """Parse the delivery lines and publish staged and quarantined rows together.

    Both outputs come from one parse, written once; the two writes run side by
    side and are published in one commit.
    """
    from starloom.session import in_parallel

    tx = store.begin(group)
    try:
        parsed = tx.work_table("parsed", parse_deliveries(files))
        written, _ = in_parallel(
            lambda: tx.write("staged", staged_lines(parsed)),
            lambda: tx.write("quarantine", quarantined_lines(parsed)),
        )
    except BaseException:
        tx.abort()
        raise
    tx.commit()
    return written


def delivery_type_violations(files: DataFrame) -> DataFrame:
    """Staged delivery values that cannot take their warehouse type.

    One finding per (file_name, line_no, column) of each delivery; identical
    rows loaded twice give one finding, a redelivered file repeats its own.
    """
    parsed = parse_deliveries(files)
    rows = staged_lines(parsed, keep=("received_at",))
    rules = type_rules()
    findings = rows.select(
        "file_name",
        "received_at",
        "line_no",
        F.explode(
            F.filter(
                F.array(
                    *[
                        F.when(F.col(c).isNotNull() & ~F.coalesce(ok, F.lit(False)),
                               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                        for c, ok in rules.items()
                    ]
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("f"),
    ).select("file_name", "received_at", "line_no", "f.column_name", "f.value")
    return findings.distinct().select("file_name", "line_no", "column_name", "value")


# ---------------------------------------------------------------------------
# Arrival reports
# ---------------------------------------------------------------------------
def _seconds_between(start, end):
    return F.timestamp_diff("SECOND", start, end)


def delivery_file_inventory(files: DataFrame) -> DataFrame:
    """One row per file arrival: line counts, bad lines, header check and lag."""
    parsed = parse_deliveries(files)
    header_ok = (F.col("line_no") == 1) & (F.col("line") == F.lit(HEADER_LINE))
    return parsed.groupBy("file_name", "received_at").agg(
        F.max("extracted_at").alias("extracted_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "staged").alias("data_lines"),
        F.count_if(F.col("kind").isin("empty", "field_count")).alias("bad_lines"),
        F.bool_or(header_ok).alias("header_ok"),
    ).select(
        "file_name", "received_at", "extracted_at", "lines", "data_lines", "bad_lines",
        "header_ok",
        _seconds_between(F.col("extracted_at"), F.col("received_at")).cast("long").alias(
            "lag_seconds"
        ),
    )


def _hour(ts):
    return F.date_trunc("hour", ts)


def late_deliveries(files: DataFrame, limit_hours: float = 24.0) -> DataFrame:
    """File arrivals later than ``limit_hours`` after extraction, or overtaken.

    A delivery is overtaken by every other file whose extract is later but
    whose first arrival came before it.  Such a file's extract time lies
    between this delivery's extract and arrival, so candidates are found by
    an equi-join on the hours of that interval (each other file sits in the
    hours from its earliest timestamp to its extract), then tested exactly.
    """
    deliveries = files.groupBy("file_name", "received_at").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    first = deliveries.groupBy("file_name").agg(
        F.min("received_at").alias("first_received"), F.max("extracted_at").alias("g_extracted")
    )
    one_hour = F.expr("INTERVAL 1 HOUR")
    d_hours = deliveries.select(
        "file_name", "received_at", "extracted_at",
        F.explode(
            F.sequence(_hour(F.col("extracted_at")),
                       _hour(F.greatest("extracted_at", "received_at")), one_hour)
        ).alias("hour"),
    )
    g_hours = first.select(
        F.col("file_name").alias("g_file"), "first_received", "g_extracted",
        F.explode(
            F.sequence(_hour(F.least("g_extracted", "first_received")),
                       _hour(F.col("g_extracted")), one_hour)
        ).alias("hour"),
    )
    pairs = d_hours.join(g_hours, "hour").filter(
        (F.col("g_extracted") > F.col("extracted_at"))
        & (F.col("first_received") < F.col("received_at"))
    )
    overtaken = pairs.groupBy("file_name", "received_at").agg(
        F.count_distinct("g_file").alias("overtaken")
    )
    micro = F.timestamp_diff("MICROSECOND", F.col("extracted_at"), F.col("received_at"))
    return (
        deliveries.join(overtaken, ["file_name", "received_at"], "left")
        .withColumn("overtaken", F.coalesce("overtaken", F.lit(0)).cast("long"))
        .withColumn("lag_hours", (micro / F.lit(3_600_000_000.0)).cast("double"))
        .filter((F.col("lag_hours") > F.lit(float(limit_hours))) | (F.col("overtaken") > 0))
        .select("file_name", "extracted_at", "received_at", "lag_hours", "overtaken")
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Files delivered more than once or with repeated rows, and whether copies agree.

    Copies are identical when every distinct (line_no, line) of the file is
    present in every delivery -- an exact set comparison by counting.
    """
    per_file = files.groupBy("file_name").agg(
        F.count_distinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("rows"),
    )
    # Rows equal in (file_name, line_no, received_at) are copies of one row, so
    # distinct rows are counted on those keys without shuffling the line text.
    distinct_rows = (
        files.select("file_name", "line_no", "received_at").distinct()
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("distinct"))
    )
    coverage = (
        files.select("file_name", "received_at", "line_no", "line").distinct()
        .groupBy("file_name", "line_no", "line")
        .agg(F.count(F.lit(1)).alias("present_in"))
        .groupBy("file_name")
        .agg(F.min("present_in").alias("min_present"))
    )
    return (
        per_file.join(distinct_rows, "file_name").join(coverage, "file_name")
        .withColumn("repeated_rows", (F.col("rows") - F.col("distinct")).cast("long"))
        .withColumn("identical", F.col("min_present") == F.col("deliveries"))
        .filter((F.col("deliveries") >= 2) | (F.col("repeated_rows") > 0))
        .select("file_name", "deliveries", "first_received", "last_received", "identical",
                "repeated_rows")
    )


# ---------------------------------------------------------------------------
# Delivered records
# ---------------------------------------------------------------------------
def delivered_records(files: DataFrame) -> DataFrame:
    """Staged delivery records with an integer id, redelivered copies counted once.

    Adds ``extracted_at`` and ``rec_id`` (the integer value of the trimmed id).
    Parsing depends on the line text alone, so copies are dropped on the raw
    line before parsing: the shuffle carries one string per line, not 37.
    """
    return _identified_records(files.select("file_name", "extracted_at", "line_no", "line").distinct())


def _identified_records(lines: DataFrame) -> DataFrame:
    rows = staged_lines(parse_deliveries(lines), keep=("extracted_at",))
    return rows.withColumn("rec_id", parse_int_id("emp_id")).filter(F.col("rec_id").isNotNull())


def latest_records(records: DataFrame) -> DataFrame:
    """The latest record per id: largest extracted_at, then largest line_no.

    A max over a struct aggregates partially on every task, so an id that is
    delivered very often never gathers its rows in one place.
    """
    fields = ["extracted_at", "line_no", "file_name", *STAGING_COLUMNS]
    latest = records.groupBy("rec_id").agg(F.max(F.struct(*fields)).alias("r"))
    return latest.select("rec_id", *[F.col(f"r.{c}").alias(c) for c in fields])


def first_records(records: DataFrame) -> DataFrame:
    """The earliest record per id: smallest extracted_at, then smallest line_no."""
    fields = ["extracted_at", "line_no", "file_name", *STAGING_COLUMNS]
    first = records.groupBy("rec_id").agg(F.min(F.struct(*fields)).alias("r"))
    return first.select("rec_id", *[F.col(f"r.{c}").alias(c) for c in fields])


def staged_ids(staging: DataFrame) -> DataFrame:
    """Distinct integer ids of the staged extract."""
    return (
        staging.select(parse_int_id("emp_id").alias("rec_id"))
        .filter(F.col("rec_id").isNotNull())
        .distinct()
    )


def merge_deliveries(staging: DataFrame, files: DataFrame) -> DataFrame:
    """The extract with each delivered employee replaced by its latest record.

    Rows of ids without a delivered record are kept unchanged, repeats
    included (NULL or non-integer ids never match).  Columns: source
    ('snapshot' or the record's file_name) and the 17 loaded columns.

    Redelivered copies do not change which record is the latest, so they are not dropped first.
    """
    records = _identified_records(files)
    latest = latest_records(records)
    snapshot = without_ids(staging, parse_int_id("emp_id"), records.select("rec_id")).select(
        F.lit("snapshot").alias("source"), *LOADED_COLUMNS)
    updates = latest.select(F.col("file_name").alias("source"), *LOADED_COLUMNS)
    return snapshot.unionByName(updates)


def write_merged_staging(store, staging: DataFrame, files: DataFrame,
                         group: str = "merged_staging") -> DataFrame:
    """Publish the merged staging and the quarantined lines, in place of the previous version."""
    tx = store.begin(group)
    try:
        written = tx.write("staging", merge_deliveries(staging, files))
        tx.write("quarantine", ingest_deliveries(files)[1])
    except BaseException:
        tx.abort()
        raise
    tx.commit()
    return written


def delivered_salary_history(staging: DataFrame, files: DataFrame) -> DataFrame:
    """Salary changes per employee across delivery files, in extract order.

    The starting salary is the largest numeric salary among the id's staged
    rows; a record is listed when its salary is distinct from the previous
    one (NULL counts as a value).  Neighbours are found per (id, extract
    time), so an id delivered very often is still spread over many tasks.
    """
    from starloom.operators import neighbour_values

    recs = delivered_records(files).withColumn("amount", parse_decimal("salary")).filter(
        F.col("amount").isNotNull()
    )
    start = (
        staging.withColumn("rec_id", parse_int_id("emp_id"))
        .filter(F.col("rec_id").isNotNull())
        .groupBy("rec_id")
        .agg(F.max(parse_decimal("salary")).alias("start_amount"))
    )
    seq = neighbour_values(recs, "rec_id", "extracted_at",
                           ["extracted_at", "line_no", "file_name"], ["amount"])
    seq = seq.join(start, "rec_id", "left").withColumn(
        "prev", F.when(F.col("is_first"), F.col("start_amount")).otherwise(F.col("previous_amount"))
    )
    return seq.filter(~F.col("amount").eqNullSafe(F.col("prev"))).select(
        F.col("rec_id").alias("emp_id"),
        "file_name",
        "line_no",
        "extracted_at",
        F.col("prev").cast("decimal(12,2)").alias("old_salary"),
        F.col("amount").cast("decimal(12,2)").alias("new_salary"),
    )


def _location(city, state):
    c = trim_spaces(city)
    s = normalize_code(state)
    return F.when((c != "") & s.isNotNull(), F.struct(c.alias("city"), s.alias("state")))


def employee_transfers(staging: DataFrame, files: DataFrame) -> DataFrame:
    """Ids whose latest delivered location is none of their staged locations."""
    latest = latest_records(delivered_records(files)).select(
        "rec_id", "file_name", _location(F.col("city"), F.col("state")).alias("loc")
    ).filter(F.col("loc").isNotNull())
    staged = staging.withColumn("rec_id", parse_int_id("emp_id")).filter(
        F.col("rec_id").isNotNull()
    ).select("rec_id", _location(F.col("city"), F.col("state")).alias("loc"))
    old = staged.groupBy("rec_id").agg(F.count_distinct("loc").alias("old_locations"))
    known = staged.filter(F.col("loc").isNotNull()).distinct()
    moved = latest.join(old, "rec_id").join(known, ["rec_id", "loc"], "left_anti")
    return moved.select(
        F.col("rec_id").alias("emp_id"),
        F.col("old_locations").cast("long"),
        F.col("loc.city").alias("new_city"),
        F.col("loc.state").alias("new_state"),
        "file_name",
    )


def new_hires_by_state_month(staging: DataFrame, files: DataFrame) -> DataFrame:
    """Ids first seen in deliveries, by state and month of their first record."""
    recs = delivered_records(files).join(staged_ids(staging), "rec_id", "left_anti")
    first = first_records(recs)
    return first.groupBy(
        normalize_code("state").alias("state"),
        F.trunc(F.col("extracted_at").cast("date"), "month").alias("month"),
    ).agg(F.count(F.lit(1)).alias("hires"))


def salary_band_moves(staging: DataFrame, files: DataFrame, bands: DataFrame) -> DataFrame:
    """Employees whose latest delivered salary falls in another fixed band.

    The staged salary is the largest numeric salary among the id's staged
    rows; both salaries are placed in ``bands`` (inclusive, unrounded), and
    ids whose band changed are listed with the direction of the move.
    """
    from starloom.operators import band_join

    latest = latest_records(delivered_records(files)).select(
        "rec_id", "file_name", "extracted_at", parse_decimal("salary").alias("new_amount")
    ).filter(F.col("new_amount").isNotNull())
    start = (
        staging.withColumn("rec_id", parse_int_id("emp_id"))
        .filter(F.col("rec_id").isNotNull())
        .groupBy("rec_id")
        .agg(F.max(parse_decimal("salary")).alias("old_amount"))
        .filter(F.col("old_amount").isNotNull())
    )
    pairs = latest.join(start, "rec_id")
    old = band_join(pairs, bands.withColumnRenamed("salary_band", "old_band"), F.col("old_amount"),
                    "salary_min", "salary_max", "salary_band_key", "left", extra=["old_band"])
    old = old.withColumnRenamed("salary_band_key", "old_key")
    new = band_join(old, bands.withColumnRenamed("salary_band", "new_band"), F.col("new_amount"),
                    "salary_min", "salary_max", "salary_band_key", "left", extra=["new_band"])
    new = new.withColumnRenamed("salary_band_key", "new_key")
    moved = new.filter(~F.col("old_key").eqNullSafe(F.col("new_key")))
    return moved.select(
        F.col("rec_id").alias("emp_id"),
        F.col("old_amount").cast("decimal(12,2)").alias("old_salary"),
        F.col("new_amount").cast("decimal(12,2)").alias("new_salary"),
        "old_band",
        "new_band",
        F.when(F.col("new_amount") > F.col("old_amount"), F.lit("up"))
        .otherwise(F.lit("down")).alias("direction"),
        "file_name",
        "extracted_at",
    )


def headcount_changes_by_month(staging: DataFrame, files: DataFrame) -> DataFrame:
    """Joiners and salary changes per extract month and state.

    Joiners are ids first seen in deliveries (absent from the staged extract),
    counted in the month of their first record.  Salary changes are the rows
    of the salary change log, counted in the month of the changing record and
    the state of that record.
    """
    recs = delivered_records(files)
    joiners = first_records(recs.join(staged_ids(staging), "rec_id", "left_anti")).select(
        F.trunc(F.col("extracted_at").cast("date"), "month").alias("month"),
        normalize_code("state").alias("state"),
        F.lit(1).alias("joiner"),
        F.lit(0).alias("change"),
    )
    states = recs.select("file_name", "line_no", normalize_code("state").alias("state"))
    changes = delivered_salary_history(staging, files).join(
        states.distinct(), ["file_name", "line_no"]
    ).select(
        F.trunc(F.col("extracted_at").cast("date"), "month").alias("month"),
        "state",
        F.lit(0).alias("joiner"),
        F.lit(1).alias("change"),
    )
    return joiners.unionByName(changes).groupBy("month", "state").agg(
        F.sum("joiner").cast("long").alias("joiners"),
        F.sum("change").cast("long").alias("salary_changes"),
    )


def location_moves_by_region(staging: DataFrame, files: DataFrame) -> DataFrame:
    """Employees whose latest delivered record moves them to another region.

    The old region is the smallest trimmed region among the id's staged
    rows; moves are counted per (old region, new region).
    """
    latest = latest_records(delivered_records(files)).select(
        "rec_id", trim_spaces("region").alias("new_region")
    ).filter(F.col("new_region").isNotNull() & (F.col("new_region") != ""))
    old = (
        staging.withColumn("rec_id", parse_int_id("emp_id"))
        .filter(F.col("rec_id").isNotNull())
        .groupBy("rec_id")
        .agg(F.min(F.nullif(trim_spaces("region"), F.lit(""))).alias("old_region"))
        .filter(F.col("old_region").isNotNull())
    )
    moved = latest.join(old, "rec_id").filter(F.col("old_region") != F.col("new_region"))
    return moved.groupBy("old_region", "new_region").agg(F.count(F.lit(1)).alias("employees"))
