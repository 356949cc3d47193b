"""Streaming jobs over delivery lines as they land.

Each job reads ``hr_files`` rows as a stream and keeps its progress in a
checkpoint folder, so that a stopped job restarts after its last committed
batch.  Outputs are written exactly once:

* append-only outputs use Spark's file sink, whose commit log ignores a
  batch written twice;
* keyed results (latest salary per employee, first record per new hire,
  counts per hour) come from streaming aggregations in update mode; every
  batch appends the changed keys to a change log under its batch id, and a
  replayed batch whose folder is already committed is skipped.  The result
  is read by reducing the log per key with the same monotone function
  (maximum or minimum), so a batch applied twice changes nothing.

The append-only jobs keep no state.  Rows that were loaded or delivered twice are
reduced to one when a result is read, so nothing grows with the age of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import normalize_code, parse_int_id
from starloom.plans import deliveries as D
from starloom.plans.warehouse import type_rules

HR_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("extracted_at", T.TimestampNTZType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int = 1000) -> DataFrame:
    """Delivery rows landing as Parquet files in ``landing``, oldest file first."""
    return (
        spark.readStream.schema(HR_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _append_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Append one batch's rows under its id unless that batch was already committed."""
    target = f"{log}/batch_id={batch_id:012d}"
    if _fs_exists(df.sparkSession, f"{target}/_SUCCESS"):
        return
    df.write.mode("append").parquet(target)


def _start(df: DataFrame, checkpoint: str, once: bool, **writer) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint)
    for k, v in writer.items():
        w = getattr(w, k)(*v) if isinstance(v, tuple) else getattr(w, k)(v)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def _read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    if not _fs_exists(spark, log):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(log)


# -- staging ------------------------------------------------------------------
def start_staging(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append staged rows to ``out/staged`` and malformed lines to ``out/quarantine``."""
    parsed = D.parse_deliveries(stream).filter(F.col("kind") != "header")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _append_batch(D.staged_lines(batch), f"{out}/staged", batch_id)
            _append_batch(D.quarantined_lines(batch), f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return _start(parsed, checkpoint, once, foreachBatch=write)


def read_staged(spark: SparkSession, out: str) -> DataFrame:
    """Staged rows written by :func:`start_staging`.

    Each (file_name, line_no) is read once, however often its file was delivered
    or its batch replayed.
    """
    schema = "file_name string, line_no bigint, " + ", ".join(
        f"{c} string" for c in D.STAGING_COLUMNS
    )
    rows = _read_log(spark, f"{out}/staged", schema)
    return rows.dropDuplicates(["file_name", "line_no"]).drop("batch_id")


def read_staging_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines written by :func:`start_staging`, once per (file_name, line_no)."""
    rows = _read_log(spark, f"{out}/quarantine", "file_name string, received_at timestamp_ntz, "
                     "line_no bigint, reason string, fields int")
    return rows.dropDuplicates(["file_name", "line_no"]).drop("batch_id")


# -- latest salary per employee ------------------------------------------------
def latest_salaries(stream: DataFrame) -> DataFrame:
    """Running latest record per integer id (largest extracted_at, then line_no)."""
    staged = D.staged_lines(D.parse_deliveries(stream), keep=("extracted_at",))
    ids = staged.withColumn("rec_id", parse_int_id("emp_id")).filter(F.col("rec_id").isNotNull())
    return ids.groupBy("rec_id").agg(
        F.max(F.struct("extracted_at", "line_no", "salary", "file_name")).alias("r")
    )


def start_latest_salaries(stream: DataFrame, log: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Upsert each batch's changed ids into the change log at ``log``."""
    return _start(latest_salaries(stream), checkpoint, once, outputMode="update",
                  foreachBatch=lambda b, i: _append_batch(b, log, i))


def read_latest_salaries(spark: SparkSession, log: str) -> DataFrame:
    changes = _read_log(
        spark, log,
        "rec_id int, r struct<extracted_at:timestamp_ntz,line_no:bigint,salary:string,"
        "file_name:string>",
    )
    latest = changes.groupBy("rec_id").agg(F.max("r").alias("r"))
    return latest.select(
        F.col("rec_id").alias("emp_id"), "r.salary", "r.file_name", "r.extracted_at"
    )


# -- new hires per extract day --------------------------------------------------
def first_records(stream: DataFrame, late_days: int = 7) -> DataFrame:
    """Running earliest accepted record per delivered id.

    Rows received more than ``late_days`` after extraction are dropped.
    """
    on_time = stream.filter(
        F.col("received_at") <= F.col("extracted_at") + F.make_interval(days=F.lit(late_days))
    )
    staged = D.staged_lines(D.parse_deliveries(on_time), keep=("extracted_at",))
    ids = staged.withColumn("rec_id", parse_int_id("emp_id")).filter(F.col("rec_id").isNotNull())
    return ids.groupBy("rec_id").agg(
        F.min(F.struct("extracted_at", "line_no", "state")).alias("r")
    )


def start_new_hires_by_day(stream: DataFrame, log: str, checkpoint: str,
                           once: bool = True) -> StreamingQuery:
    return _start(first_records(stream), checkpoint, once, outputMode="update",
                  foreachBatch=lambda b, i: _append_batch(b, log, i))


def read_new_hires_by_day(spark: SparkSession, log: str, staging: DataFrame) -> DataFrame:
    """Hires per extract day and state: first records of ids absent from the staged extract."""
    changes = _read_log(
        spark, log, "rec_id int, r struct<extracted_at:timestamp_ntz,line_no:bigint,state:string>"
    )
    first = changes.groupBy("rec_id").agg(F.min("r").alias("r")).join(
        D.staged_ids(staging), "rec_id", "left_anti")
    return first.groupBy(
        F.col("r.extracted_at").cast("date").alias("day"),
        normalize_code(F.col("r.state")).alias("state"),
    ).agg(F.count(F.lit(1)).alias("hires"))


# -- lines per hour -------------------------------------------------------------
def hourly_line_counts(stream: DataFrame) -> DataFrame:
    """Running line counts per (hour of arrival, file); no row is dropped for lateness."""
    parsed = D.parse_deliveries(stream)
    return parsed.groupBy(
        F.window("received_at", "1 hour").start.alias("window_start"), "file_name"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "staged").alias("staged"),
        F.count_if(F.col("kind").isin("empty", "field_count")).alias("quarantined"),
    )


def start_hourly_line_counts(stream: DataFrame, log: str, checkpoint: str,
                             once: bool = True) -> StreamingQuery:
    return _start(hourly_line_counts(stream), checkpoint, once, outputMode="update",
                  foreachBatch=lambda b, i: _append_batch(b, log, i))


def read_hourly_line_counts(spark: SparkSession, log: str) -> DataFrame:
    changes = _read_log(
        spark, log,
        "window_start timestamp_ntz, file_name string, lines bigint, staged bigint, "
        "quarantined bigint",
    )
    per_file = changes.groupBy("window_start", "file_name").agg(
        F.max("lines").alias("lines"), F.max("staged").alias("staged"),
        F.max("quarantined").alias("quarantined"),
    )
    return per_file.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("staged").cast("long").alias("staged"),
        F.sum("quarantined").cast("long").alias("quarantined"),
    )


# -- quarantine -------------------------------------------------------------------
def quarantine(stream: DataFrame) -> DataFrame:
    """Malformed lines and lines with values that cannot be typed."""
    parsed = D.parse_deliveries(stream)
    fields = {c: F.col("fields")[i] for i, c in enumerate(D.STAGING_COLUMNS)}
    typed = parsed.select("*", *[v.alias(f"v_{c}") for c, v in fields.items()])
    bad_value = None
    for c, ok in type_rules("v_").items():
        term = F.col(f"v_{c}").isNotNull() & ~F.coalesce(ok, F.lit(False))
        bad_value = term if bad_value is None else bad_value | term
    reason = (
        F.when(F.col("kind").isin("empty", "field_count"), F.col("kind"))
        .when((F.col("kind") == "staged") & bad_value, F.lit("bad_value"))
    )
    return typed.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "file_name", "received_at", "line_no", "reason"
    )


def start_quarantine(stream: DataFrame, out: str, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Append quarantined lines to the Parquet table at ``out`` (exactly once)."""
    return _start(quarantine(stream), checkpoint, once, outputMode="append",
                  format="parquet", option=("path", out))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines, once per delivery even where its rows were loaded twice."""
    if not _fs_exists(spark, out):
        return spark.createDataFrame([], "file_name string, received_at timestamp_ntz, "
                                         "line_no bigint, reason string")
    return spark.read.parquet(out).dropDuplicates(["file_name", "received_at", "line_no"])
