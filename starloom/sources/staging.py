"""The staging layer: an untyped, all-text mirror of the employee extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import table_path

# The 37 columns of the employee extract, in file order.
STAGING_COLUMNS = [
    "emp_id", "name_prefix", "first_name", "middle_initial", "last_name", "gender", "email",
    "fathers_name", "mothers_name", "mothers_maiden_name", "date_of_birth", "time_of_birth",
    "age_in_yrs", "weight_in_kgs", "date_of_joining", "quarter_of_joining", "half_of_joining",
    "year_of_joining", "month_of_joining", "month_name_of_joining", "short_month",
    "day_of_joining", "dow_of_joining", "short_dow", "age_in_company", "salary",
    "last_hike_percent", "ssn", "phone", "place_name", "county", "city", "state", "zip",
    "region", "user_name", "password",
]

# The 17 columns the warehouse load reads; the others never leave staging.
LOADED_COLUMNS = [
    "emp_id", "name_prefix", "first_name", "last_name", "gender", "email", "date_of_birth",
    "age_in_yrs", "weight_in_kgs", "date_of_joining", "age_in_company", "salary",
    "last_hike_percent", "ssn", "city", "state", "region",
]

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table (``<source_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(source_dir, name))


def as_staging(df: DataFrame) -> DataFrame:
    """Project any frame with the extract's columns onto the 37-column text schema."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in STAGING_COLUMNS])


def load_csv_files(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load comma-separated files with a header into declared text columns.

    Columns are taken by position; the header line is skipped.  An unquoted
    empty field is NULL and a quoted empty field is the empty string; doubled
    quotes inside quotes are unescaped; no white space is trimmed.  A line
    with the wrong number of fields fails the read.  ``multiline`` allows
    line breaks inside quoted fields, at the cost of splitting each file into
    a single task.
    """
    names = columns or STAGING_COLUMNS
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in names])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0001")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        # Every field is parsed, or lines would pass whose faults lie in unread columns.
        .option("columnPruning", "false")
        .option("multiLine", "true" if multiline else "false")
        .csv(path)
    )
