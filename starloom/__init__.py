"""starloom: dimensional warehousing on Spark DataFrames.

The package turns a raw, all-text employee extract into a star/snowflake
warehouse (banded, calendar and deduplicated dimensions with reproducible
surrogate keys), loads the fact, checks data quality, ingests CSV delivery
files (batch and streaming), and publishes reporting marts and role-scoped
datasets with sensitive columns masked.

Layout:
    functions/  column expressions (cleaning, parsing, naming, rounding)
    operators/  DataFrame -> DataFrame building blocks (keys, joins, checks)
    sources/    staging schemas, CSV line parsing, versioned table store
    plans/      the HR warehouse, its marts, role datasets and reports
    streaming/  Structured Streaming ingest of delivery files
"""

__version__ = "0.1.0"
