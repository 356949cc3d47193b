"""Sources and sinks: staging schemas, CSV parsing and the versioned table store."""

from starloom.sources.csv_lines import parse_csv_line, split_csv_fields
from starloom.sources.staging import (
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    load_csv_files,
    read_table,
)
from starloom.sources.store import DatasetStore

__all__ = [
    "DatasetStore",
    "STAGING_COLUMNS",
    "STAGING_SCHEMA",
    "load_csv_files",
    "parse_csv_line",
    "read_table",
    "split_csv_fields",
]
