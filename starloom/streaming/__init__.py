"""Structured Streaming ingest of employee delivery files."""

from starloom.streaming.deliveries import (
    HR_FILES_SCHEMA,
    delivery_stream,
    first_records,
    hourly_line_counts,
    latest_salaries,
    quarantine,
    start_hourly_line_counts,
    start_latest_salaries,
    start_new_hires_by_day,
    start_quarantine,
    start_staging,
)

__all__ = [
    "HR_FILES_SCHEMA",
    "delivery_stream",
    "first_records",
    "hourly_line_counts",
    "latest_salaries",
    "quarantine",
    "start_hourly_line_counts",
    "start_latest_salaries",
    "start_new_hires_by_day",
    "start_quarantine",
    "start_staging",
]
