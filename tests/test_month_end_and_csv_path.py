"""Month-end payroll against one merge per month, and the path from CSV files to the flat mart."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from rows import edge_rows, row, staging_frame
from starloom.plans import deliveries as D
from starloom.plans import queries as Q
from starloom.plans import warehouse as W
from starloom.plans.month_end import payroll_month_end
from starloom.session import shared_dir
from starloom.sources.staging import STAGING_COLUMNS, load_csv_files
from starloom.sources.store import DatasetStore
from starloom.streaming.deliveries import HR_FILES_SCHEMA


def csv_line(values):
    """NULL is an empty field, other text is quoted."""
    return ",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in values)


def write_csv(folder, rows, parts=2):
    for part in range(parts):
        lines = [",".join(STAGING_COLUMNS), *map(csv_line, rows[part::parts])]
        (folder / f"{part}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")


def test_csv_files_become_the_flat_mart(spark, tmp_path):
    # Made-up text with everything that CSV has to quote.
    rows = edge_rows() + [row(70, {"city": 'New "Old",\nTown', "region": " Süd\\", "first_name": "Zoë, "})]
    write_csv(tmp_path, rows)
    got = Q.hr_csv_to_mart(spark, str(tmp_path)).drop("fact_key")
    store = DatasetStore(spark, f"{shared_dir(spark)}/direct-{uuid.uuid4().hex[:8]}")
    from starloom.plans.marts import mart_employee_flat

    want = mart_employee_flat(W.write_warehouse(store, staging_frame(spark, rows))).drop("fact_key")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert got.filter(F.col("city") == 'New "Old",\nTown').count() == 1


@pytest.mark.parametrize("fields", [36, 38])
def test_a_line_with_a_wrong_field_count_fails_every_read(spark, tmp_path, fields):
    write_csv(tmp_path, edge_rows())
    (tmp_path / "bad.csv").write_text(",".join(STAGING_COLUMNS) + "\n" + ",".join("x" * fields) + "\n")
    for multiline in (False, True):
        with pytest.raises(Exception, match="(?i)malformed"):
            load_csv_files(spark, str(tmp_path), multiline=multiline).count()
