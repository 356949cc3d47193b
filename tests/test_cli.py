"""The command-line runner shows or writes a job's result."""

import os
import tempfile

from starloom.__main__ import main


def test_cli_shows_a_report(spark, sf_small, capsys):
    assert main(["layer_row_counts", sf_small, "--show", "10"]) == 0
    out = capsys.readouterr().out
    assert "dim_employee" in out and "fact_hr" in out


def test_cli_writes_a_report(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    assert main(["role_access_matrix", sf_small, "--out", target]) == 0
    assert spark.read.parquet(target).count() == 21
