"""Run a named job from the command line.

    python -m starloom <job> <source_dir> [--out PATH] [--show N]
    spark-submit --py-files starloom.zip starloom/__main__.py <job> <source_dir>

``<job>`` is any function of :mod:`starloom.plans.queries`, such as
``hr_warehouse_build`` or ``top_payroll_states``.  With ``--out`` the result
is written as Parquet to a new folder; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from starloom.plans import queries

    return {
        name: fn
        for name, fn in vars(queries).items()
        if not name.startswith("_") and inspect.isfunction(fn)
        and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding hr_raw, hr_files and hr_access")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
