"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file is a complete statement over tables registered as
views under their own names (``hr_raw``, ``hr_files``, ``hr_access``).  The
placeholder ``{{staged}}`` expands to shared definitions of the cleaned
extract and the loaded fact rows, written independently of the Spark code.
Tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources

_SHARED = "staged_rows.sql"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def statement(query: str) -> str:
    """The complete DuckDB statement for ``query``."""
    return _text(f"{query}.sql").replace("{{staged}}", _text(_SHARED).strip())


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != _SHARED
    )
