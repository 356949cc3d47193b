"""A versioned store of Parquet datasets with all-or-nothing publication.

Parquet folders cannot be replaced atomically, and several tables (a
warehouse's dimensions and fact, or one role's datasets) must change
together.  The store therefore never overwrites: every publication writes
its tables into a fresh version folder and then records a commit, a one-row
Parquet dataset named after the version.  Readers resolve a name through
the newest complete commit, so they see either the previous publication or
the new one in full, never a mixture, and a crash mid-write leaves only an
unreferenced folder behind.

Layout under ``root``::

    <group>/versions/<version>/<table>/   table data
    <group>/commits/<version>/            commit record (table, row count, path)

A version may carry a table of an earlier version forward unchanged: its
commit record then points at the earlier folder, so nothing is copied.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Codec of stored tables: smaller files than Spark's default codec writes.
_COMPRESSION = "zstd"

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
    ]
)


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class Publication:
    """The tables of one committed version of a group."""

    version: str
    path: str
    row_counts: dict[str, int]
    paths: dict[str, str]

    def table_path(self, table: str) -> str:
        return self.paths[table]


class DatasetStore:
    """Versioned Parquet tables under one root folder."""

    #: Version folders that this process wrote; no others are ever removed.
    _written: set[str] = set()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (driver-side metadata calls only) ---------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _remove_own(self, path: str) -> None:
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    # -- writing -------------------------------------------------------------
    def begin(self, group: str) -> "Transaction":
        """Start a new version of ``group``; nothing is visible until commit."""
        tx = Transaction(self, group, new_version())
        self._written.add(tx.path)
        return tx

    def groups(self, folder: str) -> list[str]:
        """Names of the groups under ``folder`` that have versions."""
        return self._list_dirs(f"{self.root}/{folder}")

    def versions(self, group: str) -> list[str]:
        """All versions of ``group`` on disk, oldest first."""
        return self._list_dirs(f"{self.root}/{group}/versions")

    def tables(self, group: str, version: str) -> list[str]:
        """Names of the table folders that ``version`` of ``group`` wrote."""
        return [t for t in self._list_dirs(f"{self.root}/{group}/versions/{version}") if t != "_work"]

    def read_version(self, group: str, version: str, table: str) -> DataFrame:
        """``table`` as ``version`` of ``group`` wrote it."""
        return self.spark.read.parquet(f"{self.root}/{group}/versions/{version}/{table}")

    def unneeded_tables(self, group: str) -> list[tuple[str, str]]:
        """(version, table) of every stored folder that the newest publication of ``group`` does not use.

        A later version may still read tables of an earlier one, so what counts is
        whether the newest commit record reaches a folder, not how old it is.  What
        unfinished versions hold counts as unneeded too; list it while nobody writes.
        """
        current = self.latest(group)
        needed = {self._fs(p)[1].toUri().getPath() for p in current.paths.values() if p} if current else set()
        found = []
        for version in self.versions(group):
            folder = f"{self.root}/{group}/versions/{version}"
            left = [f"_work/{t}" for t in self._list_dirs(f"{folder}/_work")]
            found += [(version, t) for t in [*self.tables(group, version), *left]
                      if self._fs(f"{folder}/{t}")[1].toUri().getPath() not in needed]
        return found

    def drop_unneeded(self, group: str) -> list[str]:
        """Delete the unneeded tables that this process wrote; returns the folders of the others.

        Frames still open on an older version lose their files.
        """
        others = []
        for version, table in self.unneeded_tables(group):
            folder = f"{self.root}/{group}/versions/{version}"
            if folder in self._written:
                self._remove_own(f"{folder}/{table}")
            else:
                others.append(f"{folder}/{table}")
        return others

    # -- reading -------------------------------------------------------------
    def latest(self, group: str) -> Publication | None:
        """The newest complete publication of ``group``, or None."""
        commits = f"{self.root}/{group}/commits"
        for version in reversed(self._list_dirs(commits)):
            if self._exists(f"{commits}/{version}/_SUCCESS"):
                rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{commits}/{version}").collect()
                counts = {r["table_name"]: int(r["row_count"]) for r in rows}
                paths = {r["table_name"]: r["path"] for r in rows}
                return Publication(version, f"{self.root}/{group}/versions/{version}", counts,
                                   paths)
        return None

    def read(self, group: str, table: str) -> DataFrame:
        """Read ``table`` from the newest publication of ``group``."""
        pub = self.latest(group)
        if pub is None or table not in pub.row_counts:
            raise LookupError(f"no published table {group}/{table} under {self.root}")
        return self.spark.read.parquet(pub.table_path(table))


class Transaction:
    """Tables written for one version of a group, published together on commit."""

    def __init__(self, store: DatasetStore, group: str, version: str):
        self.store = store
        self.group = group
        self.version = version
        self.path = f"{store.root}/{group}/versions/{version}"
        self.row_counts: dict[str, int] = {}
        self.paths: dict[str, str] = {}
        self._work: list[str] = []

    def work_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table that several steps of this version read; it goes when the version ends."""
        target = f"{self.path}/_work/{name}"
        df.write.mode("errorifexists").parquet(target, compression=_COMPRESSION)
        self._work.append(target)
        return self.store.spark.read.parquet(target)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as ``table`` of this version and return it read back."""
        target = f"{self.path}/{table}"
        df.write.mode("errorifexists").parquet(target, compression=_COMPRESSION)
        written = self.store.spark.read.parquet(target)
        self.row_counts[table] = written.count()
        self.paths[table] = target
        return written

    def record_count(self, table: str, rows: int) -> None:
        """Record the row count of a table this version does not store (its input)."""
        self.row_counts[table] = int(rows)
        self.paths[table] = ""

    def keep(self, table: str, earlier: Publication) -> DataFrame:
        """Carry ``table`` of an earlier publication into this version unchanged."""
        self.row_counts[table] = earlier.row_counts[table]
        self.paths[table] = earlier.table_path(table)
        return self.store.spark.read.parquet(self.paths[table])

    def commit(self) -> Publication:
        """Record the version; readers switch to it from now on."""
        spark = self.store.spark
        rows = sorted((t, n, self.paths[t]) for t, n in self.row_counts.items())
        record = spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
        record.write.mode("errorifexists").parquet(
            f"{self.store.root}/{self.group}/commits/{self.version}"
        )
        for target in self._work:
            self.store._remove_own(target)
        return Publication(self.version, self.path, dict(self.row_counts), dict(self.paths))

    def abort(self) -> None:
        """Remove the folders this transaction wrote; nothing was published."""
        self.store._remove_own(self.path)
