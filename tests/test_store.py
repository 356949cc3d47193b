"""The versioned store: commits switch readers, aborts leave nothing, tables carry forward."""

import os
import uuid

import pytest

from starloom.session import shared_dir
from starloom.sources.store import DatasetStore


@pytest.fixture()
def store(spark):
    return DatasetStore(spark, f"{shared_dir(spark)}/store-{uuid.uuid4().hex[:8]}")


def test_readers_see_only_committed_versions(spark, store):
    assert store.latest("g") is None
    tx = store.begin("g")
    tx.write("t", spark.range(3))
    assert store.latest("g") is None
    tx.commit()
    assert store.read("g", "t").count() == 3
    tx2 = store.begin("g")
    tx2.write("t", spark.range(5))
    assert store.read("g", "t").count() == 3
    tx2.commit()
    assert store.read("g", "t").count() == 5
    assert store.latest("g").row_counts == {"t": 5}


def test_abort_removes_only_its_own_version(spark, store):
    first = store.begin("g")
    first.write("t", spark.range(2))
    first.commit()
    tx = store.begin("g")
    tx.write("t", spark.range(9))
    path = tx.path.replace("file:", "")
    tx.abort()
    assert not os.path.exists(path)
    assert store.read("g", "t").count() == 2


def test_unchanged_tables_carry_forward(spark, store):
    tx = store.begin("g")
    tx.write("a", spark.range(4))
    tx.write("b", spark.range(6))
    first = tx.commit()
    tx2 = store.begin("g")
    tx2.keep("a", first)
    tx2.write("b", spark.range(1))
    second = tx2.commit()
    assert second.table_path("a") == first.table_path("a")
    assert store.read("g", "a").count() == 4 and store.read("g", "b").count() == 1


def test_a_commit_without_its_marker_is_ignored(spark, store):
    tx = store.begin("g")
    tx.write("t", spark.range(3))
    tx.commit()
    broken = f"{store.root}/g/commits/v99999999999999999999-broken"
    os.makedirs(broken.replace("file:", ""), exist_ok=True)
    assert store.read("g", "t").count() == 3
