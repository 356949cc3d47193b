"""The streamed mart equals the batch mart. The employees and deliveries are made up for the test."""

import datetime as dt
import uuid

from rows import edge_rows, row, staging_frame
from starloom.plans import deliveries as D
from starloom.plans import warehouse as W
from starloom.session import shared_dir
from starloom.sources.store import DatasetStore
from starloom.streaming import deliveries as S
from starloom.streaming.salary_mart import start_salary_mart

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 7, 10, 3)


def delivery(name, extracted, received, rows):
    lines = [D.HEADER_LINE] + [r if isinstance(r, str) else ",".join(v or "" for v in r) for r in rows]
    return [(name, extracted, received, k, line) for k, line in enumerate(lines, 1)]


def test_keeps_state_for_delivered_employees_only(spark):
    root = f"{shared_dir(spark)}/salary-mart-{uuid.uuid4().hex[:8]}"
    store = DatasetStore(spark, f"{root}/store")
    wh = W.write_warehouse(store, staging_frame(spark, edge_rows()))
    rows = delivery("a.csv", T0, T0, [row(1, {"salary": "90000"}), row(70, {})])
    spark.createDataFrame(rows, S.HR_FILES_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/0")
    query = start_salary_mart(S.delivery_stream(spark, f"{root}/landing/*"), wh, store, f"{root}/checkpoint")
    query.awaitTermination()
    assert query.exception() is None
    assert sum(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]) == 2
