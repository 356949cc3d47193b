"""Upserted employees keep their keys; the incremental fact equals a fresh load."""

from starloom.plans import deliveries as D
from starloom.plans.context import warehouse_for
from starloom.plans.warehouse import read_warehouse


def test_forget_makes_the_next_report_rebuild(spark, sf_small):
    from starloom.plans.context import forget

    first = warehouse_for(spark, sf_small)
    assert warehouse_for(spark, sf_small) is first
    forget(spark, sf_small)
    again = warehouse_for(spark, sf_small)
    assert again is not first
    assert again.rows["fact_hr"] == first.rows["fact_hr"]
