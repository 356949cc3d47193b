"""The operators work unchanged on tables other than the HR extract."""

from pyspark.sql import functions as F

from starloom.operators import (
    assign_surrogate_keys,
    band_join,
    distinct_members,
    group_salary_stats,
    lookup_key,
    min_survivor,
    orphan_keys,
    repeated_keys,
    seed_dimension,
    union_distinct,
    without_ids,
)


def test_customer_dimension_from_orders(spark, sf_small):
    orders = spark.read.parquet(f"{sf_small}/orders.parquet")
    customer = spark.read.parquet(f"{sf_small}/customer.parquet")
    members = distinct_members(orders, {"c_custkey": F.col("o_custkey")})
    keyed = assign_surrogate_keys(members, "customer_key", ["c_custkey"])
    n = orders.select("o_custkey").distinct().count()
    assert sorted(r[0] for r in keyed.select("customer_key").collect()) == list(range(1, n + 1))
    assert repeated_keys(keyed, "dim_customer", ["c_custkey"]).count() == 0
    facts = lookup_key(orders, keyed, {"c_custkey": F.col("o_custkey")}, "customer_key")
    assert facts.count() == orders.count()
    assert orphan_keys(orders, "o_custkey", customer, "c_custkey", "orders.o_custkey").count() == 0


def test_bands_and_stats_on_prices(spark, sf_small):
    orders = spark.read.parquet(f"{sf_small}/orders.parquet").withColumn(
        "price", F.col("o_totalprice").cast("decimal(12,2)")
    )
    bands = seed_dimension(spark, "band_key", "label string, lo int, hi int",
                           [("low", 0, 100000), ("high", 100001, 100000000)])
    banded = band_join(orders, bands, F.col("price").cast("decimal(38,18)"), "lo", "hi",
                       "band_key", "left", extra=["label"])
    assert banded.count() == orders.count()
    stats = group_salary_stats(banded, ["label"], "price").collect()
    assert sum(r["headcount"] for r in stats) == orders.count()


def test_min_survivor_and_union(spark, sf_small):
    lineitem = spark.read.parquet(f"{sf_small}/lineitem.parquet")
    merged = min_survivor(lineitem, F.col("l_orderkey"), "order",
                          {"first_ship": F.col("l_shipdate"), "min_qty": F.col("l_quantity")})
    assert merged.count() == lineitem.select("l_orderkey").distinct().count()
    keys = union_distinct(lineitem.select(F.col("l_orderkey").alias("k")),
                          lineitem.select(F.col("l_orderkey").alias("k")))
    assert keys.count() == merged.count()


def test_rows_without_listed_ids_stay_where_they_are(spark):
    numbers = [None, -2**31, -32769, -32768, -32767, -8, -1, 0, 1, 7, 8, 32768, 32769, 65536, 2**31 - 1]
    df = spark.createDataFrame([(n, str(n)) for n in numbers * 2], "n int, s string")
    for listed in ([], [-8, 0, 8], [-2**31, -32768, 32768, 2**31 - 1], numbers):
        ids = spark.createDataFrame([(n,) for n in listed], "n int")
        expected = sorted(str(n) for n in numbers * 2 if n is None or n not in listed)
        for most_blocks in (4096, 0):
            left = without_ids(df, F.col("n"), ids, most_blocks)
            assert left.columns == ["n", "s"]
            assert sorted(r.s for r in left.collect()) == expected
    plan = without_ids(df, F.col("n"), ids)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan and "LeftAnti" not in plan
