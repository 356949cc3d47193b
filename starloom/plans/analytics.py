"""Estimates, data-driven bands and salary models over the fact.

Sketches (HyperLogLog++ and quantile summaries) are built-in Spark
aggregates that merge partial results from every task, so they cost one
pass and a small shuffle whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.marts import _with_age_band, _with_location
from starloom.plans.warehouse import Warehouse


def approx_distinct_employees_by_state(wh: Warehouse, log_registers: int = 14) -> DataFrame:
    """Estimated distinct employee ids per state (standard error near 0.8%)."""
    f = _with_location(wh.fact.select("location_key", "emp_id"), wh, ("state",))
    return f.groupBy("state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("emp_id", log_registers)).cast("double").alias(
            "employees_estimate")
    )


def approx_salary_quantiles_by_state(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th salary percentiles per state."""
    f = _with_location(wh.fact.select("location_key", "salary"), wh, ("state",))
    q = F.percentile_approx(F.col("salary").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    return f.groupBy("state").agg(q.alias("q")).select(
        "state",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def approx_top_cities(wh: Warehouse, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of the fact rows, with their row counts.

    Counting per location is a partial aggregate, so the counts are exact at
    the cost of one small shuffle; the total is the fact's recorded row count.
    """
    per_loc = wh.fact.groupBy("location_key").agg(F.count(F.lit(1)).alias("n"))
    total = wh.rows.get("fact_hr")
    if total is None:
        total = wh.fact.count()
    heavy = per_loc.filter(F.col("n") >= F.lit(share * total))
    loc = _with_location(heavy, wh, ("city", "state"))
    return loc.select("city", "state", F.col("n").cast("double").alias("rows_estimate"))


def equal_count_salary_bands(wh: Warehouse, bands: int = 5, accuracy: int = 100_000) -> DataFrame:
    """``bands`` salary bands holding about equal numbers of fact rows.

    Cut points are approximate quantiles of salary (fact salaries, so equal
    salaries always land in the same band); each band's bounds are its
    smallest and largest salary.
    """
    probs = [i / bands for i in range(1, bands)]
    cuts = wh.fact.agg(
        F.percentile_approx(F.col("salary"), probs, accuracy).alias("c")
    ).collect()[0]["c"] or []
    s = F.col("salary")
    band = F.lit(bands)
    for i in reversed(range(len(cuts))):
        band = F.when(s <= F.lit(cuts[i]), F.lit(i + 1)).otherwise(band)
    return (
        wh.fact.select(band.alias("band"), s)
        .groupBy("band")
        .agg(F.min("salary").alias("lower"), F.max("salary").alias("upper"),
             F.count(F.lit(1)).alias("rows"))
        .select(F.col("band").cast("int"), "lower", "upper", "rows")
    )


def _model_frame(wh: Warehouse) -> DataFrame:
    f = _with_location(
        wh.fact.select("fact_key", "location_key", "age_band_key", "salary", "age_years",
                       "tenure_years"),
        wh, ("state", "region"),
    )
    return f.withColumn("held_out", (F.col("fact_key") % 5) == 0)


def salary_prediction(wh: Warehouse, reg: float = 0.01) -> DataFrame:
    """Predict salary from age, tenure, state and region for every fact row.

    Rows whose fact_key is divisible by 5 are held out; the model learns from
    the others.  Salaries grow roughly exponentially with tenure and age and
    differ by a factor per state and region, so the model is linear in log
    salary: age, tenure, their squares and one-hot state and region.  Huber
    loss keeps the few extreme salaries from pulling the fit.  Missing ages
    or tenures are imputed with the training median.  Fitting is Spark ML's
    distributed L-BFGS, one pass over the training rows per iteration.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    age = F.col("age_years").cast("double")
    tenure = F.col("tenure_years").cast("double")
    df = _model_frame(wh).select(
        "fact_key", "held_out", "state", F.coalesce("region", F.lit("")).alias("region"),
        age.alias("age"), tenure.alias("tenure"),
        (age * age).alias("age2"), (tenure * tenure).alias("tenure2"),
        F.log(F.greatest(F.col("salary").cast("double"), F.lit(1.0))).alias("label"),
    )
    train = df.filter(~F.col("held_out"))
    numeric = ["age", "tenure", "age2", "tenure2"]
    filled = [f"{c}_f" for c in numeric]
    stages = [
        Imputer(inputCols=numeric, outputCols=filled, strategy="median"),
        StringIndexer(inputCols=["state", "region"], outputCols=["state_i", "region_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_i", "region_i"], outputCols=["state_v", "region_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*filled, "state_v", "region_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                         elasticNetParam=0.0, loss="huber", epsilon=1.35),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(df)
    return scored.select(
        "fact_key",
        F.greatest(F.exp(F.col("prediction")), F.lit(1.0)).alias("predicted_salary"),
        "held_out",
    )


def salary_outliers(wh: Warehouse, threshold: float = 5.0) -> DataFrame:
    """Fact rows whose salary is implausible for employees of the same age band and state.

    Peers are the fact rows sharing age band and state.  A salary is an
    outlier when its distance from the peers' median exceeds ``threshold``
    robust standard deviations (1.4826 times the median absolute deviation).
    Medians are approximate quantile sketches per group.  States and age bands
    are fixed lists, so the groups' medians go to every task and the fact stays
    where it is.
    """
    f = _with_age_band(
        _with_location(wh.fact.select("fact_key", "emp_id", "location_key", "age_band_key",
                                      "salary"), wh, ("state",)),
        wh,
    ).withColumn("x", F.col("salary").cast("double"))
    med = f.groupBy("state", "age_band").agg(
        F.percentile_approx("x", 0.5, 10_000).alias("peer_median"),
        F.count(F.lit(1)).alias("peers"),
    )
    dev = f.join(F.broadcast(med), ["state", "age_band"]).withColumn(
        "absdev", F.abs(F.col("x") - F.col("peer_median"))
    )
    mad = dev.groupBy("state", "age_band").agg(
        F.percentile_approx("absdev", 0.5, 10_000).alias("mad")
    )
    scale = F.greatest(F.col("mad") * F.lit(1.4826), F.lit(1.0))
    scored = dev.join(F.broadcast(mad), ["state", "age_band"]).withColumn(
        "robust_z", (F.col("x") - F.col("peer_median")) / scale
    )
    return scored.select(
        "fact_key", "emp_id", "state", "age_band", "salary", "peers", "peer_median",
        "robust_z", (F.abs(F.col("robust_z")) > F.lit(threshold)).alias("is_outlier"),
    )
