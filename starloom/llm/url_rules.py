"""URL filtering by allow and block rules over hosts and path prefixes.

A rule is an interval in the order of canonical keys (reversed host labels, then
the path): it holds exactly the keys that begin with its own.  Rules nest, so a
sweep over the sorted keys needs only a stack: at each depth, the rule that began
last.  That one covers a key if it is a prefix of it, or no rule of that depth does.

The sweep is a window over URLs and rules sorted together.  Each distinct URL
takes part once for each of its parent hosts that a rule could name.  URLs are
spread evenly over the sweeps, and every sweep sees all rules, so neither a hot
host nor a hot URL weighs on one task.  The winner is the longest rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_maps import named

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in ASCII lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """After the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path)


def _nested_rules(rules: DataFrame) -> DataFrame:
    """Distinct rules with their key and depth: how many other rules enclose them."""
    keyed = rules.select(
        F.translate("host", _CAPITALS, _SMALL).alias("host"), "path", "verdict"
    ).groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn(
        "key", _key(F.split("host", r"\."), F.col("path")))
    prefixes = keyed.select("key", F.explode(F.expr(
        "transform(sequence(1, length(key)), n -> substring(key, 1, n))")).alias("outer"))
    depths = prefixes.join(keyed.select(F.col("key").alias("outer")), "outer").groupBy("key").agg(
        (F.count("*") - 1).alias("depth"))
    return keyed.join(depths, "key")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` plus ``host``, ``path``, the winning ``rule`` (host and path) and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` and may be any size.  A rule
    fits its host and all subdomains where the path starts with the rule's.  Of a
    rule given twice the verdict later in the alphabet holds (block before allow).
    URLs that no rule fits get a null rule and ``otherwise``; so do null and
    malformed URLs.  Repeated rows stay, and an empty table gives an empty one.
    """
    spark = pages.sparkSession
    sweeps = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nested = _nested_rules(rules)
    deepest, most_labels = nested.agg(
        F.coalesce(F.max("depth"), F.lit(0)), F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1))).first()

    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(F.struct(F.lit(0).alias("_"), *map(named, rest)).alias("row"),
                         url_host(named(url)).alias("host"), url_path(named(url)).alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                          lambda n: _key(F.slice(labels, F.size(labels) - n + 1, n), F.col("path")))
    urls = split.select("host", "path").distinct().select(
        F.pmod(F.xxhash64("host", "path"), F.lit(sweeps)).cast("int").alias("sweep"),
        "host", "path", F.explode(parents).alias("key"), F.lit(None).cast("int").alias("depth"),
        F.lit(None).cast("struct<length:int,rule:string,verdict:string,key:string>").alias("begun"))
    starts = nested.select(
        F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("sweep"), "host", "path", "key",
        F.col("depth").cast("int").alias("depth"),
        F.struct((F.length("host") + F.length("path")).alias("length"),
                 F.concat("host", "path").alias("rule"), "verdict", "key").alias("begun"))

    # A rule comes before the URLs that share its key.
    order = Window.partitionBy("sweep").orderBy("key", F.col("depth").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stack = [F.last(F.when(F.col("depth") == d, F.col("begun")), ignorenulls=True).over(order).alias(f"at{d}")
             for d in range(deepest + 1)]
    swept = urls.union(starts).select("host", "path", "key", "depth", *stack).filter("depth is null")
    fitting = [F.when(F.startswith("key", F.col(f"at{d}.key")), F.col(f"at{d}")) for d in range(deepest + 1)]
    winners = swept.groupBy("host", "path").agg(
        F.max(fitting[0] if len(fitting) == 1 else F.greatest(*fitting)).alias("best"))
    return split.join(winners, ["host", "path"]).select(
        *[F.col("row").getField(c).alias(c) for c in rest], "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
