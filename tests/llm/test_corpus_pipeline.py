import random

from pyspark.sql import functions as F

import corpus_pipeline as P


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlé", k=rng.randint(2, 9))) for _ in range(n)).capitalize() + "."


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    clean = [prose(rng, rng.randint(90, 200)) for _ in range(60)]
    item, passage = prose(rng, 40), prose(rng, 60)
    rows = [(i, t) for i, t in enumerate(clean)]
    rows += [(100, clean[0]), (101, clean[1] + " more"), (102, clean[2].upper() + "!!"), (103, "short"), (104, None)]
    rows += [(200 + i, prose(rng, 90) + passage + prose(rng, 90)) for i in range(2)] + [(300, prose(rng, 90) + item)]
    rows += [(None, prose(rng, 99)), (None, prose(rng, 99)), (5, clean[5])]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    extra = ["kept", "distance", "row_key", "row", "n_removed"]
    docs = docs.select("*", *[F.lit(name).alias(name) for name in extra])
    spark.createDataFrame([(7, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for number, (name, stage) in enumerate(P.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert number == 4 or out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.select(extra).distinct().collect() == [tuple(extra)]
        kept[name] = sorted(-1 if r.doc_id is None else r.doc_id for r in docs.select("doc_id").collect())
    good = [*range(60)]
    assert kept["quality rules"] == [-1, -1, *sorted([*good, 5]), 100, 101, 200, 201, 300]
    assert len(kept["near duplicates"]) == 2 + 60 + 3
    assert kept["repeated passages"] == kept["near duplicates"]
    assert kept["benchmark contamination"] == kept["tokens"] == kept["near duplicates"][:-1]
    assert docs.filter("n_tokens <> size(token_ids)").count() == 0
    cut = spark.read.parquet(f"{tmp_path}/2").filter("doc_id in (200, 201)").collect()
    assert not any(passage[5:-5] in r.text for r in cut) and all(r.n_chars == len(r.text) for r in cut)


def test_empty_table(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
