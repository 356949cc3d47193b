"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps,
in the columns of ``documents``; the last one returns their tokens.  ``run``
writes every stage's result as Parquet under the cluster's shared checkpoint
folder and reads it back, so a failure repeats one stage at most.

    spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR
"""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_pairs import add_tokens
from starloom.llm.contamination import find_contamination
from starloom.llm.quality_rules import judge_quality
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.similar_texts import link_similar_texts
from starloom.session import shared_dir, table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as one value, ``row``, beside the columns that stages read and its ``row_key``.

    Only rows of equal id and text share a key, even where ids are null or repeat.  Columns
    of ``docs`` cannot clash with those that a stage adds.
    """
    key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text").cast("string"))
    return docs.select(key.alias("row_key"), F.struct("*").alias("row"), "text", "lang", "source")


def drop_junk(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and empty texts go; repeated rows stay or go together."""
    keyed = _keyed(docs)
    kept = judge_quality(keyed.drop("row")).filter("kept").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, and all that have none.

    Of repeated rows one stays.  Texts without words are not alike: each id keeps its own.
    """
    keyed = _keyed(docs)
    kept = link_similar_texts(keyed.select("row_key", "text"), "row_key").filter("row_key = class_id").select("row_key")
    return keyed.select("row_key", "row").join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that others repeat; those of which no words remain go.

    Null texts and those too short for a passage stay as they are; repeated rows cut each other.
    """
    left = F.col("text").cast("string")
    # A cut may split a character; its remains go too.
    whole = F.when(F.is_valid_utf8(left), left).otherwise(F.replace(F.make_valid_utf8(left), F.lit("�"), F.lit("")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    cut = remove_repeated_passages(docs.select("text", F.struct(*rest).alias("row"))).withColumn("text", whole)
    return cut.filter("n_removed = 0 or trim(text) <> ''").select(
        *[new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.  Null and empty texts stay; repeated rows stay or go together."""
    keyed = _keyed(docs)
    benchmark = spark.read.parquet(table_path(source_dir, "benchmark"))
    held = find_contamination(keyed.select("row_key", "text"), benchmark, "row_key").select("row_key").distinct()
    return keyed.join(held, "row_key", "left_anti").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document, by the rank file in ``$TOKENIZER_DIR``."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return add_tokens(docs, rank_file, keep_ids=True, keep_text=False)


STAGES = [
    ("quality rules", drop_junk),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of the documents that all stages keep."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
