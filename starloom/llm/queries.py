"""The corpus operators applied to the tables of an input folder.

Every function takes ``(spark, source_dir)`` and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_pairs import add_tokens
from starloom.llm.contamination import find_contamination
from starloom.llm.exact_copies import find_exact_copies
from starloom.llm.licence_texts import known_licences
from starloom.llm.licences import find_licences
from starloom.llm.main_text import extract_main_text
from starloom.llm.quality_ranking import score_quality
from starloom.llm.quality_rules import judge_quality
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.similar_texts import link_similar_texts
from starloom.llm.token_alignment import align_tokens
from starloom.llm.toxicity import grade_toxicity
from starloom.llm.url_rules import judge_urls
from starloom.session import table_path

#: Host, path prefix and verdict of the crawl's rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name)).select(*columns)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text", "lang", "source")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def unrepeated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes found elsewhere are gone."""
    docs = remove_repeated_passages(_table(spark, source_dir, "documents", "doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document; the rank file lies in ``$TOKENIZER_DIR``."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return add_tokens(_table(spark, source_dir, "documents", "doc_id", "text"), rank_file, keep_text=False)


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, source_dir, "pages", "page_id", "url"), rules).drop("url")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and number of links of every document, linked where 80% of the word 5-grams agree."""
    return link_similar_texts(_table(spark, source_dir, "documents", "doc_id", "text"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence text or notice in the documents, with its line."""
    known = spark.createDataFrame(known_licences(), "licence string, text string")
    return find_licences(_table(spark, source_dir, "documents", "doc_id", "text"), known)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits."""
    benchmark = _table(spark, source_dir, "benchmark", "item_id", "text")
    return find_contamination(_table(spark, source_dir, "documents", "doc_id", "text"), benchmark)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, source_dir, "pages", "page_id", "url", "html"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from learning."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    labels = _table(spark, source_dir, "labels", "doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score_quality(docs, labels, ~held_out).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of every document."""
    labels = _table(spark, source_dir, "labels", "doc_id", "toxic")
    return grade_toxicity(_table(spark, source_dir, "documents", "doc_id", "text"), labels)


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document belong together; their files lie in ``$TOKENIZER_DIR``."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(_table(spark, source_dir, "documents", "doc_id", "text"), *files)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the newest one (by id) with the very same text."""
    return find_exact_copies(_table(spark, source_dir, "documents", "doc_id", "text"), keep="largest")
