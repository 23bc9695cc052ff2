"""The corpus operators applied to the tables of a data folder, each ``job(spark, data_dir) -> DataFrame``.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.host_quality import apply_rules
from tablewright.llm.html_text import extract_text
from tablewright.llm.line_dedup import drop_repeated_lines
from tablewright.llm.mixing import mix_sources
from tablewright.llm.near_duplicates import near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.toxicity import score_documents, train
from tablewright.llm.url_filter import judge_urls
from tablewright.llm.vector_duplicates import near_duplicate_vectors
from tablewright.session import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
# A document of more tokens doesn't fit a short training context.
TOKEN_LIMIT = 512
# Labels are learned from two thirds of the documents; those with this remainder are held out.
FOLDS = 3
HELD_OUT = 1
# The longest rule that fits an address decides.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, and its length in characters."""
    texts = extract_text(spark, _table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mix = mix_sources(spark, _table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    counts = count_tokens(spark, _table(spark, data_dir, "documents"), tokenizer_file(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack_documents(spark, _table(spark, data_dir, "documents"), tokenizer_file(PACKING_TOKENIZER))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, their host's verdict included; sources stand for hosts."""
    judged = apply_rules(spark, _table(spark, data_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after repeated ones go, and a digest of what stays."""
    deduped = drop_repeated_lines(spark, _table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(spark, _table(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that every embedding belongs to."""
    return near_duplicate_vectors(spark, _table(spark, data_dir, "embeddings"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out())
    scored = score_documents(docs, train(spark, docs, labels))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every web page is allowed or blocked, and the rule that says so, if any."""
    judged = judge_urls(spark, _table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
