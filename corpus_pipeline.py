"""A corpus from raw documents to training sequences, in stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the columns of
``documents``.  ``run`` applies them in order, writing every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import jobs
from tablewright.llm.line_dedup import drop_repeated_lines
from tablewright.llm.mixing import mixed_documents
from tablewright.llm.near_duplicates import distinct_documents
from tablewright.llm.packing import pack_documents
from tablewright.llm.toxicity import score_documents, train
from tablewright.session import table_path
from tablewright.sinks.files import discard, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    model = train(spark, docs, spark.read.parquet(table_path(data_dir, "labels")))
    toxic = score_documents(docs, model).where("predicted = 1").select("doc_id")
    return docs.join(toxic.distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that several of them share."""
    return drop_repeated_lines(spark, docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return distinct_documents(spark, docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(spark, docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack_documents(spark, docs, jobs.tokenizer_file(jobs.PACKING_TOKENIZER))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``.  A stage's result is removed once the next has read it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        before, docs = docs, materialize(spark, stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
        discard(spark, before)
    return STAGES[-1][1](spark, docs, data_dir)
