"""Turns a document corpus into token files for training.

Each stage works on what the one before it kept.  Its result is written as Parquet to the
shared folder and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitae.llm.decontamination import without_items
from vitae.llm.mixing import mix
from vitae.llm.ngram_join import without_near_copies
from vitae.llm.token_files import encode_corpus
from vitae.llm.toxicity import without_toxic
from vitae.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that score as toxic."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that is connected by similar word n-grams."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents so that sources come to their target weights, some of them twice."""
    return mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the documents as token files and lists what they hold."""
    return encode_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"stage-{i}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
