"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the one before it
kept. Every stage but the last returns the columns of the documents table. ``run`` stores what a
stage returns as Parquet and hands the stored table to the next, so a stopped run can be looked
into, and lost executors never cost more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import language, lines, phrases, queries, simhash, tokens
from cohortscope.session import fresh_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages."""
    return language.keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that stand in an earlier one."""
    return lines.dedup_lines(docs, removed_col=None).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not made up of benchmark passages to a twentieth or more."""
    return phrases.drop_contaminated(docs, queries.benchmark(spark, data_dir))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return tokens.encode_documents(docs, queries.word_vocabulary())


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder, sent through all stages."""
    docs = queries.documents(spark, data_dir)
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
