"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortscope.llm import (language, licenses, lines, packing, personal, phrases, quality,
                             secrets, simhash, tokens)
from cohortscope.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def word_vocabulary() -> str:
    """Path of the lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return tokens.round_trip_digests(documents(spark, data_dir), word_vocabulary())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices, misspelt ones too, of every document."""
    return licenses.license_scan(documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials standing in every document."""
    docs = documents(spark, data_dir)
    return secrets.secret_scan(docs, ranks=secrets.word_ranks(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, distance from the languages' habits and verdict of every document."""
    docs = documents(spark, data_dir)
    return quality.quality_rules(docs, quality.learn_references(docs))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data standing in every document."""
    return personal.personal_data(documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark's items."""
    return phrases.contamination(documents(spark, data_dir), benchmark(spark, data_dir))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that it shares with an earlier place."""
    return lines.dedup_lines(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it is certain enough to keep the document."""
    return language.identify(documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.packed_documents(documents(spark, data_dir), word_vocabulary())
