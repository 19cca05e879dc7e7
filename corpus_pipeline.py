"""From raw documents to training shards.

Texts in no known language go, then near duplicates and documents that hold
benchmark passages.  The rest is mixed to the sources' target weights, in
training order, and dealt to shards.  Each stage works on what the one before
it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from venuelens.llm import decontamination, language, mixing, sharding, shingle_join
from venuelens.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language, judged by a model of the documents' own labels."""
    return language.in_known_language(docs, language.train_languages(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the delivered benchmark."""
    return decontamination.without_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share, in training order."""
    return mixing.training_order(docs)


def training_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its slot in it."""
    return sharding.assign_shards(docs)


STAGES = [
    ("known_language", known_language),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark", without_benchmark),
    ("mixed_sources", mixed_sources),
    ("training_shards", training_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the delivered documents; stages are written below the shared work folder."""
    folder = work_path(spark, "pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
