"""From raw documents to training shards, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the
stage before it kept; its result is written as a table before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import decontamination, jaccard_join, quality_rules, queries, sharding, source_mixing
from feedlens.llm.corpus import read_documents, written


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.passing_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.first_of_each_group(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.mixed_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and slot of every row of the mixed corpus."""
    return sharding.shard_documents(docs, queries.N_SHARDS)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the shard assignment."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
