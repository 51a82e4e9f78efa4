"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    decontamination,
    fill_in_middle,
    jaccard_join,
    lexical_search,
    quality_rules,
    secret_scan,
    sharding,
    source_mixing,
    substring_dedup,
    suffix_dedup,
    surrogates,
    token_counts,
)
from feedlens.llm.corpus import read_documents, written
from feedlens.llm.tokenizer import read_vocabulary

#: Shards of the training corpus.
N_SHARDS = 40
#: The key of the standard surrogates; a production run passes its own secret.
SURROGATE_KEY = "standard"


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word passages of earlier ones, as counts and a digest."""
    return substring_dedup.without_repeated_passages(read_documents(spark, tables_dir)).drop("kept")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-byte strings of earlier ones, as counts and a digest."""
    return suffix_dedup.without_repeated_bytes(read_documents(spark, tables_dir)).drop("kept")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements and verdict of every document."""
    ledger = quality_rules.quality_ledger(read_documents(spark, tables_dir))
    base_failed = ~quality_rules.passes(quality_rules.BASE_POLICY)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & quality_rules.passes(quality_rules.CURRENT_POLICY)).alias("kept"),
        "failures",
    )


def private_data_surrogates(spark: SparkSession, tables_dir: str, key: str = SURROGATE_KEY) -> DataFrame:
    """Every document with surrogates for the personal data in its text."""
    return surrogates.pseudonymized(read_documents(spark, tables_dir), key).select("doc_id", "text", "n_entities")


def training_shards(spark: SparkSession, tables_dir: str, n_shards: int = N_SHARDS) -> DataFrame:
    """The shard and slot of every document; shards hold nearly the same number of bytes."""
    placed = sharding.shard_documents(read_documents(spark, tables_dir), n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, their digest, and all spans."""
    found = secret_scan.find_secrets(read_documents(spark, tables_dir))
    n_base = len(secret_scan.BASE_RULES)
    base = F.filter("spans", lambda s: s["rank"] < n_base)
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{r.kind}")
              for k, r in enumerate(secret_scan.BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"))


def line_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.section_token_counts(
        read_documents(spark, tables_dir), read_vocabulary(tokenizer_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a corpus mixed to the standard source weights takes from every document."""
    plan = source_mixing.mixing_plan(read_documents(spark, tables_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return jaccard_join.near_duplicates(read_documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, also with small edits."""
    return decontamination.benchmark_leaks(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, as digests of the example and of the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(fill_in_middle.framed_texts(read_documents(spark, tables_dir)))
    return fill_in_middle.with_digests(examples).withColumnRenamed("n_units", "n")


def documents_by_benchmark_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    index = written(lexical_search.build_index(read_documents(spark, tables_dir)), "search-index")
    return lexical_search.search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
