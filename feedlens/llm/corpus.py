"""What the corpus operators share: word splitting as columns, text columns, written work tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.sinks import checkpoint_root

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\f\r"
SEPARATOR_RUN = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null, empty or blank text."""
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SEPARATOR_RUN)).otherwise(
        F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """Number of words of a text as a long; 0 for a null, empty or blank text."""
    return F.size(words(text)).cast("long")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` evaluated once, however often and in whatever lambda it is used."""
    return F.transform(F.array(value), body)[0]


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table under the shared checkpoint folder and read it back.

    Cuts the lineage, so that several later steps share one computation and a
    lost executor costs no more than the tasks it ran.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "corpus", f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
