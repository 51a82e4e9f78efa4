"""The three raw tables of the app, read with declared schemas.

A table named ``t`` lives at ``{tables_dir}/{t}.parquet`` (a file or a folder
of part files).  Where ``tables_dir`` is ``catalog:`` and a schema's name, as in
``catalog:analytics`` or ``catalog:lake.analytics``, it is the catalog's table of that
name and schema instead.  Declaring the schema avoids a footer scan on every read and
makes a drifted file fail loudly instead of silently changing types.

Only exact values are canonical: actions ``view`` and ``like``, platforms
``iOS`` and ``Android``.  Variants such as ``View`` or ``ios`` are kept in the
data and simply match no metric, as the row-quality jobs report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.sources.sinks import is_dir

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

CATALOG = "catalog:"
VIEW = "view"
LIKE = "like"
PLATFORMS = ("iOS", "Android")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _catalog_name(tables_dir: str, name: str) -> str | None:
    """The catalog's name of a table, or None where tables are files."""
    return f"{tables_dir[len(CATALOG):]}.{name}" if tables_dir.startswith(CATALOG) else None


def _read(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    table = _catalog_name(tables_dir, name)
    if table:
        return spark.read.table(table).to(schema)
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feed_actions``: one row per view or like of a post."""
    return _read(spark, tables_dir, "feed_actions", FEED_SCHEMA)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_actions``: one row per message sent."""
    return _read(spark, tables_dir, "message_actions", MESSAGE_SCHEMA)


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_profiles``: one row per registered user."""
    return _read(spark, tables_dir, "user_profiles", PROFILE_SCHEMA)


def _stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = _catalog_name(tables_dir, name)
    if table:
        return reader.table(table).to(schema)
    path, reader = table_path(tables_dir, name), reader.schema(schema)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: stream its folder, restricted to that file.
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_feed(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``feed_actions`` as a stream of files in arrival order."""
    return _stream(spark, tables_dir, "feed_actions", FEED_SCHEMA, max_files_per_trigger)


def stream_messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``message_actions`` as a stream of files in arrival order."""
    return _stream(spark, tables_dir, "message_actions", MESSAGE_SCHEMA, max_files_per_trigger)
