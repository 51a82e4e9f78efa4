"""Progress of tables that scheduled runs keep current.

A run is known by its time.  It is recorded once all it wrote is in place, so a
restarted job goes on with the first run that is not recorded, and readers can
leave out what a stopped run left behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import to_instant
from feedlens.sources.sinks import path_exists, write_run


def run_times(first, last, step: dt.timedelta) -> list[dt.datetime]:
    """Run times from ``first`` to ``last``, both included."""
    a, b = to_instant(first), to_instant(last)
    return [a + i * step for i in range((b - a) // step + 1)] if b >= a else []


def last_run(spark: SparkSession, log_path: str) -> dt.datetime | None:
    """The newest recorded run."""
    if not path_exists(spark, log_path):
        return None
    newest = spark.read.schema("as_of timestamp").parquet(log_path).agg(F.unix_seconds(F.max("as_of"))).first()[0]
    return None if newest is None else dt.datetime.fromtimestamp(newest, tz=dt.timezone.utc)


def record_run(spark: SparkSession, log_path: str, as_of: dt.datetime) -> None:
    spark.createDataFrame([(as_of,)], "as_of timestamp").coalesce(1).write.mode("append").parquet(log_path)


def run_key(as_of: dt.datetime) -> str:
    """A run's partition value; later runs have greater ones."""
    return f"{to_instant(as_of):%Y-%m-%dT%H%M}"


def write_part(df: DataFrame, path: str, as_of: dt.datetime) -> None:
    """Write one run's rows as its partition of ``path``, in place of what it wrote before."""
    write_run(df, path, {"run": run_key(as_of)})


def read_parts(spark: SparkSession, path: str, schema: str, after: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Rows of the runs in ``(after, until]``, without those of other runs."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, run string").parquet(path).where(F.col("run") <= run_key(until))
    return (rows if after is None else rows.where(F.col("run") > run_key(after))).drop("run")
