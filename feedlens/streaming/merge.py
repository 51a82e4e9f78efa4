"""Keep the ten intraday series current by upserting each run's buckets.

Every 15-minute run recomputes the series from yesterday 00:00 to its run time
and upserts them into a table keyed by (service, slice, metric, ts): existing
keys take the new value, new keys are inserted, other keys are untouched, so
late rows amend history.

Runs that are pending together are merged in one job: over a snapshot of the
tables, applying runs r1..rn in order leaves every bucket with the value of
the last run covering it, which is the bucket's value over the union of their
ranges.  The table is partitioned by bucket date; a merge rewrites only the
dates it touches.  A progress table records the last merged run, so a restart
resumes with the first run not yet merged, and rerunning a run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import floor_instant, utc_date
from feedlens.operators import monitoring as mon
from feedlens.sources.runs import last_run, record_run, run_times
from feedlens.sources.sinks import computed_once, path_exists, write_partitions

KEY = ["service", "slice", "metric", "ts"]
TABLE_COLUMNS = ["service", "slice", "metric", "ts", "value"]


def upsert(spark: SparkSession, table_path: str, fresh: DataFrame) -> None:
    """Upsert ``fresh`` series rows into the date-partitioned table at ``table_path``.

    Only dates present in ``fresh`` are rewritten.  ``fresh`` is computed once,
    though the dates, the comparison and the union all read it.  The merged rows are
    checkpointed first (to the session's checkpoint directory), which cuts the
    lineage back to the old files so their partitions can be overwritten.
    """
    fresh = fresh.select(*TABLE_COLUMNS).withColumn("date", utc_date("ts"))
    fresh = computed_once(fresh)
    if path_exists(spark, table_path):
        dates = fresh.select("date").distinct()
        old = spark.read.parquet(table_path).join(F.broadcast(dates), "date", "left_semi")
        kept = _anti_by_key(old, fresh)
        merged = kept.select(*TABLE_COLUMNS, "date").unionByName(fresh).checkpoint(eager=True)
    else:
        merged = fresh
    write_partitions(merged, table_path, "date")


def _anti_by_key(old: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows of ``old`` whose key is not in ``fresh`` (slice compared NULL-safely)."""
    f = fresh.select(*[F.col(k).alias(f"_f_{k}") for k in KEY])
    cond = (
        (old["service"] == f["_f_service"])
        & old["slice"].eqNullSafe(f["_f_slice"])
        & (old["metric"] == f["_f_metric"])
        & (old["ts"] == f["_f_ts"])
    )
    return old.join(f, cond, "left_anti")


def merge_runs(spark: SparkSession, feed: DataFrame, messages: DataFrame, work_dir: str, first_as_of,
               last_as_of, runs_per_merge: int = 672, minutes: int = 15) -> list[dt.datetime]:
    """Merge every run from ``first_as_of`` to ``last_as_of`` not merged yet.

    Returns the run times merged by this call.  ``runs_per_merge`` bounds how
    many runs one job covers (672 is a week of 15-minute runs).
    """
    table = os.path.join(work_dir, "series")
    progress = os.path.join(work_dir, "progress")
    done = last_run(spark, progress)
    pending = [t for t in run_times(first_as_of, last_as_of, dt.timedelta(minutes=minutes)) if done is None or t > done]
    for i in range(0, len(pending), runs_per_merge):
        chunk = pending[i:i + runs_per_merge]
        lo = mon.intraday_range(chunk[0], minutes)[0]
        hi = floor_instant(chunk[-1], minutes)
        rows_f = feed.filter((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)))
        rows_m = messages.filter((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)))
        fresh = mon.to_series(mon.feed_buckets(rows_f, minutes), mon.message_buckets(rows_m, minutes))
        upsert(spark, table, fresh)
        record_run(spark, progress, chunk[-1])
    return pending


def read_series_table(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(work_dir, "series")).select(*TABLE_COLUMNS)
