"""Tables with one small summary per date, kept current by a run each midnight.

The first run summarises all events before it.  Each later run reads the last four days,
which is as late as events come in, and writes those dates anew.  Reports over weeks
or months then read the summaries instead of events.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import in_days, to_day, ts_lit
from feedlens.operators import daily_sets, resampling
from feedlens.plans import experiment_jobs as ej
from feedlens.sources import read_feed, read_messages
from feedlens.sources.runs import last_run, record_run, run_times
from feedlens.sources.sinks import existing_partitions, fresh_work_dir, path_exists, write_partitions

FIRST_RUN, LAST_RUN = "2022-12-16", "2023-02-15"
LOOKBACK = 4
#: Runs that are made up for in one job when several are due.
RUNS_AT_ONCE = 7

_DAY = dt.timedelta(days=1)


def refresh(spark: SparkSession, work_dir: str, summarize: Callable[..., DataFrame], events: list[DataFrame], last,
            first=None, lookback: int = LOOKBACK, runs_at_once: int = RUNS_AT_ONCE) -> list[dt.datetime]:
    """Make every nightly run up to ``last`` that is not in the table yet; returns their times.

    ``summarize`` turns event tables into rows with a ``date``.  A new table starts with the
    run at ``first`` (default: at ``last``).  Making a run again changes nothing.
    """
    log = os.path.join(work_dir, "_runs")
    done = last_run(spark, log)
    due = run_times((first or last) if done is None else done + _DAY, last, _DAY)
    for i in range(0, len(due), runs_at_once):
        group = due[i:i + runs_at_once]
        seen = F.col("time") < ts_lit(group[-1])
        if done is not None:
            seen = seen & (F.col("time") >= ts_lit(group[0] - lookback * _DAY))
        write_partitions(summarize(*(e.where(seen) for e in events)), os.path.join(work_dir, "days"), "date")
        record_run(spark, log, group[-1])
        done = group[-1]
    return due


def read_days(spark: SparkSession, work_dir: str, schema: str) -> DataFrame:
    path = os.path.join(work_dir, "days")
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def active_users_rolling(spark: SparkSession, tables_dir: str, first=FIRST_RUN, last=LAST_RUN,
                         work_dir: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active users of every date, with stickiness and weekly retention."""
    work_dir = work_dir or fresh_work_dir(spark, "active-users")
    refresh(spark, work_dir, daily_sets.active_users, [read_feed(spark, tables_dir), read_messages(spark, tables_dir)], last, first)
    dates = [dt.date.fromisoformat(d) for d in existing_partitions(spark, os.path.join(work_dir, "days"), "date")]
    return daily_sets.rolling_active_users(read_days(spark, work_dir, daily_sets.ACTIVE_SCHEMA), dates)


def feed_usage_quantiles(spark: SparkSession, tables_dir: str, first=FIRST_RUN, last=LAST_RUN,
                         work_dir: str | None = None) -> DataFrame:
    """Typical and heavy daily feed use per user over the last 1, 7 and 28 days, for every date."""
    work_dir = work_dir or fresh_work_dir(spark, "feed-usage")
    refresh(spark, work_dir, daily_sets.usage_sketches, [read_feed(spark, tables_dir)], last, first)
    return daily_sets.usage_quantiles(read_days(spark, work_dir, daily_sets.USAGE_SCHEMA))


def experiment_daily_progress(spark: SparkSession, tables_dir: str, start=ej.START, end=ej.END, a=ej.ARM_A, b=ej.ARM_B,
                              n_replicates=ej.N_REPLICATES, seed=ej.SEED, work_dir: str | None = None) -> DataFrame:
    """The difference in pooled CTR since the experiment's start after each day, with its bootstrapped interval.

    A night's run reads the events of the day before only and adds their weighted sums.
    """
    work_dir = work_dir or fresh_work_dir(spark, "experiment-progress")
    feed = read_feed(spark, tables_dir).where(in_days("time", start, end))

    def summarize(day: DataFrame) -> DataFrame:
        return resampling.daily_bootstrap_sums(day, (a, b), n_replicates, seed)

    refresh(spark, work_dir, summarize, [feed], to_day(end) + _DAY, to_day(start) + _DAY, lookback=1, runs_at_once=1)
    return resampling.bootstrap_progress(read_days(spark, work_dir, resampling.DAILY_SUMS), start, end, a, b)


#: Reference SQL (DuckDB): distinct users counted from the events for every date.
ACTIVE_USERS_ROLLING_SQL = """WITH a AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS d
    FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)),
u AS (
    SELECT days.d AS date, a.user_id, bool_or(a.d = days.d) AS today, bool_or(a.d > days.d - 7) AS week,
           bool_or(a.d > days.d - 28) AS month, bool_or(a.d <= days.d - 7 AND a.d > days.d - 14) AS week_before
    FROM (SELECT DISTINCT d FROM a) AS days JOIN a ON a.d <= days.d AND a.d > days.d - 28
    GROUP BY days.d, a.user_id)
SELECT date, count(*) FILTER (WHERE today) AS dau, count(*) FILTER (WHERE week) AS wau, count(*) FILTER (WHERE month) AS mau,
       (count(*) FILTER (WHERE today))::DOUBLE / count(*) FILTER (WHERE month) AS stickiness,
       count(*) FILTER (WHERE week AND week_before) AS retained
FROM u GROUP BY date"""
