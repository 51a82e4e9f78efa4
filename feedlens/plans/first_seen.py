"""A table of every user's first feed and first messenger date, kept current by daily runs.

The table is a base with one row per user and, for each run since, the few rows that
the run changed.  A run reads the events of the last four days, which is as late as
events come in, and writes only users that are new or got an earlier date.  From
time to time everything is merged into a new base.  Older bases and changes stay in
place, so the table can be read as of any run since the oldest base.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import to_instant
from feedlens.operators import audience as au
from feedlens.sources import read_feed, read_messages
from feedlens.sources.runs import last_run, read_parts, record_run, run_times, write_part
from feedlens.sources.sinks import fresh_work_dir

FIRST_AS_OF, LAST_AS_OF = "2022-12-16 11:00", "2023-02-15 11:00"
#: Days of events that a run reads.
LOOKBACK = 4
#: Days that a base serves before everything is merged again.
BASE_DAYS = 28
#: Runs that are merged in one job when several are due.
RUNS_PER_MERGE = 7
SCHEMA = "user_id bigint, feed_first date, message_first date"

_DAY = dt.timedelta(days=1)


def _paths(work_dir: str) -> tuple[str, str, str, str]:
    return tuple(os.path.join(work_dir, name) for name in ("base", "changes", "_bases", "_runs"))


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.min("feed_first").alias("feed_first"), F.min("message_first").alias("message_first"))


def read_table(spark: SparkSession, work_dir: str, as_of=None) -> DataFrame:
    """``user_id, feed_first, message_first`` after the run at ``as_of`` (default: the newest run).

    ``as_of`` must not lie before the newest base.
    """
    base, changes, bases, runs = _paths(work_dir)
    newest = last_run(spark, runs)
    if newest is None:
        return spark.createDataFrame([], SCHEMA)
    until = newest if as_of is None else min(to_instant(as_of), newest)
    start = last_run(spark, bases)
    if start > until:
        raise ValueError(f"the newest base is of {start}, after {until}")
    # A base holds all earlier runs; its own partition is the only one to read.
    users = read_parts(spark, base, SCHEMA, start - _DAY, start)
    return users if start == until else _merged(users.unionByName(read_parts(spark, changes, SCHEMA, start, until)))


def merge_runs(spark: SparkSession, feed: DataFrame, messages: DataFrame, work_dir: str, last_as_of,
               first_as_of=None, runs_per_merge: int = RUNS_PER_MERGE, base_days: int = BASE_DAYS) -> list[dt.datetime]:
    """Merge every daily run up to ``last_as_of`` that is not in the table yet; returns their times.

    A new table starts at ``first_as_of`` (default: at ``last_as_of``) from all earlier
    events.  Runs that are due together are merged in groups: each group reads the
    days that any of its runs would read.  Merging a run again changes nothing.
    """
    base, changes, bases, runs = _paths(work_dir)
    done = last_run(spark, runs)
    start = (first_as_of or last_as_of) if done is None else done + _DAY
    pending = run_times(start, last_as_of, _DAY)
    for i in range(0, len(pending), runs_per_merge):
        group = pending[i:i + runs_per_merge]
        until = group[-1]
        if done is None:
            write_part(au.first_dates(feed, messages, until), base, until)
            record_run(spark, bases, until)
        else:
            seen = au.first_dates(feed, messages, until, since=group[0] - LOOKBACK * _DAY)
            write_part(_improvements(seen, read_table(spark, work_dir)), changes, until)
        record_run(spark, runs, until)
        done = until
        if until - last_run(spark, bases) >= base_days * _DAY:
            write_part(read_table(spark, work_dir), base, until)
            record_run(spark, bases, until)
    return pending


def _improvements(seen: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``seen`` whose user is not known, or lacks a date or has a later one."""
    old = known.select("user_id", F.col("feed_first").alias("_feed"), F.col("message_first").alias("_message"))
    news = [F.col(new).isNotNull() & (F.col(old_date).isNull() | (F.col(new) < F.col(old_date)))
            for new, old_date in (("feed_first", "_feed"), ("message_first", "_message"))]
    return seen.join(old, "user_id", "left").where(news[0] | news[1]).select("user_id", "feed_first", "message_first")


def first_seen_merge(spark: SparkSession, tables_dir: str, first_as_of=FIRST_AS_OF, last_as_of=LAST_AS_OF,
                     work_dir: str | None = None) -> DataFrame:
    """Every user's first feed and first messenger date, after all daily runs.

    Segments and cross-service adoption at the last run are written beside the table,
    computed from it alone.
    """
    work_dir = work_dir or fresh_work_dir(spark, "first-seen")
    merge_runs(spark, read_feed(spark, tables_dir), read_messages(spark, tables_dir), work_dir, last_as_of, first_as_of)
    users = read_table(spark, work_dir)
    last = to_instant(last_as_of)
    write_part(au.segments_from(users), os.path.join(work_dir, "service_segments"), last)
    write_part(au.adoption_from(users, last), os.path.join(work_dir, "cross_service_adoption"), last)
    return users


#: Reference SQL (DuckDB): the first UTC dates over all rows before the last run.
FIRST_SEEN_MERGE_SQL = f"""WITH f AS (
    SELECT user_id, min(CAST(timezone('UTC', time) AS DATE)) AS d FROM feed_actions
    WHERE time < TIMESTAMPTZ '{LAST_AS_OF}:00+00' GROUP BY user_id),
m AS (
    SELECT user_id, min(CAST(timezone('UTC', time) AS DATE)) AS d FROM message_actions
    WHERE time < TIMESTAMPTZ '{LAST_AS_OF}:00+00' GROUP BY user_id)
SELECT coalesce(f.user_id, m.user_id) AS user_id, f.d AS feed_first, m.d AS message_first
FROM f FULL JOIN m ON f.user_id = m.user_id"""
