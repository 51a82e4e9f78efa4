"""Named streaming jobs over the event tables.

Each job keeps its bucket tables, verdicts and checkpoints in a work folder.
Given no folder, a new one is made under the session's checkpoint directory
(``spark.checkpoint.dir``), runs to completion over the files present and
returns what it wrote.  Given an existing folder, the same call resumes from
its checkpoints: rows already processed are neither lost nor counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources import read_feed, read_messages, stream_feed, stream_messages
from feedlens.sources.sinks import fresh_work_dir, make_dirs
from feedlens.operators import monitoring as mon
from feedlens.plans.monitoring_jobs import ALERT_HISTORY_SQL
from feedlens.streaming import alerts, intraday, merge

INTRADAY_LATENESS = "2 hours"
ALERT_LATENESS = "4 days"
PERIODS = 5
WIDTH = 3.0
MERGE_FIRST, MERGE_LAST = "2022-12-16 00:00", "2023-02-15 00:00"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_feed_buckets(spark: SparkSession, tables_dir: str, work_dir: str, lateness: str = INTRADAY_LATENESS,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     every: str = "15 minutes"):
    src = stream_feed(spark, tables_dir, max_files_per_trigger)
    return intraday.start_bucket_sink(
        intraday.feed_bucket_stream(src, lateness),
        os.path.join(work_dir, "feed_buckets"),
        os.path.join(work_dir, "_checkpoints", "feed_buckets"),
        available_now=available_now,
        every=every,
    )


def run_message_buckets(spark: SparkSession, tables_dir: str, work_dir: str, lateness: str = INTRADAY_LATENESS,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                     every: str = "15 minutes"):
    src = stream_messages(spark, tables_dir, max_files_per_trigger)
    return intraday.start_bucket_sink(
        intraday.message_bucket_stream(src, lateness),
        os.path.join(work_dir, "message_buckets"),
        os.path.join(work_dir, "_checkpoints", "message_buckets"),
        available_now=available_now,
        every=every,
    )


def stream_feed_intraday(spark: SparkSession, tables_dir: str, lateness: str = INTRADAY_LATENESS,
                         work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed feed buckets per platform from the feed table read as a stream."""
    work_dir = work_dir or fresh_work_dir(spark, "stream-feed-intraday")
    _run(run_feed_buckets(spark, tables_dir, work_dir, lateness, max_files_per_trigger))
    return spark.read.schema(alerts.FEED_BUCKET_SCHEMA).parquet(os.path.join(work_dir, "feed_buckets"))


def stream_message_intraday(spark: SparkSession, tables_dir: str, lateness: str = INTRADAY_LATENESS,
                            work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed messenger buckets from the message table read as a stream."""
    work_dir = work_dir or fresh_work_dir(spark, "stream-message-intraday")
    _run(run_message_buckets(spark, tables_dir, work_dir, lateness, max_files_per_trigger))
    return spark.read.schema(alerts.MESSAGE_BUCKET_SCHEMA).parquet(os.path.join(work_dir, "message_buckets"))


def stream_metric_alerts(spark: SparkSession, tables_dir: str, lateness: str = ALERT_LATENESS,
                         periods: int = PERIODS, width: float = WIDTH, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Verdict for every closed bucket of the ten series, from both tables read as streams.

    Two bucket queries (one per table, each with its own watermark) append
    closed buckets; a verdict query checks each newly committed bucket.
    """
    work_dir = work_dir or fresh_work_dir(spark, "stream-metric-alerts")
    _run(run_feed_buckets(spark, tables_dir, work_dir, lateness, max_files_per_trigger))
    _run(run_message_buckets(spark, tables_dir, work_dir, lateness, max_files_per_trigger))
    for name in ("feed_buckets", "message_buckets"):
        # A table whose stream closed no bucket yet still has to be readable.
        make_dirs(spark, os.path.join(work_dir, name))
    _run(
        alerts.start_verdict_stream(
            spark,
            os.path.join(work_dir, "feed_buckets"),
            os.path.join(work_dir, "message_buckets"),
            os.path.join(work_dir, "verdicts"),
            os.path.join(work_dir, "_checkpoints", "verdicts"),
            periods,
            width,
        )
    )
    return alerts.read_verdicts(spark, os.path.join(work_dir, "verdicts"))


def start_metric_alert_monitor(spark: SparkSession, tables_dir: str, work_dir: str,
                               lateness: str = ALERT_LATENESS, periods: int = PERIODS,
                               width: float = WIDTH, every: str = "15 minutes") -> list:
    """Start the bucket and verdict queries to run continuously, polling every ``every``.

    Returns the three running queries (feed buckets, message buckets,
    verdicts).  Stopping and starting again with the same ``work_dir`` resumes
    from the checkpoints.
    """
    for name in ("feed_buckets", "message_buckets"):
        make_dirs(spark, os.path.join(work_dir, name))
    return [
        run_feed_buckets(spark, tables_dir, work_dir, lateness, available_now=False, every=every),
        run_message_buckets(spark, tables_dir, work_dir, lateness, available_now=False, every=every),
        alerts.start_verdict_stream(
            spark,
            os.path.join(work_dir, "feed_buckets"),
            os.path.join(work_dir, "message_buckets"),
            os.path.join(work_dir, "verdicts"),
            os.path.join(work_dir, "_checkpoints", "verdicts"),
            periods,
            width,
            available_now=False,
            every=every,
        ),
    ]


def intraday_bucket_merge(spark: SparkSession, tables_dir: str, first_as_of=MERGE_FIRST,
                          last_as_of=MERGE_LAST, work_dir: str | None = None,
                          runs_per_merge: int = 672) -> DataFrame:
    """Upsert every 15-minute run's series into a keyed table; return the table."""
    work_dir = work_dir or fresh_work_dir(spark, "intraday-bucket-merge")
    merge.merge_runs(
        spark, read_feed(spark, tables_dir), read_messages(spark, tables_dir), work_dir,
        first_as_of, last_as_of, runs_per_merge,
    )
    return merge.read_series_table(spark, work_dir)


# Reference SQL (DuckDB): over static tables the merged table holds the series
# of every bucket from the first run's yesterday 00:00 up to the last run time.
_MERGE_LO = mon.intraday_range(MERGE_FIRST)[0].strftime("%Y-%m-%d %H:%M:%S")
_MERGE_HI = mon.intraday_range(MERGE_LAST)[1].strftime("%Y-%m-%d %H:%M:%S")

INTRADAY_BUCKET_MERGE_SQL = f"""WITH f AS (
    SELECT os AS slice, to_timestamp(floor(epoch(time) / 900) * 900) AS ts,
           count(DISTINCT user_id) AS active_users,
           count(*) FILTER (WHERE action = 'like') AS likes,
           count(*) FILTER (WHERE action = 'view') AS views,
           CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
                ELSE (count(*) FILTER (WHERE action = 'like'))::DOUBLE / count(*) FILTER (WHERE action = 'view') END AS ctr
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '{_MERGE_LO}+00' AND time < TIMESTAMPTZ '{_MERGE_HI}+00'
      AND os IN ('iOS', 'Android')
    GROUP BY ALL),
m AS (
    SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts, count(DISTINCT user_id) AS active_users, count(*) AS msg_sent
    FROM message_actions
    WHERE time >= TIMESTAMPTZ '{_MERGE_LO}+00' AND time < TIMESTAMPTZ '{_MERGE_HI}+00'
    GROUP BY ALL)
SELECT 'feed' AS service, slice, 'active_users' AS metric, ts, active_users::DOUBLE AS value FROM f
UNION ALL SELECT 'feed', slice, 'likes', ts, likes::DOUBLE FROM f
UNION ALL SELECT 'feed', slice, 'views', ts, views::DOUBLE FROM f
UNION ALL SELECT 'feed', slice, 'ctr', ts, ctr FROM f
UNION ALL SELECT 'messenger', NULL, 'active_users', ts, active_users::DOUBLE FROM m
UNION ALL SELECT 'messenger', NULL, 'msg_sent', ts, msg_sent::DOUBLE FROM m"""


def _closed(table: str, lateness_sql: str) -> str:
    return f"ts + INTERVAL 15 MINUTE + {lateness_sql} <= (SELECT max(time) FROM {table})"


# Reference SQL (DuckDB) for the streams over the tables as stored: every row
# arrives in one pass, so no row is late and a bucket is emitted exactly when
# the newest time of its table reaches its end plus the lateness.
STREAM_FEED_INTRADAY_SQL = f"""WITH b AS (
    SELECT os AS slice, to_timestamp(floor(epoch(time) / 900) * 900) AS ts,
           count(DISTINCT user_id) AS active_users,
           count(*) FILTER (WHERE action = 'like') AS likes,
           count(*) FILTER (WHERE action = 'view') AS views
    FROM feed_actions WHERE os IN ('iOS', 'Android') GROUP BY ALL)
SELECT slice, ts, active_users, likes, views,
       CASE WHEN views = 0 THEN NULL ELSE likes::DOUBLE / views END AS ctr
FROM b WHERE {_closed("feed_actions", "INTERVAL 2 HOUR")}"""

STREAM_MESSAGE_INTRADAY_SQL = f"""WITH b AS (
    SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts,
           count(DISTINCT user_id) AS active_users, count(*) AS msg_sent
    FROM message_actions GROUP BY ALL)
SELECT ts, active_users, msg_sent FROM b WHERE {_closed("message_actions", "INTERVAL 2 HOUR")}"""

STREAM_METRIC_ALERTS_SQL = f"""WITH h AS ({ALERT_HISTORY_SQL})
SELECT * FROM h
WHERE (service = 'feed' AND {_closed("feed_actions", "INTERVAL 4 DAY")})
   OR (service = 'messenger' AND {_closed("message_actions", "INTERVAL 4 DAY")})"""
