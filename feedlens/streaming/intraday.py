"""Intraday buckets from event tables read as streams.

Each table is read as a stream of files in arrival order.  Rows are bucketed
by event time; a watermark of ``lateness`` behind the newest time seen closes
a bucket, which is then appended to a bucket table exactly once (the file
sink's commit log and the query checkpoint make restarts neither lose nor
repeat buckets).  Rows arriving more than ``lateness`` behind the newest time
are dropped by the watermark.

Distinct users per bucket are exact: the first aggregate keeps sets of users,
each holding the bucket's users of one hash value, the second adds up their
sizes.  A state row then stands for many users, yet none holds all of a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.sources.tables import LIKE, PLATFORMS, VIEW

FEED_BUCKET_COLUMNS = ["slice", "ts", "active_users", "likes", "views", "ctr"]
MESSAGE_BUCKET_COLUMNS = ["ts", "active_users", "msg_sent"]
#: Sets that the users of one bucket are spread over.
USER_SETS = 32


def _user_set() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_SETS)).alias("_set")


def _users() -> list[Column]:
    """The users of a set; those without an id count as one user."""
    return [F.collect_set("user_id").alias("_users"), F.max(F.col("user_id").isNull().cast("int")).alias("_unknown")]


def _active_users() -> Column:
    return F.sum((F.size("_users") + F.col("_unknown")).cast("bigint")).alias("active_users")


def feed_bucket_stream(feed_stream: DataFrame, lateness: str, minutes: int = 15) -> DataFrame:
    """Closed feed buckets per platform, emitted once the watermark passes them."""
    every = f"{minutes} minutes"
    per_set = (
        feed_stream.withWatermark("time", lateness)
        # Every row moves the watermark, whatever its platform.  A condition on the platform alone
        # would be pushed below the watermark; one on the time is not.
        .filter(F.when(F.col("os").isin(*PLATFORMS), F.col("time")).isNotNull())
        .groupBy(F.window("time", every).alias("w"), F.col("os").alias("slice"), _user_set())
        .agg(
            *_users(),
            F.count_if(F.col("action") == LIKE).alias("likes"),
            F.count_if(F.col("action") == VIEW).alias("views"),
        )
    )
    per_bucket = per_set.groupBy("w", "slice").agg(
        _active_users(),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
    )
    return per_bucket.select(
        "slice",
        F.col("w.start").alias("ts"),
        "active_users",
        "likes",
        "views",
        F.try_divide(F.col("likes"), F.col("views")).alias("ctr"),
    )


def message_bucket_stream(message_stream: DataFrame, lateness: str, minutes: int = 15) -> DataFrame:
    """Closed messenger buckets, emitted once the watermark passes them."""
    every = f"{minutes} minutes"
    per_set = (
        message_stream.withWatermark("time", lateness)
        .groupBy(F.window("time", every).alias("w"), _user_set())
        .agg(*_users(), F.count(F.lit(1)).alias("_sent"))
    )
    per_bucket = per_set.groupBy("w").agg(_active_users(), F.sum("_sent").alias("msg_sent"))
    return per_bucket.select(F.col("w.start").alias("ts"), "active_users", "msg_sent")


def start_bucket_sink(buckets: DataFrame, table_path: str, checkpoint: str, name: str | None = None,
                      available_now: bool = True, every: str = "15 minutes") -> StreamingQuery:
    """Append closed buckets to a Parquet table with exactly-once commits.

    ``available_now=True`` processes what is there and stops (backfills,
    tests); otherwise the query polls every ``every``.
    """
    writer = (
        buckets.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
