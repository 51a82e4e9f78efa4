"""App visits: a user's feed and messenger events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.time import bucket_start
from feedlens.sources.tables import LIKE, VIEW

COUNTS = ["views", "likes", "messages"]


def app_sessions(feed: DataFrame, messages: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit: user_id, start_ts, end_ts, views, likes, messages.

    A pause of more than ``pause_minutes`` ends a visit; midnight and a change of service
    do not.  Events within one slot of that length always belong together, so they are
    added up before the slots of a user are brought in order: a busy account is at most
    a few dozen rows a day there.
    """
    zero, one = F.lit(0), F.lit(1)
    events = feed.select(
        "user_id", "time", F.when(F.col("action") == VIEW, one).otherwise(zero).alias("views"),
        F.when(F.col("action") == LIKE, one).otherwise(zero).alias("likes"), zero.alias("messages"),
    ).unionByName(messages.select("user_id", "time", zero.alias("views"), zero.alias("likes"), one.alias("messages")))
    slots = events.groupBy("user_id", bucket_start("time", pause_minutes).alias("_slot")).agg(
        F.min("time").alias("start_ts"), F.max("time").alias("end_ts"), *[F.sum(c).alias(c) for c in COUNTS])
    in_order = Window.partitionBy("user_id").orderBy("_slot")
    pause = F.unix_micros("start_ts") - F.unix_micros(F.lag("end_ts").over(in_order))
    opens = (pause > pause_minutes * 60_000_000).cast("int")
    return (
        slots.withColumn("_opens", opens)
        .withColumn("_visit", F.coalesce(F.sum("_opens").over(in_order), zero))
        .groupBy("user_id", "_visit")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *[F.sum(c).alias(c) for c in COUNTS])
        .drop("_visit")
    )
