"""Row-quality counts: what the metric jobs leave out or double count.

The metric jobs count only exact actions and platforms, skip rows without an
arm, and count resent duplicates each time.  These jobs measure how many rows
each rule touches per UTC day, so a drift in the data shows up as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import utc_date
from feedlens.sources.tables import LIKE, PLATFORMS, VIEW


def _repeats_per_day(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows, per UTC date.

    Identical rows share their time and hence their date.  Grouping on all
    columns is a map-side-combined aggregate, so even a burst of resends of one
    event costs one row per task.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_k"))
        .groupBy(utc_date("time").alias("date"))
        .agg(F.sum(F.col("_k") - 1).alias("repeats"))
    )


def feed_row_quality(feed: DataFrame) -> DataFrame:
    """Per date: rows, non-canonical actions and platforms, NULL arms, repeats."""
    os_ok = F.col("os").isin(*PLATFORMS)
    act_ok = F.col("action").isin(VIEW, LIKE)
    counts = feed.groupBy(utc_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(act_ok, F.lit(False))).alias("bad_action"),
        F.count_if(~F.coalesce(os_ok, F.lit(False))).alias("bad_os"),
        F.count_if(F.col("exp_group").isNull()).alias("null_arm"),
    )
    return counts.join(_repeats_per_day(feed), "date", "left").select(
        "date", "rows", "bad_action", "bad_os", "null_arm",
        F.coalesce(F.col("repeats"), F.lit(0)).cast("long").alias("repeats"),
    )


def message_row_quality(messages: DataFrame) -> DataFrame:
    """Per date: rows, missing recipients, messages to self, bad platforms, repeats."""
    os_ok = F.col("os").isin(*PLATFORMS)
    counts = messages.groupBy(utc_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("receiver_id").isNull()).alias("null_receiver"),
        F.count_if(F.col("receiver_id") == F.col("user_id")).alias("self_sent"),
        F.count_if(~F.coalesce(os_ok, F.lit(False))).alias("bad_os"),
    )
    return counts.join(_repeats_per_day(messages), "date", "left").select(
        "date", "rows", "null_receiver", "self_sent", "bad_os",
        F.coalesce(F.col("repeats"), F.lit(0)).cast("long").alias("repeats"),
    )
