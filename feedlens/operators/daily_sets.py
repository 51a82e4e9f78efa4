"""Small daily summaries that add up: sets of active users and sketches of feed use.

A day's active users are bitmaps of 32,768 neighbouring user ids each, so the users of any
range of days are the bitwise OR of its days, counted exactly.  Views per user are
kept as a quantile sketch of bounded size; sketches of several days merge into one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.time import utc_date
from feedlens.sources.tables import VIEW

ACTIVE_SCHEMA = "bucket bigint, users binary, date date"
USAGE_SCHEMA = "n bigint, views binary, date date"
#: Entries that a sketch keeps at its widest level; ranks are then off by about 0.2% at most.
SKETCH_SIZE = 2048
WEEK, MONTH = 7, 28


def active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``bucket, users, date``: who had a feed row or sent a message on each UTC date."""
    rows = feed.select("user_id", "time").unionByName(messages.select("user_id", "time"))
    # One row per user and date, so that heavy users weigh no more than others.
    days = rows.select("user_id", utc_date("time").alias("date")).distinct()
    return days.groupBy(F.bitmap_bucket_number("user_id").alias("bucket"), "date").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")).select("bucket", "users", "date")


def rolling_active_users(days: DataFrame, dates: Iterable) -> DataFrame:
    """Active users of each of ``dates`` and of the 7 and 28 days that end with it, from daily user sets.

    ``date, dau, wau, mau, stickiness, retained``; ``retained`` users were active in this
    week and in the week before.  ``days`` holds each date once; missing dates had nobody.
    """
    dates = sorted(dates)
    if not dates:
        return days.select("date", *[F.lit(0).cast("bigint").alias(c) for c in ("dau", "wau", "mau")],
                           F.lit(0.0).alias("stickiness"), F.lit(0).cast("bigint").alias("retained")).limit(0)
    # Every set of neighbouring users needs a row on every date, also where none of them was active.
    spine = days.select("bucket").distinct().withColumn("date", F.explode(F.array(*map(F.lit, dates))))
    order = Window.partitionBy("bucket").orderBy(F.unix_date("date"))

    def users(first: int, last: int) -> Column:
        """How many users were active from ``first`` to ``last`` days back."""
        return F.coalesce(F.bitmap_count(F.bitmap_or_agg("users").over(order.rangeBetween(-first, -last))), F.lit(0))

    counts = spine.join(days, ["bucket", "date"], "left").select(
        "date", users(0, 0).alias("dau"), users(WEEK - 1, 0).alias("wau"), users(MONTH - 1, 0).alias("mau"),
        users(2 * WEEK - 1, WEEK).alias("_week_before"), users(2 * WEEK - 1, 0).alias("_either"))
    return counts.groupBy("date").agg(
        F.sum("dau").alias("dau"), F.sum("wau").alias("wau"), F.sum("mau").alias("mau"),
        (F.sum("dau") / F.sum("mau")).alias("stickiness"),
        # In both weeks: those of each less those of either.
        (F.sum("wau") + F.sum("_week_before") - F.sum("_either")).alias("retained"))


def usage_sketches(feed: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``n, views, date``: how many users viewed posts on each UTC date, and a sketch of how many each."""
    per_user = feed.where(F.col("action") == VIEW).groupBy("user_id", utc_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("_views"))
    return per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("_views", size).alias("views")).select("n", "views", "date")


def usage_quantiles(days: DataFrame, spans: Iterable[int] = (1, WEEK, MONTH), size: int = SKETCH_SIZE) -> DataFrame:
    """Median, 90% and 99% quantile of daily views per user over the ``days`` that end with each date.

    ``date, days, n, p50, p90, p99``, from daily sketches alone.
    """
    dates = days.select("date").distinct()
    spread = days.withColumn("days", F.explode(F.array(*[F.lit(int(s)) for s in spans]))).withColumn(
        "date", F.explode(F.sequence("date", F.date_add("date", F.col("days") - 1))))
    merged = spread.groupBy("date", "days").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("views", size).alias("_views"))
    # Only dates that have values themselves: one row a day.
    return merged.join(F.broadcast(dates), "date", "left_semi").select("date", "days", "n", *[
        F.kll_sketch_get_quantile_bigint("_views", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99)])
