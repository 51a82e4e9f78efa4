"""Daily feed and messenger KPIs.

Feed KPIs are computed in two steps: rows are first rolled up per (date, user)
-- a map-side-combined aggregate, so a very heavy user or a viral day becomes
one row per task -- then per date.  Distinct users per date are simply the
number of (date, user) rows, and distinct likers or viewers those with a
non-zero count, so one rollup serves DAU, CTR and per-user ratios without a
distinct-aggregate expansion.  Messenger ratios use the same idea with one
rollup per (date, role, user).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import in_days, utc_date, yesterday
from feedlens.sources.tables import LIKE, VIEW


def window_days(as_of, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` UTC dates ending yesterday (relative to ``as_of``)."""
    y = yesterday(as_of)
    return y - dt.timedelta(days=days - 1), y


def feed_user_days(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Views and likes per (date, user) over UTC dates ``[start, end]`` (all dates if None)."""
    rows = feed if start is None else feed.filter(in_days("time", start, end))
    return rows.groupBy(utc_date("time").alias("date"), "user_id").agg(
        F.count_if(F.col("action") == VIEW).alias("views"),
        F.count_if(F.col("action") == LIKE).alias("likes"),
    )


def feed_daily(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Views, likes, CTR and DAU per UTC date that has feed rows.

    DAU counts users with any row that date, whatever the action.
    """
    return (
        feed_user_days(feed, start, end)
        .groupBy("date")
        .agg(
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
            F.count(F.lit(1)).alias("dau"),
        )
        .select("date", "views", "likes",
                F.try_divide(F.col("likes"), F.col("views")).alias("ctr"), "dau")
    )


def feed_engagement(feed: DataFrame, start, end) -> DataFrame:
    """Likes, views, CTR, likes per liking user and views per viewing user, per date."""
    daily = feed_user_days(feed, start, end).groupBy("date").agg(
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        F.count_if(F.col("likes") > 0).alias("_likers"),
        F.count_if(F.col("views") > 0).alias("_viewers"),
    )
    return daily.select(
        "date",
        "likes",
        "views",
        F.try_divide(F.col("likes"), F.col("views")).alias("ctr"),
        F.try_divide(F.col("likes"), F.col("_likers")).alias("likes_per_user"),
        F.try_divide(F.col("views"), F.col("_viewers")).alias("views_per_user"),
    )


def message_engagement(messages: DataFrame, start, end) -> DataFrame:
    """Messages sent, per distinct sender and per distinct recipient, per date.

    Messages to oneself count like any other; rows without a recipient count
    as sent but not as received.
    """
    # Each message is counted once as sent (by its sender) and once as
    # received (by its recipient, when there is one); a rollup per
    # (date, role, user) then gives distinct senders and recipients as row counts.
    roles = messages.filter(in_days("time", start, end)).select(
        utc_date("time").alias("date"),
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("sent"), F.col("user_id").alias("id")),
                F.struct(F.lit(False).alias("sent"), F.col("receiver_id").alias("id")),
            )
        ).alias("_r"),
    ).filter(F.col("_r.id").isNotNull())
    per_user = roles.groupBy("date", F.col("_r.sent").alias("_sent"), F.col("_r.id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    daily = per_user.groupBy("date").agg(
        F.coalesce(F.sum(F.when(F.col("_sent"), F.col("_n"))), F.lit(0)).alias("messages_sent"),
        F.count_if(F.col("_sent")).alias("_senders"),
        F.sum(F.when(~F.col("_sent"), F.col("_n"))).alias("_received"),
        F.count_if(~F.col("_sent")).alias("_receivers"),
    )
    return daily.select(
        "date",
        "messages_sent",
        F.try_divide(F.col("messages_sent"), F.col("_senders")).alias("sent_per_user"),
        F.try_divide(F.col("_received"), F.col("_receivers")).alias("received_per_user"),
    )


APP_KPI_COLUMNS = [
    "date", "likes", "views", "ctr", "messages_sent",
    "likes_per_user", "views_per_user", "sent_per_user", "received_per_user",
]


def app_kpis(feed: DataFrame, messages: DataFrame, start, end, how: str = "inner") -> DataFrame:
    """Feed and messenger KPIs side by side per date.

    ``how="inner"`` keeps dates present in both services; ``how="full"`` keeps
    every date and leaves the other service's columns NULL.
    """
    f = feed_engagement(feed, start, end)
    m = message_engagement(messages, start, end)
    return f.join(m, "date", how).select(*APP_KPI_COLUMNS)
