"""Audience: service segments, active days, retention, flow and adoption.

Per-user lifetime facts (which services a user has used, and since when) come
from one aggregate over the union of both event tables keyed by user, instead
of event-level outer joins.  Active days are kept per user as a small set
(bounded by the window length), so retention needs no self-join and no sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.time import before, date_lit, in_days, ts_lit, utc_date, yesterday

FEED = "feed"
MESSAGE = "message"
BOTH = "both"


def _activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(user_id, time, is_feed) for feed actions and sent messages."""
    return feed.select("user_id", "time", F.lit(True).alias("_is_feed")).unionByName(
        messages.select("user_id", "time", F.lit(False).alias("_is_feed"))
    )


def lifetime_users(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Per user: first feed time and first message time before ``as_of`` (NULL if none)."""
    rows = _activity(feed, messages).filter(before("time", as_of))
    return rows.groupBy("user_id").agg(
        F.min(F.when(F.col("_is_feed"), F.col("time"))).alias("first_feed"),
        F.min(F.when(~F.col("_is_feed"), F.col("time"))).alias("first_message"),
    )


def _segment(feed_seen: F.Column, message_seen: F.Column) -> F.Column:
    return (
        F.when(feed_seen & message_seen, F.lit(BOTH))
        .when(feed_seen, F.lit(FEED))
        .otherwise(F.lit(MESSAGE))
    )


def service_segments(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Each user's lifetime segment before ``as_of``: both, feed or message.

    Sending counts as messenger use; receiving does not.  User id 0 is an
    ordinary user.
    """
    return segments_from(first_dates(feed, messages, as_of))


def first_dates(feed: DataFrame, messages: DataFrame, as_of, since=None) -> DataFrame:
    """Per user: ``feed_first`` and ``message_first``, the first UTC dates of use before ``as_of`` (NULL if none).

    With ``since`` only rows from that time on count.
    """
    if since is not None:
        feed, messages = (t.where(F.col("time") >= ts_lit(since)) for t in (feed, messages))
    life = lifetime_users(feed, messages, as_of)
    return life.select("user_id", utc_date("first_feed").alias("feed_first"), utc_date("first_message").alias("message_first"))


def segments_from(first: DataFrame) -> DataFrame:
    """:func:`service_segments` from the users' first dates."""
    return first.select("user_id", _segment(F.col("feed_first").isNotNull(), F.col("message_first").isNotNull()).alias("segment"))


def first_seen(events: DataFrame, as_of) -> DataFrame:
    """First UTC date of activity per user over all rows before ``as_of``."""
    return (
        events.filter(before("time", as_of))
        .groupBy("user_id")
        .agg(F.min("time").alias("_first"))
        .select("user_id", utc_date("_first").alias("first_date"))
    )


def user_days(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Distinct (user, date) with a feed row or a sent message on UTC dates [start, end]."""
    rows = _activity(feed, messages).filter(in_days("time", start, end))
    return rows.select("user_id", utc_date("time").alias("date")).distinct()


def _active_sets(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Per user, the set of active dates in [start, end] (at most the window length)."""
    rows = _activity(feed, messages).filter(in_days("time", start, end))
    return rows.groupBy("user_id").agg(F.collect_set(utc_date("time")).alias("_days"))


def dau_by_segment(feed: DataFrame, messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Daily active users of the last ``days`` days, split by lifetime segment.

    Segments use all history before ``as_of``, not the day's own use, so the
    three counts sum to the day's active users.  One aggregate per user gives
    both the segment and the active dates in the window.
    """
    y = yesterday(as_of)
    start = y - dt.timedelta(days=days - 1)
    lo, hi = date_lit(start), date_lit(y)
    rows = _activity(feed, messages).filter(before("time", as_of)).withColumn(
        "_d", utc_date("time")
    )
    per_user = rows.groupBy("user_id").agg(
        F.max(F.col("_is_feed").cast("int")).alias("_f"),
        F.max((~F.col("_is_feed")).cast("int")).alias("_m"),
        F.collect_set(F.when(F.col("_d").between(lo, hi), F.col("_d"))).alias("_days"),
    )
    seg = _segment(F.col("_f") == 1, F.col("_m") == 1)
    return _count_segments(per_user.select(seg.alias("segment"), F.explode("_days").alias("date")))


def dau_by_segment_from(first: DataFrame, feed: DataFrame, messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """:func:`dau_by_segment` from the users' first dates and the events of the last ``days`` days alone."""
    y = yesterday(as_of)
    active = _active_sets(feed, messages, y - dt.timedelta(days=days - 1), y)
    return _count_segments(active.join(segments_from(first), "user_id").select("segment", F.explode("_days").alias("date")))


def _count_segments(active: DataFrame) -> DataFrame:
    return active.groupBy("date").agg(
        F.count_if(F.col("segment") == BOTH).alias("dau_both"),
        F.count_if(F.col("segment") == FEED).alias("dau_feed"),
        F.count_if(F.col("segment") == MESSAGE).alias("dau_message"),
    )


def daily_retention(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Active users per date in [start, end] and those also active the calendar day before.

    The previous day must lie inside the window, so the first date retains 0.
    """
    sets = _active_sets(feed, messages, start, end)
    days = sets.select(
        F.explode("_days").alias("date"),
        "_days",
    ).withColumn("_kept", F.array_contains(F.col("_days"), F.date_sub(F.col("date"), 1)))
    return days.groupBy("date").agg(
        F.count(F.lit(1)).alias("dau"), F.count_if("_kept").alias("retain")
    )


def _flow(daily: DataFrame, first_day: dt.date) -> DataFrame:
    # The daily table has at most days + 1 rows, so one ordered window is cheap.
    prev = F.lag("dau", 1, 0).over(Window.orderBy("date"))
    return (
        daily.withColumn("_prev", prev)
        .filter(F.col("date") >= date_lit(first_day))
        .select(
            "date",
            (F.col("dau") - F.col("retain")).alias("new"),
            "retain",
            (F.col("retain") - F.col("_prev")).alias("gone"),
        )
    )


def audience_flow(feed: DataFrame, messages: DataFrame, as_of, days: int = 7,
                  fill_gaps: bool = False) -> DataFrame:
    """Daily new, retained and gone users for the last ``days`` days.

    new = dau - retain (not active the day before, so returning users count as
    new); gone = retain - previous dau, never positive.  Retention looks one
    extra day back.  By default "previous" is the previous active date;
    ``fill_gaps=True`` puts every calendar day in, so an empty day shows
    everyone gone.
    """
    y = yesterday(as_of)
    first = y - dt.timedelta(days=days - 1)
    scan_from = first - dt.timedelta(days=1)
    daily = daily_retention(feed, messages, scan_from, y)
    if fill_gaps:
        spark = feed.sparkSession
        spine = spark.range(1).select(
            F.explode(F.sequence(date_lit(scan_from), date_lit(y))).alias("date")
        )
        daily = spine.join(daily, "date", "left").select(
            "date",
            F.coalesce(F.col("dau"), F.lit(0)).cast("long").alias("dau"),
            F.coalesce(F.col("retain"), F.lit(0)).cast("long").alias("retain"),
        )
    return _flow(daily, first)


ADOPTION_DATE = "adoption_date"
ASYMMETRIC = "asymmetric"


def cross_service_adoption(feed: DataFrame, messages: DataFrame, as_of, days: int = 7,
                           rule: str = ADOPTION_DATE) -> DataFrame:
    """Users who came to use both services, counted by the day they first had both.

    The adoption date is the later of the first feed date and the first message
    date (all history before ``as_of``).  ``rule="adoption_date"`` counts users
    whose adoption date lies in the last ``days`` days.  ``rule="asymmetric"``
    keeps users whose first feed date is yesterday or whose first message date
    lies in the window, and may report the date of ``as_of`` itself.
    """
    return adoption_from(first_dates(feed, messages, as_of), as_of, days, rule)


def adoption_from(first: DataFrame, as_of, days: int = 7, rule: str = ADOPTION_DATE) -> DataFrame:
    """:func:`cross_service_adoption` from the users' first dates."""
    y = yesterday(as_of)
    lo = date_lit(y - dt.timedelta(days=days - 1))
    hi = date_lit(y)
    ff, fm = F.col("feed_first"), F.col("message_first")
    adopted = F.greatest(ff, fm)
    if rule == ADOPTION_DATE:
        keep = adopted.between(lo, hi)
    elif rule == ASYMMETRIC:
        keep = (ff == hi) | fm.between(lo, hi)
    else:
        raise ValueError(f"unknown adoption rule {rule!r}")
    return (
        first.filter(ff.isNotNull() & fm.isNotNull() & keep)
        .groupBy(adopted.alias("date"))
        .agg(F.count(F.lit(1)).alias("user_cnt"))
    )


def week_start(day: F.Column) -> F.Column:
    """Monday of the ISO week holding a date (pure date arithmetic, no time zone)."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def retention_cohorts(feed: DataFrame, as_of, offsets=(1, 7, 28)) -> DataFrame:
    """Weekly cohorts of new feed users and how many came back N days later.

    A user's cohort is the Monday of the week of their first feed date (all
    history before ``as_of``).  For each offset N, ``dN_eligible`` counts the
    cohort's users whose day ``first + N`` is complete (at most yesterday),
    ``dN_retained`` those of them with any feed row that day, and ``dN_share``
    their ratio.  Active days are one row per (user, date), so even the
    heaviest account adds at most one row per day.
    """
    y = date_lit(yesterday(as_of))
    days = (
        feed.filter(before("time", as_of))
        .select("user_id", utc_date("time").alias("date"))
        .distinct()
    )
    per_user_day = days.withColumn(
        "_first", F.min("date").over(Window.partitionBy("user_id"))
    ).withColumn("_age", F.datediff("date", "_first"))
    flags = [F.max((F.col("_age") == n).cast("int")).alias(f"_d{n}") for n in offsets]
    per_user = per_user_day.groupBy("user_id", "_first").agg(*flags)
    aggs = [F.count(F.lit(1)).alias("users")]
    for n in offsets:
        eligible = F.date_add(F.col("_first"), n) <= y
        aggs += [
            F.count_if(eligible).alias(f"d{n}_eligible"),
            F.count_if(eligible & (F.col(f"_d{n}") == 1)).alias(f"d{n}_retained"),
        ]
    out = per_user.groupBy(week_start(F.col("_first")).alias("cohort_week")).agg(*aggs)
    return out.withColumns(
        {
            f"d{n}_share": F.try_divide(F.col(f"d{n}_retained"), F.col(f"d{n}_eligible"))
            for n in offsets
        }
    ).select(
        "cohort_week", "users",
        *[c for n in offsets for c in (f"d{n}_eligible", f"d{n}_retained", f"d{n}_share")],
    )
