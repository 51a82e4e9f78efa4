"""Intraday metric series and rolling interquartile alert bands.

Ten series are monitored: active users, likes, views and CTR of the feed on
each platform, and active senders and messages of the messenger, in 15-minute
UTC buckets.  A bucket's band comes from the ``p`` buckets before it: fences
``q25 - w * iqr`` and ``q75 + w * iqr`` (linear-interpolated quartiles, all
``p`` values required), then averaged over a few rows.  The *centred* average
is what a chart of the day shows; the *trailing* one is what a live check at
that bucket can know, so history and streaming verdicts use it.

Series are tiny compared with events (about 100 buckets a day each), so the
row-frame windows partitioned by series are cheap; the heavy work is the
bucket aggregate, a map-side-combined group-by on (slice, bucket).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.formatting import two_decimals
from feedlens.functions.time import (
    bucket_start,
    day_start,
    floor_instant,
    to_instant,
    utc_date,
    yesterday,
)
from feedlens.sources.tables import LIKE, PLATFORMS, VIEW

SERIES_KEYS = ["service", "slice", "metric"]
FEED_METRICS = ["active_users", "likes", "views", "ctr"]
MESSAGE_METRICS = ["active_users", "msg_sent"]
STATUS_OK, STATUS_LOW, STATUS_HIGH, STATUS_UNDEFINED = "ok", "low", "high", "undefined"


def intraday_range(as_of, minutes: int = 15) -> tuple[dt.datetime, dt.datetime]:
    """Closed buckets of a run: from yesterday 00:00 to ``as_of`` rounded down."""
    return day_start(yesterday(as_of)), floor_instant(as_of, minutes)


def _bounded(df: DataFrame, as_of, minutes: int) -> DataFrame:
    if as_of is None:
        return df
    lo, hi = intraday_range(as_of, minutes)
    return df.filter((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)))


def feed_buckets(feed: DataFrame, minutes: int = 15) -> DataFrame:
    """Per (platform, bucket): distinct users, likes, views, CTR.  No time bound.

    Rows are rolled up per (platform, bucket, user) first, so distinct users
    are the rollup's row count and a heavy account is one row per task.
    """
    per_user = (
        feed.filter(F.col("os").isin(*PLATFORMS))
        .groupBy(F.col("os").alias("slice"), bucket_start("time", minutes).alias("ts"), "user_id")
        .agg(
            F.count_if(F.col("action") == LIKE).alias("_likes"),
            F.count_if(F.col("action") == VIEW).alias("_views"),
        )
    )
    return (
        per_user.groupBy("slice", "ts")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum("_likes").alias("likes"),
            F.sum("_views").alias("views"),
        )
        .withColumn("ctr", F.try_divide(F.col("likes"), F.col("views")))
    )


def message_buckets(messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Per bucket: distinct senders and messages sent.  No time bound."""
    per_user = messages.groupBy(bucket_start("time", minutes).alias("ts"), "user_id").agg(
        F.count(F.lit(1)).alias("_sent")
    )
    return per_user.groupBy("ts").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("_sent").alias("msg_sent"),
    )


def feed_intraday(feed: DataFrame, as_of=None, minutes: int = 15) -> DataFrame:
    """Feed metrics per platform and closed bucket since yesterday 00:00.

    With ``as_of=None`` every bucket of the table is returned.
    """
    return feed_buckets(_bounded(feed, as_of, minutes), minutes)


def message_intraday(messages: DataFrame, as_of=None, minutes: int = 15) -> DataFrame:
    """Messenger metrics per closed bucket since yesterday 00:00."""
    return message_buckets(_bounded(messages, as_of, minutes), minutes)


def bucket_spine(spark, as_of, minutes: int = 15) -> DataFrame:
    """Every bucket start from yesterday 00:00 to the last bucket ending by ``as_of``."""
    lo, hi = intraday_range(as_of, minutes)
    last = hi - dt.timedelta(minutes=minutes)
    if last < lo:
        return spark.range(0).select(F.lit(None).cast("timestamp").alias("ts"))
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(lo), F.lit(last), F.expr(f"INTERVAL {minutes} MINUTES"))
        ).alias("ts")
    )


def feed_intraday_filled(feed: DataFrame, as_of, minutes: int = 15) -> DataFrame:
    """As ``feed_intraday`` with a row for every platform and bucket; empty ones are 0."""
    spine = bucket_spine(feed.sparkSession, as_of, minutes).select(
        F.explode(F.array(*[F.lit(p) for p in PLATFORMS])).alias("slice"), "ts"
    )
    got = feed_intraday(feed, as_of, minutes)
    return spine.join(got, ["slice", "ts"], "left").select(
        "slice",
        "ts",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("active_users", "likes", "views")],
        "ctr",
    )


def message_intraday_filled(messages: DataFrame, as_of, minutes: int = 15) -> DataFrame:
    spark = messages.sparkSession
    got = message_intraday(messages, as_of, minutes)
    return bucket_spine(spark, as_of, minutes).join(got, "ts", "left").select(
        "ts",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MESSAGE_METRICS],
    )


def outages(feed: DataFrame, messages: DataFrame, as_of, minutes: int = 15) -> DataFrame:
    """Unbroken runs of buckets without a row, per platform of the feed and for the messenger.

    The range goes from the first bucket with any row to the last that ends by
    ``as_of``; a source without rows is out for all of it.  Output: service,
    slice, start_ts, end_ts, minutes.
    """
    spark = feed.sparkSession
    end = F.lit(floor_instant(as_of, minutes))
    ts = bucket_start("time", minutes).alias("ts")
    known = F.col("os").isin(*PLATFORMS)
    seen = (
        feed.select(F.when(known, F.lit("feed")).alias("service"), F.when(known, F.col("os")).alias("slice"), ts)
        .unionByName(messages.select(F.lit("messenger").alias("service"), F.lit(None).cast("string").alias("slice"), ts))
        .distinct()
    )
    first = seen.agg(F.min("ts").alias("ts")).scalar()
    watched = spark.createDataFrame(
        [("feed", p) for p in PLATFORMS] + [("messenger", None)], "service string, slice string"
    )
    # A gap ends at the next bucket with a row, or with the range.
    marks = seen.filter(F.col("service").isNotNull() & (F.col("ts") < end)).unionByName(watched.withColumn("ts", end))
    before = F.lag("ts").over(Window.partitionBy("service", "slice").orderBy("ts"))
    gaps = marks.withColumn("start_ts", F.coalesce(before + F.expr(f"INTERVAL {minutes} MINUTES"), first))
    return gaps.filter(F.col("start_ts") < F.col("ts")).select(
        "service", "slice", "start_ts", F.col("ts").alias("end_ts"),
        ((F.unix_timestamp("ts") - F.unix_timestamp("start_ts")) / 60).cast("bigint").alias("minutes"),
    )


def to_series(feed_metrics: DataFrame, message_metrics: DataFrame) -> DataFrame:
    """Long form (service, slice, metric, ts, value) of the ten monitored series."""
    f = feed_metrics.select(
        "slice", "ts", *[F.col(m).cast("double").alias(m) for m in FEED_METRICS]
    ).unpivot(["slice", "ts"], FEED_METRICS, "metric", "value")
    m = message_metrics.select(
        "ts", *[F.col(c).cast("double").alias(c) for c in MESSAGE_METRICS]
    ).unpivot(["ts"], MESSAGE_METRICS, "metric", "value")
    return f.select(F.lit("feed").alias("service"), "slice", "metric", "ts", "value").unionByName(
        m.select(
            F.lit("messenger").alias("service"),
            F.lit(None).cast("string").alias("slice"),
            "metric",
            "ts",
            "value",
        )
    )


def intraday_series(feed: DataFrame, messages: DataFrame, as_of=None, minutes: int = 15,
                    fill_gaps: bool = False) -> DataFrame:
    """The ten series for one run (``as_of``) or the whole history (``as_of=None``)."""
    if fill_gaps:
        return to_series(
            feed_intraday_filled(feed, as_of, minutes), message_intraday_filled(messages, as_of, minutes)
        )
    return to_series(feed_intraday(feed, as_of, minutes), message_intraday(messages, as_of, minutes))


CENTERED = "centered"
TRAILING = "trailing"


def iqr_bands(series: DataFrame, periods: int = 4, width: float = 1.5,
              smoothing: str = CENTERED, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add q25, q75, low and high to each series row (other columns are kept at the end).

    ``keys`` are the columns that name a series.  Quartiles come from the
    ``periods`` rows before the current one and are NULL unless all of them exist
    and are non-NULL.  Fences are not clamped.
    ``smoothing="centered"`` averages fences over rows ``i - p//2 .. i + (p-1)//2``,
    ``"trailing"`` over ``i - p//2 .. i``; NULL fences are skipped.
    """
    p = int(periods)
    order = Window.partitionBy(*keys).orderBy("ts")
    prev = order.rowsBetween(-p, -1)
    full = F.count("value").over(prev) == p
    banded = series.withColumns(
        {
            "q25": F.when(full, F.percentile("value", F.lit(0.25)).over(prev)),
            "q75": F.when(full, F.percentile("value", F.lit(0.75)).over(prev)),
        }
    )
    iqr = F.col("q75") - F.col("q25")
    banded = banded.withColumns(
        {"_raw_low": F.col("q25") - width * iqr, "_raw_high": F.col("q75") + width * iqr}
    )
    if smoothing == CENTERED:
        frame = order.rowsBetween(-(p // 2), (p - 1) // 2)
    elif smoothing == TRAILING:
        frame = order.rowsBetween(-(p // 2), 0)
    else:
        raise ValueError(f"unknown smoothing {smoothing!r}")
    extras = [c for c in series.columns if c not in (*keys, "ts", "value")]
    return banded.select(
        *keys,
        "ts",
        "value",
        "q25",
        "q75",
        F.avg("_raw_low").over(frame).alias("low"),
        F.avg("_raw_high").over(frame).alias("high"),
        *extras,
    )


def status_of(value: Column, low: Column, high: Column) -> Column:
    """ok inside ``[low, high]`` (bounds included), low or high outside, undefined on NULLs."""
    return (
        F.when(value.isNull() | low.isNull() | high.isNull(), F.lit(STATUS_UNDEFINED))
        .when(value < low, F.lit(STATUS_LOW))
        .when(value > high, F.lit(STATUS_HIGH))
        .otherwise(F.lit(STATUS_OK))
    )


def with_status(bands: DataFrame) -> DataFrame:
    """Verdict for every banded row."""
    return bands.select(
        *SERIES_KEYS, "ts", "value", "low", "high",
        status_of(F.col("value"), F.col("low"), F.col("high")).alias("status"),
    )


#: Bounds belong to the band, whatever the last bits of a computed one.
BOUND_TOLERANCE = 1e-9


def band_tuning(series: DataFrame, periods: Iterable[int], widths: Iterable[float]) -> DataFrame:
    """How often each series would have alerted under every pair of band length and width.

    One row per series, ``periods`` and ``width``: ``checked`` buckets with a band, those
    ``low`` and ``high``, ``alert_share`` of the checked, and ``alert_days`` with an alert.
    """
    widths = [float(w) for w in widths]
    bands = None
    for p in periods:
        for w in widths:
            one = iqr_bands(series, p, w, TRAILING).select(
                *SERIES_KEYS, F.lit(int(p)).alias("periods"), F.lit(w).alias("width"), utc_date("ts").alias("date"),
                status_of(F.col("value"), F.col("low") - BOUND_TOLERANCE, F.col("high") + BOUND_TOLERANCE).alias("status"))
            bands = one if bands is None else bands.unionByName(one)
    alerting = F.col("status").isin(STATUS_LOW, STATUS_HIGH)
    counts = bands.groupBy(*SERIES_KEYS, "periods", "width").agg(
        F.count_if(F.col("status") != STATUS_UNDEFINED).alias("checked"),
        F.count_if(F.col("status") == STATUS_LOW).alias("low"), F.count_if(F.col("status") == STATUS_HIGH).alias("high"),
        F.count_distinct(F.when(alerting, F.col("date"))).alias("alert_days"))
    return counts.select(*SERIES_KEYS, "periods", "width", "checked", "low", "high",
                         F.try_divide(F.col("low") + F.col("high"), F.col("checked")).alias("alert_share"), "alert_days")


def latest_anomaly(bands: DataFrame, alert_on_undefined: bool = False) -> DataFrame:
    """The newest row of each series with its status and alert flag.

    By default only ``low`` and ``high`` alert.  ``alert_on_undefined=True``
    also alerts when the value or band is missing (warm-up, no views), as a
    negated range test would.
    """
    newest = bands.groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct("ts", "value", "low", "high"), F.col("ts")).alias("_n")
    )
    out = newest.select(*SERIES_KEYS, "_n.ts", "_n.value", "_n.low", "_n.high")
    status = status_of(F.col("value"), F.col("low"), F.col("high"))
    alerting = [STATUS_LOW, STATUS_HIGH] + ([STATUS_UNDEFINED] if alert_on_undefined else [])
    return out.withColumn("status", status).withColumn("is_alert", F.col("status").isin(*alerting))


def alert_context(centered_bands: DataFrame, latest: DataFrame, as_of) -> DataFrame:
    """Rows of the run's date, and the tested bucket, for every alerting series."""
    alerting = latest.filter(F.col("is_alert")).select(
        F.col("service").alias("_svc"), F.col("slice").alias("_slc"),
        F.col("metric").alias("_met"), F.col("ts").alias("_tested"),
    )
    cond = (
        (centered_bands["service"] == alerting["_svc"])
        & centered_bands["slice"].eqNullSafe(alerting["_slc"])
        & (centered_bands["metric"] == alerting["_met"])
    )
    # At most ten alerting series: broadcast.
    joined = centered_bands.join(F.broadcast(alerting), cond, "inner")
    today = F.lit(to_instant(as_of).date())
    return joined.filter((utc_date("ts") == today) | (F.col("ts") == F.col("_tested"))).select(
        *SERIES_KEYS, "ts", "value", "low", "high"
    )


def alert_text(service: Column, slice_: Column, metric: Column, value: Column,
               low: Column, high: Column) -> Column:
    """Readable alert line naming service, metric, slice, value and both bounds."""
    where = F.concat_ws(" ", service, slice_)
    return F.format_string(
        "Alert: %s %s = %s outside [%s, %s]",
        where, metric, two_decimals(value), two_decimals(low), two_decimals(high),
    )
