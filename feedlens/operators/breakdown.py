"""Which users moved an alerting metric: its change since the last buckets, by profile group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.groups import profile_groups
from feedlens.functions.time import MICROS_PER_MINUTE, bucket_start
from feedlens.sources.tables import LIKE, VIEW

ATTRIBUTES = ("gender", "age", "country", "source", "exp_group")
SPLIT_METRICS = ("active_users", "likes", "views", "msg_sent")
SCHEMA = ("service string, slice string, metric string, attribute string, grp string, "
          "value double, before double, change double")


def _user_buckets(feed: DataFrame, messages: DataFrame, minutes: int) -> DataFrame:
    """Each user's likes, views and messages per service, platform and bucket."""
    ts = bucket_start("time", minutes).alias("ts")
    rows = feed.groupBy(F.lit("feed").alias("service"), F.col("os").alias("slice"), ts, "user_id").agg(
        F.count_if(F.col("action") == LIKE).alias("likes"), F.count_if(F.col("action") == VIEW).alias("views"),
        F.lit(0).cast("bigint").alias("msg_sent"))
    sent = messages.groupBy(F.lit("messenger").alias("service"), F.lit(None).cast("string").alias("slice"), ts, "user_id").agg(
        F.lit(0).cast("bigint").alias("likes"), F.lit(0).cast("bigint").alias("views"), F.count(F.lit(1)).alias("msg_sent"))
    return rows.unionByName(sent)


def alert_breakdown(alerts: DataFrame, series: DataFrame, feed: DataFrame, messages: DataFrame, profiles: DataFrame,
                    n_before: int = 5, minutes: int = 15) -> DataFrame:
    """Split every alerting metric by the profile of the acting user, one attribute at a time.

    ``alerts`` are rows of an alert run and ``series`` the buckets it looked at.  ``value``
    is the group's part of the alert's value, ``before`` the group's mean over the
    ``n_before`` preceding buckets of the series, and ``change`` their difference.  Users
    without a profile or attribute form the NULL group, so the parts of each attribute add
    up to the alert's value.  Ratios do not add up and are left out.

    Alerts and buckets are a handful of rows; they bound the read of the events, which
    become one row per user before profiles are joined.
    """
    spark = alerts.sparkSession
    split = [r for r in alerts.select("service", "slice", "metric").collect() if r["metric"] in SPLIT_METRICS]
    if not split:
        return spark.createDataFrame([], SCHEMA)
    sources = {(r["service"], r["slice"]) for r in split}
    recent = series.select("service", "slice", "ts").distinct().withColumn(
        "back", F.row_number().over(Window.partitionBy("service", "slice").orderBy(F.desc("ts")))
    ).where(F.col("back") <= n_before + 1)
    micros = F.unix_micros("ts").alias("ts")
    buckets = [r for r in recent.select("service", "slice", micros, "back").collect() if (r["service"], r["slice"]) in sources]
    since, until = (F.timestamp_micros(F.lit(t)) for t in (
        min(r["ts"] for r in buckets), max(r["ts"] for r in buckets) + minutes * MICROS_PER_MINUTE))
    wanted = spark.createDataFrame(buckets, "_service string, _slice string, _ts bigint, back int")

    in_range = (F.col("time") >= since) & (F.col("time") < until)
    platforms = [s for service, s in sources if service == "feed"]
    acted = feed.where(in_range & F.col("os").isin(platforms))
    sent = messages.where(in_range & F.lit(("messenger", None) in sources))
    rows = _user_buckets(acted, sent, minutes).withColumn("active_users", F.lit(1))
    same = ((F.col("service") == F.col("_service")) & F.col("slice").eqNullSafe(F.col("_slice"))
            & (F.unix_micros("ts") == F.col("_ts")))
    rows = rows.join(F.broadcast(wanted), same)

    now = F.col("back") == 1
    per_user = rows.groupBy("service", "slice", "user_id").agg(*[
        F.sum(F.when(when, F.col(m)).otherwise(0)).alias(f"{m}_{part}")
        for m in SPLIT_METRICS for part, when in (("now", now), ("before", ~now))])
    people = profiles.select("user_id", *ATTRIBUTES)
    groups = per_user.join(people, "user_id", "left").select(
        "service", "slice", *[f"{m}_{part}" for m in SPLIT_METRICS for part in ("now", "before")],
        F.inline(profile_groups(*ATTRIBUTES)))
    parts = groups.groupBy("service", "slice", "attribute", "grp").agg(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.sum(f"{m}_now").cast("double").alias("value"),
                 (F.sum(f"{m}_before") / n_before).alias("before")) for m in SPLIT_METRICS]).alias("_metrics"))
    parts = parts.select("service", "slice", "attribute", "grp", F.inline("_metrics"))
    asked = F.array(*[F.lit("/".join((r["service"], r["slice"] or "", r["metric"]))) for r in split])
    return parts.where(F.array_contains(asked, F.concat_ws("/", "service", F.coalesce("slice", F.lit("")), "metric"))).select(
        "service", "slice", "metric", "attribute", "grp", "value", "before", (F.col("value") - F.col("before")).alias("change"))
