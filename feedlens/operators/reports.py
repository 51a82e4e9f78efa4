"""Report tables in long form: (run_date, [panel,] date, metric, value).

A report row holds one metric of one date as a double, so panels of
different shapes share one partitioned table and a chart or a text renders
from a filter.

``app_report_runs`` rebuilds the app report for many run dates in a single
job.  Every per-date quantity in the report is either independent of the run
(KPIs, active users, retention, adoption dates: all rows of dates up to
yesterday lie before the run time) or depends on the run only through "before
``as_of``" lifetime facts, which are compared per run.  So each daily or
per-user-day row is fanned out to the (at most ``days`` + 1) runs whose window
holds it, instead of rescanning the tables once per run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.time import MICROS_PER_DAY, date_lit, in_days, to_day, utc_date, yesterday
from feedlens.operators import audience as au
from feedlens.operators import kpis

FEED_REPORT_METRICS = ["dau", "views", "likes", "ctr"]

APP_PANELS = {
    "main": ["likes", "views", "ctr", "messages_sent"],
    "per_user": ["likes_per_user", "views_per_user", "sent_per_user", "received_per_user"],
    "dau": ["dau_both", "dau_feed", "dau_message"],
    "flow": ["new", "retain", "gone"],
    "adoption": ["user_cnt"],
}

REPORT_HOUR = 11


def long_form(df: DataFrame, ids: list[str], metrics: list[str]) -> DataFrame:
    """Unpivot metric columns into (ids..., metric, value double); NULLs stay rows."""
    return df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ids, metrics, "metric", "value"
    )


def feed_report(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Seven-day feed report for one run: run_date, date, metric, value."""
    start, end = kpis.window_days(as_of, days)
    daily = kpis.feed_daily(feed, start, end)
    return long_form(daily, ["date"], FEED_REPORT_METRICS).select(
        date_lit(yesterday(as_of)).alias("run_date"), "date", "metric", "value"
    )


def app_report(feed: DataFrame, messages: DataFrame, as_of, days: int = 7, first_dates: DataFrame | None = None) -> DataFrame:
    """App report for one run: run_date, panel, date, metric, value.

    With ``first_dates``, the users' first dates at ``as_of``, the report reads the
    events of its own days only; without, segments and adoption read all history.
    """
    start, end = kpis.window_days(as_of, days)
    app = kpis.app_kpis(feed, messages, start, end)
    panels = {
        "main": app,
        "per_user": app,
        "flow": au.audience_flow(feed, messages, as_of, days),
    }
    if first_dates is None:
        panels["dau"] = au.dau_by_segment(feed, messages, as_of, days)
        panels["adoption"] = au.cross_service_adoption(feed, messages, as_of, days)
    else:
        panels["dau"] = au.dau_by_segment_from(first_dates, feed, messages, as_of, days)
        panels["adoption"] = au.adoption_from(first_dates, as_of, days)
    out = None
    for panel, metrics in APP_PANELS.items():
        part = long_form(panels[panel], ["date"], metrics).select(
            F.lit(panel).alias("panel"), "date", "metric", "value"
        )
        out = part if out is None else out.unionByName(part)
    return out.select(date_lit(yesterday(as_of)).alias("run_date"), "panel", "date", "metric", "value")


def run_as_of(run_date) -> dt.datetime:
    """The morning run time of a report whose "yesterday" is ``run_date``."""
    d = to_day(run_date) + dt.timedelta(days=1)
    return dt.datetime(d.year, d.month, d.day, REPORT_HOUR, tzinfo=dt.timezone.utc)


def _fan_out(daily: DataFrame, runs: DataFrame, lag_days: int) -> DataFrame:
    """Pair each dated row with every run r such that r - lag_days <= date <= r."""
    fanned = daily.withColumn(
        "run_date", F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), lag_days)))
    )
    # The run list is bounded by the requested date range: broadcast it.
    return fanned.join(F.broadcast(runs), "run_date", "inner")


def app_report_runs(feed: DataFrame, messages: DataFrame, run_dates: Iterable, days: int = 7) -> DataFrame:
    """The app report of every run date in ``run_dates``, computed in one job.

    Equals the union of ``app_report(feed, messages, run_as_of(r))`` over the
    runs: each run sees only rows before its own run time.
    """
    run_list = sorted({to_day(r) for r in run_dates})
    if not run_list:
        raise ValueError("no run dates")
    spark = feed.sparkSession
    runs = spark.createDataFrame([(r,) for r in run_list], "run_date date")
    first, last = run_list[0], run_list[-1]
    win_lo = first - dt.timedelta(days=days - 1)

    # main and per_user: daily app KPIs, the same for every run that shows the date.
    app = kpis.app_kpis(feed, messages, win_lo, last)
    app_rows = _fan_out(app, runs, days - 1)

    # dau: per (user, date) activity and lifetime first times, segment decided per run.
    acts = feed.select("user_id", "time", F.lit(True).alias("_is_feed")).unionByName(
        messages.select("user_id", "time", F.lit(False).alias("_is_feed"))
    )
    per_user = acts.groupBy("user_id").agg(
        F.min(F.when(F.col("_is_feed"), F.col("time"))).alias("_ff"),
        F.min(F.when(~F.col("_is_feed"), F.col("time"))).alias("_fm"),
        F.collect_set(
            F.when(in_days("time", win_lo, last), utc_date("time"))
        ).alias("_days"),
    )
    user_day = per_user.select("_ff", "_fm", F.explode("_days").alias("date"))
    user_run = _fan_out(user_day, runs, days - 1)
    as_of_run = F.timestamp_micros(
        (F.unix_date("run_date").cast("long") + 1) * MICROS_PER_DAY + REPORT_HOUR * 3_600_000_000
    )
    f_seen = F.col("_ff") < as_of_run
    m_seen = F.col("_fm") < as_of_run
    dau = user_run.groupBy("run_date", "date").agg(
        F.count_if(f_seen & m_seen).alias("dau_both"),
        F.count_if(f_seen & ~F.coalesce(m_seen, F.lit(False))).alias("dau_feed"),
        F.count_if(~F.coalesce(f_seen, F.lit(False)) & m_seen).alias("dau_message"),
    )

    # flow: daily dau and retain (run-independent), previous dau within each run's window.
    daily = au.daily_retention(feed, messages, win_lo - dt.timedelta(days=1), last)
    flow_rows = _fan_out(daily, runs, days)
    prev = F.lag("dau", 1, 0).over(Window.partitionBy("run_date").orderBy("date"))
    flow = (
        flow_rows.withColumn("_prev", prev)
        .filter(F.col("date") >= F.date_sub(F.col("run_date"), days - 1))
        .select(
            "run_date", "date",
            (F.col("dau") - F.col("retain")).alias("new"),
            "retain",
            (F.col("retain") - F.col("_prev")).alias("gone"),
        )
    )

    # adoption: users by the date they first had both services.
    life = per_user.filter(F.col("_ff").isNotNull() & F.col("_fm").isNotNull())
    adopted = life.groupBy(F.greatest(utc_date("_ff"), utc_date("_fm")).alias("date")).agg(
        F.count(F.lit(1)).alias("user_cnt")
    )
    adoption = _fan_out(adopted, runs, days - 1)

    sources = {"main": app_rows, "per_user": app_rows, "dau": dau, "flow": flow, "adoption": adoption}
    out = None
    for panel, metrics in APP_PANELS.items():
        part = long_form(sources[panel], ["run_date", "date"], metrics).select(
            "run_date", F.lit(panel).alias("panel"), "date", "metric", "value"
        )
        out = part if out is None else out.unionByName(part)
    return out
