"""Daily reports, experiment results and alert runs, written as partitioned tables.

Each report has a pure job (returns the rows) and a ``publish_*`` job that
writes them.  Writes use dynamic partition overwrite on the run key, so
rerunning a run replaces exactly its partition and leaves the rest alone; the
backfill lists the run dates already written and computes only the missing
ones, so a stopped backfill resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.time import to_day, to_instant, utc_date, yesterday
from feedlens.operators import reports
from feedlens.operators.digests import app_digest, feed_digest
from feedlens.operators import kpis
from feedlens.plans import experiment_jobs as ej
from feedlens.plans import first_seen
from feedlens.plans import metric_jobs as mj
from feedlens.plans import monitoring_jobs as oj
from feedlens.sources import read_feed, read_messages
from feedlens.sources.sinks import existing_partitions, write_partitions, write_run

AS_OF = mj.AS_OF
DAYS = mj.DAYS
BACKFILL_FIRST, BACKFILL_LAST = "2022-12-22", "2023-02-14"


def feed_daily_report(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Seven days of feed DAU, views, likes and CTR in long form, keyed by run date."""
    return reports.feed_report(read_feed(spark, tables_dir), as_of, days)


def app_daily_report(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Five panels of the app report (KPIs, per-user ratios, DAU by segment, flow, adoption)."""
    return reports.app_report(read_feed(spark, tables_dir), read_messages(spark, tables_dir), as_of, days)


def _run_dates(first, last) -> list[dt.date]:
    a, b = to_day(first), to_day(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def app_report_backfill(spark: SparkSession, tables_dir: str, first=BACKFILL_FIRST, last=BACKFILL_LAST,
                        days=DAYS) -> DataFrame:
    """The app report of every run date in ``[first, last]``, as each morning run would give it."""
    return reports.app_report_runs(
        read_feed(spark, tables_dir), read_messages(spark, tables_dir), _run_dates(first, last), days
    )


def publish_feed_daily_report(spark: SparkSession, tables_dir: str, out_path: str, as_of=AS_OF,
                              days=DAYS) -> DataFrame:
    """Write the feed report partition of this run; return the digest row for yesterday."""
    feed = read_feed(spark, tables_dir)
    write_run(reports.feed_report(feed, as_of, days), out_path, {"run_date": yesterday(as_of)})
    y = yesterday(as_of)
    return feed_digest(kpis.feed_daily(feed, y, y))


def publish_app_daily_report(spark: SparkSession, tables_dir: str, out_path: str, as_of=AS_OF,
                             days=DAYS, first_seen_dir: str | None = None) -> DataFrame:
    """Write the app report partition of this run; return the digest row for yesterday.

    ``first_seen_dir`` holds the table of the users' first dates.  It is brought up to
    ``as_of`` first, and the report then reads no events older than its own days.
    """
    feed, messages = read_feed(spark, tables_dir), read_messages(spark, tables_dir)
    first = None
    if first_seen_dir is not None:
        first_seen.merge_runs(spark, feed, messages, first_seen_dir, as_of)
        first = first_seen.read_table(spark, first_seen_dir, as_of)
    write_run(reports.app_report(feed, messages, as_of, days, first), out_path, {"run_date": yesterday(as_of)})
    start, end = kpis.window_days(as_of, days)
    return app_digest(kpis.app_kpis(feed, messages, start, end), yesterday(as_of))


def publish_app_report_backfill(spark: SparkSession, tables_dir: str, out_path: str, first=BACKFILL_FIRST,
                                last=BACKFILL_LAST, days=DAYS, rerun: bool = False) -> list[dt.date]:
    """Write one report partition per run date; skip dates already written unless ``rerun``.

    Returns the run dates computed in this call.
    """
    wanted = _run_dates(first, last)
    if not rerun:
        done = {to_day(v) for v in existing_partitions(spark, out_path, "run_date")}
        wanted = [d for d in wanted if d not in done]
    if wanted:
        rows = reports.app_report_runs(read_feed(spark, tables_dir), read_messages(spark, tables_dir), wanted, days)
        write_partitions(rows, out_path, "run_date")
    if rerun:
        # Runs that no longer have rows must not keep their old ones.
        found = {r["run_date"] for r in rows.select("run_date").distinct().collect()}
        for day in set(wanted) - found:
            write_run(rows.limit(0), out_path, {"run_date": day})
    return wanted


def publish_feed_kpis_history(spark: SparkSession, tables_dir: str, out_path: str, start=None,
                              end=None) -> None:
    """Write daily feed KPIs, one partition per date; only the computed dates are replaced."""
    daily = kpis.feed_daily(read_feed(spark, tables_dir), start, end)
    write_partitions(daily, out_path, "date")


def publish_ctr_experiment(spark: SparkSession, tables_dir: str, out_path: str, start=ej.START, end=ej.END,
                           a=ej.ARM_A, b=ej.ARM_B, alpha=ej.ALPHA) -> DataFrame:
    """Write the experiment readout keyed by window and arms; return the bootstrap interval."""
    readout = ej.ctr_experiment_report(spark, tables_dir, start, end, a, b, alpha)
    write_run(readout, out_path, {"window_start": to_day(start), "window_end": to_day(end), "arm_a": a, "arm_b": b})
    return ej.bootstrap_ctr_interval(spark, tables_dir, start, end, a, b)


def publish_aa_split_check(spark: SparkSession, tables_dir: str, out_path: str, start=ej.AA_START,
                           end=ej.AA_END, a=ej.AA_A, b=ej.AA_B, k=ej.AA_K, iterations=ej.AA_ITERATIONS,
                           alpha=ej.ALPHA, seed=ej.SEED) -> DataFrame:
    """Write the A/A p-values (one row per iteration) and return the split check from them.

    P-values go to a partition keyed by window, arms, k, iterations and seed;
    a rerun replaces only that partition.  They are computed once; the check
    reads the written partition, so the resampling is never repeated.  Fails with a clear error when an arm has
    fewer than ``k`` users.
    """
    from feedlens.operators import resampling as rs

    u = ej.units(spark, tables_dir, start, end, [a, b])
    run = f"{to_day(start)}_{to_day(end)}_arms{a}-{b}_k{k}_n{iterations}_seed{seed}"
    write_run(rs.aa_pvalues(u, a, b, k, iterations, seed), out_path, {"run": run})
    rate = rs.rejection_rate(spark.read.parquet(out_path).filter(F.col("run") == run), alpha)
    r = rate.select(F.struct("iterations", "rejected", "rate")).scalar()
    sizes = u.agg(
        F.count_if((F.col(ej.ARM) == a) & F.col("ctr").isNotNull()).alias("n_a"),
        F.count_if((F.col(ej.ARM) == b) & F.col("ctr").isNotNull()).alias("n_b"),
    )
    return sizes.select(
        "n_a", "n_b",
        r.getField("iterations").alias("iterations"),
        r.getField("rejected").alias("rejected"),
        r.getField("rate").alias("rate"),
    )


def publish_metric_alert_run(spark: SparkSession, tables_dir: str, out_path: str, as_of=oj.ALERT_AS_OF,
                             periods=oj.PERIODS, width=oj.WIDTH) -> DataFrame:
    """Write this run's alert rows under ``run_ts``; return the chart data of alerting series."""
    run_key = to_instant(as_of).strftime("%Y-%m-%dT%H:%M")
    write_run(oj.metric_alert_run(spark, tables_dir, as_of, periods, width), out_path, {"run_ts": run_key})
    return oj.alert_context(spark, tables_dir, as_of, periods, width)


def publish_alert_history(spark: SparkSession, tables_dir: str, out_path: str, periods=oj.PERIODS,
                          width=oj.WIDTH) -> None:
    """Write the verdict of every bucket, partitioned by bucket date."""
    hist = oj.alert_history(spark, tables_dir, periods, width).withColumn("date", utc_date("ts"))
    write_partitions(hist, out_path, "date")




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for cross-checking the standard runs above, built on
# the metric jobs' reference queries.
# ---------------------------------------------------------------------------

def _long_sql(source: str, panel: str | None, metrics: list[str], run_date) -> str:
    panel_col = f"'{panel}' AS panel, " if panel else ""
    return "\nUNION ALL ".join(
        f"SELECT DATE '{run_date}' AS run_date, {panel_col}date, '{m}' AS metric, {m}::DOUBLE AS value FROM {source}"
        for m in metrics
    )


def _app_report_sql(as_of, days=DAYS) -> str:
    y = yesterday(as_of)
    start, end = kpis.window_days(as_of, days)
    as_of_ts = f"TIMESTAMPTZ '{to_instant(as_of):%Y-%m-%d %H:%M:%S}+00'"
    return (
        f"WITH app AS ({mj.app_kpis_sql(start, end)}), "
        f"dau AS ({mj.dau_by_segment_sql(as_of_ts, start, end)}), "
        f"flow AS ({mj.audience_flow_sql(start, end)}), "
        f"adoption AS ({mj.adoption_sql(as_of_ts, start, end)})\n"
        + "\nUNION ALL ".join(
            _long_sql("app" if panel in ("main", "per_user") else panel, panel, metrics, y)
            for panel, metrics in reports.APP_PANELS.items()
        )
    )


FEED_DAILY_REPORT_SQL = f"WITH k AS ({mj.FEED_KPIS_WEEK_SQL})\n" + _long_sql(
    "k", None, reports.FEED_REPORT_METRICS, yesterday(AS_OF)
)

APP_DAILY_REPORT_SQL = _app_report_sql(AS_OF)

# The backfill is the union of each run's report, every run seeing only rows
# before its own run time.
APP_REPORT_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_app_report_sql(reports.run_as_of(r))}) AS run_{i}"
    for i, r in enumerate(_run_dates(BACKFILL_FIRST, BACKFILL_LAST))
)
