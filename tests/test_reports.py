"""Report tables: partition replacement, resumable backfill, digests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedlens.operators import reports
from feedlens.plans import report_jobs as rj


def test_feed_report_rerun_replaces_only_its_partition(spark, sf001, scratch):
    out = os.path.join(scratch, "feed_report")
    d1 = rj.publish_feed_daily_report(spark, sf001, out, "2023-02-15 11:00")
    rj.publish_feed_daily_report(spark, sf001, out, "2023-02-10 11:00")
    before = spark.read.parquet(out).groupBy("run_date").count().collect()
    rj.publish_feed_daily_report(spark, sf001, out, "2023-02-15 11:00")
    after = spark.read.parquet(out).groupBy("run_date").count().collect()
    assert sorted(before) == sorted(after)
    assert {str(r.run_date) for r in after} == {"2023-02-14", "2023-02-09"}
    assert sorted(r["count"] for r in after) == [28, 28]
    digest = d1.first()
    assert digest.date == dt.date(2023, 2, 14) and digest.text.startswith("Feed report for 2023-02-14")
    assert digest.ctr_text == f"{digest.ctr * 100:.2f}%"


def test_backfill_resumes_and_equals_single_runs(spark, sf001, scratch):
    out = os.path.join(scratch, "app_report")
    first = rj.publish_app_report_backfill(spark, sf001, out, "2023-01-10", "2023-01-11")
    assert first == [dt.date(2023, 1, 10), dt.date(2023, 1, 11)]
    second = rj.publish_app_report_backfill(spark, sf001, out, "2023-01-10", "2023-01-13")
    assert second == [dt.date(2023, 1, 12), dt.date(2023, 1, 13)]
    assert rj.publish_app_report_backfill(spark, sf001, out, "2023-01-10", "2023-01-13") == []
    table = spark.read.parquet(out)
    for run in ("2023-01-10", "2023-01-13"):
        single = rj.app_daily_report(spark, sf001, reports.run_as_of(run))
        mine = table.filter(F.col("run_date") == run).select(*single.columns)
        assert mine.exceptAll(single).count() == 0 and single.exceptAll(mine).count() == 0


def test_backfill_query_covers_every_run(spark, sf001):
    rows = rj.app_report_backfill(spark, sf001, "2023-02-01", "2023-02-03")
    assert {str(r.run_date) for r in rows.select("run_date").distinct().collect()} == {
        "2023-02-01", "2023-02-02", "2023-02-03"}


def test_app_digest_selects_by_date(spark, sf001, scratch):
    digest = rj.publish_app_daily_report(spark, sf001, os.path.join(scratch, "app"), "2023-02-15 11:00").collect()
    assert len(digest) == 1 and digest[0].date == dt.date(2023, 2, 14)
    assert "2023-02-14" in digest[0].text and str(digest[0].messages_sent) in digest[0].text


def test_alert_run_and_history_tables(spark, sf001, scratch):
    out = os.path.join(scratch, "alerts")
    ctx = rj.publish_metric_alert_run(spark, sf001, out, "2023-02-14 03:30")
    alerts = spark.read.parquet(out)
    assert alerts.select("run_ts").distinct().count() <= 1
    alerting = {(r.service, r.slice, r.metric) for r in alerts.collect()}
    assert {(r.service, r.slice, r.metric) for r in ctx.collect()} == alerting
    hist = os.path.join(scratch, "history")
    rj.publish_alert_history(spark, sf001, hist)
    assert spark.read.parquet(hist).count() == rj.oj.alert_history(spark, sf001).count()


def test_experiment_results_table(spark, sf001, scratch):
    out = os.path.join(scratch, "experiments")
    interval = rj.publish_ctr_experiment(spark, sf001, out).first()
    assert interval.lo <= interval.hi
    table = spark.read.parquet(out)
    assert sorted(r.method for r in table.collect()) == sorted(rj.ej.EXPERIMENT_METHODS)
    assert table.filter("significant IS NOT NULL AND significant <> (p <= 0.05)").count() == 0


def test_kpi_history_rerun_replaces_only_computed_dates(spark, sf001, scratch):
    out = os.path.join(scratch, "kpis")
    rj.publish_feed_kpis_history(spark, sf001, out)
    assert spark.read.parquet(out).select("date").distinct().count() == 62
    rj.publish_feed_kpis_history(spark, sf001, out, "2023-01-01", "2023-01-02")
    table = spark.read.parquet(out)
    assert table.count() == 62
    full = rj.kpis.feed_daily(rj.read_feed(spark, sf001))
    assert table.select(*full.columns).exceptAll(full).count() == 0


def test_aa_split_check_with_side_output(spark, sf001, scratch):
    out = os.path.join(scratch, "aa")
    check = rj.publish_aa_split_check(spark, sf001, out, k=20, iterations=200).first()
    rj.publish_aa_split_check(spark, sf001, out, k=20, iterations=100)
    again = rj.publish_aa_split_check(spark, sf001, out, k=20, iterations=200).first()
    assert again == check
    table = spark.read.parquet(out)
    assert table.select("run").distinct().count() == 2
    pvalues = table.filter(F.col("run").contains("_n200_"))
    assert pvalues.count() == 200 and check.iterations == 200
    assert check.rejected == pvalues.filter("p <= 0.05").count()
    import pytest as _pytest

    with _pytest.raises(ValueError, match="fewer than the sample size"):
        rj.publish_aa_split_check(spark, sf001, os.path.join(scratch, "aa2"), k=500, iterations=10)


def test_empty_rerun_replaces_its_partition(spark, scratch):
    from feedlens.sources.sinks import write_run

    path = os.path.join(scratch, "alerts")
    rows = spark.createDataFrame([("ctr", 1.0)], "metric string, value double")
    write_run(rows, path, {"run_ts": "2023-02-14T03:30"})
    write_run(rows, path, {"run_ts": "2023-02-14T03:45"})
    write_run(rows.limit(0), path, {"run_ts": "2023-02-14T03:30"})
    left = spark.read.parquet(path).collect()
    assert len(left) == 1 and "03:45" in str(left[0].run_ts)
