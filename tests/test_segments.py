"""Segment tests equal the experiment report over a feed that holds only the segment's rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedlens.plans import experiment_jobs as ej
from feedlens.sources import read_feed


def test_segments_equal_reports_on_their_rows(spark, sf001, scratch):
    got = {(r["os"], r["source"], r["method"]): r for r in ej.experiment_segments(spark, sf001).collect()}
    assert len(got) == 45
    part = os.path.join(scratch, "part")
    read_feed(spark, sf001).filter((F.col("os") == "iOS") & (F.col("source") == "ads")).write.parquet(
        os.path.join(part, "feed_actions.parquet"))
    for segment, folder in ((("all", "all"), sf001), (("iOS", "ads"), part)):
        for want in ej.ctr_experiment_report(spark, folder).collect():
            r = got[(*segment, want["method"])]
            assert (r["n_a"], r["n_b"], r["significant"]) == (want["n_a"], want["n_b"], want["significant"])
            assert (r["statistic"], r["p"]) == pytest.approx((want["statistic"], want["p"]), rel=1e-9)


def test_an_undefined_test_has_no_statistic(spark, scratch):
    # Made-up feed in which every user likes half of the posts seen, so all values are tied.
    rows = [(user, post, action, "2023-01-02 10:00:00", "iOS", "ads", 1 + user % 2)
            for user in range(8) for post, action in enumerate(("view", "view", "like"))]
    feed = spark.createDataFrame(rows, "user_id long, post_id long, action string, time string, os string, source string, exp_group int")
    feed.withColumn("time", F.to_timestamp("time")).write.parquet(os.path.join(scratch, "feed_actions.parquet"))
    report = ej.ctr_experiment_report(spark, scratch).collect()
    assert len(report) == 5
    assert all(r["statistic"] is r["p"] is r["significant"] is None for r in report)


def test_segments_without_rows_keep_their_lines(spark, sf001):
    rows = ej.experiment_segments(spark, sf001, start="2030-01-01", end="2030-01-02").collect()
    assert len(rows) == 45
    assert all(r["n_a"] == r["n_b"] == 0 and r["statistic"] is r["p"] is r["significant"] is None for r in rows)
