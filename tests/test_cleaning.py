"""Clean feed events and profile groups that respond to an experiment."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators import cleaning
from feedlens.operators.experiments import responders
from feedlens.plans import experiment_jobs as ej
from feedlens.plans import metric_jobs as mj
from feedlens.sources import read_feed
from tests.helpers import rows_of

COLUMNS = "user_id long, post_id long, action string, time string, os string, source string, exp_group int"


def test_spellings_repeats_and_quarantine(spark):
    # Made-up events, with misspelt values on purpose.
    rows = [(1, 1, " View", "2023-01-01 23:59:59", "ios", "ads", 1), (1, 1, "view", "2023-01-01 23:59:59", "iOS ", "ads", 1),
            (1, 1, "LIKE ", "2023-01-02 00:00:00", "symbian", None, None), (1, 1, "like", "2023-01-02 00:00:00", None, None, None),
            (2, 1, None, "2023-01-02 00:00:00", "iOS", "ads", 1), (2, 1, "share", "2023-01-02 00:00:00", "iOS", "ads", 1)]
    feed = spark.createDataFrame(rows, COLUMNS).withColumn("time", F.to_timestamp("time"))
    clean = cleaning.clean_feed_events(feed)
    got = [(str(r["date"]), r["action"], r["os"]) for r in clean.orderBy("date").collect()]
    assert got == [("2023-01-01", "view", "iOS"), ("2023-01-02", "like", None)]
    assert rows_of(cleaning.clean_feed_events(clean)) == rows_of(clean)
    assert {r["action"] for r in cleaning.quarantined_feed_events(feed).collect()} == {None, "share"}


def test_a_rerun_adds_no_row(spark, odd_dir, scratch):
    paths = os.path.join(scratch, "events"), os.path.join(scratch, "unusable")
    for _ in range(2):
        mj.publish_feed_events(spark, odd_dir, *paths)
    events, unusable = (spark.read.parquet(p) for p in paths)
    want = mj.feed_events_clean(spark, odd_dir)
    assert events.count() == want.count() and events.select(want.columns).exceptAll(want).isEmpty()
    assert unusable.count() == cleaning.quarantined_feed_events(read_feed(spark, odd_dir)).count()


def test_a_rerun_empties_dates_without_events(spark, scratch):
    # Made-up events; the second day's usable and unusable rows are gone at the rerun.
    rows = [(1, 1, action, f"2023-01-0{day} 10:00:00", "iOS", "ads", 1) for day in (1, 2) for action in ("view", "share")]
    paths = os.path.join(scratch, "events"), os.path.join(scratch, "unusable")
    for folder, kept in (("before", rows), ("after", rows[:2])):
        tables = os.path.join(scratch, folder)
        spark.createDataFrame(kept, COLUMNS).withColumn("time", F.to_timestamp("time")).write.parquet(f"{tables}/feed_actions.parquet")
        mj.publish_feed_events(spark, tables, *paths)
    for path in paths:
        assert [str(r["date"]) for r in spark.read.parquet(path).collect()] == ["2023-01-01"]


def test_responders_of_the_given_tables(spark, sf001):
    rows = ej.experiment_responders(spark, sf001).collect()
    assert {r["attribute"] for r in rows} == {"all", "gender", "age", "country", "os", "source"}


def test_responders(spark):
    schema = "exp_group int, user_id long, ctr double"
    before = spark.createDataFrame([(1, 1, 0.1), (1, 2, 0.2), (2, 3, 0.1), (2, 4, 0.4), (2, 5, None)], schema)
    after = spark.createDataFrame([(1, 1, 0.2), (1, 2, 0.2), (2, 3, 0.4), (2, 4, 0.3), (2, 5, 0.3)], schema)
    profiles = spark.createDataFrame([(1, 0, 29, " Aland", "iOS", "ads"), (2, 0, 30, "aland", "iOS", "ads"), (3, 1, 20, None, "iOS", "ads")],
                                     "user_id long, gender int, age int, country string, os string, source string")
    got = {(r["attribute"], r["grp"]): r for r in responders(before, after, profiles, 1, 2).collect()}
    assert set(got) == {("all", "all"), ("gender", "0"), ("gender", "1"), ("age", "20"), ("age", "30"), ("country", "aland"),
                        ("os", "iOS"), ("source", "ads")}
    every = got["all", "all"]
    assert tuple(every)[2:4] == (2, 2) and tuple(every)[4:7] == pytest.approx((0.05, 0.1, 0.5))
    assert tuple(got["country", "aland"])[2:] == pytest.approx((2, 0, 0.05, None, None, None, None))
