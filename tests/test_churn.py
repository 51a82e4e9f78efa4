"""Forecast of users who stay away."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedlens.operators import churn
from feedlens.plans import metric_jobs as mj
from feedlens.sources import read_feed, read_messages
from feedlens.operators.audience import user_days
from tests.helpers import rows_of

CUT = dt.date(2023, 2, 8)


def test_scores_hold_on_the_week_that_followed(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.1")
    got = mj.churn_forecast(spark, tables, CUT, work_dir=scratch).checkpoint()
    after = user_days(read_feed(spark, tables), read_messages(spark, tables), CUT, CUT + dt.timedelta(days=6)).select("user_id").distinct()
    known = got.join(after.withColumn("back", F.lit(True)), "user_id", "left").select(
        "risk", F.datediff(F.lit(CUT), "last_date").alias("last"), F.col("back").isNull().cast("int").alias("away"))
    q = churn.quality(known).first()
    assert q.users >= 1000 and q.auc >= q.auc_last
    assert q.squared_error <= 0.7 * q.share_away * (1 - q.share_away)
    reported = spark.read.parquet(os.path.join(scratch, "quality")).first()
    assert abs(reported.auc - q.auc) < 0.05 and abs(reported.squared_error - q.squared_error) < 0.05
    assert rows_of(mj.churn_forecast(spark, tables, CUT), 12) == rows_of(got, 12)


def test_activity_and_one_outcome_only(spark):
    rows = [(1, 1), (1, 7), (1, 8), (1, 28), (2, 29), (2, 0), (3, 10), (3, 0), (4, 3), (4, -7)]
    days = spark.createDataFrame([(u, CUT - dt.timedelta(days=ago)) for u, ago in rows], "user_id bigint, date date")
    got = {r.user_id: (r.last, r.days, r.days_week, r.weeks, r.away) for r in churn.activity(days, CUT).collect()}
    assert got == {1: (1, 4, 2, 4, 1), 3: (10, 1, 0, 2, 0), 4: (3, 1, 1, 1, 1)}
    only = days.where("user_id = 1")
    model = churn.learn(only, [CUT], 1)
    assert [r.risk for r in churn.with_risk(churn.activity(only, CUT), model).collect()] == [2 / 3]
    assert churn.learn(days.limit(0), [CUT], 1) == 0.5
