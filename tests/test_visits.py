"""App visits."""

from __future__ import annotations

import datetime as dt
import os

from feedlens.plans import metric_jobs as mj
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA
from tests.helpers import rows_of

T = dt.datetime(2023, 2, 13, 23, 20, tzinfo=dt.timezone.utc)


def at(minutes, seconds=0):
    return T + dt.timedelta(minutes=minutes, seconds=seconds)


def test_visits_run_over_midnight_and_services_and_a_rerun_adds_none(spark, scratch):
    feed = [(1, 5, "view", at(0), "iOS", None, 1), (1, 5, "like", at(0), "iOS", None, 1), (1, 5, "View", at(60), "iOS", None, 1),
            (1, 5, "view", at(90, 1), "iOS", None, 1), (2, 5, None, at(3), None, None, None)]
    messages = [(1, 2, at(30), "iOS", None), (1, 2, at(30), "iOS", None)]
    spark.createDataFrame(feed, FEED_SCHEMA).write.parquet(os.path.join(scratch, "feed_actions.parquet"))
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(os.path.join(scratch, "message_actions.parquet"))
    want = [(1, at(0), at(60), 1, 1, 2), (1, at(90, 1), at(90, 1), 1, 0, 0), (2, at(3), at(3), 0, 0, 0)]
    want = [(u, a.replace(tzinfo=None), b.replace(tzinfo=None), *rest) for u, a, b, *rest in want]
    work = os.path.join(scratch, "work")
    for _ in range(2):
        assert rows_of(mj.app_sessions(spark, scratch, work)) == sorted(want, key=repr)
