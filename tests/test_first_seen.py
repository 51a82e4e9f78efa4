"""The table of first dates: daily runs, restarts, late events, and the report that reads it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators import audience as au
from feedlens.plans import first_seen as fs
from feedlens.plans import metric_jobs as mj
from feedlens.plans import report_jobs as rj
from feedlens.sources import read_feed, read_messages
from feedlens.sources.runs import write_part
from tests.conftest import duck
from tests.helpers import duck_rows, rows_of


def events(spark, rows):
    """Made-up events as (user, time)."""
    return spark.createDataFrame(rows, "user_id long, time string").withColumn("time", F.to_timestamp("time"))


def table(spark, work_dir, as_of=None):
    return {r[0]: tuple(d and str(d) for d in r[1:]) for r in fs.read_table(spark, work_dir, as_of).collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_the_first_dates_of_all_events(spark, data_root, name, scratch):
    tables = os.path.join(data_root, name)
    got = fs.first_seen_merge(spark, tables, work_dir=scratch)
    assert duck_rows(duck(tables), fs.FIRST_SEEN_MERGE_SQL) == (got.columns, rows_of(got))
    for side, job in (("service_segments", mj.service_segments), ("cross_service_adoption", mj.cross_service_adoption)):
        assert rows_of(spark.read.parquet(os.path.join(scratch, side)).drop("run")) == rows_of(job(spark, tables))


def test_late_events_reruns_and_restarts(spark, scratch):
    none = events(spark, [(9, "2022-01-01 00:00:00")]).where("false")
    first = events(spark, [(1, "2023-01-01 10:00:00"), (2, "2023-01-02 10:59:59"), (3, "2023-01-02 11:00:00")])
    fs.merge_runs(spark, first, none, scratch, "2023-01-02 11:00")
    assert table(spark, scratch) == {1: ("2023-01-01", None), 2: ("2023-01-02", None)}

    # A stopped run left rows behind without being recorded: readers do not see them.
    write_part(events(spark, [(8, "2023-01-03 00:00:00")]).select(
        "user_id", F.to_date("time").alias("feed_first"), F.lit(None).cast("date").alias("message_first")),
        os.path.join(scratch, "changes"), dt.datetime(2023, 1, 3, 11))
    assert 8 not in table(spark, scratch)

    # User 2 has a late event, user 1 comes to the messenger; an event of five days ago is not read.
    feed = events(spark, [(2, "2023-01-01 12:00:00"), (3, "2023-01-02 11:00:00"), (4, "2022-12-29 10:00:00")])
    sent = events(spark, [(1, "2023-01-03 09:00:00")])
    assert fs.merge_runs(spark, feed, sent, scratch, "2023-01-03 11:00") == [dt.datetime(2023, 1, 3, 11, tzinfo=dt.timezone.utc)]
    want = {1: ("2023-01-01", "2023-01-03"), 2: ("2023-01-01", None), 3: ("2023-01-02", None)}
    assert table(spark, scratch) == want
    assert table(spark, scratch, "2023-01-02 11:00") == {1: ("2023-01-01", None), 2: ("2023-01-02", None)}

    # The same run again does nothing, and a later date never replaces an earlier one.
    assert fs.merge_runs(spark, none, none, scratch, "2023-01-03 11:00") == []
    later = events(spark, [(1, "2023-01-04 09:00:00"), (2, "2023-01-04 09:00:00")])
    fs.merge_runs(spark, later, none, scratch, "2023-01-04 11:00")
    assert table(spark, scratch) == want
    changed = spark.read.parquet(os.path.join(scratch, "changes")).groupBy("run").count().collect()
    assert {r["run"]: r["count"] for r in changed} == {"2023-01-03T1100": 3}


def test_a_new_base_keeps_the_table(spark, sf001, scratch):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    fs.merge_runs(spark, feed, messages, scratch, "2023-01-20 11:00", "2023-01-01 11:00", runs_per_merge=4, base_days=8)
    assert rows_of(fs.read_table(spark, scratch)) == rows_of(au.first_dates(feed, messages, "2023-01-20 11:00"))
    assert len(os.listdir(os.path.join(scratch, "base"))) == 3
    with pytest.raises(ValueError, match="newest base"):
        fs.read_table(spark, scratch, "2023-01-05 11:00")


def test_the_report_reads_the_table_instead_of_all_history(spark, sf001, scratch):
    as_of = "2023-02-15 11:00"
    work, out = os.path.join(scratch, "first"), os.path.join(scratch, "report")
    fs.merge_runs(spark, read_feed(spark, sf001), read_messages(spark, sf001), work, "2023-02-14 11:00")
    # From here on only the days of the report exist.
    recent = os.path.join(scratch, "recent")
    for read, name in ((read_feed, "feed_actions"), (read_messages, "message_actions")):
        read(spark, sf001).where("time >= timestamp '2023-02-07 00:00:00 UTC'").write.parquet(f"{recent}/{name}.parquet")
    rj.publish_app_daily_report(spark, recent, out, as_of, first_seen_dir=work)
    want = rj.app_daily_report(spark, sf001, as_of)
    assert rows_of(spark.read.parquet(out).select(want.columns)) == rows_of(want)
