"""Audience jobs on a hand-made six-user table with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.operators import audience as au
from feedlens.operators import kpis
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc


def day(k: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2023, 1, k, hour, tzinfo=UTC)


FEED_DAYS = {0: [2], 1: [1, 2, 3], 2: [1, 3], 3: [2], 5: [3]}
MESSAGE_DAYS = {1: [1], 3: [3], 4: [2, 3], 5: [1]}


@pytest.fixture
def tables(spark):
    feed = [(u, 7, "view", day(d), "iOS", "ads", 1) for u, ds in FEED_DAYS.items() for d in ds]
    feed.append((1, 7, "like", day(1, 13), "iOS", "ads", 1))  # a second row on a day
    msgs = [(u, 99, day(d), "Android", "organic") for u, ds in MESSAGE_DAYS.items() for d in ds]
    msgs.append((4, None, day(3, 14), "Android", "organic"))  # no recipient
    return spark.createDataFrame(feed, FEED_SCHEMA), spark.createDataFrame(msgs, MESSAGE_SCHEMA)


def as_of_after(k: int) -> str:
    return f"2023-01-{k + 1:02d} 11:00"


def test_segments_treat_user_zero_as_a_user(tables):
    feed, msgs = tables
    got = {r.user_id: r.segment for r in au.service_segments(feed, msgs, as_of_after(3)).collect()}
    assert got == {0: "feed", 1: "both", 2: "feed", 3: "both", 4: "message", 5: "both"}
    # Receiving (user 99) does not make a messenger user; rows at or after as_of do not count.
    early = {r.user_id: r.segment for r in au.service_segments(feed, msgs, "2023-01-02 00:00").collect()}
    assert early == {1: "both", 2: "feed", 5: "message"}


def test_dau_by_segment(tables):
    feed, msgs = tables
    got = {r.date.day: (r.dau_both, r.dau_feed, r.dau_message)
           for r in au.dau_by_segment(feed, msgs, as_of_after(3), 7).collect()}
    assert got == {1: (2, 1, 0), 2: (2, 1, 1), 3: (3, 1, 1)}


def test_retention_and_flow(tables):
    feed, msgs = tables
    ret = {r.date.day: (r.dau, r.retain) for r in au.daily_retention(feed, msgs, "2023-01-01", "2023-01-03").collect()}
    assert ret == {1: (3, 0), 2: (4, 1), 3: (5, 3)}
    flow = {r.date.day: (r.new, r.retain, r.gone) for r in au.audience_flow(feed, msgs, as_of_after(3)).collect()}
    assert flow == {1: (3, 0, 0), 2: (3, 1, -2), 3: (2, 3, -1)}
    filled = {r.date: (r.new, r.retain, r.gone)
              for r in au.audience_flow(feed, msgs, as_of_after(4), fill_gaps=True).collect()}
    assert len(filled) == 7
    assert filled[dt.date(2023, 1, 4)] == (0, 0, -5)
    assert filled[dt.date(2023, 1, 2)] == (3, 1, -2)
    assert filled[dt.date(2022, 12, 29)] == (0, 0, 0)
    for r in au.audience_flow(feed, msgs, as_of_after(3)).collect():
        assert r.new + r.retain >= r.retain and r.gone <= 0


def test_adoption_rules(tables):
    feed, msgs = tables
    default = {r.date.day: r.user_cnt for r in au.cross_service_adoption(feed, msgs, as_of_after(8)).collect()}
    assert default == {3: 2}
    asym = {r.date.day: r.user_cnt
            for r in au.cross_service_adoption(feed, msgs, as_of_after(8), rule=au.ASYMMETRIC).collect()}
    assert asym == {3: 1}
    with pytest.raises(ValueError):
        au.cross_service_adoption(feed, msgs, as_of_after(8), rule="other")


def test_first_seen_and_user_days(tables):
    feed, msgs = tables
    ff = {r.user_id: r.first_date.day for r in au.first_seen(feed, as_of_after(3)).collect()}
    assert ff == {0: 2, 1: 1, 2: 1, 3: 2, 5: 3}
    ud = au.user_days(feed, msgs, "2023-01-02", "2023-01-03").collect()
    assert len(ud) == len({(r.user_id, r.date) for r in ud}) == 4 + 5


def test_segment_dau_sums_to_dau(spark, sf001):
    from feedlens.sources import read_feed, read_messages

    feed, msgs = read_feed(spark, sf001), read_messages(spark, sf001)
    seg = {r.date: r.dau_both + r.dau_feed + r.dau_message
           for r in au.dau_by_segment(feed, msgs, "2023-02-15 11:00").collect()}
    dau = {r.date: r.dau for r in au.daily_retention(feed, msgs, "2023-02-08", "2023-02-14").collect()}
    assert seg == dau


def test_engagement_ratios(tables):
    feed, msgs = tables
    eng = {r.date.day: r for r in kpis.feed_engagement(feed, "2023-01-01", "2023-01-03").collect()}
    assert eng[1].likes == 1 and eng[1].likes_per_user == 1.0 and eng[2].likes_per_user is None
    m = {r.date.day: r for r in kpis.message_engagement(msgs, "2023-01-01", "2023-01-03").collect()}
    assert m[3].messages_sent == 3 and m[3].sent_per_user == 1.5 and m[3].received_per_user == 2.0
    full = kpis.app_kpis(feed, msgs, "2023-01-01", "2023-01-03", how="full").count()
    assert full == 3


def test_retention_cohorts_on_known_table(spark):
    # Users first seen on Monday 2023-01-02 (cohort of that week) and one on Sunday the 8th.
    def row(u, d):
        return (u, 7, "view", dt.datetime(2023, 1, d, 9, tzinfo=UTC), "iOS", "ads", 1)

    feed = spark.createDataFrame(
        [row(1, 2), row(1, 3), row(1, 9), row(2, 2), row(2, 9), row(3, 8), row(3, 9), row(3, 9)], FEED_SCHEMA
    )
    got = {r.cohort_week: r for r in au.retention_cohorts(feed, "2023-01-10 11:00").collect()}
    week = got[dt.date(2023, 1, 2)]
    assert week.users == 3
    assert (week.d1_eligible, week.d1_retained) == (3, 2)
    assert (week.d7_eligible, week.d7_retained) == (2, 2)
    assert (week.d28_eligible, week.d28_share) == (0, None)
