"""Intraday buckets, interquartile bands and alert verdicts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import monitoring as mon
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA
from tests.helpers import norm

UTC = dt.timezone.utc
T0 = dt.datetime(2023, 2, 13, 0, 0, tzinfo=UTC)
STEP = dt.timedelta(minutes=15)


def series(spark, values, metric="likes", start=T0):
    rows = [("feed", "iOS", metric, start + i * STEP, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "service string, slice string, metric string, ts timestamp, value double")


KNOWN = [10, 12, 11, 13, 12, 11, 15, 40]


def test_bands_known_case(spark):
    centered = mon.iqr_bands(series(spark, KNOWN), 5, 3, mon.CENTERED).orderBy("ts").collect()
    trailing = mon.iqr_bands(series(spark, KNOWN), 5, 3, mon.TRAILING).orderBy("ts").collect()
    assert [r.low for r in centered[:3]] == [None] * 3
    assert (centered[3].low, centered[3].high) == pytest.approx((8, 15))
    assert (centered[5].q25, centered[5].q75) == (11, 12)
    for i in (5, 6, 7):
        assert (centered[i].low, centered[i].high) == pytest.approx((7, 16.333333), abs=1e-6)
    assert [r.low for r in trailing[:5]] == [None] * 5
    assert (trailing[5].low, trailing[5].high) == pytest.approx((8, 15))
    assert (trailing[6].low, trailing[6].high) == pytest.approx((8, 15))
    assert (trailing[7].low, trailing[7].high) == pytest.approx((7, 16.333333), abs=1e-6)
    status = [r.status for r in mon.with_status(mon.iqr_bands(series(spark, KNOWN), 5, 3, mon.TRAILING))
              .orderBy("ts").collect()]
    assert status == ["undefined"] * 5 + ["ok", "ok", "high"]


def test_history_verdict_equals_live_check_at_each_bucket(spark):
    hist = {norm(r.ts): r.status for r in mon.with_status(mon.iqr_bands(series(spark, KNOWN), 5, 3, mon.TRAILING)).collect()}
    for i in range(len(KNOWN)):
        cut = series(spark, KNOWN[: i + 1])
        live = mon.latest_anomaly(mon.iqr_bands(cut, 5, 3, mon.CENTERED)).first()
        assert live.status == hist[norm(T0 + i * STEP)]


def test_flat_history_alerts_on_any_change_and_nulls_are_undefined(spark):
    got = mon.latest_anomaly(mon.iqr_bands(series(spark, [5] * 9 + [5.01]), 5, 3, mon.TRAILING)).first()
    assert (got.low, got.high, got.status, got.is_alert) == (5, 5, "high", True)
    nul = mon.latest_anomaly(mon.iqr_bands(series(spark, [5] * 9 + [None]), 5, 3, mon.TRAILING)).first()
    assert nul.status == "undefined" and nul.is_alert is False
    gap = mon.latest_anomaly(mon.iqr_bands(series(spark, [1, 2, None, 4, 5, 6, 7, 8]), 5, 3, mon.TRAILING)).first()
    assert gap.status == "undefined"


def feed_rows(spark, rows):
    return spark.createDataFrame([(u, 1, a, t, o, "ads", 1) for u, a, t, o in rows], FEED_SCHEMA)


def test_intraday_buckets_and_run_range(spark):
    b = dt.datetime(2023, 2, 14, 3, 15, tzinfo=UTC)
    rows = [
        (1, "view", b, "iOS"),  # exactly on a boundary: opens its bucket
        (1, "like", b + dt.timedelta(minutes=14, seconds=59), "iOS"),
        (2, "view", b - dt.timedelta(microseconds=1), "iOS"),
        (3, "view", b, "ios"),  # not a canonical platform
        (4, "view", b, None),
        (5, "view", dt.datetime(2023, 2, 14, 3, 30, tzinfo=UTC), "iOS"),  # bucket still open at 03:40
        (6, "view", dt.datetime(2023, 2, 12, 23, 59, tzinfo=UTC), "iOS"),  # before yesterday
    ]
    got = {(r.slice, r.ts): r for r in mon.feed_intraday(feed_rows(spark, rows), "2023-02-14 03:40").collect()}
    got = {(k[0], norm(k[1])): v for k, v in got.items()}
    assert set(got) == {("iOS", norm(b)), ("iOS", norm(b - STEP))}
    r = got[("iOS", norm(b))]
    assert (r.active_users, r.likes, r.views, r.ctr) == (1, 1, 1, 1.0)
    filled = mon.feed_intraday_filled(feed_rows(spark, rows), "2023-02-14 03:40").collect()
    # 2023-02-13 00:00 up to the bucket ending 03:30: 96 + 14 buckets per platform.
    assert len(filled) == 2 * (96 + 14)
    empty = [x for x in filled if x.slice == "Android"]
    assert all(x.active_users == 0 and x.views == 0 and x.ctr is None for x in empty)


def test_run_at_midnight_covers_the_whole_previous_day(spark):
    lo, hi = mon.intraday_range("2023-02-14 00:00")
    assert lo == dt.datetime(2023, 2, 13, tzinfo=UTC) and hi == dt.datetime(2023, 2, 14, tzinfo=UTC)


def test_gap_filled_outage_alerts(spark):
    # Steady Android traffic, then nothing in the last closed buckets.
    rows = []
    for i in range(96 + 13):  # traffic through the 03:00 bucket, none at 03:15
        t = T0 + i * STEP
        rows += [(u, "view", t + dt.timedelta(minutes=1), "Android") for u in range(10)]
    feed = feed_rows(spark, rows)
    msgs = spark.createDataFrame([], MESSAGE_SCHEMA)
    as_of = "2023-02-14 03:30"
    plain = mon.latest_anomaly(mon.iqr_bands(mon.intraday_series(feed, msgs, as_of), 5, 3, mon.TRAILING))
    filled = mon.latest_anomaly(
        mon.iqr_bands(mon.intraday_series(feed, msgs, as_of, fill_gaps=True), 5, 3, mon.TRAILING)
    )
    p = {(r.slice, r.metric): r for r in plain.collect()}
    f = {(r.slice, r.metric): r for r in filled.collect()}
    assert p[("Android", "views")].status == "ok"
    assert f[("Android", "views")].status == "low" and f[("Android", "views")].value == 0
    assert norm(f[("Android", "views")].ts) == norm(dt.datetime(2023, 2, 14, 3, 15, tzinfo=UTC))


def test_alert_context_and_text(spark):
    s = series(spark, KNOWN, start=dt.datetime(2023, 2, 13, 22, 0, tzinfo=UTC))
    latest = mon.latest_anomaly(mon.iqr_bands(s, 5, 3, mon.TRAILING))
    assert latest.first().status == "high"
    ctx = mon.alert_context(mon.iqr_bands(s, 5, 3, mon.CENTERED), latest, "2023-02-14 00:05").collect()
    # Nothing of the run's date yet, but the tested bucket (23:45 the day before) is kept.
    assert [norm(r.ts) for r in ctx] == [norm(dt.datetime(2023, 2, 13, 23, 45, tzinfo=UTC))]
    txt = latest.select(
        mon.alert_text(F.col("service"), F.col("slice"), F.col("metric"), F.col("value"), F.col("low"), F.col("high"))
    ).first()[0]
    assert "feed iOS likes" in txt and "40.00" in txt and "16.33" in txt and "7.00" in txt


def test_history_law_on_real_tables(spark, sf001):
    from feedlens.plans import monitoring_jobs as oj

    hist = oj.alert_history(spark, sf001).filter(F.col("ts") >= F.lit(dt.datetime(2023, 1, 10, tzinfo=UTC)))
    sample = hist.orderBy(F.xxhash64("ts", "metric", "service")).limit(4).collect()
    for h in sample:
        as_of = h.ts + STEP
        live = {
            (r.service, r.slice, r.metric): r
            for r in oj.latest_anomaly_status(spark, sf001, as_of).collect()
        }
        r = live[(h.service, h.slice, h.metric)]
        assert norm(r.ts) == norm(h.ts) and r.status == h.status
        assert (r.low, r.high) == pytest.approx((h.low, h.high)) if h.low is not None else r.low is None


def test_alert_on_undefined_restores_the_negated_range_rule(spark):
    warm = series(spark, [1, 2, 3])
    assert mon.latest_anomaly(mon.iqr_bands(warm, 5, 3, mon.TRAILING)).first().is_alert is False
    r = mon.latest_anomaly(mon.iqr_bands(warm, 5, 3, mon.TRAILING), alert_on_undefined=True).first()
    assert r.status == "undefined" and r.is_alert is True


def test_outages(spark):
    utc = dt.timezone.utc
    at = lambda h, m=0: dt.datetime(2023, 2, 1, h, m, tzinfo=utc)
    feed = spark.createDataFrame(
        [("iOS", at(0, 15)), ("iOS", at(0, 59)), ("iOS", at(2)), ("ios", at(0)), (None, at(1))], "os string, time timestamp")
    messages = spark.createDataFrame([(at(h, m),) for h in range(3) for m in (0, 15, 30, 45) if (h, m) != (2, 45)], "time timestamp")
    got = {(r.service, r.slice, r.start_ts.replace(tzinfo=utc), r.end_ts.replace(tzinfo=utc), r.minutes)
           for r in mon.outages(feed, messages, "2023-02-01 03:10").collect()}
    assert got == {
        ("feed", "iOS", at(0), at(0, 15), 15), ("feed", "iOS", at(0, 30), at(0, 45), 15), ("feed", "iOS", at(1), at(2), 60),
        ("feed", "iOS", at(2, 15), at(3), 45), ("feed", "Android", at(0), at(3), 180), ("messenger", None, at(2, 45), at(3), 15),
    }
