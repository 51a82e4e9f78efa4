"""Verdicts that live checks gave, rebuilt from the order of arrival."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np

from feedlens.operators import corrections
from feedlens.plans import monitoring_jobs as oj
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, read_feed
from tests.helpers import norm, rows_of

UTC = dt.timezone.utc
T0 = dt.datetime(2023, 2, 13, 20, 0, tzinfo=UTC)
STEP = dt.timedelta(minutes=15)


def write(spark, folder, feed, messages):
    """One file per table, rows in the given order."""
    for name, rows, schema in (("feed_actions", feed, FEED_SCHEMA), ("message_actions", messages, MESSAGE_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def arrived_before(rows, at, end):
    """Rows stored before the first one with a time at or after ``end``."""
    first = next((i for i, r in enumerate(rows) if r[at] >= end), len(rows))
    return rows[:first]


def verdicts(feed, messages, p=5, w=3.0):
    """``{(service, slice, metric, ts): (value, status)}`` over the given rows, by brute force."""
    buckets = {}
    for user, _, action, time, os_, *_ in feed:
        if os_ in ("iOS", "Android"):
            buckets.setdefault(("feed", os_), {}).setdefault(T0 + (time - T0) // STEP * STEP, []).append((user, action))
    for user, _, time, *_ in messages:
        buckets.setdefault(("messenger", None), {}).setdefault(T0 + (time - T0) // STEP * STEP, []).append((user, None))
    out = {}
    for (service, slice_), by_ts in buckets.items():
        stamps = sorted(by_ts)
        series = {"active_users": [len({u for u, _ in by_ts[t]}) for t in stamps]}
        if service == "feed":
            series["likes"] = [sum(a == "like" for _, a in by_ts[t]) for t in stamps]
            series["views"] = [sum(a == "view" for _, a in by_ts[t]) for t in stamps]
            series["ctr"] = [a / b if b else None for a, b in zip(series["likes"], series["views"])]
        else:
            series["msg_sent"] = [len(by_ts[t]) for t in stamps]
        for metric, values in series.items():
            fences = []
            for i, value in enumerate(values):
                before = values[i - p:i] if i >= p else [None]
                if None in before:
                    fences.append(None)
                else:
                    a, b = np.quantile(before, [0.25, 0.75])
                    fences.append((a - w * (b - a), b + w * (b - a)))
                near = [f for f in fences[max(0, i - p // 2):] if f]
                status = "undefined"
                if value is not None and near:
                    low, high = np.mean(near, axis=0)
                    status = "low" if value < low - 1e-9 else "high" if value > high + 1e-9 else "ok"
                out[service, slice_, metric, stamps[i]] = (value, status)
    return out


def random_tables(seed, n_buckets=30, late=0.15):
    """Events over some hours: quiet spells, and some events stored up to two hours late."""
    rng = random.Random(seed)
    quiet = {b for b in range(n_buckets) if rng.random() < 0.15}
    events = []
    for b in range(n_buckets):
        for _ in range(2 if b in quiet else rng.randint(8, 30)):
            time = T0 + b * STEP + dt.timedelta(seconds=rng.randrange(900))
            # A quiet spell's events may all come late.
            delay = rng.randrange(7200) if rng.random() < (0.7 if b in quiet else late) else 0
            events.append((time + dt.timedelta(seconds=delay), time, rng.randrange(12), rng.choice(["view", "view", "like", None]),
                           rng.choice(["iOS", "Android", "ios"]), rng.random() < 0.3))
    events.sort(key=lambda e: e[0])
    feed = [(u, 1, a, t, o, None, 1) for _, t, u, a, o, is_message in events if not is_message]
    messages = [(u, 2, t, o, None) for _, t, u, _, o, is_message in events if is_message]
    return feed, messages


def test_live_verdicts_equal_those_over_the_rows_that_had_arrived(spark, scratch):
    feed, messages = random_tables(7)
    folder = write(spark, os.path.join(scratch, "tables"), feed, messages)
    final = verdicts(feed, messages)
    want = []
    for key, (value, status) in final.items():
        end = key[3] + STEP
        live = verdicts(arrived_before(feed, 3, end), arrived_before(messages, 2, end)).get(key, (None, None))
        if live[1] != status:
            want.append(tuple(norm(x) for x in (*key, None if live[0] is None else float(live[0]),
                                                None if value is None else float(value), live[1], status)))
    got = rows_of(oj.alert_corrections(spark, folder, work_dir=os.path.join(scratch, "work")))
    assert got == sorted(want, key=repr)
    assert {r[6] for r in got} >= {None, "ok"}


def test_table_is_corrected_and_other_dates_stay_unwritten(spark, scratch):
    feed, messages = random_tables(3, n_buckets=140, late=0)
    # Nothing is late on the first date; on the next one a burst of likes is stored after all else.
    day = dt.datetime(2023, 2, 14, tzinfo=UTC)
    feed = sorted((r for r in feed), key=lambda r: r[3])
    feed += [(50 + i, 1, "like", day + dt.timedelta(hours=9), "iOS", None, 1) for i in range(200)]
    messages.sort(key=lambda r: r[2])
    folder, work = write(spark, os.path.join(scratch, "tables"), feed, messages), os.path.join(scratch, "work")
    table = os.path.join(work, "verdicts")

    def files():
        return {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("date=")}

    changed = rows_of(oj.alert_corrections(spark, folder, work_dir=work))
    assert changed and all(r[3].date() == day.date() for r in changed)
    columns = corrections.VERDICT
    assert rows_of(spark.read.parquet(table).select(*columns)) == rows_of(oj.alert_history(spark, folder).select(*columns))
    before = files()
    assert len(before) == 3
    oj.alert_corrections(spark, folder, work_dir=work)
    assert files() == before
    # A wrong row of one date makes only that date be written again.
    day_rows = spark.read.parquet(os.path.join(table, "date=2023-02-13"))
    spark.createDataFrame(day_rows.take(1), day_rows.schema).write.mode("append").parquet(os.path.join(table, "date=2023-02-13"))
    oj.alert_corrections(spark, folder, work_dir=work)
    after = files()
    assert [d for d in before if after[d] != before[d]] == ["date=2023-02-13"]
    assert rows_of(spark.read.parquet(table).select(*columns)) == rows_of(oj.alert_history(spark, folder).select(*columns))


def test_rows_in_order_of_time_need_no_correction(spark, scratch):
    feed, messages = random_tables(5)
    feed.sort(key=lambda r: r[3])
    messages.sort(key=lambda r: r[2])
    folder = write(spark, os.path.join(scratch, "tables"), feed, messages)
    assert oj.alert_corrections(spark, folder, work_dir=os.path.join(scratch, "work")).count() == 0


def test_arrival_does_not_depend_on_the_size_of_blocks(spark, scratch):
    feed, messages = random_tables(9)
    folder = write(spark, os.path.join(scratch, "tables"), feed, messages)
    latest, want = T0, []
    for r in feed:
        latest = max(latest, r[3])
        want.append((norm(r[3]), norm(latest)))
    for size in (7, 1 << 20):
        got = corrections.with_arrival(read_feed(spark, folder), size).select("time", "arrived")
        assert rows_of(got) == sorted(want, key=repr)
