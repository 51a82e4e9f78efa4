"""Streaming buckets and verdicts: restarts, late rows, and agreement with batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedlens.operators import monitoring as mon
from feedlens.sources import read_feed, read_messages
from feedlens.streaming import jobs as sj
from tests.helpers import rows_of

UTC = dt.timezone.utc
T0 = dt.datetime(2023, 2, 1, tzinfo=UTC)

FEED_ARROW = pa.schema([
    ("user_id", pa.int64()), ("post_id", pa.int64()), ("action", pa.string()),
    ("time", pa.timestamp("us", tz="UTC")), ("os", pa.string()), ("source", pa.string()),
    ("exp_group", pa.int32()),
])
MSG_ARROW = pa.schema([
    ("user_id", pa.int64()), ("receiver_id", pa.int64()), ("time", pa.timestamp("us", tz="UTC")),
    ("os", pa.string()), ("source", pa.string()),
])


def feed_batch(minutes_from, minutes_to, users=4, late=()):
    rows = []
    for m in range(minutes_from, minutes_to, 5):
        for u in range(users):
            rows.append((u, 1, "view" if (m + u) % 3 else "like", T0 + dt.timedelta(minutes=m),
                         "iOS" if u % 2 else "Android", "ads", 1))
    for m in late:
        rows.append((9, 1, "view", T0 + dt.timedelta(minutes=m), "iOS", "ads", 1))
    return rows


def write_file(folder, name, rows, schema, seq):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in schema.names]
    table = pa.table({n: list(c) for n, c in zip(schema.names, cols)}, schema=schema)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    stamp = time.time() - 1000 + seq
    os.utime(path, (stamp, stamp))


def test_feed_stream_survives_restart_and_matches_batch(spark, scratch):
    tables = os.path.join(scratch, "tables")
    feed_dir = os.path.join(tables, "feed_actions.parquet")
    work = os.path.join(scratch, "work")
    write_file(feed_dir, "p1.parquet", feed_batch(0, 120), FEED_ARROW, 1)
    write_file(feed_dir, "p2.parquet", feed_batch(120, 240, late=[100]), FEED_ARROW, 2)
    first = sj.stream_feed_intraday(spark, tables, "30 minutes", work, max_files_per_trigger=1).collect()
    # A row 20 minutes behind the newest time (kept) and one 3 hours behind (droppable).
    write_file(feed_dir, "p3.parquet", feed_batch(240, 480, late=[220, 60]), FEED_ARROW, 3)
    out = sj.stream_feed_intraday(spark, tables, "30 minutes", work, max_files_per_trigger=1)
    rows = out.collect()
    keys = [(r.slice, r.ts) for r in rows]
    assert len(keys) == len(set(keys))  # nothing emitted twice across the restart
    assert {(r.slice, r.ts) for r in first} <= set(keys)
    batch = {(r.slice, r.ts): r for r in mon.feed_intraday(read_feed(spark, tables)).collect()}
    clean = {(r.slice, r.ts): r for r in mon.feed_intraday(
        read_feed(spark, tables).filter(~((F.col("user_id") == 9) & (F.col("time") < F.lit(T0 + dt.timedelta(minutes=61)))))
    ).collect()}
    last_closed = T0 + dt.timedelta(minutes=480 - 5 - 30)
    for r in rows:
        assert r.ts.replace(tzinfo=UTC) + dt.timedelta(minutes=15) <= last_closed + dt.timedelta(minutes=15)
        full, lean = batch[(r.slice, r.ts)], clean.get((r.slice, r.ts))
        for c in ("active_users", "likes", "views"):
            assert (lean[c] if lean else 0) <= r[c] <= full[c]
        assert r.ctr == (r.likes / r.views if r.views else None)
    # Every bucket that closed is present.
    closed = {k for k in batch if k[1].replace(tzinfo=UTC) + dt.timedelta(minutes=15) + dt.timedelta(minutes=30)
              <= T0 + dt.timedelta(minutes=475)}
    assert closed <= set(keys)


def test_stream_equals_batch_on_real_messages(spark, sf001):
    got = sj.stream_message_intraday(spark, sf001)
    batch = mon.message_intraday(read_messages(spark, sf001))
    assert got.count() > 0
    assert got.exceptAll(batch.select(*got.columns)).count() == 0


def test_stream_alerts_equal_history(spark, scratch):
    tables = os.path.join(scratch, "tables")
    feed_dir = os.path.join(tables, "feed_actions.parquet")
    msg_dir = os.path.join(tables, "message_actions.parquet")
    for i in range(3):
        write_file(feed_dir, f"f{i}.parquet", feed_batch(i * 300, (i + 1) * 300, users=3 + i), FEED_ARROW, i)
        msgs = [(u, u + 1, T0 + dt.timedelta(minutes=m), "iOS", "ads")
                for m in range(i * 300, (i + 1) * 300, 7) for u in range(1 + (m // 60) % 3)]
        write_file(msg_dir, f"m{i}.parquet", msgs, MSG_ARROW, i)
    work = os.path.join(scratch, "alerts")
    verdicts = sj.stream_metric_alerts(spark, tables, "1 hour", 5, 3.0, work, max_files_per_trigger=1)
    hist = mon.with_status(mon.iqr_bands(
        mon.intraday_series(read_feed(spark, tables), read_messages(spark, tables)), 5, 3.0, mon.TRAILING))
    v = rows_of(verdicts.select(*hist.columns))
    h = {r[:4]: r for r in rows_of(hist)}
    assert len(v) > 100
    assert all(h[r[:4]] == r for r in v)
    # Rerunning on the same folder adds nothing and repeats nothing.
    again = sj.stream_metric_alerts(spark, tables, "1 hour", 5, 3.0, work, max_files_per_trigger=1)
    assert again.count() == len(v)


def test_bands_need_no_bucket_of_earlier_batches(spark, scratch):
    """Old buckets disappear between two runs; the verdicts of new ones stay those of the whole history."""
    from feedlens.streaming import alerts

    rng = random.Random(4)
    steps = [T0 + dt.timedelta(minutes=15 * i) for i in range(60)]
    # Made-up buckets, with ties and gaps; iOS has some without views.
    feed = [(p, t, rng.randrange(1, 5), rng.randrange(4), v := rng.randrange(4), 0.5 if v else None)
            for t in steps for p in ("iOS", "Android") if rng.random() < 0.9]
    sent = [(t, rng.randrange(1, 9), rng.randrange(1, 9)) for t in steps]
    feed, sent = (spark.createDataFrame(rows, schema) for rows, schema in (
        (feed, alerts.FEED_BUCKET_SCHEMA), (sent, alerts.MESSAGE_BUCKET_SCHEMA)))
    verdicts, checkpoint = os.path.join(scratch, "verdicts"), os.path.join(scratch, "checkpoint")
    tables = [os.path.join(scratch, name) for name in ("feed", "sent")]
    for start, end in ((0, 20), (20, 21), (21, 60)):
        for rows, path in zip((feed, sent), tables):
            part = rows.where((F.col("ts") >= F.lit(steps[start])) & (F.col("ts") <= F.lit(steps[end - 1])))
            part.repartition(3).write.mode("overwrite").parquet(path)
        alerts.start_verdict_stream(spark, *tables, verdicts, checkpoint).awaitTermination()
    want = mon.with_status(mon.iqr_bands(mon.to_series(feed, sent), 5, 3.0, mon.TRAILING))
    assert rows_of(alerts.read_verdicts(spark, verdicts)) == rows_of(want)


def test_merge_is_idempotent_and_resumes(spark, sf001, scratch):
    from feedlens.streaming import merge

    work = os.path.join(scratch, "merge")
    feed, msgs = read_feed(spark, sf001), read_messages(spark, sf001)
    done = merge.merge_runs(spark, feed, msgs, work, "2023-02-10 00:00", "2023-02-11 00:00", runs_per_merge=40)
    assert len(done) == 97
    more = merge.merge_runs(spark, feed, msgs, work, "2023-02-10 00:00", "2023-02-12 06:00", runs_per_merge=40)
    assert more[0] == dt.datetime(2023, 2, 11, 0, 15, tzinfo=UTC) and len(more) == 4 * 30
    table = merge.read_series_table(spark, work)
    keys = table.groupBy("service", "slice", "metric", "ts").count()
    assert keys.filter("count > 1").count() == 0
    want = mon.to_series(
        mon.feed_buckets(feed.filter((F.col("time") >= F.lit(dt.datetime(2023, 2, 9, tzinfo=UTC)))
                                     & (F.col("time") < F.lit(dt.datetime(2023, 2, 12, 6, tzinfo=UTC))))),
        mon.message_buckets(msgs.filter((F.col("time") >= F.lit(dt.datetime(2023, 2, 9, tzinfo=UTC)))
                                        & (F.col("time") < F.lit(dt.datetime(2023, 2, 12, 6, tzinfo=UTC))))),
    )
    assert rows_of(table) == rows_of(want.select(*table.columns))
    before = rows_of(table)
    merge.merge_runs(spark, feed, msgs, work + "-other", "2023-02-12 06:00", "2023-02-12 06:00")
    assert merge.merge_runs(spark, feed, msgs, work, "2023-02-12 06:00", "2023-02-12 06:00") == []
    assert rows_of(merge.read_series_table(spark, work)) == before


def test_continuous_monitor_matches_the_run_to_completion_job(spark, scratch):
    tables = os.path.join(scratch, "tables")
    for i in range(2):
        write_file(os.path.join(tables, "feed_actions.parquet"), f"f{i}.parquet",
                   feed_batch(i * 300, (i + 1) * 300, users=3), FEED_ARROW, i)
        msgs = [(u, u + 1, T0 + dt.timedelta(minutes=m), "iOS", "ads") for m in range(i * 300, (i + 1) * 300, 7)
                for u in range(2)]
        write_file(os.path.join(tables, "message_actions.parquet"), f"m{i}.parquet", msgs, MSG_ARROW, i)
    work = os.path.join(scratch, "monitor")
    queries = sj.start_metric_alert_monitor(spark, tables, work, "1 hour", 5, 3.0, every="1 second")
    try:
        for q in queries[:2]:
            q.processAllAvailable()
        queries[2].processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    from feedlens.streaming import alerts

    live = rows_of(alerts.read_verdicts(spark, os.path.join(work, "verdicts")))
    once = rows_of(sj.stream_metric_alerts(spark, tables, "1 hour", 5, 3.0, os.path.join(scratch, "once")))
    assert live == once and len(live) > 50


def test_row_without_platform_closes_buckets(spark, scratch):
    tables, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    feed_dir = os.path.join(tables, "feed_actions.parquet")
    write_file(feed_dir, "p1.parquet", feed_batch(0, 15), FEED_ARROW, 1)
    later = [(1, 1, "view", T0 + dt.timedelta(hours=5), None, "ads", 1)]
    write_file(feed_dir, "p2.parquet", later, FEED_ARROW, 2)
    rows = sj.stream_feed_intraday(spark, tables, "30 minutes", work, max_files_per_trigger=1).collect()
    assert {(r.slice, r.ts.replace(tzinfo=UTC)) for r in rows} == {("iOS", T0), ("Android", T0)}


def test_state_rows_hold_many_users(spark, scratch):
    tables, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    users = [*range(3000), *range(0, 3000, 7), None, None]
    write_file(os.path.join(tables, "feed_actions.parquet"), "p1.parquet",
               [(u, 1, "view", T0, "iOS", "ads", 1) for u in users]
               + [(1, 1, "like", T0 + dt.timedelta(hours=5), "iOS", "ads", 1)], FEED_ARROW, 1)
    write_file(os.path.join(tables, "message_actions.parquet"), "p1.parquet",
               [(u, 1, T0, "iOS", "ads") for u in users] + [(1, 1, T0 + dt.timedelta(hours=5), "iOS", "ads")], MSG_ARROW, 1)
    for run, name in ((sj.run_feed_buckets, "feed_buckets"), (sj.run_message_buckets, "message_buckets")):
        query = run(spark, tables, work)
        query.awaitTermination()
        assert 0 < max(s.numRowsTotal for p in query.recentProgress for s in p.stateOperators) < 100
        # Rows without a user count as one user more.
        assert [r.active_users for r in spark.read.parquet(os.path.join(work, name)).collect()] == [3001]
