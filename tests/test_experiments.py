"""Experiment units, ratio metrics, buckets and histograms on small built tables."""

from __future__ import annotations

import datetime as dt
import math
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedlens.operators import experiments as ex
from feedlens.operators.two_sample import welch_test
from feedlens.sources.tables import FEED_SCHEMA, PROFILE_SCHEMA

UTC = dt.timezone.utc

RATIO_ROWS = [  # arm, user, likes, views
    (1, 1, 1, 10), (1, 2, 4, 20), (1, 3, 3, 10),
    (2, 4, 2, 10), (2, 5, 9, 30), (2, 6, 4, 10),
]


@pytest.fixture
def units(spark):
    rows = [(a, u, v, lk, lk / v) for a, u, lk, v in RATIO_ROWS]
    return spark.createDataFrame(rows, "exp_group int, user_id bigint, views bigint, likes bigint, ctr double")


def by_user(df, col):
    return {r.user_id: r[col] for r in df.collect()}


def test_global_ctr(units):
    got = {r.exp_group: r.ctr for r in ex.global_ctr(units).collect()}
    assert got == pytest.approx({1: 0.2, 2: 0.3})


def test_smoothed_ctr_known_values(units):
    got = by_user(ex.smoothed_ctr(units, 5), "smoothed_ctr")
    want = {1: 0.133333, 2: 0.2, 3: 0.266667, 4: 0.233333, 5: 0.3, 6: 0.366667}
    assert got == pytest.approx(want, abs=1e-6)
    plain = ex.smoothed_ctr(units, 0).collect()
    assert all(r.smoothed_ctr == pytest.approx(r.ctr) for r in plain)
    r = welch_test(ex.smoothed_ctr(units, 5), "smoothed_ctr", "exp_group", 1, 2).first()
    assert (r.t, r.df, r.p) == pytest.approx((-1.837117, 4, 0.140066), abs=1e-6)


def test_linearized_known_values(units):
    lin = ex.linearize(units, 1, 2)
    assert by_user(lin, "linearized_likes") == pytest.approx({1: -1, 2: 0, 3: 1, 4: 0, 5: 3, 6: 2})
    r = welch_test(lin, "linearized_likes", "exp_group", 1, 2).first()
    assert (r.t, r.df, r.p) == pytest.approx((-1.581139, 3.448276, 0.200173), abs=1e-6)
    r = welch_test(units, "ctr", "exp_group", 1, 2).first()
    assert (r.t, r.df, r.p) == pytest.approx((-1.224745, 4, 0.287864), abs=1e-6)


def test_user_without_views_gets_arm_ctr(spark):
    u = spark.createDataFrame(
        [(1, 1, 0, 2, None), (1, 2, 10, 2, 0.2)],
        "exp_group int, user_id bigint, views bigint, likes bigint, ctr double",
    )
    got = by_user(ex.smoothed_ctr(u, 5), "smoothed_ctr")
    assert got[1] == pytest.approx((2 + 5 * 0.4) / 5)


def feed_rows(spark, rows):
    """Rows (user, action, time, os, arm) with fixed post and source."""
    data = [(u, 1, a, t, o, "ads", g) for u, a, t, o, g in rows]
    return spark.createDataFrame(data, FEED_SCHEMA)


def test_user_ctr_rules(spark):
    t = dt.datetime(2023, 1, 3, 12, tzinfo=UTC)
    rows = [
        (7, "view", t, "iOS", 1), (7, "view", t, "iOS", 1),  # a resent row counts twice
        (7, "like", t, "iOS", 1), (7, "View", t, "iOS", 1), (7, None, t, "iOS", 1),
        (8, "like", t, "iOS", 2),  # likes without views
        (7, "view", t, "iOS", 2),  # the same user in a second arm
        (9, "view", t, "iOS", None),  # no arm: never a unit
        (0, "view", dt.datetime(2023, 1, 7, 23, 59, 59, 999999, tzinfo=UTC), "iOS", 1),
        (0, "view", dt.datetime(2023, 1, 8, 0, 0, tzinfo=UTC), "iOS", 1),  # outside
    ]
    u = {(r.exp_group, r.user_id): r for r in ex.user_ctr(feed_rows(spark, rows), "2023-01-01", "2023-01-07").collect()}
    assert set(u) == {(1, 7), (2, 8), (2, 7), (1, 0)}
    assert (u[(1, 7)].views, u[(1, 7)].likes, u[(1, 7)].ctr) == (2, 1, 0.5)
    assert u[(2, 8)].ctr is None and u[(2, 8)].likes == 1
    assert u[(1, 0)].views == 1


def test_bucket_is_unsigned_seed0_xxh64(spark):
    ids = [0, 1, 2, 3, 4, 5, 66310, -7, 2**40 + 3]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    from feedlens.functions.hashing import hash_bucket

    got = {r.user_id: r.b for r in df.select("user_id", hash_bucket(F.col("user_id"), 50).alias("b")).collect()}
    want = {i: xxhash.xxh64_intdigest(struct.pack("<q", i), seed=0) % 50 for i in ids}
    assert got == want


def test_bucket_quantile_is_an_element(spark):
    rows = [(1, uid, 10, k, k / 10) for k, uid in enumerate(range(100, 110), start=1)]
    u = spark.createDataFrame(rows, "exp_group int, user_id bigint, views bigint, likes bigint, ctr double")
    u = u.union(spark.createDataFrame([(1, 999, 0, 1, None)], u.schema))
    b = ex.bucket_metrics(u, n_buckets=1, q=0.9).first()
    assert b.ctr_q == 1.0  # the 0.9 quantile of 0.1 .. 1.0 is the tenth value
    assert b.users == 11 and b.likes == 56 and b.views == 100


def test_bucket_quantile_brute_force(spark, sf001):
    from feedlens.sources import read_feed

    u = ex.user_ctr(read_feed(spark, sf001), "2023-01-01", "2023-01-07", [1, 2])
    got = {(r.exp_group, r.bucket): r for r in ex.bucket_metrics(u, 50, 0.9).collect()}
    groups = {}
    for r in u.collect():
        b = xxhash.xxh64_intdigest(struct.pack("<q", r.user_id), seed=0) % 50
        groups.setdefault((r.exp_group, b), []).append(r)
    assert set(got) == set(groups)
    for key, members in groups.items():
        vals = sorted(m.ctr for m in members if m.ctr is not None)
        want_q = vals[min(int(0.9 * len(vals)), len(vals) - 1)] if vals else None
        assert got[key].ctr_q == want_q
        assert got[key].users == len(members)
        assert got[key].likes == sum(m.likes for m in members)


def np_histogram(values):
    values = np.asarray(values, dtype=float)
    n, lo, hi = len(values), values.min(), values.max()
    rng = hi - lo
    if rng == 0:
        return [lo - 0.5, lo + 0.5], [n]
    sturges = rng / (np.log2(n) + 1)
    q25, q75 = np.percentile(values, [25, 75])
    iqr = q75 - q25
    fd = max(2 * iqr / n ** (1 / 3), rng / (2 * np.sqrt(n)))
    width = min(sturges, fd) if iqr > 0 else sturges
    bins = max(1, int(np.ceil(rng / width)))
    counts, edges = np.histogram(values, bins=bins, range=(lo, hi))
    return list(edges), list(counts)


def test_overlap_and_mismatch(spark):
    t = dt.datetime(2023, 1, 2, tzinfo=UTC)
    rows = [
        (1, "view", t, "iOS", 1), (1, "view", t, "iOS", 1), (1, "view", t, "iOS", 2),
        (2, "view", t, "iOS", 3), (2, "view", t, "iOS", 4),  # tie: smallest arm wins
        (3, "view", t, "iOS", 0), (3, "view", t, "iOS", None),
        (4, "view", t, "iOS", 4),  # no profile
    ]
    feed = feed_rows(spark, rows)
    over = {r.user_id: r for r in ex.arm_overlap_users(feed, "2023-01-01", "2023-01-07").collect()}
    assert set(over) == {1, 2}
    assert (over[1].n_arms, over[1].rows, over[1].main_arm) == (2, 3, 1)
    assert over[2].main_arm == 3
    reg = dt.datetime(2022, 12, 1, tzinfo=UTC)
    profiles = spark.createDataFrame(
        [(1, 0, 20, "c", "x", "iOS", "ads", 1, reg), (2, 1, 30, "c", "y", "iOS", "ads", 3, reg),
         (3, 1, 30, "c", "y", "iOS", "ads", 0, reg),
         (5, 1, 30, "c", "y", "iOS", "ads", 0, dt.datetime(2023, 1, 8, tzinfo=UTC))],
        PROFILE_SCHEMA,
    )
    mm = {(r.assigned_group, r.event_group): (r.users, r.rows)
          for r in ex.arm_assignment_mismatch(profiles, feed, "2023-01-01", "2023-01-07").collect()}
    assert mm == {(1, 2): (1, 1), (3, 4): (1, 1), (0, None): (1, 1)}
    sizes = {r.exp_group: (r.registered, r.active)
             for r in ex.assigned_arm_sizes(profiles, feed, "2023-01-01", "2023-01-07").collect()}
    assert sizes == {1: (1, 1), 3: (1, 1), 0: (1, 1)}


def test_sample_ratio_mismatch_known_answers(spark):
    def srm(counts):
        rows = [(arm, uid) for arm, c in enumerate(counts) for uid in range(c)]
        u = spark.createDataFrame(rows, "exp_group int, user_id bigint")
        return ex.sample_ratio_mismatch(u).first()

    even = srm([50, 50])
    assert (even.chi2, even.df, even.p) == (0.0, 1.0, 1.0)
    skew = srm([60, 40])
    assert skew.chi2 == pytest.approx(4.0) and skew.p == pytest.approx(0.0455003, abs=1e-6)
    five = srm([100, 100, 100, 100, 140])
    # Expected 108 per arm: chi2 = (4 * 8**2 + 32**2) / 108; for df = 4, p = exp(-x/2) * (1 + x/2).
    assert five.df == 4 and five.chi2 == pytest.approx(1280 / 108)
    assert five.p == pytest.approx(math.exp(-640 / 108) * (1 + 640 / 108))
    one = srm([10])
    assert one.chi2 is None and one.p is None


def test_sample_ratio_matches_sql(spark, sf001):
    from feedlens.plans import experiment_jobs as ej
    from tests.conftest import duck

    got = ej.sample_ratio_mismatch(spark, sf001).first()
    want = duck(sf001).sql(ej.SAMPLE_RATIO_MISMATCH_SQL).fetchall()[0]
    assert (got.arms, got.users, got.min_arm_users, got.max_arm_users) == want[:4]
    assert (got.chi2, got.df, got.p) == pytest.approx(want[4:], abs=1e-7)


def test_bucket_of_four_byte_ids(spark):
    from feedlens.functions.hashing import hash_bucket

    df = spark.createDataFrame([(i,) for i in range(1, 6)], "user_id bigint")
    got = [r.b for r in df.orderBy("user_id").select(hash_bucket(F.col("user_id"), 50, id_bytes=4).alias("b")).collect()]
    assert got == [47, 12, 7, 19, 31]
    with pytest.raises(ValueError):
        hash_bucket(F.col("user_id"), 50, id_bytes=2)


def _feed_rows(spark, counts):
    """Views and likes of ``(arm, user, day, views, likes)``, at noon of January's ``day`` or December's for negative ones."""
    rows = []
    for arm, user, day, views, likes in counts:
        time = dt.datetime(2023, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1)
        rows += [(user, 1, action, time, "iOS", None, arm) for action, n in (("view", views), ("like", likes)) for _ in range(n)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_history_takes_out_what_users_brought_along(spark):
    # Each user's CTR is that of the week before, and 0.1 more in the treatment arm.
    users = [(arm, 10 * arm + i, i) for arm in (1, 2) for i in range(1, 6)]
    counts = [(arm, u, -3, 10, i) for arm, u, i in users] + [(arm, u, 2, 10, i + (arm == 2)) for arm, u, i in users]
    feed = _feed_rows(spark, counts + [(1, 99, -2, 5, 5)])
    pairs = [(1, 2), (0, 3)]
    units = ex.ctr_with_history(feed, "2023-01-01", "2023-01-07", "2022-12-25", "2022-12-31", [0, 1, 2, 3])
    got = {r.control: r for r in ex.compare_adjusted(units, pairs).collect()}
    one = got[1]
    assert (one.n_control, one.n_treatment, one.n_history) == (5, 5, 10)
    assert one.theta == pytest.approx(1) and one.mean_treatment - one.mean_control == pytest.approx(0.1)
    assert 0.85 < one.removed < 1
    assert tuple(got[0]) == (0, 3, 0, 0, 0, 0.0, None, None, None, None, None)


def test_without_history_the_comparison_is_the_plain_one(spark):
    feed = _feed_rows(spark, [(arm, 10 * arm + i, 3, 10, i + arm) for arm in (1, 2) for i in range(4)])
    units = ex.ctr_with_history(feed, "2023-01-01", "2023-01-07", "2022-12-25", "2022-12-31", [1, 2])
    got, plain = ex.compare_adjusted(units, [(1, 2)]).first(), welch_test(units, "ctr", "exp_group", 1, 2).first()
    assert (got.theta, got.n_history, got.removed) == (0, 0, 0)
    assert (got.t, got.p) == pytest.approx((plain.t, plain.p))


def test_influential_users_rank_by_size_then_id(spark):
    feed = _feed_rows(spark, [(1, 5, 1, 10, 2), (1, 4, 1, 10, 2), (1, 3, 1, 10, 9), (1, 2, 1, 0, 3), (2, 1, 1, 10, 1)])
    rows = ex.influential_users(ex.user_ctr(feed, "2023-01-01", "2023-01-07"), top=3).orderBy("exp_group", "rank").collect()
    # The only user of arm 2 leaves nothing to compare with.
    assert [(r.exp_group, r.rank, r.user_id) for r in rows] == [(1, 1, 3), (1, 2, 4), (1, 3, 5)]
    assert rows[0].influence == pytest.approx(16 / 30 - 7 / 20) and rows[1].influence == rows[2].influence
