"""Poisson bootstrap and A/A resampling: determinism, distribution, exact samples."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import resampling as rs
from feedlens.plans import daily_tables as dl
from feedlens.plans import experiment_jobs as ej


def ks_distance(x, y):
    x, y = np.sort(np.asarray(x, float)), np.sort(np.asarray(y, float))
    grid = np.concatenate([x, y])
    fx = np.searchsorted(x, grid, side="right") / len(x)
    fy = np.searchsorted(y, grid, side="right") / len(y)
    return float(np.max(np.abs(fx - fy)))


@pytest.fixture
def units(spark):
    rng = np.random.default_rng(2)
    rows = []
    uid = 0
    for arm, p in ((1, 0.2), (2, 0.25)):
        for _ in range(300):
            views = int(rng.integers(0, 40))
            likes = int(rng.binomial(views, p)) + (1 if rng.random() < 0.02 else 0)
            rows.append((arm, uid, views, likes, likes / views if views else None))
            uid += 1
    rows.append((1, 10**6, 5000, 50, 0.01))  # one very heavy account
    return spark.createDataFrame(rows, "exp_group int, user_id bigint, views bigint, likes bigint, ctr double")


def numpy_bootstrap(units_rows, arm, n, seed):
    """Per-user Poisson(1) weights, the textbook form of the bootstrap."""
    likes = np.array([r.likes for r in units_rows if r.exp_group == arm], float)
    views = np.array([r.views for r in units_rows if r.exp_group == arm], float)
    w = np.random.default_rng(seed).poisson(1, (n, len(likes)))
    return (w * likes).sum(axis=1) / (w * views).sum(axis=1)


def test_bootstrap_is_deterministic_across_partitionings(spark, units):
    a = rs.poisson_bootstrap(units, 300, seed=9).orderBy("exp_group", "replicate").collect()
    b = rs.poisson_bootstrap(units.repartition(13), 300, seed=9).orderBy("exp_group", "replicate").collect()
    assert a == b
    c = rs.poisson_bootstrap(units, 300, seed=10).orderBy("exp_group", "replicate").collect()
    assert a != c
    assert {r.replicate for r in a} == set(range(1, 301))


def test_bootstrap_matches_per_user_weights_in_distribution(spark, units):
    rows = units.collect()
    got = rs.poisson_bootstrap(units, 2000, seed=4).collect()
    for arm in (1, 2):
        ours = [r.ctr for r in got if r.exp_group == arm]
        ref = numpy_bootstrap(rows, arm, 2000, seed=100 + arm)
        assert len(ours) == 2000
        assert ks_distance(ours, ref) <= 0.07


def test_difference_and_interval(spark, units):
    reps = rs.poisson_bootstrap(units, 500, seed=1)
    diff = rs.bootstrap_difference(reps, 1, 2)
    d = {r.replicate: r.diff for r in diff.collect()}
    by = {(r.exp_group, r.replicate): r.ctr for r in reps.collect()}
    assert all(d[k] == pytest.approx(by[(1, k)] - by[(2, k)]) for k in range(1, 501))
    iv = rs.bootstrap_interval(diff).first()
    vals = np.array(list(d.values()))
    assert iv.lo == pytest.approx(np.percentile(vals, 2.5))
    assert iv.hi == pytest.approx(np.percentile(vals, 97.5))
    assert iv.share_positive == pytest.approx(np.mean(vals > 0))


def test_aa_samples_are_exact_and_without_replacement(spark, units):
    k, iters = 25, 40
    got = rs.aa_pvalues(units, 1, 2, k=k, iterations=iters, seed=3).orderBy("iteration").collect()
    again = rs.aa_pvalues(units.repartition(11), 1, 2, k=k, iterations=iters, seed=3).orderBy("iteration").collect()
    assert got == again and [r.iteration for r in got] == list(range(1, iters + 1))
    # Rebuild each sample by hand: users in the order of a seeded hash, then the numbers drawn.
    values = {}
    for arm in (1, 2):
        rows = units.filter(F.col("ctr").isNotNull() & (F.col("exp_group") == arm)).withColumn(
            "_key", F.xxhash64(F.lit(3), F.lit(-1), F.col("exp_group"), F.col("user_id"))
        ).orderBy("_key", "user_id").collect()
        values[arm] = np.array([r.ctr for r in rows])
    for it in range(1, iters + 1):
        drawn = {arm: rs.draw(len(values[arm]), k, 3, it, arm) for arm in (1, 2)}
        assert all(len(set(d.tolist())) == k for d in drawn.values())
        x, y = (values[arm][drawn[arm]] for arm in (1, 2))
        t = (x.mean() - y.mean()) / np.sqrt(x.var(ddof=1) / k + y.var(ddof=1) / k)
        assert got[it - 1].t == pytest.approx(t)


def test_aa_rejection_rate_is_calibrated(spark, units):
    same = units.filter("exp_group = 1").union(
        units.filter("exp_group = 1").withColumn("exp_group", F.lit(2)).withColumn(
            "user_id", F.col("user_id") + 10**7
        )
    )
    rate = rs.rejection_rate(rs.aa_pvalues(same, 1, 2, k=50, iterations=1000, seed=8)).first()
    assert rate.iterations == 1000
    assert 0.02 <= rate.rate <= 0.08


def test_aa_fails_when_an_arm_is_too_small(spark, units):
    with pytest.raises(ValueError, match="fewer than the sample size"):
        rs.aa_pvalues(units, 1, 2, k=1000, iterations=5, seed=1)


def test_user_weights_are_poisson_and_stay(spark):
    users = np.arange(-500, 1500)
    weights = rs.user_weights(np.full(2000, 1), users, 500, 7)
    assert weights.mean() == pytest.approx(1, abs=0.01) and weights.var() == pytest.approx(1, abs=0.01)
    assert np.bincount(weights.ravel())[:3] / weights.size == pytest.approx([0.3679, 0.3679, 0.1839], abs=0.003)
    again = rs.user_weights(np.full(3, 1), users[5:8], 500, 7)
    assert (again == weights[5:8]).all()
    # Neither users nor arms nor seeds share their weights.
    for other in (rs.user_weights(np.full(2000, 2), users, 500, 7), rs.user_weights(np.full(2000, 1), users, 500, 8), weights[::-1]):
        assert abs(np.corrcoef(weights.ravel(), other.ravel())[0, 1]) < 0.01


def test_daily_progress_agrees_with_a_bootstrap_of_the_window(spark, sf001, scratch):
    rows = dl.experiment_daily_progress(spark, sf001, work_dir=scratch).orderBy("date").collect()
    assert [str(r["date"]) for r in rows] == [f"2023-01-0{d}" for d in range(1, 8)]
    for r in (rows[0], rows[3], rows[6]):
        pooled = {p[ej.ARM]: p["ctr"] for p in ej.global_ctr(spark, sf001, ej.START, r["date"]).collect()}
        assert (r["ctr_a"], r["ctr_b"], r["diff"]) == pytest.approx((pooled[1], pooled[2], pooled[1] - pooled[2]))
        want = ej.bootstrap_ctr_interval(spark, sf001, ej.START, r["date"]).first()
        width = want["hi"] - want["lo"]
        assert (r["lo"], r["hi"]) == pytest.approx((want["lo"], want["hi"]), abs=0.15 * width)
        assert r["share_positive"] == pytest.approx(want["share_positive"], abs=0.08)


def test_daily_progress_keeps_dates_without_events(spark, sf001, scratch):
    rows = dl.experiment_daily_progress(spark, sf001, "2030-01-01", "2030-01-02", n_replicates=10, work_dir=scratch).collect()
    assert len(rows) == 2 and all(v is None for r in rows for v in r[1:])
