"""Simulated power against an independent simulation in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from feedlens.operators.power import experiment_power
from feedlens.plans import experiment_jobs as ej
from tests.helpers import rows_of

SCHEMA = "exp_group int, user_id long, views long, likes long, ctr double"


def simulated(likes, views, n, lift, method, iterations=4000, seed=11):
    """Share of rejections at the normal 5% bound, for samples large enough for it."""
    rng = np.random.default_rng(seed)
    a, b = (rng.integers(len(likes), size=(iterations, n)) for _ in range(2))
    la, va, lb, vb = likes[a], views[a], likes[b] * (1 + lift), views[b]
    if method == "ctr":
        x, y = la / va, lb / vb
    else:
        pooled = (la.sum(axis=1) / va.sum(axis=1))[:, None]
        x, y = la - pooled * va, lb - pooled * vb
    t = (x.mean(axis=1) - y.mean(axis=1)) / np.sqrt((x.var(axis=1, ddof=1) + y.var(axis=1, ddof=1)) / n)
    return (abs(t) >= 1.96).mean()


def test_power_of_the_given_tables(spark, sf001):
    got = {(r["users"], r["lift"], r["method"]): r["power"] for r in ej.experiment_power(spark, sf001).collect()}
    assert len(got) == 24
    pool = ej.units(spark, sf001, ej.AA_START, ej.AA_END, [2, 3]).where("ctr IS NOT NULL").toPandas()
    likes, views = pool["likes"].to_numpy(float), pool["views"].to_numpy(float)
    for (n, lift, method), power in got.items():
        assert power == pytest.approx(simulated(likes, views, n, lift, method), abs=0.03)


def test_one_seed_gives_one_result(spark, sf001):
    def run(seed):
        return rows_of(ej.experiment_power(spark, sf001, users=(20, 50), lifts=(0.0, 1.0), iterations=200, seed=seed), 12)

    assert run(1) == run(1) != run(2)


def test_equal_users_and_nobody(spark):
    # Equal users have no variance, so no test is defined, whatever the lift.
    same = spark.createDataFrame([(2, i, 30, 7, 7 / 30) for i in range(9)] + [(3, 99, 0, 5, None)], SCHEMA)
    rows = experiment_power(same, [10, 40], [0.0, 0.5], 50).collect()
    assert len(rows) == 8 and all(r["power"] == 0 for r in rows)
    with pytest.raises(ValueError, match="no users to draw from"):
        experiment_power(same.where("exp_group = 3"), [10], [0.1], 50)
