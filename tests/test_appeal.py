"""Appeal of posts against a direct solution."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from feedlens.operators import appeal as ap
from feedlens.operators.appeal import post_appeal
from feedlens.sources.tables import FEED_SCHEMA

T = dt.datetime(2023, 2, 13, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    return spark.createDataFrame([(u, p, a, T, "iOS", None, 1) for u, p, a in rows], FEED_SCHEMA)


def test_known_case(spark):
    rows = [(1, p, "view") for p in (1, 2) for _ in range(10)] + [(1, 2, "like")] * 4
    got = {r.post_id: (r.views, r.likes, round(r.appeal, 4)) for r in post_appeal(feed(spark, rows)).collect()}
    assert got == {1: (10, 0, 0.7143), 2: (10, 4, 1.2857)}


def test_equations_hold(spark):
    rng = random.Random(4)
    rows = []
    for user in range(12):
        for _ in range(rng.choice([3, 30, 400])):
            # Two groups of posts that hardly share readers.
            post = rng.randrange(8) + (8 if user % 2 else 0) if rng.random() < 0.99 else rng.randrange(16)
            rows.append((user, post, "view"))
            if rng.random() < 0.05 * (1 + user % 4) * (1 + post % 3):
                rows.append((user, post, "like"))
    # Likes without a view, and actions that do not count.
    rows += [(90, 50, "like"), (90, 3, "like"), (91, 51, "View"), (91, 3, None)]
    views, likes = np.zeros((92, 52)), np.zeros((92, 52))
    for user, post, action in rows:
        views[user, post] += action == "view"
        likes[user, post] += action == "like"
    rate = likes.sum() / views.sum()
    got = {r.post_id: r.appeal for r in post_appeal(feed(spark, rows)).collect()}
    assert set(got) == set(range(16)) | {50}
    a = np.array([got.get(p, 1.0) for p in range(52)])
    g = (likes.sum(1) + 5) / (rate * (views @ a) + 5)
    want = (likes.sum(0) + 5) / (rate * (views.T @ g) + 5)
    for post, appeal in got.items():
        assert appeal == pytest.approx(want[post], rel=1e-6)
    # Iterating from the result for long does not move it.
    b = a.copy()
    for _ in range(20000):
        b = (likes.sum(0) + 5) / (rate * (views.T @ ((likes.sum(1) + 5) / (rate * (views @ b) + 5))) + 5)
    assert max(abs(b[p] / got[p] - 1) for p in got) < 1e-5


def test_nothing_viewed(spark):
    assert [tuple(r) for r in post_appeal(feed(spark, [(1, 7, "like")])).collect()] == [(7, 0, 1, None)]
    assert post_appeal(feed(spark, [])).count() == 0


def test_rows_without_user_or_post(spark):
    """Their likes count for the side that is known, their views for nobody's factor."""
    rows = [(1, p, "view") for p in (1, 2) for _ in range(10)] + [(1, 2, "like")] * 4
    rows += [(1, None, "view"), (1, None, "like"), (None, 1, "view"), (None, 1, "like"), (None, 3, "view")]
    got = {r.post_id: r.appeal for r in post_appeal(feed(spark, rows)).collect()}
    rate, g = 6 / 23, 1.0
    for _ in range(20000):
        a = {1: 6 / (rate * 10 * g + 5), 2: 9 / (rate * 10 * g + 5)}
        g = 10 / (rate * 10 * (a[1] + a[2]) + 5)
    assert got == pytest.approx(a | {3: 1.0, None: 1.2}, rel=1e-6)


def test_turns_send_no_factors_through_the_driver(spark, monkeypatch):
    plans, turn = [], ap._turn

    def planned(*args):
        found = turn(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(ap, "_turn", planned)
    post_appeal(feed(spark, [(u, p, a) for u in range(4) for p in range(3) for a in ("view", "like")[:1 + u % 2]])).collect()
    assert len(plans) > 1 and not [p for p in plans if "Broadcast" in p]
