"""Identities that must hold on real tables, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.operators import audience as au
from feedlens.operators import experiments as ex
from feedlens.operators.two_sample import mann_whitney
from feedlens.sources import read_feed, read_messages


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_feed(spark, sf001), read_messages(spark, sf001)


def test_flow_identities(tables):
    feed, msgs = tables
    as_of = "2023-02-15 11:00"
    flow = {r.date: r for r in au.audience_flow(feed, msgs, as_of).collect()}
    daily = {r.date: r.dau for r in au.daily_retention(feed, msgs, "2023-02-07", "2023-02-14").collect()}
    for d, r in flow.items():
        assert r.new + r.retain == daily[d]
        assert r.gone <= 0
        prev = max((x for x in daily if x < d), default=None)
        assert r.retain - r.gone == (daily[prev] if prev is not None else 0)


def test_rank_sum_law_and_linearized_control_sum(tables):
    feed, _ = tables
    u = ex.user_ctr(feed, "2023-01-01", "2023-01-07")
    ab = mann_whitney(u, "ctr", "exp_group", 1, 2).first()
    ba = mann_whitney(u, "ctr", "exp_group", 2, 1).first()
    assert ab.u + ba.u == pytest.approx(ab.n_a * ab.n_b)
    lin = ex.linearize(u, 0, 3)
    total = lin.filter("exp_group = 0").agg(F.sum("linearized_likes")).first()[0]
    assert total == pytest.approx(0.0, abs=1e-6)
