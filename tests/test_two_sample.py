"""Welch and Mann-Whitney tests: known answers, laws and calibration."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions.stats import normal_two_sided, student_t_two_sided
from feedlens.operators.two_sample import mann_whitney, welch_test


def samples(spark, a_vals, b_vals, a=1, b=2):
    rows = [(a, float(x)) for x in a_vals] + [(b, float(x)) for x in b_vals]
    return spark.createDataFrame(rows, "arm int, v double")


def test_welch_known_case(spark):
    r = welch_test(samples(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]), "v", "arm", 1, 2).first()
    assert (r.n_a, r.n_b) == (5, 5)
    assert r.t == pytest.approx(-1.897367, abs=1e-6)
    assert r.df == pytest.approx(5.882353, abs=1e-6)
    assert r.p == pytest.approx(0.107531, abs=1e-6)


def test_mann_whitney_known_case(spark):
    r = mann_whitney(samples(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]), "v", "arm", 1, 2).first()
    assert r.u == 5
    assert r.z == pytest.approx(1.471196, abs=1e-6)
    assert r.p == pytest.approx(0.141238, abs=1e-6)


def test_tail_probabilities(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (2.228139, 10.0)], "t double, df double")
    got = [r.p for r in df.select(student_t_two_sided(F.col("t"), F.col("df")).alias("p")).collect()]
    assert got == pytest.approx([0.5, 0.183503, 0.05], abs=1e-6)
    z = spark.createDataFrame([(1.959964,), (0.0,), (-1.0,)], "z double")
    got = [r.p for r in z.select(normal_two_sided(F.col("z")).alias("p")).collect()]
    assert got == pytest.approx([0.05, 1.0, 1.0], abs=1e-6)


def test_undefined_cases(spark):
    one = welch_test(samples(spark, [1.0], [2.0, 3.0]), "v", "arm", 1, 2).first()
    assert one.t is None and one.p is None and one.n_a == 1
    flat = welch_test(samples(spark, [3, 3, 3], [3, 3]), "v", "arm", 1, 2).first()
    assert flat.t is None and flat.df is None
    empty = welch_test(samples(spark, [], [1.0, 2.0]).filter("arm = 2"), "v", "arm", 1, 2).collect()
    assert len(empty) == 1 and empty[0].n_a == 0
    mw_empty = mann_whitney(samples(spark, [], [1.0, 2.0]).filter("arm = 2"), "v", "arm", 1, 2).first()
    assert mw_empty.u is None and mw_empty.p is None
    tied = mann_whitney(samples(spark, [4, 4], [4, 4, 4]), "v", "arm", 1, 2).first()
    assert tied.u == 3.0 and tied.z is None


def test_nulls_are_left_out(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (1, None), (1, 2.0), (1, 3.0), (2, 5.0), (2, None), (2, 7.0)], "arm int, v double"
    )
    r = welch_test(df, "v", "arm", 1, 2).first()
    assert (r.n_a, r.n_b) == (3, 2)


values = st.lists(st.integers(min_value=0, max_value=6), min_size=2, max_size=25)


@settings(max_examples=8, deadline=None)
@given(a=values, b=values)
def test_swapping_arms(spark, a, b):
    df = samples(spark, a, b)
    w1 = welch_test(df, "v", "arm", 1, 2).first()
    w2 = welch_test(df, "v", "arm", 2, 1).first()
    if w1.t is None:
        assert w2.t is None
    else:
        assert w2.t == pytest.approx(-w1.t)
        assert w2.p == pytest.approx(w1.p)
    m1 = mann_whitney(df, "v", "arm", 1, 2).first()
    m2 = mann_whitney(df, "v", "arm", 2, 1).first()
    assert m1.u + m2.u == pytest.approx(len(a) * len(b))
    if m1.p is not None:
        assert m2.p == pytest.approx(m1.p)


def _brute_u(a, b):
    return sum(sum(1.0 for y in b if y < x) + 0.5 * sum(1.0 for y in b if y == x) for x in a)


def test_rank_sum_ranges_match_brute_force(spark):
    rng = random.Random(5)
    a = [rng.choice([0.0, 0.1, 0.25, 0.5, 1.0]) + rng.random() * (rng.random() < 0.5) for _ in range(300)]
    b = [rng.choice([0.0, 0.1, 0.2, 0.5]) + rng.random() * (rng.random() < 0.3) for _ in range(250)]
    df = samples(spark, a, b).repartition(7)
    for ranges in (1, 3, 64):
        r = mann_whitney(df, "v", "arm", 1, 2, ranges=ranges).first()
        assert r.u == pytest.approx(_brute_u(a, b))


def test_grouped_tests_run_per_group(spark):
    rows = [(g, arm, float(x)) for g in (1, 2) for arm, xs in ((1, [1, 2, 3, 4, 5]), (2, [2, 4, 6, 8, 10])) for x in xs]
    df = spark.createDataFrame(rows, "g int, arm int, v double")
    got = welch_test(df, "v", "arm", 1, 2, ["g"]).orderBy("g").collect()
    assert [r.g for r in got] == [1, 2]
    assert all(r.p == pytest.approx(0.107531, abs=1e-6) for r in got)
    mw = mann_whitney(df, "v", "arm", 1, 2, ["g"]).collect()
    assert all(r.u == 5 for r in mw)


def test_identical_arms_reject_near_alpha(spark):
    rng = random.Random(11)
    rows = []
    for it in range(400):
        for arm in (1, 2):
            rows += [(it, arm, rng.gauss(0, 1)) for _ in range(20)]
    df = spark.createDataFrame(rows, "it int, arm int, v double")
    p = welch_test(df, "v", "arm", 1, 2, ["it"])
    rate = p.filter("p <= 0.05").count() / 400
    assert 0.02 <= rate <= 0.09
