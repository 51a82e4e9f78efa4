"""Plan shape: pushed-down filters, pruned scans, no Python in the hot path, no cartesian products."""

from __future__ import annotations

import pytest

from feedlens.plans import experiment_jobs as ej
from feedlens.plans import metric_jobs as mj
from feedlens.plans import monitoring_jobs as oj
from feedlens.plans import report_jobs as rj

JOBS = {
    "user_ctr": ej.user_ctr,
    "welch_ctr_test": ej.welch_ctr_test,
    "mann_whitney_ctr": ej.mann_whitney_ctr,
    "smoothed_ctr_test": ej.smoothed_ctr_test,
    "bucket_ctr": ej.bucket_ctr,
    "linearized_ctr_comparison": ej.linearized_ctr_comparison,
    "ctr_histogram_by_arm": ej.ctr_histogram_by_arm,
    "bootstrap_difference_histogram": ej.bootstrap_difference_histogram,
    "bucket_mann_whitney": ej.bucket_mann_whitney,
    "poisson_bootstrap_ctr": ej.poisson_bootstrap_ctr,
    "ctr_experiment_report": ej.ctr_experiment_report,
    "arm_assignment_mismatch": ej.arm_assignment_mismatch,
    "feed_kpis_week": mj.feed_kpis_week,
    "app_kpis": mj.app_kpis,
    "dau_by_segment": mj.dau_by_segment,
    "audience_flow": mj.audience_flow,
    "cross_service_adoption": mj.cross_service_adoption,
    "feed_row_quality": mj.feed_row_quality,
    "feed_intraday_filled": oj.feed_intraday_filled,
    "alert_context": oj.alert_context,
    "alert_history": oj.alert_history,
    "app_daily_report": rj.app_daily_report,
}

WINDOWED = {"user_ctr", "welch_ctr_test", "feed_kpis_week", "app_kpis", "feed_intraday_filled"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf001):
    return {name: plan_text(job(spark, sf001)) for name, job in JOBS.items()}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_product_or_row_python(plans, name):
    plan = plans[name]
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in ("poisson_bootstrap_ctr", "bootstrap_difference_histogram"):
        assert "MapInPandas" not in plan and "PythonMapInArrow" not in plan


@pytest.mark.parametrize("name", sorted(WINDOWED))
def test_time_window_reaches_the_scan(plans, name):
    plan = plans[name]
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "LessThan(time," in plan


def test_scans_read_only_needed_columns(plans):
    assert "post_id" not in plans["welch_ctr_test"]
    assert "source" not in plans["feed_kpis_week"]


def test_heavy_keys_are_pre_aggregated(plans):
    # Per-user rollups combine map-side before the exchange.
    for name in ("user_ctr", "feed_kpis_week", "arm_assignment_mismatch"):
        assert "partial_count" in plans[name]
