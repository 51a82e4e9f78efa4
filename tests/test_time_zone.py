"""Results are the same whatever the session time zone: dates and buckets are UTC."""

from __future__ import annotations

import pytest

from feedlens.plans import metric_jobs as mj
from feedlens.plans import monitoring_jobs as oj
from feedlens.plans import report_jobs as rj
from tests.helpers import rows_of

JOBS = [mj.feed_kpis_week, mj.audience_flow, oj.feed_intraday, oj.latest_anomaly_status, rj.app_daily_report]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_session_zone(spark, sf001, job):
    utc = rows_of(job(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows_of(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
