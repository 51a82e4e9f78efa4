"""Every job that has reference SQL must return exactly what DuckDB returns.

Run on the sf0.01 tables and on a copy with NULLs, repeated rows and repeated
keys.  Doubles are compared to 6 decimals.
"""

from __future__ import annotations

import pytest

from feedlens.plans import experiment_jobs as ej
from feedlens.plans import metric_jobs as mj
from feedlens.plans import monitoring_jobs as oj
from feedlens.plans import report_jobs as rj
from feedlens.streaming import jobs as sj
from tests.conftest import duck
from tests.helpers import duck_rows, rows_of

CHECKS = {
    "user_ctr": (ej.user_ctr, ej.USER_CTR_SQL),
    "arm_sizes": (ej.arm_sizes, ej.ARM_SIZES_SQL),
    "global_ctr": (ej.global_ctr, ej.GLOBAL_CTR_SQL),
    "welch_ctr_test": (ej.welch_ctr_test, ej.WELCH_CTR_TEST_SQL),
    "mann_whitney_ctr": (ej.mann_whitney_ctr, ej.MANN_WHITNEY_CTR_SQL),
    "smoothed_ctr": (ej.smoothed_ctr, ej.SMOOTHED_CTR_SQL),
    "smoothed_ctr_test": (ej.smoothed_ctr_test, ej.SMOOTHED_CTR_TEST_SQL),
    "linearized_likes": (ej.linearized_likes, ej.LINEARIZED_LIKES_SQL),
    "welch_ctr_all_pairs": (ej.welch_ctr_all_pairs, ej.WELCH_CTR_ALL_PAIRS_SQL),
    "linearized_ctr_comparison": (ej.linearized_ctr_comparison, ej.LINEARIZED_CTR_COMPARISON_SQL),
    "cuped_ctr_comparison": (ej.cuped_ctr_comparison, ej.CUPED_CTR_COMPARISON_SQL),
    "ctr_influential_users": (ej.ctr_influential_users, ej.CTR_INFLUENTIAL_USERS_SQL),
    "app_sessions": (mj.app_sessions, mj.APP_SESSIONS_SQL),
    "arm_overlap_users": (ej.arm_overlap_users, ej.ARM_OVERLAP_USERS_SQL),
    "assigned_arm_sizes": (ej.assigned_arm_sizes, ej.ASSIGNED_ARM_SIZES_SQL),
    "arm_assignment_mismatch": (ej.arm_assignment_mismatch, ej.ARM_ASSIGNMENT_MISMATCH_SQL),
    "feed_kpis_day": (mj.feed_kpis_day, mj.FEED_KPIS_DAY_SQL),
    "feed_kpis_week": (mj.feed_kpis_week, mj.FEED_KPIS_WEEK_SQL),
    "feed_kpis_history": (mj.feed_kpis_history, mj.FEED_KPIS_HISTORY_SQL),
    "feed_engagement": (mj.feed_engagement, mj.FEED_ENGAGEMENT_SQL),
    "message_engagement": (mj.message_engagement, mj.MESSAGE_ENGAGEMENT_SQL),
    "app_kpis": (mj.app_kpis, mj.APP_KPIS_SQL),
    "app_kpis_full": (mj.app_kpis_full, mj.APP_KPIS_FULL_SQL),
    "service_segments": (mj.service_segments, mj.SERVICE_SEGMENTS_SQL),
    "user_days": (mj.user_days, mj.USER_DAYS_SQL),
    "dau_by_segment": (mj.dau_by_segment, mj.DAU_BY_SEGMENT_SQL),
    "daily_retention": (mj.daily_retention, mj.DAILY_RETENTION_SQL),
    "audience_flow": (mj.audience_flow, mj.AUDIENCE_FLOW_SQL),
    "audience_flow_filled": (mj.audience_flow_filled, mj.AUDIENCE_FLOW_FILLED_SQL),
    "first_seen_feed": (mj.first_seen_feed, mj.FIRST_SEEN_FEED_SQL),
    "first_seen_message": (mj.first_seen_message, mj.FIRST_SEEN_MESSAGE_SQL),
    "cross_service_adoption": (mj.cross_service_adoption, mj.CROSS_SERVICE_ADOPTION_SQL),
    "cross_service_adoption_asymmetric": (
        mj.cross_service_adoption_asymmetric, mj.CROSS_SERVICE_ADOPTION_ASYMMETRIC_SQL),
    "feed_row_quality": (mj.feed_row_quality, mj.FEED_ROW_QUALITY_SQL),
    "message_row_quality": (mj.message_row_quality, mj.MESSAGE_ROW_QUALITY_SQL),
    "feed_intraday": (oj.feed_intraday, oj.FEED_INTRADAY_SQL),
    "message_intraday": (oj.message_intraday, oj.MESSAGE_INTRADAY_SQL),
    "feed_intraday_filled": (oj.feed_intraday_filled, oj.FEED_INTRADAY_FILLED_SQL),
    "intraday_series": (oj.intraday_series, oj.INTRADAY_SERIES_SQL),
    "iqr_bands_centered": (oj.iqr_bands_centered, oj.IQR_BANDS_CENTERED_SQL),
    "iqr_bands_trailing": (oj.iqr_bands_trailing, oj.IQR_BANDS_TRAILING_SQL),
    "latest_anomaly_status": (oj.latest_anomaly_status, oj.LATEST_ANOMALY_STATUS_SQL),
    "metric_alerts_gap_filled": (oj.metric_alerts_gap_filled, oj.METRIC_ALERTS_GAP_FILLED_SQL),
    "alert_context": (oj.alert_context, oj.ALERT_CONTEXT_SQL),
    "alert_history": (oj.alert_history, oj.ALERT_HISTORY_SQL),
    "alert_band_tuning": (oj.alert_band_tuning, oj.ALERT_BAND_TUNING_SQL),
    "feed_daily_report": (rj.feed_daily_report, rj.FEED_DAILY_REPORT_SQL),
    "app_daily_report": (rj.app_daily_report, rj.APP_DAILY_REPORT_SQL),
    "intraday_bucket_merge": (sj.intraday_bucket_merge, sj.INTRADAY_BUCKET_MERGE_SQL),
    "retention_cohorts": (mj.retention_cohorts, mj.RETENTION_COHORTS_SQL),
    "stream_feed_intraday": (sj.stream_feed_intraday, sj.STREAM_FEED_INTRADAY_SQL),
    "stream_message_intraday": (sj.stream_message_intraday, sj.STREAM_MESSAGE_INTRADAY_SQL),
    "stream_metric_alerts": (sj.stream_metric_alerts, sj.STREAM_METRIC_ALERTS_SQL),
    "ctr_histogram_by_arm": (ej.ctr_histogram_by_arm, ej.CTR_HISTOGRAM_BY_ARM_SQL),
    "aa_ctr_histogram": (ej.aa_ctr_histogram, ej.AA_CTR_HISTOGRAM_SQL),
    "smoothed_ctr_histogram": (ej.smoothed_ctr_histogram, ej.SMOOTHED_CTR_HISTOGRAM_SQL),
    "linearized_likes_histogram": (ej.linearized_likes_histogram, ej.LINEARIZED_LIKES_HISTOGRAM_SQL),
    "sample_ratio_mismatch": (ej.sample_ratio_mismatch, ej.SAMPLE_RATIO_MISMATCH_SQL),
    "feed_digest": (mj.feed_digest, mj.FEED_DIGEST_SQL),
    "app_digest": (mj.app_digest, mj.APP_DIGEST_SQL),
    "metric_alert_run": (oj.metric_alert_run, oj.METRIC_ALERT_RUN_SQL),
    "app_report_backfill": (rj.app_report_backfill, rj.APP_REPORT_BACKFILL_SQL),
    "bucket_ctr": (ej.bucket_ctr, ej.BUCKET_CTR_SQL),
    "bucket_welch_test": (ej.bucket_welch_test, ej.BUCKET_WELCH_TEST_SQL),
    "bucket_mann_whitney": (ej.bucket_mann_whitney, ej.BUCKET_MANN_WHITNEY_SQL),
    "ctr_experiment_report": (ej.ctr_experiment_report, ej.CTR_EXPERIMENT_REPORT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_reference_sql(spark, tables_dir, name):
    job, sql = CHECKS[name]
    df = job(spark, tables_dir)
    cols, want = duck_rows(duck(tables_dir), sql)
    assert df.columns == cols
    assert rows_of(df) == want
