"""Jobs over tables that a catalog names."""

from __future__ import annotations

import uuid

from feedlens.plans import experiment_jobs as ej
from feedlens.plans import monitoring_jobs as oj
from feedlens.streaming import jobs as sj
from tests.helpers import rows_of


def test_jobs_take_a_catalog_schema_in_place_of_a_folder(spark, sf001, scratch):
    schema = f"app_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{scratch}/{schema}'")
    for name in ("feed_actions", "message_actions"):
        # One file, as the order of its rows counts.
        spark.read.parquet(f"{sf001}/{name}.parquet").coalesce(1).write.saveAsTable(f"{schema}.{name}")
    for job in (ej.user_ctr, oj.alert_corrections, sj.stream_message_intraday):
        assert rows_of(job(spark, f"catalog:{schema}")) == rows_of(job(spark, sf001))
