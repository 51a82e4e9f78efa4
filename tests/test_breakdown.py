"""The split of alerting metrics by profile group."""

from __future__ import annotations

import os

import pytest

from feedlens.plans import monitoring_jobs as oj
from tests.conftest import duck
from tests.helpers import duck_rows, rows_of


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("as_of", [oj.BREAKDOWN_AS_OF, "2023-02-14 03:30", "2023-02-13 12:00", "2023-02-14 00:10"])
def test_equals_reference_and_adds_up(spark, data_root, name, as_of):
    tables = os.path.join(data_root, name)
    got = oj.alert_breakdown(spark, tables, as_of)
    rows = got.collect()
    assert (got.columns, rows_of(got)) == duck_rows(duck(tables), oj.alert_breakdown_sql(as_of))
    totals = {}
    for r in rows:
        key = r["service"], r["slice"], r["metric"], r["attribute"]
        totals[key] = totals.get(key, 0) + r["value"]
    alerts = {(r["service"], r["slice"], r["metric"]): r["value"]
              for r in oj.metric_alert_run(spark, tables, as_of).collect() if r["metric"] != "ctr"}
    assert {key[:3] for key in totals} == set(alerts)
    assert all(total == alerts[key[:3]] for key, total in totals.items())


def test_the_burst_of_likes_is_explained(spark, sf001):
    alerts = {(r["service"], r["slice"], r["metric"]) for r in oj.alert_breakdown(spark, sf001).collect()}
    assert ("feed", "iOS", "likes") in alerts
