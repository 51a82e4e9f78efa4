"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from feedlens.operators import audience as au
from feedlens.operators import experiments as ex
from feedlens.operators import kpis
from feedlens.operators import monitoring as mon
from feedlens.operators.two_sample import mann_whitney
from feedlens.sources import read_feed, read_messages
from tests.helpers import rows_of


def test_operators_survive_repartition(spark, sf001):
    feed, msgs = read_feed(spark, sf001), read_messages(spark, sf001)
    feed_r, msgs_r = feed.repartition(13, "time"), msgs.repartition(3)
    cases = [
        lambda f, m: ex.bucket_metrics(ex.user_ctr(f, "2023-01-01", "2023-01-07", [1, 2])),
        lambda f, m: mann_whitney(ex.user_ctr(f, "2023-01-01", "2023-01-07"), "ctr", "exp_group", 1, 2),
        lambda f, m: au.dau_by_segment(f, m, "2023-02-15 11:00"),
        lambda f, m: kpis.app_kpis(f, m, "2023-02-08", "2023-02-14"),
        lambda f, m: mon.iqr_bands(mon.intraday_series(f, m, "2023-02-14 12:00"), 5, 3),
    ]
    for case in cases:
        assert rows_of(case(feed, msgs)) == rows_of(case(feed_r, msgs_r))
