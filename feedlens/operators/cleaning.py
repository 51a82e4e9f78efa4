"""Clean feed events: one spelling per value, one row per event, unusable rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.time import utc_date
from feedlens.sources.tables import LIKE, PLATFORMS, VIEW


def _canonical(col: str, values) -> Column:
    """The value that ``col`` spells, whatever its case and outer spaces; otherwise NULL."""
    plain = F.lower(F.btrim(F.col(col)))
    return F.coalesce(*[F.when(plain == v.lower(), F.lit(v)) for v in values])


def clean_feed_events(feed: DataFrame) -> DataFrame:
    """One row per distinct usable event, with the UTC ``date`` of its time first.

    Rows that are equal in every column once spellings are unified are one event
    that was sent more than once.  Rows without a known action are left out; see
    :func:`quarantined_feed_events`.
    """
    unified = feed.withColumns({"action": _canonical("action", (VIEW, LIKE)), "os": _canonical("os", PLATFORMS)})
    return unified.where("action IS NOT NULL").select(
        utc_date("time").alias("date"), "user_id", "post_id", "action", "time", "os", "source", "exp_group").distinct()


def quarantined_feed_events(feed: DataFrame) -> DataFrame:
    """Feed rows, unchanged, whose action is neither a view nor a like."""
    return feed.where(_canonical("action", (VIEW, LIKE)).isNull())
