"""One-row digests of yesterday's KPIs with a readable text line for delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.formatting import percent_text
from feedlens.functions.time import date_lit


def feed_digest(kpis_day: DataFrame) -> DataFrame:
    """date, dau, views, likes, ctr, ctr_text and a text line, from one day of feed KPIs."""
    ctr_text = percent_text(F.col("ctr"))
    text = F.format_string(
        "Feed report for %s: DAU %d, views %d, likes %d, CTR %s",
        F.date_format("date", "yyyy-MM-dd"), F.col("dau"), F.col("views"), F.col("likes"),
        F.coalesce(ctr_text, F.lit("n/a")),
    )
    return kpis_day.select(
        "date", "dau", "views", "likes", "ctr", ctr_text.alias("ctr_text"), text.alias("text")
    )


def app_digest(app_kpis: DataFrame, day) -> DataFrame:
    """The app KPI row of ``day`` (chosen by date, not position) with a text line."""
    ctr_text = percent_text(F.col("ctr"))
    text = F.format_string(
        "App report for %s: likes %d, views %d, CTR %s, messages sent %d",
        F.date_format("date", "yyyy-MM-dd"), F.col("likes"), F.col("views"),
        F.coalesce(ctr_text, F.lit("n/a")), F.col("messages_sent"),
    )
    return app_kpis.filter(F.col("date") == date_lit(day)).select(
        "date", "likes", "views", "ctr", ctr_text.alias("ctr_text"), "messages_sent", text.alias("text")
    )
