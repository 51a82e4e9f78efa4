"""What live alert checks saw, rebuilt from the order in which events arrived.

Events that come in late change buckets that a live check has already judged, and the
bands of the buckets after them.  Each bucket is kept as a few increments, one for each
later bucket in which more of its events arrived.  Summing those that had arrived by a
check gives what the check saw.  Only checks that saw something unfinished are computed
again; all others gave the final verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.time import bucket_start
from feedlens.operators import monitoring as mon
from feedlens.sources.tables import LIKE, PLATFORMS, VIEW

#: Rows of a file whose order one task looks at together.
BLOCK_ROWS = 1 << 20
COUNTS = ["active_users", "likes", "views", "msg_sent"]
#: The messenger's series have no slice; an empty one lets them join.
PLACE = ["service", "slice"]
VERDICT = [*mon.SERIES_KEYS, "ts", "value", "low", "high", "status"]


def with_arrival(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``arrived``: the latest ``time`` of a row and all rows stored before it in its file.

    ``rows`` must be read straight from files.  Order is followed within blocks of rows,
    to which the latest time of the blocks before is added, so that no task orders a whole file.
    """
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    placed = placed.withColumn("_block", F.floor(F.col("_row") / block_rows))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = placed.groupBy("_file", "_block").agg(F.max("time").alias("_top")).select(
        "_file", "_block", F.max("_top").over(before).alias("_earlier"))
    so_far = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.join(earlier, ["_file", "_block"])
        .withColumn("arrived", F.greatest("_earlier", F.max("time").over(so_far)))
        .drop("_file", "_row", "_block", "_earlier")
    )


def bucket_increments(feed: DataFrame, messages: DataFrame, minutes: int = 15) -> DataFrame:
    """What arrived of each bucket ``ts`` during each bucket ``seen``: new active users, likes, views, messages.

    Both tables need ``arrived`` (see :func:`with_arrival`).
    """
    ts, seen = bucket_start("time", minutes).alias("ts"), bucket_start("arrived", minutes).alias("seen")
    likes, views = F.count_if(F.col("action") == LIKE), F.count_if(F.col("action") == VIEW)
    none = F.lit(0).cast("bigint")
    per_user = (
        feed.where(F.col("os").isin(*PLATFORMS))
        .groupBy(F.lit("feed").alias("service"), F.col("os").alias("slice"), ts, "user_id", seen)
        .agg(likes.alias("likes"), views.alias("views"), none.alias("msg_sent"))
        .unionByName(
            messages.groupBy(F.lit("messenger").alias("service"), F.lit("").alias("slice"), ts, "user_id", seen)
            .agg(none.alias("likes"), none.alias("views"), F.count(F.lit(1)).alias("msg_sent")))
    )
    # A user counts from the first of their rows that arrived.
    first = F.min("seen").over(Window.partitionBy(*PLACE, "ts", "user_id"))
    return per_user.withColumn("new", F.col("seen") == first).groupBy(*PLACE, "ts", "seen").agg(
        F.count_if("new").alias("active_users"), *[F.sum(c).alias(c) for c in COUNTS[1:]])


def _series(buckets: DataFrame, *extra: str) -> DataFrame:
    """Long form of bucket counts, one row per metric of the bucket's service."""
    metrics = {
        service: F.array(*[F.struct(F.lit(m).alias("metric"), value.cast("double").alias("value")) for m, value in values])
        for service, values in {
            "feed": [(m, F.col(m)) for m in ("active_users", "likes", "views")]
            + [("ctr", F.try_divide(F.col("likes"), F.col("views")))],
            "messenger": [(m, F.col(m)) for m in mon.MESSAGE_METRICS],
        }.items()
    }
    listed = F.when(F.col("service") == "feed", metrics["feed"]).otherwise(metrics["messenger"])
    return buckets.select(*PLACE, "ts", *extra, F.inline(listed))


def _verdicts(series: DataFrame, periods: int, width: float, *extra: str) -> DataFrame:
    bands = mon.iqr_bands(series, periods, width, mon.TRAILING, [*mon.SERIES_KEYS, *extra])
    slack = mon.BOUND_TOLERANCE
    return bands.select(
        "service", F.nullif(F.col("slice"), F.lit("")).alias("slice"), "metric", "ts", "value", "low", "high",
        mon.status_of(F.col("value"), F.col("low") - slack, F.col("high") + slack).alias("status"), *extra)


def final_verdicts(increments: DataFrame, periods: int, width: float) -> DataFrame:
    """The verdict of every bucket from all events."""
    return _verdicts(_series(increments.groupBy(*PLACE, "ts").agg(*[F.sum(c).alias(c) for c in COUNTS])), periods, width)


def unfinished_verdicts(increments: DataFrame, periods: int, width: float, minutes: int = 15) -> DataFrame:
    """Verdicts at the end of every bucket whose check saw less than all events that it depends on.

    Columns are those of a verdict; ``value`` and ``status`` are NULL where the bucket had no row yet.
    """
    reach = periods + periods // 2
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    in_order = Window.partitionBy(*PLACE).orderBy("ts")
    buckets = increments.groupBy(*PLACE, "ts").agg(F.min("seen").alias("first"), F.max("seen").alias("last")).withColumns(
        {"n": F.row_number().over(in_order), "settled": F.max("last").over(in_order.rowsBetween(-reach, 0))})
    # Buckets without any row at a check are skipped by its band, which then reaches further back.
    missing = (
        buckets.where(F.col("first") > F.col("ts") + step)
        .select(*PLACE, F.explode(F.sequence(F.col("ts") + step, F.col("first") - step, step)).alias("ts"))
        .groupBy(*PLACE, "ts").agg(F.count(F.lit(1)).alias("missing"))
    )
    checks = buckets.where(F.col("settled") > F.col("ts")).join(missing, [*PLACE, "ts"], "left")
    oldest = F.greatest(F.col("n") - reach - F.coalesce("missing", F.lit(0)), F.lit(1))
    needed = checks.select(*PLACE, F.col("ts").alias("check"), F.explode(F.sequence(oldest, F.col("n").cast("bigint"))).alias("n"))
    known = (
        needed.join(buckets.select(*PLACE, F.col("n").cast("bigint").alias("n"), "ts"), [*PLACE, "n"])
        .join(increments, [*PLACE, "ts"])
        .where(F.col("seen") <= F.col("check"))
        .groupBy(*PLACE, "check", "ts").agg(*[F.sum(c).alias(c) for c in COUNTS])
    )
    judged = _verdicts(_series(known, "check"), periods, width, "check").where(F.col("ts") == F.col("check")).drop("check")
    unseen = _series(checks.where(F.col("first") > F.col("ts")).select(*PLACE, "ts", *[F.lit(0).alias(c) for c in COUNTS]))
    nothing = F.lit(None)
    return judged.unionByName(unseen.select(
        "service", F.nullif(F.col("slice"), F.lit("")).alias("slice"), "metric", "ts",
        *[nothing.cast("double").alias(c) for c in ("value", "low", "high")], nothing.cast("string").alias("status")))


def live_and_final(live: DataFrame, final: DataFrame) -> DataFrame:
    """Every final verdict beside the live one; ``live`` has only those that may differ.

    Output: the series, ts, and the structs ``live`` and ``final`` of value, low, high and status.
    """
    parts = ["value", "low", "high", "status"]
    old = live.select(*[F.col(c).alias(f"_{c}") for c in (*mon.SERIES_KEYS, "ts")], F.struct(*parts).alias("_live"))
    same = F.lit(True)
    for c in (*mon.SERIES_KEYS, "ts"):
        same = same & (F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "slice" else F.col(c) == F.col(f"_{c}"))
    final = final.select(*mon.SERIES_KEYS, "ts", F.struct(*parts).alias("final"))
    return final.join(old, same, "left").select(
        *mon.SERIES_KEYS, "ts", F.coalesce("_live", "final").alias("live"), "final")
