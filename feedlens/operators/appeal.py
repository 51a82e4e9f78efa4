"""How much more a post is liked than its readers usually like.

A post's likes depend on who saw it, and a reader's likes on what they saw.  Every user
has a generosity and every post an appeal, such that likes are expected in proportion to
their product: a factor is ``(likes + k) / (rate * seen + k)``, where ``seen`` adds up the other
side's factors over the views, ``rate`` is all likes per view and ``k`` the smoothing.  The
factors are found by turns, users from posts and posts from users, until they stand still.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.sinks import fresh_work_dir
from feedlens.sources.tables import LIKE, VIEW

SMOOTHING = 5.0
#: Largest relative change of an appeal in the last turn.
TOLERANCE = 1e-8
MAX_TURNS = 200
#: Parts that the readers of a post are dealt into, as some posts are read by nearly all users.
PARTS = 16


def _turn(pairs: DataFrame, known: DataFrame, known_keys: list[str], wanted_id: str, rate: float) -> DataFrame:
    """New factors of one side from those of the other: wanted_id, likes, seen, factor."""
    # Merged, not broadcast: each turn would send all factors through the driver.  Pairs without
    # a known factor still hold own likes.
    seen = F.coalesce(F.sum(F.col("views") * F.col("factor")), F.lit(0.0))
    return pairs.join(known.hint("merge"), known_keys, "left").groupBy(wanted_id).agg(
        F.sum("likes").alias("likes"), seen.alias("seen")
    ).where(F.col(wanted_id).isNotNull()).withColumn("factor", (F.col("likes") + SMOOTHING) / (rate * F.col("seen") + SMOOTHING))


def post_appeal(feed: DataFrame) -> DataFrame:
    """One row per viewed or liked post: post_id, views, likes, appeal.

    1 is the appeal of a post liked as much as its readers usually like; it is NULL for all
    posts if nothing was viewed.
    """
    spark = feed.sparkSession
    folder = fresh_work_dir(spark, "appeal")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # Tables, as checkpoints keep the size estimates of all joins before them, which multiply turn by turn.
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    counts = stored(
        feed.where(F.col("action").isin(VIEW, LIKE)).groupBy("user_id", "post_id")
        .agg(F.count_if(F.col("action") == VIEW).alias("views"), F.count_if(F.col("action") == LIKE).alias("likes")), "counts")
    totals = [F.sum("views").alias("views"), F.sum("likes").alias("likes")]
    posts = stored(counts.groupBy("post_id").agg(*totals), "posts")
    all_views, all_likes = posts.agg(*totals).first()
    if not all_views:
        return posts.withColumn("appeal", F.lit(None).cast("double"))
    # Every turn joins the pairs by post and by user, so they are kept dealt out and sorted both ways.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("int").alias("part")
    by_post = counts.select("*", part).repartition(n, "post_id", "part").sortWithinPartitions("post_id", "part").persist()
    by_user = counts.repartition(n, "user_id").sortWithinPartitions("user_id").persist()
    try:
        appeal = _settled(by_post, by_user, posts, all_likes / all_views, stored)
    finally:
        by_post.unpersist()
        by_user.unpersist()
    unviewed = (F.col("likes") + SMOOTHING) / SMOOTHING
    return posts.join(appeal.select("post_id", "factor"), "post_id", "left").select(
        "post_id", "views", "likes", F.coalesce("factor", unviewed).alias("appeal"))


def _settled(by_post: DataFrame, by_user: DataFrame, posts: DataFrame, rate: float,
             stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Factors of all posts once they stand still."""
    # Only those with views take part in the equations; the factors of others are multiplied by no views.
    totals = [F.sum(F.when(F.col("seen") > 0, x)).alias(name)
              for name, x in (("sum", F.col("factor")), ("own", F.col("likes") + SMOOTHING))]
    appeal = posts.select("post_id", F.lit(1.0).alias("factor"))
    for turn in range(MAX_TURNS):
        parts = appeal.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        generosity = stored(_turn(by_post, parts, ["post_id", "part"], "user_id", rate), f"generosity-{turn}")
        old = appeal.select("post_id", F.col("factor").alias("old"))
        found = _turn(by_user, generosity.select("user_id", "factor"), ["user_id"], "post_id", rate)
        appeal = stored(found.join(old.hint("merge"), "post_id"), f"appeal-{turn}")
        change = F.max(F.when(F.col("seen") > 0, F.abs(F.col("factor") / F.col("old") - 1)))
        a = appeal.agg(*totals, change.alias("change")).first()
        if (a["change"] or 0.0) < TOLERANCE:
            return appeal
        # Only the smoothing tells how to share a common factor between users and posts, which
        # takes many turns to settle; the best share for the factors at hand has a closed form.
        g = generosity.agg(*totals).first()
        gap = g["own"] - a["own"]
        share = (gap + (gap * gap + 4 * SMOOTHING * SMOOTHING * g["sum"] * a["sum"]) ** 0.5) / (2 * SMOOTHING * g["sum"])
        appeal = appeal.select("post_id", (F.col("factor") / share).alias("factor"))
    raise RuntimeError(f"appeals still change by {a['change']} after {MAX_TURNS} turns")
