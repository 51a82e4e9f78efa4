"""The chance that a recently active user stays away next week, learned from earlier weeks.

Users are described by a few small whole numbers, so all users of the past weeks fit into
a table of a few thousand distinct patterns with counts.  The model learns from that table:
no user is left out, and its size does not grow with the number of users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.two_sample import mann_whitney

WINDOW, AHEAD = 28, 7
FEATURES = ["last", "days", "days_week", "weeks"]


def activity(days: DataFrame, cut: dt.date) -> DataFrame:
    """Users active in the four weeks before ``cut``, and whether they stayed ``away`` in the week from it on.

    ``days`` has one row per user and active date.  ``last`` and ``weeks`` say how long ago the
    user was last and first active, ``days`` and ``days_week`` on how many dates in all and in the last week.
    """
    ago = F.datediff(F.lit(cut), "date")
    past = ago > 0
    return (
        days.where(ago.between(1 - AHEAD, WINDOW)).groupBy("user_id")
        .agg(F.max(F.when(past, F.col("date"))).alias("last_date"), F.min(F.when(past, ago)).alias("last"),
             F.count_if(past).alias("days"), F.count_if(past & (ago <= 7)).alias("days_week"),
             F.ceil(F.max(ago) / 7).alias("weeks"), (F.count_if(~past) == 0).cast("int").alias("away"))
        .where("days > 0")
    )


def learn(days: DataFrame, cuts: list[dt.date], seed: int) -> Model | float:
    """A model of ``away`` from the weeks after ``cuts``, or their smoothed share if only one outcome occurred."""
    examples = None
    for cut in cuts:
        one = activity(days, cut).select(*FEATURES, "away")
        examples = one if examples is None else examples.unionByName(one)
    # In one order, so that the same seed gives the same model.
    patterns = examples.groupBy(*FEATURES, "away").agg(F.count(F.lit(1)).cast("double").alias("users"))
    patterns = patterns.coalesce(1).sortWithinPartitions(*FEATURES, "away").checkpoint()
    away, users = patterns.agg(F.sum(F.col("away") * F.col("users")), F.sum("users")).first()
    if not users or away in (0, users):
        return ((away or 0) + 1) / ((users or 0) + 2)
    trees = GBTClassifier(featuresCol="_features", labelCol="away", weightCol="users", seed=seed, maxDepth=4, maxIter=20, stepSize=0.2)
    return trees.fit(_assembled(patterns))


def _assembled(users: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(users)


def with_risk(users: DataFrame, model: Model | float) -> DataFrame:
    """Add ``risk``, the chance to stay away, to the rows of :func:`activity`."""
    if isinstance(model, float):
        return users.withColumn("risk", F.lit(model))
    scored = model.transform(_assembled(users))
    return scored.select(*users.columns, vector_to_array("probability")[1].alias("risk"))


def quality(scored: DataFrame) -> DataFrame:
    """One row: users, share_away, squared_error, and the area under the ROC curve by risk (auc) and by last date (auc_last)."""
    n = F.col("n_a").cast("double") * F.col("n_b")
    areas = [mann_whitney(scored, c, "away", 1, 0).select(F.try_divide("u", n)).scalar() for c in ("risk", "last")]
    return scored.agg(
        F.count(F.lit(1)).alias("users"), F.avg("away").alias("share_away"),
        F.avg((F.col("risk") - F.col("away")) ** 2).alias("squared_error"),
    ).select("*", areas[0].alias("auc"), areas[1].alias("auc_last"))
