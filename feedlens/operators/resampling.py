"""Resampling: the Poisson bootstrap and repeated A/A sampling.

Every draw is determined by the seed and the keys of what is drawn, never by
task order, so a rerun, a lost executor or a different partitioning gives the
same rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.time import date_lit, utc_date
from feedlens.operators.two_sample import welch_test
from feedlens.sources.tables import LIKE, VIEW

ARM = "exp_group"

_SUMS_SCHEMA = T.StructType(
    [
        T.StructField(ARM, T.IntegerType()),
        T.StructField("replicate", T.IntegerType()),
        T.StructField("_wl", T.LongType()),
        T.StructField("_wv", T.LongType()),
    ]
)


def _weighted_sums(n_replicates: int, seed: int):
    """Per task: Poisson weights for each profile, summed per (arm, replicate).

    A profile is the set of ``c`` users of one arm sharing the same likes and
    views.  Each user's Poisson(1) weight only enters the sums through the
    profile total, and a sum of ``c`` independent Poisson(1) draws is
    Poisson(c), so one Poisson(c) draw per profile and replicate gives exactly
    the bootstrap distribution of per-user weights.  The generator is seeded by
    (seed, arm, likes, views) alone.
    """

    def run(batches):
        acc: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for pdf in batches:
            arms = pdf[ARM].to_numpy()
            likes = pdf["likes"].to_numpy()
            views = pdf["views"].to_numpy()
            users = pdf["_users"].to_numpy()
            for arm, lk, vw, c in zip(arms, likes, views, users):
                rng = np.random.default_rng(
                    [int(seed) & 0x7FFFFFFFFFFFFFFF, int(arm) + 2**31, int(lk), int(vw)]
                )
                w = rng.poisson(float(c), size=n_replicates).astype(np.int64)
                sl, sv = acc.setdefault(
                    int(arm), (np.zeros(n_replicates, np.int64), np.zeros(n_replicates, np.int64))
                )
                if lk:
                    sl += w * int(lk)
                if vw:
                    sv += w * int(vw)
        for arm, (sl, sv) in acc.items():
            yield pd.DataFrame(
                {
                    ARM: np.full(n_replicates, arm, dtype=np.int32),
                    "replicate": np.arange(1, n_replicates + 1, dtype=np.int32),
                    "_wl": sl,
                    "_wv": sv,
                }
            )

    return run


def poisson_bootstrap(units: DataFrame, n_replicates: int = 2000, seed: int = 0) -> DataFrame:
    """Poisson bootstrap of each arm's pooled CTR.

    For every replicate each user gets an independent Poisson(1) weight, shared
    by likes and views; the replicate CTR is ``sum(w * likes) / sum(w * views)``.
    Output: exp_group, replicate (1..n), ctr (NULL when the weighted views are 0).

    Work grows with the number of distinct (arm, likes, views) profiles, not
    with users times replicates; each task pre-sums its profiles, so the
    shuffle carries at most arms x replicates rows per task.
    """
    profiles = (
        units.filter(F.col("likes").isNotNull() & F.col("views").isNotNull())
        .groupBy(ARM, "likes", "views")
        .agg(F.count(F.lit(1)).alias("_users"))
    )
    # Few bytes but much to compute: spread the profiles over all cores.
    profiles = profiles.repartition(units.sparkSession.sparkContext.defaultParallelism, ARM, "likes", "views")
    sums = profiles.mapInPandas(_weighted_sums(int(n_replicates), int(seed)), _SUMS_SCHEMA)
    return (
        sums.groupBy(ARM, "replicate")
        .agg(F.sum("_wl").alias("_wl"), F.sum("_wv").alias("_wv"))
        .select(ARM, "replicate", F.try_divide(F.col("_wl"), F.col("_wv")).alias("ctr"))
    )


def bootstrap_difference(replicates: DataFrame, a: int, b: int) -> DataFrame:
    """Replicate-wise ``ctr_a - ctr_b``; NULL when either side is NULL."""
    ra = replicates.filter(F.col(ARM) == a).select("replicate", F.col("ctr").alias("_a"))
    rb = replicates.filter(F.col(ARM) == b).select("replicate", F.col("ctr").alias("_b"))
    return ra.join(rb, "replicate", "full").select(
        "replicate", (F.col("_a") - F.col("_b")).alias("diff")
    )


def bootstrap_interval(differences: DataFrame, level: float = 0.95) -> DataFrame:
    """Percentile interval (linear interpolation) and share of positive differences."""
    tail = (1.0 - level) / 2.0
    d = F.col("diff")
    return differences.filter(d.isNotNull()).agg(
        F.percentile(d, F.lit(tail)).alias("lo"),
        F.percentile(d, F.lit(1.0 - tail)).alias("hi"),
        F.avg(F.when(d > 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("share_positive"),
    )


def _arm_sizes(pool: DataFrame) -> dict:
    return {r[ARM]: r["n"] for r in pool.groupBy(ARM).agg(F.count(F.lit(1)).alias("n")).collect()}


def aa_pvalues(units: DataFrame, a: int, b: int, k: int = 500, iterations: int = 10000,
               seed: int = 0, value: str = "ctr") -> DataFrame:
    """Welch p-values of repeated A/A comparisons of ``k`` users per arm.

    In each iteration ``k`` users with a non-NULL value are drawn from each arm
    without replacement, independently between arms and iterations, and Welch's
    test compares the two samples.  Each arm's users are numbered once and each
    sample draws ``k`` distinct numbers, so the work grows with users plus
    iterations times ``k``, and a seed draws the same users at every size of the
    cluster.  Raises ``ValueError`` when an arm has fewer than ``k`` users.
    Output: iteration, t, p.
    """
    pool = units.filter(F.col(value).isNotNull() & F.col(ARM).isin(a, b)).select(
        ARM, "user_id", F.col(value).alias("_x")
    )
    sizes = _arm_sizes(pool)
    for arm in (a, b):
        if sizes.get(arm, 0) < k:
            raise ValueError(
                f"arm {arm} has {sizes.get(arm, 0)} users with a defined {value}, "
                f"fewer than the sample size k={k}"
            )
    spark = units.sparkSession
    samples = (
        spark.range(1, int(iterations) + 1)
        .select(F.col("id").cast("int").alias("iteration"))
        .withColumn(ARM, F.explode(F.array(F.lit(int(a)), F.lit(int(b)))))
        .repartition(spark.sparkContext.defaultParallelism, "iteration")
        .mapInPandas(_draws(sizes, int(k), int(seed)), f"iteration int, {ARM} int, _idx bigint")
    )
    drawn = samples.join(dense_index(pool, seed), [ARM, "_idx"], "inner").select("iteration", ARM, "_x")
    tests = welch_test(drawn, "_x", ARM, a, b, group_cols=["iteration"])
    return tests.select(F.col("iteration").cast("int").alias("iteration"), "t", "p")


def draw(n: int, k: int, seed: int, iteration: int, arm: int) -> np.ndarray:
    """``k`` distinct numbers below ``n``, given by the seed and the sample's keys alone."""
    rng = np.random.default_rng([seed & 0x7FFFFFFFFFFFFFFF, iteration, arm + 2**31])
    return rng.choice(n, k, replace=False, shuffle=False)


def _draws(sizes: dict, k: int, seed: int):
    """Per (iteration, arm) row, one row for each number drawn; a few hundred samples at a time."""

    def run(batches):
        for pdf in batches:
            for at in range(0, len(pdf), 256):
                part = pdf.iloc[at:at + 256]
                idx = [draw(sizes[arm], k, seed, it, arm)
                       for it, arm in zip(part["iteration"].tolist(), part[ARM].tolist())]
                yield pd.DataFrame({
                    "iteration": np.repeat(part["iteration"].to_numpy(), k),
                    ARM: np.repeat(part[ARM].to_numpy(), k),
                    "_idx": np.concatenate(idx).astype(np.int64),
                })

    return run


def dense_index(pool: DataFrame, seed: int, ranges: int = 64) -> DataFrame:
    """Number each arm's users 0..n-1 in a seeded hash order, without one task per arm.

    Users are cut into hash ranges at approximate quantiles; a range's offset
    is the size of the ranges before it, plus the row number inside the range.
    The numbering is exact whatever the cut points.
    """
    keyed = pool.withColumn("_key", F.xxhash64(F.lit(int(seed)), F.lit(-1), F.col(ARM), F.col("user_id")))
    bounds = keyed.groupBy(ARM).agg(
        F.percentile_approx("_key", [i / ranges for i in range(1, ranges)], 10000).alias("_bounds")
    )
    # One row per arm: broadcast.
    ranged = keyed.join(F.broadcast(bounds), ARM, "inner").withColumn(
        "_r", F.size(F.filter("_bounds", lambda x: x < F.col("_key")))
    ).drop("_bounds")
    offsets = (
        ranged.groupBy(ARM, "_r").agg(F.count(F.lit(1)).alias("_c"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_c").over(Window.partitionBy(ARM).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .drop("_c")
    )
    within = Window.partitionBy(ARM, "_r").orderBy("_key", "user_id")
    return ranged.join(F.broadcast(offsets), [ARM, "_r"], "inner").select(
        ARM, "_x", (F.col("_off") + F.row_number().over(within) - 1).alias("_idx")
    )


def rejection_rate(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Share of non-NULL p-values at or below ``alpha``."""
    p = F.col("p")
    return pvalues.agg(
        F.count(p).alias("iterations"),
        F.count_if(p <= alpha).alias("rejected"),
    ).withColumn("rate", F.try_divide(F.col("rejected"), F.col("iterations")))


#: Chances that a Poisson(1) weight is at most 0, 1, 2, ...
_POISSON_CDF = np.cumsum(np.exp(-1.0) / np.cumprod(np.concatenate(([1.0], np.arange(1.0, 19.0)))))
DAILY_SUMS = f"{ARM} int, replicate int, likes bigint, views bigint, date date"


def user_weights(arms: np.ndarray, users: np.ndarray, n_replicates: int, seed: int) -> np.ndarray:
    """Poisson(1) weights, one row per user and one column per replicate.

    A weight depends on the seed, the arm, the user and the replicate alone, so a user
    keeps it from day to day.
    """

    def mix(x):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    step = np.uint64(0x9E3779B97F4A7C15)
    key = mix(mix(users.astype(np.int64).view(np.uint64) + np.uint64(int(step) * seed % 2**64)) + arms.astype(np.int64).view(np.uint64) + step)
    draws = mix(key[:, None] + step * np.arange(1, n_replicates + 1, dtype=np.uint64))
    return np.searchsorted(_POISSON_CDF, (draws >> np.uint64(11)) * 2.0**-53, side="right")


def daily_bootstrap_sums(feed: DataFrame, arms, n_replicates: int, seed: int) -> DataFrame:
    """Weighted likes and views of each arm, date and replicate; replicate 0 holds the plain sums.

    Columns as in ``DAILY_SUMS``.  Sums of several days add up to those of one bootstrap over
    all of them, since a user's weights are the same on every date.
    """
    units = feed.where(F.col(ARM).isin([int(a) for a in arms])).groupBy(ARM, "user_id", utc_date("time").alias("date")).agg(
        F.count_if(F.col("action") == LIKE).alias("likes"), F.count_if(F.col("action") == VIEW).alias("views"))

    def run(batches):
        sums: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            for (arm, date), rows in pdf.groupby([ARM, "date"]):
                total = sums.setdefault((arm, date), np.zeros((2, n_replicates + 1)))
                counts = rows[["likes", "views"]].to_numpy(np.float64).T
                total[:, 0] += counts.sum(axis=1)
                for at in range(0, len(rows), 256):
                    part = rows.iloc[at:at + 256]
                    weights = user_weights(part[ARM].to_numpy(), part["user_id"].to_numpy(), n_replicates, seed)
                    total[:, 1:] += counts[:, at:at + 256] @ weights.astype(np.float64)
        for (arm, date), (likes, views) in sums.items():
            yield pd.DataFrame({ARM: np.int32(arm), "replicate": np.arange(n_replicates + 1, dtype=np.int32),
                                "likes": likes.astype(np.int64), "views": views.astype(np.int64), "date": date})

    # Few bytes but much to compute: spread the users over all cores.
    spread = units.repartition(feed.sparkSession.sparkContext.defaultParallelism, "user_id")
    return spread.mapInPandas(run, DAILY_SUMS).groupBy(ARM, "replicate", "date").agg(
        F.sum("likes").alias("likes"), F.sum("views").alias("views")).select(ARM, "replicate", "likes", "views", "date")


def bootstrap_progress(sums: DataFrame, start, end, a: int, b: int, level: float = 0.95) -> DataFrame:
    """The difference in pooled CTR since ``start`` after each date to ``end``, with its bootstrapped interval.

    ``date, ctr_a, ctr_b, diff, lo, hi, share_positive``, from :func:`daily_bootstrap_sums`; one
    row per date, also without events.
    """
    days = sums.where(F.col("date").between(date_lit(start), date_lit(end)))
    # A day counts on its own date and on all later ones.
    so_far = days.withColumn("date", F.explode(F.sequence("date", date_lit(end))))
    ctr = [F.try_divide(F.sum(F.when(F.col(ARM) == arm, F.col("likes"))), F.sum(F.when(F.col(ARM) == arm, F.col("views"))))
           for arm in (a, b)]
    replicates = so_far.groupBy("date", "replicate").agg(ctr[0].alias("ctr_a"), ctr[1].alias("ctr_b")).withColumn(
        "diff", F.col("ctr_a") - F.col("ctr_b"))
    plain = F.col("replicate") == 0
    drawn = F.when(~plain, F.col("diff"))
    tail = (1.0 - level) / 2.0
    found = replicates.groupBy("date").agg(
        *[F.max(F.when(plain, F.col(c))).alias(c) for c in ("ctr_a", "ctr_b", "diff")],
        F.percentile(drawn, F.lit(tail)).alias("lo"), F.percentile(drawn, F.lit(1.0 - tail)).alias("hi"),
        F.avg((drawn > 0).cast("double")).alias("share_positive"))
    dates = sums.sparkSession.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("date"))
    defined = F.col("diff").isNotNull()
    return dates.join(found, "date", "left").select(
        "date", "ctr_a", "ctr_b", "diff", *[F.when(defined, F.col(c)).alias(c) for c in ("lo", "hi", "share_positive")])
