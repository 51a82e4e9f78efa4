"""Power of an experiment: how often its tests would find a lift, by simulation.

Each simulated experiment draws users with replacement from past ones.  A draw is a hash
of the seed and its own number, so nothing depends on how the work is split.  One
sample serves all sizes: a smaller experiment is its first part.  From the sample's
sums and products of likes and views follow both tests' means and variances
for every lift, so nothing is drawn twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.stats import welch
from feedlens.operators.experiments import ARM
from feedlens.operators.resampling import dense_index

CONTROL, TREATMENT = 0, 1


def _variance(n: Column, total: Column, squares: Column) -> Column:
    """Sample variance from sums; what is left of equal values by rounding counts as none."""
    spread = squares - total * total / n
    return F.when(spread > 1e-11 * squares, spread / (n - 1)).otherwise(0.0)


def _samples(pool: DataFrame, sizes: list[int], iterations: int, seed: int) -> DataFrame:
    """Sums over the drawn users: one row per simulated experiment and size, one struct per side."""
    # Users are numbered without regard to their arm.
    users = dense_index(
        pool.select(F.lit(0).alias(ARM), F.struct(ARM, "user_id").alias("user_id"), F.struct("likes", "views", "ctr").alias("_x")), seed)
    n_users = pool.count()
    if not n_users:
        raise ValueError("no users to draw from: the pool has no unit with a defined ctr")
    spark, most = pool.sparkSession, sizes[-1]
    draws = spark.range(iterations * 2 * most).select(
        F.floor(F.col("id") / (2 * most)).cast("int").alias("iteration"),
        F.floor(F.col("id") / most % 2).cast("int").alias("side"),
        # The smallest size that still holds this draw.
        sum(((F.col("id") % most >= s).cast("int") for s in sizes[:-1]), F.lit(0)).alias("part"),
        F.pmod(F.xxhash64(F.lit(int(seed)), F.col("id")), F.lit(n_users)).alias("_idx"),
    )
    drawn = draws.join(users, "_idx").select("iteration", "side", "part", "_x.*")
    likes, views, ctr = (F.col(c).cast("double") for c in ("likes", "views", "ctr"))
    sums = {"l": likes, "v": views, "c": ctr, "ll": likes * likes, "vv": views * views, "lv": likes * views, "cc": ctr * ctr}
    parts = drawn.groupBy("iteration", "side", "part").agg(*[F.sum(x).alias(name) for name, x in sums.items()])
    sized = parts.withColumn("users", F.explode(F.slice(F.array(*map(F.lit, sizes)), F.col("part") + 1, len(sizes))))
    return sized.groupBy("iteration", "users").agg(*[
        F.struct(*[F.sum(F.when(F.col("side") == side, F.col(name))).alias(name) for name in sums]).alias(label)
        for side, label in ((CONTROL, "a"), (TREATMENT, "b"))
    ])


def experiment_power(units: DataFrame, sizes: Sequence[int], lifts: Sequence[float], iterations: int = 10_000,
                     alpha: float = 0.05, seed: int = 0) -> DataFrame:
    """Share of simulated experiments that find a lift: ``users, lift, method, power``.

    ``units`` are those of :func:`user_ctr`; all with a defined CTR are drawn from alike.
    Each experiment draws ``users`` of them as control and as many as treatment, with
    replacement, and multiplies the treatment's likes by ``1 + lift``.  ``ctr`` is Welch's
    test of user CTR, ``linearized`` that of likes less the control sample's pooled CTR times
    views.  An undefined test finds nothing.  Raises ``ValueError`` when there is nobody to
    draw from.
    """
    samples = _samples(units.where("ctr IS NOT NULL"), sorted(set(map(int, sizes))), int(iterations), int(seed))
    cases = samples.withColumn("lift", F.explode(F.array(*[F.lit(float(x)) for x in lifts])))
    n = F.col("users").cast("double")
    pooled = F.col("a.l") / F.col("a.v")

    def ctr_moments(side: str, scale) -> tuple[Column, Column]:
        total, squares = F.col(f"{side}.c"), F.col(f"{side}.cc")
        return scale * total / n, scale * scale * _variance(n, total, squares)

    def linearized_moments(side: str, scale) -> tuple[Column, Column]:
        l, v, ll, vv, lv = (F.col(f"{side}.{c}") for c in ("l", "v", "ll", "vv", "lv"))
        total = scale * l - pooled * v
        squares = scale * scale * ll - 2 * scale * pooled * lv + pooled * pooled * vv
        # Compared with the sizes of its terms, which may cancel out.
        spread = squares - total * total / n
        return total / n, F.when(spread > 1e-11 * (scale * scale * ll + pooled * pooled * vv), spread / (n - 1)).otherwise(0.0)

    tests = []
    for method, moments in (("ctr", ctr_moments), ("linearized", linearized_moments)):
        (mean_a, var_a), (mean_b, var_b) = moments("a", F.lit(1.0)), moments("b", 1 + F.col("lift"))
        tests.append(F.struct(F.lit(method).alias("method"), *[
            x.alias(name) for name, x in zip(("mean_a", "var_a", "mean_b", "var_b"), (mean_a, var_a, mean_b, var_b))]))
    rows = cases.select("users", "lift", F.inline(F.array(*tests)))
    _, _, p = welch(*(F.col(c) for c in ("users", "mean_a", "var_a", "users", "mean_b", "var_b")))
    tested = rows.select("users", "lift", "method", p.alias("p"))
    return tested.groupBy("users", "lift", "method").agg((F.count_if(F.col("p") <= alpha) / iterations).alias("power"))
