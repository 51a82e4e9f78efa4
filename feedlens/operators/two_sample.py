"""Two-sample tests as aggregates.

Samples are rows ``(group..., arm, value)``; a test compares the values of arm
``a`` with those of arm ``b`` inside each group.  With no group columns the
result is exactly one row, even for empty input.  Grouping lets one job run
many comparisons (iterations of a resampling, arm pairs, methods) at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.stats import normal_two_sided, welch

WELCH_COLUMNS = ["n_a", "n_b", "mean_a", "mean_b", "t", "df", "p"]
RANK_SUM_COLUMNS = ["n_a", "n_b", "u", "z", "p"]


def _group(df: DataFrame, group_cols: Sequence[str]):
    return df.groupBy(*group_cols) if group_cols else df.groupBy()


def welch_test(samples: DataFrame, value: str, arm: str, a, b,
               group_cols: Sequence[str] = ()) -> DataFrame:
    """Welch's unequal-variance t-test of ``value`` between arms ``a`` and ``b``.

    NULL values are left out.  Output: group columns, then n_a, n_b, mean_a,
    mean_b, t, df, p.  t, df and p are NULL when an arm has fewer than two
    values or both variances are zero; swapping arms negates t and keeps p.
    """
    v = F.col(value)
    s = samples.filter(v.isNotNull() & F.col(arm).isin(a, b))
    in_a = F.col(arm) == F.lit(a)
    in_b = F.col(arm) == F.lit(b)
    moments = _group(s, group_cols).agg(
        F.count_if(in_a).alias("n_a"),
        F.count_if(in_b).alias("n_b"),
        F.avg(F.when(in_a, v)).alias("mean_a"),
        F.avg(F.when(in_b, v)).alias("mean_b"),
        F.var_samp(F.when(in_a, v)).alias("_var_a"),
        F.var_samp(F.when(in_b, v)).alias("_var_b"),
    )
    t, df, p = welch(
        F.col("n_a"), F.col("mean_a"), F.col("_var_a"),
        F.col("n_b"), F.col("mean_b"), F.col("_var_b"),
    )
    return moments.select(
        *group_cols, "n_a", "n_b", "mean_a", "mean_b",
        t.alias("t"), df.alias("df"), p.alias("p"),
    )


def welch_from_moments(moments: DataFrame) -> DataFrame:
    """Add t, df and p to rows holding n_a, mean_a, var_a, n_b, mean_b, var_b."""
    t, df, p = welch(
        F.col("n_a"), F.col("mean_a"), F.col("var_a"),
        F.col("n_b"), F.col("mean_b"), F.col("var_b"),
    )
    return moments.withColumns({"t": t, "df": df, "p": p})


def mann_whitney(samples: DataFrame, value: str, arm: str, a, b,
                 group_cols: Sequence[str] = (), ranges: int = 64) -> DataFrame:
    """Two-sided Mann-Whitney rank-sum test, normal approximation.

    ``u`` is the statistic of sample ``a``: for each a-value, the number of
    b-values below it plus half of those equal.  The variance carries the tie
    correction and z the continuity correction of 0.5.

    Ranking is done on distinct values, not rows: first count each value per
    arm (a partial aggregate, so a value shared by a third of all users is one
    row), then take running sums of b-counts.  The running sum is split into
    ``ranges`` value ranges cut at approximate quantiles, summed inside each
    range in parallel and offset by the totals of the lower ranges, so no
    single task has to order all distinct values.
    """
    v = F.col(value)
    s = samples.filter(v.isNotNull() & F.col(arm).isin(a, b))
    keys = list(group_cols)
    counts = s.groupBy(*keys, v.alias("_v")).agg(
        F.count_if(F.col(arm) == F.lit(a)).alias("_ca"),
        F.count_if(F.col(arm) == F.lit(b)).alias("_cb"),
    )
    if ranges > 1:
        cut = F.percentile_approx("_v", [i / ranges for i in range(1, ranges)], 10000)
        if keys:
            # One row of cut points per group: tiny next to the distinct values.
            bounds = counts.groupBy(*keys).agg(cut.alias("_bounds"))
            ranged = counts.join(F.broadcast(bounds), keys, "inner")
        else:
            ranged = counts.withColumn("_bounds", counts.select(cut).scalar())
        ranged = ranged.withColumn(
            "_r", F.size(F.filter("_bounds", lambda x: x < F.col("_v")))
        ).drop("_bounds")
    else:
        ranged = counts.withColumn("_r", F.lit(0))
    # The offsets table has at most ``ranges`` rows per group.
    by_group = Window.partitionBy(*keys) if keys else Window
    lower = by_group.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*keys, "_r")
        .agg(F.sum("_cb").alias("_rb"))
        .withColumn("_off", F.coalesce(F.sum("_rb").over(lower), F.lit(0)))
        .drop("_rb")
    )
    within = (
        Window.partitionBy(*keys, "_r").orderBy("_v")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Offsets have one row per (group, range): broadcast next to the distinct values.
    ranked = ranged.join(F.broadcast(offsets), keys + ["_r"], "inner").withColumn(
        "_b_below", F.col("_off") + F.coalesce(F.sum("_cb").over(within), F.lit(0))
    )
    tie = (F.col("_ca") + F.col("_cb")).cast("double")
    agg_exprs = [
        F.coalesce(F.sum("_ca"), F.lit(0)).cast("long").alias("n_a"),
        F.coalesce(F.sum("_cb"), F.lit(0)).cast("long").alias("n_b"),
        F.sum(F.col("_ca") * (F.col("_b_below") + F.col("_cb") / 2.0)).alias("_u"),
        F.sum(tie * tie * tie - tie).alias("_ties"),
    ]
    if group_cols:
        stats = ranked.groupBy(*group_cols).agg(*agg_exprs)
    else:
        stats = ranked.agg(*agg_exprs)
    n_a = F.col("n_a").cast("double")
    n_b = F.col("n_b").cast("double")
    n = n_a + n_b
    u = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.coalesce(F.col("_u"), F.lit(0.0)))
    var = n_a * n_b / 12.0 * (n + 1.0 - F.try_divide(F.col("_ties"), n * (n - 1.0)))
    sigma = F.when(var > 0, F.sqrt(var))
    z = F.when(u.isNotNull() & sigma.isNotNull(), (F.abs(u - n_a * n_b / 2.0) - 0.5) / sigma)
    return stats.select(
        *group_cols, "n_a", "n_b", u.alias("u"), z.alias("z"), normal_two_sided(z).alias("p")
    )
