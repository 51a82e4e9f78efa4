"""Experiment units and per-arm ratio metrics.

The unit table (one row per arm and user, with views, likes and CTR) is built
once per experiment window and every test is an aggregate over it, so user rows
never reach the driver.  Per-arm scalars (pooled CTR) are small aggregates
broadcast back by arm (their size is bounded by the number of arms; a shuffle
join on the arm would put each arm's users in one task), or enter as scalar
subqueries when only one arm's value is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.groups import profile_groups
from feedlens.functions.hashing import hash_bucket
from feedlens.functions.stats import chi_square_upper
from feedlens.operators.quantiles import ELEMENT, exact_quantiles
from feedlens.operators.two_sample import welch_from_moments
from feedlens.functions.time import day_start, in_days, to_day
from feedlens.sources.tables import LIKE, VIEW

ARM = "exp_group"


def user_ctr(feed: DataFrame, start, end, arms: Iterable[int] | None = None) -> DataFrame:
    """Per-user views, likes and CTR for each arm over the UTC dates ``[start, end]``.

    Rows with a NULL arm never count.  Only the exact actions ``view`` and
    ``like`` are counted, but any row makes the user a unit.  A user seen in two
    arms gets a row in each.  ``ctr`` is NULL when the user has no views.
    """
    rows = feed.filter(in_days("time", start, end) & F.col(ARM).isNotNull())
    if arms is not None:
        rows = rows.filter(F.col(ARM).isin([int(a) for a in arms]))
    return (
        rows.groupBy(ARM, "user_id")
        .agg(
            F.count_if(F.col("action") == VIEW).alias("views"),
            F.count_if(F.col("action") == LIKE).alias("likes"),
        )
        .withColumn("ctr", F.try_divide(F.col("likes"), F.col("views")))
    )


def segment_user_ctr(feed: DataFrame, start, end, arms: Iterable[int], segments: dict[str, Iterable[str]],
                     every: str = "all") -> DataFrame:
    """The units of :func:`user_ctr` for every combination of segment values, from one pass over the rows.

    ``segments`` names columns and the values that form a segment; ``every`` stands
    for all rows, NULL and unlisted values included.  A user with rows in several
    segments is a unit in each.
    """
    cols = list(segments)
    rows = feed.filter(in_days("time", start, end) & F.col(ARM).isin([int(a) for a in arms]))
    units = rows.groupBy(ARM, "user_id", *cols).agg(
        F.count_if(F.col("action") == VIEW).alias("views"),
        F.count_if(F.col("action") == LIKE).alias("likes"),
    )
    for c, values in segments.items():
        listed = F.when(F.col(c).isin(*values), F.col(c))
        units = units.withColumn(c, F.explode(F.array_compact(F.array(F.lit(every), listed))))
    return (
        units.groupBy(*cols, ARM, "user_id")
        .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
        .withColumn("ctr", F.try_divide(F.col("likes"), F.col("views")))
    )


def arm_sizes(units: DataFrame) -> DataFrame:
    """Units per arm, and how many of them have a defined CTR."""
    return units.groupBy(ARM).agg(
        F.count(F.lit(1)).alias("n_users"), F.count("ctr").alias("n_ctr")
    )


def global_ctr(units: DataFrame) -> DataFrame:
    """Pooled CTR per arm: summed likes over summed views of its units."""
    return (
        units.groupBy(ARM)
        .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
        .withColumn("ctr", F.try_divide(F.col("likes"), F.col("views")))
    )


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """Additive smoothing of user CTR toward the user's own arm's pooled CTR.

    ``(likes + alpha * R_arm) / (views + alpha)``; a user without views gets
    ``R_arm``.  With ``alpha = 0`` this is the plain CTR.
    """
    pooled = global_ctr(units).select(ARM, F.col("ctr").alias("_arm_ctr"))
    a = F.lit(float(alpha))
    # One row per arm.  A shuffle join keyed on the arm would send each arm's
    # users to a single task, so the per-arm table is always broadcast.
    return (
        units.join(F.broadcast(pooled), ARM, "left")
        .withColumn(
            "smoothed_ctr",
            F.try_divide(F.col("likes") + a * F.col("_arm_ctr"), F.col("views") + a),
        )
        .select(ARM, "user_id", "views", "likes", "ctr", "smoothed_ctr")
    )


def linearize(units: DataFrame, control: int, treatment: int) -> DataFrame:
    """Linearized likes for two arms: ``likes - R_control * views``.

    ``R_control`` is the control arm's pooled CTR, evaluated once as a scalar
    subquery.  Over the control arm the result sums to zero.
    """
    two = units.filter(F.col(ARM).isin(int(control), int(treatment)))
    r = (
        units.filter(F.col(ARM) == int(control))
        .select(F.try_divide(F.sum("likes"), F.sum("views")))
        .scalar()
    )
    return two.select(
        ARM,
        "user_id",
        "views",
        "likes",
        (F.col("likes") - r * F.col("views")).alias("linearized_likes"),
    )


def bucket_metrics(units: DataFrame, n_buckets: int = 50, q: float = 0.9, id_bytes: int = 8) -> DataFrame:
    """Hash each arm's users into buckets; pooled CTR and exact quantile per bucket.

    The bucket is the unsigned seed-0 XXH64 of the user id modulo
    ``n_buckets``, so it depends on the user only.  ``ctr_q`` is the element at
    zero-based position ``min(floor(q * n), n - 1)`` of the bucket's sorted
    non-NULL CTRs (an element, never interpolated), found range by range so no
    task sorts a whole bucket.
    """
    keyed = units.withColumn("bucket", hash_bucket(F.col("user_id"), n_buckets, id_bytes))
    sums = keyed.groupBy(ARM, "bucket").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
    )
    quantile = exact_quantiles(keyed, "ctr", {"ctr_q": q}, [ARM, "bucket"], method=ELEMENT)
    # At most arms x n_buckets rows.
    return sums.join(F.broadcast(quantile), [ARM, "bucket"], "left").select(
        ARM,
        "bucket",
        "users",
        "likes",
        "views",
        F.try_divide(F.col("likes"), F.col("views")).alias("bucket_ctr"),
        "ctr_q",
    )


def arm_overlap_users(feed: DataFrame, start, end) -> DataFrame:
    """Users whose rows in the window carry two or more arms.

    Rows are first counted per (user, arm), which collapses a heavy user to a
    handful of rows before the per-user step.
    """
    per_arm = (
        feed.filter(in_days("time", start, end) & F.col(ARM).isNotNull())
        .groupBy("user_id", ARM)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    # The arm with most rows wins; on a tie the smallest arm, hence -arm.
    best = F.max(F.struct(F.col("_rows"), (-F.col(ARM)).alias("_neg_arm")))
    return (
        per_arm.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_arms"),
            F.sum("_rows").alias("rows"),
            best.alias("_best"),
        )
        .filter(F.col("n_arms") >= 2)
        .select(
            "user_id", "n_arms", "rows", (-F.col("_best._neg_arm")).cast("int").alias("main_arm")
        )
    )


def assigned_arm_sizes(profiles: DataFrame, feed: DataFrame, start, end) -> DataFrame:
    """Registered users per assigned arm, and how many were active in the window.

    ``registered`` counts profiles registered before the day after ``end``;
    ``active`` counts those with any feed row in the window.
    """
    cutoff = day_start(to_day(end) + dt.timedelta(days=1))
    active_users = (
        feed.filter(in_days("time", start, end)).select("user_id").distinct()
        .withColumn("_active", F.lit(True))
    )
    registered = F.col("registered_at") < F.lit(cutoff)
    return (
        profiles.select("user_id", ARM, "registered_at")
        .join(active_users, "user_id", "left")
        .groupBy(ARM)
        .agg(
            F.count_if(registered).alias("registered"),
            F.count_if(registered & F.col("_active")).alias("active"),
        )
    )


def arm_assignment_mismatch(profiles: DataFrame, feed: DataFrame, start, end) -> DataFrame:
    """Feed rows whose arm differs from the user's assigned arm (or is NULL).

    Rows are pre-counted per (user, event arm) before the join to profiles, so
    a heavy user becomes a few rows and the join does not skew.
    """
    per_user = (
        feed.filter(in_days("time", start, end))
        .groupBy("user_id", F.col(ARM).alias("event_group"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    assigned = profiles.select("user_id", F.col(ARM).alias("assigned_group"))
    return (
        per_user.join(assigned, "user_id", "inner")
        .filter(
            F.col("event_group").isNull() | (F.col("event_group") != F.col("assigned_group"))
        )
        .groupBy("assigned_group", "event_group")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("_rows").alias("rows"))
    )


def sample_ratio_mismatch(units: DataFrame) -> DataFrame:
    """Chi-square test that units split evenly over the arms that have any.

    With ``n_i`` units in each of ``k`` arms and ``N`` in all, the statistic is
    ``sum((n_i - N/k)^2 / (N/k)) = k * sum(n_i^2) / N - N`` with ``k - 1``
    degrees of freedom.  A small p means the split itself is broken, so no
    comparison of the arms can be trusted.  One row: arms, users, smallest and
    largest arm, chi2, df, p.
    """
    per_arm = units.groupBy(ARM).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n").cast("double")
    stats = per_arm.agg(
        F.count(F.lit(1)).alias("arms"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("users"),
        F.min("_n").alias("min_arm_users"),
        F.max("_n").alias("max_arm_users"),
        F.sum(n * n).alias("_sq"),
    )
    k = F.col("arms").cast("double")
    total = F.col("users").cast("double")
    chi2 = F.when((F.col("arms") >= 2) & (F.col("users") > 0), k * F.col("_sq") / total - total)
    df = F.when(F.col("arms") >= 2, k - 1.0)
    return stats.select(
        "arms", "users", "min_arm_users", "max_arm_users",
        chi2.alias("chi2"), df.alias("df"), chi_square_upper(chi2, df).alias("p"),
    )


def responders(before: DataFrame, after: DataFrame, profiles: DataFrame, control: int, treatment: int) -> DataFrame:
    """CTR change of each profile group between two periods, treatment against control.

    ``before`` and ``after`` are :func:`user_ctr` tables.  Units with a CTR in both
    count, in one group per attribute (age by decade, country in lower case) and in
    ``all``; missing attributes form no group.  ``t`` and ``p`` are those of Welch's
    test on the changes, treatment first.
    """
    old, new = (u.where("ctr IS NOT NULL").select(ARM, "user_id", F.col("ctr").alias(c)) for u, c in ((before, "old"), (after, "new")))
    everyone = F.array(F.struct(F.lit("all").alias("attribute"), F.lit("all").alias("grp")))
    listed = F.concat(everyone, profile_groups("gender", "age", "country", "os", "source"))
    people = profiles.select("user_id", "gender", "age", "country", "os", "source")
    changes = old.join(new, [ARM, "user_id"]).join(people, "user_id", "left").select(
        ARM, (F.col("new") - F.col("old")).alias("change"), F.inline(listed)).where("grp IS NOT NULL")
    moments = []
    for arm, side in ((treatment, "a"), (control, "b")):
        change = F.when(F.col(ARM) == arm, F.col("change"))
        moments += [F.count(change).alias(f"n_{side}"), F.avg(change).alias(f"mean_{side}"), F.var_samp(change).alias(f"var_{side}")]
    raised = F.avg(F.when(F.col(ARM) == treatment, (F.col("change") > 0).cast("double"))).alias("raised")
    return welch_from_moments(changes.groupBy("attribute", "grp").agg(*moments, raised)).select(
        "attribute", "grp", F.col("n_b").alias("n_control"), F.col("n_a").alias("n_treatment"),
        F.col("mean_b").alias("change_control"), F.col("mean_a").alias("change_treatment"), "raised", "t", "p")


def ctr_with_history(feed: DataFrame, start, end, history_start, history_end, arms: Iterable[int]) -> DataFrame:
    """Units of a window with a CTR, each with the ``before`` CTR of the same arm and user in an earlier window.

    One pass over the rows of both windows; ``before`` is NULL for users without earlier views.
    """
    now, earlier = in_days("time", start, end), in_days("time", history_start, history_end)
    rows = feed.filter((now | earlier) & F.col(ARM).isin([int(a) for a in arms]))

    def ctr(window):
        return F.try_divide(F.count_if(window & (F.col("action") == LIKE)), F.count_if(window & (F.col("action") == VIEW)))

    return rows.groupBy(ARM, "user_id").agg(ctr(now).alias("ctr"), ctr(earlier).alias("before")).where("ctr IS NOT NULL")


def compare_adjusted(units: DataFrame, pairs: Iterable[tuple[int, int]]) -> DataFrame:
    """Welch's test, control first, on CTR from which what the CTR ``before`` predicts is taken out.

    One row per (control, treatment) pair.  ``theta`` is the slope of ``ctr`` on ``before`` over
    both arms and ``removed`` the share of the variance that the correction takes away.
    Units without ``before`` keep their CTR.
    """
    pairs = [(int(c), int(t)) for c, t in pairs]
    sides = F.array_compact(F.array(*[
        F.when(F.col(ARM) == arm, F.struct(F.lit(c).alias("control"), F.lit(t).alias("treatment"), F.lit(arm == c).alias("_old")))
        for c, t in pairs for arm in (c, t)]))
    keys = ["control", "treatment"]
    samples = units.select("ctr", "before", F.inline(sides))
    slope = F.when(F.max("before") > F.min("before"), F.covar_samp("before", "ctr") / F.var_samp("before"))
    fits = samples.groupBy(*keys).agg(
        F.avg("before").alias("_mean"), F.coalesce(slope, F.lit(0.0)).alias("theta"),
        F.count("before").alias("n_history"), F.var_samp("ctr").alias("_var"))
    # One row per pair.
    adjusted = samples.join(F.broadcast(fits.select(*keys, "_mean", "theta")), keys).withColumn(
        "_y", F.col("ctr") - F.coalesce(F.col("theta") * (F.col("before") - F.col("_mean")), F.lit(0.0)))
    moments = []
    for side, mine in (("a", F.col("_old")), ("b", ~F.col("_old"))):
        y = F.when(mine, F.col("_y"))
        moments += [F.count(y).alias(f"n_{side}"), F.avg(y).alias(f"mean_{side}"), F.var_samp(y).alias(f"var_{side}")]
    tests = welch_from_moments(adjusted.groupBy(*keys).agg(*moments, F.var_samp("_y").alias("_left")).join(F.broadcast(fits), keys))
    wanted = units.sparkSession.createDataFrame(pairs, "control int, treatment int")

    def count(name):
        return F.coalesce(name, F.lit(0)).cast("bigint")

    return wanted.join(tests, keys, "left").select(
        *keys, count("n_a").alias("n_control"), count("n_b").alias("n_treatment"), count("n_history").alias("n_history"),
        F.coalesce("theta", F.lit(0.0)).alias("theta"), F.col("mean_a").alias("mean_control"), F.col("mean_b").alias("mean_treatment"),
        (1 - F.try_divide("_left", "_var")).alias("removed"), "t", "p")


def influential_users(units: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` users of each arm whose absence would change the arm's pooled CTR most.

    ``influence`` is the arm's CTR less that of its other users.  Equal influences rank by user id.
    """
    totals = units.groupBy(ARM).agg(F.sum("likes").alias("_likes"), F.sum("views").alias("_views"))
    # One row per arm.
    shifted = units.join(F.broadcast(totals), ARM).select(
        ARM, "user_id", "views", "likes", F.try_divide("_likes", "_views").alias("arm_ctr"),
        F.try_divide(F.col("_likes") - F.col("likes"), F.col("_views") - F.col("views")).alias("ctr_without"),
    ).withColumn("influence", F.col("arm_ctr") - F.col("ctr_without")).where("influence IS NOT NULL")
    # Only each task's own first rows of an arm are shuffled.
    order = Window.partitionBy(ARM).orderBy(F.abs("influence").desc(), "user_id")
    return shifted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        ARM, "rank", "user_id", "views", "likes", "arm_ctr", "ctr_without", "influence")
