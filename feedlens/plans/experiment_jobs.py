"""Experiment analysis jobs.

Standard experiment: arms 1 (control) and 2 (new recommendation algorithm),
UTC dates 2023-01-01 to 2023-01-07.  Standard A/A check: untreated arms 2 and
3 over 2022-12-25 to 2022-12-31.  Seeds are fixed so reruns are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import experiments as ex
from feedlens.operators import power
from feedlens.operators import resampling as rs
from feedlens.operators.histogram import histogram
from feedlens.operators.two_sample import mann_whitney, welch_from_moments, welch_test
from feedlens.sources import read_feed, read_profiles
from feedlens.sources.sinks import computed_once

START, END = "2023-01-01", "2023-01-07"
ARM_A, ARM_B = 1, 2
AA_START, AA_END = "2022-12-25", "2022-12-31"
AA_A, AA_B = 2, 3
AA_K, AA_ITERATIONS = 500, 10_000
POWER_USERS, POWER_LIFTS = (500, 1000, 2000), (0.0, 0.05, 0.1, 0.2)
ALPHA = 0.05
SMOOTHING = 5.0
N_BUCKETS = 50
BUCKET_Q = 0.9
N_REPLICATES = 2000
SEED = 20230101
LINEARIZED_PAIRS = ((0, 3), (1, 2))
SEGMENTS = {"os": ("iOS", "Android"), "source": ("ads", "organic")}
METHODS = ("welch_ctr", "mann_whitney_ctr", "welch_smoothed_ctr", "mann_whitney_bucket_ctr", "welch_bucket_ctr")

ARM = ex.ARM


def units(spark: SparkSession, tables_dir: str, start=START, end=END, arms=None) -> DataFrame:
    return ex.user_ctr(read_feed(spark, tables_dir), start, end, arms)


def user_ctr(spark: SparkSession, tables_dir: str, start=START, end=END, arms=None) -> DataFrame:
    """Per-user views, likes and CTR per arm: the unit table of every test."""
    return units(spark, tables_dir, start, end, arms)


def arm_sizes(spark: SparkSession, tables_dir: str, start=AA_START, end=AA_END) -> DataFrame:
    """Units per arm, with and without a defined CTR, to check the split."""
    return ex.arm_sizes(units(spark, tables_dir, start, end))


def global_ctr(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Pooled CTR per arm."""
    return ex.global_ctr(units(spark, tables_dir, start, end))


def welch_ctr_test(spark: SparkSession, tables_dir: str, start=START, end=END,
                   a=ARM_A, b=ARM_B) -> DataFrame:
    """Welch t-test of user CTR, arm a against arm b."""
    u = units(spark, tables_dir, start, end, [a, b])
    return welch_test(u, "ctr", ARM, a, b)


def mann_whitney_ctr(spark: SparkSession, tables_dir: str, start=START, end=END,
                     a=ARM_A, b=ARM_B) -> DataFrame:
    """Rank-sum test of user CTR, arm a against arm b."""
    u = units(spark, tables_dir, start, end, [a, b])
    return mann_whitney(u, "ctr", ARM, a, b)


def smoothed_ctr(spark: SparkSession, tables_dir: str, start=START, end=END,
                 a=ARM_A, b=ARM_B, alpha=SMOOTHING) -> DataFrame:
    """User CTR smoothed toward the user's own arm's pooled CTR."""
    return ex.smoothed_ctr(units(spark, tables_dir, start, end, [a, b]), alpha)


def smoothed_ctr_test(spark: SparkSession, tables_dir: str, start=START, end=END,
                      a=ARM_A, b=ARM_B, alpha=SMOOTHING) -> DataFrame:
    """Welch t-test on smoothed CTR."""
    s = smoothed_ctr(spark, tables_dir, start, end, a, b, alpha)
    return welch_test(s, "smoothed_ctr", ARM, a, b)


def bucket_ctr(spark: SparkSession, tables_dir: str, start=START, end=END,
               a=ARM_A, b=ARM_B, n_buckets=N_BUCKETS, q=BUCKET_Q) -> DataFrame:
    """Per-arm hashed user buckets: pooled CTR and exact quantile of user CTR."""
    return ex.bucket_metrics(computed_once(units(spark, tables_dir, start, end, [a, b])), n_buckets, q)


def bucket_mann_whitney(spark: SparkSession, tables_dir: str, start=START, end=END,
                        a=ARM_A, b=ARM_B, n_buckets=N_BUCKETS) -> DataFrame:
    """Rank-sum test on bucket CTRs."""
    bk = bucket_ctr(spark, tables_dir, start, end, a, b, n_buckets)
    return mann_whitney(bk, "bucket_ctr", ARM, a, b)


def bucket_welch_test(spark: SparkSession, tables_dir: str, start=START, end=END,
                      a=ARM_A, b=ARM_B, n_buckets=N_BUCKETS) -> DataFrame:
    """Welch t-test on bucket CTRs."""
    bk = bucket_ctr(spark, tables_dir, start, end, a, b, n_buckets)
    return welch_test(bk, "bucket_ctr", ARM, a, b)


def linearized_likes(spark: SparkSession, tables_dir: str, start=START, end=END,
                     control=ARM_A, treatment=ARM_B) -> DataFrame:
    """Linearized likes of a control and a treatment arm."""
    u = units(spark, tables_dir, start, end, [control, treatment])
    return ex.linearize(u, control, treatment)


def welch_ctr_all_pairs(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Welch tests of user CTR for every pair of arms with units, in one job.

    Per-arm moments are one aggregate; pairs are formed on that table of at
    most a handful of arms.
    """
    u = units(spark, tables_dir, start, end)
    moments = u.groupBy(ARM).agg(
        F.count("ctr").alias("n"), F.avg("ctr").alias("mean"), F.var_samp("ctr").alias("var")
    )
    a = moments.select(*[F.col(c).alias(f"{c}_a") for c in ("n", "mean", "var")],
                       F.col(ARM).alias("arm_a"))
    b = moments.select(*[F.col(c).alias(f"{c}_b") for c in ("n", "mean", "var")],
                       F.col(ARM).alias("arm_b"))
    pairs = a.join(F.broadcast(b), F.col("arm_a") < F.col("arm_b"), "inner")
    return welch_from_moments(pairs).select(
        "arm_a", "arm_b", "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p"
    )


def arm_overlap_users(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Users whose rows carry more than one arm in the window."""
    return ex.arm_overlap_users(read_feed(spark, tables_dir), start, end)


def assigned_arm_sizes(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Registered users per assigned arm and how many were active in the window."""
    return ex.assigned_arm_sizes(read_profiles(spark, tables_dir), read_feed(spark, tables_dir), start, end)


def arm_assignment_mismatch(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Feed-row arms that differ from the registry's assignment."""
    return ex.arm_assignment_mismatch(
        read_profiles(spark, tables_dir), read_feed(spark, tables_dir), start, end
    )


def ctr_histogram_by_arm(spark: SparkSession, tables_dir: str, start=START, end=END,
                         a=ARM_A, b=ARM_B) -> DataFrame:
    """User CTR histograms of two arms on shared edges."""
    u = computed_once(units(spark, tables_dir, start, end, [a, b]))
    return histogram(u, "ctr", [ARM], series=_arms(spark, a, b))


def _arms(spark: SparkSession, *arms: int) -> DataFrame:
    return spark.createDataFrame([(int(arm),) for arm in arms], f"{ARM} int")


def aa_ctr_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User CTR histograms of the two A/A arms on shared edges."""
    return ctr_histogram_by_arm(spark, tables_dir, AA_START, AA_END, AA_A, AA_B)


def smoothed_ctr_histogram(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Smoothed CTR histograms of two arms on shared edges."""
    smoothed = computed_once(smoothed_ctr(spark, tables_dir, start, end))
    return histogram(smoothed, "smoothed_ctr", [ARM], series=_arms(spark, ARM_A, ARM_B))


def linearized_likes_histogram(spark: SparkSession, tables_dir: str, start=START, end=END,
                               pairs=LINEARIZED_PAIRS) -> DataFrame:
    """Linearized likes per pair and arm, each histogram on its own edges."""
    u = computed_once(units(spark, tables_dir, start, end))
    parts = None
    for control, treatment in pairs:
        lin = ex.linearize(u, control, treatment).select(
            F.lit(control).alias("control"), F.lit(treatment).alias("treatment"),
            ARM, "linearized_likes",
        )
        parts = lin if parts is None else parts.unionByName(lin)
    keys = ["control", "treatment", ARM]
    return histogram(parts, "linearized_likes", keys, keys)


def linearized_ctr_comparison(spark: SparkSession, tables_dir: str, start=START, end=END,
                              pairs=LINEARIZED_PAIRS) -> DataFrame:
    """Welch on CTR beside Welch on linearized likes for each (control, treatment) pair.

    All pairs and both methods are one grouped test over a long sample table.
    A pair without units keeps its rows, with 0 users and no test.
    """
    u = computed_once(units(spark, tables_dir, start, end))
    parts = None
    for control, treatment in pairs:
        lin = ex.linearize(u, control, treatment)
        side = F.when(F.col(ARM) == control, F.lit("a")).otherwise(F.lit("b"))
        base = lin.select(
            F.lit(control).alias("control"), F.lit(treatment).alias("treatment"),
            side.alias("_side"), "linearized_likes",
            F.try_divide(F.col("likes"), F.col("views")).alias("ctr"),
        )
        both = base.select(
            "control", "treatment", "_side",
            F.explode(
                F.array(
                    F.struct(F.lit("ctr").alias("method"), F.col("ctr").alias("_x")),
                    F.struct(F.lit("linearized").alias("method"),
                             F.col("linearized_likes").alias("_x")),
                )
            ).alias("_m"),
        ).select("control", "treatment", "_side", "_m.method", "_m._x")
        parts = both if parts is None else parts.unionByName(both)
    tests = welch_test(parts, "_x", "_side", "a", "b", ["control", "treatment", "method"])
    keys = ["control", "treatment", "method"]
    wanted = spark.createDataFrame(
        [(int(c), int(t), m) for c, t in pairs for m in ("ctr", "linearized")],
        "control int, treatment int, method string")
    return wanted.join(tests, keys, "left").select(
        *keys, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_a", "n_b")], "t", "p")


def cuped_ctr_comparison(spark: SparkSession, tables_dir: str, start=START, end=END, history_start=AA_START,
                         history_end=AA_END, pairs=LINEARIZED_PAIRS) -> DataFrame:
    """Arms compared on user CTR corrected for each user's CTR before the experiment, so that smaller effects show."""
    arms = sorted({arm for pair in pairs for arm in pair})
    # The fit and the test both read the units.
    u = computed_once(ex.ctr_with_history(read_feed(spark, tables_dir), start, end, history_start, history_end, arms))
    return ex.compare_adjusted(u, pairs)


def ctr_influential_users(spark: SparkSession, tables_dir: str, start=START, end=END, top=20) -> DataFrame:
    """The users who alone shift each arm's pooled CTR most, such as bots."""
    return ex.influential_users(units(spark, tables_dir, start, end), top)


def poisson_bootstrap_ctr(spark: SparkSession, tables_dir: str, start=START, end=END,
                          a=ARM_A, b=ARM_B, n_replicates=N_REPLICATES, seed=SEED) -> DataFrame:
    """Poisson bootstrap replicates of each arm's pooled CTR."""
    return rs.poisson_bootstrap(units(spark, tables_dir, start, end, [a, b]), n_replicates, seed)


def bootstrap_ctr_difference(spark: SparkSession, tables_dir: str, start=START, end=END,
                             a=ARM_A, b=ARM_B, n_replicates=N_REPLICATES, seed=SEED) -> DataFrame:
    """Replicate-wise pooled-CTR difference, arm a minus arm b."""
    reps = poisson_bootstrap_ctr(spark, tables_dir, start, end, a, b, n_replicates, seed)
    return rs.bootstrap_difference(reps, a, b)


def bootstrap_ctr_interval(spark: SparkSession, tables_dir: str, start=START, end=END,
                           a=ARM_A, b=ARM_B, n_replicates=N_REPLICATES, seed=SEED) -> DataFrame:
    """95% percentile interval and positive share of the bootstrapped difference."""
    return rs.bootstrap_interval(
        bootstrap_ctr_difference(spark, tables_dir, start, end, a, b, n_replicates, seed)
    )


def bootstrap_ctr_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histograms of each arm's bootstrapped pooled CTR, on shared edges."""
    return histogram(poisson_bootstrap_ctr(spark, tables_dir), "ctr", [ARM])


def bootstrap_difference_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the replicate-wise bootstrapped difference."""
    return histogram(bootstrap_ctr_difference(spark, tables_dir), "diff")


def aa_pvalues(spark: SparkSession, tables_dir: str, start=AA_START, end=AA_END, a=AA_A, b=AA_B,
               k=AA_K, iterations=AA_ITERATIONS, seed=SEED) -> DataFrame:
    """Welch p-values of repeated A/A samples of k users per arm."""
    u = units(spark, tables_dir, start, end, [a, b])
    return rs.aa_pvalues(u, a, b, k, iterations, seed)


def aa_pvalue_histogram(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Histogram of the A/A p-values on ten equal bins of [0, 1], to see whether they are uniform."""
    pv = aa_pvalues(spark, tables_dir, **params)
    counts = (
        pv.filter(F.col("p").isNotNull())
        .groupBy(F.least(F.floor(F.col("p") * 10).cast("int") + 1, F.lit(10)).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    bins = spark.range(1, 11).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin", ((F.col("bin") - 1) / 10.0).alias("lo"), (F.col("bin") / 10.0).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def aa_split_check(spark: SparkSession, tables_dir: str, start=AA_START, end=AA_END, a=AA_A, b=AA_B,
                   k=AA_K, iterations=AA_ITERATIONS, alpha=ALPHA, seed=SEED) -> DataFrame:
    """A/A check: users per arm and the share of resampled Welch tests rejecting at alpha."""
    u = units(spark, tables_dir, start, end, [a, b])
    sizes = u.agg(
        F.count_if((F.col(ARM) == a) & F.col("ctr").isNotNull()).alias("n_a"),
        F.count_if((F.col(ARM) == b) & F.col("ctr").isNotNull()).alias("n_b"),
    )
    rate = rs.rejection_rate(rs.aa_pvalues(u, a, b, k, iterations, seed), alpha)
    # Both sides are single-row aggregates; the rate enters as one scalar subquery.
    r = rate.select(F.struct("iterations", "rejected", "rate")).scalar()
    return sizes.select(
        "n_a", "n_b",
        r.getField("iterations").alias("iterations"),
        r.getField("rejected").alias("rejected"),
        r.getField("rate").alias("rate"),
    )


def experiment_power(spark: SparkSession, tables_dir: str, start=AA_START, end=AA_END, arms=(AA_A, AA_B), users=POWER_USERS,
                     lifts=POWER_LIFTS, iterations=AA_ITERATIONS, alpha=ALPHA, seed=SEED) -> DataFrame:
    """Share of simulated experiments that find a CTR lift, by users per arm, lift and test.

    Tells how many users an experiment needs.  Users are drawn from untreated arms.
    """
    # Two steps read the pool: numbering its users and counting them.
    pool = computed_once(units(spark, tables_dir, start, end, list(arms)))
    return power.experiment_power(pool, users, lifts, iterations, alpha, seed)


def sample_ratio_mismatch(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Chi-square check that the experiment's users split evenly over all arms."""
    return ex.sample_ratio_mismatch(units(spark, tables_dir, start, end))


EXPERIMENT_METHODS = [
    "welch_ctr", "mann_whitney_ctr", "welch_smoothed_ctr", "mann_whitney_bucket_ctr", "welch_bucket_ctr",
]


def ctr_experiment_report(spark: SparkSession, tables_dir: str, start=START, end=END, a=ARM_A, b=ARM_B,
                          alpha=ALPHA, smoothing=SMOOTHING, n_buckets=N_BUCKETS) -> DataFrame:
    """Five tests of the CTR experiment side by side, each with a verdict.

    Per-user units are computed once for the run; every test is an aggregate
    over them.
    """
    u = computed_once(units(spark, tables_dir, start, end, [a, b]))
    rows = _five_tests(u, ex.smoothed_ctr(u, smoothing), ex.bucket_metrics(u, n_buckets), a, b)
    return rows.withColumn("significant", F.when(F.col("p").isNotNull(), F.col("p") <= alpha))


def _five_tests(u: DataFrame, smoothed: DataFrame, buckets: DataFrame, a, b, group_cols=()) -> DataFrame:
    """Group columns, method, n_a, n_b, statistic and p of each test of the experiment report."""
    def row(test, df, value, method, statistic):
        return test(df, value, ARM, a, b, group_cols).select(
            *group_cols, F.lit(method).alias("method"), "n_a", "n_b",
            F.when(F.col("p").isNotNull(), F.col(statistic)).alias("statistic"), "p",
        )

    return (
        row(welch_test, u, "ctr", "welch_ctr", "t")
        .unionByName(row(mann_whitney, u, "ctr", "mann_whitney_ctr", "u"))
        .unionByName(row(welch_test, smoothed, "smoothed_ctr", "welch_smoothed_ctr", "t"))
        .unionByName(row(mann_whitney, buckets, "bucket_ctr", "mann_whitney_bucket_ctr", "u"))
        .unionByName(row(welch_test, buckets, "bucket_ctr", "welch_bucket_ctr", "t"))
    )


def experiment_responders(spark: SparkSession, tables_dir: str, a=ARM_A, b=ARM_B) -> DataFrame:
    """CTR change since the week before the experiment by profile group, arm b against control arm a."""
    return ex.responders(units(spark, tables_dir, AA_START, AA_END, [a, b]), units(spark, tables_dir, arms=[a, b]),
                         read_profiles(spark, tables_dir), a, b)


def experiment_segments(spark: SparkSession, tables_dir: str, start=START, end=END, a=ARM_A, b=ARM_B,
                        alpha=ALPHA, smoothing=SMOOTHING, n_buckets=N_BUCKETS) -> DataFrame:
    """The experiment report's five tests split by platform and acquisition source.

    Each segment is tested as if the feed held only its rows; ``all`` takes every
    value.  Segments without units keep their rows, with sizes of 0.
    """
    segments = [(os, source) for os in ("all", *SEGMENTS["os"]) for source in ("all", *SEGMENTS["source"])]
    by_segment = ex.segment_user_ctr(read_feed(spark, tables_dir), start, end, [a, b], SEGMENTS)
    name = F.concat_ws("/", "os", "source")
    number = F.array_position(F.array(*[F.lit("/".join(s)) for s in segments]), name) - 1
    # One arm number per segment and arm, so that smoothing and buckets stay within the segment.
    cell = (2 * number + F.when(F.col(ARM) == b, 1).otherwise(0)).cast("int")
    u = computed_once(by_segment.select(cell.alias(ARM), "user_id", "views", "likes", "ctr"))

    def split(df):
        return df.withColumns({"segment": F.floor(F.col(ARM) / 2), ARM: F.col(ARM) % 2})

    tests = _five_tests(split(u), split(ex.smoothed_ctr(u, smoothing)), split(ex.bucket_metrics(u, n_buckets)),
                        0, 1, ["segment"])
    named = F.array(*[F.struct(F.lit(i).cast("long").alias("segment"), F.lit(os).alias("os"), F.lit(source).alias("source"))
                      for i, (os, source) in enumerate(segments)])
    rows = spark.range(1).select(F.inline(named)).withColumn("method", F.explode(F.array(*map(F.lit, METHODS))))
    return rows.join(tests, ["segment", "method"], "left").select(
        "os", "source", "method", F.coalesce("n_a", F.lit(0)).alias("n_a"), F.coalesce("n_b", F.lit(0)).alias("n_b"),
        "statistic", "p", F.when(F.col("p").isNotNull(), F.col("p") <= alpha).alias("significant"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) for cross-checking
# the standard runs above.  DuckDB has no t or normal distribution function,
# so tail probabilities integrate the density with Simpson's rule
# (2,000 panels), accurate to about 1e-9.
# ---------------------------------------------------------------------------

_UTC_DATE = "CAST(timezone('UTC', time) AS DATE)"

# Two-sided Student-t tail at (t, df): 1 - 2 C * integral of cos^(df-1) from 0 to atan(|t|/sqrt(df)).
_T_TAIL = """CASE WHEN t IS NULL OR df IS NULL THEN NULL ELSE LEAST(1.0, 1.0
    - 2.0 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi())
    * (SELECT atan(abs(t) / sqrt(df)) / 6000.0
              * sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                    * pow(cos(i * atan(abs(t) / sqrt(df)) / 2000.0), df - 1))
       FROM range(0, 2001) AS r(i))) END"""

# Two-sided normal tail at z: min(1, 2 * (1 - Phi(z))).
_Z_TAIL = """CASE WHEN z IS NULL THEN NULL WHEN z <= 0 THEN 1.0 ELSE LEAST(1.0, 1.0
    - 2.0 * (SELECT z / 6000.0 * sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                                      * exp(-pow(i * z / 2000.0, 2) / 2))
             FROM range(0, 2001) AS r(i)) / sqrt(2 * pi())) END"""


def _units_sql(start, end, arms=None) -> str:
    arm_filter = "" if arms is None else f" AND exp_group IN ({', '.join(str(a) for a in arms)})"
    return f"""units AS (
    SELECT exp_group, user_id, views, likes,
           CASE WHEN views = 0 THEN NULL ELSE likes::DOUBLE / views END AS ctr
    FROM (SELECT exp_group, user_id,
                 count(*) FILTER (WHERE action = 'view') AS views,
                 count(*) FILTER (WHERE action = 'like') AS likes
          FROM feed_actions
          WHERE {_UTC_DATE} BETWEEN DATE '{start}' AND DATE '{end}'
            AND exp_group IS NOT NULL{arm_filter}
          GROUP BY exp_group, user_id) AS per_user)"""


def _welch_sql(sample_cte: str, a, b, keys: str = "") -> str:
    """Welch test over a CTE ``s(keys..., g, v)``."""
    sel = f"{keys}, " if keys else ""
    grp = f" GROUP BY {keys}" if keys else ""
    return f"""{sample_cte},
m AS (
    SELECT {sel}count(v) FILTER (WHERE g = {a!r}) AS n_a, count(v) FILTER (WHERE g = {b!r}) AS n_b,
           avg(v) FILTER (WHERE g = {a!r}) AS mean_a, avg(v) FILTER (WHERE g = {b!r}) AS mean_b,
           var_samp(v) FILTER (WHERE g = {a!r}) AS var_a, var_samp(v) FILTER (WHERE g = {b!r}) AS var_b
    FROM s WHERE v IS NOT NULL AND g IN ({a!r}, {b!r}){grp}),
w AS (
    SELECT *,
           CASE WHEN n_a >= 2 AND n_b >= 2 AND NOT (var_a = 0 AND var_b = 0)
                THEN (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t,
           CASE WHEN n_a >= 2 AND n_b >= 2 AND NOT (var_a = 0 AND var_b = 0)
                THEN pow(var_a / n_a + var_b / n_b, 2)
                     / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) END AS df
    FROM m)"""


def _rank_sum_sql(sample_cte: str, a, b) -> str:
    """Mann-Whitney over a CTE ``s(g, v)``, from mid-ranks: U_a = R_a - n_a (n_a + 1) / 2."""
    return f"""WITH {sample_cte},
x AS (SELECT g, v FROM s WHERE v IS NOT NULL AND g IN ({a}, {b})),
r AS (SELECT g, rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0 AS mr FROM x),
agg AS (SELECT count(*) FILTER (WHERE g = {a}) AS n_a, count(*) FILTER (WHERE g = {b}) AS n_b,
               sum(mr) FILTER (WHERE g = {a}) AS r_a FROM r),
ties AS (SELECT coalesce(sum(c * c * c - c), 0) AS tt FROM (SELECT count(*)::DOUBLE AS c FROM x GROUP BY v) AS t),
u AS (SELECT n_a, n_b,
             CASE WHEN n_a > 0 AND n_b > 0 THEN coalesce(r_a, 0) - n_a * (n_a + 1) / 2.0 END AS u,
             n_a::DOUBLE * n_b / 12.0 * (n_a + n_b + 1
                 - tt / nullif((n_a + n_b)::DOUBLE * (n_a + n_b - 1), 0)) AS var
      FROM agg, ties),
zz AS (SELECT n_a, n_b, u,
              CASE WHEN u IS NOT NULL AND var > 0 THEN (abs(u - n_a * n_b / 2.0) - 0.5) / sqrt(var) END AS z
       FROM u)
SELECT n_a, n_b, u, z, {_Z_TAIL} AS p FROM zz"""


USER_CTR_SQL = f"WITH {_units_sql(START, END)} SELECT * FROM units"

ARM_SIZES_SQL = f"""WITH {_units_sql(AA_START, AA_END)}
SELECT exp_group, count(*) AS n_users, count(ctr) AS n_ctr FROM units GROUP BY exp_group"""

GLOBAL_CTR_SQL = f"""WITH {_units_sql(START, END)}
SELECT exp_group, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes)::DOUBLE / sum(views) END AS ctr
FROM units GROUP BY exp_group"""

WELCH_CTR_TEST_SQL = "WITH " + _welch_sql(
    f"{_units_sql(START, END, [ARM_A, ARM_B])}, s AS (SELECT exp_group AS g, ctr AS v FROM units)", ARM_A, ARM_B
) + f"\nSELECT n_a, n_b, mean_a, mean_b, t, df, {_T_TAIL} AS p FROM w"

MANN_WHITNEY_CTR_SQL = _rank_sum_sql(
    f"{_units_sql(START, END, [ARM_A, ARM_B])}, s AS (SELECT exp_group AS g, ctr AS v FROM units)", ARM_A, ARM_B
)

_SMOOTHED_CTE = f"""{_units_sql(START, END, [ARM_A, ARM_B])},
pooled AS (SELECT exp_group, CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes)::DOUBLE / sum(views) END AS r
           FROM units GROUP BY exp_group),
smoothed AS (
    SELECT u.exp_group, u.user_id, u.views, u.likes, u.ctr,
           CASE WHEN u.views + {SMOOTHING} = 0 THEN NULL
                ELSE (u.likes + {SMOOTHING} * p.r) / (u.views + {SMOOTHING}) END AS smoothed_ctr
    FROM units AS u JOIN pooled AS p USING (exp_group))"""

SMOOTHED_CTR_SQL = f"WITH {_SMOOTHED_CTE} SELECT * FROM smoothed"

SMOOTHED_CTR_TEST_SQL = "WITH " + _welch_sql(
    f"{_SMOOTHED_CTE}, s AS (SELECT exp_group AS g, smoothed_ctr AS v FROM smoothed)", ARM_A, ARM_B
) + f"\nSELECT n_a, n_b, mean_a, mean_b, t, df, {_T_TAIL} AS p FROM w"

LINEARIZED_LIKES_SQL = f"""WITH {_units_sql(START, END, [ARM_A, ARM_B])},
r AS (SELECT CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes)::DOUBLE / sum(views) END AS r
      FROM units WHERE exp_group = {ARM_A})
SELECT exp_group, user_id, views, likes, likes - r.r * views AS linearized_likes FROM units, r"""

WELCH_CTR_ALL_PAIRS_SQL = f"""WITH {_units_sql(START, END)},
m AS (SELECT exp_group AS arm, count(ctr) AS n, avg(ctr) AS mean, var_samp(ctr) AS var FROM units GROUP BY exp_group),
w AS (
    SELECT a.arm AS arm_a, b.arm AS arm_b, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
           CASE WHEN a.n >= 2 AND b.n >= 2 AND NOT (a.var = 0 AND b.var = 0)
                THEN (a.mean - b.mean) / sqrt(a.var / a.n + b.var / b.n) END AS t,
           CASE WHEN a.n >= 2 AND b.n >= 2 AND NOT (a.var = 0 AND b.var = 0)
                THEN pow(a.var / a.n + b.var / b.n, 2)
                     / (pow(a.var / a.n, 2) / (a.n - 1) + pow(b.var / b.n, 2) / (b.n - 1)) END AS df
    FROM m AS a JOIN m AS b ON a.arm < b.arm)
SELECT arm_a, arm_b, n_a, n_b, mean_a, mean_b, t, df, {_T_TAIL} AS p FROM w"""

_LINEARIZED_SAMPLES = f"""{_units_sql(START, END)},
pairs(control, treatment) AS (VALUES {", ".join(f"({c}, {t})" for c, t in LINEARIZED_PAIRS)}),
r AS (SELECT p.control, p.treatment,
             CASE WHEN sum(u.views) = 0 THEN NULL ELSE sum(u.likes)::DOUBLE / sum(u.views) END AS r
      FROM pairs AS p JOIN units AS u ON u.exp_group = p.control GROUP BY p.control, p.treatment),
s AS (
    SELECT p.control, p.treatment, 'ctr' AS method,
           CASE WHEN u.exp_group = p.control THEN 'a' ELSE 'b' END AS g, u.ctr AS v
    FROM pairs AS p JOIN units AS u ON u.exp_group IN (p.control, p.treatment)
    UNION ALL
    SELECT p.control, p.treatment, 'linearized' AS method,
           CASE WHEN u.exp_group = p.control THEN 'a' ELSE 'b' END AS g, u.likes - r.r * u.views AS v
    FROM pairs AS p JOIN units AS u ON u.exp_group IN (p.control, p.treatment)
    JOIN r ON r.control = p.control AND r.treatment = p.treatment)"""

LINEARIZED_CTR_COMPARISON_SQL = "WITH " + _welch_sql(
    _LINEARIZED_SAMPLES, "a", "b", "control, treatment, method"
) + f"\nSELECT control, treatment, method, n_a, n_b, t, {_T_TAIL} AS p FROM w"

CUPED_CTR_COMPARISON_SQL = f"""WITH {_units_sql(START, END)},
history AS (SELECT * FROM (WITH {_units_sql(AA_START, AA_END)} SELECT exp_group, user_id, ctr FROM units)),
pairs(control, treatment) AS (VALUES {", ".join(f"({c}, {t})" for c, t in LINEARIZED_PAIRS)}),
xy AS (SELECT p.control, p.treatment, u.exp_group AS arm, u.ctr AS y, h.ctr AS x
       FROM pairs AS p JOIN units AS u ON u.exp_group IN (p.control, p.treatment)
       LEFT JOIN history AS h ON h.exp_group = u.exp_group AND h.user_id = u.user_id
       WHERE u.ctr IS NOT NULL),
fit AS (SELECT control, treatment, avg(x) AS m, count(x) AS n_history, var_samp(y) AS var_y,
               CASE WHEN max(x) > min(x) THEN covar_samp(x, y) FILTER (WHERE x IS NOT NULL) / var_samp(x) ELSE 0 END AS theta
        FROM xy GROUP BY control, treatment),
adj AS (SELECT xy.*, fit.theta, fit.n_history, fit.var_y, y - coalesce(fit.theta * (x - fit.m), 0) AS z FROM xy JOIN fit USING (control, treatment)),
m AS (SELECT control, treatment, any_value(theta) AS theta, any_value(n_history) AS n_history, any_value(var_y) AS var_y,
             var_samp(z) AS var_z,
             count(*) FILTER (WHERE arm = control) AS n_a, count(*) FILTER (WHERE arm = treatment) AS n_b,
             avg(z) FILTER (WHERE arm = control) AS mean_a, avg(z) FILTER (WHERE arm = treatment) AS mean_b,
             var_samp(z) FILTER (WHERE arm = control) AS var_a, var_samp(z) FILTER (WHERE arm = treatment) AS var_b
      FROM adj GROUP BY control, treatment),
w AS (SELECT *, CASE WHEN n_a >= 2 AND n_b >= 2 AND NOT (var_a = 0 AND var_b = 0)
                     THEN (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t,
             CASE WHEN n_a >= 2 AND n_b >= 2 AND NOT (var_a = 0 AND var_b = 0)
                  THEN pow(var_a / n_a + var_b / n_b, 2)
                       / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) END AS df FROM m)
SELECT p.control, p.treatment, coalesce(n_a, 0) AS n_control, coalesce(n_b, 0) AS n_treatment, coalesce(n_history, 0) AS n_history,
       coalesce(theta, 0)::DOUBLE AS theta, mean_a AS mean_control, mean_b AS mean_treatment,
       CASE WHEN var_y > 0 THEN 1 - var_z / var_y END AS removed, t, {_T_TAIL} AS p
FROM pairs AS p LEFT JOIN w USING (control, treatment)"""

CTR_INFLUENTIAL_USERS_SQL = f"""WITH {_units_sql(START, END)},
s AS (SELECT *, sum(likes) OVER (PARTITION BY exp_group)::DOUBLE AS l, sum(views) OVER (PARTITION BY exp_group)::DOUBLE AS v FROM units),
i AS (SELECT exp_group, user_id, views, likes, l / v AS arm_ctr, (l - likes) / (v - views) AS ctr_without,
             l / v - (l - likes) / (v - views) AS influence
      FROM s WHERE v > 0 AND v > views)
SELECT exp_group, (row_number() OVER by_size)::INTEGER AS rank, user_id, views, likes, arm_ctr, ctr_without, influence FROM i
WINDOW by_size AS (PARTITION BY exp_group ORDER BY abs(influence) DESC, user_id)
QUALIFY row_number() OVER by_size <= 20"""

ARM_OVERLAP_USERS_SQL = f"""WITH per_arm AS (
    SELECT user_id, exp_group, count(*) AS c FROM feed_actions
    WHERE {_UTC_DATE} BETWEEN DATE '{START}' AND DATE '{END}' AND exp_group IS NOT NULL
    GROUP BY user_id, exp_group),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, exp_group) AS rn FROM per_arm)
SELECT user_id, count(*) AS n_arms, sum(c)::BIGINT AS rows, max(CASE WHEN rn = 1 THEN exp_group END) AS main_arm
FROM ranked GROUP BY user_id HAVING count(*) >= 2"""

ASSIGNED_ARM_SIZES_SQL = f"""WITH active AS (
    SELECT DISTINCT user_id FROM feed_actions WHERE {_UTC_DATE} BETWEEN DATE '{START}' AND DATE '{END}')
SELECT p.exp_group,
       count(*) FILTER (WHERE p.registered_at < TIMESTAMPTZ '{END} 00:00:00+00' + INTERVAL 1 DAY) AS registered,
       count(*) FILTER (WHERE p.registered_at < TIMESTAMPTZ '{END} 00:00:00+00' + INTERVAL 1 DAY
                        AND a.user_id IS NOT NULL) AS active
FROM user_profiles AS p LEFT JOIN active AS a ON a.user_id = p.user_id
GROUP BY p.exp_group"""

ARM_ASSIGNMENT_MISMATCH_SQL = f"""SELECT p.exp_group AS assigned_group, f.exp_group AS event_group,
       count(DISTINCT f.user_id) AS users, count(*) AS rows
FROM feed_actions AS f JOIN user_profiles AS p ON p.user_id = f.user_id
WHERE CAST(timezone('UTC', f.time) AS DATE) BETWEEN DATE '{START}' AND DATE '{END}'
  AND (f.exp_group IS NULL OR f.exp_group <> p.exp_group)
GROUP BY p.exp_group, f.exp_group"""

# Chi-square upper tail at (chi2, df): 1 - integral of the density, written with
# t = s^2 so the integrand 2 s^(df-1) e^(-s^2/2) / (2^(df/2) Gamma(df/2)) is smooth.
_CHI2_TAIL = """CASE WHEN chi2 IS NULL OR df IS NULL THEN NULL ELSE LEAST(1.0, GREATEST(0.0, 1.0
    - (SELECT sqrt(chi2) / 6000.0 * sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
              * 2 * pow(i * sqrt(chi2) / 2000.0, df - 1) * exp(-pow(i * sqrt(chi2) / 2000.0, 2) / 2))
       FROM range(0, 2001) AS r(i)) / exp((df / 2) * ln(2) + lgamma(df / 2)))) END"""

SAMPLE_RATIO_MISMATCH_SQL = f"""WITH {_units_sql(START, END)},
s AS (SELECT count(*) AS arms, sum(n)::BIGINT AS users, min(n) AS min_arm_users, max(n) AS max_arm_users,
             sum(n * n)::DOUBLE AS sq
      FROM (SELECT exp_group, count(*) AS n FROM units GROUP BY exp_group) AS per_arm),
c AS (SELECT *, CASE WHEN arms >= 2 AND users > 0 THEN arms * sq / users - users END AS chi2,
             CASE WHEN arms >= 2 THEN CAST(arms - 1 AS DOUBLE) END AS df FROM s)
SELECT arms, users, min_arm_users, max_arm_users, chi2, df, {_CHI2_TAIL} AS p FROM c"""


def _histogram_sql(values_cte: str, series_cols: list[str], edge_cols: list[str]) -> str:
    """Equal-width histograms over a CTE ``vals(series..., x)`` with automatic bins.

    Edges are shared inside each edge group; every bin of every series is listed.
    """
    ser = ", ".join(series_cols)
    edge_sel = ", ".join(edge_cols) + ", " if edge_cols else ""
    edge_grp = f" GROUP BY {', '.join(edge_cols)}" if edge_cols else ""
    on_edge = " AND ".join(f"v.{c} = e.{c}" for c in edge_cols) or "TRUE"
    on_edge_s = " AND ".join(f"s.{c} = e.{c}" for c in edge_cols) or "TRUE"
    width = """CASE WHEN q75 - q25 > 0
                THEN least((mx - mn) / (log2(n) + 1), greatest(2 * (q75 - q25) / pow(n, 1.0 / 3), (mx - mn) / (2 * sqrt(n))))
                ELSE (mx - mn) / (log2(n) + 1) END"""
    return f"""WITH {values_cte},
st AS (SELECT {edge_sel}count(x) AS n, min(x) AS mn, max(x) AS mx,
              quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75
       FROM vals{edge_grp}),
ed AS (SELECT {edge_sel}
              CASE WHEN mx > mn THEN mn ELSE mn - 0.5 END AS first,
              CASE WHEN mx > mn THEN mx ELSE mn + 0.5 END AS last,
              CASE WHEN mx > mn THEN greatest(1, CAST(ceil((mx - mn) / {width}) AS INTEGER)) ELSE 1 END AS bins
       FROM st WHERE n > 0),
p0 AS (SELECT v.*, e.first, e.last, e.bins,
              least(greatest(CAST(floor((v.x - e.first) * (e.bins / (e.last - e.first))) AS INTEGER) + 1, 1), e.bins) AS i0
       FROM vals AS v JOIN ed AS e ON {on_edge}),
p1 AS (SELECT *, CASE WHEN x < first + (i0 - 1) * ((last - first) / bins) THEN i0 - 1 ELSE i0 END AS i1 FROM p0),
p2 AS (SELECT *, CASE WHEN i1 < bins AND x >= first + i1 * ((last - first) / bins) THEN i1 + 1 ELSE i1 END AS bin
       FROM p1),
cnt AS (SELECT {ser}, bin, count(*) AS c FROM p2 GROUP BY ALL),
sp AS (SELECT s.*, e.first, e.last, e.bins, unnest(range(1, e.bins + 1)) AS bin
       FROM (SELECT DISTINCT {ser} FROM vals) AS s JOIN ed AS e ON {on_edge_s})
SELECT {", ".join(f"sp.{c}" for c in series_cols)}, sp.bin::INTEGER AS bin,
       sp.first + (sp.bin - 1) * ((sp.last - sp.first) / sp.bins) AS lo,
       CASE WHEN sp.bin = sp.bins THEN sp.last ELSE sp.first + sp.bin * ((sp.last - sp.first) / sp.bins) END AS hi,
       coalesce(cnt.c, 0) AS count
FROM sp LEFT JOIN cnt ON {" AND ".join(f"cnt.{c} = sp.{c}" for c in series_cols)} AND cnt.bin = sp.bin"""


CTR_HISTOGRAM_BY_ARM_SQL = _histogram_sql(
    f"{_units_sql(START, END, [ARM_A, ARM_B])}, vals AS (SELECT exp_group, ctr AS x FROM units WHERE ctr IS NOT NULL)",
    ["exp_group"], [],
)

AA_CTR_HISTOGRAM_SQL = _histogram_sql(
    f"{_units_sql(AA_START, AA_END, [AA_A, AA_B])}, vals AS (SELECT exp_group, ctr AS x FROM units WHERE ctr IS NOT NULL)",
    ["exp_group"], [],
)

SMOOTHED_CTR_HISTOGRAM_SQL = _histogram_sql(
    f"{_SMOOTHED_CTE}, vals AS (SELECT exp_group, smoothed_ctr AS x FROM smoothed WHERE smoothed_ctr IS NOT NULL)",
    ["exp_group"], [],
)

LINEARIZED_LIKES_HISTOGRAM_SQL = _histogram_sql(
    f"""{_units_sql(START, END)},
pairs(control, treatment) AS (VALUES {", ".join(f"({c}, {t})" for c, t in LINEARIZED_PAIRS)}),
r AS (SELECT p.control, p.treatment,
             CASE WHEN sum(u.views) = 0 THEN NULL ELSE sum(u.likes)::DOUBLE / sum(u.views) END AS r
      FROM pairs AS p JOIN units AS u ON u.exp_group = p.control GROUP BY p.control, p.treatment),
vals AS (SELECT p.control, p.treatment, u.exp_group, u.likes - r.r * u.views AS x
         FROM pairs AS p JOIN units AS u ON u.exp_group IN (p.control, p.treatment)
         JOIN r ON r.control = p.control AND r.treatment = p.treatment
         WHERE u.likes - r.r * u.views IS NOT NULL)""",
    ["control", "treatment", "exp_group"], ["control", "treatment", "exp_group"],
)


# XXH64 with seed 0 of one 8-byte little-endian integer (the standard public
# algorithm for an 8-byte input), with 64-bit wrap-around done in UHUGEINT.
_XXH_PRIMES = (11400714785074694791, 14029467366897019727, 1609587929392839161,
               9650029242287828579, 2870177450012600261)
_TWO_64 = 2**64


def _mul64(a: str, b) -> str:
    return f"(({a}) * ({b})::UHUGEINT) % {_TWO_64}::UHUGEINT"


def _rotl64(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {64 - r})) % {_TWO_64}::UHUGEINT)"


def _bucketed_units_sql(start, end, arms, n_buckets) -> str:
    p1, p2, p3, p4, p5 = _XXH_PRIMES
    return f"""{_units_sql(start, end, arms)},
h0 AS (SELECT *, (CASE WHEN user_id < 0 THEN user_id::HUGEINT + {_TWO_64} ELSE user_id::HUGEINT END)::UHUGEINT AS _u
       FROM units),
h1 AS (SELECT *, xor(({p5} + 8)::UHUGEINT, {_mul64(_rotl64(_mul64('_u', p2), 31), p1)}) AS _h FROM h0),
h2 AS (SELECT * REPLACE (({_mul64(_rotl64('_h', 27), p1)} + {p4}::UHUGEINT) % {_TWO_64}::UHUGEINT AS _h) FROM h1),
h3 AS (SELECT * REPLACE ({_mul64('xor(_h, _h >> 33)', p2)} AS _h) FROM h2),
h4 AS (SELECT * REPLACE ({_mul64('xor(_h, _h >> 29)', p3)} AS _h) FROM h3),
bucketed AS (SELECT exp_group, user_id, views, likes, ctr, CAST(xor(_h, _h >> 32) % {n_buckets} AS INTEGER) AS bucket
             FROM h4)"""


_BUCKETS_CTE = f"""{_bucketed_units_sql(START, END, [ARM_A, ARM_B], N_BUCKETS)},
buckets AS (
    SELECT exp_group, bucket, count(*) AS users, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
           CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes)::DOUBLE / sum(views) END AS bucket_ctr,
           CASE WHEN count(ctr) = 0 THEN NULL
                ELSE list_sort(list(ctr) FILTER (WHERE ctr IS NOT NULL))[
                         least(floor({BUCKET_Q}::DOUBLE * count(ctr)), count(ctr) - 1)::BIGINT + 1] END AS ctr_q
    FROM bucketed GROUP BY exp_group, bucket)"""

BUCKET_CTR_SQL = f"WITH {_BUCKETS_CTE} SELECT * FROM buckets"

BUCKET_WELCH_TEST_SQL = "WITH " + _welch_sql(
    f"{_BUCKETS_CTE}, s AS (SELECT exp_group AS g, bucket_ctr AS v FROM buckets)", ARM_A, ARM_B
) + f"\nSELECT n_a, n_b, mean_a, mean_b, t, df, {_T_TAIL} AS p FROM w"

BUCKET_MANN_WHITNEY_SQL = _rank_sum_sql(
    f"{_BUCKETS_CTE}, s AS (SELECT exp_group AS g, bucket_ctr AS v FROM buckets)", ARM_A, ARM_B
)

CTR_EXPERIMENT_REPORT_SQL = f"""WITH welch AS ({WELCH_CTR_TEST_SQL}),
rank_sum AS ({MANN_WHITNEY_CTR_SQL}),
smoothed AS ({SMOOTHED_CTR_TEST_SQL}),
bucket_rank_sum AS ({BUCKET_MANN_WHITNEY_SQL}),
bucket_welch AS ({BUCKET_WELCH_TEST_SQL})
SELECT 'welch_ctr' AS method, n_a, n_b, t AS statistic, p, p <= {ALPHA} AS significant FROM welch
UNION ALL SELECT 'mann_whitney_ctr', n_a, n_b, CASE WHEN p IS NOT NULL THEN u END, p, p <= {ALPHA} FROM rank_sum
UNION ALL SELECT 'welch_smoothed_ctr', n_a, n_b, t, p, p <= {ALPHA} FROM smoothed
UNION ALL SELECT 'mann_whitney_bucket_ctr', n_a, n_b, CASE WHEN p IS NOT NULL THEN u END, p, p <= {ALPHA} FROM bucket_rank_sum
UNION ALL SELECT 'welch_bucket_ctr', n_a, n_b, t, p, p <= {ALPHA} FROM bucket_welch"""
