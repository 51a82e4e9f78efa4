"""Test statistics and tail probabilities as Spark columns.

Spark SQL has no Student-t or normal distribution function, but its classpath
ships Apache Commons Math.  ``try_reflect`` calls the regularized incomplete
beta function and the complementary error function directly.  They run once
per comparison, after aggregation, never per event row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.call_function(
        "try_reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]
    ).cast("double")


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with real ``df`` at ``t``.

    ``P(|T| >= |t|) = I_x(df/2, 1/2)`` with ``x = df / (df + t^2)``.
    """
    x = df / (df + t * t)
    p = _reflect_double(
        "org.apache.commons.math3.special.Beta", "regularizedBeta", x, df / 2.0, F.lit(0.5)
    )
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), F.least(F.lit(1.0), p))


def normal_two_sided(z: Column) -> Column:
    """``min(1, 2 * (1 - Phi(z)))`` for a non-negative ``z``, via ``erfc(z / sqrt 2)``."""
    p = _reflect_double("org.apache.commons.math3.special.Erf", "erfc", z / F.sqrt(F.lit(2.0)))
    return F.when(z.isNotNull(), F.least(F.lit(1.0), p))


def welch(n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column):
    """Welch's unequal-variance t-test from per-sample moments.

    Returns ``(t, df, p)`` columns.  All three are NULL when a sample has fewer
    than two values or both sample variances are zero.
    """
    v_a = var_a / n_a
    v_b = var_b / n_b
    defined = (n_a >= 2) & (n_b >= 2) & ~((var_a == 0) & (var_b == 0))
    t = F.when(defined, (mean_a - mean_b) / F.sqrt(v_a + v_b))
    df = F.when(
        defined,
        (v_a + v_b) * (v_a + v_b) / (v_a * v_a / (n_a - 1) + v_b * v_b / (n_b - 1)),
    )
    return t, df, student_t_two_sided(t, df)


def chi_square_upper(chi2: Column, df: Column) -> Column:
    """Upper tail ``P(X >= chi2)`` of the chi-square distribution with ``df`` degrees of freedom.

    Equals the regularized upper incomplete gamma ``Q(df / 2, chi2 / 2)``.
    """
    q = _reflect_double(
        "org.apache.commons.math3.special.Gamma", "regularizedGammaQ", df / 2.0, chi2 / 2.0
    )
    return F.when(chi2.isNotNull() & df.isNotNull() & (df > 0), F.least(F.lit(1.0), q))
