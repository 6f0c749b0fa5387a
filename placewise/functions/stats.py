"""Statistical expressions: Student's t test from per-arm summaries.

The two-sided p-value of t at ``df`` degrees of freedom is the regularized
incomplete beta function I_x(df/2, 1/2) at x = df / (df + t^2).  Spark ships
Apache Commons Math, so the function is evaluated in the JVM through
``reflect``; the result is exact to double precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t; NULL when t or df is NULL or df < 1."""
    t = t.cast("double")
    df = df.cast("double")
    x = df / (df + t * t)
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        df / F.lit(2.0),
        F.lit(0.5),
    ).cast("double")
    return F.when(t.isNotNull() & df.isNotNull() & (df >= 1), beta)


def pooled_t_test(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column, alpha: float = 0.05):
    """Pooled-variance two-sample t test from counts, means and sample variances.

    Returns columns (t_statistic, df, p_value, is_significant).  t, p and the
    significance flag are NULL when the pooled variance is 0 or df < 1.
    """
    n1d, n2d = n1.cast("double"), n2.cast("double")
    df = (n1 + n2 - 2).cast("long")
    s2 = ((n1d - 1) * F.coalesce(v1, F.lit(0.0)) + (n2d - 1) * F.coalesce(v2, F.lit(0.0))) / (n1d + n2d - 2)
    ok = (df >= 1) & (s2 > 0)
    t = F.when(ok, (m1 - m2) / F.sqrt(s2 * (F.lit(1.0) / n1d + F.lit(1.0) / n2d)))
    p = F.when(ok, student_t_two_sided_p(t, df))
    sig = p < F.lit(float(alpha))
    return t.alias("t_statistic"), F.when(df >= 0, df).alias("df"), p.alias("p_value"), sig.alias("is_significant")
