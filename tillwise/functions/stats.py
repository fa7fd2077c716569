"""Statistical expressions: correlation, its p-value, the chi-square tail.

The special functions come from Apache Commons Math, which ships with Spark,
and are called through ``reflect`` so that they run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.exprs import col


def pearson(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation; null when fewer than two rows or a constant column."""
    x, y = col(x), col(y)
    den = F.sqrt(F.var_samp(x) * F.var_samp(y))
    return F.when(den > 0, F.covar_samp(x, y) / den)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def regularized_gamma_q(a: Column, x: Column) -> Column:
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        a.cast("double"),
        x.cast("double"),
    ).cast("double")


def correlation_p_value(r: str | Column, n: str | Column) -> Column:
    """Two-sided p-value of a correlation r over n rows under the t distribution:
    I(1 - r^2; (n - 2) / 2, 1/2)."""
    r, n = col(r), col(n)
    x = F.greatest(F.lit(0.0), F.lit(1.0) - r * r)
    return F.when(r.isNotNull() & (n > 2), regularized_beta(x, (n - 2) / F.lit(2.0), F.lit(0.5)))


def chi_square_survival(h: str | Column, dof: str | Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof / 2, h / 2)."""
    h, dof = col(h), col(dof)
    return F.when(h.isNotNull() & (dof > 0), regularized_gamma_q(dof / F.lit(2.0), F.greatest(h, F.lit(0.0)) / F.lit(2.0)))
