"""Statistical column expressions.

Spark SQL has no normal, chi-square or Student-t distribution functions, but it
ships Apache Commons Math; ``try_reflect`` calls its static special functions on
the JVM side.  These expressions only ever run on aggregated totals (a handful of
rows per experiment), so the reflective call costs nothing measurable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT2 = math.sqrt(2.0)


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *args).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def erfc(x: Column) -> Column:
    """Complementary error function; NULL for NULL input."""
    x = x.cast("double")
    return F.when(x.isNotNull(), _reflect("org.apache.commons.math3.special.Erf", "erfc", x))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic: erfc(|z| / sqrt 2)."""
    return erfc(F.abs(z) / F.lit(SQRT2))


def chi2_upper_tail(chi_square: Column, df: Column) -> Column:
    """P(X >= chi_square) for a chi-square variable with df degrees of freedom.

    Equals the regularized upper incomplete gamma Q(df/2, chi_square/2).  With
    df = 0 the statistic is 0 and the tail is 1.
    """
    chi_square = chi_square.cast("double")
    df = df.cast("double")
    q = _reflect(
        "org.apache.commons.math3.special.Gamma", "regularizedGammaQ",
        df / F.lit(2.0), chi_square / F.lit(2.0),
    )
    return (
        F.when(chi_square.isNull() | df.isNull(), F.lit(None).cast("double"))
        .when(df <= 0, F.lit(1.0))
        .otherwise(q)
    )


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail of Student's t: I_{df/(df+t^2)}(df/2, 1/2)."""
    t = t.cast("double")
    df = df.cast("double")
    x = df / (df + t * t)
    p = _reflect(
        "org.apache.commons.math3.special.Beta", "regularizedBeta",
        x, df / F.lit(2.0), F.lit(0.5),
    )
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), p)


def rounded_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half away from zero to ``digits`` decimals, exactly.

    Works on the integer counts rather than on a binary double, so 1/8 at two
    digits is 0.13 on every engine.  NULL when den is 0.  Counts are
    non-negative, so flooring after adding half is rounding half up.
    """
    scale = 10 ** digits
    num = num.cast("long")
    den = den.cast("long")
    scaled = F.floor(F.try_divide((num * F.lit(2 * scale) + den), den * F.lit(2)))
    return F.when(den != 0, scaled.cast("double") / F.lit(float(scale)))


def money(c: Column) -> Column:
    """Revenue as an exact decimal, so sums do not depend on row order.

    An amount of 20 or more digits before the point is no amount and gives NULL.
    """
    return c.try_cast("decimal(28,9)")


def money_round(c: Column, digits: int = 2) -> Column:
    """Round a decimal amount half away from zero and return it as a double."""
    return F.round(c, digits).cast("double")
