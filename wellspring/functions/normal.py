"""Normal-distribution helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of Acklam's rational approximation to the inverse normal CDF
# (relative error below 1.2e-9), for the central region (a, b) and the tails (c, d).
_A = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
_B = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00)
_LOW = 0.02425


def _poly(coefs, x: Column) -> Column:
    out = F.lit(coefs[0])
    for c in coefs[1:]:
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Inverse of the standard normal CDF for 0 < p < 1; null outside."""
    q = p - F.lit(0.5)
    r = q * q
    central = _poly(_A, r) * q / (_poly(_B, r) * r + F.lit(1.0))
    lo = F.sqrt(F.lit(-2.0) * F.log(p))
    lower = _poly(_C, lo) / (_poly(_D, lo) * lo + F.lit(1.0))
    hi = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    upper = -_poly(_C, hi) / (_poly(_D, hi) * hi + F.lit(1.0))
    return (
        F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
        .when(p < F.lit(_LOW), lower)
        .when(p > F.lit(1 - _LOW), upper)
        .otherwise(central)
    )
