"""Exact and approximate order statistics as aggregate expressions.

Exact percentiles keep one (value, count) map per group that is merged map-side,
so memory follows the number of distinct values of a group, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_median(col: str) -> Column:
    """Smallest value with at least half of the values at or below it."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def continuous_percentile(col: str, p: float) -> Column:
    """Linear interpolation between closest ranks at position p*(n-1)."""
    return F.percentile(F.col(col), F.lit(p))


def approx_quantiles(col: str, ps: list[float], accuracy: int = 10_000) -> Column:
    """Array of approximate quantiles; each is an actual value with rank error at
    most 1/accuracy (bounded memory per group)."""
    return F.percentile_approx(F.col(col), ps, accuracy)
