"""Rounding, durations and ratios used by every metric."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, digits: int = 2) -> Column:
    """Round half up on the decimal value (140.515 -> 140.52).

    The double is first fixed to 6 decimals, so a mean that lands a hair below a
    tie through binary error (5.8149999999 for 5.815) still rounds up.
    """
    return F.round(_c(c).cast("double").cast("decimal(38,6)"), digits).cast("double")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from start to end (may be negative), unrounded."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(3_600_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(60_000_000.0)


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true (nulls count as false)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def pct(num: Column, den: Column, digits: int) -> Column:
    """num / den * 100 rounded; null when den is 0 or null."""
    return rnd(F.try_divide(num * F.lit(100.0), F.nullif(den, F.lit(0))), digits)


def share_pct(cond: Column, digits: int) -> Column:
    """Share of rows of the group where cond holds, in percent."""
    return pct(F.sum(F.when(cond, 1).otherwise(0)).cast("double"), F.count(F.lit(1)), digits)


def mean_round(c: Column | str, digits: int = 2) -> Column:
    return rnd(F.avg(_c(c)), digits)


def clamp0(c: Column) -> Column:
    """greatest(c, 0.0): a null input gives 0.0 because greatest skips nulls."""
    return F.greatest(c, F.lit(0.0))
