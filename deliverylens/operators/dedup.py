"""Ordered de-duplication: one row per key, chosen by a total order."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """Keep, for each key, the first row under ``order``.

    ``order`` should end with enough columns to make it total so that the kept row
    never depends on partitioning. Null keys form one group, like ``dropDuplicates``.
    One shuffle on the key; each key holds only its own repeats, so no task grows
    with a hot value elsewhere in the table.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_keep_rn", F.row_number().over(w))
              .filter(F.col("_keep_rn") == 1).drop("_keep_rn"))


def total_order(df: DataFrame, first: list[Column], exclude: Collection[str] = ()) -> list[Column]:
    """``first`` followed by every other column ascending (nulls last) as tie-breakers."""
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in exclude]
    return list(first) + rest
