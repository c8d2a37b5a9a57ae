"""Pages and top-k lists with a total count attached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, order: list[Column], limit: int, offset: int = 0,
         total_col: str | None = "total") -> DataFrame:
    """Rows offset+1 .. offset+limit under ``order`` (make it total), plus the number
    of matching rows on every row. The sort is a per-partition top-(offset+limit)
    merge, and the total is a scalar subquery over partial counts."""
    out = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    if total_col:
        out = out.withColumn(total_col, df.select(F.count(F.lit(1))).scalar())
    return out


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under a total ``order`` with their rank 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
