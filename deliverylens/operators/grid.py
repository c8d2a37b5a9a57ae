"""Dense grids of entity x period, generated per entity (no cross join)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_grid(entities: DataFrame, key: str, first: dt.date, last: dt.date,
                grain: str, out_col: str) -> DataFrame:
    """Every entity with every period start from ``first`` to ``last`` inclusive.

    ``grain`` is day, week or month, and ``first`` must start a period (a Monday for weeks, a
    first day for months).
    Each entity row expands into its own period list, so the grid is generated in
    the tasks that hold the entities.
    """
    seq = F.expr(f"sequence(DATE'{first.isoformat()}', DATE'{last.isoformat()}', INTERVAL 1 {grain.upper()})")
    return entities.select(F.col(key), F.explode(seq).alias(out_col))
