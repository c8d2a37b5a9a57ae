"""Immediate successor of each row in a time order, without one task per group.

A window partitioned only by the group key sorts a whole group in one task; with a
group holding a third of all rows that task is the job. Rows are first split into
calendar-day buckets: inside a bucket ``lead`` gives the successor; the last row
of a bucket takes the first row of the group's next non-empty bucket, found on a
table with one row per (group, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_successor(df: DataFrame, group: list[str], ts: str, tie: str, cols: list[str],
                   bucket: Column | None = None) -> DataFrame:
    """Add ``next_<c>`` for every c in ``cols``: the value on the row that immediately
    follows in order (ts, tie) within ``group`` (an empty list means one global
    order). Null on the last row. ``ts`` must be non-null."""
    bucket = bucket if bucket is not None else F.date_trunc("day", F.col(ts))
    b = df.withColumn("_bk", bucket)
    keys = list(group) + ["_bk"]
    w = Window.partitionBy(*keys).orderBy(ts, tie)
    carried = list(dict.fromkeys(cols + [tie]))
    for c in carried:
        b = b.withColumn(f"_lead_{c}", F.lead(c).over(w))
    b = b.withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())

    firsts = b.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c).alias(c) for c in carried]),
                 F.struct(F.col(ts), F.col(tie))).alias("_first"))
    wb = Window.partitionBy(*group).orderBy("_bk") if group else Window.orderBy("_bk")
    nxt = firsts.select(*keys, F.lead("_first").over(wb).alias("_next_first"))

    out = b.join(nxt, keys, "left")
    for c in cols:
        out = out.withColumn(
            f"next_{c}",
            F.when(F.col("_is_last"), F.col("_next_first").getField(c))
             .otherwise(F.col(f"_lead_{c}")))
    drop = [f"_lead_{c}" for c in carried] + ["_is_last", "_next_first", "_bk"]
    return out.drop(*drop)
