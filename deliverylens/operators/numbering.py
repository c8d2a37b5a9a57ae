"""Number rows 1, 2, 3, ... in a total order without sorting them in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, name: str, buckets: list[Column], order: list[Column]) -> DataFrame:
    """Add the int column ``name``: each row's place by ``buckets`` and then ``order``.

    Rows are sorted inside their bucket only; the sizes of earlier buckets, one row a
    bucket, give the rest. Choose buckets that begin the wanted order, such as the first
    letters of the first sort column. Nulls come first.
    """
    keys = [f"_b{i}" for i in range(len(buckets))]
    rows = df.withColumns(dict(zip(keys, buckets, strict=True)))
    earlier = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .select(*[F.col(k).alias(f"{k}s") for k in keys], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{k}s")) for k in keys])
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.withColumn("_in", inside).join(starts, same)
            .withColumn(name, (F.col("_start") + F.col("_in")).cast("int")).select(*df.columns, name))
