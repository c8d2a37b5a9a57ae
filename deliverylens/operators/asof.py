"""The latest state at or before each point in time, without pairs and without one task a key.

A window over a key would sort all its rows in one task, however many it has. Here rows are
sorted inside their (key, day) only. What was known before that day comes from a table with
one row for each key and day, whose size follows the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(points: DataFrame, states: DataFrame, key: str, at: str, since: str, cols: list[str],
                  out: str = "state") -> DataFrame:
    """Add the struct ``out`` to each point: the state with its key and the latest ``since`` up to ``at``.

    The struct holds ``since`` and ``cols``; among states of one instant, the one with the greatest
    ``cols`` (in their order) counts. It is null if no state is as old as the point. ``has_states`` tells
    whether the key has any dated state at all. States without key or time are ignored, and
    points without them are kept with a null state.
    """
    state = F.struct(since, *cols)
    known = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("k"), F.col(since).alias("t"), F.lit(0).alias("kind"), state.alias("s"))
    asked = points.select(F.struct("*").alias("point"), F.col(key).alias("k"), F.col(at).alias("t"))
    kinds = {name: kind for df in (known, asked) for name, kind in zip(df.columns, [f.dataType for f in df.schema], strict=True)}
    dated = F.col("k").isNotNull() & F.col("t").isNotNull()
    rows = (known.withColumn("point", F.lit(None).cast(kinds["point"]))
            .unionByName(asked.where(dated).withColumns({"kind": F.lit(1), "s": F.lit(None).cast(kinds["s"])}))
            .withColumn("day", F.to_date("t")))

    # The greatest state so far is the latest.
    so_far = Window.partitionBy("k", "day").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = rows.withColumn("s", F.max("s").over(so_far)).where("kind = 1")
    of_key = Window.partitionBy("k")
    days = rows.groupBy("k", "day").agg(F.max("s").alias("last")).select(
        "k", "day", F.max("last").over(of_key.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.max("last").over(of_key).isNotNull().alias("has_states"))
    found = same_day.join(days, ["k", "day"]).select("point", F.coalesce("s", "earlier").alias(out), "has_states")
    undated = asked.where(~dated).select("point", F.lit(None).cast(kinds["s"]).alias(out), F.lit(False).alias("has_states"))
    return found.unionByName(undated).select("point.*", out, "has_states")
