"""Count (and sum) keyed points that fall inside keyed time windows.

The naive plan joins every window with every point of the same key and filters on
time. Its cost is |points of key| x |windows of key| per key: with a hot key (one
e-mail holding a third of all commits) one task explodes. Here the count inside
[start, end] is computed as C(<= end) - C(< start), where C(t) is the number of
points of the key up to t:

* per (key, day) totals are aggregated map-side and turned into a running total per
  key with a window whose size is the number of active days of the key (calendar
  bound, not row bound);
* the part of C(t) inside t's own day comes from a running sum over the points and
  window bounds of that (key, day), sorted by time.

No pair of (point, window) is ever produced, the hot key is spread over its days,
and the result is exact. Several kinds of points (say commits and merge requests)
are counted in the same pass, each against the same windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_START, _POINT, _END = 0, 1, 2  # order at equal time: start < point < end


def count_points_in_windows(windows: DataFrame, points: DataFrame, *, window_id: str,
                            key: str, start: str, end: str, ts: str,
                            point_key: str | None = None, value: str | None = None,
                            kind: str | None = None, kinds: list[str] | None = None) -> DataFrame:
    """Per window with at least one valid bound: ``n`` = points with equal key and
    start <= ts <= end, and ``total`` = sum of the long column ``value`` over them.

    ``windows`` has window_id, key, start, end; ``points`` has point_key (default:
    key), ts, and optionally value and a kind column. With ``kind``/``kinds`` the
    output has ``n_<kind>`` and ``total_<kind>`` for each listed kind instead.
    Windows with a null bound or start > end are absent (count them as 0).
    """
    kinds = kinds or [""]
    pk = point_key or key
    pts = points.select(
        F.col(pk).alias("_k"), F.col(ts).alias("_t"),
        (F.col(kind).cast("string") if kind else F.lit("")).alias("_g"),
        (F.col(value).cast("long") if value else F.lit(0).cast("long")).alias("_v"))
    pts = pts.filter(F.col("_k").isNotNull() & F.col("_t").isNotNull() & F.col("_g").isin(*kinds))
    id_type = windows.schema[window_id].dataType

    valid = windows.select(F.col(window_id).alias("_id"), F.col(key).alias("_k"),
                           F.col(start).alias("_s"), F.col(end).alias("_e")).filter(
        F.col("_k").isNotNull() & F.col("_s").isNotNull() & F.col("_e").isNotNull()
        & (F.col("_s") <= F.col("_e")))
    # Both bounds of a window, once per kind, in a single pass over the windows.
    bound = F.explode(F.array(F.struct(F.col("_s").alias("t"), F.lit(_START).alias("p")),
                              F.struct(F.col("_e").alias("t"), F.lit(_END).alias("p"))))
    bounds = (valid.select("_id", "_k", bound.alias("_b"))
              .select("_id", "_k", F.col("_b.t").alias("_t"), F.col("_b.p").alias("_p"),
                      F.explode(F.array(*[F.lit(g) for g in kinds])).alias("_g")))

    events = (pts.select(F.lit(None).cast(id_type).alias("_id"), "_k", "_t", "_g",
                         F.lit(_POINT).alias("_p"), F.lit(1).cast("long").alias("_n"), "_v")
              .unionByName(bounds.select("_id", "_k", "_t", "_g", "_p",
                                         F.lit(0).cast("long").alias("_n"),
                                         F.lit(0).cast("long").alias("_v")))
              .withColumn("_d", F.to_date("_t")))

    # Running totals of whole days before each day, per key (bound days included
    # with zero weight so every bound finds its day).
    daily = events.groupBy("_k", "_g", "_d").agg(F.sum("_n").alias("_dn"), F.sum("_v").alias("_dv"))
    before = Window.partitionBy("_k", "_g").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select("_k", "_g", "_d",
                         F.coalesce(F.sum("_dn").over(before), F.lit(0)).alias("_cn"),
                         F.coalesce(F.sum("_dv").over(before), F.lit(0)).alias("_cv"))

    # Running totals inside the bound's own day.
    same_day = Window.partitionBy("_k", "_g", "_d").orderBy("_t", "_p").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_bound = (events.select("_id", "_k", "_g", "_d", "_p",
                              F.sum("_n").over(same_day).alias("_rn"),
                              F.sum("_v").over(same_day).alias("_rv"))
                .filter(F.col("_p") != _POINT))
    cum = (at_bound.join(daily, ["_k", "_g", "_d"], "inner")
           .select("_id", "_g", "_p", (F.col("_rn") + F.col("_cn")).alias("_c"),
                   (F.col("_rv") + F.col("_cv")).alias("_cs")))
    sign = F.when(F.col("_p") == _END, 1).otherwise(-1)

    def agg_for(g):
        is_g = F.col("_g") == g
        sfx = f"_{g}" if g else ""
        return [F.sum(F.when(is_g, sign * F.col("_c"))).cast("long").alias("n" + sfx),
                F.sum(F.when(is_g, sign * F.col("_cs"))).cast("long").alias("total" + sfx)]

    out = cum.groupBy(F.col("_id").alias(window_id)).agg(*[a for g in kinds for a in agg_for(g)])
    if not value:
        out = out.drop(*[c for c in out.columns if c.startswith("total")])
    return out
