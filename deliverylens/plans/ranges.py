"""People and lead times of any project and date range, from stored daily summaries.

Distinct people and percentiles can't be added up from daily figures. Sketches can: each
day keeps a small one of its committers and one of its lead times, and a range merges
those of its days. Raw rows are read once, when the summaries are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sizes of the sketches: distinct counts are mostly off by 1 %, percentiles by less than 1 % of the ranks.
PEOPLE_BITS, LEAD_TIMES = 13, 400


def daily_summaries(commit_facts: DataFrame, features: DataFrame, projects: DataFrame) -> DataFrame:
    """One row for each project and day with commits or with new tickets whose lead time is known."""
    commits = (commit_facts.join(projects.select("project_key", "project_code"), "project_key")
               .groupBy("project_code", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day"))
               .agg(F.count(F.lit(1)).alias("commits"), F.hll_sketch_agg("canonical_email", PEOPLE_BITS).alias("people")))
    tickets = (features.where("lead_time_hours is not null and Created is not null and ProjectKey is not null")
               .groupBy(F.col("ProjectKey").alias("project_code"), F.to_date("Created").alias("day"))
               .agg(F.count(F.lit(1)).alias("tickets"), F.kll_sketch_agg_double("lead_time_hours", LEAD_TIMES).alias("lead_times")))
    return commits.join(tickets, ["project_code", "day"], "full_outer").fillna(0, ["commits", "tickets"])


def over_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Figures for each (``project_code``, ``date_from``, ``date_to``) of ``ranges``, both days included.

    ``commits`` and ``tickets`` are exact; ``people``, ``lead_p50`` and ``lead_p90`` are estimates. A range
    without records has zeros, and no lead times.
    """
    keys = ["project_code", "date_from", "date_to"]
    asked = ranges.select(*keys).distinct()
    days = asked.where("date_from <= date_to").withColumn("day", F.explode(F.sequence("date_from", "date_to")))
    merged = days.join(summaries, ["project_code", "day"]).groupBy(*keys).agg(
        F.sum("commits").alias("commits"), F.hll_union_agg("people").alias("people"),
        F.sum("tickets").alias("tickets"), F.kll_merge_agg_double("lead_times", LEAD_TIMES).alias("lead_times"))

    def lead(q: float):
        return F.when(F.col("tickets") > 0, F.kll_sketch_get_quantile_double("lead_times", F.lit(q)))
    found = merged.select(
        *keys, "commits", F.least(F.hll_sketch_estimate("people"), "commits").alias("people"), "tickets",
        lead(0.5).alias("lead_p50"), lead(0.9).alias("lead_p90"))
    return asked.join(found, keys, "left").fillna(0, ["commits", "people", "tickets"])
