"""Week and month metrics per project, per person and globally.

Every job takes ``grain`` ('week' = ISO week starting Monday, 'month' = calendar
month) so each measure has a single implementation for both grains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.numeric import count_if, rnd, share_pct
from deliverylens.functions.periods import calendar_week_label, period_end, period_start
from deliverylens.functions.text import norm_email

DEPLOYED = "To Be Deployed"
PIPELINE_PROJECT = "([A-Z]{2,8})-[0-9]+"


def _pipeline_project():
    return F.nullif(F.regexp_extract("ref", PIPELINE_PROJECT, 1), F.lit(""))


def git_coverage(features: DataFrame) -> DataFrame:
    """Per project: share of tickets with linked commits and the resulting phase."""
    g = features.groupBy("ProjectKey").agg(
        share_pct(F.col("nb_commits") > 0, 1).alias("git_coverage_pct"))
    cov = F.col("git_coverage_pct")
    return g.withColumn("project_phase", F.when(cov == 0, "Phase 1 - Jira only")
                        .when(cov < 50, "Phase 2 - Transition").otherwise("Phase 2 - Jira+Git"))


def project_period_table(features: DataFrame, runs: DataFrame, grain: str) -> DataFrame:
    """Per project and period of creation: lead, cycle, velocity, WIP, bug rate,
    throughput, pipeline deployments / CFR / duration, and the project phase."""
    f = features.filter(F.col("ProjectKey").isNotNull() & F.col("Created").isNotNull())
    t = f.groupBy("ProjectKey", period_start("Created", grain).alias("_ps")).agg(
        rnd(F.avg("lead_time_hours")).alias("lead_time"), rnd(F.avg("cycle_time_hours")).alias("cycle_time"),
        F.count(F.lit(1)).alias("velocity"),
        count_if(~F.col("CurrentStatus").isin(DEPLOYED, "Done")).alias("wip"),
        share_pct(F.col("is_bug") == 1, 1).alias("bug_rate"))
    thr = (features.filter(F.col("ProjectKey").isNotNull() & F.col("ResolutionDate").isNotNull())
           .groupBy("ProjectKey", period_start("ResolutionDate", grain).alias("_ps"))
           .agg(F.count(F.lit(1)).alias("throughput")))
    p = (runs.select(_pipeline_project().alias("ProjectKey"), period_start("created_at", grain).alias("_ps"),
                     "is_production", "status", "duration_minutes")
         .filter(F.col("ProjectKey").isNotNull()).groupBy("ProjectKey", "_ps").agg(
        count_if(F.col("is_production")).cast("double").alias("deployment_frequency"),
        share_pct(F.col("status") == "failed", 2).alias("change_failure_rate"),
        rnd(F.avg("duration_minutes") / 60.0, 4).alias("mttr")))
    df = (t.join(thr, ["ProjectKey", "_ps"], "left").join(p, ["ProjectKey", "_ps"], "left")
          .join(git_coverage(features).filter(F.col("ProjectKey").isNotNull()), "ProjectKey", "left"))
    phase1 = F.col("project_phase") == "Phase 1 - Jira only"
    df = df.withColumns({
        "throughput": F.coalesce("throughput", F.lit(0)).cast("long"),
        **{c: F.when(phase1, F.lit(None).cast("double")).otherwise(F.col(c))
           for c in ["deployment_frequency", "change_failure_rate", "mttr"]},
    })
    measures = ["lead_time", "cycle_time", "velocity", "wip", "bug_rate", "throughput",
                "deployment_frequency", "change_failure_rate", "mttr", "project_phase"]
    if grain == "week":
        return df.select(
            F.concat_ws("_", "ProjectKey", F.col("_ps").cast("string")).alias("id"),
            F.col("ProjectKey").alias("project_id"), F.col("_ps").alias("week_start"),
            period_end("_ps", "week").alias("week_end"), calendar_week_label("_ps").alias("year_week"),
            *measures)
    ym = F.date_format("_ps", "yyyy-MM")
    return df.select(
        F.concat_ws("_", "ProjectKey", ym).alias("id"), F.col("ProjectKey").alias("project_id"),
        F.col("_ps").alias("month_start"), period_end("_ps", "month").alias("month_end"),
        ym.alias("year_month"), *measures)


def person_period_table(features: DataFrame, commits: DataFrame, mrs: DataFrame, grain: str) -> DataFrame:
    """Per person e-mail and period: tickets, done, commits, merged requests, bugs
    fixed, lead and cycle time, productivity score."""
    col = "week_start" if grain == "week" else "month_start"
    t = (features.select(norm_email("AssigneeEmail").alias("email"), period_start("Created", grain).alias(col),
                         "CurrentStatus", "lead_time_hours")
         .filter(F.col("email").isNotNull() & F.col(col).isNotNull())
         .groupBy("email", col).agg(
        F.count(F.lit(1)).alias("tickets"),
        count_if(F.col("CurrentStatus").isin(DEPLOYED, "Done")).alias("done"),
        rnd(F.avg("lead_time_hours")).alias("_t_lead")))
    c = (commits.select(norm_email("email").alias("email"), period_start("date", grain).alias(col))
         .filter(F.col("email").isNotNull()).groupBy("email", col).agg(F.count(F.lit(1)).alias("commits")))
    m = (mrs.filter((F.col("state") == "merged") & F.col("merged_at").isNotNull())
         .select(norm_email("author").alias("email"), period_start("merged_at", grain).alias(col),
                 "merge_time_hours")
         .filter(F.col("email").isNotNull()).groupBy("email", col).agg(
        F.count(F.lit(1)).alias("mrs_merged"), rnd(F.avg("merge_time_hours")).alias("_m_lead")))
    b = (features.filter((F.col("is_bug") == 1) & F.col("ResolutionDate").isNotNull())
         .select(norm_email("AssigneeEmail").alias("email"), period_start("ResolutionDate", grain).alias(col),
                 "cycle_time_hours")
         .filter(F.col("email").isNotNull()).groupBy("email", col).agg(
        F.count(F.lit(1)).alias("bugs_fixed"), rnd(F.avg("cycle_time_hours")).alias("cycle_time")))
    keys = (t.select("email", col).unionByName(c.select("email", col))
            .unionByName(m.select("email", col)).unionByName(b.select("email", col)).distinct())
    df = keys
    for side in (t, c, m, b):
        df = df.join(side, ["email", col], "left")
    df = df.withColumns({x: F.coalesce(x, F.lit(0)).cast("long")
                         for x in ["tickets", "done", "commits", "mrs_merged", "bugs_fixed"]})
    df = df.withColumn("lead_time", F.coalesce("_m_lead", "_t_lead"))
    prod = (3 * F.col("done") + 2 * F.col("mrs_merged") + 0.3 * F.least(F.col("commits"), F.lit(50))
            - 2 * F.col("bugs_fixed"))
    return df.select("email", col, "tickets", "done", "commits", "mrs_merged", "bugs_fixed",
                     "lead_time", "cycle_time", rnd(prod.cast("double")).alias("productivity"))


def period_ci_stats(runs: DataFrame, grain: str) -> DataFrame:
    return runs.groupBy(period_start("created_at", grain).alias("period")).agg(
        F.count(F.lit(1)).alias("total_pipes"), count_if(F.col("status") == "failed").alias("failed_pipes"),
        count_if(F.col("is_production")).alias("deploys"),
        share_pct(F.col("status") == "failed", 2).alias("cfr")).select(
        F.lit(grain).alias("grain"), "period", "total_pipes", "failed_pipes", "deploys", "cfr")


def period_mttr(jobs: DataFrame, features: DataFrame, grain: str) -> DataFrame:
    """Jobs MTTR (mean failed + mean success minutes, in hours) and bug lead time per
    period; combined as their half-sum with a missing side counted as 0, unless
    one side is empty altogether."""
    j = (jobs.filter(F.col("started_at").isNotNull())
         .groupBy(period_start("started_at", grain).alias("period")).agg(
        rnd(F.avg(F.when(F.col("status") == "failed", F.col("duration_minutes")))).alias("_fail"),
        rnd(F.avg(F.when(F.col("status") == "success", F.col("duration_minutes")))).alias("_fix")))
    j = j.select("period", rnd((F.coalesce("_fail", F.lit(0.0)) + F.coalesce("_fix", F.lit(0.0))) / 60.0)
                 .alias("mttr_jobs"))
    b = (features.filter((F.col("is_bug") == 1) & F.col("lead_time_hours").isNotNull()
                         & F.col("Created").isNotNull())
         .groupBy(period_start("Created", grain).alias("period"))
         .agg(rnd(F.avg("lead_time_hours")).alias("mttr_jira")))
    df = j.join(b, "period", "full_outer")
    jobs_empty = j.select(F.count(F.lit(1)) == 0).scalar()
    bugs_empty = b.select(F.count(F.lit(1)) == 0).scalar()
    mttr = (F.when(jobs_empty, F.col("mttr_jira")).when(bugs_empty, F.col("mttr_jobs"))
            .otherwise(rnd((F.coalesce("mttr_jobs", F.lit(0.0)) + F.coalesce("mttr_jira", F.lit(0.0))) / 2.0)))
    return df.select(F.lit(grain).alias("grain"), "period", "mttr_jobs", "mttr_jira", mttr.alias("mttr"))


def individual_period_metrics(features: DataFrame, runs: DataFrame, jobs: DataFrame, grain: str) -> DataFrame:
    """Per assignee and creation period, with the period's global CFR and MTTR."""
    bug = F.col("is_bug") == 1
    g = (features.filter(F.col("Created").isNotNull())
         .groupBy("Assignee", period_start("Created", grain).alias("period")).agg(
        F.count(F.lit(1)).alias("nb_tickets_assigned"),
        count_if(F.col("CurrentStatus") == DEPLOYED).alias("nb_tickets_deployed"),
        count_if(bug).alias("nb_bugs_assigned"),
        count_if(bug & (F.col("CurrentStatus") == DEPLOYED)).alias("_bugs_deployed"),
        rnd(F.avg("lead_time_hours")).alias("avg_lead_time_hours"),
        rnd(F.avg("cycle_time_hours")).alias("avg_cycle_time_hours"),
        rnd(F.avg("time_blocked_hours")).alias("avg_time_blocked_hours"),
        share_pct(F.col("is_delayed") == 0, 1).alias("on_time_rate"),
        F.sum("nb_commits").cast("long").alias("nb_commits_linked"),
        F.sum("nb_mrs").cast("long").alias("_mrs")))
    g = g.withColumns({
        "nb_bugs_resolved": F.least("_bugs_deployed", "nb_bugs_assigned"),
        "nb_mrs_linked": F.least("_mrs", "nb_commits_linked"),
    })
    cfr = period_ci_stats(runs, grain).select("period", F.col("cfr").alias("_cfr"))
    mt = period_mttr(jobs, features, grain).select("period", F.col("mttr").alias("_mttr"))
    g = g.join(cfr, "period", "left").join(mt, "period", "left")
    lead = F.when(F.col("avg_lead_time_hours").isNull() | (F.col("avg_lead_time_hours") == 0), F.lit(9999.0)) \
        .otherwise(F.col("avg_lead_time_hours"))
    blocked = F.col("avg_time_blocked_hours")
    score = (0.4 * F.col("on_time_rate")
             + F.when(lead < 24, 30).when(lead < 168, 20).when(lead < 720, 10).otherwise(0)
             + F.when(blocked.isNull() | (blocked == 0), 20).when(blocked < 24, 10).otherwise(0)
             + F.when(F.col("nb_tickets_deployed") >= 10, 10).when(F.col("nb_tickets_deployed") >= 5, 5).otherwise(0))
    return g.select(
        F.lit(grain).alias("grain"), "Assignee", "period", "nb_tickets_assigned", "nb_tickets_deployed",
        "nb_bugs_assigned", "nb_bugs_resolved", "avg_lead_time_hours", "avg_cycle_time_hours",
        "avg_time_blocked_hours", "on_time_rate", "nb_commits_linked", "nb_mrs_linked",
        F.coalesce("_cfr", F.lit(0.0)).alias("cfr"), F.coalesce("_mttr", F.lit(0.0)).alias("mttr"),
        rnd(F.least(F.lit(100.0), score), 1).alias("performance_score"))


def project_period_metrics(features: DataFrame, runs: DataFrame, grain: str) -> DataFrame:
    """Per project and period: tickets and pipelines side by side (full outer)."""
    t = (features.filter(F.col("ProjectKey").isNotNull() & F.col("Created").isNotNull())
         .groupBy(F.col("ProjectKey").alias("project"), period_start("Created", grain).alias("period")).agg(
        F.count(F.lit(1)).alias("tickets"), count_if(F.col("CurrentStatus") == DEPLOYED).alias("done"),
        count_if(F.col("is_bug") == 1).alias("bugs"), rnd(F.avg("lead_time_hours")).alias("avg_lead"),
        rnd(F.avg("cycle_time_hours")).alias("avg_cycle")))
    p = (runs.select(_pipeline_project().alias("project"), period_start("created_at", grain).alias("period"),
                     "is_production", "status")
         .filter(F.col("project").isNotNull()).groupBy("project", "period").agg(
        count_if(F.col("is_production")).alias("deploys"),
        share_pct(F.col("status") == "failed", 2).alias("cfr")))
    df = t.join(p, ["project", "period"], "full_outer")
    df = df.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ["tickets", "done", "bugs", "deploys"]})
    per_week = (F.col("deploys").cast("double") if grain == "week"
                else F.col("deploys") / (F.dayofmonth(F.last_day("period")) / 7.0))
    return df.select(F.lit(grain).alias("grain"), "project", "period", "tickets", "done", "bugs",
                     "avg_lead", "avg_cycle", "deploys", rnd(per_week).alias("deploy_freq"), "cfr")
