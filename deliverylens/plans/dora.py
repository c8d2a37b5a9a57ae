"""DORA metrics: global KPIs, by source, by project, weekly trends, CI recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.functions import levels
from deliverylens.functions.numeric import count_if, hours_between, pct, rnd, share_pct
from deliverylens.functions.periods import calendar_week_label, month_start, week_start
from deliverylens.functions.text import norm_email, project_of_key
from deliverylens.operators.contains_join import contains_join
from deliverylens.operators.grid import period_grid
from deliverylens.operators.sequence import with_successor
from deliverylens.operators.stats import approx_quantiles, lower_median

DEPLOYED = "To Be Deployed"


def _kpi_measures(features: DataFrame, commits: DataFrame, mrs: DataFrame, runs: DataFrame, jobs: DataFrame,
                  by: list[str]) -> list[DataFrame]:
    """What the KPIs are made of, one table for each source, in total or for each value of ``by``."""
    def mean_minutes(status):
        return rnd(F.avg(F.when(F.col("status") == status, F.col("duration_minutes"))))

    lead = F.col("lead_time_hours")
    bug_lead = F.when(F.col("IssueType").isin("Bug", "bug"), lead)
    git_only = mrs.filter((F.col("state") == "merged") & F.col("TicketKey").isNull())
    return [
        runs.groupBy(*by).agg(
            count_if(F.col("is_production")).alias("total_deploys"), F.count(F.lit(1)).alias("total_pipelines"),
            count_if(F.col("status") == "failed").alias("failed_pipelines"),
            F.floor((F.unix_micros(F.max("created_at")) - F.unix_micros(F.min("created_at")))
                    / F.lit(86_400_000_000)).alias("_days")),
        features.groupBy(*by).agg(
            rnd(F.avg(lead)).alias("lead_time_jira_hours"), F.count(lead).alias("_nj"),
            rnd(F.avg(bug_lead)).alias("mttr_jira_hours"), F.count(bug_lead).alias("nb_bugs_jira")),
        git_only.groupBy(*by).agg(rnd(F.avg("merge_time_hours")).alias("lead_time_git_hours"), F.count(F.lit(1)).alias("_ng")),
        jobs.groupBy(*by).agg(
            mean_minutes("failed").alias("avg_job_fail_min"), mean_minutes("success").alias("avg_job_fix_min"),
            count_if(F.col("status") == "failed").alias("nb_failed_jobs"),
            count_if(F.col("status") == "success").alias("nb_success_jobs")),
        commits.groupBy(*by).agg(count_if(F.col("TicketKey").isNotNull()).alias("commits_jira_git"),
                                 count_if(F.col("TicketKey").isNull()).alias("commits_git_only")),
    ]


def _kpi_row(row: DataFrame, *first: str) -> DataFrame:
    """Rates, global figures and levels from the measures, after the columns ``first``."""
    row = row.fillna(0.0, ["mttr_jira_hours", "avg_job_fail_min", "avg_job_fix_min"])
    weeks = F.greatest(F.lit(1.0), F.coalesce(F.col("_days"), F.lit(0)) / F.lit(7.0))
    jira, git = F.col("lead_time_jira_hours"), F.col("lead_time_git_hours")
    both = rnd((jira * F.col("_nj") + git * F.col("_ng")) / (F.col("_nj") + F.col("_ng")))
    row = row.withColumns({
        "deploy_freq_per_week": rnd(F.col("total_deploys") / weeks),
        "lead_time_global_hours": F.when(jira.isNull(), git).when(git.isNull(), jira).otherwise(both),
        "cfr_pct": pct(F.col("failed_pipelines").cast("double"), F.col("total_pipelines"), 2),
        "mttr_jobs_hours": rnd((F.col("avg_job_fail_min") + F.col("avg_job_fix_min")) / 60.0),
    })
    j, g = F.col("mttr_jira_hours"), F.col("mttr_jobs_hours")
    row = row.withColumn("mttr_global_hours",
                         F.when((j != 0) & (g != 0), rnd((j + g) / 2.0))
                          .when(j != 0, j).otherwise(g))
    row = row.withColumns({
        "deploy_freq_level": levels.freq_level(F.col("deploy_freq_per_week")),
        "lead_time_level": levels.lead_level(F.col("lead_time_global_hours")),
        "cfr_level": levels.cfr_level(F.col("cfr_pct")),
        "mttr_level": levels.mttr_level(F.col("mttr_global_hours")),
    })
    return row.select(
        *first, "deploy_freq_per_week", "deploy_freq_level", "lead_time_jira_hours", "lead_time_git_hours",
        "lead_time_global_hours", "lead_time_level", "cfr_pct", "cfr_level", "mttr_jira_hours",
        "mttr_jobs_hours", "mttr_global_hours", "mttr_level", "commits_jira_git", "commits_git_only",
        "total_deploys", "total_pipelines", "failed_pipelines", "nb_bugs_jira", "nb_failed_jobs",
        "nb_success_jobs", "avg_job_fail_min", "avg_job_fix_min")


def dora_kpis(features: DataFrame, commits: DataFrame, mrs: DataFrame, runs: DataFrame,
              jobs: DataFrame) -> DataFrame:
    """One-row KPI table. The measures of each source are one scalar subquery, so a source
    is read once and Spark assembles the row without collecting anything."""
    measures = _kpi_measures(features, commits, mrs, runs, jobs, [])
    row = features.sparkSession.range(1).select(*[table.select(F.struct("*")).scalar().alias(f"_{i}") for i, table in enumerate(measures)])
    return _kpi_row(row.select(*[F.col(f"_{i}.{c}") for i, table in enumerate(measures) for c in table.columns]))


def dora_kpis_by_team(features: DataFrame, commits: DataFrame, mrs: DataFrame, runs: DataFrame, jobs: DataFrame,
                      teams: DataFrame) -> DataFrame:
    """The KPI row of every team in ``teams``, over the records that have its name in ``team``.

    A team without records has zero counts and rates, and no lead times.
    """
    row = teams.select("team")
    for table in _kpi_measures(features, commits, mrs, runs, jobs, ["team"]):
        row = row.join(table, "team", "left")
    counts = [c for c, kind in row.dtypes if kind == "bigint" and c != "_days"]
    return _kpi_row(row.fillna(0, counts), "team").fillna(0.0, ["cfr_pct"]).withColumns({
        "cfr_level": levels.cfr_level(F.col("cfr_pct")),
        "lead_time_level": F.when(F.col("lead_time_global_hours").isNotNull(), F.col("lead_time_level")),
    })


def dora_summary(kpis: DataFrame) -> DataFrame:
    """The KPI row unpivoted into eight (metric, source, value, unit, level) rows."""
    k = kpis.withColumns({
        "_lj": levels.lead_level(F.col("lead_time_jira_hours")),
        "_lg": levels.lead_level(F.col("lead_time_git_hours")),
        "_mj": levels.mttr_level(F.col("mttr_jira_hours")),
        "_mg": levels.mttr_level(F.col("mttr_jobs_hours")),
    })
    rows = [
        ("Lead Time for Changes", "jira+git", "lead_time_jira_hours", "heures", "_lj"),
        ("Lead Time (git_only)", "git_only", "lead_time_git_hours", "heures", "_lg"),
        ("Lead Time (global)", "hybride", "lead_time_global_hours", "heures", "lead_time_level"),
        ("Deployment Frequency", "git", "deploy_freq_per_week", "/semaine", "deploy_freq_level"),
        ("Change Failure Rate", "git", "cfr_pct", "%", "cfr_level"),
        ("MTTR (jira+git)", "jira+git", "mttr_jira_hours", "heures", "_mj"),
        ("MTTR (git_only/jobs)", "git_only", "mttr_jobs_hours", "heures", "_mg"),
        ("MTTR (global)", "hybride", "mttr_global_hours", "heures", "mttr_level"),
    ]
    args = ", ".join(f"'{m}', '{s}', CAST(`{v}` AS DOUBLE), '{u}', `{lv}`" for m, s, v, u, lv in rows)
    return k.select(F.expr(f"stack({len(rows)}, {args}) AS (metric, source, value, unit, dora_level)"))


def dora_by_source(features: DataFrame, mrs: DataFrame) -> DataFrame:
    """Lead time of tracker tickets vs git-only merged requests: count, mean, lower median."""
    def stats(df, col, name, desc):
        return df.filter(F.col(col).isNotNull()).agg(
            F.count(F.lit(1)).alias("nb_items"), rnd(F.avg(col)).alias("avg_lead_time"),
            rnd(lower_median(col)).alias("median_lead_time")).select(
            F.lit(name).alias("data_source"), "nb_items", "avg_lead_time", "median_lead_time",
            F.lit(desc).alias("description"))
    git = mrs.filter((F.col("state") == "merged") & F.col("TicketKey").isNull())
    return (stats(features, "lead_time_hours", "jira+git", "Tickets Jira avec commits Git liés")
            .unionByName(stats(git, "merge_time_hours", "git_only", "MRs Git sans ticket Jira")))


def dora_weekly_trend(runs: DataFrame) -> DataFrame:
    """Pipelines, successes, failures, CFR and deployments per week label
    (calendar year + ISO week; the label groups, not the date)."""
    return (runs.groupBy(calendar_week_label("created_at").alias("week")).agg(
        F.count(F.lit(1)).alias("total_pipelines"),
        count_if(F.col("status") == "success").alias("success_pipelines"),
        count_if(F.col("status") == "failed").alias("failed_pipelines"),
        share_pct(F.col("status") == "failed", 2).alias("change_failure_rate"),
        count_if(F.col("is_production")).alias("deployment_count"))
        .orderBy("week"))


def weekly_ci_by_start(runs: DataFrame) -> DataFrame:
    """The weekly CI trend grouped by ISO week start (Monday) instead of the label."""
    return runs.groupBy(week_start("created_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("total_pipelines"),
        count_if(F.col("status") == "success").alias("success_pipelines"),
        count_if(F.col("status") == "failed").alias("failed_pipelines"),
        share_pct(F.col("status") == "failed", 2).alias("change_failure_rate"),
        count_if(F.col("is_production")).alias("deployment_count"))


def job_stats(jobs: DataFrame) -> DataFrame:
    return (jobs.groupBy("name", "status").agg(
        F.count(F.lit(1)).alias("nb_jobs"), rnd(F.avg("duration_minutes")).alias("avg_duration_min"))
        .orderBy("name", "status"))


def project_pipelines(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Pipelines of each project: upper-cased ref contains the project key. A
    pipeline can belong to several projects ('PAY' is inside 'APAY')."""
    keys = features.select("ProjectKey").filter(F.col("ProjectKey").isNotNull())
    r = runs.withColumn("_ref_u", F.upper("ref"))
    return contains_join(r, "_ref_u", keys, "ProjectKey").drop("_ref_u")


def recoveries(pipes: DataFrame, group: list[str]) -> DataFrame:
    """Failed pipelines whose immediate successor (by created_at, pipeline_id within
    ``group``) is a success, with the recovery time in hours."""
    s = with_successor(pipes, group, "created_at", "pipeline_id",
                       ["status", "created_at", "pipeline_id"])
    return (s.filter((F.col("status") == "failed") & (F.col("next_status") == "success"))
            .select(*group, F.col("pipeline_id").alias("failed_pipeline_id"),
                    F.col("next_pipeline_id").alias("recovery_pipeline_id"),
                    F.col("created_at").alias("failed_at"),
                    F.col("next_created_at").alias("recovered_at"),
                    hours_between("created_at", "next_created_at").alias("_hours")))


def project_ci_recovery(features: DataFrame, runs: DataFrame) -> DataFrame:
    rec = recoveries(project_pipelines(features, runs), ["ProjectKey"])
    return rec.select("ProjectKey", "failed_pipeline_id", "recovery_pipeline_id", "failed_at",
                      "recovered_at", rnd(F.col("_hours")).alias("recovery_hours"))


def dora_by_project(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Ticket delivery stats per project plus pipeline frequency, CFR and MTTR."""
    t = features.groupBy("ProjectKey").agg(
        F.count(F.lit(1)).alias("nb_tickets"),
        count_if(F.col("CurrentStatus") == DEPLOYED).alias("nb_deployed"),
        rnd(F.avg("lead_time_hours")).alias("avg_lead_time_h"),
        rnd(lower_median("lead_time_hours")).alias("median_lead_time_h"),
        count_if(F.col("is_delayed") == 1).alias("nb_delayed"),
        share_pct(F.col("is_delayed") == 1, 1).alias("delay_rate_pct"),
        share_pct(F.col("nb_commits") > 0, 1).alias("git_coverage_pct"))
    t = t.withColumn("data_source", F.when(F.col("git_coverage_pct") == 0, "jira_only").otherwise("jira+git"))
    pipes = project_pipelines(features, runs)
    p = pipes.groupBy(F.col("ProjectKey").alias("_pk")).agg(
        count_if(F.col("is_production")).alias("_prod"), F.count(F.lit(1)).alias("_n"),
        count_if(F.col("status") == "failed").alias("_failed"),
        ((F.unix_micros(F.max("created_at")) - F.unix_micros(F.min("created_at"))) / 1e6).alias("_span"))
    p = p.select("_pk",
                 rnd(F.col("_prod") / F.greatest(F.col("_span") / 604800.0, F.lit(1.0))).alias("deploy_freq_per_week"),
                 pct(F.col("_failed").cast("double"), F.col("_n"), 1).alias("cfr_pct"))
    m = (recoveries(pipes, ["ProjectKey"]).groupBy(F.col("ProjectKey").alias("_mk"))
         .agg(rnd(F.avg("_hours")).alias("mttr_hours")))
    out = (t.join(p, t["ProjectKey"] == p["_pk"], "left").drop("_pk")
           .join(m, t["ProjectKey"] == m["_mk"], "left").drop("_mk"))
    return out.select("ProjectKey", "nb_tickets", "nb_deployed", "avg_lead_time_h", "median_lead_time_h",
                      "nb_delayed", "delay_rate_pct", "git_coverage_pct", "data_source",
                      "deploy_freq_per_week", "cfr_pct", "mttr_hours")


def dora_week_over_week(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Weekly deployments, CFR, lead time of resolved tickets and pipeline recovery
    time, each with its change since the previous week present."""
    p = runs.groupBy(week_start("created_at").alias("week_start")).agg(
        count_if(F.col("is_production")).alias("deployments"),
        share_pct(F.col("status") == "failed", 2).alias("cfr_pct"))
    lt = (features.filter(F.col("ResolutionDate").isNotNull())
          .groupBy(week_start("ResolutionDate").alias("week_start"))
          .agg(rnd(F.avg("lead_time_hours")).alias("lead_time_hours")))
    rec = recoveries(runs, [])
    mt = (rec.groupBy(week_start("failed_at").alias("week_start"))
          .agg(rnd(F.avg("_hours")).alias("mttr_hours")))
    weeks = p.select("week_start").unionByName(lt.select("week_start")).distinct()
    df = (weeks.join(p, "week_start", "left").join(lt, "week_start", "left")
          .join(mt, "week_start", "left")
          .withColumn("deployments", F.coalesce("deployments", F.lit(0)).cast("long")))
    # One row per week: this window orders a few hundred rows per decade.
    w = Window.orderBy("week_start")
    for c in ["deployments", "cfr_pct", "lead_time_hours", "mttr_hours"]:
        d = F.col(c) - F.lag(c).over(w)
        df = df.withColumn(f"delta_{c}", d if c == "deployments" else rnd(d))
    return df.select("week_start", "deployments", "cfr_pct", "lead_time_hours", "mttr_hours",
                     "delta_deployments", "delta_cfr_pct", "delta_lead_time_hours", "delta_mttr_hours")


def revert_commit_stats(commits: DataFrame) -> DataFrame:
    return commits.groupBy(month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("commits"), count_if(F.col("is_revert") == 1).alias("reverts"),
        share_pct(F.col("is_revert") == 1, 2).alias("revert_pct"))


def approx_distinct_contributors(commits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct committer e-mails per project and month with a HyperLogLog++ sketch
    (rsd 2 %: within 5 % at 95 % confidence), bounded memory per group."""
    df = commits.filter(F.col("TicketKey").isNotNull()).select(
        project_of_key("TicketKey").alias("project"), month_start("date").alias("month_start"),
        norm_email("email").alias("e"))
    return df.groupBy("project", "month_start").agg(
        F.count(F.lit(1)).alias("commits"),
        F.approx_count_distinct("e", rsd).alias("_approx")).select(
        "project", "month_start", "commits",
        F.least(F.col("_approx"), F.col("commits")).cast("long").alias("approx_contributors"))


def approx_lead_time_quantiles(features: DataFrame) -> DataFrame:
    q = (features.filter(F.col("lead_time_hours").isNotNull()).groupBy("ProjectKey")
         .agg(F.count(F.lit(1)).alias("n"),
              approx_quantiles("lead_time_hours", [0.25, 0.5, 0.75, 0.9]).alias("_q")))
    return q.select("ProjectKey", "n", *[F.col("_q")[i].alias(n)
                                         for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def rolling_project_dora(features: DataFrame, runs: DataFrame, projects: DataFrame, first: dt.date, last: dt.date,
                         days: int = 28) -> DataFrame:
    """The four DORA measures of every project for each day, over that day and the ``days`` - 1 before it.

    Rows are totalled by project and day first, so a window holds one row a day, and days
    without records count as such. ``projects`` lists the ``project_code`` of each.
    """
    def sums(rows: DataFrame, project: str, time: str, **measures: Column) -> DataFrame:
        return rows.groupBy(F.col(project).alias("project_code"), F.to_date(time).alias("day")).agg(*[F.sum(m).alias(n) for n, m in measures.items()])
    one = F.lit(1).cast("long")
    finished = features.where("lead_time_is_final = 1 and lead_time_hours is not null")
    recovered = project_ci_recovery(features, runs)
    counted = [
        sums(project_pipelines(features, runs), "ProjectKey", "created_at", pipelines=one,
             deployments=F.col("is_production").cast("long"), failed=(F.col("status") == "failed").cast("long")),
        sums(finished, "ProjectKey", "ResolutionDate", lead=F.col("lead_time_hours"), leads=one),
        sums(recovered, "ProjectKey", "failed_at", recovery=F.col("recovery_hours"), recoveries=one),
    ]
    rows = period_grid(projects, "project_code", first, last, "day", "day")
    for table in counted:
        rows = rows.unionByName(table, allowMissingColumns=True)
    measures = [c for c in rows.columns if c not in ("project_code", "day")]
    daily = rows.groupBy("project_code", "day").agg(*[F.sum(m).alias(m) for m in measures])
    window = Window.partitionBy("project_code").orderBy(F.unix_date("day")).rangeBetween(1 - days, Window.currentRow)
    rolling = (daily.select("project_code", "day", *[F.sum(m).over(window).alias(m) for m in measures])
               .where(F.col("day").between(first, last)).join(projects.select("project_code"), "project_code", "left_semi")
               .fillna(0, ["pipelines", "deployments", "failed"]))
    return rolling.select(
        "project_code", "day", "pipelines", "deployments", (F.col("deployments") * 7.0 / days).alias("deploy_freq_per_week"),
        F.try_divide(F.col("failed") * 100.0, "pipelines").alias("cfr_pct"),
        F.try_divide("lead", "leads").alias("lead_time_hours"), F.try_divide("recovery", "recoveries").alias("mttr_hours"))
