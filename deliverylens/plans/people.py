"""Person and team metrics over the ticket features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens import config
from deliverylens.functions.numeric import count_if, pct, rnd, share_pct
from deliverylens.functions.periods import week_start
from deliverylens.functions.text import local_part, norm_email, type_norm
from deliverylens.operators.stats import lower_median
from deliverylens.plans.features import author_emails

DEPLOYED = "To Be Deployed"


def _deployed() -> Column:
    return F.col("CurrentStatus") == DEPLOYED


def _lead_band(mean_lead: Column) -> Column:
    return (F.when(mean_lead < 24, 30).when(mean_lead < 168, 20)
            .when(mean_lead < 720, 10).otherwise(0))


def _volume_band(done: Column) -> Column:
    return F.when(done >= 10, 10).when(done >= 5, 5).otherwise(0)


def task_type_distribution(features: DataFrame) -> DataFrame:
    """Share of each normalised issue type in an assignee's tickets per project."""
    c = (features.groupBy("Assignee", "ProjectKey", type_norm("IssueType").alias("type_norm"))
         .agg(F.count(F.lit(1)).alias("nb_tasks_type")))
    tot = (features.groupBy("Assignee", "ProjectKey").agg(F.count(F.lit(1)).alias("total_tasks_person"))
           .withColumnsRenamed({"Assignee": "_a", "ProjectKey": "_p"}))
    out = c.join(tot, c["Assignee"].eqNullSafe(tot["_a"]) & c["ProjectKey"].eqNullSafe(tot["_p"]))
    return out.select("Assignee", "ProjectKey", "type_norm", "nb_tasks_type", "total_tasks_person",
                      pct(F.col("nb_tasks_type").cast("double"), F.col("total_tasks_person"), 1).alias("pct_type"))


def yearly_performance(features: DataFrame) -> DataFrame:
    """Per assignee, project and creation year, with a capped yearly score."""
    bug = type_norm("IssueType") == "Bug"
    g = (features.filter(F.col("Created").isNotNull())
         .groupBy("Assignee", "ProjectKey", F.year("Created").alias("year")).agg(
        F.count(F.lit(1)).alias("nb_tickets_year"), count_if(_deployed()).alias("nb_done_year"),
        count_if(bug).alias("nb_bugs_year"), count_if(F.col("is_delayed") == 1).alias("nb_delayed_year"),
        count_if(F.col("was_blocked") == 1).alias("nb_blocked_year"),
        F.sum("nb_commits").cast("long").alias("nb_commits_year"),
        F.sum("nb_mrs").cast("long").alias("nb_mrs_year"),
        rnd(F.avg("lead_time_hours")).alias("avg_lead_time_year"),
        rnd(F.avg("cycle_time_hours")).alias("avg_cycle_time_year"),
        share_pct(F.col("is_delayed") == 0, 1).alias("on_time_rate_year"),
        share_pct(_deployed(), 1).alias("completion_rate_year"),
        count_if(F.col("data_source") == "jira+git").alias("nb_tickets_jira_git_year"),
        count_if(F.col("data_source") == "jira_only").alias("nb_tickets_jira_only_year")))
    g = g.withColumn("data_source_year",
                     F.when(F.col("nb_tickets_jira_git_year") > 0, "jira+git").otherwise("jira_only"))
    blocked = F.when(F.col("nb_blocked_year") == 0, 20).when(F.col("nb_blocked_year") <= 2, 10).otherwise(0)
    score = F.least(F.lit(100.0), 0.4 * F.col("on_time_rate_year") + _lead_band(F.col("avg_lead_time_year"))
                    + blocked + _volume_band(F.col("nb_done_year")))
    return g.withColumn("year", F.col("year").cast("int")).withColumn("perf_score_year", rnd(score, 1))


def person_score_detail(features: DataFrame) -> DataFrame:
    """17 aggregates per (assignee, project), four score components, capped total, level."""
    bug = type_norm("IssueType") == "Bug"
    g = features.groupBy("Assignee", "ProjectKey").agg(
        F.count(F.lit(1)).alias("nb_tickets_assigned"), count_if(_deployed()).alias("nb_tickets_done"),
        count_if(bug).alias("nb_bugs_assigned"), count_if(bug & _deployed()).alias("nb_bugs_resolved"),
        count_if(F.col("is_delayed") == 1).alias("nb_delayed"),
        count_if(F.col("was_blocked") == 1).alias("nb_blocked"),
        F.sum("nb_commits").cast("long").alias("nb_commits_total"),
        F.sum("nb_mrs").cast("long").alias("nb_mrs_total"),
        rnd(F.avg("lead_time_hours")).alias("avg_lead_time_hours"),
        rnd(F.avg("cycle_time_hours")).alias("avg_cycle_time_hours"),
        rnd(F.avg("time_blocked_hours")).alias("avg_time_blocked_hours"),
        rnd(F.avg("nb_status_changes")).alias("avg_status_changes"),
        share_pct(F.col("is_delayed") == 0, 1).alias("on_time_rate"),
        share_pct(_deployed(), 1).alias("completion_rate"),
        count_if(F.col("data_source") == "jira+git").alias("nb_tickets_jira_git"),
        count_if(F.col("data_source") == "jira_only").alias("nb_tickets_jira_only"))
    blocked = F.col("avg_time_blocked_hours")
    g = g.withColumns({
        "data_source_dominant": F.when(F.col("nb_tickets_jira_git") > 0, "jira+git").otherwise("jira_only"),
        "score_delais": rnd(0.4 * F.col("on_time_rate"), 1),
        "score_lead_time": _lead_band(F.col("avg_lead_time_hours")).cast("double"),
        "score_blocages": F.when(blocked == 0, 20).when(blocked < 24, 10).otherwise(0).cast("double"),
        "score_volume": _volume_band(F.col("nb_tickets_done")).cast("double"),
    })
    total = (F.col("score_delais") + F.col("score_lead_time") + F.col("score_blocages")
             + F.col("score_volume"))
    g = g.withColumn("performance_score", rnd(F.least(F.lit(100.0), total), 1))
    s = F.col("performance_score")
    return g.withColumn("performance_level", F.when(s >= 80, "Excellent").when(s >= 60, "Bon")
                        .when(s >= 40, "Moyen").otherwise("À améliorer"))


def team_baselines(features: DataFrame) -> DataFrame:
    """Per project: median lead, mean commits, on-time rate, totals, members."""
    return features.groupBy("ProjectKey").agg(
        rnd(lower_median("lead_time_hours")).alias("team_median_lead_time"),
        rnd(F.avg("nb_commits")).alias("team_avg_commits"),
        share_pct(F.col("is_delayed") == 0, 1).alias("team_avg_on_time_rate"),
        F.count(F.lit(1)).alias("team_total_tickets"),
        F.countDistinct("Assignee").alias("team_nb_members"))


def _join_team(df: DataFrame, team: DataFrame) -> DataFrame:
    t = team.withColumnRenamed("ProjectKey", "_tp")
    return df.join(t, df["ProjectKey"].eqNullSafe(t["_tp"]), "left").drop("_tp")


PERSON_DASHBOARD = [
    "Assignee", "ProjectKey", "nb_tickets_assigned", "performance_score", "performance_level", "nb_story", "nb_epic", "nb_task", "nb_bug",
    "team_median_lead_time", "team_avg_on_time_rate", "lead_time_vs_team", "on_time_vs_team", "commits_vs_team", "charge_level"]


def person_dashboard(features: DataFrame) -> DataFrame:
    """Person scores beside team baselines and task-type counts, deltas, load level."""
    return _people_beside_teams(features).select(*PERSON_DASHBOARD)


def contributor_dashboard(features: DataFrame, git_only: DataFrame) -> DataFrame:
    """The person dashboard, with a row for each name that commits but has no tickets.

    ``git_only`` holds the contributors without tickets, one row an e-mail; those that
    share the part before the ``@`` become one row.
    """
    activity = ["data_source_dominant", "nb_commits_total", "nb_mrs_total"]
    people = _people_beside_teams(features).select(*PERSON_DASHBOARD, *activity)
    extra = git_only.groupBy(F.col("local_part").alias("Assignee")).agg(
        F.sum("nb_commits").alias("nb_commits_total"), F.sum("nb_mrs_merged").alias("nb_mrs_total"))
    n = F.col("nb_commits_total")
    zero = F.lit(0).cast("long")
    extra = extra.withColumns({
        "ProjectKey": F.lit("GITLAB"), "data_source_dominant": F.lit("git_only"), "charge_level": F.lit("GitLab only"),
        "performance_score": F.when(n >= 100, 30.0).when(n >= 50, 25.0).otherwise(20.0), "performance_level": F.lit("À améliorer"),
        **{c: zero for c in ["nb_tickets_assigned", "nb_story", "nb_epic", "nb_task", "nb_bug"]}})
    return people.unionByName(extra, allowMissingColumns=True).select(
        "Assignee", "ProjectKey", "data_source_dominant", "nb_tickets_assigned", "nb_commits_total", "nb_mrs_total", *PERSON_DASHBOARD[3:])


def _people_beside_teams(features: DataFrame) -> DataFrame:
    ps = person_score_detail(features)
    types = (features.groupBy(F.col("Assignee").alias("_a"), F.col("ProjectKey").alias("_p"))
             .agg(*[count_if(type_norm("IssueType") == t).alias(f"nb_{t.lower()}")
                    for t in ["Story", "Epic", "Task", "Bug"]]))
    df = ps.join(types, ps["Assignee"].eqNullSafe(types["_a"]) & ps["ProjectKey"].eqNullSafe(types["_p"]),
                 "left").drop("_a", "_p")
    df = _join_team(df, team_baselines(features))
    load = F.col("team_total_tickets") / F.col("team_nb_members")
    df = df.withColumns({
        "lead_time_vs_team": rnd(F.col("avg_lead_time_hours") - F.col("team_median_lead_time"), 1),
        "commits_vs_team": rnd(F.col("nb_commits_total") - F.col("team_avg_commits"), 1),
        "on_time_vs_team": rnd(F.col("on_time_rate") - F.col("team_avg_on_time_rate"), 1),
        "charge_level": F.when(F.col("nb_tickets_assigned") > 1.5 * load, "Surchargé")
                         .when(F.col("nb_tickets_assigned") < 0.5 * load, "Sous-chargé")
                         .otherwise("Normal"),
    })
    return df.fillna(0, ["nb_story", "nb_epic", "nb_task", "nb_bug"])


def git_only_contributors(features: DataFrame, commits: DataFrame, mrs: DataFrame) -> DataFrame:
    """Committers whose e-mail never appears as a tracker assignee e-mail."""
    tracker = (features.select(norm_email("AssigneeEmail").alias("email"))
               .filter(F.col("email").isNotNull()).distinct())
    c = (commits.select(norm_email("email").alias("email")).filter(F.col("email").isNotNull())
         .groupBy("email").agg(F.count(F.lit(1)).alias("nb_commits")))
    c = c.join(tracker, "email", "left_anti")
    merged = (mrs.filter(F.col("state") == "merged")
              .groupBy(F.lower(F.trim("author")).alias("email"))
              .agg(F.count(F.lit(1)).alias("nb_mrs_merged")))
    out = c.join(merged, "email", "left")
    return out.select(
        "email", local_part(F.col("email")).alias("local_part"), "nb_commits",
        F.coalesce("nb_mrs_merged", F.lit(0)).cast("long").alias("nb_mrs_merged"),
        F.when(F.col("nb_commits") >= 100, 10.0).when(F.col("nb_commits") >= 50, 5.0)
         .otherwise(0.0).alias("score_volume"),
        F.lit("git_only").alias("data_source_dominant"))


def assignee_performance(features: DataFrame) -> DataFrame:
    """Per (assignee, project): delivery counts, means, linked activity, capped score."""
    g = features.groupBy("Assignee", "ProjectKey").agg(
        F.count(F.lit(1)).alias("nb_tickets_assigned"),
        count_if(_deployed()).alias("nb_tickets_deployed"),
        count_if(~F.col("CurrentStatus").isin(DEPLOYED, "Closed")).alias("nb_tickets_in_progress"),
        count_if(F.col("is_bug") == 1).alias("nb_bugs_assigned"),
        count_if((F.col("is_bug") == 1) & _deployed()).alias("nb_bugs_resolved"),
        rnd(F.avg("lead_time_hours")).alias("avg_lead_time_hours"),
        rnd(F.avg("cycle_time_hours")).alias("avg_cycle_time_hours"),
        rnd(F.avg("time_blocked_hours")).alias("avg_time_blocked_hours"),
        rnd(F.avg("nb_status_changes")).alias("avg_status_changes"),
        share_pct(F.col("is_delayed") == 0, 1).alias("on_time_rate"),
        F.sum("nb_commits").cast("long").alias("nb_commits_linked"),
        F.sum("nb_mrs").cast("long").alias("nb_mrs_linked"))
    b = F.col("avg_time_blocked_hours")
    score = (0.4 * F.col("on_time_rate") + _lead_band(F.col("avg_lead_time_hours"))
             + F.when(b == 0, 20).when(b < 24, 10).otherwise(0)
             + _volume_band(F.col("nb_tickets_deployed")))
    return g.withColumn("performance_score", rnd(F.least(F.lit(100.0), score), 1))


def team_performance(features: DataFrame) -> DataFrame:
    """Per project team: members, totals, lead/cycle stats, rates, weekly velocity."""
    g = features.groupBy("ProjectKey").agg(
        F.countDistinct("Assignee").alias("nb_members"), F.count(F.lit(1)).alias("nb_tickets_total"),
        count_if(_deployed()).alias("nb_tickets_deployed"), count_if(F.col("is_bug") == 1).alias("nb_bugs_total"),
        rnd(lower_median("lead_time_hours")).alias("team_lead_time_median"),
        rnd(F.avg("lead_time_hours")).alias("team_lead_time_avg"),
        rnd(F.avg("cycle_time_hours")).alias("team_cycle_time_avg"),
        rnd(F.avg("time_blocked_hours")).alias("team_blocked_avg"),
        share_pct(F.col("is_delayed") == 0, 1).alias("team_on_time_rate"),
        share_pct(F.col("is_bug") == 1, 1).alias("team_bug_rate"),
        share_pct(_deployed(), 1).alias("team_completion_rate"))
    weekly = (features.filter(_deployed() & F.col("ResolutionDate").isNotNull())
              .groupBy("ProjectKey", week_start("ResolutionDate").alias("_w"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .groupBy(F.col("ProjectKey").alias("_vp")).agg(rnd(F.avg("_n")).alias("team_velocity_per_week")))
    return g.join(weekly, g["ProjectKey"].eqNullSafe(weekly["_vp"]), "left").drop("_vp")


def sprint_metrics(features: DataFrame) -> DataFrame:
    return features.groupBy("ProjectKey", "SprintState").agg(
        F.count(F.lit(1)).alias("nb_tickets_sprint"), count_if(_deployed()).alias("sprint_velocity"),
        share_pct(_deployed(), 1).alias("sprint_completion_rate"),
        F.sum("is_bug").cast("long").alias("nb_bugs_sprint"),
        F.sum("is_delayed").cast("long").alias("nb_delayed_sprint"),
        rnd(F.avg("lead_time_hours")).alias("avg_lead_time_sprint"),
        rnd(F.avg("cycle_time_hours")).alias("avg_cycle_time_sprint"),
        F.sum("was_blocked").cast("long").alias("nb_blocked_sprint"),
        count_if(F.col("nb_status_changes") > 3).alias("scope_change_count"))


def person_vs_team(features: DataFrame) -> DataFrame:
    ap = assignee_performance(features).select("Assignee", "ProjectKey", "avg_lead_time_hours",
                                               "nb_commits_linked", "on_time_rate")
    team = team_baselines(features).select("ProjectKey", "team_median_lead_time", "team_avg_commits",
                                           "team_avg_on_time_rate")
    df = _join_team(ap, team)
    return df.withColumns({
        "lead_time_vs_team": rnd(F.col("avg_lead_time_hours") - F.col("team_median_lead_time"), 1),
        "commits_vs_team": rnd(F.col("nb_commits_linked") - F.col("team_avg_commits"), 1),
        "on_time_vs_team": rnd(F.col("on_time_rate") - F.col("team_avg_on_time_rate"), 1),
    }).select("Assignee", "ProjectKey", "avg_lead_time_hours", "nb_commits_linked", "on_time_rate",
              "team_median_lead_time", "team_avg_commits", "team_avg_on_time_rate",
              "lead_time_vs_team", "commits_vs_team", "on_time_vs_team")


def monthly_activity(features: DataFrame) -> DataFrame:
    return (features.groupBy("Assignee", "month_year").agg(
        F.count(F.lit(1)).alias("nb_tickets_month"), count_if(_deployed()).alias("nb_deployed_month"),
        count_if(F.col("is_bug") == 1).alias("nb_bugs_month"),
        count_if(F.col("is_delayed") == 1).alias("nb_delayed_month"),
        rnd(F.avg("lead_time_hours")).alias("avg_lead_time_month"),
        rnd(F.avg("cycle_time_hours")).alias("avg_cycle_time_month"),
        F.sum("nb_commits").cast("long").alias("nb_commits_month"))
        .orderBy("Assignee", "month_year"))


def contributor_totals(commit_facts: DataFrame, commits: DataFrame, mrs: DataFrame, features: DataFrame, aliases: DataFrame,
                       directory: DataFrame) -> DataFrame:
    """Commits, merge requests and tickets of every e-mail; records without one share the row with a null e-mail.

    Addresses are mapped to their person's main one. ``git_only`` marks people without tickets.
    """
    def of_person(rows: DataFrame, email: Column) -> DataFrame:
        known = rows.withColumn("alias_email", norm_email(email)).join(aliases, "alias_email", "left")
        return known.withColumn("email", F.coalesce("canonical_email", "alias_email"))
    author = F.when(F.col("author").contains("@"), F.col("author")).otherwise(F.col("author_email"))
    requests = of_person(mrs.join(author_emails(commits), "author", "left"), author)
    one, merged = F.lit(1).cast("long"), F.col("state") == "merged"
    records = [
        commit_facts.select(F.col("canonical_email").alias("email"), one.alias("commits"), F.col("is_linked").cast("long").alias("linked_commits")),
        requests.select("email", one.alias("merge_requests"), merged.cast("long").alias("merged"),
                        F.when(merged, F.col("merge_time_hours")).alias("hours")),
        of_person(features, F.col("AssigneeEmail")).select("email", one.alias("tickets")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), records)
    email = F.when((F.trim("email") != "") & (F.col("email") != config.DEFAULT_ASSIGNEE_EMAIL), F.col("email"))
    counts = ["commits", "linked_commits", "merge_requests", "merged", "tickets"]
    totals = rows.groupBy(email.alias("email")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.avg("hours").alias("mean_merge_hours"))
    return totals.join(directory.select("email", "nom"), "email", "left").select(
        "email", "nom", "commits", "linked_commits", "merge_requests", "merged", "mean_merge_hours", "tickets", (F.col("tickets") == 0).alias("git_only"))
