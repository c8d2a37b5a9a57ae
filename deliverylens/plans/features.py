"""Per-ticket features: lifecycle timings, linked activity, project and assignee stats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens import config
from deliverylens.functions.numeric import clamp0, count_if, hours_between, pct, rnd, share_pct
from deliverylens.functions.text import norm_email, project_of_key
from deliverylens.functions.timeparse import parse_due_date
from deliverylens.operators.dedup import keep_first, total_order
from deliverylens.operators.interval_counts import count_points_in_windows


def as_of_col(as_of: dt.datetime | str | None = None) -> Column:
    """The reference instant as a timestamp literal (read in the session zone, UTC)."""
    a = as_of or config.DEFAULT_AS_OF
    text = a if isinstance(a, str) else a.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(text))


def current_visits(history: DataFrame) -> DataFrame:
    """The current visit of each ticket: IsCurrent true; several -> latest entry,
    then greatest status."""
    cur = history.filter(F.col("IsCurrent").isin(*config.IS_CURRENT_TRUE))
    order = total_order(cur, [F.col("StatusEntryDate").desc_nulls_last(),
                              F.col("Status").desc_nulls_last()])
    return keep_first(cur, ["TicketKey"], order)


def ticket_core(history: DataFrame, current: DataFrame, as_of=None) -> DataFrame:
    """Current-visit columns of each ticket plus its lifecycle measures.

    All per-status measures come from one grouped pass over the visits (one
    shuffle), joined to the current visit on the same key.
    """
    now = as_of_col(as_of)
    per_ticket = history.groupBy("TicketKey").agg(
        F.count(F.lit(1)).alias("nb_status_changes"),
        *[F.coalesce(rnd(F.sum(F.when(F.col("Status") == s, F.col("TimeInStatusHours")))),
                     F.lit(0.0)).alias(name)
          for s, name in config.TIMED_STATUSES.items()],
        F.min(F.when(F.col("Status").isin(*config.IN_PROCESS_STATUSES),
                     F.col("StatusEntryDate"))).alias("_first_in_process"))
    cur = current.select(
        "TicketKey", "ProjectKey", "Project", "IssueType", F.col("Status").alias("CurrentStatus"),
        "StatusCategory", "Priority", "Assignee", "AssigneeEmail", "SprintState", "Created",
        "ResolutionDate", parse_due_date("DueDate").alias("DueDate"))
    df = cur.join(per_ticket, "TicketKey")
    final = F.col("CurrentStatus").isin(*config.FINAL_STATUSES)
    lead_end = F.when(final & F.col("ResolutionDate").isNotNull(), F.col("ResolutionDate")).otherwise(now)
    lead = F.when(F.col("Created").isNull(), F.lit(None).cast("double")).otherwise(
        clamp0(rnd(hours_between("Created", lead_end))))
    delayed = F.when(F.col("DueDate").isNotNull()
                     & (F.coalesce(F.col("ResolutionDate"), now) > F.col("DueDate")), 1).otherwise(0)
    cycle = F.when(F.col("_first_in_process").isNull(), F.lit(None).cast("double")).otherwise(
        clamp0(rnd(hours_between("_first_in_process", "ResolutionDate"))))
    return df.withColumns({
        "lead_time_hours": lead, "lead_time_is_final": final.cast("int"),
        "is_delayed": delayed.cast("int"),
        "was_blocked": (F.col("time_blocked_hours") > 0).cast("int"),
        "cycle_time_hours": cycle,
    }).drop("_first_in_process")


LIFECYCLE_COLUMNS = [
    "TicketKey", "lead_time_hours", "lead_time_is_final", "is_delayed", "nb_status_changes",
    *config.TIMED_STATUSES.values(), "was_blocked", "cycle_time_hours",
]


def ticket_lifecycle(history: DataFrame, as_of=None) -> DataFrame:
    """Lead time, delay, status changes, time in five statuses, blockage, cycle time."""
    return ticket_core(history, current_visits(history), as_of).select(*LIFECYCLE_COLUMNS)


def ticket_windows(current: DataFrame, as_of=None) -> DataFrame:
    """Open interval of each ticket for e-mail matching: Created .. resolution (or as_of)."""
    email = F.lower(F.trim("AssigneeEmail"))
    return (current.select("TicketKey", email.alias("window_email"), F.col("Created").alias("win_start"),
                           F.coalesce("ResolutionDate", as_of_col(as_of)).alias("win_end"))
            .filter(F.col("window_email").isNotNull() & (F.col("window_email") != "")))


#: What ticket features need of a commit.
LINK_COLUMNS = ["author", "email", "date", "TicketKey"]


def author_emails(commits: DataFrame) -> DataFrame:
    """Author id -> smallest normalised e-mail used in its commits.

    The smallest text of a group needs a sort, so the few different pairs are found first. Their
    count is looked at because Spark leaves out a mere ``distinct`` before a minimum.
    """
    return (commits.select("author", norm_email("email").alias("email_n"))
            .filter(F.col("email_n").isNotNull())
            .groupBy("author", "email_n").count().filter(F.col("count") > 0)
            .groupBy("author").agg(F.min("email_n").alias("author_email")))


def _commit_points(commits: DataFrame) -> DataFrame:
    return commits.filter(F.col("TicketKey").isNull()).select(
        norm_email("email").alias("email_n"), F.col("date").alias("ts"), F.lit("c").alias("kind"),
        F.lit(0).cast("long").alias("mt_cents"))


def _mr_points(commits: DataFrame, mrs: DataFrame) -> DataFrame:
    """Merge requests with their author's e-mail; merge time in hundredths of an
    hour so sums and means stay exact."""
    return (mrs.join(author_emails(commits), "author", "inner")
            .filter(F.col("created_at").isNotNull())
            .select(F.col("author_email").alias("email_n"), F.col("created_at").alias("ts"),
                    F.lit("m").alias("kind"),
                    F.round(F.col("merge_time_hours") * 100).cast("long").alias("mt_cents")))


def _window_counts(current: DataFrame, points: DataFrame, kinds: list[str], as_of) -> DataFrame:
    return count_points_in_windows(
        ticket_windows(current, as_of), points, window_id="TicketKey", key="window_email",
        start="win_start", end="win_end", ts="ts", point_key="email_n", value="mt_cents",
        kind="kind", kinds=kinds)


def _commits_by_key(commits: DataFrame) -> DataFrame:
    return (commits.filter(F.col("TicketKey").isNotNull()).groupBy("TicketKey")
            .agg(F.count(F.lit(1)).alias("nb_commits_key")))


def commit_ticket_links(history: DataFrame, commits: DataFrame, as_of=None) -> DataFrame:
    """Commits per ticket: by the key in the title, plus key-less commits of the
    assignee's e-mail inside the ticket's open interval (a commit counts for every
    ticket whose interval holds it)."""
    current = current_visits(history)
    by_email = _window_counts(current, _commit_points(commits), ["c"], as_of)
    out = (current.select("TicketKey").join(_commits_by_key(commits), "TicketKey", "left")
           .join(by_email, "TicketKey", "left")
           .select("TicketKey",
                   F.coalesce("nb_commits_key", F.lit(0)).cast("long").alias("nb_commits_key"),
                   F.coalesce("n_c", F.lit(0)).cast("long").alias("nb_commits_email")))
    out = out.withColumn("nb_commits", F.col("nb_commits_key") + F.col("nb_commits_email"))
    return out.filter(F.col("nb_commits") > 0)


def mr_ticket_links(history: DataFrame, commits: DataFrame, mrs: DataFrame, as_of=None) -> DataFrame:
    """Merge requests per ticket by author e-mail and creation time, with their mean
    merge time."""
    counts = _window_counts(current_visits(history), _mr_points(commits, mrs), ["m"], as_of)
    return (counts.filter(F.col("n_m") > 0)
            .select("TicketKey", F.col("n_m").alias("nb_mrs"),
                    rnd(F.col("total_m") / F.col("n_m") / F.lit(100.0)).alias("avg_merge_time_hours")))


def ticket_features_base(core: DataFrame, commits: DataFrame, mrs: DataFrame,
                         as_of=None) -> DataFrame:
    """Ticket features without the project totals, from the rows of ``ticket_core``.

    Commit and merge-request links are counted against the ticket windows in one pass.
    """
    points = _commit_points(commits).unionByName(_mr_points(commits, mrs))
    links = _window_counts(core, points, ["c", "m"], as_of)
    df = core.join(_commits_by_key(commits), "TicketKey", "left").join(links, "TicketKey", "left")
    lead = F.col("lead_time_hours")
    risk = (40 * F.col("is_delayed") + 30 * F.col("was_blocked")
            + F.when(lead > 500, 20).when(lead > 200, 10).otherwise(0)
            + F.when(F.col("nb_status_changes") > 8, 10).otherwise(0)).cast("double")
    n_m = F.coalesce("n_m", F.lit(0))
    df = df.withColumns({
        "nb_commits": (F.coalesce("nb_commits_key", F.lit(0)) + F.coalesce("n_c", F.lit(0))).cast("long"),
        "nb_mrs": n_m.cast("long"),
        "avg_merge_time_hours": F.when(n_m > 0, rnd(F.col("total_m") / n_m / F.lit(100.0)))
                                 .otherwise(F.lit(0.0)),
    })
    df = df.withColumns({
        "data_source": F.when(F.col("nb_commits") > 0, "jira+git").otherwise("jira_only"),
        "is_bug": F.coalesce((F.col("IssueType") == "Bug").cast("int"), F.lit(0)),
        "month_year": F.date_format("Created", "yyyy-MM"),
        "risk_score": risk,
    })
    return df.withColumn("risk_level", F.when(F.col("risk_score") >= config.RISK_HIGH, "High")
                         .when(F.col("risk_score") >= config.RISK_MEDIUM, "Medium").otherwise("Low"))


FEATURE_COLUMNS = [
    "TicketKey", "ProjectKey", "Project", "IssueType", "CurrentStatus", "StatusCategory",
    "Priority", "Assignee", "AssigneeEmail", "SprintState", "Created", "ResolutionDate",
    "DueDate", "lead_time_hours", "lead_time_is_final", "is_delayed", "nb_status_changes",
    "time_blocked_hours", "time_in_review_hours", "time_in_qa_hours",
    "time_correction_review_hours", "time_correction_qa_hours", "cycle_time_hours",
    "nb_commits", "nb_mrs", "avg_merge_time_hours", "was_blocked", "data_source", "is_bug",
    "month_year", "risk_score", "risk_level", "nb_tickets_total", "nb_tickets_done",
    "completion_rate",
]


def project_totals(tickets: DataFrame, status: str) -> DataFrame:
    """Per project: tickets, deployed tickets and their share; ``status`` names the column of the current status."""
    totals = tickets.groupBy("ProjectKey").agg(
        F.count(F.lit(1)).alias("nb_tickets_total"), count_if(F.col(status) == config.DEPLOYED_STATUS).alias("nb_tickets_done"))
    return totals.withColumn("completion_rate", pct(F.col("nb_tickets_done").cast("double"), F.col("nb_tickets_total"), 1))


def project_metrics(base: DataFrame, commits: DataFrame, mrs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per project: ticket totals and means, enriched with git, merge-request and
    pipeline counts (0 when a source has nothing for the project)."""
    deployed = F.col("CurrentStatus") == config.DEPLOYED_STATUS
    tickets = base.groupBy("ProjectKey").agg(
        F.count(F.lit(1)).alias("nb_tickets_total"), count_if(deployed).alias("nb_tickets_done"),
        rnd(F.avg("nb_commits")).alias("avg_commits_per_ticket"),
        rnd(F.avg("nb_mrs")).alias("avg_mrs_per_ticket"),
        rnd(F.avg("lead_time_hours")).alias("avg_lead_time_hours"))
    tickets = tickets.withColumn(
        "completion_rate", pct(F.col("nb_tickets_done").cast("double"), F.col("nb_tickets_total"), 1))
    git = (commits.select(project_of_key("TicketKey").alias("_code"), "author")
           .filter(F.col("_code").isNotNull()).groupBy("_code")
           .agg(F.count(F.lit(1)).alias("nb_commits_git"),
                F.countDistinct("author").alias("nb_contributors")))
    mr = (mrs.select(project_of_key("TicketKey").alias("_code"), "state", "merge_time_hours")
          .filter(F.col("_code").isNotNull()).groupBy("_code")
          .agg(F.count(F.lit(1)).alias("nb_mrs_git"),
               count_if(F.col("state") == "merged").alias("nb_mrs_merged"),
               rnd(F.avg("merge_time_hours")).alias("avg_merge_time_hours")))
    pipe = (runs.select(F.nullif(F.upper(F.regexp_extract("ref", "([A-Z]+)", 1)), F.lit("")).alias("_code"),
                        "is_production", "status", "duration_minutes")
            .filter(F.col("_code").isNotNull()).groupBy("_code")
            .agg(F.count(F.lit(1)).alias("nb_pipelines"),
                 count_if(F.col("is_production")).alias("nb_deployments"),
                 count_if(F.col("status") == "failed").alias("nb_pipelines_failed"),
                 rnd(F.avg("duration_minutes")).alias("avg_pipeline_duration_min"),
                 share_pct(F.col("status") == "failed", 1).alias("cfr_pct")))
    out = tickets
    for side in (git, mr, pipe):
        out = out.join(side, out["ProjectKey"] == side["_code"], "left").drop("_code")
    zero_long = ["nb_commits_git", "nb_contributors", "nb_mrs_git", "nb_mrs_merged",
                 "nb_pipelines", "nb_deployments", "nb_pipelines_failed"]
    zero_dbl = ["avg_merge_time_hours", "avg_pipeline_duration_min", "cfr_pct"]
    out = out.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in zero_long})
    out = out.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in zero_dbl})
    return out.select(
        "ProjectKey", "nb_tickets_total", "nb_tickets_done", "avg_commits_per_ticket",
        "avg_mrs_per_ticket", "avg_lead_time_hours", "completion_rate", "nb_commits_git",
        "nb_contributors", "nb_mrs_git", "nb_mrs_merged", "avg_merge_time_hours", "nb_pipelines",
        "nb_deployments", "nb_pipelines_failed", "avg_pipeline_duration_min", "cfr_pct")


def ticket_features(base: DataFrame, projects: DataFrame) -> DataFrame:
    """Base features plus the ticket's project totals (the null project is a group).
    The project side has one row per project and is joined null-safe."""
    p = projects.select(F.col("ProjectKey").alias("_pk"), "nb_tickets_total", "nb_tickets_done",
                        "completion_rate")
    return (base.join(p, base["ProjectKey"].eqNullSafe(p["_pk"]), "left").drop("_pk")
            .select(*FEATURE_COLUMNS))


def assignee_metrics(features: DataFrame) -> DataFrame:
    """Per assignee name: assigned, deployed, mean lead time, on-time rate."""
    return features.groupBy("Assignee").agg(
        F.count(F.lit(1)).alias("nb_tickets_assigned"),
        count_if(F.col("CurrentStatus") == config.DEPLOYED_STATUS).alias("nb_tickets_deployed_person"),
        rnd(F.avg("lead_time_hours")).alias("avg_lead_time_person"),
        share_pct(F.col("is_delayed") == 0, 1).alias("on_time_rate"))
