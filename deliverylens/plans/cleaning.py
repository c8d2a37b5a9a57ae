"""Cleaning: type, de-duplicate, validate and normalise the five raw extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens import config
from deliverylens.functions.numeric import clamp0, count_if, hours_between, minutes_between, rnd
from deliverylens.functions.text import ticket_key_in
from deliverylens.functions.timeparse import parse_timestamp
from deliverylens.operators.dedup import keep_first, total_order

#: Long texts, which no measure needs.
TICKET_TEXTS = ("Summary", "Description")
TICKET_TIMESTAMPS = ["StatusEntryDate", "StatusExitDate", "Created", "Updated", "ResolutionDate"]


def _not_missing(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit("nan"))


def dedup_ticket_visits(raw: DataFrame) -> DataFrame:
    """Repeats of the raw (TicketKey, Status, StatusEntryDate) text: keep the copy
    with the smallest TimeInStatusHours (null last).

    The long texts decide last, so that without them the same visits are kept."""
    texts = [c for c in TICKET_TEXTS if c in raw.columns]
    order = total_order(raw, [F.col("TimeInStatusHours").asc_nulls_last()], exclude=texts) + [F.col(c).asc_nulls_last() for c in texts]
    return keep_first(raw, ["TicketKey", "Status", "StatusEntryDate"], order)


def clean_ticket_history(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated, validated status visits.

    Dates come in several layouts; a trailing zone is dropped (not applied). An exit
    before the entry is unknown. A missing time in status is recomputed from the two
    dates. Text is trimmed and missing values get their defaults.
    """
    # Dealt out by ticket, the visits needn't move again to be counted for each ticket.
    df = dedup_ticket_visits(raw.filter(_not_missing("TicketKey") & _not_missing("Status")).repartition("TicketKey"))
    df = df.withColumns({c: parse_timestamp(c) for c in TICKET_TIMESTAMPS})
    df = df.withColumn("StatusExitDate",
                       F.when(F.col("StatusExitDate") < F.col("StatusEntryDate"), F.lit(None))
                        .otherwise(F.col("StatusExitDate")))
    df = df.withColumn(
        "TimeInStatusHours",
        F.when(F.col("TimeInStatusHours").isNull() & F.col("StatusEntryDate").isNotNull()
               & F.col("StatusExitDate").isNotNull(),
               rnd(hours_between("StatusEntryDate", "StatusExitDate")))
         .otherwise(F.col("TimeInStatusHours")))
    df = df.withColumns({
        "Status": F.trim("Status"), "StatusCategory": F.trim("StatusCategory"),
        "IssueType": F.trim("IssueType"), "Priority": F.trim("Priority"),
        "ProjectKey": F.upper(F.trim("ProjectKey")),
    })
    df = df.withColumns({
        "Priority": F.coalesce("Priority", F.lit(config.DEFAULT_PRIORITY)),
        "Assignee": F.coalesce("Assignee", F.lit(config.DEFAULT_ASSIGNEE)),
        "AssigneeEmail": F.coalesce("AssigneeEmail", F.lit(config.DEFAULT_ASSIGNEE_EMAIL)),
        "SprintState": F.coalesce("SprintState", F.lit(config.DEFAULT_SPRINT)),
        "DueDate": F.coalesce("DueDate", F.lit("")),
    })
    return df.select(*raw.columns)


def typed_commits(raw: DataFrame) -> DataFrame:
    return raw.select(
        "sha", F.trim("author").alias("author"), F.lower(F.trim("email")).alias("email"),
        parse_timestamp("date").alias("date"), F.trim("title").alias("title"))


def commit_order(typed: DataFrame) -> list[Column]:
    """Copies of a commit, the preferred one first."""
    return total_order(typed, [F.col("title").asc_nulls_last(), F.col("email").asc_nulls_last()])


def clean_git_commits(raw: DataFrame) -> DataFrame:
    """One row per sha with a readable date; the ticket key named in the title and a
    revert/hotfix/rollback flag."""
    # Few commits repeat. Dealt out before copies are ranked, they are sorted once; Spark would else sort them before, too.
    df = typed_commits(raw).filter(F.col("sha").isNotNull()).repartition("sha")
    # Copies without a readable date come last and are dropped afterwards, so that each date is read only once.
    df = keep_first(df, ["sha"], [F.col("date").isNull(), *commit_order(df)]).filter(F.col("date").isNotNull())
    return df.select(
        "sha", "author", "email", "date", "title",
        ticket_key_in("title").alias("TicketKey"),
        F.when(F.lower("title").rlike("(?s)" + config.REVERT_PATTERN), 1).otherwise(0)
         .cast("int").alias("is_revert"))


def merge_request_order(raw: DataFrame) -> list[Column]:
    """Copies of a merge request, the preferred one (a final state) first."""
    state = F.lower(F.trim("state"))
    rank = (F.when(state == "merged", 0).when(state == "closed", 1)
            .when(state == "opened", 2).otherwise(3))
    return total_order(raw, [rank, F.col("merged_at").desc_nulls_last()])


def clean_merge_requests(raw: DataFrame) -> DataFrame:
    """One row per mr_id (final state first), recomputed merge time, ticket key."""
    df = keep_first(raw, ["mr_id"], merge_request_order(raw)).withColumn("state", F.lower(F.trim("state")))
    df = df.filter(F.col("state").isin(*config.MR_STATES))
    mt = F.when(F.col("merged_at").isNotNull() & F.col("created_at").isNotNull(),
                clamp0(rnd(hours_between("created_at", "merged_at")))).otherwise(F.lit(0.0))
    return df.select(
        "mr_id", F.trim("title").alias("title"), F.trim("author").alias("author"), "state",
        "created_at", "merged_at", mt.alias("merge_time_hours"),
        ticket_key_in(F.trim("title")).alias("TicketKey"))


def ci_run_order(raw: DataFrame) -> list[Column]:
    """Copies of a pipeline, the latest first."""
    return total_order(raw, [F.col("updated_at").desc_nulls_last(), F.col("status").desc_nulls_last()])


def clean_ci_runs(raw: DataFrame) -> DataFrame:
    """One row per pipeline (latest re-send wins), known statuses, production flag."""
    df = raw.filter(F.col("created_at").isNotNull()).repartition("pipeline_id")
    df = keep_first(df, ["pipeline_id"], ci_run_order(df))
    df = df.withColumn("status", F.lower(F.trim("status"))).filter(
        F.col("status").isin(*config.PIPELINE_STATUSES))
    dur = F.when(F.col("duration_minutes").isNull() | (F.col("duration_minutes") < 0), F.lit(0.0)) \
        .otherwise(F.col("duration_minutes"))
    prod = F.coalesce(F.col("ref").rlike(config.PRODUCTION_REF_PATTERN), F.lit(False))
    return df.select("pipeline_id", "status", "ref", "sha", "created_at", "updated_at",
                     dur.alias("duration_minutes"), prod.alias("is_production"))


def ci_job_order(raw: DataFrame) -> list[Column]:
    """Copies of a job, the one that finished last first."""
    return total_order(raw, [F.col("finished_at").desc_nulls_last(), F.col("status").desc_nulls_last()])


def clean_ci_jobs(raw: DataFrame) -> DataFrame:
    """One row per job with a pipeline; invalid end dropped; duration in minutes."""
    df = raw.filter(F.col("pipeline_id").isNotNull()).repartition("job_id")
    df = keep_first(df, ["job_id"], ci_job_order(df))
    df = df.withColumn("finished_at",
                       F.when(F.col("finished_at") < F.col("started_at"), F.lit(None).cast("timestamp"))
                        .otherwise(F.col("finished_at")))
    dur = F.when(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull(),
                 clamp0(rnd(minutes_between("started_at", "finished_at")))).otherwise(F.lit(0.0))
    return df.select("job_id", "pipeline_id", F.trim("name").alias("name"),
                     F.lower(F.trim("status")).alias("status"), "started_at", "finished_at",
                     "sha", dur.alias("duration_minutes"))


def cleaning_report(raw_history: DataFrame, clean_history: DataFrame, clean_commits: DataFrame,
                    clean_runs: DataFrame) -> DataFrame:
    """Counts the cleaning jobs report: history rows raw / de-duplicated / kept,
    linked and unlinked commits, production pipelines."""
    rows = [
        ("ticket_history", "raw_rows", raw_history.select(F.count(F.lit(1))).scalar()),
        ("ticket_history", "dedup_rows",
         dedup_ticket_visits(raw_history).select(F.count(F.lit(1))).scalar()),
        ("ticket_history", "kept_rows", clean_history.select(F.count(F.lit(1))).scalar()),
        ("git_commits", "linked", clean_commits.select(count_if(F.col("TicketKey").isNotNull())).scalar()),
        ("git_commits", "unlinked", clean_commits.select(count_if(F.col("TicketKey").isNull())).scalar()),
        ("ci_pipelines", "production", clean_runs.select(count_if(F.col("is_production"))).scalar()),
    ]
    base = raw_history.sparkSession.range(1)
    parts = [base.select(F.lit(t).alias("table_name"), F.lit(m).alias("measure"),
                         F.coalesce(v, F.lit(0)).cast("long").alias("value")) for t, m, v in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
