"""Streaming ingestion with keyed upserts.

Each stream reads an append-only extract with an explicit schema, keeps its
progress in a checkpoint folder (so a restart resumes after the last committed
micro-batch) and upserts every micro-batch into versioned Parquet tables with
``foreachBatch``. The merge rules are the batch cleaning rules, which choose by a
total order; merging batch by batch therefore gives the batch result whatever the
split, late rows included, and replaying a batch after a failure is harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens import config
from deliverylens.functions.periods import week_start
from deliverylens.functions.numeric import count_if, hours_between, share_pct
from deliverylens.operators.asof import latest_before
from deliverylens.operators.dedup import keep_first, total_order
from deliverylens.operators.sequence import with_successor
from deliverylens.plans import cleaning
from deliverylens.sources.schemas import CI_PIPELINES, EVENTS, GIT_COMMITS, TICKET_HISTORY
from deliverylens.sources.sinks import KeyedTable, list_files, replace_rows
from deliverylens.sources.staging import staged


def _or_empty(table: KeyedTable, empty: DataFrame) -> DataFrame:
    """The table, or ``empty`` if nothing has arrived yet."""
    found = table.read()
    return empty if found is None else found


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """Parquet files arriving in a folder, such as a table of part files; a path that
    names one file reads the files of its folder with that name."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    files = [name for name, _, _ in list_files(spark, path, relative_to=path)]
    if files == [path.rstrip("/")]:
        folder, name = os.path.split(path.rstrip("/"))
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


# Commits
def merge_commits(stored: DataFrame | None, cleaned: DataFrame) -> DataFrame:
    both = cleaned if stored is None else stored.unionByName(cleaned)
    return keep_first(both, ["sha"], cleaning.commit_order(both))


def commit_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Stream the commit extract(s) under ``source`` into the cleaned commit table."""
    commits = KeyedTable(spark, table, "sha")

    def handle(batch: DataFrame, epoch: int) -> None:
        commits.update(cleaning.clean_git_commits(batch), merge_commits)

    _run(_source(spark, source, GIT_COMMITS, max_files), handle, checkpoint)
    return _or_empty(commits, cleaning.clean_git_commits(spark.createDataFrame([], GIT_COMMITS)))


# Ticket current state
def clean_visits(batch: DataFrame) -> DataFrame:
    """Cleaned visits that keep the raw (TicketKey, Status, StatusEntryDate) text and
    raw time so repeats arriving in later batches are still recognised."""
    raw = batch.withColumns({"_raw_status": F.col("Status"), "_raw_entry": F.col("StatusEntryDate"),
                             "_raw_time": F.col("TimeInStatusHours")})
    return cleaning.clean_ticket_history(raw)


def merge_visits(stored: DataFrame | None, visits: DataFrame) -> DataFrame:
    both = visits if stored is None else stored.unionByName(visits)
    order = total_order(both, [F.col("_raw_time").asc_nulls_last()])
    return keep_first(both, ["TicketKey", "_raw_status", "_raw_entry"], order)


def current_state(visits: DataFrame) -> DataFrame:
    """Per ticket, the visit with the latest entry (ties: current flag first, then
    greatest status; a visit without entry counts only when it is the only kind)."""
    cur = F.col("IsCurrent").isin(*config.IS_CURRENT_TRUE)
    order = total_order(visits, [F.col("StatusEntryDate").desc_nulls_last(), cur.desc(),
                                 F.col("Status").desc_nulls_last()])
    n = visits.groupBy("TicketKey").agg(F.count(F.lit(1)).alias("nb_visits"))
    top = keep_first(visits, ["TicketKey"], order)
    return top.join(n, "TicketKey").select("TicketKey", "ProjectKey", "Status", "StatusCategory", "StatusEntryDate",
                                           "Assignee", "AssigneeEmail", "ResolutionDate", "nb_visits")


def ticket_current_state(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    visits = KeyedTable(spark, os.path.join(table, "visits"), "TicketKey")
    states = KeyedTable(spark, os.path.join(table, "state"), "TicketKey")

    def handle(batch: DataFrame, epoch: int) -> None:
        cleaned = visits.update(clean_visits(batch), merge_visits)
        tickets = staged(cleaned.select("TicketKey").distinct(), "tickets")
        known = visits.read(near=tickets)
        if known is not None:
            states.update(current_state(known.join(tickets, "TicketKey", "left_semi")), replace_rows(["TicketKey"]))

    _run(_source(spark, source, TICKET_HISTORY, max_files), handle, checkpoint)
    return _or_empty(states, current_state(clean_visits(spark.createDataFrame([], TICKET_HISTORY))))


# Weekly CI trend
def merge_runs(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    both = batch if stored is None else stored.unionByName(batch)
    both = both.filter(F.col("created_at").isNotNull())
    return keep_first(both, ["pipeline_id"], cleaning.ci_run_order(both))


def weekly_from_runs(raw_runs: DataFrame) -> DataFrame:
    """Weekly trend from raw pipeline rows already reduced to one row per id."""
    r = raw_runs.withColumn("status", F.lower(F.trim("status"))).filter(F.col("status").isin(*config.PIPELINE_STATUSES))
    r = r.withColumn("is_production", F.coalesce(F.col("ref").rlike(config.PRODUCTION_REF_PATTERN), F.lit(False)))
    return r.groupBy(week_start("created_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("total_pipelines"), count_if(F.col("status") == "success").alias("success_pipelines"),
        count_if(F.col("status") == "failed").alias("failed_pipelines"),
        share_pct(F.col("status") == "failed", 2).alias("change_failure_rate"),
        count_if(F.col("is_production")).alias("deployment_count"))


def weekly_ci_trend(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Stream pipeline runs into a table with one row an id, and count its weeks.

    A late or repeated run may move between weeks, so the few weekly counts are always
    taken from the stored runs rather than kept up to date one by one."""
    runs = KeyedTable(spark, os.path.join(table, "runs"), "pipeline_id")

    def handle(batch: DataFrame, epoch: int) -> None:
        runs.update(batch.filter(F.col("created_at").isNotNull()), merge_runs)

    _run(_source(spark, source, CI_PIPELINES, max_files), handle, checkpoint)
    return weekly_from_runs(_or_empty(runs, spark.createDataFrame([], CI_PIPELINES)))


# Sessions of users
def sessions(events: DataFrame, gap_hours: int = 4) -> DataFrame:
    """Runs of a user's events with less than ``gap_hours`` between neighbours.

    A session begins at a user's first event and after each gap; an event belongs to the
    latest beginning up to its time. Both steps work a day at a time, so a user with very many events is no
    task of their own. ``events`` and ``purchases`` count distinct event ids.
    """
    times = events.select("user_id", "ts").distinct()
    gaps = with_successor(times, ["user_id"], "ts", "ts", ["ts"]).where(hours_between("ts", "next_ts") >= gap_hours)
    starts = (times.groupBy("user_id").agg(F.min("ts").alias("session_start"))
              .unionByName(gaps.select("user_id", F.col("next_ts").alias("session_start"))))
    placed = latest_before(events, starts, "user_id", "ts", "session_start", [])
    once = placed.groupBy("user_id", "state.session_start", "event_id").agg(F.max("ts").alias("last"), F.max("is_purchase").alias("bought"))
    return once.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.count("event_id").alias("events"), count_if(F.col("bought") & F.col("event_id").isNotNull()).alias("purchases"))


def event_sessions(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Stream events into a table of sessions; events may come in any order and however late.

    A late event can extend a session or join two, so the sessions of all users in a batch are made anew from their stored events."""
    events = KeyedTable(spark, os.path.join(table, "events"), "user_id")
    found = KeyedTable(spark, os.path.join(table, "sessions"), "user_id")

    def timed(batch: DataFrame) -> DataFrame:
        return batch.select("user_id", F.col("ts").cast("timestamp").alias("ts"), "event_id",
                            (F.col("event_type") == "purchase").alias("is_purchase")).where("user_id is not null and ts is not null")

    def handle(batch: DataFrame, epoch: int) -> None:
        new = events.update(timed(batch), lambda stored, more: (more if stored is None else stored.unionByName(more)).distinct())
        users = staged(new.select("user_id").distinct(), "users")
        known = events.read(near=users)
        if known is not None:
            found.update(sessions(known.join(users, "user_id", "left_semi")), replace_rows(["user_id"]))

    _run(_source(spark, source, EVENTS, max_files), handle, checkpoint)
    return _or_empty(found, sessions(timed(spark.createDataFrame([], EVENTS))))
