"""How work moves: between statuses, from commit to production, and through CI."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens import config
from deliverylens.functions.numeric import count_if, hours_between
from deliverylens.functions.periods import month_start
from deliverylens.operators.asof import latest_before
from deliverylens.operators.contains_join import contains_join
from deliverylens.operators.stats import continuous_percentile


def _dated(history: DataFrame) -> DataFrame:
    return history.filter(F.col("StatusEntryDate").isNotNull()).select("TicketKey", "ProjectKey", "Status", "StatusEntryDate")


def status_transitions(history: DataFrame) -> DataFrame:
    """How often and how fast tickets move from one status to the next, by project.

    A move back to an earlier step of the configured workflow is rework.
    """
    w = Window.partitionBy("TicketKey").orderBy("StatusEntryDate", "Status", F.col("ProjectKey").asc_nulls_last())
    moves = (_dated(history)
             .withColumns({"to_status": F.lead("Status").over(w), "_next": F.lead("StatusEntryDate").over(w)})
             .filter(F.col("_next").isNotNull())
             .withColumn("_hours", hours_between("StatusEntryDate", "_next")))
    steps = F.array(*[F.lit(s) for s in config.WORKFLOW_STATUSES])
    before, after = F.array_position(steps, F.col("from_status")), F.array_position(steps, F.col("to_status"))
    return (moves.groupBy("ProjectKey", F.col("Status").alias("from_status"), "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("TicketKey").alias("tickets"),
        F.avg("_hours").alias("mean_hours"), continuous_percentile("_hours", 0.5).alias("median_hours"))
        .withColumn("is_rework", (after > 0) & (after < before)))


def weekly_status_flow(history: DataFrame, as_of, first: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Tickets of each project in each status at the start of every week.

    A visit adds a ticket at the first Monday on or after its entry and takes it away
    at the first one after the next visit's. Running totals of those changes give the
    counts, so no ticket is repeated for every week it waits.
    """
    # The last of several visits with one entry date is the one that counts.
    w = Window.partitionBy("TicketKey").orderBy("StatusEntryDate", "Status", F.col("ProjectKey").asc_nulls_first())
    last = F.date_trunc("week", F.lit(as_of).cast("timestamp")).cast("date")

    def monday(entry: str) -> F.Column:
        this = F.date_trunc("week", F.col(entry))
        return F.greatest(F.when(this == F.col(entry), this.cast("date")).otherwise(F.date_add(this.cast("date"), 7)), F.lit(first))
    visits = _dated(history).withColumn("_next", F.lead("StatusEntryDate").over(w))
    visits = visits.withColumns({"_in": monday("StatusEntryDate"), "_out": F.when(F.col("_next").isNotNull(), monday("_next"))})
    visits = visits.filter((F.col("_in") <= last) & (F.col("_out").isNull() | (F.col("_in") < F.col("_out"))))
    change = F.explode(F.array(F.struct(F.col("_in").alias("week_start"), F.lit(1).alias("n")),
                               F.struct(F.col("_out").alias("week_start"), F.lit(-1).alias("n"))))
    changes = (visits.select("ProjectKey", "Status", change.alias("c")).select("ProjectKey", "Status", "c.*")
               .filter(F.col("week_start") <= last).groupBy("ProjectKey", "Status", "week_start").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("ProjectKey", "Status").orderBy("week_start")
    held = changes.withColumns({"tickets": F.sum("n").over(order),
                                "_until": F.coalesce(F.date_sub(F.lead("week_start").over(order), 7), last)})
    weeks = F.explode(F.expr("sequence(week_start, _until, INTERVAL 7 DAYS)"))
    return held.filter("tickets > 0").select("ProjectKey", weeks.alias("week_start"), "Status", "tickets")


def commit_to_production(commits: DataFrame, runs: DataFrame, features: DataFrame) -> DataFrame:
    """Hours from each commit to the first successful production run of that commit."""
    live = (runs.filter(F.col("is_production") & (F.col("status") == "success") & F.col("sha").isNotNull())
            .select(F.col("sha").alias("_sha"), "created_at"))
    deployed = (commits.select("sha", "date").join(live, (F.col("sha") == F.col("_sha")) & (F.col("created_at") >= F.col("date")))
                .groupBy(F.col("sha").alias("_sha")).agg(F.min("created_at").alias("_live")))
    projects = features.select(F.col("TicketKey").alias("_tk"), F.col("ProjectKey").alias("project_code"))
    keyed = commits.filter(F.col("TicketKey").isNotNull()).join(projects, F.col("TicketKey") == F.col("_tk"), "left").drop("_tk")
    # Commits without a ticket share no key, so they stay out of the join.
    rows = keyed.unionByName(commits.filter(F.col("TicketKey").isNull()).withColumn("project_code", F.lit(None).cast("string")))
    rows = (rows.join(deployed, F.col("sha") == F.col("_sha"), "left")
            .withColumn("_hours", hours_between("date", "_live")))
    return rows.groupBy("project_code", month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("commits"), F.count("_live").alias("deployed"),
        continuous_percentile("_hours", 0.5).alias("median_hours"), continuous_percentile("_hours", 0.9).alias("p90_hours"))


def pipeline_duration_percentiles(runs: DataFrame, projects: DataFrame) -> DataFrame:
    """Median and 90th percentile duration of the runs whose ref names a project, by month."""
    named = contains_join(runs.withColumn("_ref_u", F.upper("ref")), "_ref_u", projects.select("project_code"), "project_code")
    return named.groupBy("project_code", month_start("created_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("runs"), continuous_percentile("duration_minutes", 0.5).alias("p50_minutes"),
        continuous_percentile("duration_minutes", 0.9).alias("p90_minutes"))


def job_flakiness(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Failed runs of each job that a later success on the same commit made good."""
    shas = runs.filter(F.col("sha").isNotNull()).select(F.col("pipeline_id").alias("_pid"), F.col("sha").alias("_commit"))
    own = jobs.select(F.trim("name").alias("name"), "status", "started_at", "pipeline_id")
    placed = own.filter(F.col("started_at").isNotNull()).join(shas, F.col("pipeline_id") == F.col("_pid"))
    # A failure is made good if the last success of its job and commit started after it.
    last = placed.filter(F.col("status") == "success").groupBy("name", "_commit").agg(F.max("started_at").alias("_last"))
    good = (placed.filter(F.col("status") == "failed").join(last, ["name", "_commit"]).filter(F.col("_last") > F.col("started_at"))
            .groupBy("name").agg(F.count(F.lit(1)).alias("_good")))
    totals = own.groupBy("name").agg(F.count(F.lit(1)).alias("runs"), count_if(F.col("status") == "failed").alias("failed_runs"))
    recovered = F.coalesce("_good", F.lit(0)).cast("long")
    return totals.join(good, "name", "left").select(
        "name", "runs", "failed_runs", recovered.alias("recovered_runs"),
        F.try_divide(recovered * 100.0, F.nullif(F.col("failed_runs").cast("double"), F.lit(0.0))).alias("flaky_pct"))


def commit_ticket_status(history: DataFrame, commits: DataFrame) -> DataFrame:
    """The status in which a ticket stood when a commit named it.

    ``phase`` is before (the ticket had not entered any status yet), after (its status was final),
    during, or unknown if the ticket has no dated visit. A ticket keeps its last status for good.
    """
    named = commits.where(F.col("TicketKey").isNotNull()).select("sha", "TicketKey", "date")
    found = latest_before(named, history, "TicketKey", "date", "StatusEntryDate", ["Status"])
    entered = F.col("state.StatusEntryDate")
    phase = (F.when(~F.col("has_states"), "unknown").when(entered.isNull(), "before")
             .when(F.col("state.Status").isin(*config.FINAL_STATUSES), "after").otherwise("during"))
    return found.select("sha", "TicketKey", F.col("state.Status").alias("Status"), entered.alias("entered_at"),
                        hours_between(entered, F.col("date")).alias("hours_in_status"), phase.alias("phase"))


#: Past weeks whose output a forecast draws from, and its odds in percent.
PAST_WEEKS, ODDS = 26, (50, 85, 95)
#: Larger backlogs are counted in lots, so that one has at most so many.
MOST_LOTS = 1 << 17


def weeks_needed(backlog: int, outputs: list[int]) -> list[int | None]:
    """Weeks until ``backlog`` tickets are finished with each of the ``ODDS``.

    Every coming week has one of the past ``outputs``, all equally likely. The chances of all
    sums below the backlog are known for 1, 2, 4, ... weeks by repeated convolution, and the
    number of weeks is put together from these powers of two.
    """
    if not backlog or not any(outputs):
        return [None if backlog else 0] * len(ODDS)
    lot = -(-backlog // MOST_LOTS)
    size = -(-backlog // lot)
    # An output between two numbers of lots is split between them, which keeps its mean.
    lots, part = np.divmod(np.array(outputs), lot)
    week = np.bincount(np.minimum(np.concatenate([lots, lots + 1]), size), weights=np.concatenate([1 - part / lot, part / lot]), minlength=size)[:size] / len(outputs)
    length = 1 << (2 * size - 1).bit_length()

    def together(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum(np.fft.irfft(np.fft.rfft(a, length) * np.fft.rfft(b, length), length)[:size], 0)

    powers = [week]
    while powers[-1].sum() > 1 - max(ODDS) / 100:
        powers.append(together(powers[-1], powers[-1]))
    found = []
    for odds in ODDS:
        # The largest number of weeks that doesn't suffice yet; chances are compared up to rounding.
        weeks, sums = 0, np.eye(1, size)[0]
        for k in reversed(range(len(powers))):
            longer = together(sums, powers[k])
            if longer.sum() > 1 - odds / 100 + 1e-9:
                weeks, sums = weeks + (1 << k), longer
        found.append(weeks + 1)
    return found


def backlog_forecast(features: DataFrame, as_of) -> DataFrame:
    """Open tickets of each project, those finished in the last 26 whole weeks, and the weeks needed for the rest.

    Only a project's weekly totals leave Spark's grouping. Without open tickets no week is
    needed; without finished ones there is no forecast.
    """
    monday = F.date_trunc("week", F.lit(as_of).cast("timestamp")).cast("date")
    ago = F.floor((F.datediff(monday, F.to_date("ResolutionDate")) - 1) / 7)
    past = (F.col("lead_time_is_final") == 1) & ago.between(0, PAST_WEEKS - 1)
    weekly = (features.groupBy("ProjectKey", F.when(past, ago).alias("ago"))
              .agg(F.count_if(F.col("lead_time_is_final") == 0).alias("open"), F.count("*").alias("n")))
    totals = weekly.groupBy("ProjectKey").agg(F.sum("open").alias("backlog"), F.collect_list(F.when(F.col("ago").isNotNull(), F.col("n"))).alias("outputs"))

    @F.pandas_udf("array<int>")
    def needed(backlog: pd.Series, outputs: pd.Series) -> pd.Series:
        return pd.Series([weeks_needed(int(b), [*o, *[0] * (PAST_WEEKS - len(o))]) for b, o in zip(backlog, outputs, strict=True)])

    weeks = totals.withColumn("weeks", needed("backlog", "outputs"))
    return weeks.select("ProjectKey", "backlog", F.aggregate("outputs", F.lit(0).cast("long"), lambda a, n: a + n).alias("finished"),
                        *[F.col("weeks")[i].alias(f"weeks_{odds}") for i, odds in enumerate(ODDS)])
