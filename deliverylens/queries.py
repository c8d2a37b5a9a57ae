"""Entry points: one function per job, taking (spark, input folder).

Each function reads the raw extracts under ``root`` with explicit schemas, builds
the layers it needs and returns the job's result as a lazy DataFrame. Parameters
of dashboard queries are keyword arguments with the documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.plans import dashboard, dora, flow, identity, learning, people, quality, ranges, run, temporal, warehouse
from deliverylens.plans import features as fe
from deliverylens.plans.context import Delivery
from deliverylens.session import use_utc
from deliverylens.sources import sinks
from deliverylens.sources.raw import raw_path
from deliverylens.sources.staging import new_folder, staged
from deliverylens.streaming import tables as stream_tables


def _d(spark: SparkSession, root: str | Delivery, as_of=None) -> Delivery:
    """Tables of an input folder, or those that the caller already has (a finished run)."""
    return root if isinstance(root, Delivery) else Delivery(spark, root, as_of)


# Cleaning
def clean_ticket_history(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root).history


def clean_git_commits(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root).commits


def clean_merge_requests(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root).mrs


def clean_ci_runs(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root).runs


def clean_ci_jobs(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root).jobs


# Features
def ticket_lifecycle(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).lifecycle


def ticket_features(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).features


def commit_ticket_links(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return fe.commit_ticket_links(d.visits, d.commits, d.as_of)


def mr_ticket_links(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return fe.mr_ticket_links(d.visits, d.commits, d.mrs, d.as_of)


def project_metrics(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).project_metrics


def assignee_metrics(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).assignee_metrics


# DORA
def dora_kpis(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return dora.dora_kpis(d.features, d.commits, d.mrs, d.runs, d.jobs)


def dora_kpis_by_team(spark, root, as_of=None) -> DataFrame:
    """The KPI row of each team of the roster, over the records of its people."""
    d = _d(spark, root, as_of).stored("commits", "runs", "features", "candidates", "assignees")
    commit_facts = warehouse.commit_fact(d.commits, d.features, d.projects, d.aliases, d.assignees)
    features, commits, mrs, runs, jobs = warehouse.records_by_team(
        d.features, d.commits, d.mrs, d.runs, d.jobs, d.ticket_fact, commit_facts, d.aliases, d.assignees)
    return dora.dora_kpis_by_team(features, commits, mrs, runs, jobs, dashboard.teams_list(d.assignees))


def dora_summary(spark, root, as_of=None) -> DataFrame:
    return dora.dora_summary(dora_kpis(spark, root, as_of))


def dora_by_source(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return dora.dora_by_source(d.features, d.mrs)


def dora_weekly_trend(spark, root, as_of=None) -> DataFrame:
    return dora.dora_weekly_trend(_d(spark, root).runs)


def job_stats(spark, root, as_of=None) -> DataFrame:
    return dora.job_stats(_d(spark, root).jobs)


def dora_by_project(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "runs")
    return dora.dora_by_project(d.features, d.runs)


def project_ci_recovery(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    # The projects of the feature table are those of the current visits.
    return dora.project_ci_recovery(fe.current_visits(d.visits).select("ProjectKey"), d.runs)


def dora_week_over_week(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return dora.dora_week_over_week(d.features, d.runs)


def rolling_project_dora(spark, root, as_of=None, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """The four DORA measures of every project on every day, over the last 28 days."""
    d = _d(spark, root, as_of).stored("features", "runs")
    return dora.rolling_project_dora(d.features, d.runs, d.projects, first, last)


def revert_commit_stats(spark, root, as_of=None) -> DataFrame:
    return dora.revert_commit_stats(_d(spark, root).commits)


def approx_distinct_contributors(spark, root, as_of=None) -> DataFrame:
    return dora.approx_distinct_contributors(_d(spark, root).commits)


def approx_lead_time_quantiles(spark, root, as_of=None) -> DataFrame:
    return dora.approx_lead_time_quantiles(_d(spark, root, as_of).features)


# People and teams
def task_type_distribution(spark, root, as_of=None) -> DataFrame:
    return people.task_type_distribution(_d(spark, root, as_of).features)


def yearly_performance(spark, root, as_of=None) -> DataFrame:
    return people.yearly_performance(_d(spark, root, as_of).features)


def person_score_detail(spark, root, as_of=None) -> DataFrame:
    return people.person_score_detail(_d(spark, root, as_of).features)


def person_dashboard(spark, root, as_of=None) -> DataFrame:
    return people.person_dashboard(_d(spark, root, as_of).features)


def contributor_totals(spark, root, as_of=None) -> DataFrame:
    """Commits, merge requests and tickets of every person."""
    d = _d(spark, root, as_of).stored("commits", "features", "candidates", "directory", "assignees")
    return people.contributor_totals(_commit_fact(d), d.commits, d.mrs, d.features, d.aliases, d.directory)


def git_only_contributors(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features")
    return people.git_only_contributors(d.features, d.commits, d.mrs)


def contributor_dashboard(spark, root, as_of=None) -> DataFrame:
    """The person dashboard with the people who only commit, written to the shared folder."""
    d = _d(spark, root, as_of).stored("features")
    return staged(people.contributor_dashboard(d.features, people.git_only_contributors(d.features, d.commits, d.mrs)), "contributor_dashboard")


def assignee_performance(spark, root, as_of=None) -> DataFrame:
    return people.assignee_performance(_d(spark, root, as_of).features)


def team_performance(spark, root, as_of=None) -> DataFrame:
    return people.team_performance(_d(spark, root, as_of).features)


def sprint_metrics(spark, root, as_of=None) -> DataFrame:
    return people.sprint_metrics(_d(spark, root, as_of).features)


def person_vs_team(spark, root, as_of=None) -> DataFrame:
    return people.person_vs_team(_d(spark, root, as_of).features)


def monthly_activity(spark, root, as_of=None) -> DataFrame:
    return people.monthly_activity(_d(spark, root, as_of).features)


# Periods
def project_weekly_metrics(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "runs")
    return temporal.project_period_table(d.features, d.runs, "week")


def project_monthly_metrics(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "runs")
    return temporal.project_period_table(d.features, d.runs, "month")


def person_weekly_metrics(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return temporal.person_period_table(d.features, d.commits, d.mrs, "week")


def person_monthly_metrics(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return temporal.person_period_table(d.features, d.commits, d.mrs, "month")


def period_ci_stats(spark, root, as_of=None, grain: str = "week") -> DataFrame:
    return temporal.period_ci_stats(_d(spark, root).runs, grain)


def period_mttr(spark, root, as_of=None, grain: str = "week") -> DataFrame:
    d = _d(spark, root, as_of)
    return temporal.period_mttr(d.jobs, d.features, grain)


def individual_period_metrics(spark, root, as_of=None, grain: str = "week") -> DataFrame:
    d = _d(spark, root, as_of)
    return temporal.individual_period_metrics(d.features, d.runs, d.jobs, grain)


def project_period_metrics(spark, root, as_of=None, grain: str = "week") -> DataFrame:
    d = _d(spark, root, as_of)
    return temporal.project_period_metrics(d.features, d.runs, grain)


# Identities
def identity_candidates(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).stored("features").candidates


def person_directory(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).stored("features").directory


def email_alias_map(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).stored("features").aliases


def person_metrics(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "candidates")
    return identity.person_metrics(d.assignee_metrics, d.features, d.aliases, d.directory)


def linked_accounts(spark, root, as_of=None) -> DataFrame:
    """All accounts of each person, by chains of shared addresses, ids and names."""
    d = _d(spark, root)
    return staged(identity.linked_accounts(d.visits, d.commits), "linked-accounts")


def identity_overlap(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "candidates")
    return identity.identity_overlap(d.features, d.commits, d.raw.team_roster, d.candidates)


# Learning
def delay_model_training(spark, root, as_of=None, model_path: str | None = None) -> DataFrame:
    d = _d(spark, root, as_of).stored_features()
    return learning.train_delay_model(d.features, model_path)[1]


def delay_model_cross_validation(spark, root, as_of=None) -> DataFrame:
    return learning.cross_validation(_d(spark, root, as_of).stored_features().features)


def delay_feature_importance(spark, root, as_of=None) -> DataFrame:
    return learning.feature_importance(_model(_d(spark, root, as_of), None))


def _model(d: Delivery, model_path: str | None) -> PipelineModel:
    return PipelineModel.load(model_path) if model_path else run.saved_delay_model(d.spark, d)


def delay_scoring(spark, root, as_of=None, model_path: str | None = None) -> DataFrame:
    d = _d(spark, root, as_of).stored_features()
    return learning.delay_scoring(_model(d, model_path), d.features)


def project_delay_predictions(spark, root, as_of=None, model_path: str | None = None) -> DataFrame:
    return learning.project_delay_predictions(delay_scoring(spark, root, as_of, model_path))


def adhoc_delay_scoring(spark, root, as_of=None, model_path: str | None = None) -> DataFrame:
    d = _d(spark, root, as_of).stored_features()
    return learning.adhoc_delay_scoring(_model(d, model_path), learning.open_ticket_requests(d.features))


def prediction_summary(spark, root, as_of=None, model_path: str | None = None) -> DataFrame:
    return learning.prediction_summary(project_delay_predictions(spark, root, as_of, model_path))


# Warehouse
def project_dimension(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).projects


def status_dimension(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).statuses


def sprint_dimension(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).sprints


def assignee_dimension(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).stored("features", "candidates").assignees


def ticket_fact(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).stored("features", "candidates", "directory", "projects", "assignees").ticket_fact


def deployment_fact(spark, root, as_of=None) -> DataFrame:
    return warehouse.deployment_fact(_d(spark, root).runs)


def commit_fact(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "candidates")
    return warehouse.commit_fact(d.commits, d.features, d.projects, d.aliases, d.assignees)


def weekly_dora_snapshot(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).snapshot


def team_performance_fact(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "candidates")
    return warehouse.team_performance_fact(d.ticket_fact, d.features)


def project_month_grid(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).stored("features", "runs").grid("month")


def project_week_grid(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).stored("features", "runs").grid("week")


def project_budget(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return warehouse.project_budget(d.commits, d.features)


def project_initial_status(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).stored("features").initial_status


def project_status_override(spark, root, as_of=None) -> DataFrame:
    """The latest valid status update of each project code.

    Writes two tables to a folder of this call's own in the shared folder: the rejected updates with their
    reason, and the project dimension with the accepted statuses."""
    d = _d(spark, root, as_of).stored("projects")
    folder = new_folder(spark, "project-status")
    checked = warehouse.status_updates_checked(d.raw.status_updates, d.projects)
    sinks.write_table(checked.where("reason is not null"), f"{folder}/rejected")
    latest = staged(warehouse.project_status_override(d.raw.status_updates, d.projects), "latest")
    sinks.write_table(d.projects.join(latest.where("update_id is not null").select("project_code", "status"), "project_code", "left"), f"{folder}/projects")
    return latest


def on_demand_dora(spark, root, as_of=None, stored: DataFrame | None = None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "candidates")
    cf = warehouse.commit_fact(d.commits, d.features, d.projects, d.aliases, d.assignees)
    return warehouse.on_demand_dora(d.raw.dora_requests, d.features, d.runs, d.by_project, cf, d.projects,
                                    d.jobs, stored)


def stored_dora_results(spark, root, as_of=None, base: str | None = None) -> DataFrame:
    """Answers to all on-demand requests, newest period first, from a stored table.

    The table belongs to the input folder and lies below ``base`` (default: the shared
    folder). Only requests without a stored answer are computed.
    """
    d = _d(spark, root, as_of).stored("features", "candidates")
    table = sinks.KeyedTable(spark, run.job_folder(spark, "dora-answers", d.root, base), "project_code")
    keys = ["project_code", "date_from", "date_to"]
    asked = warehouse.valid_requests(d.raw.dora_requests, d.projects).groupBy(*keys).agg(
        F.min_by("requested_at", F.struct("requested_at", "request_id")).alias("computed_at"), (F.count(F.lit(1)) - 1).alias("reused"))
    answers = warehouse.on_demand_dora(d.raw.dora_requests, d.features, d.runs, d.by_project, _commit_fact(d), d.projects, d.jobs, table.read())
    sources = d.by_project.select(F.col("ProjectKey").alias("project_code"), "data_source")
    new = answers.drop("delay_rate").join(sources, "project_code", "left").join(asked.drop("reused"), keys)
    table.update(staged(new, "answers"), lambda stored, batch: batch if stored is None else stored.unionByName(batch))
    stored = table.read()
    stored = new if stored is None else stored
    return stored.join(asked.drop("computed_at"), keys).select(*new.columns, "reused").orderBy(
        F.col("date_from").desc(), F.col("date_to").desc(), "project_code")


def dora_project_upsert(spark, root, as_of=None) -> DataFrame:
    """The monthly grid loaded as of 2025-06-30, then merged with the grid as of
    as_of (2026-01-01 by default): the newer load wins per (project, month).

    Both loads go into a table of this call's own in the shared folder."""
    d = _d(spark, root, as_of).stored("features", "projects")
    table, keys = new_folder(spark, "project-months"), ["project_code", "month_start"]
    sinks.upsert_table(spark, table, warehouse.stamped_grid(d.grid("month", dt.datetime(2025, 6, 30)), 1), keys, "loaded_at")
    return sinks.upsert_table(spark, table, warehouse.stamped_grid(d.grid("month"), 2), keys, "loaded_at")


def snapshot_history_load(spark, root, as_of=None) -> DataFrame:
    """Two dated loads of the by-project table, aligned to the history schema; a
    re-load of a date replaces that date."""
    d = _d(spark, root, as_of).stored("features", "by_project")
    history = new_folder(spark, "project-history")
    for day in (dt.date(2025, 12, 31), dt.date(2026, 1, 1)):
        sinks.append_snapshot(warehouse.snapshot_rows(d.by_project, day), history)
    return sinks.align_to(spark.read.parquet(history), warehouse.HISTORY_TARGET)


def period_people_and_lead_times(spark, root, as_of=None) -> DataFrame:
    """Committers and lead times for each requested project and date range, from stored daily summaries."""
    d = _d(spark, root, as_of).stored("features", "candidates", "projects")
    summaries = staged(ranges.daily_summaries(_commit_fact(d), d.features, d.projects), "daily-summaries")
    return ranges.over_ranges(summaries, warehouse.valid_requests(d.raw.dora_requests, d.projects))


def delivery_totals(spark, root, as_of=None) -> DataFrame:
    """Ticket totals by domain, project, team and month, with subtotals."""
    d = _d(spark, root, as_of).stored("features", "candidates", "assignees", "projects", "ticket_fact")
    return warehouse.delivery_totals(d.ticket_fact, d.projects, d.assignees)


def _commit_fact(d: Delivery) -> DataFrame:
    return warehouse.commit_fact(d.commits, d.features, d.projects, d.aliases, d.assignees)


def date_dimension(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "candidates")
    return warehouse.calendar_activity(warehouse.date_dimension(spark), d.ticket_fact, _commit_fact(d), warehouse.deployment_fact(d.runs))


def level_dimensions(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features")
    return warehouse.level_dimensions(d.features, d.snapshot)


def warehouse_key_check(spark, root, as_of=None) -> DataFrame:
    """Every key column of the five facts against its dimension."""
    d = _d(spark, root, as_of).stored("features", "candidates")
    d.stored("ticket_fact", "assignees")
    days = warehouse.date_dimension(spark).select("date_key")
    levels = spark.range(1, len(warehouse.DORA_LEVELS) + 1)
    projects, people = d.projects.select("project_key"), d.assignees.select("assignee_key")
    return warehouse.warehouse_key_check({
        "ticket_fact": (d.ticket_fact, {
            "created_date_key": days, "resolved_date_key": days, "due_date_key": days, "project_key": projects,
            "status_key": d.statuses.select("status_key"), "sprint_key": d.sprints.select("sprint_key"), "assignee_key": people}),
        "deployment_fact": (warehouse.deployment_fact(d.runs), {"date_key": days}),
        "commit_fact": (_commit_fact(d), {"date_key": days, "project_key": projects, "assignee_key": people}),
        "weekly_dora_snapshot": (d.snapshot, {"date_key": days} | dict.fromkeys(warehouse.LEVEL_KEYS, levels)),
        "team_performance_fact": (warehouse.team_performance_fact(d.ticket_fact, d.features), {"assignee_key": people, "project_key": projects}),
    })


# Flow
def commit_ticket_status(spark, root, as_of=None) -> DataFrame:
    """The status of the named ticket at the time of each commit."""
    d = _d(spark, root, as_of)
    return flow.commit_ticket_status(d.visits, d.commits)


def status_transitions(spark, root, as_of=None) -> DataFrame:
    return flow.status_transitions(_d(spark, root).history)


def weekly_status_flow(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return flow.weekly_status_flow(d.visits, d.as_of)


def backlog_forecast(spark, root, as_of=None) -> DataFrame:
    """Weeks that each project needs for its open tickets, with odds of 50, 85 and 95 %."""
    d = _d(spark, root, as_of)
    return flow.backlog_forecast(d.features, d.as_of)


def commit_to_production(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return flow.commit_to_production(d.commits, d.runs, fe.current_visits(d.visits))


def pipeline_duration_percentiles(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return flow.pipeline_duration_percentiles(d.runs, warehouse.project_dimension(fe.current_visits(d.visits)))


def job_flakiness(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root)
    return flow.job_flakiness(d.jobs, d.runs)


# Dashboard
def projects_by_completion(spark, root, as_of=None) -> DataFrame:
    return dashboard.projects_by_completion(_d(spark, root, as_of).project_metrics)


def assignee_detail(spark, root, as_of=None, name="tomek BRALIN") -> DataFrame:
    d = _d(spark, root, as_of).stored("features")
    return dashboard.assignee_detail(d.features, d.assignee_metrics, name)


def status_history_page(spark, root, as_of=None, **params) -> DataFrame:
    return dashboard.status_history_page(_d(spark, root).history, **params)


def commit_page(spark, root, as_of=None, **params) -> DataFrame:
    return dashboard.commit_page(_d(spark, root).commits, **params)


def ci_run_page(spark, root, as_of=None, **params) -> DataFrame:
    return dashboard.ci_run_page(_d(spark, root).runs, **params)


def ci_status_summary(spark, root, as_of=None) -> DataFrame:
    return dashboard.ci_status_summary(_d(spark, root).runs)


def top_failing_jobs(spark, root, as_of=None, k=10) -> DataFrame:
    return dashboard.top_failing_jobs(_d(spark, root).jobs, k)


def ticket_page(spark, root, as_of=None, **params) -> DataFrame:
    return dashboard.ticket_page(_d(spark, root, as_of).features, **params)


def ticket_detail(spark, root, as_of=None, key=" pay-12 ") -> DataFrame:
    return dashboard.ticket_detail(_d(spark, root, as_of).features, key)


def project_ticket_stats(spark, root, as_of=None) -> DataFrame:
    return dashboard.project_ticket_stats(_d(spark, root, as_of).features)


def assignee_table(spark, root, as_of=None, sort="on_time_rate", direction="desc") -> DataFrame:
    return dashboard.assignee_table(_d(spark, root, as_of).assignee_metrics, sort, direction)


def lead_time_percentiles(spark, root, as_of=None) -> DataFrame:
    return dashboard.lead_time_percentiles(_d(spark, root, as_of).features)


def risk_distribution(spark, root, as_of=None) -> DataFrame:
    return dashboard.risk_distribution(_d(spark, root, as_of).features)


def project_monthly_activity(spark, root, as_of=None) -> DataFrame:
    return dashboard.project_monthly_activity(_d(spark, root, as_of).features)


def top_blocked_tickets(spark, root, as_of=None, limit=20) -> DataFrame:
    return dashboard.top_blocked_tickets(_d(spark, root, as_of).features, limit)


def weekly_failure_rate(spark, root, as_of=None) -> DataFrame:
    return dashboard.weekly_failure_rate(_d(spark, root).runs)


def date_range(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return dashboard.date_range(d.features, d.as_of)


def dashboard_kpis(spark, root, as_of=None, date_from=dt.date(2025, 1, 1), date_to=dt.date(2025, 6, 30)) -> DataFrame:
    d = _d(spark, root, as_of).stored("features")
    return dashboard.dashboard_kpis(d.snapshot, d.features, date_from, date_to)


def project_status_counts(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features")
    return dashboard.project_status_counts(d.initial_status, d.features)


def created_resolved_by_month(spark, root, as_of=None, date_from=None, date_to=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return dashboard.created_resolved_by_month(d.features, date_from, date_to, d.as_of)


def weekly_dora_series(spark, root, as_of=None, date_from=None, date_to=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return dashboard.weekly_dora_series(d.snapshot, date_from, date_to, d.as_of)


def threshold_alerts(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features")
    return dashboard.threshold_alerts(d.kpis, d.features)


def dashboard_home(spark, root, as_of=None, output: str | None = None) -> DataFrame:
    """All numbers of the dashboard's home page, from the tables of a finished run.

    ``output`` is the folder that the run was written to; without a finished run there
    the call fails. By default the last run of this input is used, or made first.
    """
    if isinstance(root, Delivery):
        d = root
    else:
        d = run.finished_run(spark, root, output, as_of) if output else run.latest_run(spark, root, as_of)
    return dashboard.home_numbers({
        "dashboard_kpis": (dashboard_kpis(spark, d, date_from=None, date_to=None), None),
        "project_status_counts": (project_status_counts(spark, d), "status"),
        "created_resolved_by_month": (created_resolved_by_month(spark, d), "month_start"),
        "weekly_dora_series": (weekly_dora_series(spark, d), "week_start"),
        "on_time_gauge": (on_time_gauge(spark, d), None),
        "top_failing_jobs": (top_failing_jobs(spark, d), "name"),
        "threshold_alerts": (threshold_alerts(spark, d), "alert"),
    })


def team_kpis(spark, root, as_of=None, team="Squad Data") -> DataFrame:
    d = _d(spark, root, as_of).stored(*run.KEPT)
    return dashboard.team_kpis(dashboard.team_scope(d.features, d.ticket_fact, d.assignees, team))


def team_radar(spark, root, as_of=None, team="Squad Data") -> DataFrame:
    d = _d(spark, root, as_of).stored(*run.KEPT)
    return dashboard.team_radar(dashboard.team_scope(d.features, d.ticket_fact, d.assignees, team))


def member_load(spark, root, as_of=None, team=None) -> DataFrame:
    d = _d(spark, root, as_of).stored(*run.KEPT)
    return dashboard.member_load(d.features, d.ticket_fact, d.assignees, team)


def sprint_velocity(spark, root, as_of=None, project="PAY") -> DataFrame:
    return dashboard.sprint_velocity(_d(spark, root, as_of).features, project)


def active_sprint_total(spark, root, as_of=None) -> DataFrame:
    return dashboard.active_sprint_total(_d(spark, root, as_of).features)


def project_list(spark, root, as_of=None) -> DataFrame:
    return _d(spark, root, as_of).stored("features").project_list


def project_kpis(spark, root, as_of=None, project="LAKE", date_from=dt.date(2024, 1, 1),
                 date_to=dt.date(2024, 12, 31)) -> DataFrame:
    return dashboard.project_kpis(_d(spark, root, as_of).features, project, date_from, date_to)


def project_failing_jobs(spark, root, as_of=None, project="RISK") -> DataFrame:
    d = _d(spark, root)
    return dashboard.project_failing_jobs(d.jobs, d.runs, project)


def planned_effort(spark, root, as_of=None) -> DataFrame:
    return dashboard.planned_effort(_d(spark, root, as_of).features)


def project_dora_row(spark, root, as_of=None, project="apay") -> DataFrame:
    return dashboard.project_dora_row(_d(spark, root, as_of).by_project, project)


def on_time_gauge(spark, root, as_of=None) -> DataFrame:
    return dashboard.on_time_gauge(_d(spark, root, as_of).features)


def project_monthly_trend(spark, root, as_of=None, project="CRM") -> DataFrame:
    d = _d(spark, root, as_of)
    return dashboard.project_monthly_trend(d.features, project, d.as_of)


def personnel_list(spark, root, as_of=None) -> DataFrame:
    return dashboard.personnel_list(_d(spark, root, as_of).stored("features").directory)


def person_kpis(spark, root, as_of=None, person_id=1) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "candidates")
    return dashboard.person_kpis(d.features, d.commits, d.aliases, d.directory, person_id)


def person_task_types(spark, root, as_of=None, person_id=1) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "candidates")
    return dashboard.person_task_types(d.features, d.aliases, d.directory, person_id)


def person_monthly_trend(spark, root, as_of=None, person_id=1) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "candidates")
    return dashboard.person_monthly_trend(d.features, d.aliases, d.directory, person_id, d.as_of)


def person_peers(spark, root, as_of=None, person_id=1) -> DataFrame:
    d = _d(spark, root, as_of).stored("features", "candidates")
    return dashboard.person_peers(d.features, d.aliases, d.directory, person_id)


def dora_project_month_view(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features")
    return dashboard.dora_project_view(d.grid("month"), d.projects, "month")


def dora_project_week_view(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features")
    return dashboard.dora_project_view(d.grid("week"), d.projects, "week")


def project_finder(spark, root, as_of=None, q="pay", domain=None, status="Actif") -> DataFrame:
    return dashboard.project_finder(_d(spark, root, as_of).stored("features").project_list, q, domain, status)


def teams_list(spark, root, as_of=None) -> DataFrame:
    return dashboard.teams_list(_d(spark, root, as_of).stored("features", "candidates").assignees)


# Quality
def _six_raw(d: Delivery) -> dict:
    return {t: d.raw[t] for t in ["ticket_history", "git_commits", "merge_requests", "ci_pipelines",
                                  "ci_jobs", "team_roster"]}


def input_quality_report(spark, root, as_of=None) -> DataFrame:
    quality.require_keys(spark, root, run.RAW_TABLES)
    return quality.input_quality_report(_six_raw(_d(spark, root)))


def load_content_report(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features")
    return quality.load_content_report(d.history, d.commits, d.runs, d.jobs, d.features)


def key_uniqueness_check(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of)
    return quality.key_uniqueness_check([
        ("clean_git_commits", "sha", d.commits), ("clean_merge_requests", "mr_id", d.mrs),
        ("clean_ci_runs", "pipeline_id", d.runs), ("clean_ci_jobs", "job_id", d.jobs),
        ("ticket_features", "TicketKey", d.features)])


def feature_invariants(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root, as_of).stored("features")
    return quality.feature_invariants(d.features, d.commits)


def load_reconciliation(spark, root, as_of=None) -> DataFrame:
    d = _d(spark, root)
    return quality.load_reconciliation(
        _six_raw(d), {"ticket_history": d.history, "git_commits": d.commits, "merge_requests": d.mrs,
                      "ci_pipelines": d.runs, "ci_jobs": d.jobs})


def table_row_inventory(spark, root, as_of=None) -> DataFrame:
    return run.row_inventory(run.all_tables(_d(spark, root, as_of).stored(*run.KEPT)))


def delivery_analytics_run(spark, root, as_of=None, output: str | None = None, strict: bool = False) -> DataFrame:
    return run.delivery_analytics_run(spark, root, output, as_of, strict)


def finished_run(spark, root, output: str, as_of=None) -> Delivery:
    """Tables of the last finished run below ``output``, to pass to a query in place of the folder."""
    return run.finished_run(spark, root, output, as_of)


# Streaming
def streaming_commit_ingest(spark, root, as_of=None, base: str | None = None) -> DataFrame:
    out = run.job_folder(spark, "streaming_commit_ingest", root, base)
    return stream_tables.commit_ingest(spark, raw_path(root, "git_commits"), out + "/table", out + "/progress")


def streaming_ticket_current_state(spark, root, as_of=None, base: str | None = None) -> DataFrame:
    out = run.job_folder(spark, "streaming_ticket_current_state", root, base)
    return stream_tables.ticket_current_state(spark, raw_path(root, "ticket_history"), out + "/table",
                                              out + "/progress")


def streaming_weekly_ci_trend(spark, root, as_of=None, base: str | None = None) -> DataFrame:
    out = run.job_folder(spark, "streaming_weekly_ci_trend", root, base)
    return stream_tables.weekly_ci_trend(spark, raw_path(root, "ci_pipelines"), out + "/table", out + "/progress")


def event_sessions(spark, root, as_of=None, base: str | None = None) -> DataFrame:
    """Sessions of each user, from the events read as a stream that goes on where it stopped."""
    use_utc(spark)
    out = run.job_folder(spark, "event_sessions", root, base)
    return stream_tables.event_sessions(spark, raw_path(root, "events"), f"{out}/table", f"{out}/progress")
