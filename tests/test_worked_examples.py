"""Jobs over a few rows whose results are worked out by hand."""

import datetime as dt

import pytest

from deliverylens import queries as q
from deliverylens.functions.text import canon_name
from deliverylens.operators.numbering import numbered
from deliverylens.plans import people, quality, warehouse
from deliverylens.plans import run as batch
from deliverylens.plans.context import Delivery
from deliverylens.sources.schemas import RAW_SCHEMAS
from pyspark.sql import functions as F


def _day(text, hours=0):
    return dt.datetime.fromisoformat(text) + dt.timedelta(hours=hours)


def _visits(key, kind, who, created, resolved, due, *steps):
    """Status visits of a made-up ticket; ``steps`` are (status, entry day), the last one current."""
    project = key.split("-")[0]
    for i, (status, entry) in enumerate(steps):
        left = steps[i + 1][1] if i + 1 < len(steps) else None
        yield dict(TicketKey=key, Project=f"{project} project", ProjectKey=project, IssueType=kind, Status=status, StatusCategory="x",
                   IsCurrent="No" if left else "Yes", StatusEntryDate=entry, StatusExitDate=left, Assignee=who,
                   AssigneeEmail=f"{who.lower().replace(' ', '.')}@corp.example" if who else None, Created=created, ResolutionDate=resolved,
                   DueDate=due, SprintState="Sprint 1")


# A small organisation made up for the tests.
TABLES = {
    "ticket_history": [
        *_visits("PAY-1", "Story", "Ana Bee", "2024-01-01", "2024-01-05", "2024-01-04",
                 ("To Do", "2024-01-01"), ("In Process", "2024-01-02"), ("Done", "2024-01-05")),
        *_visits("PAY-2", "Story", "Ana Bee", None, None, "", ("In Review", "2024-01-10"), ("In Process", "2024-01-11"), ("To Do", "2024-01-12")),
        *_visits("PAY-3", "Bug", "Bob Cee", "2024-02-01", "2024-02-03", None,
                 ("Blocked", "2024-02-01"), ("To Be Deployed", "2024-02-03")),
        *_visits("APAY-1", "Task", None, "2024-01-08", None, None, ("To Do", "2024-01-08")),
    ],
    "git_commits": [
        dict(sha="c1", author="a", email="ana.bee@corp.example", date="2024-01-03 00:00:00", title="PAY-1 start"),
        dict(sha="c2", author="a", email="Ana.Bee@corp.example ", date="2024-01-04 00:00:00", title="no key"),
        dict(sha="c3", author="b", email="bob.cee@corp.example", date="2024-03-01 00:00:00", title="Revert it"),
    ],
    "merge_requests": [dict(mr_id=1, title="x", author="b", state="merged", created_at=_day("2024-02-02"), merged_at=_day("2024-02-02", 5))],
    "ci_pipelines": [
        dict(pipeline_id=1, status="success", ref="main", sha="c1", created_at=_day("2024-01-06"), updated_at=_day("2024-01-06"), duration_minutes=10.0),
        dict(pipeline_id=2, status="success", ref="main", sha="c1", created_at=_day("2024-01-02"), updated_at=_day("2024-01-02"), duration_minutes=10.0),
        dict(pipeline_id=3, status="failed", ref="feat/apay-1", sha="s", created_at=_day("2024-01-08"), updated_at=_day("2024-01-08"), duration_minutes=2.0),
        dict(pipeline_id=4, status="success", ref="feat/APAY-1", sha="s", created_at=_day("2024-01-09"), updated_at=_day("2024-01-09"), duration_minutes=4.0),
        dict(pipeline_id=5, status="failed", ref="feat/pay-3", sha=None, created_at=_day("2024-01-30"), updated_at=_day("2024-01-30"), duration_minutes=9.0),
    ],
    "ci_jobs": [
        dict(job_id=1, pipeline_id=3, name="test", status="failed", started_at=_day("2024-01-08"), finished_at=_day("2024-01-08", 1)),
        dict(job_id=2, pipeline_id=3, name="test", status="failed", started_at=_day("2024-01-08", 2), finished_at=_day("2024-01-08", 3)),
        dict(job_id=3, pipeline_id=4, name="test", status="success", started_at=_day("2024-01-08", 2), finished_at=_day("2024-01-08", 3)),
        dict(job_id=4, pipeline_id=5, name="test", status="failed", started_at=_day("2024-01-01"), finished_at=None),
        dict(job_id=5, pipeline_id=1, name="lint", status="success", started_at=_day("2024-01-06"), finished_at=_day("2024-01-06", 1)),
    ],
    "team_roster": [dict(name="BEE Ana", job_title="Dev", department="", teams="Blue\nRed")],
    "dora_requests": [
        dict(request_id=1, project_code=" pay ", date_from=dt.date(2024, 1, 1), date_to=dt.date(2024, 2, 5), requested_at=_day("2024-06-02")),
        dict(request_id=2, project_code="PAY", date_from=dt.date(2024, 1, 1), date_to=dt.date(2024, 2, 5), requested_at=_day("2024-06-01")),
        dict(request_id=3, project_code="ZZZ", date_from=dt.date(2024, 1, 1), date_to=dt.date(2024, 2, 5), requested_at=_day("2024-06-01")),
        dict(request_id=4, project_code="PAY", date_from=dt.date(2024, 2, 5), date_to=dt.date(2024, 1, 1), requested_at=_day("2024-06-01")),
    ],
    "status_updates": [
        dict(update_id=1, project_code="pay", status="En pause", updated_at=_day("2024-01-01")),
        dict(update_id=2, project_code="PAY", status="Actif", updated_at=_day("2024-01-01")),
        dict(update_id=3, project_code="PAY", status="actif", updated_at=_day("2024-01-02")),
        dict(update_id=4, project_code="APAY", status=None, updated_at=_day("2024-01-02")),
        dict(update_id=5, project_code="zzz", status="Actif", updated_at=_day("2024-01-02")),
    ],
}


def _write(spark, folder, table, rows, mode="error"):
    schema = RAW_SCHEMAS[table]
    data = [tuple(row.get(f.name) for f in schema) for row in rows]
    spark.createDataFrame(data, schema).repartition(2).write.mode(mode).parquet(f"{folder}/{table}.parquet")


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    for table, rows in TABLES.items():
        _write(spark, folder, table, rows)
    return folder


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_lifecycle_and_links(spark, small):
    got = _rows(q.ticket_lifecycle(spark, small), "TicketKey", "lead_time_hours", "lead_time_is_final", "is_delayed", "nb_status_changes",
                "time_blocked_hours", "was_blocked", "cycle_time_hours")
    assert ("PAY-1", 96.0, 1, 1, 3, 0.0, 0, 72.0) in got
    assert ("PAY-3", 48.0, 1, 0, 2, 48.0, 1, None) in got
    assert {r[1] for r in got if r[0] == "PAY-2"} == {None}
    # One commit names the ticket; another is Ana's within the ticket's open time.
    assert _rows(q.commit_ticket_links(spark, small), "TicketKey", "nb_commits_key", "nb_commits_email", "nb_commits") == {("PAY-1", 1, 1, 2)}
    assert _rows(q.mr_ticket_links(spark, small), "TicketKey", "nb_mrs", "avg_merge_time_hours") == {("PAY-3", 1, 5.0)}


def test_flow_of_statuses(spark, small):
    moves = {r[:3]: r[3:] for r in _rows(q.status_transitions(spark, small), "ProjectKey", "from_status", "to_status", "transitions", "mean_hours", "is_rework")}
    assert moves == {
        ("PAY", "To Do", "In Process"): (1, 24.0, False), ("PAY", "In Process", "Done"): (1, 72.0, False),
        ("PAY", "In Review", "In Process"): (1, 24.0, True), ("PAY", "In Process", "To Do"): (1, 24.0, True),
        ("PAY", "Blocked", "To Be Deployed"): (1, 48.0, False)}
    weeks = q.weekly_status_flow(spark, small)
    first, second, last = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2025, 12, 29)
    held = _rows(weeks.where(F.col("week_start").isin(first, second, last)), "week_start", "ProjectKey", "Status", "tickets")
    assert held == {(first, "PAY", "To Do", 1), (second, "PAY", "Done", 1), (second, "APAY", "To Do", 1), (last, "PAY", "Done", 1),
                    (last, "PAY", "To Do", 1), (last, "PAY", "To Be Deployed", 1), (last, "APAY", "To Do", 1)}
    assert weeks.agg(F.max("week_start")).first()[0] == last


def test_commits_reach_production_and_jobs_recover(spark, small):
    # The run before the commit doesn't count.
    got = _rows(q.commit_to_production(spark, small), "project_code", "month_start", "commits", "deployed", "median_hours")
    assert got == {("PAY", dt.date(2024, 1, 1), 1, 1, 72.0), (None, dt.date(2024, 1, 1), 1, 0, None), (None, dt.date(2024, 3, 1), 1, 0, None)}
    # The success started after the first failure only; the run without a commit takes no part.
    flaky = {r["name"]: r for r in q.job_flakiness(spark, small).collect()}
    assert (flaky["test"]["failed_runs"], flaky["test"]["recovered_runs"], flaky["lint"]["flaky_pct"]) == (3, 1, None)
    month = dt.date(2024, 1, 1)
    assert _rows(q.pipeline_duration_percentiles(spark, small), "project_code", "month_start", "runs", "p50_minutes") == {
        ("PAY", month, 3, 4.0), ("APAY", month, 2, 3.0)}


def test_people_and_teams(spark, small):
    people = _rows(q.person_directory(spark, small), "id", "email", "source", "equipe")
    assert people == {(1, "ana.bee@corp.example", "git+jira", "Blue"), (2, "bob.cee@corp.example", "git+jira", None)}
    # Ana has a ticket with a lead time of 96 hours and one without: the mean is 96, not 48.
    lead = {r["nb_tickets"]: r["avg_lead"] for r in q.team_performance_fact(spark, small).collect()}
    assert lead[2] == 96.0
    assert _rows(q.teams_list(spark, small), "team", "members") == {("Blue", 1)}
    team = q.team_kpis(spark, small, team="Blue").first()
    assert (team["scope"], team["tickets"], team["done"], team["avg_lead"]) == ("team", 2, 1, 96.0)


def test_on_demand_answers_are_stored(spark, small, tmp_path):
    answer = q.stored_dora_results(spark, small, base=str(tmp_path)).collect()
    assert len(answer) == 1
    row = answer[0]
    # PAY-1 (late) and PAY-3 (a bug) were created in the five weeks; three runs name PAY, two of them failed.
    assert (row["tickets_total"], row["tickets_done"], row["lead_time_mean"], row["mttr"]) == (2, 2, 72.0, 48.0)
    assert (row["deploy_freq"], row["cfr_pct"], row["nb_commits"], row["failed_jobs"]) == (0.6, 66.67, 1, 3)
    assert (row["computed_at"], row["reused"]) == (_day("2024-06-01"), 1)
    files = list(tmp_path.rglob("*.parquet"))
    assert q.stored_dora_results(spark, small, base=str(tmp_path)).collect() == answer
    assert list(tmp_path.rglob("*.parquet")) == files


def test_status_updates(spark, small):
    got = _rows(q.project_status_override(spark, small), "project_code", "status", "update_id", "rejected")
    assert got == {("PAY", "Actif", 2, 1), ("APAY", None, None, 1), ("ZZZ", None, None, 1)}


def test_dimensions_and_key_check(spark, small):
    days = {r["date_key"]: r for r in q.date_dimension(spark, small).collect()}
    assert len(days) == 2922 and days[20241230]["week_label"] == "2025-W01" and days[20240106]["is_weekend"]
    assert (days[20240101]["tickets_created"], days[20240105]["tickets_resolved"], days[20240103]["commits"], days[20240109]["pipelines"]) == (1, 1, 1, 1)
    checks = {(r["fact"], r["key_column"]): r for r in q.warehouse_key_check(spark, small).collect()}
    assert len(checks) == 18 and all(r["passed"] for r in checks.values())
    assert checks["ticket_fact", "created_date_key"]["null_keys"] == 1 and checks["commit_fact", "project_key"]["null_keys"] == 2
    uses = {(r["dimension"], r["level"]): r["uses"] for r in q.level_dimensions(spark, small).collect()}
    assert sum(n for (d, _), n in uses.items() if d == "risk") == 4 and uses["risk", "Critical"] == 0


def test_orphan_keys_are_counted(spark):
    fact = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k int")
    row = warehouse.warehouse_key_check({"f": (fact, {"k": spark.range(1, 4)})}).first()
    assert tuple(row) == ("f", "k", 4, 1, 2, False)


def test_dashboard_lists(spark, small):
    ranked = q.projects_by_completion(spark, small).collect()
    assert [(r["rank"], r["ProjectKey"], r["completion_rate"]) for r in ranked] == [(1, "PAY", 33.3), (2, "APAY", 0.0)]
    own = q.assignee_detail(spark, small, name="ANA bee").collect()
    assert [(r["TicketKey"], r["nb_tickets_assigned"]) for r in own] == [("PAY-1", 2), ("PAY-2", 2)]
    report = {(r["measure"], r["item"]): (r["value"], r["passed"]) for r in q.load_content_report(spark, small).collect()}
    assert report["tickets_outside_tracker", ""] == (0.0, True) and report["job_status", "failed"] == (3.0, None)


D = dt.date

# Query, the columns looked at, and all its rows in them.
EXPECTED = [
    # Two production runs in 28 days; leads of 17,376, 96 and 48 hours and one merge of 5; two of five runs failed.
    ("dora_kpis", "deploy_freq_per_week deploy_freq_level lead_time_jira_hours lead_time_git_hours lead_time_global_hours cfr_pct cfr_level"
     " mttr_jira_hours mttr_jobs_hours mttr_global_hours mttr_level", {(0.5, "High", 5840.0, 5.0, 4381.25, 40.0, "Low", 48.0, 1.67, 24.84, "Medium")}),
    # Ana's tickets and commits, the runs on her commit, and the job of one of them.
    ("dora_kpis_by_team", "team total_deploys total_pipelines deploy_freq_per_week lead_time_jira_hours lead_time_git_hours lead_time_global_hours"
     " lead_time_level cfr_pct mttr_jira_hours mttr_global_hours mttr_level commits_jira_git commits_git_only nb_success_jobs nb_failed_jobs",
     {("Blue", 2, 2, 2.0, 96.0, None, 96.0, "High", 0.0, 0.0, 1.0, "Elite", 1, 1, 1, 0)}),
    # Runs that name APAY count for PAY too; the next run after the first failure succeeds a day later.
    ("dora_by_project", "ProjectKey nb_tickets median_lead_time_h delay_rate_pct git_coverage_pct data_source cfr_pct mttr_hours",
     {("PAY", 3, 48.0, 33.3, 33.3, "jira+git", 66.7, 24.0), ("APAY", 1, 17376.0, 0.0, 0.0, "jira_only", 50.0, 24.0)}),
    ("project_ci_recovery", "ProjectKey failed_pipeline_id recovery_pipeline_id recovery_hours", {("PAY", 3, 4, 24.0), ("APAY", 3, 4, 24.0)}),
    ("dora_week_over_week", "week_start deployments cfr_pct lead_time_hours mttr_hours delta_deployments delta_cfr_pct delta_lead_time_hours", {
        (D(2024, 1, 1), 2, 0.0, 96.0, None, None, None, None), (D(2024, 1, 8), 0, 50.0, None, 24.0, -2, 50.0, None),
        (D(2024, 1, 29), 0, 100.0, 48.0, None, 0, 50.0, None)}),
    ("dora_by_source", "data_source nb_items avg_lead_time median_lead_time", {("jira+git", 3, 5840.0, 96.0), ("git_only", 1, 5.0, 5.0)}),
    ("revert_commit_stats", "month_start commits reverts revert_pct", {(D(2024, 1, 1), 2, 0, 0.0), (D(2024, 3, 1), 1, 1, 100.0)}),
    ("task_type_distribution", "Assignee type_norm nb_tasks_type pct_type",
     {("Ana Bee", "Story", 2, 100.0), ("Bob Cee", "Bug", 1, 100.0), ("Non assigné", "Task", 1, 100.0)}),
    # Score: 0.4 of the on-time rate, plus 20 for a lead under a week, 20 or 10 for few blocked tickets.
    ("yearly_performance", "Assignee year nb_tickets_year on_time_rate_year perf_score_year",
     {("Ana Bee", 2024, 1, 0.0, 40.0), ("Bob Cee", 2024, 1, 100.0, 70.0), ("Non assigné", 2024, 1, 100.0, 60.0)}),
    ("person_score_detail", "Assignee score_delais score_lead_time score_blocages score_volume performance_score performance_level", {
        ("Ana Bee", 20.0, 20.0, 20.0, 0.0, 60.0, "Bon"), ("Bob Cee", 40.0, 20.0, 0.0, 0.0, 60.0, "Bon"), ("Non assigné", 40.0, 0.0, 20.0, 0.0, 60.0, "Bon")}),
    ("assignee_performance", "Assignee nb_tickets_deployed nb_tickets_in_progress nb_commits_linked nb_mrs_linked performance_score",
     {("Ana Bee", 0, 2, 2, 0, 60.0), ("Bob Cee", 1, 0, 0, 1, 60.0), ("Non assigné", 0, 1, 0, 0, 60.0)}),
    ("team_performance", "ProjectKey nb_members team_lead_time_median team_lead_time_avg team_on_time_rate team_bug_rate team_velocity_per_week",
     {("PAY", 2, 48.0, 72.0, 66.7, 33.3, 1.0), ("APAY", 1, 17376.0, 17376.0, 100.0, 0.0, None)}),
    ("sprint_metrics", "ProjectKey SprintState nb_tickets_sprint sprint_velocity sprint_completion_rate nb_blocked_sprint scope_change_count",
     {("PAY", "Sprint 1", 3, 1, 33.3, 1, 0), ("APAY", "Sprint 1", 1, 0, 0.0, 0, 0)}),
    ("person_vs_team", "Assignee team_median_lead_time lead_time_vs_team on_time_vs_team",
     {("Ana Bee", 48.0, 48.0, -16.7), ("Bob Cee", 48.0, 0.0, 33.3), ("Non assigné", 17376.0, 0.0, 0.0)}),
    ("monthly_activity", "Assignee month_year nb_tickets_month nb_delayed_month nb_commits_month",
     {("Ana Bee", None, 1, 0, 0), ("Ana Bee", "2024-01", 1, 1, 2), ("Bob Cee", "2024-02", 1, 0, 0), ("Non assigné", "2024-01", 1, 0, 0)}),
    ("assignee_metrics", "Assignee nb_tickets_assigned avg_lead_time_person on_time_rate",
     {("Ana Bee", 2, 96.0, 50.0), ("Bob Cee", 1, 48.0, 100.0), ("Non assigné", 1, 17376.0, 100.0)}),
    ("assignee_dimension", "assignee_key full_name team role", {(1, "Ana Bee", "Blue", "Dev"), (2, "Bob Cee", None, None), (3, "Non assigné", None, None)}),
    ("person_metrics", "person_id nom nb_tickets_assigned avg_lead_time on_time_rate equipe",
     {(1, "Ana Bee", 2, 96.0, 50.0, "Blue"), (2, "Bob Cee", 1, 48.0, 100.0, None), (None, "Non assigné", 1, 17376.0, 100.0, None)}),
    # Late 40, blocked 30, a lead of over 500 hours 20.
    ("ticket_fact", "TicketKey project_key assignee_key created_date_key due_date_key risk_score risk_level", {
        ("PAY-1", 2, 1, 20240101, 20240104, 40.0, "Medium"), ("PAY-2", 2, 1, None, None, 0.0, "Low"), ("PAY-3", 2, 2, 20240201, None, 30.0, "Medium"),
        ("APAY-1", 1, 3, 20240108, None, 20.0, "Low")}),
    ("commit_fact", "sha date_key is_linked project_key assignee_key", {("c1", 20240103, True, 2, 1), ("c2", 20240104, False, None, 1), ("c3", 20240301, False, None, 2)}),
    ("weekly_dora_snapshot", "week_label failed_pipelines cfr_pct lead_time_jira_hours cfr_level_key",
     {("2024-W01", 0, 0.0, 96.0, 1), ("2024-W02", 1, 50.0, 17376.0, 4), ("2024-W05", 1, 100.0, 48.0, 4)}),
    ("project_budget", "project_code nb_people active_days", {("PAY", 1, 1)}),
    ("project_initial_status", "project_code done_pct initial_status status", {("PAY", 66.7, "Actif", "Actif"), ("APAY", 0.0, "En attente", "En attente")}),
    ("ci_status_summary", "status count production avg_duration", {("failed", 2, 0, 5.5), ("success", 3, 2, 8.0)}),
    ("project_ticket_stats", "ProjectKey total delayed blocked bugs avg_lead max_lead avg_risk",
     {("PAY", 3, 1, 1, 1, 72.0, 96.0, 23.33), ("APAY", 1, 0, 0, 0, 17376.0, 17376.0, 20.0)}),
    ("assignee_table", "rank Assignee completion", {(1, "Bob Cee", 100.0), (2, "Non assigné", 0.0), (3, "Ana Bee", 0.0)}),
    ("lead_time_percentiles", "ProjectKey n p25 p50 p75", {("PAY", 2, 60.0, 72.0, 84.0), ("APAY", 1, 17376.0, 17376.0, 17376.0)}),
    ("risk_distribution", "ProjectKey risk_level tickets", {("PAY", "Medium", 2), ("PAY", "Low", 1), ("APAY", "Low", 1)}),
    ("project_monthly_activity", "ProjectKey month_year tickets deployed delayed", {("APAY", "2024-01", 1, 0, 0), ("PAY", "2024-01", 1, 0, 1), ("PAY", "2024-02", 1, 1, 0)}),
    ("top_blocked_tickets", "rank TicketKey time_blocked_hours", {(1, "PAY-3", 48.0)}),
    ("date_range", "min_date max_date", {(D(2024, 1, 1), D(2024, 2, 3))}),
    ("on_time_gauge", "resolved on_time on_time_pct", {(2, 1, 50.0)}),
    ("project_status_counts", "status projects tickets delayed", {("Actif", 1, 3, 1), ("En attente", 1, 1, 0)}),
    ("member_load", "rank full_name tickets open delayed", {(1, "Ana Bee", 2, 2, 1), (2, "Non assigné", 1, 1, 0), (3, "Bob Cee", 1, 0, 0)}),
    ("active_sprint_total", "ProjectKey sprint_name total remaining", {("PAY", "Sprint 1", 3, 1), ("APAY", "Sprint 1", 1, 1)}),
    ("planned_effort", "ProjectKey tickets planned_days", {("PAY", 3, 27.0), ("APAY", 1, 2172.0)}),
    ("project_list", "project_code status tickets progress avg_risk delayed", {("PAY", "Actif", 3, 66.7, 23.33, 1), ("APAY", "En attente", 1, 0.0, 20.0, 0)}),
    ("person_kpis", "tickets done delayed avg_lead on_time_rate commits", {(2, 1, 1, 96.0, 50.0, 2)}),
    ("person_task_types", "IssueType tickets", {("Story", 2)}),
]


@pytest.fixture(scope="module")
def written(spark, small):
    """The shared layers written once, so that each query below only adds its own work."""
    d = Delivery(spark, small).stored("history", "commits", "mrs", "runs", "jobs", "features", "candidates")
    d.complete = True
    return d


@pytest.mark.parametrize(("name", "columns", "rows"), EXPECTED, ids=[e[0] for e in EXPECTED])
def test_query_by_hand(spark, written, name, columns, rows):
    found = getattr(q, name)(spark, written).select(*columns.split()).collect()
    assert {tuple(r) for r in found} == rows and len(found) == len(rows)


@pytest.mark.parametrize("grain", ["week", "month"])
def test_periods_at_both_grains(spark, written, grain):
    """Each period query gives the same totals at either grain, on the first day of the period."""
    first = {"week": {D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 29)}, "month": {D(2024, 1, 1)}}[grain]
    ci = q.period_ci_stats(spark, written, grain=grain).collect()
    assert {r["period"] for r in ci} == first and sum(r["total_pipes"] for r in ci) == 5 and sum(r["deploys"] for r in ci) == 2
    people = q.individual_period_metrics(spark, written, grain=grain).collect()
    assert sum(r["nb_tickets_assigned"] for r in people) == 3 and {r["grain"] for r in people} == {grain}
    projects = q.project_period_metrics(spark, written, grain=grain).collect()
    assert sum(r["tickets"] for r in projects) == 3 and sum(r["bugs"] for r in projects) == 1
    assert {r["period"] for r in q.period_mttr(spark, written, grain=grain).collect()} >= {D(2024, 1, 8) if grain == "week" else D(2024, 1, 1)}


def test_contributors_without_tickets_join_the_dashboard(spark, written):
    git_only = spark.createDataFrame([("x", 60, 1), ("x", 50, 2), ("", 50, 0)], "local_part string, nb_commits long, nb_mrs_merged long")
    got = _rows(people.contributor_dashboard(written.features, git_only), "Assignee", "ProjectKey", "data_source_dominant",
                "nb_tickets_assigned", "nb_commits_total", "nb_mrs_total", "performance_score")
    assert got == {("x", "GITLAB", "git_only", 0, 110, 3, 30.0), ("", "GITLAB", "git_only", 0, 50, 0, 25.0), ("Ana Bee", "PAY", "jira+git", 2, 2, 0, 60.0),
                   ("Bob Cee", "PAY", "jira_only", 1, 0, 1, 60.0), ("Non assigné", "APAY", "jira_only", 1, 0, 0, 60.0)}


def test_home_page_numbers(spark, written, small, tmp_path):
    home = {tuple(r)[:3]: r["value"] for r in q.dashboard_home(spark, written).collect()}
    assert home["on_time_gauge", "", "on_time_pct"] == 50.0 and home["dashboard_kpis", "", "total_tickets"] == 4.0
    assert home["project_status_counts", "Actif", "tickets"] == 3.0 and home["top_failing_jobs", "test", "failures"] == 3.0
    with pytest.raises(FileNotFoundError):
        q.dashboard_home(spark, small, output=str(tmp_path / "nothing"))


def test_accents_typed_as_separate_marks(spark):
    names = [("Zoë Nguyễn",), ("NGUYỄN  Zoë",)]
    assert {r[0] for r in spark.createDataFrame(names, "n string").select(canon_name("n")).collect()} == {"nguyen zoe"}


def test_numbering_equals_one_sort(spark):
    words = [f"{a}{b}" for a in "zxyab" for b in range(40)]
    rows = numbered(spark.createDataFrame([(w,) for w in words], "w string").repartition(7), "n", [F.substring("w", 1, 1)], [F.col("w")]).collect()
    assert [r["w"] for r in sorted(rows, key=lambda r: r["n"])] == sorted(words) and {r["n"] for r in rows} == set(range(1, 201))


def test_run_resumes_restarts_and_serves_queries(spark, tmp_path, monkeypatch):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for table, rows in TABLES.items():
        _write(spark, folder, table, rows)
    # Training needs more tickets than this input has.
    monkeypatch.setattr(batch.learning, "train_delay_model", lambda f, path: (None, f.selectExpr("'n' metric", "0D value")))
    monkeypatch.setattr(batch.PipelineModel, "load", lambda path: None)
    monkeypatch.setattr(batch.learning, "delay_scoring", lambda model, f: f.selectExpr(
        "TicketKey", "ProjectKey", "is_delayed", "0D delay_proba", "0 delay_predicted"))

    real = batch.people.team_performance
    monkeypatch.setattr(batch.people, "team_performance", lambda f: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        q.delivery_analytics_run(spark, folder, output=out)
    monkeypatch.setattr(batch.people, "team_performance", real)
    before = batch.list_files(spark, f"{out}/run-00001/ticket_features")
    counts = {r["table_name"]: r["row_count"] for r in q.delivery_analytics_run(spark, folder, output=out).collect()}
    assert counts["ticket_features"] == 4 and counts["git_commits"] == 3
    assert batch.StagedRun.numbers(spark, out) == [1] and batch.list_files(spark, f"{out}/run-00001/ticket_features") == before

    _write(spark, folder, "git_commits", [dict(sha="c9", author="a", email="x@corp.example", date="2024-01-03", title="new")], mode="append")
    counts = {r["table_name"]: r["row_count"] for r in q.delivery_analytics_run(spark, folder, output=out).collect()}
    assert counts["git_commits"] == 4 and counts["clean_git_commits"] == 4 and batch.StagedRun.numbers(spark, out) == [1, 2]

    done = q.finished_run(spark, folder, out)
    for query in (q.risk_distribution, q.ticket_fact, q.commit_page):
        direct, stored = query(spark, folder), query(spark, done)
        assert sorted(map(repr, stored.select(*direct.columns).collect())) == sorted(map(repr, direct.collect()))


def test_broken_invariants_stop_a_strict_run(spark, tmp_path):
    for table, rows in TABLES.items():
        _write(spark, str(tmp_path / "in"), table, [] if table == "merge_requests" else rows)
    with pytest.raises(batch.FailedChecks, match="tickets_with_mrs"):
        q.delivery_analytics_run(spark, str(tmp_path / "in"), output=str(tmp_path / "out"), strict=True)


def test_missing_key_column_stops_the_run(spark, tmp_path):
    spark.createDataFrame([("x",)], "author string").write.parquet(f"{tmp_path}/git_commits.parquet")
    with pytest.raises(quality.MissingKeyColumn):
        quality.require_keys(spark, str(tmp_path), ["git_commits"])


@pytest.mark.parametrize(("stream", "table", "expected"), [
    (q.streaming_commit_ingest, "git_commits", q.clean_git_commits),
    (q.streaming_ticket_current_state, "ticket_history", None),
    (q.streaming_weekly_ci_trend, "ci_pipelines", None),
])
def test_streams_go_on_where_they_stopped(spark, tmp_path, stream, table, expected):
    """Two calls with a later extract in between give what one call over everything gives."""
    rows = TABLES[table]
    for folder, parts in (("later", (rows[::2], rows[1::2])), ("once", (rows,))):
        for i, part in enumerate(parts):
            _write(spark, str(tmp_path / folder), table, part, mode="append")
            got = stream(spark, str(tmp_path / folder), base=str(tmp_path / "state"))
            if i == 0 and folder == "later":
                assert got.count() > 0
        if folder == "later":
            later = sorted(map(repr, got.collect()))
    assert later == sorted(map(repr, got.collect())) and later
    if expected:
        assert sorted(map(repr, expected(spark, str(tmp_path / "once")).collect())) == later
