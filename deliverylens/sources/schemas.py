"""Explicit schemas of the raw extracts; readers never infer types."""

from pyspark.sql import types as T

S, D, L, TS, DT = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKET_HISTORY = _schema(
    ("TicketKey", S), ("TicketID", S), ("Project", S), ("ProjectKey", S),
    ("Summary", S), ("Description", S), ("IssueType", S), ("Status", S),
    ("StatusCategory", S), ("IsCurrent", S), ("StatusEntryDate", S),
    ("StatusExitDate", S), ("TimeInStatusHours", D), ("Priority", S),
    ("Assignee", S), ("AssigneeEmail", S), ("AssigneeAccountID", S),
    ("Created", S), ("Updated", S), ("ResolutionDate", S), ("DueDate", S),
    ("SprintState", S), ("deadline", S),
)

GIT_COMMITS = _schema(("sha", S), ("author", S), ("email", S), ("date", S), ("title", S))

MERGE_REQUESTS = _schema(
    ("mr_id", L), ("title", S), ("author", S), ("state", S),
    ("created_at", TS), ("merged_at", TS), ("merge_time_hours", D),
)

CI_PIPELINES = _schema(
    ("pipeline_id", L), ("status", S), ("ref", S), ("sha", S),
    ("created_at", TS), ("updated_at", TS), ("duration_minutes", D),
)

CI_JOBS = _schema(
    ("job_id", L), ("pipeline_id", L), ("name", S), ("status", S),
    ("started_at", TS), ("finished_at", TS), ("sha", S),
)

TEAM_ROSTER = _schema(("name", S), ("job_title", S), ("department", S), ("teams", S))

DORA_REQUESTS = _schema(
    ("request_id", L), ("project_code", S), ("date_from", DT), ("date_to", DT),
    ("requested_at", TS),
)

STATUS_UPDATES = _schema(("update_id", L), ("project_code", S), ("status", S),
                         ("updated_at", TS))

# Product events; their times have no zone and are UTC.
EVENTS = _schema(("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L), ("event_type", S))

RAW_SCHEMAS = {
    "ticket_history": TICKET_HISTORY,
    "git_commits": GIT_COMMITS,
    "merge_requests": MERGE_REQUESTS,
    "ci_pipelines": CI_PIPELINES,
    "ci_jobs": CI_JOBS,
    "team_roster": TEAM_ROSTER,
    "dora_requests": DORA_REQUESTS,
    "status_updates": STATUS_UPDATES,
}

# Business key (first column) of each raw extract.
RAW_KEYS = {
    "ticket_history": "TicketKey",
    "git_commits": "sha",
    "merge_requests": "mr_id",
    "ci_pipelines": "pipeline_id",
    "ci_jobs": "job_id",
    "team_roster": "name",
}
