"""Vocabularies, thresholds and defaults shared by every job (one source of truth)."""

from __future__ import annotations

import datetime as dt

# Reference instant used as "now" when no other is given.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)

# Workflow statuses in order (order 1..10) and their category.
WORKFLOW_STATUSES = [
    "In Analysis", "To Do", "In Process", "Blocked", "In Review",
    "Correction Post Review", "Ready For Test", "QA In Process",
    "Correction Post QA", "To Be Deployed",
]
# Other spellings accepted in the status history besides the workflow statuses.
EXTRA_STATUSES = ["In Progress", "En cours", "Development", "Done", "Closed", "Resolved"]

# Final statuses for lead time; only "To Be Deployed" counts as deployed in metrics.
FINAL_STATUSES = ["To Be Deployed", "Closed", "Done", "Resolved"]
DEPLOYED_STATUS = "To Be Deployed"
# Done for throughput and work in progress in period metrics.
DONE_STATUSES_PERIOD = ["To Be Deployed", "Done"]
# Statuses that mark the start of development (cycle time).
IN_PROCESS_STATUSES = ["In Process", "In Progress", "En cours", "Development",
                       "En développement", "In Development"]
# Statuses whose time is summed per ticket, with the output column name.
TIMED_STATUSES = {
    "Blocked": "time_blocked_hours",
    "In Review": "time_in_review_hours",
    "QA In Process": "time_in_qa_hours",
    "Correction Post Review": "time_correction_review_hours",
    "Correction Post QA": "time_correction_qa_hours",
}
IS_CURRENT_TRUE = ["True", "Yes", "true", "yes"]

PIPELINE_STATUSES = ["success", "failed", "canceled", "running", "pending"]
JOB_STATUSES = PIPELINE_STATUSES + ["skipped", "manual"]
MR_STATES = ["merged", "opened", "closed"]

# Production refs: case-insensitive, un-anchored.
PRODUCTION_REF_PATTERN = "(?i)(main|master|release|merge-requests)"
# Issue key inside free text: un-anchored, case-sensitive.
TICKET_KEY_PATTERN = "([A-Z]+-[0-9]+)"
# Revert / hotfix / rollback titles (applied to the lower-cased title).
REVERT_PATTERN = "revert|hotfix|rollback|fix.prod"

# Cleaning defaults for missing tracker values.
DEFAULT_PRIORITY = "Medium"
DEFAULT_ASSIGNEE = "Non assigné"
DEFAULT_ASSIGNEE_EMAIL = "unknown@bank.tn"
DEFAULT_SPRINT = "No Sprint"

# E-mail domain -> department; e-mails on other domains are external.
DOMAIN_DEPARTMENTS = {
    "northbank.example": "North Bank",
    "devhouse.example": "Dev House",
    "southbank.example": "South Bank",
    "forgeworks.example": "Forge Works",
}
EXTERNAL_DEPARTMENT = "Externe"
# Preference order of domains when several e-mails belong to one person.
DOMAIN_RANK = ["northbank.example", "devhouse.example", "southbank.example",
               "forgeworks.example"]

# Ordered keyword -> project domain classification (first hit wins).
PROJECT_DOMAIN_KEYWORDS = [
    (("payment",), "Paiements"),
    (("data",), "Data"),
    (("customer",), "Relation client"),
    (("risk", "kyc"), "Risque & Conformité"),
    (("mobile",), "Digital"),
    (("platform", "ops"), "Infrastructure"),
]
DEFAULT_PROJECT_DOMAIN = "Autre"

# Allowed user project statuses.
PROJECT_STATUSES = ["Actif", "Terminé", "En pause", "En attente"]

# DORA level thresholds (global KPI table): inclusive bounds.
DORA_FREQ_BOUNDS = (1.0, 1.0 / 7.0, 1.0 / 30.0)      # >= per week
DORA_LEAD_BOUNDS = (24.0, 168.0, 720.0)               # <= hours
DORA_CFR_BOUNDS = (5.0, 10.0, 15.0)                   # <= percent
DORA_MTTR_BOUNDS = (1.0, 24.0, 168.0)                 # <= hours
LEVELS = ["Elite", "High", "Medium", "Low"]

# Project fact views: frequency >= 7 / 1 / 0.25 per week, lead < 24 / 168 / 720,
# CFR < 5 / 10 / 15 with a null CFR counted as Elite.
VIEW_FREQ_BOUNDS = (7.0, 1.0, 0.25)
VIEW_LEAD_BOUNDS = (24.0, 168.0, 720.0)
VIEW_CFR_BOUNDS = (5.0, 10.0, 15.0)

# Weekly snapshot level keys: lead < 1 / 24 / 168 hours.
SNAPSHOT_LEAD_BOUNDS = (1.0, 24.0, 168.0)

# Risk score bands.
RISK_HIGH = 60
RISK_MEDIUM = 30

# Dashboard alert thresholds.
ALERT_CFR = 15.0
ALERT_LEAD = 168.0
ALERT_MTTR = 48.0
ALERT_DELAYED = 5.0
ALERT_CRITICAL = 0.0

DAILY_RATE = 200  # budget per active person-day
