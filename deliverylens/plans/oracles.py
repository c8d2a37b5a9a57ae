"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each statement runs over the raw extracts registered as views under their table
names; cleaned tables a statement needs are prepended as common table expressions.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# Which cleaned tables each statement reads.
_NEEDS = {
    "clean_ci_runs": [],
    "clean_ci_jobs": [],
    "dora_weekly_trend": ["clean_ci_runs"],
    "job_stats": ["clean_ci_jobs"],
    "ci_status_summary": ["clean_ci_runs"],
    "top_failing_jobs": ["clean_ci_jobs"],
    "weekly_failure_rate": ["clean_ci_runs"],
}


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return "\n".join(line for line in f.read().splitlines() if not line.startswith("--")).strip()


def reference_sql(name: str) -> str:
    body = _read(name)
    needs = _NEEDS[name]
    if not needs:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_read(n)}\n)" for n in needs)
    return f"WITH {ctes}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in _NEEDS}
