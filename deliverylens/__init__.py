"""deliverylens: software-delivery analytics on Spark.

Cleans issue-tracker status history, git commits, merge requests, CI pipelines and CI
jobs; derives per-ticket features; resolves people across systems; computes DORA,
person, team and period metrics; trains a delay classifier with Spark ML; builds a
star schema; and answers dashboard queries on top of it.

Every job is a function from DataFrames to a DataFrame. Nothing is collected to the
driver, "now" is always an explicit ``as_of`` argument, and ties are broken by a total
order so results do not depend on partitioning.
"""

from deliverylens.session import get_session, use_utc

__all__ = ["get_session", "use_utc"]
