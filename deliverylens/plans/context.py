"""Wiring of the layers: raw extracts -> cleaned tables -> features -> metrics.

``Delivery`` builds each layer lazily once per instance, so a query that needs the
cleaned commits twice reuses the same plan (Spark then reuses the exchange). Every
layer is an ordinary DataFrame; nothing is computed until an action runs.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deliverylens import config
from deliverylens.plans import cleaning, dashboard, dora, features, identity, warehouse
from deliverylens.session import use_utc
from deliverylens.sources.raw import RawTables
from deliverylens.sources.staging import staged


class Delivery:
    """All derived tables of one input folder and one reference instant."""

    def __init__(self, spark: SparkSession, root: str, as_of=None, fmt: str = "parquet", absent: Collection[str] = ()):
        self.spark = use_utc(spark)
        self.root = root
        self.as_of = as_of or config.DEFAULT_AS_OF
        self.raw = RawTables(spark, root, fmt, absent)
        #: All tables come from a finished run, so none needs to be written again.
        self.complete = False
        self._written: set[str] = set()

    def stored(self, *tables: str) -> Delivery:
        """Write the named tables to the shared folder and read them from there.

        For jobs that use a table many times over: it is computed once, plans stay
        small, and each use reads only its own columns. A table is written once.
        """
        for name in () if self.complete else tables:
            if name not in self._written:
                self.take(name, staged(getattr(self, name), name))
                self._written.add(name)
        return self

    def stored_features(self) -> Delivery:
        """Write the ticket features, and before them the tickets and commits, which they go over several times."""
        if not self.complete and "features" not in self._written:
            # Even, sorted parts: the same extracts always give the tickets in the same order.
            rows = self.stored("links", "tickets").features.repartition(self.spark.sparkContext.defaultParallelism, "TicketKey")
            self.take("features", rows.sortWithinPartitions("TicketKey"))
            self.stored("features")
        return self

    def take(self, name: str, table: DataFrame) -> None:
        """Use a written table from now on in place of the plan that leads to it."""
        self.__dict__[name] = table
        if name == "history":
            self.__dict__["visits"] = table.drop(*cleaning.TICKET_TEXTS)
        if name == "commits":
            self.__dict__["links"] = table.select(*features.LINK_COLUMNS)
        if name == "features":
            self.__dict__["features_base"] = table

    # Cleaned layer
    @cached_property
    def history(self) -> DataFrame:
        return cleaning.clean_ticket_history(self.raw.ticket_history)

    @cached_property
    def visits(self) -> DataFrame:
        """The history without its long texts, which are then never read."""
        return cleaning.clean_ticket_history(self.raw.ticket_history.drop(*cleaning.TICKET_TEXTS))

    @cached_property
    def commits(self) -> DataFrame:
        return cleaning.clean_git_commits(self.raw.git_commits)

    @cached_property
    def links(self) -> DataFrame:
        """The commits with only what ties them to tickets."""
        return self.commits.select(*features.LINK_COLUMNS)

    @cached_property
    def mrs(self) -> DataFrame:
        return cleaning.clean_merge_requests(self.raw.merge_requests)

    @cached_property
    def runs(self) -> DataFrame:
        return cleaning.clean_ci_runs(self.raw.ci_pipelines)

    @cached_property
    def jobs(self) -> DataFrame:
        return cleaning.clean_ci_jobs(self.raw.ci_jobs)

    # Feature layer
    @cached_property
    def lifecycle(self) -> DataFrame:
        return features.ticket_lifecycle(self.visits, self.as_of)

    @cached_property
    def tickets(self) -> DataFrame:
        """One row per ticket with all that its visits tell."""
        return features.ticket_core(self.visits, features.current_visits(self.visits), self.as_of)

    @cached_property
    def features_base(self) -> DataFrame:
        return features.ticket_features_base(self.tickets, self.links, self.mrs, self.as_of)

    @cached_property
    def project_metrics(self) -> DataFrame:
        return features.project_metrics(self.features_base, self.commits, self.mrs, self.runs)

    @cached_property
    def features(self) -> DataFrame:
        return features.ticket_features(self.features_base, features.project_totals(self.tickets, "CurrentStatus"))

    @cached_property
    def assignee_metrics(self) -> DataFrame:
        return features.assignee_metrics(self.features)

    # Identity layer
    @cached_property
    def candidates(self) -> DataFrame:
        return identity.identity_candidates(self.features, self.commits)

    @cached_property
    def directory(self) -> DataFrame:
        return identity.person_directory(self.candidates, self.raw.team_roster)

    @cached_property
    def aliases(self) -> DataFrame:
        return identity.email_alias_map(self.candidates)

    # DORA layer
    @cached_property
    def kpis(self) -> DataFrame:
        return dora.dora_kpis(self.features, self.commits, self.mrs, self.runs, self.jobs)

    @cached_property
    def by_project(self) -> DataFrame:
        return dora.dora_by_project(self.features, self.runs)

    # Warehouse layer
    @cached_property
    def projects(self) -> DataFrame:
        return warehouse.project_dimension(self.features)

    @cached_property
    def statuses(self) -> DataFrame:
        return warehouse.status_dimension(self.visits)

    @cached_property
    def sprints(self) -> DataFrame:
        return warehouse.sprint_dimension(self.features)

    @cached_property
    def assignees(self) -> DataFrame:
        return warehouse.assignee_dimension(self.directory, self.raw.team_roster, self.features, self.aliases)

    @cached_property
    def ticket_fact(self) -> DataFrame:
        keys = warehouse.ticket_assignee_keys(self.features, self.aliases, self.assignees)
        return warehouse.ticket_fact(self.features, self.projects, self.statuses, self.sprints, keys)

    @cached_property
    def snapshot(self) -> DataFrame:
        return warehouse.weekly_dora_snapshot(self.features, self.runs)

    @cached_property
    def initial_status(self) -> DataFrame:
        return warehouse.project_initial_status(self.features, self.projects, self.raw.status_updates)

    @cached_property
    def project_list(self) -> DataFrame:
        return dashboard.project_list(self.projects, self.initial_status, self.features)

    def grid(self, grain: str, as_of=None) -> DataFrame:
        return warehouse.project_grid(self.features, self.runs, self.projects, grain, as_of or self.as_of)
