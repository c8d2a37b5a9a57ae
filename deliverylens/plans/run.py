"""The whole batch run: raw extracts -> cleaned -> features -> metrics -> model ->
warehouse, each stage written as a table and read back by the next one.

Writing every stage cuts the lineage (a lost executor only recomputes from the
last written table) and makes the run resumable. Runs are numbered folders. A new
call goes on with the last run only if that is unfinished and read the same input
files; otherwise it starts a run of its own, and older tables stay as they were.
"""

from __future__ import annotations

import hashlib
import warnings

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens import config
from deliverylens.plans import cleaning, dora, identity, learning, people, quality, temporal, warehouse
from deliverylens.plans.context import Delivery
from deliverylens.session import checkpoint_root
from deliverylens.sources.raw import raw_path
from deliverylens.sources.sinks import list_files, write_table

RAW_TABLES = ["ticket_history", "git_commits", "merge_requests", "ci_pipelines", "ci_jobs", "team_roster"]


def job_folder(spark: SparkSession, job: str, root: str, base: str | None = None) -> str:
    """Where a job keeps its output and progress for one input, the same on every call.

    Below ``base`` if given, else below the shared folder in ``spark.checkpoint.dir``.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{(base or checkpoint_root(spark)).rstrip('/')}/deliverylens/{job}-{tag}"


def all_tables(d: Delivery) -> dict[tuple[str, str], DataFrame]:
    """Every table of a full run by (layer, name), in dependency order."""
    raw = {("raw", t): d.raw[t] for t in RAW_TABLES}
    return {
        **raw,
        ("cleaned", "clean_ticket_history"): d.history,
        ("cleaned", "clean_git_commits"): d.commits,
        ("cleaned", "clean_merge_requests"): d.mrs,
        ("cleaned", "clean_ci_runs"): d.runs,
        ("cleaned", "clean_ci_jobs"): d.jobs,
        ("features", "ticket_features"): d.features,
        ("features", "project_metrics"): d.project_metrics,
        ("features", "assignee_metrics"): d.assignee_metrics,
        ("features", "person_directory"): d.directory,
        ("features", "email_alias_map"): d.aliases,
        ("dora", "dora_kpis"): d.kpis,
        ("dora", "dora_by_project"): d.by_project,
        ("dora", "dora_weekly_trend"): dora.dora_weekly_trend(d.runs),
        ("dora", "job_stats"): dora.job_stats(d.jobs),
        ("warehouse", "date_dimension"): warehouse.date_dimension(d.spark),
        ("warehouse", "project_dimension"): d.projects,
        ("warehouse", "ticket_fact"): d.ticket_fact,
        ("warehouse", "deployment_fact"): warehouse.deployment_fact(d.runs),
        ("warehouse", "commit_fact"): warehouse.commit_fact(d.commits, d.features, d.projects, d.aliases,
                                                           d.assignees),
    }


def row_inventory(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """(layer, table, row count) for every table; counts run as scalar subqueries."""
    spark = next(iter(tables.values())).sparkSession
    out = None
    for (layer, name), df in tables.items():
        row = spark.range(1).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                    df.select(F.count(F.lit(1))).scalar().alias("row_count"))
        out = row if out is None else out.unionByName(row)
    return out


#: Tables that others are built from several times over; written first where no run is at hand.
KEPT = ("features", "candidates", "directory", "projects", "assignees", "ticket_fact")


def load_checks(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """The inventory of written tables with the number of rows that lack their key.

    Spark answers both from the statistics in the files: it counts rows without reading
    them, and passes over every block of rows whose keys are all there.
    """
    counted = row_inventory(tables)
    lacking = row_inventory({key: df.where(F.col(KEYS[key[1]]).isNull()) for key, df in tables.items() if key[1] in KEYS})
    return (counted.join(lacking.select("table_name", F.col("row_count").alias("null_keys")), "table_name", "left").fillna(0, ["null_keys"])
            .select("layer", "table_name", "row_count", "null_keys", (F.col("null_keys") == 0).alias("passed")))


class FailedChecks(RuntimeError):
    """The features of a run break an invariant."""


#: Tables that a finished run offers to later queries, by their name in ``Delivery``.
STAGES = {
    "history": "clean_ticket_history", "commits": "clean_git_commits", "mrs": "clean_merge_requests", "runs": "clean_ci_runs",
    "jobs": "clean_ci_jobs", "features": "ticket_features", "project_metrics": "project_metrics", "assignee_metrics": "assignee_metrics",
    "candidates": "identity_candidates", "directory": "person_directory", "aliases": "email_alias_map", "kpis": "dora_kpis",
    "by_project": "dora_by_project", "projects": "project_dimension", "statuses": "status_dimension", "sprints": "sprint_dimension",
    "assignees": "assignee_dimension", "ticket_fact": "ticket_fact", "snapshot": "weekly_dora_snapshot",
}
LAST = "table_row_inventory"
#: Columns that no row of a table may lack.
KEYS = {"clean_ticket_history": "TicketKey", "clean_git_commits": "sha", "clean_merge_requests": "mr_id", "clean_ci_runs": "pipeline_id",
        "clean_ci_jobs": "job_id", "ticket_features": "TicketKey", "person_directory": "email", "ticket_fact": "TicketKey",
        "deployment_fact": "pipeline_id", "commit_fact": "sha"}


def input_fingerprint(spark: SparkSession, root: str, as_of) -> str:
    """Changes whenever a raw file is added, removed or rewritten."""
    files = [f for t in RAW_TABLES for f in list_files(spark, raw_path(root, t))]
    return hashlib.sha1(repr((str(as_of), sorted(files))).encode()).hexdigest()


def saved_delay_model(spark: SparkSession, d: Delivery) -> PipelineModel:
    """The delay model of these raw files: trained and saved once, then loaded."""
    path = f"{job_folder(spark, 'delay-model', d.root)}/{input_fingerprint(spark, d.root, d.as_of)}"
    # The metrics are written last, so a model beside them is whole.
    if not list_files(spark, f"{path}/metrics/_SUCCESS"):
        write_table(learning.train_delay_model(d.stored_features().features, f"{path}/model")[1], f"{path}/metrics")
    return PipelineModel.load(f"{path}/model")


class StagedRun:
    """One numbered run below an output folder."""

    def __init__(self, spark: SparkSession, output: str, number: int):
        self.spark, self.folder = spark, f"{output.rstrip('/')}/run-{number:05d}"

    @classmethod
    def numbers(cls, spark: SparkSession, output: str) -> list[int]:
        names = {path[len(output.rstrip("/")) + 1:].split("/")[0] for path, _, _ in list_files(spark, output, relative_to=output)}
        return sorted(int(n[4:]) for n in names if n.startswith("run-") and n[4:].isdigit())

    @classmethod
    def begin(cls, spark: SparkSession, output: str, fingerprint: str) -> StagedRun:
        """The last run if it is unfinished and has the same input, else a new one."""
        numbers = cls.numbers(spark, output)
        if numbers:
            last = cls(spark, output, numbers[-1])
            if last.has("run_input") and not last.has(LAST) and last.read("run_input").first()[0] == fingerprint:
                return last
        new = cls(spark, output, numbers[-1] + 1 if numbers else 1)
        write_table(spark.createDataFrame([(fingerprint,)], "fingerprint string"), f"{new.folder}/run_input")
        return new

    @classmethod
    def finished(cls, spark: SparkSession, output: str) -> StagedRun:
        for number in reversed(cls.numbers(spark, output)):
            if (found := cls(spark, output, number)).has(LAST):
                return found
        raise FileNotFoundError(f"no finished run below {output}")

    def has(self, name: str) -> bool:
        return bool(list_files(self.spark, f"{self.folder}/{name}/_SUCCESS"))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def stage(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        if not self.has(name):
            write_table(build(), f"{self.folder}/{name}", partition_by)
        return self.read(name)


def finished_run(spark: SparkSession, root: str, output: str, as_of=None) -> Delivery:
    """The tables of the last finished run below ``output``.

    Pass the result to any query in place of the input folder: it then reads the
    written tables, and only the columns it needs, instead of the raw extracts.
    """
    run = StagedRun.finished(spark, output)
    d = Delivery(spark, root, as_of)
    for attribute, table in STAGES.items():
        d.take(attribute, run.read(table))
    d.complete = True
    return d


def latest_run(spark: SparkSession, root: str, as_of=None) -> Delivery:
    """The tables of this input's last run in the shared folder, which is made first if it is missing or out of date."""
    output = job_folder(spark, "run", root)
    fresh = input_fingerprint(spark, root, as_of or config.DEFAULT_AS_OF)
    numbers = StagedRun.numbers(spark, output)
    last = StagedRun(spark, output, numbers[-1]) if numbers else None
    if not (last and last.has(LAST) and last.read("run_input").first()[0] == fresh):
        delivery_analytics_run(spark, root, output, as_of)
    return finished_run(spark, root, output, as_of)


def delivery_analytics_run(spark: SparkSession, root: str, output: str | None = None, as_of=None,
                           strict: bool = False) -> DataFrame:
    """Write every table in dependency order below ``output`` and return their row counts.

    By default the output goes to a folder of this input in the shared folder. A raw
    extract without its key column stops the run. Features that break an invariant mark
    it as failed: the table ``failed_checks`` lists them, and with ``strict`` the run
    stops there.
    """
    as_of = as_of or config.DEFAULT_AS_OF
    quality.require_keys(spark, root, RAW_TABLES)
    run = StagedRun.begin(spark, output or job_folder(spark, "run", root), input_fingerprint(spark, root, as_of))
    d = Delivery(spark, root, as_of)
    run.stage("input_quality_report", lambda: quality.input_quality_report({t: d.raw[t] for t in RAW_TABLES}))

    def stages(*names: str) -> None:
        for name in names:
            partition_by = ["created_month"] if name == "ticket_fact" else None

            def build(name: str = name) -> DataFrame:
                if name == "features":
                    d.stored("tickets")  # features go over them several times
                table = getattr(d, name)
                month = (F.col("created_date_key") / 100).cast("int")
                return table.withColumn("created_month", month) if name == "ticket_fact" else table
            d.take(name, run.stage(STAGES[name], build, partition_by))

    stages("history", "commits", "mrs", "runs", "jobs", "features", "project_metrics", "assignee_metrics", "candidates", "directory", "aliases")
    run.stage("cleaning_report", lambda: cleaning.cleaning_report(d.raw["ticket_history"], d.history, d.commits, d.runs))
    checks = run.stage("feature_invariants", lambda: quality.feature_invariants(d.features, d.commits))
    broken = run.stage("failed_checks", lambda: checks.filter(~F.col("passed")))
    if failed := [r["check_name"] for r in broken.collect()]:
        message = f"features break these checks: {', '.join(failed)}"
        if strict:
            raise FailedChecks(message)
        warnings.warn(message, stacklevel=2)
    stages("kpis", "by_project")

    f = d.features
    tables = {
        "dora_summary": lambda: dora.dora_summary(d.kpis), "dora_by_source": lambda: dora.dora_by_source(f, d.mrs),
        "dora_weekly_trend": lambda: dora.dora_weekly_trend(d.runs), "job_stats": lambda: dora.job_stats(d.jobs),
        "dora_week_over_week": lambda: dora.dora_week_over_week(f, d.runs),
        "task_type_distribution": lambda: people.task_type_distribution(f), "yearly_performance": lambda: people.yearly_performance(f),
        "person_score_detail": lambda: people.person_score_detail(f), "person_dashboard": lambda: people.person_dashboard(f),
        "git_only_contributors": lambda: people.git_only_contributors(f, d.commits, d.mrs),
        "contributor_dashboard": lambda: people.contributor_dashboard(f, run.read("git_only_contributors")),
        "person_metrics": lambda: identity.person_metrics(d.assignee_metrics, f, d.aliases, d.directory),
        "assignee_performance": lambda: people.assignee_performance(f), "team_performance": lambda: people.team_performance(f),
        "sprint_metrics": lambda: people.sprint_metrics(f), "person_vs_team": lambda: people.person_vs_team(f),
        "monthly_activity": lambda: people.monthly_activity(f),
    }
    for name, grain in (("weekly", "week"), ("monthly", "month")):
        tables |= {
            f"project_{name}_metrics": lambda g=grain: temporal.project_period_table(f, d.runs, g),
            f"person_{name}_metrics": lambda g=grain: temporal.person_period_table(f, d.commits, d.mrs, g),
            f"{name}_ci_stats": lambda g=grain: temporal.period_ci_stats(d.runs, g),
            f"{name}_mttr": lambda g=grain: temporal.period_mttr(d.jobs, f, g),
        }
    for name, build in tables.items():
        run.stage(name, build)

    model_path = f"{run.folder}/delay_model"
    run.stage("delay_model_metrics", lambda: learning.train_delay_model(f, model_path)[1])
    scored = run.stage("delay_scoring", lambda: learning.delay_scoring(PipelineModel.load(model_path), f))
    run.stage("project_delay_predictions", lambda: learning.project_delay_predictions(scored))

    run.stage("date_dimension", lambda: warehouse.date_dimension(spark))
    stages("projects", "statuses", "sprints", "assignees", "ticket_fact", "snapshot")
    run.stage("deployment_fact", lambda: warehouse.deployment_fact(d.runs))
    run.stage("commit_fact", lambda: warehouse.commit_fact(d.commits, f, d.projects, d.aliases, d.assignees))
    run.stage("team_performance_fact", lambda: warehouse.team_performance_fact(d.ticket_fact, f))
    run.stage("project_month_grid", lambda: d.grid("month"))
    run.stage("project_week_grid", lambda: d.grid("week"))
    checks = run.stage("load_checks", lambda: load_checks({key: run.read(key[1]) for key in all_tables(d) if key[0] != "raw"}))
    raw = row_inventory({("raw", t): d.raw[t] for t in RAW_TABLES})
    return run.stage(LAST, lambda: raw.unionByName(checks.select(*raw.columns)))
