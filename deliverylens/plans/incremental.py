"""Keep the core tables up to date from one extract to the next.

Extracts overlap: a later one repeats old rows, amends them, or brings the final state of
something that was still open. Each extract is merged into stored tables by key, with the
same choice among copies as in a full load, so the tables always equal a full load of all
extracts so far. Only keys that occur in the extract are looked at, and only rows that
differ are written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.operators.dedup import keep_first
from deliverylens.plans import cleaning
from deliverylens.sources.sinks import KeyedTable, replace_rows
from deliverylens.sources.staging import staged
from deliverylens.streaming import tables as streams

REPORT = "table_name string, rows_before long, inserted long, changed long, removed long, unchanged long, rows_after long"


@dataclass(frozen=True)
class Core:
    """How a table follows from the raw rows of a source.

    ``prepare`` selects what must be remembered of an extract, ``choose`` merges that with
    what is remembered already, and ``finish`` makes the table's rows from it.
    """

    source: str
    key: str
    prepare: Callable[[DataFrame], DataFrame]
    choose: Callable[[DataFrame | None, DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _first_copy(key: str, order: Callable[[DataFrame], list], stored: DataFrame | None, new: DataFrame) -> DataFrame:
    both = new if stored is None else stored.unionByName(new)
    return keep_first(both, [key], order(both))


CORE_TABLES = {
    "streaming_ticket_current_state": Core("ticket_history", "TicketKey", streams.clean_visits, streams.merge_visits, streams.current_state),
    "clean_git_commits": Core("git_commits", "sha", cleaning.clean_git_commits, streams.merge_commits, lambda rows: rows),
    "clean_merge_requests": Core("merge_requests", "mr_id", lambda raw: raw, partial(_first_copy, "mr_id", cleaning.merge_request_order),
                                 cleaning.clean_merge_requests),
    "clean_ci_runs": Core("ci_pipelines", "pipeline_id", lambda raw: raw.where("created_at is not null"), streams.merge_runs, cleaning.clean_ci_runs),
    "clean_ci_jobs": Core("ci_jobs", "job_id", lambda raw: raw.where("pipeline_id is not null"), partial(_first_copy, "job_id", cleaning.ci_job_order),
                          cleaning.clean_ci_jobs),
}


def changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Both states of every key, ``before`` and ``after``, and its ``change``.

    That is inserted, removed, changed or unchanged; two nulls are equal. A key must not repeat.
    """
    old, new = (df.select(F.col(key).alias(f"{name}_key"), F.struct(*before.columns).alias(name)) for df, name in ((before, "before"), (after, "after")))
    both = old.join(new, F.col("before_key").eqNullSafe(F.col("after_key")), "full_outer")
    return both.select("before", "after", F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "removed")
                       .when(F.col("before").eqNullSafe(F.col("after")), "unchanged").otherwise("changed").alias("change"))


class CoreStore:
    """The core tables below a folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _table(self, name: str) -> KeyedTable:
        # Removed rows stay, marked as such, so that an update always has a row for each of its keys.
        return KeyedTable(self.spark, f"{self.folder}/{name}", CORE_TABLES[name].key)

    def _rows(self, name: str, near: DataFrame | None = None) -> DataFrame | None:
        rows = self._table(name).read(near)
        return None if rows is None else rows.where("not removed").drop("removed")

    def read(self, name: str) -> DataFrame:
        """A core table as of the last extract."""
        rows = self._rows(name)
        if rows is None:
            raise FileNotFoundError(f"no extract with rows for {name} has been loaded into {self.folder}")
        return rows

    def load(self, extract: Mapping[str, DataFrame]) -> DataFrame:
        """Bring the tables up to date with raw rows by source; report the changes, one row a table.

        Sources that are not in ``extract`` stay as they are and have no row in the report. A load that was
        interrupted is repeated by calling this again, and loading an extract twice changes nothing.
        """
        given = [name for name, core in CORE_TABLES.items() if core.source in extract]
        # The tables don't depend on each other, so their jobs share the cluster.
        with ThreadPoolExecutor(len(CORE_TABLES)) as threads:
            report = list(threads.map(lambda name: self._load(name, extract[CORE_TABLES[name].source]), given))
        return self.spark.createDataFrame(report, REPORT)

    def _load(self, name: str, raw: DataFrame) -> tuple:
        core = CORE_TABLES[name]
        remembered = KeyedTable(self.spark, f"{self.folder}/copies/{name}", core.key)
        first = remembered.read() is None and self._table(name).read() is None
        new = remembered.update(core.prepare(raw), core.choose)
        if first:
            # All that is remembered comes from this extract, and every row made from it is new.
            copies = remembered.read()
            after = core.finish(new if copies is None else copies).withColumn("removed", F.lit(False))
            inserted = self._table(name).update(after, replace_rows([core.key])).count()
            return name, 0, inserted, 0, 0, 0, inserted
        keys = staged(new.select(F.col(core.key).alias("_key")).distinct(), "keys")
        near = keys.withColumnRenamed("_key", core.key)

        def in_extract(rows: DataFrame) -> DataFrame:
            return rows.join(keys, F.col(core.key).eqNullSafe(F.col("_key")), "left_semi")
        copies, stored = remembered.read(near), self._rows(name)
        rows_before = stored.count() if stored is not None else 0
        after = core.finish(in_extract(new if copies is None else copies))
        before = self._rows(name, near)
        found = staged(changes(after.limit(0) if before is None else in_extract(before), after, core.key), "changes")
        counts = {r["change"]: r["count"] for r in found.groupBy("change").count().collect()}
        differing = found.where("change != 'unchanged'").select(F.coalesce("after", "before").alias("row"), F.col("after").isNull().alias("removed"))
        self._table(name).update(differing.select("row.*", "removed"), replace_rows([core.key]))
        inserted, changed, removed = (counts.get(c, 0) for c in ("inserted", "changed", "removed"))
        return name, rows_before, inserted, changed, removed, rows_before - changed - removed, rows_before + inserted - removed
