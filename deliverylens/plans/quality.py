"""Data-quality checks as Spark queries: input profile, key uniqueness, feature
invariants, load reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens import config
from deliverylens.functions.numeric import count_if, pct, rnd
from deliverylens.plans.cleaning import dedup_ticket_visits
from deliverylens.sources.raw import REQUIRED, RawTables, raw_path
from deliverylens.sources.schemas import RAW_KEYS

# Expected vocabulary per (table, column), applied after the given normalisation.
VOCABULARY = {
    ("ticket_history", "Status"): (lambda c: F.trim(c), config.WORKFLOW_STATUSES + config.EXTRA_STATUSES),
    ("ci_pipelines", "status"): (lambda c: F.lower(F.trim(c)), config.PIPELINE_STATUSES),
    ("ci_jobs", "status"): (lambda c: F.lower(F.trim(c)), config.JOB_STATUSES),
    ("merge_requests", "state"): (lambda c: F.lower(F.trim(c)), config.MR_STATES),
}


class MissingKeyColumn(ValueError):
    pass


def input_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): rows, nulls, null share, out-of-vocabulary
    values, passed. One aggregate pass per table."""
    out = None
    for table, df in raw.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs.append(count_if(F.col(c).isNull()).alias(f"n__{c}"))
            norm, vocab = VOCABULARY.get((table, c), (None, None))
            bad = count_if(F.col(c).isNotNull() & ~norm(F.col(c)).isin(*vocab)) if vocab else F.lit(0).cast("long")
            aggs.append(bad.alias(f"b__{c}"))
        a = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `n__{c}`, `b__{c}`" for c in df.columns)
        long = a.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"),
                        F.expr(f"stack({len(df.columns)}, {stack}) AS (column_name, nulls, bad)"))
        out = long if out is None else out.unionByName(long)
    out = out.select("table_name", "column_name", "rows",
                     F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
                     F.coalesce(pct(F.col("nulls").cast("double"), F.col("rows"), 2), F.lit(0.0)).alias("null_pct"),
                     F.coalesce("bad", F.lit(0)).cast("long").alias("bad"))
    return out.withColumn("passed", (F.col("null_pct") <= 50) & (F.col("bad") == 0) & (F.col("rows") >= 1))


def _key_stats(df: DataFrame, table: str, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        count_if(F.col("_n") > 1).alias("duplicate_keys")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "total_rows", "distinct_keys",
        F.coalesce("duplicate_keys", F.lit(0)).cast("long").alias("duplicate_keys"))


def key_uniqueness_check(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Totals, distinct keys (null counts once) and repeated keys per table."""
    out = None
    for table, key, df in tables:
        s = _key_stats(df, table, key)
        out = s if out is None else out.unionByName(s)
    return out.withColumn("passed", F.col("duplicate_keys") == 0)


def feature_invariants(features: DataFrame, commits: DataFrame) -> DataFrame:
    spark = features.sparkSession
    f = features.agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("lead_time_hours").isNotNull()).alias("lead"),
        count_if(F.col("nb_commits") > 0).alias("with_commits"), count_if(F.col("nb_mrs") > 0).alias("with_mrs"),
        count_if(F.col("cycle_time_hours") > F.col("lead_time_hours")).alias("cycle_above"),
        count_if((F.col("lead_time_is_final") == 1) & F.col("lead_time_hours").isNull()).alias("final_no_lead"))
    dup = (features.groupBy("TicketKey").agg(F.count(F.lit(1)).alias("_c"))
           .select(count_if(F.col("_c") > 1)).scalar())
    linked = commits.join(features.select("TicketKey"), "TicketKey", "left_semi").select(F.count(F.lit(1))).scalar()

    def s(c):
        return f.select(c).scalar()
    checks = [
        ("lead_coverage_pct", rnd(F.try_divide(s("lead") * 100.0, F.nullif(s("n"), F.lit(0)))), lambda v: v > 30),
        ("tickets_with_commits", s("with_commits"), lambda v: v > 0),
        ("linked_commits", linked, lambda v: v > 0),
        ("cycle_above_lead", s("cycle_above"), lambda v: v == 0),
        ("final_without_lead", s("final_no_lead"), lambda v: v == 0),
        ("duplicate_ticket_keys", dup, lambda v: v == 0),
        ("tickets_with_mrs", s("with_mrs"), lambda v: v > 0),
    ]
    out = None
    for name, v, ok in checks:
        value = F.coalesce(v, F.lit(0)).cast("double")
        row = spark.range(1).select(F.lit(name).alias("check_name"), value.alias("value"))
        row = row.withColumn("passed", F.coalesce(ok(F.col("value")), F.lit(False)))
        out = row if out is None else out.unionByName(row)
    return out


def load_reconciliation(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Source rows, distinct raw keys and cleaned rows per table; a gap passes when
    it is at most 5 rows or at most 5 % of the keys."""
    out = None
    for table, clean in cleaned.items():
        src = raw[table]
        if table == "ticket_history":
            distinct = dedup_ticket_visits(src).select(F.count(F.lit(1))).scalar()
        else:
            distinct = src.select(RAW_KEYS[table]).distinct().select(F.count(F.lit(1))).scalar()
        row = src.sparkSession.range(1).select(
            F.lit(table).alias("table_name"), src.select(F.count(F.lit(1))).scalar().alias("source_rows"),
            distinct.alias("distinct_keys"), clean.select(F.count(F.lit(1))).scalar().alias("loaded_rows"))
        out = row if out is None else out.unionByName(row)
    out = out.withColumn("dropped", F.col("distinct_keys") - F.col("loaded_rows"))
    return out.withColumn("passed", (F.abs("dropped") <= 5)
                          | (F.try_divide(F.col("dropped").cast("double"), F.col("distinct_keys")) <= 0.05))


def load_content_report(history: DataFrame, commits: DataFrame, runs: DataFrame, jobs: DataFrame, features: DataFrame) -> DataFrame:
    """What a load holds: unknown tickets, linked and production shares, and the spread of
    statuses, risk levels and scores."""
    unchecked = F.lit(None).cast("boolean")

    def row(df: DataFrame, measure: str, item: str, value, passed=unchecked) -> DataFrame:
        return df.agg(value.cast("double").alias("value"), passed.alias("passed")).select(
            F.lit(measure).alias("measure"), F.lit(item).alias("item"), "value", "passed")

    def share(condition):
        return F.avg(F.when(condition, 100.0).otherwise(0.0))
    n = F.count(F.lit(1))
    outside = features.join(history.select("TicketKey").distinct(), "TicketKey", "left_anti")
    parts = [row(outside, "tickets_outside_tracker", "", n, n == 0),
             row(commits, "linked_commit_pct", "", share(F.col("TicketKey").isNotNull())),
             row(runs, "production_pct", "", share(F.col("is_production")), n > 0)]
    scores = features.agg(*[f("risk_score").cast("double").alias(name) for name, f in (("min", F.min), ("max", F.max), ("mean", F.avg))])
    parts.append(scores.select(F.lit("risk_score").alias("measure"), F.expr("stack(3, 'min', min, 'max', max, 'mean', mean) AS (item, value)"))
                 .withColumn("passed", unchecked))
    for measure, df, column in (("ticket_status", features, "CurrentStatus"), ("risk_level", features, "risk_level"), ("job_status", jobs, "status")):
        parts.append(df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("item")).agg(n.cast("double").alias("value"))
                     .select(F.lit(measure).alias("measure"), "item", "value", unchecked.alias("passed")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def require_keys(spark, root: str, tables: list[str]) -> None:
    """Fail if a raw extract lacks its key column. Reads the files' own schemas, as the
    explicit ones supply missing columns as nulls. Optional extracts may be missing as a whole."""
    raw = RawTables(spark, root)
    for table in tables:
        if (table == REQUIRED or raw.has(table)) and RAW_KEYS[table] not in spark.read.parquet(raw_path(root, table)).columns:
            raise MissingKeyColumn(f"{table} lacks its key column {RAW_KEYS[table]}")
