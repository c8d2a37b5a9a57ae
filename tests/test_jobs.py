import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from deliverylens import queries as q
from deliverylens.plans import cleaning
from deliverylens.plans import features as fe
from deliverylens.plans.context import Delivery
from deliverylens.functions.text import norm_email
from deliverylens.sources.schemas import CI_PIPELINES, GIT_COMMITS
from deliverylens.streaming import tables as stream_tables


def test_commit_cleaning_rules(spark):
    # Commits made up for the test, with odd rows: repeats, a bad date, a false key.
    rows = [
        ("s1", " a1 ", ' "X@Y.example" ', "2024-01-02T10:00:00+01:00", "  Fix UTF-8 in MBC-45 "),
        ("s1", "a1", "x@y.example", "2024-01-02 10:00:00", "A first title"),
        ("s2", "a2", None, "not a date", "PAY-1 x"),
        (None, "a3", "z@y.example", "2024-01-02", "PAY-2"),
        ("s3", "a3", "Z@Y.example", "1970-01-01 00:00:00", "Revert hotfix"),
        ("s4", "a4", "w@y.example", "2024-03-01", "fix-prod outage"),
    ]
    df = cleaning.clean_git_commits(spark.createDataFrame(rows, GIT_COMMITS))
    got = {r["sha"]: r for r in df.collect()}
    assert set(got) == {"s1", "s3", "s4"}
    assert got["s1"]["title"] == "A first title" and got["s1"]["TicketKey"] is None
    assert got["s3"]["is_revert"] == 1 and got["s3"]["date"] == dt.datetime(1970, 1, 1)
    assert got["s4"]["is_revert"] == 1 and got["s3"]["email"] == "z@y.example"


def test_pipeline_cleaning_rules(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "failed", "fix/domain-check", "a", t, t, -3.0),
        (1, " Success ", "fix/domain-check", "a", t, t + dt.timedelta(hours=1), None),
        (2, "skipped", "main", "b", t, t, 1.0),
        (3, "pending", "develop", "c", None, t, 1.0),
        (4, "canceled", " Release/1.2 ", "d", t, t, 2.0),
    ]
    df = cleaning.clean_ci_runs(spark.createDataFrame(rows, CI_PIPELINES))
    got = {r["pipeline_id"]: r for r in df.collect()}
    assert set(got) == {1, 4}
    assert got[1]["status"] == "success" and got[1]["is_production"] and got[1]["duration_minutes"] == 0.0
    assert got[4]["is_production"]


def test_commit_links_match_brute_force(spark, tiny):
    d = Delivery(spark, tiny)
    cur = fe.current_visits(d.history)
    w = fe.ticket_windows(cur).toPandas()
    c = d.commits.filter("TicketKey is null").select(norm_email("email").alias("e"), "date").toPandas()
    m = w.merge(c, left_on="window_email", right_on="e")
    m = m[(m.date >= m.win_start) & (m.date <= m.win_end)]
    brute = m.groupby("TicketKey").size()
    links = fe.commit_ticket_links(d.history, d.commits).toPandas().set_index("TicketKey")
    joined = links.join(brute.rename("bf"), how="outer").fillna(0)
    assert (joined["nb_commits_email"] == joined["bf"]).all()


def test_feature_table_shape_and_keys(spark, tiny):
    f = q.ticket_features(spark, tiny)
    assert f.columns[:3] == ["TicketKey", "ProjectKey", "Project"] and len(f.columns) == 35
    pdf = f.toPandas()
    assert pdf.TicketKey.is_unique
    assert ((pdf.risk_level == "High") == (pdf.risk_score >= 60)).all()
    final = pdf[pdf.lead_time_is_final == 1]
    assert final.lead_time_hours.notna().all() or final.Created.isna().any()


def test_dora_kpis_single_row(spark, tiny):
    rows = q.dora_kpis(spark, tiny).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["total_pipelines"] >= r["failed_pipelines"] >= 0
    assert r["deploy_freq_level"] in {"Elite", "High", "Medium", "Low"}
    assert len(q.dora_summary(spark, tiny).collect()) == 8


def test_weekly_trend_groups_by_label(spark, tiny):
    df = q.dora_weekly_trend(spark, tiny).toPandas()
    assert df.week.is_unique
    runs = q.clean_ci_runs(spark, tiny).toPandas()
    assert df.total_pipelines.sum() == len(runs)


def test_grid_is_dense(spark, tiny):
    g = q.project_month_grid(spark, tiny).toPandas()
    projects = q.project_dimension(spark, tiny).count()
    assert len(g) == projects * 24
    w = q.project_week_grid(spark, tiny).toPandas()
    assert (pd.to_datetime(w.week_start).dt.dayofweek == 0).all()


def test_upsert_newest_load_wins(spark, tiny):
    u = q.dora_project_upsert(spark, tiny).toPandas()
    assert not u.duplicated(["project_code", "month_start"]).any()
    assert (u.loaded_at == 2).all()


def test_streaming_commits_equal_batch_after_restart(spark, tiny, tmp_path):
    raw = spark.read.schema(GIT_COMMITS).parquet(os.path.join(tiny, "git_commits.parquet"))
    src = tmp_path / "in"
    parts = raw.randomSplit([0.25, 0.25, 0.25, 0.25], seed=5)
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(str(src / f"c{i}"))
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    stream_tables.commit_ingest(spark, str(src) + "/*", table, progress, max_files=1)
    # Stop, then more files arrive (late rows included) and the stream restarts.
    for i, p in enumerate(parts[2:], start=2):
        p.coalesce(1).write.parquet(str(src / f"c{i}"))
    got = stream_tables.commit_ingest(spark, str(src) + "/*", table, progress, max_files=1)
    want = cleaning.clean_git_commits(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_streaming_weekly_trend_equals_batch(spark, tiny, tmp_path):
    raw = spark.read.schema(CI_PIPELINES).parquet(os.path.join(tiny, "ci_pipelines.parquet"))
    src = tmp_path / "in"
    for i, p in enumerate(raw.randomSplit([0.5, 0.3, 0.2], seed=9)):
        p.coalesce(1).write.parquet(str(src / f"p{i}"))
    got = stream_tables.weekly_ci_trend(spark, str(src) + "/*", str(tmp_path / "t"), str(tmp_path / "cp"), 1)
    from deliverylens.plans import dora
    want = dora.weekly_ci_by_start(cleaning.clean_ci_runs(raw))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0
