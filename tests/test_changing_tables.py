import os
import random
import subprocess
import sys

from pyspark.sql import DataFrame

from deliverylens import queries as q
from deliverylens.plans import incremental
from deliverylens.plans.incremental import CORE_TABLES, CoreStore
from deliverylens.sources import delimited
from deliverylens.sources.raw import RawTables
from deliverylens.sources.schemas import CI_JOBS, MERGE_REQUESTS
from deliverylens.sources.sinks import KeyedTable, list_files, replace_rows, upsert_table

ROW = "k string, n int, v int"


def test_table_follows_updates_and_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "ROWS", 20)
    rng, expected, path = random.Random(4), {}, str(tmp_path / "t")
    for step in range(4):
        batch = {(f"k{rng.randrange(90)}" if rng.random() < 0.95 else None, rng.randrange(2)): step for _ in range(60)}
        expected |= batch
        KeyedTable(spark, path, "k", "n").update(spark.createDataFrame([(*k, v) for k, v in batch.items()], ROW), replace_rows(["k", "n"]))
        assert {(r.k, r.n): r.v for r in KeyedTable(spark, path, "k", "n").read().collect()} == expected
    before = {name for name, _, _ in list_files(spark, path)}
    upsert_table(spark, path, spark.createDataFrame([("k1", 0, 99)], ROW), ["k", "n"], "v")
    written = {name.split("/_part=")[1].split("/")[0] for name, _, _ in list_files(spark, path) if name not in before and "/_part=" in name}
    # One key touches one part of several.
    assert len(written) == 1 and len({name.split("/_part=")[1].split("/")[0] for name in before if "/_part=" in name}) >= 4
    assert {(r.k, r.n): r.v for r in KeyedTable(spark, path, "k", "n").read().collect()} == expected | {("k1", 0): 99}


def _same(a: DataFrame, b: DataFrame) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_overlapping_extracts_equal_one_full_load(spark, tiny, tmp_path):
    raw = RawTables(spark, tiny)
    store = CoreStore(spark, str(tmp_path / "core"))
    sources = {core.source for core in CORE_TABLES.values()}
    # Three extracts, each with about half of the rows, and the rest.
    extracts = [{s: raw[s].sample(0.5, seed) for s in sources} for seed in (1, 2)] + [{s: raw[s] for s in sources}]
    seen = {name: 0 for name in CORE_TABLES}
    for extract in extracts:
        for r in store.load(extract).collect():
            assert r.rows_before == seen[r.table_name] == r.changed + r.unchanged + r.removed
            assert r.rows_after == r.changed + r.unchanged + r.inserted == store.read(r.table_name).count()
            seen[r.table_name] = r.rows_after
    full = {"clean_git_commits": q.clean_git_commits, "clean_merge_requests": q.clean_merge_requests, "clean_ci_runs": q.clean_ci_runs,
            "clean_ci_jobs": q.clean_ci_jobs}
    assert all(_same(clean(spark, tiny), store.read(name)) for name, clean in full.items())

    folders = [f"{store.folder}/{name}" for name in CORE_TABLES]
    files = [list_files(spark, folder) for folder in folders]
    assert all((r.inserted, r.changed, r.removed) == (0, 0, 0) for r in store.load(extracts[0]).collect())
    assert [list_files(spark, folder) for folder in folders] == files


def test_a_first_extract_is_written_without_comparing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "changes", None)
    jobs = spark.range(6).selectExpr("id % 4", "1L", "'build'", "'success'", "timestamp'2025-01-01'", "timestamp'2025-01-02'", "'a'").toDF(*CI_JOBS.names)
    store = CoreStore(spark, str(tmp_path / "core"))
    assert store.load({"ci_jobs": jobs}).first()[1:] == (0, 4, 0, 0, 0, 4)
    assert sorted(r.job_id for r in store.read("clean_ci_jobs").collect()) == [0, 1, 2, 3]


def test_a_final_state_that_is_no_longer_valid_removes_the_row(spark, tmp_path):
    store = CoreStore(spark, str(tmp_path / "core"))

    def load(*rows):
        time = "timestamp'2025-01-01'"
        batch = spark.createDataFrame(rows, "i long, s string, m boolean").selectExpr("i", "'x'", "'a'", "s", time, f"if(m, {time}, null)", "1D").toDF(*MERGE_REQUESTS.names)
        return store.load({"merge_requests": batch}).first()[1:]
    assert load((1, "locked", False), (2, "opened", False)) == (0, 1, 0, 0, 0, 1)
    # A locked request that was merged counts before one that wasn't.
    assert load((2, "merged", True), (3, "opened", False)) == (1, 1, 1, 0, 0, 2)
    assert load((1, "opened", False)) == (2, 1, 0, 0, 2, 3)


def test_delimited_records_survive(spark, tmp_path):
    # Made up for the test: every character that the format treats specially, alone and in runs.
    odd = [None, "", "N", "\\N", "\\", "\\\\n", "\\n", "a\tb", "a\nb\r\nc", "\\\t\\\n", " blank ", '"quoted", it\'s', "é漢\U0001f600", "\\\\", "\n", "t\\"]
    rows = [(str(i), a, b) for i, a in enumerate(odd) for b in odd]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    text = str(tmp_path / "text")
    lines = df.select(delimited.record("id", "a", "b").alias("line")).union(spark.createDataFrame(
        [("id\ta\tb",), ("x1\ty",), ("x2",), ("x3\ta\tb\tc",), ("",)], "line string"))
    lines.write.option("lineSep", "\n").text(text)
    got = delimited.load_records(spark, text, ["id", "a", "b"], str(tmp_path / "out"))
    few, many = "too few fields", "too many fields"
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(*r, None) for r in rows] + [("x1", None, None, few), ("x2", None, None, few), ("x3", None, None, many), ("", None, None, few)], key=repr)
    assert {r.raw for r in spark.read.parquet(str(tmp_path / "out" / "damaged")).collect()} == {"x1\ty", "x2", "x3\ta\tb\tc", ""}


def test_staged_tables_need_no_setting_on_one_machine(tmp_path):
    code = ("from deliverylens import get_session; from deliverylens.sources.staging import staged; s = get_session(master='local[1]'); "
            "assert not s.conf.get('spark.checkpoint.dir', None); print('rows', staged(s.range(3), 'x').count())")
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    env.pop("PYSPARK_SUBMIT_ARGS", None)
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "rows 3" in done.stdout, done.stderr[-2000:]
