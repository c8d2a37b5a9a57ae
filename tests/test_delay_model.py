"""Laws of the delay model's split, folds and scores."""

import pytest

from deliverylens import queries as q
from deliverylens.plans import learning
from deliverylens.plans.context import Delivery
from deliverylens.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def tickets(spark):
    # Made-up tickets of 100 types; blocked ones are late.
    return spark.range(600).selectExpr(
        "concat('T-', id) TicketKey", "'T' ProjectKey", *[f"cast((id * {i + 3}) % 17 as double) {c}" for i, c in enumerate(
            c for c in learning.NUMERIC_FEATURES if c != "was_blocked")],
        "cast(id % 3 = 0 as int) was_blocked", "concat('type ', id % 100) IssueType", "cast(id % 3 = 0 and id % 30 > 0 as int) is_delayed",
        "'To Do' CurrentStatus")


def test_split_and_folds_are_stratified(tickets):
    rows = learning.training_rows(tickets)
    train, test = learning.stratified_split(rows)
    assert train.join(test, "TicketKey").count() == 0 and train.count() + test.count() == 600
    for label, n in rows.groupBy("label").count().collect():
        assert abs(test.where(f"label = {label}").count() - n / 5) <= 1
    folds = {(r["fold"], r["label"]): r["count"] for r in learning.stratified_folds(rows).groupBy("fold", "label").count().collect()}
    assert {f for f, _ in folds} == {1, 2, 3, 4, 5} and max(folds[f, 1.0] for f in range(1, 6)) - min(folds[f, 1.0] for f in range(1, 6)) <= 2


def test_many_issue_types_train_and_scores_agree(tickets, tmp_path):
    model, metrics = learning.train_delay_model(tickets, str(tmp_path / "model"))
    assert {r["metric"]: r["value"] for r in metrics.collect()}["roc_auc"] > 0.9
    scored = {r["TicketKey"]: r["delay_proba"] for r in learning.delay_scoring(model, tickets).collect()}
    again = learning.adhoc_delay_scoring(model, learning.open_ticket_requests(tickets)).collect()
    assert all(r["delay_proba"] == scored[r["TicketKey"]] and r["will_delay"] == (r["delay_proba"] >= 0.5) for r in again)
    importance = learning.feature_importance(model).collect()
    assert abs(sum(r["importance"] for r in importance) - 1) < 1e-9 and importance[0]["rank"] == 1


@pytest.mark.parametrize("job", [learning.train_delay_model, learning.cross_validation])
def test_forest_grows_on_all_cores(spark, tickets, monkeypatch, job):
    class Seen(Exception):
        pass

    class Pipeline:
        def fit(self, rows):
            raise Seen(rows.rdd.getNumPartitions())
    monkeypatch.setattr(learning, "delay_pipeline", lambda issue_types: Pipeline())
    with pytest.raises(Seen) as seen:
        job(tickets)
    assert seen.value.args == (spark.sparkContext.defaultParallelism,)


def test_scoring_loads_the_saved_model(spark, tiny, monkeypatch):
    first = q.delay_scoring(spark, tiny).collect()
    monkeypatch.setattr(learning, "fit", None)
    assert q.delay_scoring(spark, tiny).collect() == first


@pytest.fixture
def extracts(spark, tmp_path):
    # One made-up ticket visit; the other extracts are missing.
    visit = {"TicketKey": "PAY-1", "Status": "To Do", "StatusEntryDate": "2025-01-02 10:00:00", "IsCurrent": "true", "ProjectKey": "PAY"}
    schema = RAW_SCHEMAS["ticket_history"]
    spark.createDataFrame([tuple(visit.get(f.name) for f in schema)], schema).write.parquet(str(tmp_path / "ticket_history.parquet"))
    return str(tmp_path)


def reads_extracts(table):
    assert table.count() == 1
    return any("ticket_history.parquet" in file for file in table.inputFiles())


def test_training_reads_written_features(spark, extracts, monkeypatch):
    monkeypatch.setattr(learning, "train_delay_model", lambda features, path: (None, features))
    assert not reads_extracts(q.delay_model_training(spark, extracts))


def test_scoring_takes_the_features_of_the_training(spark, extracts, monkeypatch):
    trained = []
    monkeypatch.setattr(q, "_model", lambda d, path: trained.append(d.features))
    monkeypatch.setattr(learning, "delay_scoring", lambda model, features: features)
    scored = q.delay_scoring(spark, extracts)
    assert not reads_extracts(scored) and scored.inputFiles() == trained[0].inputFiles()


def test_visits_are_dealt_out_once_for_all_measures_of_a_ticket(spark, extracts):
    plan = Delivery(spark, extracts).tickets._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_COL") > 0


def test_project_metrics_read_written_features(spark, extracts):
    assert not reads_extracts(Delivery(spark, extracts).stored("features").project_metrics)
