"""Ticket delay classifier with Spark ML: training, cross-validation, scoring.

The split is stratified by label and deterministic: each ticket gets a hash of its
key and seed; per class, the approximate 20 % quantile of that hash (rank error
1e-5) is the cut, so the held-out share per class is exact to a few rows without
sorting a class in one task. Folds use the 20/40/60/80 % cuts the same way.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens import config
from deliverylens.functions.numeric import count_if, rnd

NUMERIC_FEATURES = [
    "nb_status_changes", "time_blocked_hours", "time_in_review_hours", "time_in_qa_hours",
    "time_correction_review_hours", "time_correction_qa_hours", "nb_commits", "nb_mrs",
    "was_blocked", "is_bug", "nb_tickets_total", "nb_tickets_done", "completion_rate",
]
CATEGORY = "IssueType"
SEED = 42


def dealt_out(rows: DataFrame) -> DataFrame:
    """Ticket rows in as many parts as the cluster has cores.

    Each task that grows the forest looks at its rows once a level and sends on the
    statistics of every node, so fewer parts leave cores idle and more only move more data.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "TicketKey")


def training_rows(features: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    return features.select("TicketKey", "ProjectKey", *cols,
                           F.coalesce(F.col(CATEGORY), F.lit("Unknown")).alias(CATEGORY),
                           F.col("is_delayed").cast("double").alias("label"))


def _with_hash(df: DataFrame, seed: int = SEED) -> DataFrame:
    return df.withColumn("_u", F.xxhash64("TicketKey", F.lit(seed)))


def _class_cuts(df: DataFrame, ps: list[float]) -> DataFrame:
    return df.groupBy("label").agg(F.percentile_approx("_u", ps, 100_000).alias("_cuts"))


def stratified_split(rows: DataFrame, test_share: float = 0.2, seed: int = SEED):
    h = _with_hash(rows, seed)
    cuts = _class_cuts(h, [test_share])
    h = h.join(F.broadcast(cuts), "label").withColumn("_test", F.col("_u") <= F.col("_cuts")[0]).drop("_cuts")
    return h.filter(~F.col("_test")).drop("_u", "_test"), h.filter(F.col("_test")).drop("_u", "_test")


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    h = _with_hash(rows, seed)
    cuts = _class_cuts(h, [i / k for i in range(1, k)])
    fold = F.lit(1) + F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("_u")))
    return h.join(F.broadcast(cuts), "label").withColumn("fold", fold.cast("int")).drop("_cuts", "_u")


def class_weighted(train: DataFrame) -> DataFrame:
    """Balanced weights n / (2 * n_class), computed as a join to the class counts."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    total = train.select(F.count(F.lit(1))).scalar()
    return train.join(F.broadcast(counts), "label").withColumn("weight", total / (2.0 * F.col("_nc"))).drop("_nc")


def delay_pipeline(issue_types: int) -> Pipeline:
    """``issue_types``: number of types in the training rows; the forest needs a bin for each.

    The node that a row has reached in each tree is remembered from level to level, which saves
    walking down all trees again.
    """
    imputed = [f"{c}_imp" for c in NUMERIC_FEATURES]
    return Pipeline(stages=[
        Imputer(strategy="median", inputCols=NUMERIC_FEATURES, outputCols=imputed),
        StringIndexer(inputCol=CATEGORY, outputCol="issue_type_idx", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=imputed + ["issue_type_idx"], outputCol="features"),
        RandomForestClassifier(numTrees=200, maxDepth=10, minInstancesPerNode=5, weightCol="weight",
                               labelCol="label", featuresCol="features", seed=SEED, cacheNodeIds=True,
                               maxBins=max(64, issue_types + 2)),
    ])


def fit(train: DataFrame) -> PipelineModel:
    issue_types = train.select(F.countDistinct(CATEGORY)).first()[0]
    return delay_pipeline(issue_types).fit(class_weighted(train))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("delay_proba", vector_to_array("probability")[1])


def binary_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 from one aggregate, plus ROC-AUC."""
    pred = (F.col("delay_proba") >= 0.5).cast("double")
    y = F.col("label")
    m = scored.agg(count_if(pred == y).alias("ok"), F.count(F.lit(1)).alias("n"),
                   count_if((pred == 1) & (y == 1)).alias("tp"), count_if((pred == 1) & (y == 0)).alias("fp"),
                   count_if((pred == 0) & (y == 1)).alias("fn"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    prec = F.try_divide(F.col("tp").cast("double"), F.nullif(F.col("tp") + F.col("fp"), F.lit(0)))
    rec = F.try_divide(F.col("tp").cast("double"), F.nullif(F.col("tp") + F.col("fn"), F.lit(0)))
    m = m.select((F.col("ok") / F.col("n")).alias("accuracy"), F.coalesce(prec, F.lit(0.0)).alias("precision"),
                 F.coalesce(rec, F.lit(0.0)).alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.nullif(F.col("precision") + F.col("recall"), F.lit(0.0))), F.lit(0.0))
    return m.withColumn("f1", f1).withColumn("roc_auc", F.lit(float(auc)))


def _metric_rows(spark, pairs) -> DataFrame:
    return spark.createDataFrame([(k, float(v) if v is not None else None) for k, v in pairs],
                                 "metric string, value double")


def train_delay_model(features: DataFrame, model_path: str | None = None):
    """Fit on the stratified 80 %, evaluate on the held-out 20 %; optionally save the
    fitted pipeline (imputer medians, type encoder, feature list, forest).

    The training rows are cached for the duration of the fit: the imputer, the
    encoder and every tree level read them again, and recomputing the feature
    plan each time would dominate. The metrics (a handful of numbers) are
    materialised before the cache is released.
    """
    rows = dealt_out(training_rows(features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = stratified_split(rows)
        model = fit(train)
        if model_path:
            model.write().overwrite().save(model_path)
        scored = score(model, test).select("label", "rawPrediction", "delay_proba").persist(StorageLevel.MEMORY_AND_DISK)
        m = binary_metrics(scored).first()
        n_train, n_test = train.count(), scored.count()
        scored.unpersist()
    finally:
        rows.unpersist()
    pairs = [(k, m[k]) for k in ["accuracy", "precision", "recall", "f1", "roc_auc"]]
    pairs += [("n_train", n_train), ("n_test", n_test)]
    return model, _metric_rows(features.sparkSession, pairs)


def cross_validation(features: DataFrame, k: int = 5) -> DataFrame:
    tickets = dealt_out(training_rows(features)).persist(StorageLevel.MEMORY_AND_DISK)
    rows = stratified_folds(tickets, k).persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    try:
        for i in range(1, k + 1):
            model = fit(rows.filter(F.col("fold") != i).drop("fold"))
            held = rows.filter(F.col("fold") == i).drop("fold")
            out.append((i, held.count(), float(binary_metrics(score(model, held)).first()["f1"])))
    finally:
        rows.unpersist()
        tickets.unpersist()
    return features.sparkSession.createDataFrame(out, "fold int, n_rows bigint, f1 double")


def feature_importance(model: PipelineModel) -> DataFrame:
    forest = model.stages[-1]
    names = NUMERIC_FEATURES + [CATEGORY]
    values = forest.featureImportances.toArray().tolist()
    total = sum(values) or 1.0
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(n, float(v) / total) for n, v in zip(names, values)],
                               "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def delay_scoring(model: PipelineModel, features: DataFrame) -> DataFrame:
    s = score(model, training_rows(features))
    return s.select("TicketKey", "ProjectKey", F.col("label").cast("int").alias("is_delayed"), "delay_proba",
                    (F.col("delay_proba") >= 0.5).cast("int").alias("delay_predicted"))


def _risk_label(p) -> F.Column:
    return F.when(p >= 70, "Critique").when(p >= 50, "Élevé").when(p >= 30, "Modéré").otherwise("Faible")


def project_delay_predictions(scored: DataFrame) -> DataFrame:
    g = scored.groupBy("ProjectKey").agg(
        F.count(F.lit(1)).alias("nb_tickets"), F.sum("is_delayed").cast("long").alias("nb_delayed_actual"),
        F.sum("delay_predicted").cast("long").alias("nb_delayed_predicted"),
        F.avg("delay_proba").alias("_avg"), F.max("delay_proba").alias("_max"))
    g = g.select("ProjectKey", "nb_tickets", "nb_delayed_actual", "nb_delayed_predicted",
                 rnd(F.col("nb_delayed_actual") * 100.0 / F.col("nb_tickets"), 1).alias("delay_rate_actual_pct"),
                 rnd(F.col("nb_delayed_predicted") * 100.0 / F.col("nb_tickets"), 1).alias("delay_rate_predicted_pct"),
                 rnd(F.col("_avg") * 100.0, 1).alias("avg_delay_proba"),
                 rnd(F.col("_max") * 100.0, 1).alias("max_delay_proba"))
    return g.withColumns({"risk_level": _risk_label(F.col("avg_delay_proba")),
                          "project_will_delay": (F.col("avg_delay_proba") >= 50).cast("int")})


def adhoc_delay_scoring(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score request rows (13 numeric features + IssueType); an issue type unseen in
    training is scored as 'Story'."""
    indexer = [s for s in model.stages if hasattr(s, "labels")][0]
    known = list(indexer.labels)
    rows = training_rows(requests).withColumn(
        CATEGORY, F.when(F.col(CATEGORY).isin(*known), F.col(CATEGORY)).otherwise(F.lit("Story")))
    p = score(model, rows).select("TicketKey", "delay_proba")
    return p.select("TicketKey", "delay_proba", (F.col("delay_proba") >= 0.5).alias("will_delay"),
                    F.when(F.col("delay_proba") >= 0.7, "Critique").when(F.col("delay_proba") >= 0.5, "Élevé")
                     .when(F.col("delay_proba") >= 0.3, "Modéré").otherwise("Faible").alias("label"))


def open_ticket_requests(features: DataFrame) -> DataFrame:
    return features.filter(~F.col("CurrentStatus").isin(*config.FINAL_STATUSES))


def prediction_summary(projects: DataFrame) -> DataFrame:
    return projects.agg(F.count(F.lit(1)).alias("nb_projects"),
                        count_if(F.col("risk_level") == "Critique").alias("nb_critical"),
                        count_if(F.col("project_will_delay") == 1).alias("nb_will_delay"),
                        rnd(F.avg("avg_delay_proba"), 1).alias("avg_proba"))
