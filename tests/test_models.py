"""Training, saving and reloading the four classifiers."""

from __future__ import annotations

import pytest

from pluvio.operators import metrics
from pluvio.operators.features import FEATURES_22
from pluvio.operators.splits import chronological_split, sequence_next_step, sequence_same_step, stratified_split
from pluvio.plans import models
from pyspark.sql import functions as F

KEY = ["station_id", "obs_date"]


def _keys(df):
    return sorted(tuple(r) for r in df.select(*KEY).collect())


@pytest.mark.parametrize("job,name,least_auc", [
    (models.train_random_forest, "random_forest", 0.9), (models.train_boosted_trees, "xgboost", 0.9),
    (models.train_next_day_classifier, "lstm_cnn", 0.0), (models.train_same_day_classifier, "transformer", 0.85)])
def test_predicts_the_held_out_rows(spark, sf001, job, name, least_auc):
    got = job(spark, sf001)
    rows = models.labelled_table(spark, sf001)
    test = stratified_split(rows, label="label").where("split = 'test'")
    if name == "random_forest":
        test = test.na.drop(subset=FEATURES_22)
    elif name != "xgboost":
        windows = sequence_next_step if name == "lstm_cnn" else sequence_same_step
        test = windows(rows.withColumnRenamed("label", "flood_risk")).join(test.select(*KEY), KEY)
    assert _keys(got) == _keys(test)
    assert got.where("probability < 0 OR probability > 1 OR probability IS NULL").isEmpty()
    assert metrics.compare_models(got.withColumn("model", F.lit(name))).first()["auc"] >= least_auc


def test_saved_models_reload_alike(spark, sf001):
    rows = models.model_roundtrip(spark, sf001).collect()
    assert {r.model for r in rows} == set(models.MODEL_NAMES)
    assert all(r.available and r.same_predictions and r.saved_rows == 1 for r in rows)


def test_importances_are_ranked(spark, sf001):
    by_model = {}
    for r in models.feature_importance(spark, sf001).orderBy("model", "rank").collect():
        by_model.setdefault(r.model, []).append(r)
    assert set(by_model) == {"random_forest", "xgboost"}
    for rows in by_model.values():
        assert [r["rank"] for r in rows] == list(range(1, 16))
        gains = [r.importance for r in rows]
        assert gains == sorted(gains, reverse=True) and 0 < sum(gains) <= 1 + 1e-9


def test_every_model_scores_the_rows_it_can(spark, sf001):
    rows = models.labelled_table(spark, sf001)
    windows = rows.withColumnRenamed("label", "flood_risk")
    able = {"random_forest": rows.na.drop(subset=FEATURES_22), "xgboost": rows,
            "lstm_cnn": sequence_next_step(windows), "transformer": sequence_same_step(windows)}
    got = models.predict_proba(spark, sf001)
    assert {r.model: r["count"] for r in got.groupBy("model").count().collect()} == {n: df.count() for n, df in able.items()}
    cut = F.when(F.col("model") == "lstm_cnn", F.col("probability") > 0.5).otherwise(F.col("probability") >= 0.5)
    assert got.where(cut.cast("int") != F.col("prediction")).isEmpty()


def test_a_failed_model_is_reported_and_stops_the_jobs_that_need_it(spark, sf001, monkeypatch):
    def broken(rows, kind):
        raise ValueError("made up for the test")
    monkeypatch.setattr(models, "_FITTED", {})
    monkeypatch.setattr(models, "FITTERS", dict.fromkeys(models.MODEL_NAMES, broken))
    got = models.train_and_evaluate_models(spark, sf001).collect()
    assert len(got) == 8 and all(r.status == "failed" and r.auc is None for r in got)
    with pytest.raises(ValueError, match="made up"):
        models.predict_proba(spark, sf001)


def test_the_stored_table_holds_both_splits(spark, sf001):
    rows = models.labelled_table(spark, sf001)
    for kind, split in (("stratified", stratified_split(rows, label="label")), ("chronological", chronological_split(rows))):
        assert {r.split for r in split.select("split").distinct().collect()} == {"train", "test"}
        assert split.where(F.col("split") != F.col(kind)).isEmpty()
