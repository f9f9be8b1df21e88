"""Model jobs: train, evaluate, save, reload and score with the four classifiers.

Training reads the labelled daily table once per session and table folder
(stored with both splits in the shared checkpoint folder, so neither a lost
executor nor another model repeats that work), fits each model on the stratified split's
training rows, saves the pipeline and its scaling statistics under a run
folder, and writes the hold-out predictions beside them.  Later jobs in the
same session reuse the saved models instead of refitting.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.rain import risk_level
from pluvio.operators import metrics as met
from pluvio.operators import models as mdl
from pluvio.operators import scenarios as sn
from pluvio.operators import scoring as sc
from pluvio.operators import splits as sp
from pluvio.operators.features import FEATURES_16, FEATURES_22
from pluvio.operators.labels import match_period
from pluvio.operators.oversample import oversample_minority
from pluvio.plans.common import table, training_rows
from pluvio.plans.scenarios import checked, matched_scenarios
from pluvio.session import new_run_dir

LOG = logging.getLogger(__name__)

MODEL_NAMES = ["random_forest", "xgboost", "lstm_cnn", "transformer"]
KEY = ["station_id", "obs_date"]
PRED_COLUMNS = ["station_id", "obs_date", "label", "probability", "prediction"]

_TABLES: dict[tuple, DataFrame] = {}
_RUNS: dict[tuple, str] = {}
_FITTED: dict[tuple, dict] = {}


def _key(spark: SparkSession, tables_dir: str) -> tuple:
    """Names a session, a table folder and the state of its files, so that new data is fitted anew."""
    state = [table(spark, tables_dir, name).agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first()
             for name in ("daily_readings", "flood_periods")]
    return spark.sparkContext.applicationId, tables_dir.rstrip("/"), *map(tuple, state)


def labelled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table, computed once per session and folder and stored.

    ``stratified`` and ``chronological`` say on which side of each split a row is.
    """
    k = _key(spark, tables_dir)
    if k not in _TABLES:
        folder = new_run_dir(spark, "training_table")
        training_rows(spark, tables_dir).withColumnRenamed("flood_risk", "label").write.parquet(f"{folder}/rows")
        rows = sp.chronological_split(spark.read.parquet(f"{folder}/rows")).withColumnRenamed("split", "chronological")
        sp.stratified_split(rows, label="label").withColumnRenamed("split", "stratified").write.parquet(f"{folder}/split")
        _TABLES[k] = spark.read.parquet(f"{folder}/split")
    return _TABLES[k]


def model_folder(spark: SparkSession, tables_dir: str) -> str:
    k = _key(spark, tables_dir)
    if k not in _RUNS:
        _RUNS[k] = new_run_dir(spark, "models")
    return _RUNS[k]


def _split(rows: DataFrame, kind: str) -> DataFrame:
    return rows.withColumn("split", F.col(kind))


# ---- per-model fitting -------------------------------------------------------

def _fit_forest(table_rows: DataFrame, kind: str):
    rows = _split(table_rows, kind).na.drop(subset=FEATURES_22)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    weights = sp.class_weights(train.withColumnRenamed("label", "flood_risk"))
    model = mdl.forest_pipeline().fit(mdl.with_weights(train, weights))
    return model, None, test


def _fit_boosted(table_rows: DataFrame, kind: str):
    rows = _split(table_rows, kind)
    train = rows.where("split = 'train'")
    stats = sp.standard_stats(train).checkpoint()
    scaled = sp.apply_standard(rows, stats)
    model = mdl.boosted_pipeline().fit(scaled.where("split = 'train'"))
    return model, stats, scaled.where("split = 'test'")


def _scale_windows(windows: DataFrame, stats: DataFrame) -> DataFrame:
    """Min-max scale every day of each window with per-measure statistics (one-row broadcast)."""
    row = stats.agg(F.array_sort(F.collect_list(F.struct("position", "min", "max"))).alias("_s"))
    j = windows.crossJoin(F.broadcast(row))
    scaled = F.transform("window", lambda day: F.zip_with(day, F.col("_s"), lambda x, s: F.when(
        s["max"] == s["min"], F.lit(0.0)).otherwise((x - s["min"]) / (s["max"] - s["min"]))))
    return j.withColumn("features", F.flatten(scaled)).drop("_s")


def _fit_next_day(table_rows: DataFrame, kind: str):
    rows = _split(table_rows, kind)
    stats = sp.minmax_stats(rows.where("split = 'train'")).checkpoint()
    windows = sp.sequence_next_step(rows.withColumnRenamed("label", "flood_risk"), carry=("split",))
    scaled = mdl.vectorised(_scale_windows(windows, stats))
    model = mdl.perceptron([63, 64, 2], passes=20).fit(scaled.where("split = 'train'"))
    return model, stats, scaled.where("split = 'test'")


def _array_standard(df: DataFrame, stats_row: DataFrame) -> DataFrame:
    j = df.crossJoin(F.broadcast(stats_row))
    return j.withColumn("features", F.zip_with("features", "_ms", lambda x, s: F.when(
        s["std"] == 0, F.lit(0.0)).otherwise((x - s["mean"]) / s["std"]))).drop("_ms")


def _array_stats(train: DataFrame) -> DataFrame:
    per = train.select(F.posexplode("features").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    return per.agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "mean", "std"))),
                               lambda s: F.struct(s["mean"].alias("mean"), s["std"].alias("std")))
                   .alias("_ms"))


def _fit_same_day(table_rows: DataFrame, kind: str):
    rows = _split(table_rows, kind)
    windows = sp.sequence_same_step(rows.withColumnRenamed("label", "flood_risk"), carry=("split",))
    balanced = oversample_minority(windows.where("split = 'train'")).checkpoint()
    stats = _array_stats(balanced).checkpoint()
    model = mdl.perceptron([63, 64, 32, 2], passes=15).fit(
        mdl.vectorised(_array_standard(balanced, stats)))
    test = mdl.vectorised(_array_standard(windows.where("split = 'test'"), stats))
    return model, stats, test


FITTERS = {"random_forest": _fit_forest, "xgboost": _fit_boosted,
           "lstm_cnn": _fit_next_day, "transformer": _fit_same_day}


def fit(spark: SparkSession, tables_dir: str, name: str, kind: str = "stratified") -> dict:
    """Fit one model (once per session and folder for each split) and save it.

    Returns the paths of the saved model, its scaler and its hold-out
    predictions.  These are made by the model as it reloads: one freshly
    fitted keeps a summary tied to the session, which tasks cannot receive.
    """
    k = (*_key(spark, tables_dir), name, kind)
    if k in _FITTED:
        return _FITTED[k]
    folder = f"{model_folder(spark, tables_dir)}/{kind}"
    info = {"name": name, "kind": kind, "model": f"{folder}/{name}",
            "scaler": f"{folder}/{name}_scaler", "holdout": f"{folder}/{name}_holdout"}
    model, stats, test = FITTERS[name](labelled_table(spark, tables_dir), kind)
    model.write().overwrite().save(info["model"])
    if stats is not None:
        stats.write.mode("overwrite").parquet(info["scaler"])
    preds = mdl.positive_probability(load(info)[0].transform(test), name, ["station_id", "obs_date", "label"])
    preds.write.mode("overwrite").parquet(info["holdout"])
    _FITTED[k] = info
    return info


def fit_or_report(spark: SparkSession, tables_dir: str, name: str, kind: str = "stratified") -> dict | None:
    """As ``fit``, for reports on all models: a failure is logged in full, and gives None."""
    try:
        return fit(spark, tables_dir, name, kind)
    except Exception:
        LOG.exception("%s failed to train on the %s split", name, kind)
        return None


def holdout(spark: SparkSession, tables_dir: str, name: str, kind: str = "stratified") -> DataFrame:
    return spark.read.parquet(fit(spark, tables_dir, name, kind)["holdout"]).select(*PRED_COLUMNS)


def _write_metrics(spark: SparkSession, tables_dir: str, name: str, preds: DataFrame) -> None:
    metrics = met.compare_models(preds.withColumn("model", F.lit(name)))
    metrics.write.mode("overwrite").parquet(f"{model_folder(spark, tables_dir)}/metrics/{name}")


def _train_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        preds = holdout(spark, tables_dir, name)
        _write_metrics(spark, tables_dir, name, preds)
        return preds
    job.__name__ = f"train_{name}"
    return job


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the 300-tree forest on the 22 daily features."""
    return _train_job("random_forest")(spark, tables_dir)


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the boosted trees on the 16 standardised features."""
    return _train_job("xgboost")(spark, tables_dir)


def train_next_day_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the classifier reading the seven days before a day."""
    return _train_job("lstm_cnn")(spark, tables_dir)


def train_same_day_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the classifier reading the seven days ending at a day."""
    return _train_job("transformer")(spark, tables_dir)


# ---- scoring with saved models -----------------------------------------------

def load(info: dict):
    """The saved model and its scaler statistics (None when the model has none)."""
    spark = SparkSession.getActiveSession()
    model = PipelineModel.load(info["model"]) if info["name"] in ("random_forest", "xgboost") \
        else _load_mlp(info["model"])
    scaler = spark.read.parquet(info["scaler"]) if info["name"] != "random_forest" else None
    return model, scaler


def _load_mlp(path: str):
    from pyspark.ml.classification import MultilayerPerceptronClassificationModel
    return MultilayerPerceptronClassificationModel.load(path)


def score_rows(name: str, model, scaler, table_rows: DataFrame) -> DataFrame:
    """Probability and class of every row the model can score."""
    if name == "random_forest":
        ready = table_rows.na.drop(subset=FEATURES_22)
    elif name == "xgboost":
        ready = sp.apply_standard(table_rows, scaler)
    elif name == "lstm_cnn":
        windows = sp.sequence_next_step(table_rows.withColumnRenamed("label", "flood_risk"))
        ready = mdl.vectorised(_scale_windows(windows, scaler))
    else:
        windows = sp.sequence_same_step(table_rows.withColumnRenamed("label", "flood_risk"))
        ready = mdl.vectorised(_array_standard(windows, scaler))
    return mdl.positive_probability(model.transform(ready), name, KEY)


def predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model's probability and class for every row it can score, as long rows."""
    rows = labelled_table(spark, tables_dir)
    out = None
    for name in MODEL_NAMES:
        model, scaler = load(fit(spark, tables_dir, name))
        scored = score_rows(name, model, scaler, rows).withColumn("model", F.lit(name))
        out = scored if out is None else out.unionByName(scored)
    return out.select("model", *KEY, "probability", "prediction")


def feature_importance(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Top-15 features by normalised impurity gain of the forest and the boosted trees."""
    rows = []
    for name, features in (("random_forest", FEATURES_22), ("xgboost", FEATURES_16)):
        model, _ = load(fit(spark, tables_dir, name))
        rows += mdl.importances(model, features, name, k)
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every saved model and scaler, and check it reproduces its hold-out probabilities."""
    rows = labelled_table(spark, tables_dir)
    out = []
    for name in MODEL_NAMES:
        info = fit_or_report(spark, tables_dir, name)
        available, same, saved = info is not None, None, 0
        if available:
            preds = holdout(spark, tables_dir, name)
            _write_metrics(spark, tables_dir, name, preds)
            saved = spark.read.parquet(f"{model_folder(spark, tables_dir)}/metrics/{name}").count()
            model, scaler = load(info)
            again = score_rows(name, model, scaler, rows).select(*KEY, F.col("probability").alias("_p2"))
            j = preds.join(again, KEY, "left")
            same = j.where(F.col("_p2").isNull() | (F.col("_p2") != F.col("probability"))).isEmpty()
        out.append((name, available, same, saved))
    return spark.createDataFrame(out, "model string, available boolean, same_predictions boolean, "
                                      "saved_rows bigint")


def train_and_evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four classifiers under both splits: status and hold-out metrics per model and split."""
    results = None
    for name in MODEL_NAMES:
        for kind in ("stratified", "chronological"):
            info = fit_or_report(spark, tables_dir, name, kind)
            if info is not None:
                preds = spark.read.parquet(info["holdout"]).withColumn("model", F.lit(name))
                m = met.compare_models(preds).select(
                    "model", F.lit(kind).alias("split_kind"), F.lit("ok").alias("status"),
                    "accuracy", "precision", "recall", "f1_score", "auc")
            else:
                m = spark.createDataFrame(
                    [(name, kind, "failed", None, None, None, None, None)],
                    "model string, split_kind string, status string, accuracy double, "
                    "precision double, recall double, f1_score double, auc double")
            results = m if results is None else results.unionByName(m)
    path = f"{model_folder(spark, tables_dir)}/evaluation"
    results.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_scenarios_with_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each valid scenario with every model, calibrate, combine and band.

    The tree models score the district-adjusted, widened readings; a model
    that cannot score a scenario (a sequence model has no history for
    one) falls back to the rain rule.
    """
    c = checked(spark, tables_dir)
    c.where(~F.col("valid")).write.mode("overwrite").parquet(
        f"{new_run_dir(spark, 'scenario_quarantine')}/invalid_scenarios")
    matched = matched_scenarios(spark, tables_dir)
    adj = sn.adjust_for_district(matched).select("scenario_id", "adj_precipitation", "adj_humidity")
    widened = sn.expand_scenario(
        matched.join(adj, "scenario_id"), "serve", rain="adj_precipitation", humidity="adj_humidity")
    base = matched.select("scenario_id", "precipitation", "base_risk",
                          F.when(F.col("district_id").isNull(), None).otherwise(F.col("base_risk"))
                          .alias("_known_risk"))
    scores = None
    for name in MODEL_NAMES:
        info = fit(spark, tables_dir, name) if name in ("random_forest", "xgboost") else None
        rows = base.withColumn("model", F.lit(name))
        if info is not None:
            model, scaler = load(info)
            feats = widened if name == "random_forest" else sp.apply_standard(widened, scaler) \
                .na.fill(0.0, subset=FEATURES_16)
            ready = feats.na.drop(subset=FEATURES_22) if name == "random_forest" else feats
            p = mdl.positive_probability(model.transform(ready), name, ["scenario_id"]) \
                .select("scenario_id", F.col("probability").alias("_p"))
            j = rows.join(p, "scenario_id", "left")
            calibrated = sc.calibrated_score(F.col("model"), F.col("_p"), F.col("precipitation"),
                                             F.col("_known_risk"))
            fb = sc.fallback_scores(j.withColumn("base_risk", F.col("_known_risk")))
            scored = fb.select(
                "scenario_id", "model",
                F.when(F.col("_p").isNotNull(), calibrated).otherwise(F.col("score")).alias("score"),
                F.when(F.col("_p").isNotNull(), F.col("_p")).otherwise(F.col("probability"))
                .alias("probability"),
                F.col("_p").isNull().alias("fallback"))
        else:
            fb = sc.fallback_scores(rows.withColumn("base_risk", F.col("_known_risk")))
            scored = fb.select("scenario_id", "model", "score", "probability",
                               F.lit(True).alias("fallback"))
        scores = scored if scores is None else scores.unionByName(scored)
    ens = sc.weighted_ensemble(scores, ["scenario_id"])
    return scores.join(ens, "scenario_id").select(
        "scenario_id", "model", "score", "probability", "fallback", "ensemble_score",
        risk_level(F.col("ensemble_score")).alias("risk_level"))


def date_risk_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated district requests: regime weather, forest probability, historical score."""
    scen = sn.match_district(table(spark, tables_dir, "scenarios"), table(spark, tables_dir, "districts"))
    dated = scen.where(F.col("target_date").isNotNull())
    regime = sn.regime_weather(dated).select(
        "scenario_id", *[F.col(c).alias(f"r_{c}") for c in sn.REGIME_FIELDS])
    wide = sn.expand_scenario(
        dated.select("scenario_id", "target_date").join(regime, "scenario_id"), "regime",
        temp="r_avg_temp", rain="r_precipitation", humidity="r_humidity",
        wind=F.col("r_wind_speed"), pressure=F.col("r_pressure"))
    info = fit(spark, tables_dir, "random_forest")
    model, _ = load(info)
    p = mdl.positive_probability(model.transform(wide), "random_forest", ["scenario_id"])
    periods = table(spark, tables_dir, "flood_periods")
    matched = match_period(dated.select("scenario_id", "target_date", "district_id", "flood_severity"),
                           periods, "target_date")
    j = matched.join(p, "scenario_id")
    severity = F.coalesce(F.col("flood_severity"), F.lit(0.5))
    return j.select(
        "scenario_id", "district_id", F.bround("probability", 3).alias("probability"),
        sc.historical_score(F.col("probability"), F.col("is_historical_flood") == 1, severity)
        .alias("score"), "is_historical_flood", "matched_period")
