"""Evaluation and scoring jobs over the logged model probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.rain import probability_band as band_of
from pluvio.operators import metrics as m
from pluvio.operators import scoring as sc
from pluvio.operators.labels import first_matching_period
from pluvio.plans.common import table
from pluvio.session import new_run_dir
from pluvio.sources.stores import write_table


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest non-NULL probability per model, station and day."""
    return m.latest_scores(table(spark, tables_dir, "model_scores"))


def scored_with_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows with their station's district constants (NULL when unknown)."""
    stations = table(spark, tables_dir, "weather_stations").select("station_id", "district_id")
    districts = table(spark, tables_dir, "districts").select(
        "district_id", "base_risk", "flood_severity")
    rows = scored_rows(spark, tables_dir).join(stations, "station_id", "left")
    return rows.join(F.broadcast(districts), "district_id", "left")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tn, fp, fn, tp per model at probability >= 0.5."""
    return m.confusion_matrix(scored_rows(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support; macro and weighted means; accuracy."""
    return m.classification_report(m.confusion_matrix(scored_rows(spark, tables_dir)))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.roc_curve(scored_rows(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.roc_auc(scored_rows(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.pr_curve(scored_rows(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.average_precision(scored_rows(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC, accuracy and positive-class precision, recall, F1 per model."""
    return m.compare_models(scored_rows(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.model_leaderboard(m.compare_models(scored_rows(spark, tables_dir)))


def probability_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk band of every scored probability."""
    return scored_rows(spark, tables_dir).select(
        "model", "station_id", "obs_date", "probability",
        band_of(F.col("probability")).alias("band"))


def calibrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.calibrate_score(scored_with_district(spark, tables_dir))


def calibrate_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-100 score of every scored probability with rain floors and the district factor."""
    return calibrated(spark, tables_dir).select("model", "station_id", "obs_date", "score")


def weighted_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted ensemble of the calibrated model scores per station-day."""
    return sc.weighted_ensemble(calibrated(spark, tables_dir), ["station_id", "obs_date"])


def score_observations_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensemble score and risk level of every logged station-day, written as a table."""
    ens = sc.weighted_ensemble(calibrated(spark, tables_dir), ["station_id", "obs_date"])
    stations = table(spark, tables_dir, "weather_stations").select("station_id", "district_id")
    scored = sc.banded(ens.join(stations, "station_id", "left")).select(
        "station_id", "obs_date", "district_id", "ensemble_score", "risk_level", "level_name")
    path = f"{new_run_dir(spark, 'district_scores')}/district_scores"
    write_table(scored, path)
    return spark.read.parquet(path)


def district_advisories(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Daily flood advisory of each district; replaces the advisories in ``store``, by default a new folder."""
    issued = sc.district_advisories(score_observations_by_district(spark, tables_dir), table(spark, tables_dir, "districts"))
    path = store or f"{new_run_dir(spark, 'district_advisories')}/district_advisories"
    write_table(issued, path)
    return spark.read.parquet(path)


def mean_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.mean_ensemble(calibrated(spark, tables_dir), ["station_id", "obs_date"])


def model_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence of each calibrated score from its model's accuracy."""
    scores = calibrated(spark, tables_dir).select("model", "station_id", "obs_date", "score")
    acc = m.compare_models(scored_rows(spark, tables_dir)).select("model", "accuracy")
    return sc.model_confidence(scores, acc).select(
        "model", "station_id", "obs_date", "score", "confidence")


def historical_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of logged probabilities against flood periods and district severity."""
    rows = scored_with_district(spark, tables_dir)
    days = first_matching_period(table(spark, tables_dir, "flood_periods")).select("match_day")
    j = rows.join(F.broadcast(days), rows.obs_date == days.match_day, "left")
    inside = F.col("match_day").isNotNull()
    severity = F.coalesce(F.col("flood_severity"), F.lit(0.5))
    return j.select(
        "model", "station_id", "obs_date", F.bround("probability", 3).alias("probability"),
        sc.historical_score(F.col("probability"), inside, severity).alias("score"),
        inside.cast("int").alias("is_historical_flood"))


# ---- reference SQL (DuckDB) -------------------------------------------------

SCORED_ROWS_SQL = """
SELECT * FROM model_scores
QUALIFY row_number() OVER (PARTITION BY model, station_id, obs_date ORDER BY scored_at DESC, score_id DESC) = 1"""
_SCORED = f"(SELECT * FROM ({SCORED_ROWS_SQL}) WHERE probability IS NOT NULL)"

CONFUSION_MATRIX_SQL = f"""
SELECT model, count(*) FILTER (WHERE label = 0 AND probability < 0.5) AS tn,
       count(*) FILTER (WHERE label = 0 AND probability >= 0.5) AS fp,
       count(*) FILTER (WHERE label = 1 AND probability < 0.5) AS fn,
       count(*) FILTER (WHERE label = 1 AND probability >= 0.5) AS tp
FROM {_SCORED} GROUP BY model"""

_REPORT = f"""
WITH c AS ({CONFUSION_MATRIX_SQL}),
m AS (SELECT model, tn, fp, fn, tp, tn + fp + fn + tp AS n,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             coalesce((tn + tp) / nullif(n, 0), 0) AS accuracy FROM m)"""

CLASSIFICATION_REPORT_SQL = _REPORT + """
SELECT model, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1_score, tn + fp AS support, accuracy FROM f
UNION ALL SELECT model, '1', p1, r1, f1, tp + fn, accuracy FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, accuracy FROM f
UNION ALL SELECT model, 'weighted avg', coalesce((p0 * (tn + fp) + p1 * (tp + fn)) / nullif(n, 0), 0),
       coalesce((r0 * (tn + fp) + r1 * (tp + fn)) / nullif(n, 0), 0),
       coalesce((f0 * (tn + fp) + f1 * (tp + fn)) / nullif(n, 0), 0), n, accuracy FROM f"""

ROC_AUC_SQL = f"""
WITH s AS {_SCORED},
t AS (SELECT model, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s GROUP BY model),
pairs AS (SELECT a.model, sum(CASE WHEN a.probability > b.probability THEN 1.0
                                   WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS wins
          FROM s a JOIN s b ON a.model = b.model AND a.label = 1 AND b.label = 0 GROUP BY a.model)
SELECT t.model, CASE WHEN P > 0 AND N > 0 THEN coalesce(wins, 0) / (P * N) END AS auc,
       P AS positives, N AS negatives FROM t LEFT JOIN pairs USING (model)"""

_CUM = f"""
WITH s AS {_SCORED},
g AS (SELECT model, probability AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY 1, 2),
t AS (SELECT model, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s GROUP BY model),
c AS (SELECT g.*, t.P, t.N,
             sum(pos) OVER (PARTITION BY g.model ORDER BY threshold DESC) AS cum_pos,
             sum(neg) OVER (PARTITION BY g.model ORDER BY threshold DESC) AS cum_neg,
             row_number() OVER (PARTITION BY g.model ORDER BY threshold DESC) AS point
      FROM g JOIN t USING (model))"""

ROC_CURVE_SQL = _CUM + """
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t
UNION ALL
SELECT model, CAST(point AS INTEGER), threshold, cum_neg / nullif(N, 0), cum_pos / nullif(P, 0) FROM c"""

PR_CURVE_SQL = _CUM + """
SELECT model, threshold, cum_pos / (cum_pos + cum_neg) AS precision, cum_pos / nullif(P, 0) AS recall FROM c"""

AVERAGE_PRECISION_SQL = _CUM + """
SELECT model, CASE WHEN max(P) > 0 THEN sum(pos / P * cum_pos / (cum_pos + cum_neg)) END AS average_precision
FROM c GROUP BY model"""

COMPARE_MODELS_SQL = f"""
WITH r AS ({CLASSIFICATION_REPORT_SQL}), a AS ({ROC_AUC_SQL})
SELECT r.model, a.auc, r.accuracy, r.precision, r.recall, r.f1_score
FROM r LEFT JOIN a USING (model) WHERE r.class = '1'"""

PROBABILITY_BAND_SQL = f"""
SELECT model, station_id, obs_date, probability,
       CASE WHEN probability < 0.2 THEN 'low' WHEN probability < 0.5 THEN 'medium'
            WHEN probability < 0.8 THEN 'high' ELSE 'very high' END AS band FROM {_SCORED}"""

_WITH_DISTRICT = f"""
SELECT s.*, st.district_id, d.base_risk, d.flood_severity FROM {_SCORED} s
LEFT JOIN weather_stations st ON s.station_id = st.station_id
LEFT JOIN districts d ON st.district_id = d.district_id"""


def _floor_sql() -> str:
    cases = []
    for i, edge in enumerate(sc.RAIN_FLOOR_EDGES):
        per = " ".join(
            f"WHEN model = '{m}' THEN {float(p['floors'][i]) if p['floors'][i] is not None else 'NULL'}"
            for m, p in sc.MODEL_PARAMS.items())
        cases.append(f"WHEN precipitation > {edge} THEN (CASE {per} END)")
    return f"(CASE {' '.join(cases)} END)"


def _param_sql(key: str) -> str:
    return "(CASE " + " ".join(f"WHEN model = '{m}' THEN {float(p[key])}"
                               for m, p in sc.MODEL_PARAMS.items()) + " END)"


CALIBRATED_SQL = f"""
WITH r AS ({_WITH_DISTRICT}),
s1 AS (SELECT *, greatest(trunc(probability * 100), {_floor_sql()}) AS s FROM r),
s2 AS (SELECT *, CASE WHEN base_risk IS NOT NULL
                      THEN trunc(s * (0.7::DOUBLE + base_risk * 0.6::DOUBLE)) ELSE s END AS s2 FROM s1)
SELECT model, station_id, obs_date,
       least(greatest(s2, least(precipitation * {_param_sql('k')}, {_param_sql('cap')})), 100.0) AS score
FROM s2"""

CALIBRATE_SCORE_SQL = CALIBRATED_SQL

HISTORICAL_SCORE_SQL = f"""
WITH r AS ({_WITH_DISTRICT}),
fd AS (SELECT DISTINCT CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
                INTERVAL 1 DAY)) AS DATE) AS d FROM flood_periods),
x AS (SELECT *, trunc(probability * 100) AS s, coalesce(flood_severity, 0.5) AS sev,
             obs_date IN (SELECT d FROM fd) AS inside FROM r)
SELECT model, station_id, obs_date, round_even(probability, 3) AS probability,
       CAST(least(CASE WHEN inside THEN greatest(s, trunc(90 + sev * 10))
                       ELSE trunc(s * CASE WHEN sev > 0.8 THEN 1.5 WHEN sev > 0.6 THEN 1.3
                                           WHEN sev < 0.3 THEN 0.8 ELSE 1.0 END) END, 100) AS INTEGER) AS score,
       CAST(inside AS INTEGER) AS is_historical_flood FROM x"""

MEAN_ENSEMBLE_SQL = f"""
SELECT station_id, obs_date, avg(least(greatest(score, 0), 100)) AS mean_score,
       stddev_pop(least(greatest(score, 0), 100)) AS score_std,
       CASE WHEN stddev_pop(least(greatest(score, 0), 100)) < 10 THEN 'very high'
            WHEN stddev_pop(least(greatest(score, 0), 100)) < 20 THEN 'high'
            WHEN stddev_pop(least(greatest(score, 0), 100)) < 30 THEN 'medium' ELSE 'low' END AS agreement
FROM ({CALIBRATED_SQL}) GROUP BY 1, 2"""

_WEIGHT = ("(CASE " + " ".join(f"WHEN model = '{m}' THEN {p['weight']}" for m, p in sc.MODEL_PARAMS.items())
           + f" ELSE {sc.DEFAULT_WEIGHT} END)")

WEIGHTED_ENSEMBLE_SQL = f"""
SELECT station_id, obs_date,
       CASE WHEN sum({_WEIGHT}) > 0 THEN sum(score * {_WEIGHT}) / sum({_WEIGHT}) ELSE 25.0 END AS ensemble_score,
       CAST(count(*) AS INTEGER) AS models
FROM ({CALIBRATED_SQL}) GROUP BY 1, 2"""

SCORE_OBSERVATIONS_BY_DISTRICT_SQL = f"""
WITH e AS ({WEIGHTED_ENSEMBLE_SQL}),
l AS (SELECT e.*, st.district_id, CASE WHEN ensemble_score <= 20 THEN 0 WHEN ensemble_score <= 40 THEN 1
             WHEN ensemble_score <= 60 THEN 2 WHEN ensemble_score <= 80 THEN 3 ELSE 4 END AS risk_level
      FROM e LEFT JOIN weather_stations st USING (station_id))
SELECT station_id, obs_date, district_id, ensemble_score, risk_level,
       ['very low', 'low', 'moderate', 'high', 'very high'][risk_level + 1] AS level_name FROM l"""

DISTRICT_ADVISORIES_SQL = f"""
WITH s AS ({SCORE_OBSERVATIONS_BY_DISTRICT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY district_id, obs_date ORDER BY round(ensemble_score, 6) DESC, station_id) AS n,
             max(ensemble_score) OVER (PARTITION BY district_id, obs_date) AS risk_score FROM s JOIN districts USING (district_id))
SELECT district_id, obs_date, district_name, station_id, risk_score, risk_level,
       ['normal work', 'watch', 'prepare', 'take measures', 'respond now'][risk_level + 1] AS action,
       CASE risk_level WHEN 0 THEN ['keep monitoring the weather', 'check the forecast regularly']
            WHEN 1 THEN ['watch the weather', 'prepare precautions']
            WHEN 2 THEN ['monitor rainfall', 'inspect flood-prone areas']
            ELSE ['inspect drainage', 'restrict vehicles in low areas', 'put response team on standby'] END AS advice
FROM r WHERE n = 1"""

MODEL_CONFIDENCE_SQL = f"""
WITH c AS ({CALIBRATED_SQL}), a AS ({COMPARE_MODELS_SQL})
SELECT c.model, c.station_id, c.obs_date, c.score,
       CASE WHEN a.model IS NULL THEN 85.0
            WHEN c.score > 80 OR c.score < 20 THEN least(95.0, coalesce(a.accuracy * 100, 80.0) + 5)
            ELSE greatest(70.0, coalesce(a.accuracy * 100, 80.0) - 5) END AS confidence
FROM c LEFT JOIN a ON c.model = a.model"""
