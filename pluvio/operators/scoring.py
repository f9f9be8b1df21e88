"""Turning model probabilities and readings into 0-100 risk scores.

Per-model constants sit in one table below and become ``CASE`` expressions,
so scoring stays a single projection over the scored rows.  Ensembles fold
a station-day's handful of model scores in a fixed model order, so the
float sums do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.rain import level_action, level_advice, level_name, risk_level
from pluvio.operators.metrics import MODEL_ORDER, model_rank

# Per-model scoring constants:
#   floors      score floors at rain > 30 / 15 / 10 / 5 mm (None = no floor)
#   k, cap      calibrated score is raised to min(rain * k, cap)
#   fb_k        fallback score = min(rain * fb_k, cap), with
#   fb_absent   cap when the model is absent,
#   fb_failed   cap when the model failed
#   weight      weight in the ensemble (other models weigh 0.25)
#   confidence  fixed confidence reported with a model score
#   gain        similarity gain when adjusting a probability
MODEL_PARAMS = {
    "random_forest": dict(floors=(85, 65, 45, 25), k=2.0, cap=50.0, fb_k=3.0, fb_absent=80.0,
                          fb_failed=90.0, weight=0.25, confidence=88, gain=0.3),
    "xgboost": dict(floors=(90, 70, 50, 30), k=2.5, cap=60.0, fb_k=3.5, fb_absent=85.0,
                    fb_failed=95.0, weight=0.35, confidence=92, gain=0.4),
    "lstm_cnn": dict(floors=(80, 55, 35, None), k=2.0, cap=60.0, fb_k=2.8, fb_absent=70.0,
                     fb_failed=85.0, weight=0.15, confidence=85, gain=0.2),
    "transformer": dict(floors=(85, 60, 40, None), k=2.5, cap=70.0, fb_k=3.2, fb_absent=75.0,
                        fb_failed=90.0, weight=0.25, confidence=90, gain=0.3),
}
DEFAULT_WEIGHT = 0.25
RAIN_FLOOR_EDGES = (30.0, 15.0, 10.0, 5.0)


def model_param(model: Column, key: str, default=None) -> Column:
    """A per-model constant as a CASE expression."""
    expr = F.lit(default)
    for name in reversed(MODEL_ORDER):
        expr = F.when(model == name, F.lit(MODEL_PARAMS[name][key])).otherwise(expr)
    return expr


def trunc(x: Column) -> Column:
    """Truncate toward zero, as a double."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")


def district_factor(s: Column, base_risk: Column) -> Column:
    """trunc(s * (0.7 + base_risk * 0.6)) in doubles for a known district, else s."""
    return F.when(base_risk.isNotNull(), trunc(s * (F.lit(0.7) + base_risk * F.lit(0.6)))) \
        .otherwise(s)


def rain_floor(model: Column, rain: Column) -> Column:
    floor = F.lit(None).cast("double")
    for i in reversed(range(len(RAIN_FLOOR_EDGES))):
        value = F.lit(None).cast("double")
        for name in reversed(MODEL_ORDER):
            f = MODEL_PARAMS[name]["floors"][i]
            value = F.when(model == name, F.lit(None if f is None else float(f))
                           .cast("double")).otherwise(value)
        floor = F.when(rain > RAIN_FLOOR_EDGES[i], value).otherwise(floor)
    return floor


def calibrated_score(model: Column, p: Column, rain: Column, base_risk: Column) -> Column:
    """trunc(100 p), rain floor, district factor, rain-based minimum, cap 100 - in that order."""
    s = trunc(p * 100)
    s = F.greatest(s, rain_floor(model, rain))
    s = district_factor(s, base_risk)
    s = F.greatest(s, F.least(rain * model_param(model, "k"), model_param(model, "cap")))
    return F.least(s, F.lit(100.0))


def calibrate_score(scored: DataFrame) -> DataFrame:
    """Score each ``(model, probability, precipitation, base_risk)`` row."""
    return scored.withColumn("score", calibrated_score(
        F.col("model"), F.col("probability"), F.col("precipitation"), F.col("base_risk")))


def fallback_scores(rows: DataFrame, rain_col: str = "precipitation", failed: bool = False) -> DataFrame:
    """Rain-based score of each ``(model, rain, base_risk)`` row: raw_score, score, probability."""
    model, r = F.col("model"), F.col(rain_col)
    cap = model_param(model, "fb_failed" if failed else "fb_absent")
    s = F.least(r * model_param(model, "fb_k"), cap)
    raw = district_factor(s, F.col("base_risk"))
    return rows.withColumn("raw_score", raw) \
        .withColumn("score", F.least(F.col("raw_score"), F.lit(100.0))) \
        .withColumn("probability", F.col("score") / 100)


def with_models(df: DataFrame, models: list[str] = MODEL_ORDER) -> DataFrame:
    """One row per input row and model name (a generator, not a join)."""
    return df.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))


def weighted_ensemble(scores: DataFrame, keys: list[str]) -> DataFrame:
    """sum(score * weight) / sum(weight) per key, folded in model order; 25 with no weight."""
    weight = model_param(F.col("model"), "weight", DEFAULT_WEIGHT)
    parts = scores.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        model_rank(F.col("model")).alias("r"), F.col("model").alias("m"),
        F.col("score").alias("s"), weight.alias("w")))).alias("_parts"))
    folded = F.aggregate(
        "_parts", F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den")),
        lambda acc, x: F.struct((acc["num"] + x["s"] * x["w"]).alias("num"),
                                (acc["den"] + x["w"]).alias("den")))
    return parts.select(
        *keys,
        F.when(folded["den"] > 0, folded["num"] / folded["den"]).otherwise(F.lit(25.0))
        .alias("ensemble_score"),
        F.size("_parts").alias("models"))


def mean_ensemble(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of clamped scores, their population spread and an agreement grade."""
    clamped = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(100.0))
    agg = scores.groupBy(*keys).agg(F.avg(clamped).alias("mean_score"),
                                    F.stddev_pop(clamped).alias("score_std"))
    std = F.col("score_std")
    return agg.withColumn("agreement", F.when(std < 10, "very high").when(std < 20, "high")
                          .when(std < 30, "medium").otherwise("low"))


def model_confidence(scores: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Confidence from the model's accuracy and how extreme its score is; 85 for unknown models."""
    acc = accuracy.select(F.col("model").alias("_m"), F.col("accuracy").alias("_acc"),
                          F.lit(True).alias("_known"))
    j = scores.join(acc, scores.model == acc._m, "left")
    b = F.coalesce(F.col("_acc") * 100, F.lit(80.0))
    extreme = (F.col("score") > 80) | (F.col("score") < 20)
    conf = F.when(F.col("_known").isNull(), F.lit(85.0)) \
        .when(extreme, F.least(F.lit(95.0), b + 5)).otherwise(F.greatest(F.lit(70.0), b - 5))
    return j.withColumn("confidence", conf).drop("_m", "_acc", "_known")


def historical_score(p: Column, in_period: Column, severity: Column) -> Column:
    """Score against flood history: a floor of 90 + 10 severity inside a period, else a severity factor."""
    s = trunc(p * 100)
    factor = (F.when(severity > 0.8, 1.5).when(severity > 0.6, 1.3)
              .when(severity < 0.3, 0.8).otherwise(1.0))
    inside = F.greatest(s, trunc(F.lit(90.0) + severity * 10))
    return F.least(F.when(in_period, inside).otherwise(trunc(s * factor)), F.lit(100.0)).cast("int")


def banded(df: DataFrame, score_col: str = "ensemble_score") -> DataFrame:
    lvl = risk_level(F.col(score_col))
    return df.withColumn("risk_level", lvl).withColumn("level_name", level_name(lvl))


def district_advisories(scored: DataFrame, districts: DataFrame) -> DataFrame:
    """Each district's highest station score per day, with its risk level, action and advice.

    Scores equal to six decimals tie, and the lowest station id is named.
    """
    s = F.col("ensemble_score")
    top = scored.where(s.isNotNull()).groupBy("district_id", "obs_date").agg(
        F.min_by("station_id", F.struct(-F.round(s, 6), F.col("station_id"))).alias("station_id"), F.max(s).alias("risk_score"))
    level = risk_level(F.col("risk_score"))
    return top.join(F.broadcast(districts.select("district_id", "district_name")), "district_id").select(
        "district_id", "obs_date", "district_name", "station_id", "risk_score", level.alias("risk_level"),
        level_action(level).alias("action"), level_advice(level).alias("advice"))


def rule_scores(scen: DataFrame) -> DataFrame:
    """Four model-free scores per scenario ('additive', 'linear', 'offset', 'rain_only') with levels."""
    r, h = F.col("precipitation"), F.col("humidity")
    p3 = F.coalesce(F.col("precip_sum_3d"), F.lit(0.0))
    additive = F.least(
        F.least(r * 0.8, F.lit(60.0)) + F.least(p3 * 0.2, F.lit(20.0))
        + F.when(h > 80, 10.0).otherwise(0.0)
        + F.when(F.col("season_type") == "rainy", 10.0).otherwise(0.0), F.lit(100.0))
    linear = F.least(F.lit(100.0), r * 0.8 + (h - 50) * 0.3)
    offset = F.least(F.greatest(r * 0.5 + 50, F.lit(0.0)), F.lit(100.0))
    rain_only = F.least(r * 1.5, F.lit(80.0))
    rain_only_level = F.when(r > 50, 3).when(r > 20, 2).otherwise(1)
    rows = F.array(
        F.struct(F.lit("additive").alias("profile"), additive.alias("score"),
                 risk_level(additive).alias("level")),
        F.struct(F.lit("linear").alias("profile"), linear.alias("score"),
                 risk_level(linear).alias("level")),
        F.struct(F.lit("offset").alias("profile"), offset.alias("score"),
                 risk_level(offset).alias("level")),
        F.struct(F.lit("rain_only").alias("profile"), rain_only.alias("score"),
                 rain_only_level.alias("level")))
    return scen.select("scenario_id", F.explode(rows).alias("x")).select("scenario_id", "x.*")
