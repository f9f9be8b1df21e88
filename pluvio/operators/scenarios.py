"""Risk requests ("scenarios"): validation, district matching and what-if weather.

A scenario carries a few readings (rain, humidity, temperature), a season,
an optional district text and an optional target date.  Districts are a
fixed 25-row reference table, so matching is a broadcast equi-join on the
normalised district name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.calendar import calendar_columns
from pluvio.functions.parsing import is_blank
from pluvio.functions.rain import probability_band, rain_features
from pluvio.functions.text import nfc_trimmed
from pluvio.operators.scoring import MODEL_PARAMS, model_param

READING_RANGES = [("precipitation", 0.0, 1000.0), ("humidity", 0.0, 100.0),
                  ("avg_temp", -50.0, 60.0)]


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def validate_inputs(scen: DataFrame) -> DataFrame:
    """Add ``faults`` (ordered, each at most once) and ``valid``."""
    faults = [F.when(_missing(c), F.lit(f"{c}_missing")) for c, _, _ in READING_RANGES]
    faults.append(F.when(is_blank(F.col("season_type")), F.lit("season_type_missing")))
    faults += [F.when(~_missing(c) & ~F.col(c).between(lo, hi), F.lit(f"{c}_range"))
               for c, lo, hi in READING_RANGES]
    arr = F.array_compact(F.array(*faults))
    return scen.withColumn("faults", arr).withColumn("valid", F.size(arr) == 0)


def match_district(scen: DataFrame, districts: DataFrame) -> DataFrame:
    """Attach the district whose name equals the trimmed, NFC-normalised district text.

    Unknown, blank or NULL districts keep NULL district columns.
    """
    d = districts.select(
        F.col("district_name").alias("_dname"), "district_id", "base_risk", "flood_severity",
        "precipitation_multiplier", "location_factor")
    keyed = scen.withColumn("_dkey", nfc_trimmed(F.col("district")))
    return keyed.join(F.broadcast(d), keyed._dkey == d._dname, "left").drop("_dkey", "_dname")


def adjust_for_district(matched: DataFrame) -> DataFrame:
    """Rain x multiplier and humidity + (base_risk - 0.5) x 10 for known districts."""
    known = F.col("district_id").isNotNull()
    return matched.select(
        "scenario_id", "district_id",
        F.when(known, F.col("precipitation") * F.col("precipitation_multiplier"))
        .otherwise(F.col("precipitation")).alias("adj_precipitation"),
        F.when(known, F.col("humidity") + (F.col("base_risk") - 0.5) * 10)
        .otherwise(F.col("humidity")).alias("adj_humidity"),
        F.coalesce("base_risk", F.lit(0.5)).alias("base_risk"),
        F.coalesce("location_factor", F.lit(1.0)).alias("location_factor"))


# Fixed readings a scenario does not carry, per widening profile:
# (min offset, max offset, dew point offset), then constants shared by all.
PROFILE_OFFSETS = {"serve": (-2.0, 3.0, -5.0), "regime": (-5.0, 7.0, -10.0),
                   "seasonal": (-5.0, 7.0, -10.0)}
SERVE_WIND, SERVE_PRESSURE = 10.0, 1013.25
FIXED_READINGS = {"new_snow": 0.0, "solar_radiation": 100.0, "max_gust": 12.0, "evaporation": 1.0}

FEATURE_COLUMNS_22 = ["avg_temp", "min_temp", "max_temp", "precipitation", "wind_speed",
                      "humidity", "ground_temp", "new_snow", "solar_radiation", "max_gust",
                      "evaporation", "dew_point", "sea_level_pressure", "month", "dayofweek",
                      "year", "day", "weekday", "is_weekend", "is_rainy", "rain_hours",
                      "max_hourly_rn"]


def expand_scenario(scen: DataFrame, profile: str = "serve", temp: str = "avg_temp",
                    rain: str = "precipitation", humidity: str = "humidity",
                    wind: Column | None = None, pressure: Column | None = None,
                    date_col: str = "target_date") -> DataFrame:
    """Widen readings and a date into the 22 model features; no noise, no clock."""
    lo, hi, dew = PROFILE_OFFSETS[profile]
    t, r = F.col(temp), F.col(rain)
    wind = F.lit(SERVE_WIND) if wind is None else wind
    pressure = F.lit(SERVE_PRESSURE) if pressure is None else pressure
    cal = calendar_columns(date_col)
    rf = rain_features(r, profile)
    return scen.select(
        "scenario_id",
        t.alias("avg_temp"), (t + lo).alias("min_temp"), (t + hi).alias("max_temp"),
        r.alias("precipitation"), wind.cast("double").alias("wind_speed"),
        F.col(humidity).alias("humidity"), t.alias("ground_temp"),
        *[F.lit(v).alias(k) for k, v in FIXED_READINGS.items()],
        (t + dew).alias("dew_point"), pressure.cast("double").alias("sea_level_pressure"),
        *[cal[c].alias(c) for c in ["month", "dayofweek", "year", "day", "weekday", "is_weekend"]],
        *[rf[c].alias(c) for c in ["is_rainy", "rain_hours", "max_hourly_rn"]],
    ).select("scenario_id", *FEATURE_COLUMNS_22)


def rain_feature_profiles(scen: DataFrame) -> DataFrame:
    """The three rain features under each of the four profiles, as four rows per scenario."""
    r = F.col("precipitation")
    rows = []
    for profile in ("train", "serve", "regime", "seasonal"):
        f = rain_features(r, profile)
        rows.append(F.struct(F.lit(profile).alias("profile"), f["is_rainy"].alias("is_rainy"),
                             f["rain_hours"].alias("rain_hours"),
                             f["max_hourly_rn"].alias("max_hourly_rn")))
    return scen.select("scenario_id", F.explode(F.array(*rows)).alias("x")) \
        .select("scenario_id", "x.*")


# Seasonal fallback weather: (temperature, rain, humidity, wind, pressure).
SEASONS = {"spring": (15.0, 80.0, 65.0, 2.5, 1012.0), "summer": (28.0, 150.0, 80.0, 2.5, 1012.0),
           "autumn": (18.0, 100.0, 70.0, 2.5, 1012.0), "winter": (2.0, 20.0, 60.0, 2.5, 1012.0)}


def season_of(month: Column) -> Column:
    return (F.when(month.isNull(), None).when(month.between(3, 5), "spring")
            .when(month.between(6, 8), "summer").when(month.between(9, 11), "autumn")
            .otherwise("winter"))


def _season_value(season: Column, i: int) -> Column:
    v = F.lit(None).cast("double")
    for name, values in SEASONS.items():
        v = F.when(season == name, F.lit(values[i])).otherwise(v)
    return v


def seasonal_defaults(scen: DataFrame) -> DataFrame:
    """Missing readings take the season's fallback weather; pressure is the season's."""
    season = season_of(F.month("target_date"))
    s = scen.withColumn("season", season)

    def fill(c, i):
        return F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c)), _season_value(F.col("season"), i))

    return s.select("scenario_id", "season", fill("avg_temp", 0).alias("avg_temp"),
                    fill("precipitation", 1).alias("precipitation"),
                    fill("humidity", 2).alias("humidity"), fill("wind_speed", 3).alias("wind_speed"),
                    _season_value(F.col("season"), 4).alias("pressure"))


# Weather regimes: (temperature, rain, humidity, wind, pressure, multiplier).
REGIMES = {"pre_flood": (27.8, 45.2, 73.5, 2.4, 1012.8, 0.8),
           "flood": (25.7, 237.8, 89.3, 4.2, 1005.6, 2.5),
           "baseline": (14.2, 8.5, 68.7, 2.1, 1013.2, 0.5)}
# Share of the flood regime in the summer blend (temperature, rain, humidity, wind, pressure),
# the rest taken from the baseline, and the blend's multiplier.
BLEND_SHARES = (0.7, 0.6, 0.7, 0.6, 0.5)
BLEND_MULTIPLIER = 1.8
PRE_FLOOD_LAST_DAY = "2022-08-17"
REGIME_FIELDS = ["avg_temp", "precipitation", "humidity", "wind_speed", "pressure"]


def regime_of(d: Column) -> Column:
    return (F.when(d.isNull(), None)
            .when(d <= F.lit(PRE_FLOOD_LAST_DAY).cast("date"), "pre_flood")
            .when(F.year(d) == 2022, "flood")
            .when(F.month(d).between(6, 8), "blend").otherwise("baseline"))


def _regime_value(regime: Column, i: int) -> Column:
    if i < len(BLEND_SHARES):
        share = BLEND_SHARES[i]
        blend = share * REGIMES["flood"][i] + (1 - share) * REGIMES["baseline"][i]
    else:
        blend = BLEND_MULTIPLIER
    v = F.when(regime == "blend", F.lit(blend))
    for name, values in REGIMES.items():
        v = v.when(regime == name, F.lit(values[i]))
    return v


def regime_weather(matched: DataFrame) -> DataFrame:
    """Regime weather for the target date and the base probability min(0.9, severity x multiplier x 0.6)."""
    dated = matched.where(F.col("target_date").isNotNull()) \
        .withColumn("regime", regime_of(F.col("target_date")))
    severity = F.coalesce(F.col("flood_severity"), F.lit(0.5))
    mult = _regime_value(F.col("regime"), 5)
    return dated.select(
        "scenario_id", "regime",
        *[_regime_value(F.col("regime"), i).alias(c) for i, c in enumerate(REGIME_FIELDS)],
        mult.alias("multiplier"),
        F.least(F.lit(0.9), severity * mult * 0.6).alias("base_probability"))


def similarity(t: Column, r: Column, h: Column, severity: Column, weight: Column) -> Column:
    """Closeness to the flood regime, weighted by severity and day weight, clamped to 0..1."""
    ft, fr, fh = REGIMES["flood"][0], REGIMES["flood"][1], REGIMES["flood"][2]
    raw = (0.3 * (1 - F.abs(t - ft) / 20) + 0.5 * (1 - F.abs(r - fr) / 300)
           + 0.2 * (1 - F.abs(h - fh) / 50)) * severity * weight
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))


def flood_similarity(matched: DataFrame, day_weight: float = 1.0) -> DataFrame:
    severity = F.coalesce(F.col("flood_severity"), F.lit(0.5))
    return matched.select("scenario_id", similarity(
        F.col("avg_temp"), F.col("precipitation"), F.col("humidity"), severity,
        F.lit(day_weight)).alias("similarity"))


ABSENT_MODEL_PROBABILITY = 0.4


def similarity_adjusted(model: Column, p: Column, sim: Column, base: Column,
                        absent: Column | None = None) -> Column:
    """min(1, p (1 + similarity x gain)); boosted-model extreme rules; clamp to 0.05..0.95."""
    adj = F.least(F.lit(1.0), p * (1 + sim * model_param(model, "gain")))
    boosted = model == "xgboost"
    adj = (F.when(boosted & (adj > 0.95), F.least(F.lit(0.85), base * 2))
           .when(boosted & (adj < 0.05), F.greatest(F.lit(0.15), base / 2)).otherwise(adj))
    adj = F.least(F.greatest(adj, F.lit(0.05)), F.lit(0.95))
    absent = F.lit(ABSENT_MODEL_PROBABILITY) if absent is None else absent
    return F.when(p.isNull(), absent).otherwise(adj)


def latest_request_scores(scores: DataFrame) -> DataFrame:
    """Each model's last probability for every request and day; ties in time go to the highest ``score_id``.

    It is NULL where the model failed the last time.
    """
    last = F.max_by("probability", F.struct("scored_at", "score_id"))
    return scores.groupBy("scenario_id", "model", "day_offset").agg(last.alias("model_probability"))


def week_outlook(matched: DataFrame, scores: DataFrame, horizon: DataFrame) -> DataFrame:
    """What-if days per dated request and model, with adjusted probabilities and bands.

    ``horizon`` says how each day differs from the request: ``day_offset``,
    ``temp_shift``, ``rain_factor``, ``humidity_shift``, ``similarity_weight``,
    ``base_probability`` and a ``<model>_factor`` for each model.  It has a row
    a day, so it is broadcast.  ``scores`` are those of
    ``latest_request_scores``; a model without one takes the day's base
    probability.
    """
    factors = F.create_map(*[x for m in MODEL_PARAMS for x in (F.lit(m), F.col(f"{m}_factor"))])
    days = matched.where(F.col("target_date").isNotNull()).crossJoin(F.broadcast(horizon.withColumn("factors", factors)))
    humidity = F.least(F.greatest(F.col("humidity") + F.col("humidity_shift"), F.lit(0.0)), F.lit(100.0))
    shifted = days.select(
        "scenario_id", "day_offset", F.date_add("target_date", F.col("day_offset")).alias("outlook_date"),
        (F.col("avg_temp") + F.col("temp_shift")).alias("avg_temp"), (F.col("precipitation") * F.col("rain_factor")).alias("precipitation"),
        humidity.alias("humidity"), F.coalesce(F.col("flood_severity"), F.lit(0.5)).alias("severity"),
        "similarity_weight", "base_probability", "factors")
    rf = rain_features(F.col("precipitation"), "regime")
    close = similarity(F.col("avg_temp"), F.col("precipitation"), F.col("humidity"), F.col("severity"), F.col("similarity_weight"))
    per_model = shifted.select("*", *[rf[c].alias(c) for c in ["is_rainy", "rain_hours", "max_hourly_rn"]], close.alias("similarity"),
                               F.explode("factors").alias("model", "factor"))
    scored = per_model.join(scores, ["scenario_id", "model", "day_offset"], "left")
    adjusted = similarity_adjusted(F.col("model"), F.when(F.col("model_probability").isNotNull(), F.least(F.col("model_probability") * F.col("factor"), F.lit(1.0))),
                                   F.col("similarity"), F.col("base_probability"), absent=F.col("base_probability"))
    return scored.select(
        "scenario_id", "day_offset", "outlook_date", "model", "avg_temp", "precipitation", "humidity", "is_rainy", "rain_hours",
        "max_hourly_rn", "similarity", "model_probability", adjusted.alias("adjusted_probability"), probability_band(adjusted).alias("band"))


# Ordinal of each probability band, 1 (low) to 4 (very high).
BAND_ORDINALS = {"low": 1, "medium": 2, "high": 3, "very high": 4}


def outlook_matrix(outlook: DataFrame) -> DataFrame:
    """Per request and outlook date: mean similarity over models and each model's band ordinal."""
    ordinal = F.lit(None).cast("int")
    for band, o in BAND_ORDINALS.items():
        ordinal = F.when(F.col("band") == band, F.lit(o)).otherwise(ordinal)
    return outlook.groupBy("scenario_id", "outlook_date").agg(
        F.avg("similarity").alias("mean_similarity"),
        *[F.max(F.when(F.col("model") == m, ordinal)).alias(m) for m in MODEL_PARAMS])
