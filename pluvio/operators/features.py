"""The labelled daily training table and the features derived from it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.calendar import calendar_columns
from pluvio.functions.rain import rain_features
from pluvio.operators.labels import label_daily

# The 13 daily measures in model order.
MEASURES_13 = ["avg_temp", "min_temp", "max_temp", "precipitation", "wind_speed", "humidity",
               "ground_temp", "new_snow", "solar_radiation", "max_gust", "evaporation",
               "dew_point", "sea_level_pressure"]
# The 22 forest features: the 13 measures, then calendar and rain features.
FEATURES_22 = MEASURES_13 + ["month", "dayofweek", "year", "day", "weekday", "is_weekend",
                             "is_rainy", "rain_hours", "max_hourly_rn"]
# The nine sequence-model measures, in window order.
SEQUENCE_9 = ["avg_temp", "min_temp", "max_temp", "precipitation", "wind_speed", "humidity",
              "ground_temp", "dew_point", "sea_level_pressure"]
# The 16 boosted-tree features.
FEATURES_16 = SEQUENCE_9 + ["month", "day", "weekday", "is_weekend", "is_rainy",
                            "rain_hours", "max_hourly_rn"]
# Measures that take the station's exact median when missing.
MEDIAN_FILLED = ["min_temp", "max_temp", "wind_speed", "ground_temp", "solar_radiation",
                 "max_gust", "evaporation", "sea_level_pressure"]
# Measures where missing means none.
ZERO_FILLED = ["precipitation", "new_snow"]

TRAINING_COLUMNS = ["station_id", "obs_date"] + MEASURES_13 + [
    "month", "dayofweek", "year", "day", "weekday", "is_weekend", "is_rainy", "rain_hours",
    "max_hourly_rn", "flood_risk"]


def station_medians(obs: DataFrame, cols: list[str] = MEDIAN_FILLED) -> DataFrame:
    """Exact median (interpolated between the two middle values), non-null and null counts per station.

    ``median`` is Spark's exact percentile; its buffer holds one count per
    distinct value of a station, which daily data bounds by the calendar.
    """
    aggs = []
    for c in cols:
        aggs += [F.median(c).alias(f"{c}__median"), F.count(c).alias(f"{c}__non_null"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    return obs.groupBy("station_id").agg(*aggs)


def impute_medians(obs: DataFrame, cols: list[str] = MEDIAN_FILLED) -> DataFrame:
    """Fill missing values of ``cols`` with the station's exact median."""
    med = station_medians(obs, cols).select(
        F.col("station_id").alias("_sid"), *[F.col(f"{c}__median") for c in cols])
    joined = obs.join(med, obs.station_id == med._sid, "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"{c}__median")).alias(c) if c in cols else F.col(c)
          for c in obs.columns])


def median_fill_report(obs: DataFrame, cols: list[str] = MEDIAN_FILLED) -> DataFrame:
    """Per station and measure: non-null count, exact median and rows the median fills."""
    med = station_medians(obs, cols)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"{c}__non_null").alias("non_null"),
                 F.col(f"{c}__median").alias("median"),
                 F.when(F.col(f"{c}__median").isNotNull(), F.col(f"{c}__nulls"))
                 .otherwise(F.lit(0)).cast("long").alias("filled_rows"))
        for c in cols]))
    return med.select("station_id", stacked.alias("m")).select("station_id", "m.*")


def training_table(obs: DataFrame, periods: DataFrame) -> DataFrame:
    """Stored daily observations to the labelled 22-feature table (one row per input row)."""
    filled = impute_medians(obs.na.fill(0.0, subset=ZERO_FILLED))
    labelled = label_daily(filled, periods)
    cal = calendar_columns("obs_date")
    rain = rain_features(F.col("precipitation"), "train")
    return labelled.select(
        "station_id", "obs_date", *MEASURES_13,
        *[cal[c].alias(c) for c in ["month", "dayofweek", "year", "day", "weekday", "is_weekend"]],
        *[rain[c].alias(c) for c in ["is_rainy", "rain_hours", "max_hourly_rn"]],
        "flood_risk")


def trailing_features(train: DataFrame) -> DataFrame:
    """3-day rain sum and temperature mean (calendar days d-2..d) and year-to-date rain.

    Windows are per station over its days, so one station's frame holds at
    most one row per calendar day.
    """
    day = F.unix_date("obs_date")
    w3 = Window.partitionBy("station_id").orderBy(day).rangeBetween(-2, 0)
    wy = (Window.partitionBy("station_id", F.year("obs_date")).orderBy(day)
          .rangeBetween(Window.unboundedPreceding, 0))
    return train.select(
        "station_id", "obs_date",
        F.sum("precipitation").over(w3).alias("precip_sum_3d"),
        F.avg("avg_temp").over(w3).alias("temp_mean_3d"),
        F.sum("precipitation").over(wy).alias("precip_cum_year"))


DEFAULT_PAIRS = {"rain_x_humidity": ("precipitation", "humidity"),
                 "temp_x_humidity": ("avg_temp", "humidity")}


def cyclic_features(train: DataFrame, pairs: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Sine and cosine of month (period 12) and day (period 31), and products of column pairs."""
    pairs = DEFAULT_PAIRS if pairs is None else pairs
    two_pi = 2 * math.pi
    return train.select(
        "station_id", "obs_date",
        F.sin(two_pi * F.col("month") / 12).alias("month_sin"),
        F.cos(two_pi * F.col("month") / 12).alias("month_cos"),
        F.sin(two_pi * F.col("day") / 31).alias("day_sin"),
        F.cos(two_pi * F.col("day") / 31).alias("day_cos"),
        *[(F.col(a) * F.col(b)).alias(name) for name, (a, b) in pairs.items()])


def correlation_matrix(train: DataFrame, cols: list[str] = SEQUENCE_9) -> DataFrame:
    """Pairwise Pearson correlation over rows where both columns are present, as long rows.

    All pairs are computed in one aggregation pass; a column constant over
    the pair's rows gives NULL instead of an error.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            tag = f"{a}__{b}"
            aggs += [F.count_if(both).alias(f"n__{tag}"),
                     F.covar_pop(xa, xb).alias(f"c__{tag}"),
                     F.var_pop(xa).alias(f"va__{tag}"), F.var_pop(xb).alias(f"vb__{tag}")]
            pairs.append((a, b, tag))
    stats = train.agg(*aggs)
    rows = []
    for a, b, tag in pairs:
        n, cov = F.col(f"n__{tag}"), F.col(f"c__{tag}")
        va, vb = F.col(f"va__{tag}"), F.col(f"vb__{tag}")
        corr = F.when((n >= 2) & (va > 0) & (vb > 0), cov / F.sqrt(va * vb))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             n.cast("long").alias("n"), corr.alias("corr")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
