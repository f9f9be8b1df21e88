"""Rainfall reports behind the dashboards and charts.

Every report is one aggregation pass over the observations (partial
aggregation on each task, then a small final merge); spines of months,
classes or bins are generated, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.calendar import season_type


def with_rain(obs: DataFrame) -> DataFrame:
    """Observations with missing rain counted as 0."""
    return obs.withColumn("precipitation", F.coalesce("precipitation", F.lit(0.0)))


def heavy_rows(obs: DataFrame, threshold: float, time_col: str) -> DataFrame:
    """Rows whose rain reaches ``threshold`` (inclusive); NULL rain is not heavy."""
    return obs.where(F.col("precipitation") >= threshold) \
        .select("station_id", time_col, "precipitation")


def station_monthly_flood_report(train: DataFrame) -> DataFrame:
    """Per station and calendar month: days, rain total, 50 mm days and flood days."""
    return train.groupBy("station_id", "year", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("precipitation").alias("total_precip"),
        F.count_if(F.col("precipitation") >= 50).alias("heavy_days"),
        F.count_if(F.col("flood_risk") == 1).alias("flood_days"))


def _round2(c):
    return F.bround(c, 2)


def monthly_rainfall(obs: DataFrame) -> DataFrame:
    """Mean, max and total rain (2 decimals, half to even) and days per month of the year."""
    r = with_rain(obs)
    return r.groupBy(F.month("obs_date").alias("month")).agg(
        _round2(F.avg("precipitation")).alias("mean_precip"),
        _round2(F.max("precipitation")).alias("max_precip"),
        _round2(F.sum("precipitation")).alias("total_precip"),
        F.count(F.lit(1)).alias("days"))


def monthly_risk_days(spark: SparkSession, obs: DataFrame, threshold: float = 50.0) -> DataFrame:
    """All 12 months, zero-filled: days, heavy days, mean and max rain."""
    r = with_rain(obs)
    agg = r.groupBy(F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("precipitation") >= threshold).alias("heavy_days"),
        _round2(F.avg("precipitation")).alias("mean_precip"),
        _round2(F.max("precipitation")).alias("max_precip"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(agg, "month", "left").select(
        "month",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        F.coalesce("heavy_days", F.lit(0)).cast("long").alias("heavy_days"),
        F.coalesce("mean_precip", F.lit(0.0)).alias("mean_precip"),
        F.coalesce("max_precip", F.lit(0.0)).alias("max_precip"))


def rainfall_summary(obs: DataFrame, threshold: float = 50.0) -> DataFrame:
    """One row: days, heavy days, mean and max rain (1 decimal, half to even)."""
    r = with_rain(obs)
    return r.agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(F.col("precipitation") >= threshold).alias("heavy_days"),
        F.bround(F.avg("precipitation"), 1).alias("mean_precip"),
        F.bround(F.max("precipitation"), 1).alias("max_precip"))


def risk_band_counts(obs: DataFrame) -> DataFrame:
    """Days in the left-closed bands safe < 20 <= low < 40 <= medium < 70 <= high."""
    p = F.col("precipitation")
    return with_rain(obs).agg(
        F.count_if(p < 20).alias("safe_days"),
        F.count_if((p >= 20) & (p < 40)).alias("low_days"),
        F.count_if((p >= 40) & (p < 70)).alias("medium_days"),
        F.count_if(p >= 70).alias("high_days"))


# Right-closed rain classes (label, lower mm exclusive, upper mm inclusive or None).
RAIN_CLASSES = [("안전", 0.0, 10.0), ("주의", 10.0, 30.0), ("경계", 30.0, 50.0),
                ("위험", 50.0, 100.0), ("매우위험", 100.0, None)]


def rainfall_class_share(obs: DataFrame) -> DataFrame:
    """Count and share of days in five right-closed rain classes; dry days are in none."""
    p = F.col("precipitation")
    aggs = []
    for i, (_, lo, hi) in enumerate(RAIN_CLASSES):
        cond = p > lo if hi is None else (p > lo) & (p <= hi)
        aggs.append(F.count_if(cond).alias(f"c{i}"))
    counts = with_rain(obs).agg(*aggs)
    total = sum((F.col(f"c{i}") for i in range(len(RAIN_CLASSES))), F.lit(0))
    rows = F.array(*[
        F.struct(F.lit(label).alias("class_label"), F.lit(lo).alias("lower_mm"),
                 F.lit(hi).cast("double").alias("upper_mm"), F.col(f"c{i}").alias("days"),
                 F.when(total > 0, 100.0 * F.col(f"c{i}") / total).alias("share_pct"))
        for i, (label, lo, hi) in enumerate(RAIN_CLASSES)])
    classes = counts.select(F.explode(rows).alias("c")).select("c.*")
    rank = Window.orderBy(F.desc("days"), F.asc("lower_mm"))
    # Five rows: ranking them needs no partitioning.
    return classes.withColumn("rank", F.row_number().over(rank))


def rainfall_histogram(spark: SparkSession, obs: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max rain; the maximum falls in the last bin.

    The one-row min/max is joined to the readings (a single row, so the
    broadcast is bounded), values are binned in the same pass and counted;
    the bin spine is generated and left-joined so empty bins show 0.
    """
    r = with_rain(obs).select("precipitation")
    stats = r.agg(F.min("precipitation").alias("lo"), F.max("precipitation").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    v = F.col("precipitation")
    binned = r.crossJoin(F.broadcast(stats)).select(
        F.when(F.col("w") == 0, F.lit(1))
        .otherwise(F.least(F.floor((v - F.col("lo")) / F.col("w")) + 1, F.lit(bins)))
        .cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("days"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")) \
        .crossJoin(F.broadcast(stats)).where((F.col("w") > 0) | (F.col("bin") == 1))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower_mm"),
        F.when(F.col("w") == 0, F.col("lo"))
        .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("upper_mm"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"))


def ordered_series(obs: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Each station's daily series in date order with a heavy-day flag.

    ``seq`` numbers a station's rows; the window holds one row per calendar
    day of that station, so its frame is bounded by the calendar.
    """
    w = Window.partitionBy("station_id").orderBy("obs_date")
    r = with_rain(obs)
    return r.select(
        "station_id", "obs_date", F.row_number().over(w).alias("seq"), "precipitation",
        "avg_temp", (F.col("precipitation") >= threshold).cast("int").alias("is_heavy"))


def hourly_pattern(hourly: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings, mean rain and heavy readings per season and hour of day, peak hour marked."""
    agg = hourly.groupBy(
        season_type(F.month("obs_datetime")).alias("season_type"),
        F.hour("obs_datetime").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("readings"),
          F.avg("precipitation").alias("mean_precip"),
          F.count_if(F.col("precipitation") >= threshold).alias("heavy_readings"))
    # At most 2 x 24 rows, partitioned by season.
    w = Window.partitionBy("season_type").orderBy(F.desc_nulls_last("mean_precip"), "hour")
    return agg.withColumn("is_peak", F.row_number().over(w) == 1)


def collection_status(raw: DataFrame, stored: DataFrame, source: str) -> DataFrame:
    """Per station: landed rows, valid rows, distinct keys, valid time range, heavy rows.

    ``raw`` carries a ``valid`` flag per landed row; ``stored`` is the ingest
    result (one row per key) with ``obs_time`` and ``precipitation``.
    """
    threshold = 10.0 if source == "hourly" else 50.0
    landed = raw.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if("valid").alias("valid_rows"))
    kept = stored.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time"),
        F.count_if(F.col("precipitation") >= threshold).alias("heavy_rows"))
    return landed.join(kept, "station_id", "left").select(
        F.lit(source).alias("source"), "station_id", "raw_rows", "valid_rows",
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        "first_time", "last_time",
        F.coalesce("heavy_rows", F.lit(0)).cast("long").alias("heavy_rows"))
