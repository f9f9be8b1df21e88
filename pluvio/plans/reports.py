"""Dashboard and chart report jobs over the stored observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.parsing import parse_daily_tm, parse_hourly_tm
from pluvio.operators import reports as rep
from pluvio.plans import sql
from pluvio.plans.evaluation import COMPARE_MODELS_SQL
from pluvio.operators.metrics import compare_models, latest_scores, model_rank
from pluvio.operators.observations import HOURLY_KEY, DAILY_KEY
from pluvio.plans.common import as_ntz, stored_daily, stored_hourly, table


def monthly_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain statistics by month of the year, years and stations pooled."""
    return rep.monthly_rainfall(stored_daily(spark, tables_dir))


def monthly_risk_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 mm days, mean and max rain for each of the 12 months."""
    return rep.monthly_risk_days(spark, stored_daily(spark, tables_dir))


def rainfall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: days, 50 mm days, mean and max rain."""
    return rep.rainfall_summary(stored_daily(spark, tables_dir))


def risk_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days in the four rain risk bands."""
    return rep.risk_band_counts(stored_daily(spark, tables_dir))


def rainfall_class_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of rainy days in five right-closed classes."""
    return rep.rainfall_class_share(stored_daily(spark, tables_dir))


def rainfall_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width 50-bin histogram of daily rain."""
    return rep.rainfall_histogram(spark, stored_daily(spark, tables_dir))


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's daily rain and temperature in time order, heavy days flagged."""
    return rep.ordered_series(stored_daily(spark, tables_dir))


def hourly_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain by hour of day within each season, peak hour marked."""
    return rep.hourly_pattern(stored_hourly(spark, tables_dir))


def collection_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of the hourly and daily collections per station."""
    hourly_raw = table(spark, tables_dir, "hourly_readings").select(
        "station_id", parse_hourly_tm(F.col("tm")).isNotNull().alias("valid"))
    daily_raw = table(spark, tables_dir, "daily_readings").select(
        "station_id", parse_daily_tm(F.col("tm")).isNotNull().alias("valid"))
    hourly = stored_hourly(spark, tables_dir).select(
        *HOURLY_KEY, F.col("obs_datetime").alias("obs_time"), "precipitation")
    daily = stored_daily(spark, tables_dir).select(
        *DAILY_KEY, as_ntz("obs_date").alias("obs_time"), "precipitation")
    return rep.collection_status(hourly_raw, hourly, "hourly").unionByName(
        rep.collection_status(daily_raw, daily, "daily"))



def dashboard_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rainfall summary, risk bands and the best model by positive-class F1."""
    obs = stored_daily(spark, tables_dir)
    metrics = compare_models(latest_scores(table(spark, tables_dir, "model_scores")))
    # One row per model: ordering it is a small top-1.
    best = metrics.select("model", F.coalesce("f1_score", F.lit(0.0)).alias("f1")) \
        .orderBy(F.desc("f1"), model_rank(F.col("model")), "model").limit(1) \
        .select(F.col("model").alias("best_model"), F.col("f1").alias("best_f1"))
    one = rep.rainfall_summary(obs).crossJoin(rep.risk_band_counts(obs))
    return one.join(best, F.lit(True), "left")


# ---- reference SQL (DuckDB) -------------------------------------------------

_RAIN = f"SELECT *, coalesce(precipitation, 0) AS p FROM ({sql.STORED_DAILY_SQL})"

MONTHLY_RAINFALL_SQL = f"""
SELECT CAST(month(obs_date) AS INTEGER) AS month, round_even(avg(p), 2) AS mean_precip,
       round_even(max(p), 2) AS max_precip, round_even(sum(p), 2) AS total_precip, count(*) AS days
FROM ({_RAIN}) GROUP BY 1"""

MONTHLY_RISK_DAYS_SQL = f"""
WITH m AS (SELECT CAST(month(obs_date) AS INTEGER) AS month, count(*) AS days,
                  count(*) FILTER (WHERE p >= 50) AS heavy_days, round_even(avg(p), 2) AS mean_precip,
                  round_even(max(p), 2) AS max_precip FROM ({_RAIN}) GROUP BY 1)
SELECT CAST(g.month AS INTEGER) AS month, coalesce(days, 0) AS days, coalesce(heavy_days, 0) AS heavy_days,
       coalesce(mean_precip, 0.0) AS mean_precip, coalesce(max_precip, 0.0) AS max_precip
FROM range(1, 13) g(month) LEFT JOIN m ON m.month = g.month"""

RAINFALL_SUMMARY_SQL = f"""
SELECT count(*) AS total_days, count(*) FILTER (WHERE p >= 50) AS heavy_days,
       round_even(avg(p), 1) AS mean_precip, round_even(max(p), 1) AS max_precip FROM ({_RAIN})"""

RISK_BAND_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE p < 20) AS safe_days, count(*) FILTER (WHERE p >= 20 AND p < 40) AS low_days,
       count(*) FILTER (WHERE p >= 40 AND p < 70) AS medium_days, count(*) FILTER (WHERE p >= 70) AS high_days
FROM ({_RAIN})"""

RAINFALL_CLASS_SHARE_SQL = f"""
WITH c AS (SELECT * FROM (VALUES ('안전', 0.0, 10.0), ('주의', 10.0, 30.0), ('경계', 30.0, 50.0),
                                 ('위험', 50.0, 100.0), ('매우위험', 100.0, NULL)) v(class_label, lower_mm, upper_mm)),
k AS (SELECT c.class_label, c.lower_mm, CAST(c.upper_mm AS DOUBLE) AS upper_mm,
             (SELECT count(*) FROM ({_RAIN}) r WHERE r.p > c.lower_mm
                AND (c.upper_mm IS NULL OR r.p <= c.upper_mm)) AS days FROM c)
SELECT class_label, lower_mm, upper_mm, days,
       CASE WHEN sum(days) OVER () > 0 THEN 100.0 * days / sum(days) OVER () END AS share_pct,
       CAST(row_number() OVER (ORDER BY days DESC, lower_mm) AS INTEGER) AS rank FROM k"""

RAINFALL_HISTOGRAM_SQL = f"""
WITH r AS ({_RAIN}), s AS (SELECT min(p) AS m, max(p) AS mx, (max(p) - min(p)) / 50 AS w FROM r),
b AS (SELECT CAST(CASE WHEN s.w = 0 THEN 1 ELSE least(floor((r.p - s.m) / s.w) + 1, 50) END AS INTEGER) AS bin,
             count(*) AS days FROM r, s GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i), s WHERE s.w > 0 OR i = 1)
SELECT g.bin, s.m + (g.bin - 1) * s.w AS lower_mm,
       CASE WHEN s.w = 0 THEN s.m ELSE s.m + g.bin * s.w END AS upper_mm, coalesce(b.days, 0) AS days
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin"""

ORDERED_SERIES_SQL = f"""
SELECT station_id, obs_date, CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS seq,
       p AS precipitation, avg_temp, CAST(p >= 50 AS INTEGER) AS is_heavy FROM ({_RAIN})"""

HOURLY_PATTERN_SQL = f"""
WITH a AS (SELECT CASE WHEN month(obs_datetime) BETWEEN 5 AND 9 THEN 'rainy' ELSE 'dry' END AS season_type,
                  CAST(hour(obs_datetime) AS INTEGER) AS hour, count(*) AS readings,
                  avg(precipitation) AS mean_precip,
                  count(*) FILTER (WHERE precipitation >= 10) AS heavy_readings
           FROM ({sql.STORED_HOURLY_SQL}) GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY season_type ORDER BY mean_precip DESC NULLS LAST, hour) = 1 AS is_peak
FROM a"""

COLLECTION_STATUS_SQL = f"""
WITH hr AS (SELECT station_id, count(*) AS raw_rows, count(*) FILTER (WHERE {sql.HOURLY_TIME} IS NOT NULL) AS valid_rows
            FROM hourly_readings GROUP BY 1),
hs AS (SELECT station_id, count(*) AS distinct_keys, min(obs_datetime) AS first_time, max(obs_datetime) AS last_time,
              count(*) FILTER (WHERE precipitation >= 10) AS heavy_rows FROM ({sql.STORED_HOURLY_SQL}) GROUP BY 1),
dr AS (SELECT station_id, count(*) AS raw_rows, count(*) FILTER (WHERE {sql.DAILY_DATE} IS NOT NULL) AS valid_rows
       FROM daily_readings GROUP BY 1),
ds AS (SELECT station_id, count(*) AS distinct_keys, CAST(min(obs_date) AS TIMESTAMP) AS first_time,
              CAST(max(obs_date) AS TIMESTAMP) AS last_time,
              count(*) FILTER (WHERE precipitation >= 50) AS heavy_rows FROM ({sql.STORED_DAILY_SQL}) GROUP BY 1)
SELECT 'hourly' AS source, hr.station_id, raw_rows, valid_rows, coalesce(distinct_keys, 0) AS distinct_keys,
       first_time, last_time, coalesce(heavy_rows, 0) AS heavy_rows FROM hr LEFT JOIN hs USING (station_id)
UNION ALL
SELECT 'daily', dr.station_id, raw_rows, valid_rows, coalesce(distinct_keys, 0), first_time, last_time,
       coalesce(heavy_rows, 0) FROM dr LEFT JOIN ds USING (station_id)"""

_MODEL_RANK = ("CASE model WHEN 'random_forest' THEN 0 WHEN 'xgboost' THEN 1 WHEN 'lstm_cnn' THEN 2 "
               "WHEN 'transformer' THEN 3 ELSE 4 END")


def _dashboard_sql() -> str:
    return f"""
WITH s AS ({RAINFALL_SUMMARY_SQL}), b AS ({RISK_BAND_COUNTS_SQL}),
m AS (SELECT model AS best_model, coalesce(f1_score, 0.0) AS best_f1 FROM ({COMPARE_MODELS_SQL})
      ORDER BY best_f1 DESC, {_MODEL_RANK.replace('model', 'best_model', 1)}, best_model LIMIT 1)
SELECT s.*, b.*, m.best_model, m.best_f1 FROM s CROSS JOIN b LEFT JOIN m ON TRUE"""


DASHBOARD_STATS_SQL = _dashboard_sql()
