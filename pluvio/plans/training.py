"""Jobs building the labelled training table and the features derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from pluvio.operators import features as feat
from pluvio.plans import ingest as ingest_sql
from pluvio.plans import sql
from pluvio.operators import labels
from pluvio.operators import reports as rep
from pluvio.operators.observations import (
    combine_by_priority, first_arrival_raw, normalize_daily as normalize_daily_rows,
    rollup_hourly_to_daily as rollup_rows,
)
from pluvio.plans.common import stored_daily, stored_hourly, table, training_rows
from pluvio.session import new_run_dir
from pluvio.sources.stores import write_table


def build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled 22-feature training table, partitioned by year, and return it."""
    path = f"{new_run_dir(spark, 'training_table')}/training_table"
    write_table(training_rows(spark, tables_dir), path, partition_by=["year"])
    return spark.read.parquet(path).select(*feat.TRAINING_COLUMNS)


def station_monthly_flood_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: rain total, 50 mm days and labelled flood days."""
    return rep.station_monthly_flood_report(training_rows(spark, tables_dir))


def label_hourly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly store labelled with the flood periods, and return it."""
    hourly = stored_hourly(spark, tables_dir)
    labelled = labels.label_hourly(hourly, table(spark, tables_dir, "flood_periods")).select(
        "station_id", "obs_datetime", "temperature", "precipitation", "wind_speed",
        "wind_direction", "humidity", "pressure", "sea_level_pressure", "dew_point",
        "vapour_pressure", "flood_risk", "year")
    path = f"{new_run_dir(spark, 'labelled_hourly')}/labelled_hourly"
    write_table(labelled, path, partition_by=["year"])
    return spark.read.parquet(path).drop("year")


def match_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored daily reading with the first flood period containing its date."""
    obs = stored_daily(spark, tables_dir).select("station_id", "obs_date")
    return labels.match_period(obs, table(spark, tables_dir, "flood_periods"))


def heavy_rain_days(spark: SparkSession, tables_dir: str, threshold: float = 50.0) -> DataFrame:
    """Stored station-days with at least ``threshold`` mm of rain."""
    return rep.heavy_rows(stored_daily(spark, tables_dir), threshold, "obs_date")


def heavy_rain_hours(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Stored station-times with at least ``threshold`` mm of rain."""
    return rep.heavy_rows(stored_hourly(spark, tables_dir), threshold, "obs_datetime")


def rollup_hourly_to_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly readings rolled up to one row per station and day."""
    kept = first_arrival_raw(table(spark, tables_dir, "hourly_readings"), "hourly")
    return rollup_rows(kept)


def combined_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True daily rows where present, else the hourly rollup, per station-day."""
    daily = normalize_daily_rows(table(spark, tables_dir, "daily_readings"),
                                 table(spark, tables_dir, "flood_events"))
    return combine_by_priority(daily, rollup_hourly_to_daily(spark, tables_dir))


def build_combined_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the combined daily table, replacing any previous one, and return it."""
    path = f"{new_run_dir(spark, 'combined_daily')}/combined_daily"
    write_table(combined_daily(spark, tables_dir), path)
    return spark.read.parquet(path)


def trailing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-day rain and temperature and year-to-date rain per station-day."""
    return feat.trailing_features(training_rows(spark, tables_dir))


def impute_daily_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-station medians of eight measures and how many rows each fills."""
    return feat.median_fill_report(stored_daily(spark, tables_dir))


def cyclic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine / cosine of month and day, and rain x humidity, temperature x humidity."""
    return feat.cyclic_features(training_rows(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the nine daily measures as 36 long rows."""
    return feat.correlation_matrix(training_rows(spark, tables_dir))





# ---- reference SQL (DuckDB) -------------------------------------------------

STATION_MONTHLY_FLOOD_REPORT_SQL = f"""
SELECT station_id, year, month, count(*) AS days, sum(precipitation) AS total_precip,
       count(*) FILTER (WHERE precipitation >= 50) AS heavy_days,
       count(*) FILTER (WHERE flood_risk = 1) AS flood_days
FROM ({sql.TRAINING_TABLE_SQL}) GROUP BY station_id, year, month"""

BUILD_TRAINING_TABLE_SQL = sql.TRAINING_TABLE_SQL

MATCH_PERIOD_SQL = f"""
WITH stored AS ({sql.STORED_DAILY_SQL}),
days AS (SELECT CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
                INTERVAL 1 DAY)) AS DATE) AS d, period_id, start_date, end_date FROM flood_periods),
first AS (SELECT d, arg_min(period_id, period_id) AS period_id,
                 arg_min(strftime(start_date, '%Y-%m-%d') || ' ~ ' || strftime(end_date, '%Y-%m-%d'),
                         period_id) AS matched_period FROM days GROUP BY d)
SELECT s.station_id, s.obs_date, CAST(f.period_id IS NOT NULL AS INTEGER) AS is_historical_flood,
       f.period_id, f.matched_period
FROM stored s LEFT JOIN first f ON s.obs_date = f.d"""

HEAVY_RAIN_DAYS_SQL = f"""
SELECT station_id, obs_date, precipitation FROM ({sql.STORED_DAILY_SQL}) WHERE precipitation >= 50"""

HEAVY_RAIN_HOURS_SQL = f"""
SELECT station_id, obs_datetime, precipitation FROM ({sql.STORED_HOURLY_SQL}) WHERE precipitation >= 10"""

_IMPUTED = ["min_temp", "max_temp", "wind_speed", "ground_temp", "solar_radiation", "max_gust",
            "evaporation", "sea_level_pressure"]

IMPUTE_DAILY_MEDIANS_SQL = "WITH stored AS (" + sql.STORED_DAILY_SQL + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT station_id, '{c}' AS measure, count({c}) AS non_null, median({c}) AS median,
       CASE WHEN median({c}) IS NULL THEN 0 ELSE count(*) - count({c}) END AS filled_rows
FROM stored GROUP BY station_id""" for c in _IMPUTED)

TRAILING_FEATURES_SQL = f"""
SELECT station_id, obs_date,
  sum(precipitation) OVER (PARTITION BY station_id ORDER BY obs_date
      RANGE BETWEEN INTERVAL 2 DAYS PRECEDING AND CURRENT ROW) AS precip_sum_3d,
  avg(avg_temp) OVER (PARTITION BY station_id ORDER BY obs_date
      RANGE BETWEEN INTERVAL 2 DAYS PRECEDING AND CURRENT ROW) AS temp_mean_3d,
  sum(precipitation) OVER (PARTITION BY station_id, year ORDER BY obs_date
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS precip_cum_year
FROM ({sql.TRAINING_TABLE_SQL})"""

CYCLIC_FEATURES_SQL = f"""
SELECT station_id, obs_date, sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(2 * pi() * day / 31) AS day_sin, cos(2 * pi() * day / 31) AS day_cos,
       precipitation * humidity AS rain_x_humidity, avg_temp * humidity AS temp_x_humidity
FROM ({sql.TRAINING_TABLE_SQL})"""

_NORMALISED_HOURLY_ROWS = f"""
SELECT h.*, {sql.HOURLY_TIME} AS obs_datetime FROM hourly_readings h
WHERE {sql.HOURLY_TIME} IS NOT NULL AND NOT ({" OR ".join(sql.unparseable(c) for c, _ in sql.HOURLY_CODES)})"""

ROLLUP_HOURLY_TO_DAILY_SQL = f"""
WITH first AS (SELECT h.*, {sql.HOURLY_TIME} AS obs_datetime FROM hourly_readings h
               WHERE {sql.HOURLY_TIME} IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY station_id, obs_datetime ORDER BY ingest_seq) = 1),
n AS (SELECT station_id, CAST(obs_datetime AS DATE) AS obs_date,
             coalesce({sql.measure('ta')}, 0) AS temperature, coalesce({sql.measure('rn')}, 0) AS rain,
             coalesce({sql.measure('hm')}, 60) AS humidity, coalesce({sql.measure('ws')}, 0) AS wind,
             coalesce({sql.measure('pa')}, 1013) AS pressure
      FROM first WHERE NOT ({" OR ".join(sql.unparseable(c) for c, _ in sql.HOURLY_CODES)}))
SELECT station_id, obs_date, avg(temperature) AS avg_temp, avg(temperature) - 5 AS min_temp,
       avg(temperature) + 5 AS max_temp, sum(rain) AS precipitation, avg(humidity) AS humidity,
       avg(wind) AS wind_speed, avg(pressure) AS pressure, 8.0 AS sunshine_hours,
       CAST(max(rain) >= 10 AS INTEGER) AS is_flood_risk, min(temperature) AS observed_min_temp,
       max(temperature) AS observed_max_temp, count(*) AS hour_count
FROM n GROUP BY station_id, obs_date"""

LABEL_HOURLY_TABLE_SQL = f"""
WITH stored AS ({sql.STORED_HOURLY_SQL}),
hours AS (SELECT DISTINCT unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
                 INTERVAL 1 HOUR)) AS h FROM flood_periods)
SELECT station_id, obs_datetime, temperature, precipitation, wind_speed, wind_direction, humidity,
       pressure, sea_level_pressure, dew_point, vapour_pressure,
       CAST(date_trunc('hour', obs_datetime) IN (SELECT h FROM hours) AS INTEGER) AS flood_risk
FROM stored"""

BUILD_COMBINED_DAILY_SQL = f"""
WITH d AS (SELECT * FROM ({ingest_sql.NORMALIZE_DAILY_SQL})
           QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY ingest_seq DESC) = 1),
h AS ({ROLLUP_HOURLY_TO_DAILY_SQL}),
u AS (SELECT station_id, obs_date, 'daily' AS data_type, precipitation, avg_temp, min_temp, max_temp, humidity,
             wind_speed, sunshine_hours, CAST(NULL AS DOUBLE) AS pressure, is_flood_risk, 0 AS pr FROM d
      UNION ALL
      SELECT station_id, obs_date, 'hourly_agg', precipitation, avg_temp, min_temp, max_temp, humidity,
             wind_speed, sunshine_hours, pressure, is_flood_risk, 1 FROM h)
SELECT * EXCLUDE (pr) FROM u QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY pr) = 1"""
