"""DuckDB reference SQL fragments shared by the jobs' reference queries.

The reference queries restate what a job returns over the same tables,
registered as views under their table names, so tests can compare the
Spark result with an independent engine.
"""

from __future__ import annotations


def measure(code: str) -> str:
    """A landed measure text, trimmed, as a double; blank, junk and NaN give NULL."""
    v = rf"try_cast(regexp_replace({code}, '^\s+|\s+$', '', 'g') AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"


def unparseable(code: str) -> str:
    t = rf"regexp_replace({code}, '^\s+|\s+$', '', 'g')"
    return f"({code} IS NOT NULL AND {t} <> '' AND try_cast({t} AS DOUBLE) IS NULL)"


DAILY_CODES = [("avgTa", "avg_temp"), ("minTa", "min_temp"), ("maxTa", "max_temp"),
               ("sumRn", "precipitation"), ("avgWs", "wind_speed"), ("avgRhm", "humidity"),
               ("avgTs", "ground_temp"), ("ddMefs", "new_snow"), ("sumGsr", "solar_radiation"),
               ("maxInsWs", "max_gust"), ("sumSmlEv", "evaporation"), ("avgTd", "dew_point"),
               ("avgPs", "sea_level_pressure"), ("sumSsHr", "sunshine_hours")]
HOURLY_CODES = [("ta", "temperature"), ("rn", "precipitation"), ("ws", "wind_speed"),
                ("wd", "wind_direction"), ("hm", "humidity"), ("pa", "pressure"),
                ("ps", "sea_level_pressure"), ("td", "dew_point"), ("pv", "vapour_pressure")]

DAILY_DATE = (r"(CASE WHEN regexp_full_match(tm, '\d{4}-\d{2}-\d{2}') "
              r"THEN CAST(try_strptime(tm, '%Y-%m-%d') AS DATE) END)")
HOURLY_TIME = (r"(CASE WHEN regexp_full_match(tm, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:00)?') "
               r"THEN CAST(try_strptime(substr(tm, 1, 16), '%Y-%m-%d %H:%M') AS TIMESTAMP) END)")

_DAILY_MEASURES = ", ".join(f"{measure(c)} AS {n}" for c, n in DAILY_CODES)
_HOURLY_MEASURES = ", ".join(f"{measure(c)} AS {n}" for c, n in HOURLY_CODES)


def _stored(order: str, grain: str) -> str:
    if grain == "daily":
        return f"""
SELECT station_id, obs_date, CAST(year(obs_date) AS INTEGER) AS year, {_DAILY_MEASURES},
       station_name, ingest_seq
FROM (SELECT *, {DAILY_DATE} AS obs_date FROM daily_readings)
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY ingest_seq {order}) = 1"""
    return f"""
SELECT station_id, obs_datetime, CAST(obs_datetime AS DATE) AS obs_date,
       CAST(year(obs_datetime) AS INTEGER) AS year, CAST(hour(obs_datetime) AS INTEGER) AS hour,
       {_HOURLY_MEASURES}, ingest_seq
FROM (SELECT *, {HOURLY_TIME} AS obs_datetime FROM hourly_readings)
WHERE obs_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, obs_datetime ORDER BY ingest_seq {order}) = 1"""


# The append-only daily store: first valid arrival per station-day.
STORED_DAILY_SQL = _stored("ASC", "daily")
# The upserted daily store: latest valid arrival per station-day.
UPSERTED_DAILY_SQL = _stored("DESC", "daily")
# The append-only hourly store: first valid arrival per station-time.
STORED_HOURLY_SQL = _stored("ASC", "hourly")
# The upserted hourly store: latest valid arrival per station-time.
UPSERTED_HOURLY_SQL = _stored("DESC", "hourly")

_MEDIAN = ["min_temp", "max_temp", "wind_speed", "ground_temp", "solar_radiation", "max_gust",
           "evaporation", "sea_level_pressure"]
_MEASURES_13 = ["avg_temp", "min_temp", "max_temp", "precipitation", "wind_speed", "humidity",
                "ground_temp", "new_snow", "solar_radiation", "max_gust", "evaporation",
                "dew_point", "sea_level_pressure"]


def _filled(c: str) -> str:
    return f"coalesce(z.{c}, med.m_{c}) AS {c}" if c in _MEDIAN else f"z.{c} AS {c}"


# The labelled 22-feature daily training table.
TRAINING_TABLE_SQL = f"""
WITH stored AS ({STORED_DAILY_SQL}),
z AS (SELECT * REPLACE (coalesce(precipitation, 0) AS precipitation,
                        coalesce(new_snow, 0) AS new_snow) FROM stored),
med AS (SELECT station_id, {", ".join(f"median({c}) AS m_{c}" for c in _MEDIAN)}
        FROM z GROUP BY station_id),
fd AS (SELECT DISTINCT CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP),
                       CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM flood_periods),
t AS (SELECT z.station_id, z.obs_date, {", ".join(_filled(c) for c in _MEASURES_13)}
      FROM z JOIN med ON z.station_id = med.station_id)
SELECT t.*, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(isodow(obs_date) - 1 AS INTEGER) AS dayofweek, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(day(obs_date) AS INTEGER) AS day, CAST(isodow(obs_date) - 1 AS INTEGER) AS weekday,
       CAST(isodow(obs_date) - 1 >= 5 AS INTEGER) AS is_weekend,
       CAST(precipitation >= 30 AS INTEGER) AS is_rainy,
       CAST(round_even(precipitation / 3, 0) AS INTEGER) AS rain_hours,
       least(precipitation, 50.0) AS max_hourly_rn,
       CAST(obs_date IN (SELECT d FROM fd) OR precipitation >= 30 AS INTEGER) AS flood_risk
FROM t"""
