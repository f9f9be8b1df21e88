"""Typing, de-duplicating and normalising landed weather readings.

Landed rows are keyed by (station_id, time).  The same key can land many
times: corrections with a later ``ingest_seq`` and whole rows landed twice
with the same ``ingest_seq``.  ``first_arrival`` keeps what an append-only
store keeps (the first valid row), ``last_arrival`` what an upserting store
keeps (the latest correction).  Both are a ``row_number() == 1`` filter,
which Spark plans as a partial ``WindowGroupLimit`` before the shuffle, so
a key landed millions of times still reaches the exchange once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.calendar import season_type
from pluvio.functions.parsing import (
    daily_tm_fault, hourly_tm_fault, is_blank, is_unparseable, parse_daily_tm,
    parse_hourly_tm, parse_number, trim_ws,
)

# Landed daily field codes and their canonical names, in stored order.
DAILY_MEASURES = [
    ("avgTa", "avg_temp"), ("minTa", "min_temp"), ("maxTa", "max_temp"),
    ("sumRn", "precipitation"), ("avgWs", "wind_speed"), ("avgRhm", "humidity"),
    ("avgTs", "ground_temp"), ("ddMefs", "new_snow"), ("sumGsr", "solar_radiation"),
    ("maxInsWs", "max_gust"), ("sumSmlEv", "evaporation"), ("avgTd", "dew_point"),
    ("avgPs", "sea_level_pressure"), ("sumSsHr", "sunshine_hours"),
]
# Landed hourly field codes and their canonical names, in stored order.
HOURLY_MEASURES = [
    ("ta", "temperature"), ("rn", "precipitation"), ("ws", "wind_speed"),
    ("wd", "wind_direction"), ("hm", "humidity"), ("pa", "pressure"),
    ("ps", "sea_level_pressure"), ("td", "dew_point"), ("pv", "vapour_pressure"),
]

DAILY_KEY = ["station_id", "obs_date"]
HOURLY_KEY = ["station_id", "obs_datetime"]

DAILY_STORE_COLUMNS = (["station_id", "obs_date", "year"]
                       + [c for _, c in DAILY_MEASURES] + ["station_name", "ingest_seq"])
HOURLY_STORE_COLUMNS = (["station_id", "obs_datetime", "obs_date", "year", "hour"]
                        + [c for _, c in HOURLY_MEASURES] + ["ingest_seq"])


def _one_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_arrival(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the lowest ``ingest_seq`` (rows equal in it are copies)."""
    return _one_per_key(df, keys, [F.col("ingest_seq").asc()])


def last_arrival(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the highest ``ingest_seq``, i.e. the latest correction."""
    return _one_per_key(df, keys, [F.col("ingest_seq").desc()])


def type_daily(raw: DataFrame) -> DataFrame:
    """Landed daily rows typed to the stored schema, plus ``tm_fault`` (NULL when valid)."""
    typed = raw.select(
        "station_id",
        parse_daily_tm(F.col("tm")).alias("obs_date"),
        *[parse_number(F.col(src)).alias(dst) for src, dst in DAILY_MEASURES],
        "station_name", "ingest_seq",
        F.when(parse_daily_tm(F.col("tm")).isNull(), daily_tm_fault(F.col("tm"))).alias("tm_fault"),
    )
    return typed.select("station_id", "obs_date", F.year("obs_date").alias("year"),
                        *[dst for _, dst in DAILY_MEASURES], "station_name", "ingest_seq", "tm_fault")


def type_hourly(raw: DataFrame) -> DataFrame:
    """Landed hourly rows typed to the stored schema, plus ``tm_fault`` (NULL when valid).

    The time is parsed once; date, year and hour are derived from the parsed column.
    """
    typed = raw.select(
        "station_id",
        parse_hourly_tm(F.col("tm")).alias("obs_datetime"),
        *[parse_number(F.col(src)).alias(dst) for src, dst in HOURLY_MEASURES],
        "ingest_seq", "tm",
    )
    ts = F.col("obs_datetime")
    return typed.select(
        "station_id", "obs_datetime", F.to_date(ts).alias("obs_date"), F.year(ts).alias("year"),
        F.hour(ts).alias("hour"), *[dst for _, dst in HOURLY_MEASURES], "ingest_seq",
        F.when(ts.isNull(), hourly_tm_fault(F.col("tm"))).alias("tm_fault"))


def valid_rows(typed: DataFrame) -> DataFrame:
    time_col = "obs_datetime" if "obs_datetime" in typed.columns else "obs_date"
    return typed.where(F.col(time_col).isNotNull()).drop("tm_fault")


def rejected_rows(raw: DataFrame, grain: str) -> DataFrame:
    """Landed rows whose ``tm`` is invalid, with the reason, for a quarantine table."""
    fault = daily_tm_fault(F.col("tm")) if grain == "daily" else hourly_tm_fault(F.col("tm"))
    return raw.withColumn("reason", fault).where(F.col("reason").isNotNull())


def daily_observations(raw: DataFrame) -> DataFrame:
    """What an append-only daily store holds after ingesting ``raw``: the first valid row per station-day."""
    return first_arrival(valid_rows(type_daily(raw)), DAILY_KEY).select(*DAILY_STORE_COLUMNS)


def hourly_observations(raw: DataFrame) -> DataFrame:
    """What an append-only hourly store holds after ingesting ``raw``: the first valid row per station-time."""
    return first_arrival(valid_rows(type_hourly(raw)), HOURLY_KEY).select(*HOURLY_STORE_COLUMNS)


def _defaulted(code: str, default: float) -> Column:
    """Trimmed text as a number; blank, NULL or NaN take ``default``."""
    return F.coalesce(parse_number(F.col(code)), F.lit(default))


# Defaults of the normalised hourly schema for blank measures.
HOURLY_DEFAULTS = {"ta": 0.0, "rn": 0.0, "ws": 0.0, "wd": 0.0, "hm": 60.0, "pa": 1013.0}
# Daily fields the normalised daily schema reads, and their blank defaults.
DAILY_NORMALISED = {"sumRn": 0.0, "avgTa": 0.0, "minTa": 0.0, "maxTa": 0.0,
                    "avgRhm": 60.0, "avgWs": 0.0, "sumSsHr": 0.0}


def normalize_hourly(raw: DataFrame) -> DataFrame:
    """Hourly rows in the normalised schema: defaults, date parts, season and the 10 mm flag.

    Rows with an invalid ``tm`` or any non-blank measure that does not parse
    are dropped; exact repeats stay (this is a per-row transform).
    """
    ts = parse_hourly_tm(F.col("tm"))
    bad_measure = F.lit(False)
    for code, _ in HOURLY_MEASURES:
        bad_measure = bad_measure | is_unparseable(F.col(code))
    rain = _defaulted("rn", 0.0)
    return (
        raw.where(ts.isNotNull() & ~bad_measure)
        .select(
            "station_id",
            ts.alias("obs_datetime"),
            F.to_date(ts).alias("obs_date"),
            F.year(ts).alias("year"), F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
            season_type(F.month(ts)).alias("season_type"),
            _defaulted("ta", 0.0).alias("temperature"),
            rain.alias("precipitation"),
            _defaulted("hm", 60.0).alias("humidity"),
            _defaulted("ws", 0.0).alias("wind_speed"),
            _defaulted("wd", 0.0).alias("wind_direction"),
            _defaulted("pa", 1013.0).alias("pressure"),
            (rain >= 10).cast("int").alias("is_flood_risk"),
            "ingest_seq",
        )
    )


def normalize_daily(raw: DataFrame, flood_events: DataFrame) -> DataFrame:
    """Daily rows in the normalised schema, with the 50 mm flag and the actual-flood flag.

    ``actual_flood`` marks a recorded flood-event date or 200 mm of rain; the
    event dates (a fixed, small reference table) are broadcast.
    """
    obs_date = parse_daily_tm(F.col("tm"))
    bad_measure = F.lit(False)
    for code in DAILY_NORMALISED:
        bad_measure = bad_measure | is_unparseable(F.col(code))
    event_days = (flood_events.select(F.col("event_date").alias("_event_date"))
                  .distinct().withColumn("_is_event", F.lit(1)))
    rain = _defaulted("sumRn", 0.0)
    typed = raw.where(obs_date.isNotNull() & ~bad_measure).select(
        "station_id",
        obs_date.alias("obs_date"),
        F.year(obs_date).alias("year"), F.month(obs_date).alias("month"),
        F.dayofmonth(obs_date).alias("day"),
        season_type(F.month(obs_date)).alias("season_type"),
        rain.alias("precipitation"),
        _defaulted("avgTa", 0.0).alias("avg_temp"),
        _defaulted("minTa", 0.0).alias("min_temp"),
        _defaulted("maxTa", 0.0).alias("max_temp"),
        _defaulted("avgRhm", 60.0).alias("humidity"),
        _defaulted("avgWs", 0.0).alias("wind_speed"),
        _defaulted("sumSsHr", 0.0).alias("sunshine_hours"),
        (rain >= 50).cast("int").alias("is_flood_risk"),
        "station_name", "ingest_seq",
    )
    joined = typed.join(F.broadcast(event_days), typed.obs_date == event_days._event_date, "left")
    return joined.select(
        "station_id", "obs_date", "year", "month", "day", "season_type", "precipitation",
        "avg_temp", "min_temp", "max_temp", "humidity", "wind_speed", "sunshine_hours",
        "is_flood_risk",
        (F.col("_is_event").isNotNull() | (F.col("precipitation") >= 200)).cast("int")
        .alias("actual_flood"),
        "station_name", "ingest_seq",
    )


def rollup_hourly_to_daily(stored_hourly_raw: DataFrame) -> DataFrame:
    """One row per station and day from hourly readings (with normalised defaults).

    ``stored_hourly_raw`` holds the raw landed rows of the readings kept in
    the hourly store.  Means, sums and maxima aggregate partially on each
    task before the shuffle, so a station holding a third of all readings
    still spreads across tasks.  Min / max temperature and sunshine are the
    invented values the dashboards expect; the observed extremes and hour
    count sit beside them.
    """
    norm = normalize_hourly(stored_hourly_raw)
    daily = norm.groupBy("station_id", "obs_date").agg(
        F.avg("temperature").alias("avg_temp"),
        F.sum("precipitation").alias("precipitation"),
        F.avg("humidity").alias("humidity"),
        F.avg("wind_speed").alias("wind_speed"),
        F.avg("pressure").alias("pressure"),
        F.max("is_flood_risk").alias("is_flood_risk"),
        F.min("temperature").alias("observed_min_temp"),
        F.max("temperature").alias("observed_max_temp"),
        F.count(F.lit(1)).alias("hour_count"),
    )
    return daily.select(
        "station_id", "obs_date", "avg_temp",
        (F.col("avg_temp") - 5).alias("min_temp"),
        (F.col("avg_temp") + 5).alias("max_temp"),
        "precipitation", "humidity", "wind_speed", "pressure",
        F.lit(8.0).alias("sunshine_hours"),
        "is_flood_risk", "observed_min_temp", "observed_max_temp", "hour_count",
    )


def first_arrival_raw(raw: DataFrame, grain: str) -> DataFrame:
    """The raw landed rows an append-only store keeps (first valid arrival per key)."""
    if grain == "hourly":
        keyed = raw.withColumn("obs_datetime", parse_hourly_tm(F.col("tm")))
        keys = HOURLY_KEY
        time_col = "obs_datetime"
    else:
        keyed = raw.withColumn("obs_date", parse_daily_tm(F.col("tm")))
        keys = DAILY_KEY
        time_col = "obs_date"
    return first_arrival(keyed.where(F.col(time_col).isNotNull()), keys).drop(time_col)


COMBINED_COLUMNS = ["station_id", "obs_date", "data_type", "precipitation", "avg_temp",
                    "min_temp", "max_temp", "humidity", "wind_speed", "sunshine_hours",
                    "pressure", "is_flood_risk"]


def combine_by_priority(normalised_daily: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row per station-day: a true daily row beats the hourly rollup.

    Daily candidates are the latest normalised daily row of each key.  The
    union is reduced with a priority ``row_number`` on the shared key.
    """
    daily = last_arrival(normalised_daily, DAILY_KEY).select(
        "station_id", "obs_date", F.lit("daily").alias("data_type"), "precipitation",
        "avg_temp", "min_temp", "max_temp", "humidity", "wind_speed", "sunshine_hours",
        F.lit(None).cast("double").alias("pressure"), "is_flood_risk",
        F.lit(0).alias("_priority"))
    hourly = rollup.select(
        "station_id", "obs_date", F.lit("hourly_agg").alias("data_type"), "precipitation",
        "avg_temp", "min_temp", "max_temp", "humidity", "wind_speed", "sunshine_hours",
        "pressure", "is_flood_risk", F.lit(1).alias("_priority"))
    both = daily.unionByName(hourly)
    w = Window.partitionBy(*DAILY_KEY).orderBy("_priority")
    return (both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*COMBINED_COLUMNS))


def trimmed_text(c: Column) -> Column:
    """Text trimmed of white space, NULL when blank."""
    return F.when(~is_blank(c), trim_ws(c))
