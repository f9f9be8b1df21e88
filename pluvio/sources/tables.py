"""Declared schemas of the landed and reference tables, and their readers.

Schemas are declared, never inferred, so a drifting file fails loudly and
the Parquet scan reads only the columns a plan asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, DT, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.DateType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "weather_stations": _schema(
        ("station_id", S), ("station_name", S), ("station_kind", S), ("district_id", I),
        ("grid_nx", I), ("grid_ny", I), ("latitude", D), ("longitude", D),
        ("elevation_m", D), ("opened_on", DT), ("closed_on", DT)),
    "districts": _schema(
        ("district_id", I), ("district_name", S), ("base_risk", D), ("flood_severity", D),
        ("precipitation_multiplier", D), ("location_factor", D), ("affected_area", D),
        ("damage_score", I)),
    "flood_periods": _schema(("period_id", I), ("start_date", DT), ("end_date", DT)),
    "flood_events": _schema(
        ("event_id", I), ("event_date", DT), ("severity", I), ("precip_daily", D),
        ("district_id", I)),
    "hourly_readings": _schema(
        ("ingest_seq", L), ("batch_id", L), ("station_id", S), ("tm", S), ("ta", S),
        ("rn", S), ("ws", S), ("wd", S), ("hm", S), ("pa", S), ("ps", S), ("td", S),
        ("pv", S), ("received_at", TS)),
    "daily_readings": _schema(
        ("ingest_seq", L), ("station_id", S), ("station_name", S), ("tm", S),
        ("avgTa", S), ("minTa", S), ("maxTa", S), ("sumRn", S), ("avgWs", S),
        ("avgRhm", S), ("avgTs", S), ("ddMefs", S), ("sumGsr", S), ("maxInsWs", S),
        ("sumSmlEv", S), ("avgTd", S), ("avgPs", S), ("sumSsHr", S), ("received_at", TS)),
    "api_responses": _schema(
        ("response_id", L), ("station_id", S), ("service", S), ("request_date", S),
        ("page_no", I), ("http_status", I), ("fetched_at", TS), ("body", S)),
    "news_results": _schema(
        ("result_id", L), ("search_term", S), ("crawl_no", I), ("position", I),
        ("collected_at", TS), ("title", S), ("link", S), ("description", S),
        ("pub_date", S)),
    "weather_pages": _schema(
        ("page_id", L), ("city", S), ("fetched_at", TS), ("html", S)),
    "scenarios": _schema(
        ("scenario_id", L), ("submitted_at", TS), ("district", S), ("target_date", DT),
        ("precipitation", D), ("humidity", D), ("avg_temp", D), ("season_type", S),
        ("precip_sum_3d", D), ("wind_speed", D)),
    "model_scores": _schema(
        ("score_id", L), ("model", S), ("station_id", S), ("obs_date", DT),
        ("precipitation", D), ("label", I), ("probability", D), ("scored_at", TS)),
    "request_scores": _schema(
        ("score_id", L), ("scenario_id", L), ("model", S), ("day_offset", I), ("probability", D), ("scored_at", TS)),
    "outlook_days": _schema(
        ("day_offset", I), ("temp_shift", D), ("rain_factor", D), ("humidity_shift", D), ("similarity_weight", D), ("base_probability", D),
        ("random_forest_factor", D), ("xgboost_factor", D), ("lstm_cnn_factor", D), ("transformer_factor", D)),
}
SCHEMAS["current_responses"] = SCHEMAS["api_responses"]

# Reference tables of fixed size (a few dozen rows at any scale); joins may
# broadcast them without a size check.
FIXED_SIZE_TABLES = frozenset({"districts", "flood_periods", "flood_events", "outlook_days"})


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, landing_dir: str, name: str,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of table ``name`` landing in ``landing_dir`` as a stream.

    ``file_glob`` selects the table in a shared landing folder (default
    ``<name>*.parquet``): its files, and folders that hold its files.  Each new
    file is picked up once.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing_dir.rstrip('/')}/{file_glob or f'{name}*.parquet'}")
