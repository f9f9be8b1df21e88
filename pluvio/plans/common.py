"""Loaders shared by the jobs: the stored observations every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.features import training_table
from pluvio.operators.observations import daily_observations, hourly_observations
from pluvio.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def stored_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily store an append-only ingest of all landed daily rows produces."""
    return daily_observations(table(spark, tables_dir, "daily_readings"))


def stored_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly store an append-only ingest of all landed hourly rows produces."""
    return hourly_observations(table(spark, tables_dir, "hourly_readings"))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled 22-feature daily training table."""
    return training_table(stored_daily(spark, tables_dir), table(spark, tables_dir, "flood_periods"))


def district_of_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "weather_stations").select("station_id", "district_id")


def as_ntz(c):
    """A DATE or TIMESTAMP as TIMESTAMP_NTZ (a day as its 00:00)."""
    return F.to_timestamp_ntz(F.col(c)) if isinstance(c, str) else F.to_timestamp_ntz(c)
