"""Labelling readings against the known flood periods.

Flood periods are closed date intervals in a fixed-size reference table.
A ``BETWEEN`` join would plan as a nested-loop join over the fact table, so
each period is expanded once into its days (or hours) and the readings take
a broadcast equi-join on the date.  The expansion is bounded by the periods
themselves, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flood_days(periods: DataFrame) -> DataFrame:
    """Distinct days lying in any period (ends included)."""
    return (periods.select(F.explode(F.sequence("start_date", "end_date")).alias("flood_day"))
            .distinct())


def flood_hours(periods: DataFrame, end_mode: str = "first_hour") -> DataFrame:
    """Distinct hours labelled as flood hours.

    ``first_hour`` (the trained behaviour) labels each day of a period in
    full except its last day, of which only the 00:00 hour counts.
    ``full_day`` labels the last day through 23:00.
    """
    start = F.col("start_date").cast("timestamp_ntz")
    end = F.col("end_date").cast("timestamp_ntz")
    if end_mode == "full_day":
        end = end + F.expr("INTERVAL 23 HOURS")
    return (periods.select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR")))
                           .alias("flood_hour")).distinct())


def first_matching_period(periods: DataFrame) -> DataFrame:
    """Per day in any period: the lowest-numbered period containing it."""
    days = periods.select(
        "period_id", "start_date", "end_date",
        F.explode(F.sequence("start_date", "end_date")).alias("match_day"))
    return days.groupBy("match_day").agg(
        F.min_by(F.struct("period_id", "start_date", "end_date"), "period_id").alias("p"))


def label_daily(df: DataFrame, periods: DataFrame, rain_mm: float = 30.0,
                date_col: str = "obs_date", rain_col: str = "precipitation") -> DataFrame:
    """Add ``flood_risk``: 1 if the date lies in a flood period or rain reaches ``rain_mm``."""
    days = flood_days(periods).withColumn("_in_period", F.lit(1))
    joined = df.join(F.broadcast(days), F.col(date_col) == F.col("flood_day"), "left")
    label = ((F.col("_in_period") == 1) | (F.col(rain_col) >= rain_mm))
    return joined.withColumn("flood_risk", F.coalesce(label, F.lit(False)).cast("int")) \
        .drop("flood_day", "_in_period")


def label_hourly(df: DataFrame, periods: DataFrame, end_mode: str = "first_hour") -> DataFrame:
    """Add ``flood_risk`` to hourly readings by the hour they fall in."""
    hours = flood_hours(periods, end_mode).withColumn("_in_period", F.lit(1))
    joined = df.join(F.broadcast(hours),
                     F.date_trunc("hour", F.col("obs_datetime")).cast("timestamp_ntz")
                     == F.col("flood_hour"), "left")
    return joined.withColumn("flood_risk", F.coalesce(F.col("_in_period"), F.lit(0))) \
        .drop("flood_hour", "_in_period")


def match_period(df: DataFrame, periods: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Add ``is_historical_flood``, ``period_id`` and ``matched_period`` ('start ~ end').

    Exactly one output row per input row even where periods overlap: the
    lowest ``period_id`` containing the date wins.
    """
    matches = first_matching_period(periods)
    joined = df.join(F.broadcast(matches), F.col(date_col) == F.col("match_day"), "left")
    return joined.select(
        *[c for c in df.columns],
        F.col("p.period_id").isNotNull().cast("int").alias("is_historical_flood"),
        F.col("p.period_id").alias("period_id"),
        F.when(F.col("p.period_id").isNotNull(),
               F.concat(F.date_format("p.start_date", "yyyy-MM-dd"), F.lit(" ~ "),
                        F.date_format("p.end_date", "yyyy-MM-dd"))).alias("matched_period"),
    )
