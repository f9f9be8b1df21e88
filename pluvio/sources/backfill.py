"""Collection planning: request chunks, resume points and gaps to refetch.

A backfill plan is generated per station with ``sequence``/``explode``, so
it is computed where the station rows are, and the stored days it is
compared against are reduced to distinct (station, day) keys first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLLECTION_START = "2000-01-10"


def _d(s: str) -> Column:
    return F.lit(s).cast("date")


def collection_range(stations: DataFrame, last_day: Column) -> DataFrame:
    """Each station's range: later of opening and the collection start, to the earlier of closing and ``last_day``."""
    return stations.select(
        "station_id",
        F.greatest(F.col("opened_on"), _d(COLLECTION_START)).alias("range_start"),
        F.least(F.coalesce(F.col("closed_on"), last_day), last_day).alias("range_end"),
    ).where(F.col("range_start") <= F.col("range_end"))


def _clip(df: DataFrame, grain: str) -> DataFrame:
    return df.select(
        "station_id", F.lit(grain).alias("grain"),
        F.greatest("cs", "range_start").alias("chunk_start"),
        F.least("ce", "range_end").alias("chunk_end"),
    ).where(F.col("chunk_start") <= F.col("chunk_end"))


def plan_backfill(stations: DataFrame, as_of: str, max_days: int | None = None) -> DataFrame:
    """Request chunks by day, 7-day block (restarting each 1 January) and calendar month, up to the day before ``as_of``.

    ``max_days`` plans a trailing refresh: that last day and as many days before it.
    """
    last = F.date_sub(_d(as_of), 1)
    rng = collection_range(stations, last)
    if max_days is not None:
        rng = rng.withColumn("range_start", F.greatest("range_start", F.date_sub(last, max_days))).where("range_start <= range_end")
    days = rng.select("*", F.explode(F.sequence("range_start", "range_end")).alias("cs")) \
        .withColumn("ce", F.col("cs"))
    years = rng.select("*", F.explode(F.sequence(F.year("range_start"), F.year("range_end"))).alias("y"))
    jan1, dec31 = F.make_date("y", F.lit(1), F.lit(1)), F.make_date("y", F.lit(12), F.lit(31))
    weeks = years.select("*", F.explode(F.sequence(jan1, dec31, F.expr("INTERVAL 7 DAYS"))).alias("cs")) \
        .withColumn("ce", F.least(F.date_add("cs", 6), F.make_date(F.year("cs"), F.lit(12), F.lit(31))))
    months = rng.select("*", F.explode(F.sequence(
        F.trunc("range_start", "month"), F.trunc("range_end", "month"),
        F.expr("INTERVAL 1 MONTH"))).alias("cs")).withColumn("ce", F.last_day("cs"))
    return _clip(days, "day").unionByName(_clip(weeks, "week")).unionByName(_clip(months, "month"))


def resume_point(stations: DataFrame, stored_days: DataFrame) -> DataFrame:
    """Latest stored day + 1 per station, or the collection start without data."""
    last = stored_days.groupBy("station_id").agg(F.max("obs_date").alias("last_date"))
    return stations.select("station_id").join(last, "station_id", "left").select(
        "station_id", "last_date",
        F.coalesce(F.date_add("last_date", 1), _d(COLLECTION_START)).alias("next_date"))


def missing_runs(stations: DataFrame, stored_days: DataFrame, last_day: str) -> DataFrame:
    """Maximal runs of days in each station's range with no stored reading.

    Gaps are found between consecutive stored days (a ``lag`` over one
    station's distinct days), plus the lead-in before the first stored day,
    the tail after the last, and whole ranges of stations with none.
    """
    rng = collection_range(stations, _d(last_day))
    days = stored_days.select("station_id", "obs_date").distinct().join(rng, "station_id") \
        .where(F.col("obs_date").between(F.col("range_start"), F.col("range_end")))
    w = Window.partitionBy("station_id").orderBy("obs_date")
    inner = days.select(
        "station_id", F.date_add(F.lag("obs_date").over(w), 1).alias("gap_start"),
        F.date_sub("obs_date", 1).alias("gap_end"))
    bounds = days.groupBy("station_id").agg(F.min("obs_date").alias("first"),
                                            F.max("obs_date").alias("last"))
    edges = rng.join(bounds, "station_id", "left")
    lead = edges.select("station_id", F.col("range_start").alias("gap_start"),
                        F.coalesce(F.date_sub("first", 1), F.col("range_end")).alias("gap_end"))
    tail = edges.where(F.col("last").isNotNull()).select(
        "station_id", F.date_add("last", 1).alias("gap_start"), F.col("range_end").alias("gap_end"))
    gaps = inner.unionByName(lead).unionByName(tail).where(
        F.col("gap_start").isNotNull() & (F.col("gap_start") <= F.col("gap_end")))
    return gaps.select("station_id", "gap_start", "gap_end",
                       (F.datediff("gap_end", "gap_start") + 1).alias("days"))
