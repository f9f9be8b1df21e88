"""Continuous latest weather conditions per city from saved pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.pages import extract_weather_fields, parse_weather_text
from pluvio.sources.tables import stream_table

SNAPSHOT_COLUMNS = ["city", "page_id", "fetched_at", "temperature", "rain_mm", "condition_class",
                    "fine_dust", "ultrafine_dust"]


def save_cities(newest: DataFrame, snapshot: str) -> None:
    """Replace the rows of these cities in the snapshot, which has a partition for each; the others stay unread."""
    rows = parse_weather_text(extract_weather_fields(newest)).select(*SNAPSHOT_COLUMNS)
    (rows.repartition("city").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("city").parquet(snapshot))


def stream_latest_conditions(spark: SparkSession, landing_dir: str, snapshot: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep each city's newest page as the stream's state, and save it after each micro-batch.

    Spark restores that state on a restart.  A page older than the city's
    newest one leaves the state as it was, so only newest pages are parsed.
    """
    stream = stream_table(spark, landing_dir, "weather_pages",
                          max_files_per_trigger=max_files_per_trigger)
    newest = F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id"))
    state = stream.groupBy("city").agg(newest.alias("newest")).select("city", "newest.*")

    def apply(batch: DataFrame, epoch: int) -> None:
        save_cities(batch, snapshot)

    writer = state.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def read_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    # city names are text, also those that look like numbers
    rows = spark.read.parquet(snapshot)
    return spark.read.schema(", ".join(f"{f.name} {'string' if f.name == 'city' else f.dataType.simpleString()}" for f in rows.schema)) \
        .parquet(snapshot).select(*SNAPSHOT_COLUMNS)
