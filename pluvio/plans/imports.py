"""Import jobs: headed CSV exports into typed tables, and batches with drifting columns into one store."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.parsing import hourly_tm_fault, is_unparseable, parse_hourly_tm, parse_number
from pluvio.operators.schemas import Field, conform_columns
from pluvio.sources.exports import RECORD, csv_record, scan_exports
from pluvio.sources.stores import merge_latest, open_store, write_table

DAILY_EXPORT = [
    Field("station_id", "string"), Field("obs_date", "date"), Field("station_name", "string"), Field("avg_temp"),
    Field("min_temp", default=("avg_temp", 20.0)), Field("max_temp", default=("avg_temp", 20.0)),
    Field("precipitation", default=(0,)), Field("humidity", default=(0,)), Field("wind_speed", default=(0,)),
]
HOURLY_EXPORT = ["ingest_seq", "station_id", "tm", "ta", "rn", "hm"]


def import_daily(spark: SparkSession, exports: str, table: str) -> DataFrame:
    """Replace ``table`` with the daily rows of all CSV files under ``exports``.

    Files may hold their columns in any order and lack some of them; an absent
    column takes the default in ``DAILY_EXPORT``.  Records of the wrong length
    are left out (see ``salvage_hourly`` for a job that keeps them).
    """
    frames = [conform_columns(f.where("reason is null"), DAILY_EXPORT) for f in scan_exports(spark, exports, multi_line=True)]
    rows = reduce(DataFrame.union, frames)
    columns = ["station_id", "obs_date", F.year("obs_date").alias("year"), *[f.name for f in DAILY_EXPORT[2:]]]
    write_table(rows.select(*columns), table)
    return spark.read.parquet(table)


def salvage_hourly(spark: SparkSession, exports: str, table: str) -> DataFrame:
    """Type the hourly records of damaged CSV files, and say why the others are rejected.

    ``table`` is written in two partitions.  ``rejected=false`` has the good
    rows; ``rejected=true`` is the quarantine, with each record's text (one
    whose fields are all there is written out again from them).
    """
    number = lambda c: F.when(F.col("reason").isNull(), parse_number(F.col(c)))
    fault = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(hourly_tm_fault(F.col("tm")).isNotNull(), "bad time")
             .when(is_unparseable(F.col("ta")) | is_unparseable(F.col("rn")) | is_unparseable(F.col("hm")), "bad number"))
    records = reduce(DataFrame.unionByName, scan_exports(spark, exports)).withColumn("reason", fault)
    rows = records.select(
        F.col("ingest_seq").try_cast("long").alias("ingest_seq"), "station_id", "reason",
        F.when(F.col("reason").isNull(), parse_hourly_tm(F.col("tm"))).alias("obs_datetime"),
        number("ta").alias("temperature"), number("rn").alias("precipitation"), number("hm").alias("humidity"),
        F.when(F.col("reason").isNotNull(), F.coalesce(RECORD, csv_record(records, HOURLY_EXPORT))).alias("record"),
        F.col("reason").isNotNull().alias("rejected"))
    write_table(rows, table, ["rejected"])
    return spark.read.schema(rows.schema).parquet(table).drop("rejected", "record")


def merge_daily_batches(spark: SparkSession, batches: Iterable[DataFrame], store: str) -> DataFrame:
    """Merge daily batches into one store, in their order, whatever columns each has.

    A batch has ``station_id``, ``obs_date``, ``batch_year`` and
    ``ingest_seq``.  Its row replaces the stored one of the same station and
    day as a whole; the highest ``ingest_seq`` wins within a batch.
    """
    for batch in batches:
        merge_latest(spark, batch.withColumn("year", F.year("obs_date")), store, ["station_id", "obs_date"], ["batch_year", "ingest_seq"])
    return open_store(spark, store)
