"""Jobs preparing model inputs: windows, splits, scaling statistics, weights, oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import splits as sp
from pluvio.operators.features import FEATURES_16, FEATURES_22, SEQUENCE_9
from pluvio.plans import sql
from pluvio.operators.oversample import oversample_minority as oversample
from pluvio.plans.common import training_rows

KEY = ["station_id", "obs_date"]


def sequence_next_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of the 7 kept rows before each day, labelled with the day's flood label."""
    return sp.sequence_next_step(training_rows(spark, tables_dir))


def sequence_same_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of the 7 kept rows ending at each day, flattened to 63 values."""
    return sp.sequence_same_step(training_rows(spark, tables_dir))


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's first 80 % of days train, the rest test."""
    return sp.chronological_split(training_rows(spark, tables_dir)).select(*KEY, "split")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 80/20 split keeping the flood-label proportions exactly."""
    return sp.stratified_split(training_rows(spark, tables_dir)).select(*KEY, "split")


def _chronological_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.chronological_split(training_rows(spark, tables_dir)).where("split = 'train'")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardisation statistics of the 16 boosted-tree features on training rows."""
    return sp.standard_stats(_chronological_train(spark, tables_dir))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max statistics of the nine sequence features on training rows."""
    return sp.minmax_stats(_chronological_train(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weights of the flood label."""
    return sp.class_weights(training_rows(spark, tables_dir))


def oversample_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training windows plus synthetic minority windows until the classes balance."""
    train = training_rows(spark, tables_dir)
    windows = sp.sequence_same_step(train)
    keys = sp.stratified_split(train).select(*KEY, "split")
    return oversample(windows.join(keys, KEY).where("split = 'train'").drop("split"))


# ---- reference SQL (DuckDB) -------------------------------------------------

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT station_id, obs_date,
       CASE WHEN row_number() OVER (PARTITION BY station_id ORDER BY obs_date)
                 <= floor(count(*) OVER (PARTITION BY station_id) * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split
FROM ({sql.TRAINING_TABLE_SQL})"""

_CHRONO_TRAIN = f"""(SELECT t.* FROM ({sql.TRAINING_TABLE_SQL}) t JOIN ({CHRONOLOGICAL_SPLIT_SQL}) s
  ON t.station_id = s.station_id AND t.obs_date = s.obs_date WHERE s.split = 'train')"""

STANDARD_SCALE_SQL = f"WITH tr AS {_CHRONO_TRAIN}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, count({c}) AS n, avg({c}) AS mean, stddev_pop({c}) AS std FROM tr"
    for i, c in enumerate(FEATURES_16))

MINMAX_SCALE_SQL = f"WITH tr AS {_CHRONO_TRAIN}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, min({c}) AS min, max({c}) AS max FROM tr"
    for i, c in enumerate(SEQUENCE_9))

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT flood_risk AS label, count(*) AS rows FROM ({sql.TRAINING_TABLE_SQL})
           WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES_22)} GROUP BY 1)
SELECT label, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS weight FROM c"""
