"""Table sinks: replace, append unseen keys, merge by latest arrival, snapshot.

Stores are plain Parquet folders partitioned by ``year``.  Appends and
merges read back only the year partitions a batch touches (partition
pruning on the key's year), so the work of a batch grows with the batch,
not with the store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.operators.schemas import union_schema
from pluvio.session import path_exists, remove_path, storage_root


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def read_store(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a store, or an empty frame of ``schema`` if it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def store_schema(spark: SparkSession, path: str) -> T.StructType:
    """Every column that a store has ever had, with the widest type it came in."""
    notes, known = f"{path.rstrip('/')}/_schema", T.StructType([])
    if path_exists(spark, notes):
        for row in spark.read.text(notes).collect():
            known = union_schema(known, T.StructType.fromJson(json.loads(row.value)))
    elif path_exists(spark, path):
        known = spark.read.parquet(path).schema
    return known


def open_store(spark: SparkSession, path: str) -> DataFrame:
    """A store with all its columns; rows of batches that lacked one have NULL there."""
    return read_store(spark, path, store_schema(spark, path))


def _extend_schema(spark: SparkSession, path: str, new: T.StructType) -> T.StructType:
    """Note the columns of a batch that is about to be written; readers skip the folder of notes."""
    known = store_schema(spark, path)
    full = union_schema(known, new)
    if [(f.name, f.dataType) for f in full] != [(f.name, f.dataType) for f in known] or not path_exists(spark, path):
        spark.createDataFrame([(full.json(),)], "value string").coalesce(1).write.mode("append").text(f"{path.rstrip('/')}/_schema")
    return full


def touched_partitions(batch: DataFrame, column: str = "year") -> list[int]:
    # One value per calendar year (or month) in the batch: a bounded, tiny
    # collect that drives partition pruning of the store read.
    return [r[0] for r in batch.select(column).distinct().collect() if r[0] is not None]


def append_new_keys(spark: SparkSession, batch: DataFrame, path: str, keys: list[str]) -> int:
    """Append the rows of ``batch`` whose key is not yet stored; return how many.

    ``batch`` holds one row per key (the first arrival).  The stored keys of
    the touched years are anti-joined away, so replaying a batch appends
    nothing.  The batch is materialised in the shared checkpoint folder, so it
    is computed once; the new rows are counted while they are written.
    """
    storage_root(spark)
    return _append(spark, batch.checkpoint(), path, keys)


def _append(spark: SparkSession, batch: DataFrame, path: str, keys: list[str]) -> int:
    years = touched_partitions(batch)
    if not years:
        return 0
    _extend_schema(spark, path, batch.schema)
    stored = read_store(spark, path, batch.schema).where(F.col("year").isin(years))
    written = Observation()
    (batch.join(stored.select(*keys), keys, "left_anti").observe(written, F.count(F.lit(1)).alias("n"))
     .write.mode("append").partitionBy("year").parquet(path))
    return written.get["n"]


def append_first_arrivals(spark: SparkSession, batch: DataFrame, path: str, keys: list[str]) -> None:
    """Append unseen keys, and let the lowest ``ingest_seq`` win where a key is stored already.

    Batches may come in any order: a first arrival that is delivered late
    replaces the row stored in its place.  Only years with such rows are rewritten.
    """
    storage_root(spark)
    batch = batch.checkpoint()
    years = touched_partitions(batch)
    stored = read_store(spark, path, batch.schema).where(F.col("year").isin(years))
    earlier = (batch.join(stored.select(*keys, F.col("ingest_seq").alias("_stored")), keys)
               .where("ingest_seq < _stored").select(*batch.columns))
    merge_latest(spark, earlier, path, keys, earliest=True)
    _append(spark, batch, path, keys)


def merge_latest(spark: SparkSession, batch: DataFrame, path: str, keys: list[str],
                 order_col: str | list[str] = "ingest_seq", earliest: bool = False,
                 partition: str = "year") -> list[int]:
    """Upsert ``batch`` into the store so that the highest ``order_col`` per key wins (``earliest``: the lowest).

    Only the partitions (by the column ``partition``) the batch touches are read, merged and
    rewritten.  The merged partitions are first staged under the store's
    ``_staging`` folder (ignored by readers), then swapped in with a dynamic
    partition overwrite; the staged copy is removed afterwards.  Replaying a
    batch gives the same rows.

    The store keeps every column it has ever had.  A row of the batch replaces
    the stored row as a whole, with NULL in columns that the batch lacks.
    """
    storage_root(spark)
    batch = batch.checkpoint()
    years = touched_partitions(batch, partition)
    if not years:
        return []
    schema = _extend_schema(spark, path, batch.schema)
    stored = read_store(spark, path, schema).where(F.col(partition).isin(years))
    both = stored.unionByName(batch, allowMissingColumns=True).select(*schema.names)
    order = [order_col] if isinstance(order_col, str) else order_col
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() if earliest else F.col(c).desc() for c in order])
    merged = both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    staging = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").partitionBy(partition).parquet(staging)
    staged = spark.read.schema(schema).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    remove_path(spark, staging)
    return years


def _numbered(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema, T.StructField("snapshot_no", T.IntegerType())])


def write_snapshot(df: DataFrame, path: str, snapshot_date_col: str = "snapshot_date") -> None:
    """Make ``df`` the current snapshot; earlier ones stay as dated, numbered backup partitions."""
    last = read_store(df.sparkSession, path, _numbered(df.schema)).agg(F.max("snapshot_no")).first()[0] or 0
    (df.withColumn("snapshot_no", F.lit(last + 1)).write.mode("append")
     .partitionBy(snapshot_date_col, "snapshot_no").parquet(path))


def latest_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the newest snapshot, which has the highest number."""
    snap = read_store(spark, path, _numbered(schema))
    last = snap.agg(F.max("snapshot_no").alias("_last"))
    return snap.join(F.broadcast(last), F.col("snapshot_no") == F.col("_last")).drop("_last", "snapshot_no")
