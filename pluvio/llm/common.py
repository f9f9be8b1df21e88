"""Arrow and storage helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from pluvio.session import storage_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])


BATCH_BYTES = "4m"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder that holds a Parquet file or folder per table.

    Sets the session's limit on Arrow batches: rows hold whole documents, and
    Spark's default of 64 MB a batch takes several times that in each worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Later stages neither repeat the work nor depend on the executors that did it.
    """
    storage_root(df.sparkSession)
    return df.checkpoint()


def partitions(spark: SparkSession) -> int:
    """The session's shuffle width, which its user sizes with the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``max_bytes`` each, one row at least.

    Python objects made from a text take many times its size; working through
    a batch in slices keeps a task's memory flat whatever the batch holds.
    """
    sizes = np.frombuffer(column.buffers()[1], dtype=np.int64 if pa.types.is_large_string(column.type) or
                          pa.types.is_large_binary(column.type) else np.int32)
    ends = sizes[column.offset: column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1)
        stop = min(stop, len(column))
        yield start, stop
        start = stop


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes; ascending ones should come as differences."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()
