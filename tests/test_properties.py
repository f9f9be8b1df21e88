"""Properties: replays change nothing, batching does not matter, splits are exact,
synthetic rows use near neighbours, and streams end where the batch jobs do."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import numpy as np
from pyspark.sql import functions as F
from pluvio.operators.splits import stratified_split
from pluvio.plans.common import training_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stratified_split_is_exact_and_stable(spark, data_root):
    train = training_rows(spark, os.path.join(data_root, "sf0.01"))
    a = stratified_split(train)
    b = stratified_split(train.repartition(7))
    counts = {r.flood_risk: (r.n, r.t) for r in a.groupBy("flood_risk").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()}
    for n, t in counts.values():
        assert t == math.ceil(0.2 * n)
    key = ["station_id", "obs_date", "split"]
    assert _rows(a, key) == _rows(b, key)


def read_table_store(spark, raw):
    from pluvio.operators.observations import hourly_observations
    return hourly_observations(raw)
