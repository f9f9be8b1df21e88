"""Streams that arrive in pieces, out of order and with restarts, against the batch jobs over all rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from pluvio.plans import text
from pluvio.plans.common import table
from pluvio.streaming.conditions import read_snapshot, stream_latest_conditions


def _land(df, landing, name):
    """Write ``df`` as one file of a landing folder."""
    os.makedirs(landing, exist_ok=True)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/part"
    df.coalesce(1).write.parquet(folder)
    shutil.copy(next(f"{folder}/{f}" for f in os.listdir(folder) if f.endswith(".parquet")), f"{landing}/{name}.parquet")


def _same(got, want):
    rows = lambda df: df.select(*[F.round(c, 9).alias(c) if t == "double" else c for c, t in want.dtypes])
    assert got.count() == want.count() > 0
    assert rows(got).exceptAll(rows(want)).isEmpty()


def test_late_pages_change_nothing_and_a_restart_goes_on(spark):
    page = lambda t: f'<div class="temperature_text">{t}°</div>'
    day, run = (lambda h: dt.datetime(2024, 1, 2, h)), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "page_id long, city string, fetched_at timestamp, html string"
    # made-up pages: an older one of A and a tie of B come late
    batches = [[(1, "A", day(5), page(5)), (2, "B", day(5), page(6)), (3, "7", day(1), page(1))],
               [(4, "A", day(4), page(99)), (5, "B", day(5), page(7))], [(6, "C", day(1), page(8)), (1, "A", day(5), page(5))]]
    seen = []
    for i, rows in enumerate(batches):
        _land(spark.createDataFrame(rows, schema), f"{run}/landing", f"weather_pages_{i}")
        stream_latest_conditions(spark, f"{run}/landing", f"{run}/snapshot", f"{run}/checkpoint").awaitTermination()
        seen.append({r.city: (r.page_id, r.temperature) for r in read_snapshot(spark, f"{run}/snapshot").collect()})
    first = {"A": (1, 5.0), "B": (2, 6.0), "7": (3, 1.0)}
    assert seen == [first, first | {"B": (5, 7.0)}, first | {"B": (5, 7.0), "C": (6, 8.0)}]


def test_streamed_conditions_equal_the_snapshot_job(spark, data_root):
    tables, run = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream_latest_conditions(spark, tables, f"{run}/snapshot", f"{run}/checkpoint").awaitTermination()
    _same(read_snapshot(spark, f"{run}/snapshot"), text.refresh_weather_snapshot(spark, tables))


def _stored_as_folders(spark, source, run, names):
    for name in names:
        table(spark, source, name).repartition(3).write.parquet(f"{run}/{name}.parquet")
