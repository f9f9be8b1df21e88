"""Exports with drifting and damaged lines, and stores whose batches differ in their columns; all rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T
from pluvio.sources.exports import scan_exports
from pluvio.sources.stores import append_new_keys, merge_latest, open_store


def _files(*texts: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, text in enumerate(texts):
        with open(f"{folder}/{i}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_damaged_records_keep_their_text_and_get_a_reason(spark):
    lines = ['1,2,3', '1,2', '1,"2,2"', '1,"a ""q"", b",3', '1,2,3,4', ',,', '"1,","2","3",', 'x,,']
    (rows,) = scan_exports(spark, _files("a,b,c\n" + "\n".join(lines) + "\n"))
    want = [("1", "2", "3", None, None), ("1", "2", None, "short", "1,2"), ("1", "2,2", None, "short", '1,"2,2"'), ("1", 'a "q", b', "3", None, None),
            ("1", "2", "3", "long", "1,2,3,4"), (None, None, None, None, None), ("1,", "2", "3", "long", '"1,","2","3",'), ("x", None, None, None, None)]
    assert sorted(map(tuple, rows.select("a", "b", "c", "reason", "_record").collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, rows.select("c", "reason").collect()), key=str) == sorted([(w[2], w[3]) for w in want], key=str)


def _batch(spark, columns, *rows):
    return spark.createDataFrame(list(rows), f"k string, year int, seq int, {columns}")


def test_a_store_keeps_every_column(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    merge_latest(spark, _batch(spark, "a int, b string", ("x", 2020, 1, 1, "old"), ("y", 2020, 1, 2, "old"), ("z", 2021, 1, 3, "old")), path, ["k"], "seq")
    merge_latest(spark, _batch(spark, "a int", ("x", 2020, 2, 5)), path, ["k"], "seq")
    wide = _batch(spark, "a double, c date", ("y", 2020, 3, 0.5, dt.date(2024, 1, 1)))
    for _ in range(2):
        merge_latest(spark, wide, path, ["k"], "seq")
    append_new_keys(spark, _batch(spark, "d string", ("w", 2021, 4, "new"), ("z", 2021, 4, "new")), path, ["k"])
    got = open_store(spark, path).select("k", "a", "b", "c", "d").collect()
    assert sorted(map(tuple, got)) == [("w", None, None, None, "new"), ("x", 5.0, None, None, None), ("y", 0.5, None, dt.date(2024, 1, 1), None), ("z", 3.0, "old", None, None)]
