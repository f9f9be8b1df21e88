"""Service feeds with odd items, and snapshots that continue a store."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pluvio.plans import text

SCHEMA = "response_id long, service string, station_id string, http_status int, body string"


def _response(i, service, items):
    # Made-up response bodies.
    body = {"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": items}}}}
    return i, service, "1", 200, json.dumps(body)


def _nowcast(category, value):
    return {"baseDate": "20240102", "baseTime": "0300", "category": category, "obsrValue": value, "nx": 60, "ny": 127}


def _page(temperature):
    return f'<div class="temperature_text">{temperature}°</div>'


def test_refresh_keeps_the_previous_snapshot(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = f"{folder}/snapshots"
    for run, temperature in enumerate((3, 7)):
        day = dt.datetime(2024, 1, 2, 5 + run)
        pages = [(1, "A", day, _page(1)), (2 + run, "A", day, _page(temperature))]
        spark.createDataFrame(pages, "page_id long, city string, fetched_at timestamp, html string") \
            .write.parquet(f"{folder}/{run}/weather_pages.parquet")
        got = text.refresh_weather_snapshot(spark, f"{folder}/{run}", store).collect()
        assert [(r.page_id, r.temperature) for r in got] == [(2 + run, temperature)]
    kept = spark.read.parquet(store).orderBy("snapshot_no").collect()
    assert [(r.snapshot_no, r.temperature) for r in kept] == [(1, 3.0), (2, 7.0)]
