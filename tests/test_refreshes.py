"""Jobs that bring stored days and snapshots up to date."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

from pluvio.plans import text


def test_snapshots_of_each_local_date(spark):
    page = lambda t: f'<div class="temperature_text">{t}°</div>'
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up pages; 15:00 UTC is midnight in the local time zone
    rows = [(1, "A", datetime(2024, 1, 1, 3), page(1)), (2, "A", datetime(2024, 1, 1, 14, 59), page(2)), (3, "B", datetime(2024, 1, 1, 15), page(3)),
            (4, "A", datetime(2024, 1, 5), page(4)), (5, "A", datetime(2024, 1, 5), page(5))]
    spark.createDataFrame(rows, "page_id long, city string, fetched_at timestamp, html string").write.parquet(f"{run}/weather_pages.parquet")
    day = lambda d: date(2024, 1, d)
    for _ in range(2):
        got = text.weather_snapshot_history(spark, run, f"{run}/store")
        assert sorted((r.snapshot_date, r.city, r.page_id, r.temperature) for r in got.collect()) == [
            (day(1), "A", 2, 2.0), (day(2), "A", 2, 2.0), (day(2), "B", 3, 3.0), (day(5), "A", 5, 5.0), (day(5), "B", 3, 3.0)]
