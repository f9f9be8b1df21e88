"""Outlooks, current conditions, leaderboards and plans against results worked out by hand, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvio.operators import scenarios as sn
from pluvio.operators.conditions import READING, fuse_conditions
from pluvio.operators.metrics import model_leaderboard
from pluvio.sources.backfill import missing_runs, plan_backfill

DAY = dt.date


def test_similarity_raises_and_clamps_probabilities(spark):
    rows = [("random_forest", 0.5, 0.5, 0.1, 0.575), ("xgboost", 0.9, 1.0, 0.1, 0.2), ("xgboost", 0.9, 1.0, 0.6, 0.85), ("xgboost", 0.02, 0.0, 0.1, 0.15),
            ("lstm_cnn", 0.99, 0.5, 0.1, 0.95), ("transformer", 0.01, 0.0, 0.1, 0.05), ("transformer", None, 0.9, 0.1, 0.4)]
    df = spark.createDataFrame(rows, "model string, p double, s double, base double, want double")
    for r in df.select("want", sn.similarity_adjusted(F.col("model"), F.col("p"), F.col("s"), F.col("base")).alias("got")).collect():
        assert r.got == pytest.approx(r.want)


def test_outlook_shifts_each_day_and_takes_the_last_score(spark):
    matched = spark.createDataFrame([(1, DAY(2024, 8, 1), 25.7, 237.8, 89.3, 1.0), (2, None, 1.0, 1.0, 1.0, None)],
                                    "scenario_id long, target_date date, avg_temp double, precipitation double, humidity double, flood_severity double")
    factors = ", ".join(f"{m}_factor double" for m in ("random_forest", "xgboost", "lstm_cnn", "transformer"))
    horizon = spark.createDataFrame([(0, 0.0, 1.0, 0.0, 1.0, 0.3, *[1.0] * 4), (1, 1.0, 0.1, 20.0, 0.5, 0.45, 0.5, *[1.0] * 3)],
                                    f"day_offset int, temp_shift double, rain_factor double, humidity_shift double, similarity_weight double, base_probability double, {factors}")
    at = dt.datetime(2024, 1, 1)
    scores = spark.createDataFrame([(1, 1, "random_forest", 0, 0.9, at), (3, 1, "random_forest", 0, 0.4, at), (2, 1, "random_forest", 0, 0.8, at),
                                    (4, 1, "random_forest", 1, 0.9, at), (5, 1, "random_forest", 1, None, at + dt.timedelta(1)), (6, 1, "lstm_cnn", 1, 0.1, at)],
                                   "score_id long, scenario_id long, model string, day_offset int, probability double, scored_at timestamp")
    outlook = sn.week_outlook(matched, sn.latest_request_scores(scores), horizon)
    got = {(r.day_offset, r.model): r for r in outlook.collect()}
    assert len(got) == 8 and {r.outlook_date for r in got.values()} == {DAY(2024, 8, 1), DAY(2024, 8, 2)}
    first, second = got[0, "random_forest"], got[1, "random_forest"]
    assert (first.similarity, first.adjusted_probability, first.band, first.is_rainy, first.rain_hours, first.max_hourly_rn) == (pytest.approx(1), pytest.approx(0.52), "high", 1, 24, 50)
    assert (second.avg_temp, second.precipitation, second.humidity, second.similarity) == tuple(map(pytest.approx, (26.7, 23.78, 100, 0.29275)))
    assert (second.adjusted_probability, second.band, second.rain_hours) == (0.45, "medium", 5)
    assert got[1, "lstm_cnn"].adjusted_probability == pytest.approx(0.1 * (1 + 0.29275 * 0.2))
    grid = {r.outlook_date.day: r for r in sn.outlook_matrix(outlook).collect()}
    assert (grid[1].mean_similarity, grid[1].random_forest, grid[1].xgboost) == (pytest.approx(1), 3, 2)
    assert (grid[2].random_forest, grid[2].lstm_cnn, grid[2].transformer) == (2, 1, 2)


def test_conditions_use_fresh_answers_known_by_then(spark):
    at = lambda h, m=0: dt.datetime(2024, 1, 2, h, m)
    reading = lambda time, t, p=None, sky=None: (time, t, None, None, None, p, sky)
    rows = [(1, "A", "nowcast", at(9, 5), [reading(at(8), 1.0)]), (2, "A", "nowcast", at(9, 40), [reading(at(9), 2.0)]), (3, "A", "nowcast", at(10, 5), [reading(at(10), 99.0)]),
            (4, "A", "hourly", at(6), [reading(at(5), 3.0, 990.0)]), (5, "A", "daily", at(0), [reading(dt.datetime(2024, 1, 1), 4.0)]),
            (6, "A", "forecast", at(9), [reading(at(9), 5.0, sky="흐림"), reading(at(11), 7.0, sky="맑음"), reading(at(10), 6.0, sky="구름많음")]),
            (7, "B", "nowcast", at(1), [reading(at(0), 8.0)]), (8, "C", "hourly", at(9), [reading(at(8), 9.0, 1001.0)])]
    answers = spark.createDataFrame(rows, f"response_id long, station_id string, feed string, known_at timestamp_ntz, readings array<struct<{READING.replace(' ', ':').replace(',:', ',')}>>")
    asked = spark.createDataFrame([("A", at(10)), ("A", at(9, 10)), ("B", at(10)), ("B", at(2)), ("C", at(10)), ("D", at(10))], "station_id string, as_of timestamp_ntz")
    got = {(r.station_id, r.as_of): r for r in fuse_conditions(asked, answers).collect()}
    assert set(got) == {("A", at(10)), ("A", at(9, 10)), ("B", at(2)), ("C", at(10))}
    a = got["A", at(10)]
    # the hourly answer is four hours old, and the nowcast of 10:05 is not known yet
    assert (a.temperature, a.pressure, a.sky, a.feeds) == (2.0, 1013.0, "구름많음", ["nowcast", "daily", "forecast"])
    assert (a.daily_temperature, a.hourly_temperature, a.forecast_temperature) == (4.0, None, 6.0)
    assert (got["A", at(9, 10)].temperature, got["A", at(9, 10)].sky) == (1.0, "구름많음")
    assert (got["C", at(10)].temperature, got["C", at(10)].pressure, got["C", at(10)].hourly_temperature) == (20.0, 1001.0, 9.0)


def test_first_listed_model_wins_ties(spark):
    df = spark.createDataFrame([("transformer", 0.9, 0.8, 0.5, 0.5, 0.5), ("xgboost", 0.9, 0.6, 0.5, 0.5, 0.5), ("another", None, 0.7, None, None, 0.4)],
                               "model string, auc double, accuracy double, precision double, recall double, f1_score double")
    got = {r.model: tuple(r)[1:] for r in model_leaderboard(df).collect()}
    mean = pytest.approx(0.7)
    assert got == {"transformer": (pytest.approx(0.64), False, False, True, mean), "xgboost": (pytest.approx(0.6), True, True, False, mean), "another": (pytest.approx(0.22), False, False, False, mean)}


def _stations(spark, *rows):
    return spark.createDataFrame(list(rows), "station_id string, opened_on date, closed_on date")


def test_plans_cut_the_range_into_chunks(spark):
    stations = _stations(spark, ("1", DAY(2023, 12, 24), None), ("2", DAY(1990, 1, 1), DAY(2000, 1, 9)), ("3", DAY(2024, 3, 1), None))
    chunks = lambda grain, **kw: sorted((r.station_id, r.chunk_start, r.chunk_end) for r in plan_backfill(stations, "2024-01-10", **kw).where(F.col("grain") == grain).collect())
    assert chunks("week") == [("1", DAY(2023, 12, 24), DAY(2023, 12, 30)), ("1", DAY(2023, 12, 31), DAY(2023, 12, 31)), ("1", DAY(2024, 1, 1), DAY(2024, 1, 7)), ("1", DAY(2024, 1, 8), DAY(2024, 1, 9))]
    assert chunks("month") == [("1", DAY(2023, 12, 24), DAY(2023, 12, 31)), ("1", DAY(2024, 1, 1), DAY(2024, 1, 9))]
    assert len(chunks("day")) == 17
    assert chunks("day", max_days=2) == [("1", DAY(2024, 1, d), DAY(2024, 1, d)) for d in (7, 8, 9)]


def test_missing_runs_cover_all_days_without_a_reading(spark):
    stations = _stations(spark, ("1", DAY(2024, 1, 1), None), ("2", DAY(2024, 1, 8), DAY(2024, 1, 9)), ("3", DAY(2024, 1, 1), DAY(2024, 1, 2)))
    stored = spark.createDataFrame([("1", DAY(2024, 1, d)) for d in (2, 3, 3, 6)] + [("1", DAY(2023, 1, 1)), ("3", DAY(2024, 1, 1)), ("3", DAY(2024, 1, 2))], "station_id string, obs_date date")
    got = sorted(tuple(r) for r in missing_runs(stations, stored, "2024-01-10").collect())
    assert got == [("1", DAY(2024, 1, 1), DAY(2024, 1, 1), 1), ("1", DAY(2024, 1, 4), DAY(2024, 1, 5), 2), ("1", DAY(2024, 1, 7), DAY(2024, 1, 10), 4), ("2", DAY(2024, 1, 8), DAY(2024, 1, 9), 2)]
