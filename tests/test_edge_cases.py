"""Thresholds, quirks and worked examples on small rows built here."""

from __future__ import annotations

import datetime as dt
import gc

import pytest
from pyspark.sql import functions as F

from pluvio.functions.calendar import calendar_columns
from pluvio.functions.parsing import hourly_tm_fault, parse_hourly_tm, parse_number
from pluvio.functions.rain import probability_band, rain_features, risk_level
from pluvio.operators import labels, metrics, news, pages, scenarios, scoring, splits
from pluvio.operators.features import station_medians
from pluvio.operators.observations import combine_by_priority
from pluvio.operators.reports import rainfall_class_share

D = dt.date


def periods(spark, rows=None):
    rows = rows or [(15, D(2022, 8, 8), D(2022, 8, 17)), (13, D(2020, 8, 28), D(2020, 9, 3)),
                    (14, D(2020, 9, 1), D(2020, 9, 7))]
    return spark.createDataFrame(rows, "period_id int, start_date date, end_date date")


def test_hourly_time_rules(spark):
    # Landed times made up for the test, including deliberately malformed ones.
    rows = [("2024-01-01 05:00",), ("2024-01-01 05:00:00",), ("2024-01-01 24:00",),
            ("2021-02-30 10:00",), ("",), ("N/A",), (None,)]
    df = spark.createDataFrame(rows, "tm string").select(
        parse_hourly_tm(F.col("tm")).alias("ts"), hourly_tm_fault(F.col("tm")).alias("why"))
    got = [tuple(r) for r in df.collect()]
    assert got[0] == (dt.datetime(2024, 1, 1, 5), None)
    assert got[1] == got[0]
    assert got[2] == (None, "hour_24")
    assert got[3] == (None, "impossible_time")
    assert got[4][0] is None and got[5][0] is None and got[6][0] is None


def test_measure_parsing(spark):
    df = spark.createDataFrame([(" 12.3 ",), ("NaN",), ("-",), ("x",), ("",), ("0",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_number(F.col("v"))).collect()] == \
        [12.3, None, None, None, None, 0.0, None]


def test_hourly_label_stops_at_midnight_of_last_day(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 8, 17, 0),), (dt.datetime(2022, 8, 17, 1),)],
                               "obs_datetime timestamp_ntz")
    out = labels.label_hourly(df, periods(spark)).orderBy("obs_datetime")
    assert [r.flood_risk for r in out.collect()] == [1, 0]


def test_flood_hours_count(spark):
    # Made-up periods: two that overlap and one of a single day.  The last day counts for hours up to its midnight.
    rows = [(1, "2001-03-01", "2001-03-03"), (2, "2001-03-03", "2001-03-04"), (3, "2002-05-05", "2002-05-05")]
    p = spark.createDataFrame([(i, D.fromisoformat(a), D.fromisoformat(b)) for i, a, b in rows],
                              "period_id int, start_date date, end_date date")
    assert labels.flood_hours(p).count() == 74
    assert labels.flood_days(p).count() == 5


def test_daily_label_threshold(spark):
    df = spark.createDataFrame([(D(2015, 1, 1), 29.9), (D(2015, 1, 2), 30.0)], "obs_date date, precipitation double")
    out = labels.label_daily(df, periods(spark)).orderBy("obs_date")
    assert [r.flood_risk for r in out.collect()] == [0, 1]


def test_overlapping_periods_give_one_row(spark):
    df = spark.createDataFrame([(D(2020, 9, 2),)], "obs_date date")
    out = labels.match_period(df, periods(spark)).collect()
    assert len(out) == 1 and out[0].matched_period == "2020-08-28 ~ 2020-09-03" and out[0].period_id == 13


def test_calendar_monday_is_zero(spark):
    df = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 6),)], "d date")
    cal = calendar_columns("d")
    got = df.select(cal["weekday"], cal["is_weekend"]).collect()
    assert [tuple(r) for r in got] == [(0, 0), (5, 1)]


def test_train_rain_hours_half_even(spark):
    df = spark.createDataFrame([(1.5,), (4.5,), (7.5,), (90.0,)], "r double")
    f = rain_features(F.col("r"), "train")
    assert [r[0] for r in df.select(f["rain_hours"]).collect()] == [0, 2, 2, 30]


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([("s", v) for v in (1.0, 2.0, 3.0, 10.0, None)], "station_id string, min_temp double")
    assert station_medians(df, ["min_temp"]).first()["min_temp__median"] == 2.5


def test_rain_classes_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (10.1,)], "precipitation double")
    got = {r.class_label: r.days for r in rainfall_class_share(df).collect()}
    assert got["안전"] == 1 and got["주의"] == 1 and sum(got.values()) == 2


def test_bands_and_levels(spark):
    df = spark.createDataFrame([(20.0, 0.2), (80.0, 0.8)], "s double, p double")
    got = df.select(risk_level(F.col("s")), probability_band(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [(0, "medium"), (3, "very high")]


def _score(spark, rows):
    df = spark.createDataFrame(rows, "model string, probability double, precipitation double, base_risk double")
    return [r.score for r in scoring.calibrate_score(df).collect()]


def test_calibration_examples(spark):
    rows = [("random_forest", 0.1, 30.0, None), ("random_forest", 0.1, 30.1, None),
            ("random_forest", 0.29, 0.0, None)]
    assert _score(spark, rows) == [65.0, 85.0, 28.0]


def test_district_factor_truncates_binary_doubles(spark):
    df = spark.createDataFrame([(90.0, 1.0)], "s double, b double")
    assert df.select(scoring.district_factor(F.col("s"), F.col("b"))).first()[0] == 116.0


def test_fallback_caps_after_district_factor(spark):
    df = spark.createDataFrame([("random_forest", 80.0, 1.0)], "model string, precipitation double, base_risk double")
    r = scoring.fallback_scores(df).first()
    assert (r.raw_score, r.score, r.probability) == (103.0, 100.0, 1.0)


def test_historical_score_examples(spark):
    df = spark.createDataFrame([(0.5, True, 0.85), (0.5, False, 0.85)], "p double, inside boolean, sev double")
    got = df.select(scoring.historical_score(F.col("p"), F.col("inside"), F.col("sev"))).collect()
    assert [r[0] for r in got] == [98, 75]


def test_similarity_of_the_flood_regime_is_severity(spark):
    df = spark.createDataFrame([(1, 25.7, 237.8, 89.3, 0.65)],
                               "scenario_id long, avg_temp double, precipitation double, humidity double, "
                               "flood_severity double")
    assert scenarios.flood_similarity(df).first().similarity == pytest.approx(0.65)


def test_rule_score_example(spark):
    df = spark.createDataFrame([(1, 15.0, 75.0, "rainy", None)],
                               "scenario_id long, precipitation double, humidity double, season_type string, "
                               "precip_sum_3d double")
    got = {r.profile: r.score for r in scoring.rule_scores(df).collect()}
    assert got["additive"] == pytest.approx(22.0) and got["linear"] == pytest.approx(19.5)


def test_validation_faults_in_order(spark):
    df = spark.createDataFrame([(1, None, 130.0, 75.0, " "), (2, 0.0, 100.0, -50.0, "dry")],
                               "scenario_id long, precipitation double, humidity double, avg_temp double, "
                               "season_type string")
    got = {r.scenario_id: (r.faults, r.valid) for r in scenarios.validate_inputs(df).collect()}
    assert got[1] == (["precipitation_missing", "season_type_missing", "humidity_range", "avg_temp_range"], False)
    assert got[2] == ([], True)


def test_district_text_is_trimmed_and_nfc_normalised(spark):
    import unicodedata
    name = "마포구"
    d = spark.createDataFrame([(12, name, 0.95, 0.95, 1.5, 0.5)],
                              "district_id int, district_name string, base_risk double, flood_severity double, "
                              "precipitation_multiplier double, location_factor double")
    s = spark.createDataFrame([(1, " " + unicodedata.normalize("NFD", name) + " "), (2, "없는구"), (3, None)],
                              "scenario_id long, district string")
    got = {r.scenario_id: r.district_id for r in scenarios.match_district(s, d).collect()}
    assert got == {1: 12, 2: None, 3: None}


def test_news_markup(spark):
    df = spark.createDataFrame([("<b>a</b> &amp;quot; &lt;",)], "t string")
    assert df.select(news.strip_markup(F.col("t"))).first()[0] == "a &quot; &lt;"


def test_weather_text_typing(spark):
    df = spark.createDataFrame([(1, "c", None, "-3.5°", "80%", "비"), (2, "c", None, None, "10.5mm", None)],
                               "page_id long, city string, fetched_at timestamp, temperature_text string, "
                               "rain string, condition string")
    df = df.withColumn("fine_dust", F.lit(None).cast("string")).withColumn("ultrafine_dust", F.lit(None).cast("string"))
    got = [(r.temperature, r.rain_mm, r.condition_class) for r in pages.parse_weather_text(df).orderBy("page_id").collect()]
    assert got == [(-3.5, 0.0, "rainy"), (20.0, 10.5, "sunny")]


def test_page_fields_tolerate_unclosed_tags():
    # A page made up for the test, deliberately cut off inside an open tag.
    html = ('<div class="temperature_text"><strong>현재 온도-1.5°</strong></div>'
            '<ul class="summary_list"><li class="sort"><span class="desc">2°</span></li>'
            '<li class="sort"><span class="desc">4mm</span></li></ul>'
            '<ul class="today_chart_list"><li class="item_today">미세먼지<span class="txt">좋음</span></li>'
            '<li class="item_today">초미세먼지<span class="txt">나쁨')
    f = pages.extract_fields(html)
    assert f["temperature_text"] == "현재 온도-1.5°" and f["summary"] == "2°" and f["rain"] == "4mm"
    assert f["fine_dust"] == "좋음" and f["ultrafine_dust"] == "나쁨" and f["condition"] is None


def test_published_report_from_its_matrix(spark):
    cm = spark.createDataFrame([("m", 62235, 2416, 43, 689)], "model string, tn long, fp long, fn long, tp long")
    rep = {r["class"]: r for r in metrics.classification_report(cm).collect()}
    assert round(rep["1"].precision, 4) == 0.2219 and round(rep["1"].recall, 4) == 0.9413
    assert round(rep["1"].f1_score, 4) == 0.3591 and round(rep["0"].accuracy, 4) == 0.9624
    assert round(rep["macro avg"].f1_score, 4) == 0.6699 and round(rep["weighted avg"].f1_score, 4) == 0.9737


def test_roc_auc_matches_pair_counting(spark):
    import random
    rnd = random.Random(7)
    rows = [("m", i, rnd.randint(0, 1), round(rnd.random(), 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "model string, id int, label int, probability double")
    pos = [p for _, _, y, p in rows if y == 1]
    neg = [p for _, _, y, p in rows if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df).first().auc == pytest.approx(want)
    curve = metrics.roc_curve(df).orderBy("point").collect()
    assert curve[0].point == 0 and curve[-1].fpr == 1.0 and curve[-1].tpr == 1.0


def test_sequence_window_counts(spark):
    base = dict(avg_temp=1.0, min_temp=0.0, max_temp=2.0, precipitation=0.0, wind_speed=1.0, humidity=50.0,
                ground_temp=1.0, dew_point=0.0, sea_level_pressure=1000.0, flood_risk=0)
    rows = [dict(base, station_id="s", obs_date=D(2020, 1, 1) + dt.timedelta(days=i)) for i in range(10)]
    df = spark.createDataFrame(rows)
    assert splits.sequence_next_step(df).count() == 3
    assert splits.sequence_same_step(df).count() == 4


def test_daily_row_beats_hourly_rollup(spark):
    cols = ("station_id string, obs_date date, precipitation double, avg_temp double, min_temp double, "
            "max_temp double, humidity double, wind_speed double, sunshine_hours double, is_flood_risk int, "
            "ingest_seq long")
    daily = spark.createDataFrame([("s", D(2020, 1, 1), 5.0, 1.0, 0.0, 2.0, 50.0, 1.0, 3.0, 0, 1)], cols)
    roll = spark.createDataFrame([("s", D(2020, 1, 1), 9.0, 1.0, -4.0, 6.0, 60.0, 2.0, 8.0, 0, 1013.0)],
                                 "station_id string, obs_date date, precipitation double, avg_temp double, "
                                 "min_temp double, max_temp double, humidity double, wind_speed double, "
                                 "sunshine_hours double, is_flood_risk int, pressure double")
    out = combine_by_priority(daily, roll).collect()
    assert len(out) == 1 and out[0].data_type == "daily" and out[0].precipitation == 5.0


def test_pages_with_thousands_of_unclosed_tags(spark):
    # A page made up for the test.
    html = "<div>" * 5000 + '<p class="temperature_text"> 7 </p>'
    assert pages.extract_fields(html)["temperature_text"] == "7"


def test_first_rain_entry_decides():
    entry = '<div class="sort"><span class="desc">{}</span></div>'
    made = lambda *rain: '<div class="summary_list">' + "".join(map(entry.format, rain)) + "</div>"
    assert pages.extract_fields(made("0mm 30%", "5mm"))["rain"] == "0mm"
    assert pages.extract_fields(made("30%", "5mm"))["rain"] == "5mm"


def test_a_page_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        assert pages.extract_fields("<div class='temperature_text'><b>7</div><p>open" * 20)["temperature_text"] == "7"
        assert not any(isinstance(o, pages._Node) for o in gc.get_objects())
    finally:
        gc.enable()
