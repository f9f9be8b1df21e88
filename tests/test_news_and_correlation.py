"""Merged news and pairwise correlations, with results worked out by hand."""

from __future__ import annotations

import pytest

from pluvio.operators.features import correlation_matrix
from pluvio.operators.news import clean_news, merge_news

HITS = ("result_id long, search_term string, crawl_no int, position int, title string, link string, "
        "description string, pub_date string, collected_at string")


def _hit(result_id, crawl, position, link, title="rain"):
    # Made-up search hits.
    return result_id, "weather", crawl, position, title, link, "text", "2024-01-01", "2024-01-02"


def test_merged_news_keeps_first_appearances_newest_crawl_first(spark):
    hits = spark.createDataFrame([
        _hit(1, 1, 0, "a", "<b>first</b> &quot;a&quot;"), _hit(2, 1, 1, "b"), _hit(3, 1, 2, "a", "again"),
        _hit(4, 2, 0, "b", "later b"), _hit(5, 2, 1, "c"), _hit(6, 3, 0, "c"), _hit(7, 3, 1, "a"),
    ], HITS)
    merged, duplicates = merge_news(clean_news(hits))
    assert sorted((r.no, r.link, r.title, r.first_crawl) for r in merged.collect()) == [
        (1, "c", "rain", 2), (2, "a", 'first "a"', 1), (3, "b", "rain", 1)]
    assert sorted((r.crawl_no, r.rows, r.new_rows, r.duplicates) for r in duplicates.collect()) == [
        (1, 3, 2, 1), (2, 2, 1, 1), (3, 2, 0, 2)]


def test_correlations_use_the_rows_where_both_are_present(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (None, 100.0, 5.0), (50.0, None, 5.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.n, r["corr"]) for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    # deviations (-1, 0, 1) and (-7/3, -1/3, 8/3): 5 / sqrt(2 * 114 / 9)
    assert got[("a", "b")] == (3, pytest.approx(5 / (2 * 114 / 9) ** 0.5))
    assert got[("a", "c")] == (4, None)
    assert got[("b", "c")] == (4, None)
    assert all(r["corr"] is None and r.n == 0 for r in correlation_matrix(df.limit(0), ["a", "b"]).collect())
