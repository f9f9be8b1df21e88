"""Quality rules against plain Python, and URL lists on dated entries made up for the test."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime

import pytest
import xxhash
from pluvio.llm.url_filter import filter_urls


def plain(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_entries_apply_from_listing_to_removal(spark):
    day = lambda d: datetime(2024, 1, d)
    changes = [("Spam.example", "spam", day(5), True), ("spam.example", "spam", day(10), False), ("spam.example", "spam", day(20), True),
               ("*.shop.spam.example.", "shop", day(1), True), ("x.example", "a", day(3), True), ("x.example", "a", day(3), False), (None, "a", day(1), True)]
    urls = [(1, "http://spam.example/a", day(4)), (2, "http://spam.example:80/a", day(5)), (3, "https://WWW.spam.example./", day(9)), (4, "http://spam.example", day(10)),
            (5, "http://notspam.example", day(25)), (6, "http://u@eu.shop.spam.example/?q", day(21)), (7, "http://x.example", day(9)), (8, None, day(9)), (9, "not a url", day(9)),
            (10, "http://spam.example/a", None), (None, "http://spam.example/z", day(30))]
    df = spark.createDataFrame([(*u, "x") for u in urls], "page_id long, url string, fetched_at timestamp, domain string")
    lists = spark.createDataFrame(changes, "domain string, category string, changed_at timestamp, listed boolean")
    got = {r.page_id: (r.domain, sorted(r.categories)) for r in filter_urls(df, lists).collect() if r.blocked}
    assert got == {2: ("spam.example", ["spam"]), 3: ("spam.example", ["spam"]), 6: ("shop.spam.example", ["shop", "spam"]), None: ("spam.example", ["spam"])}
    assert filter_urls(df, lists.limit(0)).where("blocked").count() == 0
    assert filter_urls(df.limit(0), lists).count() == 0


def test_odd_characters_do_not_hide_a_host(spark):
    day = datetime(2024, 1, 1)
    blocked = ["http://spam.example/a|b", "http://spam.example/a b", "http://spam.example/{x}?q=[1]", "http://my_shop.spam.example/", "http://b\u00fccher.example/", "HTTP://u:p@Spam.example:80?x|y", "http://spam.example/%zz"]
    free = ["http://free.example/|http://spam.example/", "http://free.example?u=a@spam.example", "http://[::1]:80/|", "mailto:a@spam.example", "http:///x", ""]
    df = spark.createDataFrame([(i, u, day) for i, u in enumerate(blocked + free)], "page_id long, url string, fetched_at timestamp")
    lists = spark.createDataFrame([(d, "spam", day, True) for d in ("spam.example", "b\u00fccher.example")], "domain string, category string, changed_at timestamp, listed boolean")
    assert {r.url for r in filter_urls(df, lists).collect() if r.blocked} == set(blocked)


def test_hot_hosts_are_judged_like_all_others(spark):
    at = lambda day: datetime(2024, 1, 1 + day)
    changes = [("hot.example", "ads", at(2), True), ("hot.example", "ads", at(6), False), ("b.example", "spam", at(4), True), ("example", "tld", at(8), True)]
    hosts = ["www.hot.example"] * 20 + ["x.b.example", "b.example", "clean.test", "clean.test", None]
    rows = [(i, h and f"http://{h}/{i}", at(i * 7 % 10)) for i, h in enumerate(hosts)]
    span = [("hot.example", 2, 6), ("b.example", 4, 99), ("example", 8, 99)]
    want = {i: any(h and f".{h}".endswith(f".{d}") and a <= i * 7 % 10 < b for d, a, b in span) for i, h in enumerate(hosts)}
    df = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    lists = spark.createDataFrame(changes, "domain string, category string, changed_at timestamp, listed boolean")
    for frequent in (0, 1, 256):
        assert {r.page_id: r.blocked for r in filter_urls(df, lists, frequent_hosts=frequent).collect()} == want
