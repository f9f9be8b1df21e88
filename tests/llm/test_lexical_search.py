"""Lexical search against a plain score of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pluvio.llm import lexical_search
from pluvio.llm.lexical_search import search, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, queries, top):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    count, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for t, n in df.items()}
    rows = []
    for q, text in queries:
        scored = []
        for i, c in held:
            m = 100 - 25 + (25 * c.total() * count) // length
            scored.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c), i))
        best = sorted((s, i if i is not None else math.inf) for s, i in scored if s)[:top]
        rows += [(q, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("block", [1024, 7])
def test_search_equals_plain_scores(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block)
    monkeypatch.setattr(lexical_search, "CELLS", 4000)
    rng = random.Random(5)
    words = ["The", "the", "THE", "É", "é", "Été", "x1", "1", "über", "don't", "a_b", "naïve word", *[f"w{i}" for i in range(60)]]
    say = lambda n: "".join(rng.choice(words[:rng.choice([12, 72])]) + rng.choice([" ", "\n", ", ", "\x7f", "-"]) for _ in range(n))
    docs = [(i, say(rng.randint(1, 80))) for i in range(150)] + [(200 + i, "the same words w1 w2") for i in range(40)]
    docs += [(300, None), (301, ""), (302, " ,;"), (None, "w3 w4 the"), (5, "w3 w4 the"), (5, "w3 w4 the"), (303, say(20_000))]
    queries = [(i, say(rng.randint(1, 25))) for i in range(20)] + [(30, "w1 w1 w1 the"), (31, None), (32, "absent"), (33, ".")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    items = spark.createDataFrame([(*q, 1) for q in [*queries, queries[0]]], "item_id int, text string, rank int")
    got = [tuple(r) for r in search(df, items, top=10).orderBy("item_id", "rank").collect()]
    assert got == plain(docs, queries, 10)


def test_nothing_to_search(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(df.limit(0), items).count() == 0
    assert search(df, items.limit(0)).count() == 0
    assert search(df, items.withColumn("text", items["text"].substr(0, 0))).count() == 0
    assert search(df, items).count() == 1


def test_shared_sums_make_up_every_query():
    rng = random.Random(6)
    queries = [{rng.randrange(30) for _ in range(rng.randrange(12))} for _ in range(40)]
    levels, parts = share_sums(queries, 30)
    leaves = [{i} for i in range(30)]
    for level in levels:
        leaves += [leaves[a] | leaves[b] for a, b in level]
    for query, part in zip(queries, parts, strict=True):
        assert sum(len(leaves[p]) for p in part) == len(query)
        assert set().union(*[leaves[p] for p in part]) == query
    assert sum(map(len, parts)) + sum(map(len, levels)) < sum(map(len, queries))
