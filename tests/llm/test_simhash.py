"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from pluvio.llm.components import connected_components
from pluvio.llm.simhash import fingerprint, near_links, simhash_components


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    bits = 0
    for b in range(64):
        ones = sum(xxhash.xxh64_intdigest(s, 42) >> b & 1 for s in shingles)
        bits |= (2 * ones > len(shingles)) << b
    return bits


def test_fingerprint_by_definition(spark):
    for text in ["", " \n", "One", "one two", "The ÄB cat sat on the mat the cat sat", "a b c " * 50]:
        assert fingerprint(text, 3) == plain_fingerprint(text)
    want = spark.range(1).select(F.xxhash64(F.lit("one two"))).first()[0]
    assert fingerprint("One  two", 3) == want % (1 << 64)


def test_links_connect_exactly_what_lies_within_three_bits(spark):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        p = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 8])):
            prints.add(p)
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5])):
                p ^= 1 << b
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = [(r.a, r.b) for r in near_links(spark.createDataFrame([(p,) for p in signed], "simhash long")).collect()]
    apart = lambda a, b: bin((a ^ b) % (1 << 64)).count("1")
    assert all(0 < apart(a, b) <= 3 for a, b in links)
    close = [(a, b) for a in signed for b in signed if a < b and apart(a, b) <= 3]
    assert len(close) > 30
    assert roots(signed, links) == roots(signed, close)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 40)] + [(7, 7), (3, 5), (3, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    want = roots({n for e in edges for n in e} - {7}, [e for e in edges if e[0] != 7])
    assert got == want


def test_groups_of_odd_rows(spark):
    rows = [(5, None), (4, ""), (9, "a b c d"), (3, "A b  c\nd"), (3, "A b  c\nd"), (None, "a b c d"), (8, "quite another text here")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, simhash int")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash_components(df).collect())
    assert got == [(-1, 3), (3, 3), (3, 3), (4, 4), (5, 4), (8, 8), (9, 3)]
    assert simhash_components(df.limit(0)).count() == 0
