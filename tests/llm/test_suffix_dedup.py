"""Removed repeats against a brute-force search over all strings."""

from __future__ import annotations

import random

import pytest

from pluvio.llm import suffix_dedup
from pluvio.llm.suffix_dedup import remove_repeats


def plain(rows, size=50):
    first = {}
    for doc, text in rows:
        for i in range(len(text) - size + 1):
            key = text[i:i + size]
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if first[text[i:i + size]] < doc:
                gone[i:i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc, len(text), sum(gone), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1])), kept))
    return sorted(out)


def made(rng):
    """Texts from a small alphabet that share passages of many lengths, some repeated inside a text."""
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(2, 9)))
    shared = ["".join(word() for _ in range(n)) for n in (6, 9, 10, 11, 12, 20, 60)]
    rows = [(0, ""), (1, None), (2, "x" * 49), (3, "x" * 50), (4, "x" * 300), (5, "ab" * 60), (6, "ab" * 90)]
    for doc in range(7, 90):
        parts = [rng.choice(shared)[rng.choice([0, 0, 1, 7]):] if rng.random() < 0.5 else word() * rng.choice([1, 1, 12]) for _ in range(rng.randint(1, 9))]
        rows.append((doc, "".join(parts)))
    return rows + [(doc + 200, text) for doc, text in rows[::7]] + [rows[20], (rows[30][0], rows[31][1])]


@pytest.mark.parametrize("segment", [1 << 19, 128])
def test_equals_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(suffix_dedup, "SEGMENT", segment)
    rng = random.Random(segment)
    rows = made(rng)
    rng.shuffle(rows)
    df = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, place int")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(df.repartition(5)).collect())
    want = plain([(d, (t or "").encode()) for d, t in rows])
    assert sum(w[2] > 0 for w in want) > 40
    assert got == want


def test_null_ids_come_last_and_empty_tables_pass(spark):
    text = "a line of sixty bytes that is long enough to be removed once"
    df = spark.createDataFrame([(None, text), (3, text), (None, text)], "doc_id int, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(df).collect()) == [(0, 60), (0, 60), (3, 0)]
    assert remove_repeats(df.limit(0)).collect() == []


def test_texts_without_a_common_passage_send_no_runs(spark, monkeypatch):
    asked, answer = [], suffix_dedup._answer_runs
    monkeypatch.setattr(suffix_dedup, "_answer_runs", lambda runs, places: asked.append(runs) or answer(runs, places))
    rng = random.Random(3)
    own = [(doc, f"{rng.getrandbits(4000):x}") for doc in range(40)]
    copy = [(50, own[7][1])]
    for rows, removed in ((own, 0), (own + copy, len(own[7][1]))):
        left = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sum(r.n_removed for r in left.collect()) == removed
        assert {d for r in asked.pop().collect() for d in suffix_dedup.unpacked_docs([r.doc])} == ({7, 50} if removed else set())
