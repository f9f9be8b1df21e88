"""Mined phrases against counting and scoring every phrase of a small corpus."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from pluvio.llm.phrases import mine_phrases


def plain(rows, top, min_count):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < min_count:
                continue
            if any(len(q) == 3 and b >= min_count and 2 * b >= a and p in (q[:2], q[1:]) for q, b in f.items() if len(p) == 2):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("top", "start"), [(5, 1), (40, 3), (2000, None)])
def test_phrases_equal_plain_counts(spark, top, start):
    rng = random.Random(7)
    fixed = ["New York City", "new york", "il y a", "É é", "a\tb", "x\x1fy z"]
    def say(n):
        words = [rng.choice(fixed) if rng.random() < 0.2 else f"w{int(rng.paretovariate(1)) % 40}" for _ in range(n)]
        return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "? "]) for w in words)
    rows = [(rng.choice(["en", "fr", None]), say(rng.randint(1, 60))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("de", "one two"), ("en", " . , \t"), ("fr", "the same line of words"), *[("fr", "the same line of words")] * 30, ("en", say(5000))]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    got = sorted(tuple(r) for r in mine_phrases(df, top=top, min_count=4, start=start).collect())
    assert got == plain(rows, top, 4)


def test_no_texts_no_phrases(spark):
    df = spark.createDataFrame([("en", "a b")], "lang string, text string")
    assert mine_phrases(df).count() == 0
    assert mine_phrases(df.limit(0)).count() == 0
