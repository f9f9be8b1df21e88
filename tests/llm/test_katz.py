"""The backoff model against a plain one in Python, and its probabilities against their sum."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from pluvio.llm import katz
from pluvio.llm.katz import discounts, fit_katz, score_texts
from pluvio.session import new_run_dir

END = None


def words_of(text):
    return [w.decode() for w in (text or "").encode().lower().split()]


class Plain:
    """The model by dictionaries."""

    def __init__(self, texts):
        lines = [[*words_of(t), END] for t in texts]
        self.n = Counter(w for line in lines for w in line)
        self.total = self.n.total()
        self.left = discounts(Counter(self.n.values()))
        self.own = {w: self.cut(c, self.left) / (self.total + 1) for w, c in self.n.items()}
        self.unseen = 1 - sum(self.own.values())
        self.pairs = defaultdict(Counter)
        for line in lines:
            for a, b in zip([END, *line], line, strict=False):
                self.pairs[a][b] += 1
        self.pair_left = discounts(Counter(c for f in self.pairs.values() for c in f.values()))

    @staticmethod
    def cut(c, left):
        return c * left[min(c, len(left) - 1)]

    def probability(self, context, word):
        follow, own = self.pairs.get(context, {}), self.own.get(word, self.unseen)
        if not follow:
            return own
        total = sum(follow.values())
        if word in follow:
            return self.cut(follow[word], self.pair_left) / (total + 1)
        return (1 - sum(self.cut(c, self.pair_left) for c in follow.values()) / (total + 1)) / (1 - sum(self.own[w] for w in follow)) * own

    def score(self, text):
        line = [*words_of(text), END]
        base = sum(math.log10((self.n[w] + 0.5) / (self.total + 0.5 * (len(self.n) + 1))) for w in line)
        return len(line), sum(w in self.n for w in line), base, sum(math.log10(self.probability(a, b)) for a, b in zip([END, *line], line, strict=False))


@pytest.mark.parametrize(("share", "pair_share"), [(1 << 16, 1 << 12), (40, 20)])
def test_scores_equal_a_plain_model(spark, monkeypatch, share, pair_share):
    monkeypatch.setattr(katz, "SHARE", share)
    monkeypatch.setattr(katz, "PAIR_SHARE", pair_share)
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choice(["The", "É", "w\x1fx", *[f"w{int(rng.paretovariate(0.7)) % 300}"] * 9]) + rng.choice(["", "\n", "\t"]) for _ in range(n))
    texts = [say(rng.randint(1, 80)) for _ in range(120)] + [None, "", " \n", "never heard", "the the the", say(4000)]
    plain = Plain(texts[:100])
    for context in ("w1", "w2", END, "w299", "never"):
        assert sum(plain.probability(context, w) for w in [*plain.n, "never"]) == pytest.approx(1)
    rows = [*enumerate(texts), (None, "w1 w2"), (3, texts[3])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    model = fit_katz(df.where("doc_id < 100").dropDuplicates(), new_run_dir(spark, "katz"))
    assert (model.tokens, model.types) == (plain.total, len(plain.n))
    got = sorted((tuple(r) for r in score_texts(df, model).collect()), key=str)
    want = sorted(((i, *plain.score(t)) for i, t in rows), key=str)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want, strict=True):
        assert g[3:] == pytest.approx(w[3:])


def test_an_empty_corpus_knows_nothing(spark):
    df = spark.createDataFrame([("a", "b c"), ("b", None)], "doc_id string, text string")
    model = fit_katz(df.limit(0), new_run_dir(spark, "katz"))
    got = {r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in score_texts(df, model).collect()}
    assert got == {"a": (3, 0, 0.0, 0.0), "b": (1, 0, 0.0, 0.0)}
    assert score_texts(df.limit(0), model).count() == 0


def test_sizes_are_summed_without_a_row_for_each(spark):
    """Each task writes a row for every other task, so a row per size and row would outgrow the pairs."""
    rows = spark.createDataFrame([([0, i, 1, 0, 0, 0, 2],) for i in range(10)], "sizes array<long>")
    got = katz._sizes(rows)
    assert tuple(got.first()) == (0, 45, 10, 0, 0, 0, 20)
    assert tuple(katz._sizes(rows.limit(0)).first()) == (0,) * 7
    assert "Generate" not in got._jdf.queryExecution().toString()
