"""Copied and re-parameterised benchmark items on rows made up for the test."""

from __future__ import annotations

from pluvio.llm.decontaminate import find_leaks

ITEM = "A train leaves Boston at 9 and travels 120 km in 3 hours while Boston sleeps. How fast does the train go?"


def test_finds_copies_and_other_values_but_not_mixed_ones(spark):
    other = ITEM.replace("Boston", "Paris").replace("120", "75").replace("km", "miles")
    mixed = other.replace("while Paris", "while Rome")
    rows = [(1, f"intro words here {ITEM} and more"), (2, f"Some text. {other} The end."), (3, mixed), (4, ITEM[:60]),
            (5, None), (6, ""), (7, "nothing in common with it at all"), (None, ITEM), (8, (other + " ") * 2 + ITEM)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, window int")
    items = spark.createDataFrame([(9, ITEM), (10, None), (11, "too short"), (9, ITEM)], "item_id long, text string")
    for bound in (1_000_000, 0):
        got = {(r.doc_id, r.item_id): r.same_values for r in find_leaks(docs, items, filter_windows=bound).collect()}
        assert got == {(1, 9): True, (2, 9): False, (None, 9): True, (8, 9): False}
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_finds_copies_in_another_case(spark):
    docs = spark.createDataFrame([(1, f"INTRO {ITEM.upper()} END"), (2, f"intro {ITEM.lower()} end"), (3, ITEM.upper().replace("BOSTON", "ROME"))], "doc_id long, text string")
    for item in (ITEM, ITEM.upper()):
        items = spark.createDataFrame([(9, item)], "item_id long, text string")
        for bound in (1_000_000, 0):
            assert {(r.doc_id, r.share, r.same_values) for r in find_leaks(docs, items, filter_windows=bound).collect()} == {(1, 1.0, True), (2, 1.0, True)}


def test_different_values_may_become_the_same(spark):
    item = "If Anna has 3 apples and buys 5 more apples at the market, how many apples does she carry home?"
    docs = spark.createDataFrame([(1, item.replace("3", "4").replace("5", "4"))], "doc_id long, text string")
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert [(r.share, r.same_values) for r in find_leaks(docs, items).collect()] == [(1.0, False)]


def test_one_contradicting_value_costs_only_its_windows(spark):
    item = "Anna has 3 apples " + " ".join(f"word{i}" for i in range(40)) + " and then 3 pears, also 3 plums"
    docs = spark.createDataFrame([(1, item.replace("3 apples", "7 apples"))], "doc_id long, text string")
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert [(0.8 < r.share < 1, r.same_values) for r in find_leaks(docs, items).collect()] == [(True, True)]


def test_words_beside_a_no_break_space_count_with_any_benchmark_size(spark):
    item = "which river flows\u00a0through seven old towns before it reaches the sea"
    docs, items = (spark.createDataFrame([(1, item)], f"{name} long, text string") for name in ("doc_id", "item_id"))
    for bound in (1_000_000, 0):
        assert [r.share for r in find_leaks(docs, items, filter_windows=bound).collect()] == [1.0]


def test_shared_phrases_bring_no_pair_about_and_lose_none(spark):
    phrase = "which of the following statements about the subject is certainly true"
    items = [(i, f"{phrase} " + " ".join(f"w{(i * k) % 53}x" for k in range(1, 13))) for i in range(1, 60)]
    docs = [(i, f"intro {t} end") for i, t in items[::3]] + [(1000 + i, phrase + f" filler{i} text") for i in range(50)]
    docs += [(2000 + i, t.rsplit(" ", 3)[0]) for i, t in items[::5]]
    places = lambda text: {tuple(text.split()[i:i + 5]) for i in range(len(text.split()) - 4)}
    want = set()
    for i, item in items:
        words = item.split()
        spans = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        want |= {(d, i) for d, text in docs if sum(s in places(text) for s in spans) >= 0.8 * len(spans)}
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) > 20
