"""Phrase mining: the strongest collocations of each language.

A phrase of two or three words scores by how much oftener it occurs than its
parts.  Words and pairs are counted over the whole corpus; longer phrases grow
from pairs, best bound first.  A phrase that begins with the pair ``x y``
cannot score above ``f(x y) / f(x)``, so only pairs whose bound reaches the
current threshold are extended.  The threshold falls until each language has
enough surviving phrases above it, or no pair is left to extend.

All occurrences are counted as text, with exact arithmetic.  Tasks add up
their own counts before anything is shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.common import settle, text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These bytes end a piece; 0xFF never occurs in UTF-8, so it can stand for them.
BREAK = b"\xff"
BREAKS = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
# Bits of the fixed-size filter that tells tasks which pairs to extend, and of one row of it.
FILTER_BITS, ROW_BITS = 1 << 26, 1 << 15
SCHEMA = "lang string, phrase string, n long"


def tokens(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, int]:
    """Distinct words of some texts, the place of each token's word among them, and the place of the break."""
    joined = BREAK.join([BREAK, *texts, BREAK]).lower().translate(BREAKS)
    words = pa.array(joined.replace(BREAK, b" \xff ").replace(b"\t", b" ").split(b" "), pa.binary()).dictionary_encode()
    names, codes = words.dictionary, np.asarray(words.indices)
    empty = names.index(b"").as_py()
    return names, codes[codes != empty], names.index(BREAK).as_py()


def counted(names: pa.Array, codes: list[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases, given the words at each of their places, and how often each occurs."""
    key = codes[0].astype(np.int64)
    if len(codes) == 3:
        # pairs are renumbered first, so that three words fit in 64 bits
        pairs, key = np.unique(key * len(names) + codes[1], return_inverse=True)
    found, n = np.unique(key * len(names) + codes[-1], return_counts=True)
    parts = [found % len(names)]
    head = found // len(names)
    parts = [head, *parts] if len(codes) == 2 else [pairs[head] // len(names), pairs[head] % len(names), *parts]
    return pc.binary_join_element_wise(*[names.take(pa.array(p)) for p in parts], b" "), n


def bits_of(lang: str, names: pa.Array, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Place in the filter of pairs of words; ``filter_bit`` says the same in Spark."""
    hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in names.to_pylist()], np.uint64)
    mark = np.uint64(xxhash.xxh64_intdigest(lang.encode(), 42) >> 9)
    return ((hashes[first] ^ (hashes[second] >> np.uint64(17)) ^ mark) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def filter_bit(lang: Column, first: Column, second: Column) -> Column:
    mixed = F.xxhash64(first).bitwiseXOR(F.shiftrightunsigned(F.xxhash64(second), 17)).bitwiseXOR(F.shiftrightunsigned(F.xxhash64(lang), 9))
    return mixed.bitwiseAND(FILTER_BITS - 1)


def build_filter(pairs: DataFrame) -> np.ndarray:
    """One bit for every place that a pair (``lang``, ``phrase``) falls on; its size does not depend on their number."""
    words = F.split("phrase", " ")
    bit = filter_bit(F.col("lang"), F.get(words, F.lit(0)), F.get(words, F.lit(1)))
    rows = (pairs.select(bit.alias("bit")).groupBy((F.col("bit") / ROW_BITS).cast("int").alias("row"))
            .agg(F.bitmap_construct_agg((F.col("bit") % ROW_BITS)).alias("bits")))
    found = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, bits in rows.toLocalIterator():
        found[row] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def holds(found: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (found[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def _count(df: DataFrame, phrases) -> DataFrame:
    """Sum the counts that ``phrases(lang, names, codes, gap)`` yields for slices of texts of one language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                for lang in part.column(0).unique().to_pylist():
                    texts = part.column(1).filter(pc.equal(part.column(0), lang)).to_pylist()
                    for found, n in phrases(lang, *tokens(texts)):
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), found.cast(pa.string()), pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    return df.mapInArrow(run, SCHEMA).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def word_and_pair_counts(df: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``n`` of every word and every pair within a piece; the phrase '' counts all words."""
    def phrases(lang, names, codes, gap):
        words = codes[codes != gap]
        n = np.bincount(words, minlength=len(names))
        yield names.take(pa.array(np.flatnonzero(n))), n[n > 0]
        yield pa.array([b""]), np.array([len(words)])
        whole = (codes[:-1] != gap) & (codes[1:] != gap)
        yield counted(names, [codes[:-1][whole], codes[1:][whole]])

    return _count(df, phrases)


def extended_counts(df: DataFrame, heads: np.ndarray, tails: np.ndarray) -> DataFrame:
    """Counts of the phrases of three words that begin with a pair in ``heads`` or end with one in ``tails``."""
    heads, tails = (df.sparkSession.sparkContext.broadcast(f) for f in (heads, tails))

    def phrases(lang, names, codes, gap):
        bits = bits_of(lang, names, codes[:-1], codes[1:])
        whole = (codes[:-2] != gap) & (codes[1:-1] != gap) & (codes[2:] != gap)
        grown = np.flatnonzero(whole & (holds(heads.value, bits[:-1]) | holds(tails.value, bits[1:])))
        yield counted(names, [codes[grown + i] for i in range(3)])

    return _count(df, phrases)


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r``, ``score`` of phrases, by their lowest-scoring cut."""
    words = F.split("phrase", " ")
    cut = lambda start, n: F.array_join(F.slice(words, start, n), " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select("*", cut(F.lit(1), F.col("k")).alias("left"), cut(F.col("k") + 1, F.size(words) - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = F.expr("cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    least = cuts.select("lang", "phrase", "a", F.struct(exact.alias("score"), "k", "l", "r").alias("cut")).groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
    return least.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def threshold(pairs: DataFrame, rank: int) -> DataFrame:
    """``lang`` and the ``floor`` that its ``rank`` best pairs reach, ties included; 0 with fewer pairs."""
    upwards = Window.partitionBy("lang").orderBy(F.desc("score"))
    sizes = pairs.groupBy("lang", "score").count().withColumn("above", F.sum("count").over(upwards))
    return sizes.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("above") >= rank, F.col("score"))), F.lit(0)).alias("floor"))


def mine_phrases(df: DataFrame, lang_col: str = "lang", text_col: str = "text", top: int = 2000, min_count: int = 10, start: int | None = None) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are parted by spaces and tabs and only A-Z are lower-cased; phrases
    of two or three words do not cross ``.,;:!?`` or the end of a line.  ``a``
    counts the phrase, which needs ``min_count``; ``n`` counts all words of the
    language.  The score is the least over the ways to cut the phrase in two of
    a million times ``a * a / (l * r)``, rounded down, where ``l`` and ``r``
    count the two parts.  A pair goes if a counted phrase around it occurs at
    least half as often.  Higher counts, then smaller phrases win ties.

    A null language is ``und``; null and empty texts have no words; repeated
    rows count again.  ``start`` pairs a language are looked at first, eight
    times as many in each later round; it affects speed only.
    """
    docs = df.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts = settle(word_and_pair_counts(docs).where((F.col("n") >= min_count) | (F.col("phrase") == "")))
    pairs = scored(counts.where("instr(phrase, ' ') > 0"), counts)
    # an extension of "x y" scores f(x y) / f(x) at most
    pairs = settle(pairs.withColumn("bound", F.expr("cast(1000000 as decimal(7, 0)) * a div l")))
    rank, done = start or 2 * top, None
    while True:
        floors = settle(threshold(pairs, rank))
        open_pairs = pairs.join(floors, "lang") if done is None else pairs.join(floors, "lang").join(done.select("lang").distinct(), "lang", "left_anti")
        heads, tails = open_pairs.where("bound >= floor"), open_pairs.where("score >= floor")
        pending = docs if done is None else docs.join(done.select("lang").distinct(), "lang", "left_anti")
        triples = settle(extended_counts(pending, build_filter(heads), build_filter(tails)).where(F.col("n") >= min_count))
        inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
        around = triples.select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
        left = tails.join(around, ["lang", "phrase"], "left").where("longest is null or 100 * longest < 50 * a")
        columns = ["lang", "phrase", "a", "l", "r", "score", "floor"]
        found = left.select(columns).union(scored(triples, counts).join(floors, "lang").where("score >= floor").select(columns))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        found = settle(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        # a language is settled once it is full, or nothing lies below its threshold
        full = found.groupBy("lang").agg(F.max("rank").alias("held"), F.max("floor").alias("floor")).where((F.col("held") >= top) | (F.col("floor") == 0))
        settled = found.join(full.select("lang"), "lang", "left_semi")
        done = settled if done is None else settle(done.union(settled))
        if floors.join(done.select("lang").distinct(), "lang", "left_anti").where("floor > 0").isEmpty():
            break
        rank *= 8
    words = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    return done.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
