"""Benchmark decontamination by canonical templates.

Numbers, units and names in a text become typed placeholders, so a question
copied with other values keeps its template.  Windows of template words are
hashed and joined with the benchmark's.  As capitals tell names, windows with
names are also joined with the names as literal words, so a copy in another
case is found too.  The values behind the placeholders
then have to correspond: along one alignment, each value of the item stands
for one value of the document.  Two may become the same one, as small numbers
often do.  Windows that contradict the most frequent choice do not count.

A document must hold most windows of an item, so it holds at least one of any
few more than it may lack.  Only the windows of each item that are rarest in
the documents are joined first; a phrase that thousands of items and documents
share brings no pair about by itself.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.common import settle, text_slices
from pluvio.llm.quality_rules import let

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words that are units when a number stands before them.
UNITS = frozenset("""mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg t lb lbs oz
ml cl l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days
week weeks month months year years eur usd euro euros dollar dollars cent cents pound pounds percent % degrees""".split())
CAPITAL, ENDS, NUMBER, UNIT = 1, 2, 4, 8
FLAGS = 15
NAME_SLOT, NUMBER_SLOT, UNIT_SLOT = 16, 32, 48
EDGES = "!\"#$&'()*+,-./:;<=>?@[\\]^_`{|}~“”‘’«»„…¿¡–—"
CLOSING = "\"')]»”*#$%&"
VALUE = regex.compile(r"\p{N}[\p{N}.,:/]*\p{L}{0,3}%?")


class Template(dict):
    """Codes of words: a hash of the bare lower-cased word with flags in its low bits.

    With ``vocabulary``, words outside it get no hash, as no window could match.
    """

    def __init__(self, vocabulary: frozenset | None = None) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        bare = word.strip(EDGES)
        low = bare.lower()
        flags = CAPITAL if bare[:1].isupper() else NUMBER if bare[:1].isnumeric() and VALUE.fullmatch(bare) else 0
        if low in UNITS:
            flags |= UNIT
        if not word[-1:].isalnum() and word.rstrip(CLOSING)[-1:] in (".", "!", "?", ":"):
            flags |= ENDS
        if self.vocabulary is None or low in self.vocabulary:
            flags |= xxhash.xxh64_intdigest(low) >> 1 & ~FLAGS
        self[word] = flags
        return flags

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The template, and the same with names as literal words: these by hash, slots by their kind, 0 for unknown words."""
        raw = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        inside = np.append(False, (raw[:-1] & ENDS) == 0)
        after_number = np.append(False, (raw[:-1] & NUMBER) > 0)
        literal = raw & ~FLAGS
        units = after_number & ((raw & UNIT) > 0)
        literal[units] = UNIT_SLOT
        literal[(raw & NUMBER) > 0] = NUMBER_SLOT
        return np.where(inside & ((raw & CAPITAL) > 0) & ~units, NAME_SLOT, literal), literal


def windows(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the windows with no unknown word and at least two literal ones."""
    n = len(codes) - size + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    literal = np.cumsum(np.append(0, codes > FLAGS + 48))
    known = np.cumsum(np.append(0, codes != 0))
    at = np.flatnonzero((known[size:] - known[:-size] == size) & (literal[size:] - literal[:-size] >= 2))
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        total = (total ^ codes[at + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return at, total.view(np.int64)


def both_windows(codes: np.ndarray, literal: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the template's windows, then of those with names as literal words, and which these are."""
    at, found = windows(codes, size)
    again, hashes = windows(literal, size)
    names = np.cumsum(np.append(0, codes != literal))
    named = names[again + size] > names[again] if len(again) else np.zeros(0, bool)
    return np.append(at, again[named]), np.append(found, hashes[named]), np.arange(len(at) + named.sum()) >= len(at)


def template_windows(df: DataFrame, id_col: str, text_col: str, size: int, wanted: set[int] | None = None,
                     vocabulary: frozenset | None = None) -> DataFrame:
    """``id``, ``at``, ``window``, ``slots`` (the values behind its placeholders) and ``names`` of every window.

    ``names`` lists the names that the window holds as literal words.  ``wanted`` keeps the windows with these hashes only.
    """
    schema = T.StructType([T.StructField("id", df.schema[id_col].dataType), T.StructField("at", T.IntegerType()),
                           T.StructField("window", T.LongType()), T.StructField("slots", T.ArrayType(T.StringType())),
                           T.StructField("names", T.ArrayType(T.StringType()))])
    shared = df.sparkSession.sparkContext.broadcast((None if wanted is None else np.array(sorted(wanted), np.int64), vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought, words_known = shared.value
        template = Template(words_known)
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                rows, places, hashes, slots, names = [], [], [], [], []
                for row, text in enumerate(batch.column(1).slice(start, stop - start).to_pylist(), start):
                    words = (text or "").split()
                    codes, literal = template.codes(words)
                    at, found, named = both_windows(codes, literal, size)
                    if sought is not None and len(at):
                        hit = sought[np.minimum(np.searchsorted(sought, found), len(sought) - 1)] == found if len(sought) else np.zeros(len(at), bool)
                        at, found, named = at[hit], found[hit], named[hit]
                    for i, by_word in zip(at.tolist(), named.tolist(), strict=True):
                        form = literal if by_word else codes
                        slots.append([words[i + j].strip(EDGES).lower() for j in range(size) if form[i + j] <= 48])
                        names.append([words[i + j].strip(EDGES).lower() for j in range(size) if form[i + j] != codes[i + j]])
                    rows += [row] * len(at)
                    places.append(at)
                    hashes.append(found)
                if len(template) > 500_000:
                    template.clear()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(np.concatenate(places).astype(np.int32)),
                     pa.array(np.concatenate(hashes)), pa.array(slots, pa.list_(pa.string())), pa.array(names, pa.list_(pa.string()))], names=schema.names)

    return df.select(id_col, text_col).mapInArrow(run, schema)


def _vocabulary(benchmark: DataFrame, text_col: str) -> frozenset:
    """The bare words of the benchmark, split as for its templates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {w.strip(EDGES).lower() for text in batch.column(0).to_pylist() for w in (text or "").split()}
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string())], names=["word"])

    return frozenset(r.word for r in benchmark.select(text_col).mapInArrow(run, "word string").distinct().collect())


def consistent(found: Column) -> Column:
    """The windows of one alignment whose ``pairs`` give each item value the document value that most windows give it."""
    pairs = F.array_distinct(F.flatten(found["pairs"]))
    votes = F.transform(pairs, lambda p: F.struct(F.size(F.filter(found, lambda w: F.array_contains(w["pairs"], p))).alias("n"), p.alias("pair")))
    beaten = lambda v: F.exists(votes, lambda o: (o["pair"]["item_slots"] == v["pair"]["item_slots"]) & (o > v))
    wrong = F.transform(F.filter(votes, beaten), lambda v: v["pair"])
    clear = F.size(pairs) == F.size(F.array_distinct(pairs["item_slots"]))
    return F.when(clear, found).otherwise(let(wrong, lambda bad: F.filter(found, lambda w: ~F.arrays_overlap(w["pairs"], bad))))


def rarest_windows(item_windows: DataFrame, found: DataFrame, min_share: float) -> DataFrame:
    """``item`` and ``window``: so many of each item's rarest places that no text with ``min_share`` of all lacks every one."""
    often = found.groupBy("window").agg(F.count("*").alias("often"))
    places = (item_windows.join(often, "window", "left").groupBy("item", "item_at")
              .agg(F.sum(F.coalesce("often", F.lit(0))).alias("often"), F.collect_set("window").alias("windows")))
    item = Window.partitionBy("item")
    may_lack = F.floor(F.count("*").over(item) * (1 - min_share) + 1e-6)
    return (places.withColumn("rank", F.row_number().over(item.orderBy("often", "item_at"))).withColumn("may_lack", may_lack)
            .where("rank <= may_lack + 1").select("item", F.explode("windows").alias("window")).distinct())


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
               text_col: str = "text", window: int = 5, min_share: float = 0.8, filter_windows: int = 1_000_000) -> DataFrame:
    """Documents that hold benchmark items: ``id_col``, ``item_col``, ``share``, ``same_values``.

    ``share`` is how many of the item's template windows the document holds,
    at least ``min_share``; ``same_values`` is false where numbers, names or
    units were exchanged.  Items and texts shorter than a window, null ones
    among them, match nothing.  Repeated rows of an id count as one document.

    A benchmark of up to ``filter_windows`` distinct windows is sent to the
    tasks, which then pass on only windows that it holds; with a larger one
    all windows are shuffled.  The result is the same.
    """
    items = template_windows(benchmark, item_col, text_col, window)
    # windows that exist with literal names only count for items that have no others, as in capitals
    templated = Window.partitionBy("id", "at"), Window.partitionBy("id")
    template = F.size("names") == 0
    items = settle(items.withColumn("here", F.max(template).over(templated[0])).withColumn("any", F.max(template).over(templated[1]))
                   .where("here or not any").drop("here", "any"))
    hashes = items.select("window").distinct()
    wanted = vocabulary = None
    if hashes.count() <= filter_windows:
        wanted, vocabulary = {r.window for r in hashes.collect()}, _vocabulary(benchmark, text_col)
    found = template_windows(documents, id_col, text_col, window, wanted, vocabulary).drop("names")
    if wanted is None:
        found = found.join(hashes, "window", "left_semi")
    found = settle(found)
    item_windows = items.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots"), "names")
    likely = (found.select(F.col("id").alias("doc"), "window").distinct().join(rarest_windows(item_windows, found, min_share), "window")
              .select("doc", "item").distinct().join(item_windows.withColumnRenamed("window", "sought"), "item"))
    met = (likely.join(found, F.col("doc").eqNullSafe(F.col("id")) & (F.col("sought") == F.col("window")))
           .withColumn("shift", F.col("at") - F.col("item_at")))
    kept_names = F.transform("names", lambda name: F.struct(name.alias("item_slots"), name.alias("slots")))
    pairs = F.array_distinct(F.concat(F.arrays_zip("item_slots", "slots"), kept_names))
    aligned = (met.withColumn("pairs", pairs).groupBy("id", "item", "shift").agg(F.collect_set(F.struct("item_at", "pairs")).alias("found"))
               .withColumn("found", consistent(F.col("found"))).select("id", "item", F.explode("found").alias("w")).select("id", "item", "w.*"))
    sizes = items.groupBy(F.col("id").alias("item")).agg(F.countDistinct("at").alias("n"))
    held = aligned.groupBy("id", "item").agg(F.countDistinct("item_at").alias("held"), F.every(F.forall("pairs", lambda p: p["item_slots"] == p["slots"])).alias("same_values"))
    return (held.join(sizes, "item").withColumn("share", F.col("held") / F.col("n")).where(F.col("share") >= min_share)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "same_values"))
