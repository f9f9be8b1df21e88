"""A word-pair language model with Katz backoff, and the log-probability of texts under it.

``fit_katz`` counts words and pairs of neighbouring words and writes them as
two tables, ``words`` and ``pairs``; both grow with the corpus.  Counts are
discounted after Good and Turing.  What the discounts free goes to the words
that never followed a context, in proportion to their own probability, so the
probabilities after every context add up to one.

Every word is told apart as a context and as a follower.  Frequent words, those
that make up one in ``SHARE`` of all tokens, have numbers that all tasks know;
the others go by a hash.  A pair is counted where its rarer word is, so that
neither a common context nor a common follower gathers in one task.

A token backs off from the pair to the word, and from there to "never seen".
That recursion is a sum: the value of the last resort, plus a gain for each
longer match that the tables hold.  Tasks add up the former themselves.  For
the gains they send out which words and pairs their documents hold; what comes
back is one sum a document.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.common import pack, partitions, text_slices, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = b"\xff"  # stands between texts; never occurs in UTF-8
SHARE = 1 << 21  # at most so many words are frequent
PAIR_SHARE = 1 << 19  # at most so many pairs are looked up in place
MAX_DISCOUNTED = 5
WORD = np.uint64(1 << 63)  # marks a rare word
HASHED = np.uint64(1 << 62)  # marks the key of a pair with a rare word
NONE = WORD - np.uint64(1)  # in place of a follower: the key of the context itself


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=keys.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def discounts(sizes: dict[int, int]) -> np.ndarray:
    """What is left of a count of 0, 1, 2, ...: Good-Turing up to the highest count where that is sound, then all of it.

    ``sizes[r]`` is the number of things counted ``r`` times.
    """
    for k in range(MAX_DISCOUNTED, 1, -1):
        n = [sizes.get(r, 0) for r in range(k + 2)]
        if all(n[1:]) and (rest := (k + 1) * n[k + 1] / n[1]) < 1:
            left = np.array([((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) for r in range(1, k + 1)])
            if (left > 0).all() and (left <= 1).all():
                return np.concatenate([[1.0], left, [1.0]])
    return np.ones(2)


def discounted(n: np.ndarray, left: np.ndarray) -> np.ndarray:
    return n * left[np.minimum(n, len(left) - 1)]


@dataclass
class KatzModel:
    """Where the tables lie, and what every task needs to know of them."""

    path: str
    tokens: int
    types: int
    ids: dict[bytes, int]  # frequent words
    counts: np.ndarray  # of frequent words
    word_discounts: np.ndarray
    log_unseen: float  # log10 probability of a word never seen
    pair_discounts: np.ndarray | None = None
    weights: np.ndarray | None = None  # log10 weights of backing off from frequent words
    top_keys: np.ndarray | None = None  # the most frequent pairs
    top_gains: np.ndarray | None = None

    def log_word(self, n: np.ndarray) -> np.ndarray:
        """log10 probability of words counted ``n`` times."""
        return np.log10(discounted(n, self.word_discounts) / (self.tokens + 1))

    def weight(self, total: np.ndarray, seen: np.ndarray, own: np.ndarray) -> np.ndarray:
        """log10 weight of backing off from contexts counted ``total`` times.

        ``seen`` and ``own`` are the discounted counts of their pairs and of the
        followers themselves.  One occurrence is set aside for followers never seen.
        """
        return np.log10((1 - seen / (total + 1)) / (1 - own / (self.tokens + 1)))

    def gains(self, total: np.ndarray, weight: np.ndarray, n: np.ndarray, own: np.ndarray) -> np.ndarray:
        """What pairs counted ``n`` times add to backing off to followers counted ``own`` times."""
        return np.log10(discounted(n, self.pair_discounts) / (total + 1)) - weight - self.log_word(own)


def split(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words, and the place there of each token: first an end, then each text and its end."""
    words = pa.array((b" " + END + b" ").join([b"", *texts, b""]).lower().split(), pa.binary()).dictionary_encode()
    return words.dictionary.to_pylist(), np.asarray(words.indices).astype(np.int64)


def numbers(names: list[bytes], ids: dict[bytes, int]) -> np.ndarray:
    """The numbers of frequent words, and marked hashes of the others."""
    return np.array([ids[w] if w in ids else xxhash.xxh64_intdigest(w, 42) | 1 << 63 for w in names], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_keys(context: np.ndarray, word: np.ndarray, width: int) -> np.ndarray:
    """One number for each pair; small for two of ``width`` frequent words."""
    keys = context * np.uint64(width) + word
    rare = (context | word) >= WORD
    keys[rare] = _mix(_mix(context[rare]) + word[rare]) & NONE | HASHED
    return keys


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column(column)):
            yield batch.slice(start, stop - start)


def _parts(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the keys dealt to each part, in their order."""
    part = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(ends)):
        yield int(p), order[ends[p]:ends[p + 1]]


def _count_words(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 0):
            names, places = split(part.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(np.bincount(places[1:], minlength=len(names)))], ["word", "n"])

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _packed(columns: dict[str, list], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))], list(columns))


def _joined(column: pa.ChunkedArray, read, dtype: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *[read(d) for d in column.to_pylist()]])


def _whole(data: bytes) -> np.ndarray:
    return unpack(data, np.int64)


def _hashes(data: bytes) -> np.ndarray:
    return unpack(data, np.uint64)


HELD = "part int, keys binary, values binary"
COUNTED = "part int, contexts binary, words binary, n binary"
PAIRS = "part int, rare boolean, contexts binary, words binary, n binary, own binary, sizes array<long>"


def _held(keys: np.ndarray, values: np.ndarray, parts: int) -> pa.RecordBatch:
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    rows = [(p, pack_sorted(keys[at]), pack(values[at])) for p, at in _parts(keys, parts)]
    return _packed({name: [r[i] for r in rows] for i, name in enumerate(("part", "keys", "values"))}, HELD)


def _rare_words(spark: SparkSession, model: KatzModel, parts: int) -> DataFrame:
    """Packed rows of rare words and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _held(np.asarray(batch.column(0)).view(np.uint64) | WORD, np.asarray(batch.column(1)).astype(float), parts)

    words = spark.read.parquet(f"{model.path}/words").where(F.col("n") * SHARE < model.tokens)
    return words.select(F.xxhash64("word"), "n").mapInArrow(run, HELD)


def _count_pairs(texts: DataFrame, model: KatzModel, parts: int) -> DataFrame:
    """Packed rows of ``contexts``, their followers ``words``, how often these follow (``n``) and occur at all (``own``).

    All pairs of a rare context have the same ``part``.  ``sizes`` says how many pairs have each small count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 0):
            names, places = split(part.column(0).to_pylist())
            codes = numbers(names, model.ids)
            keys, n = np.unique(places[:-1] * len(names) + places[1:], return_counts=True)
            context, word = (codes[at] for at in np.divmod(keys, len(names)))
            order = np.argsort(context, kind="stable")
            context, word, n = context[order], word[order], n[order]
            rows = [(p, pack_sorted(context[at]), pack(word[at]), pack(n[at])) for p, at in _parts(np.where(word >= WORD, word, context), parts)]
            yield _packed({name: [r[i] for r in rows] for i, name in enumerate(("part", "contexts", "words", "n"))}, COUNTED)

    def merge(counted: pa.Table, held: pa.Table) -> pa.Table:
        context, word = _joined(counted["contexts"], unpack_sorted, np.uint64), _joined(counted["words"], _hashes, np.uint64)
        order = np.lexsort((word, context))
        context, word, n = context[order], word[order], _joined(counted["n"], _whole, np.int64)[order]
        first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1]))[:len(word)])
        context, word, n = context[first], word[first], np.add.reduceat(n, first) if len(n) else n
        keys, counts = _joined(held["keys"], unpack_sorted, np.uint64), _joined(held["values"], lambda d: unpack(d, np.float64), float)
        order, rare, own = np.argsort(keys), word >= WORD, np.zeros(len(word), np.int64)
        own[~rare] = model.counts[word[~rare].astype(np.int64)]
        own[rare] = counts[order[np.searchsorted(keys, word[rare], sorter=order)]]
        frequent = np.flatnonzero(context < WORD)
        groups = [(-1, frequent)] if len(frequent) else []
        rest = np.flatnonzero(context >= WORD)
        groups += [(p, rest[at]) for p, at in _parts(context[rest], parts)]
        return pa.Table.from_batches([_packed({
            "part": [p for p, _ in groups], "rare": [p >= 0 for p, _ in groups], "contexts": [pack_sorted(context[at]) for _, at in groups],
            "words": [pack(word[at]) for _, at in groups], "n": [pack(n[at]) for _, at in groups], "own": [pack(own[at]) for _, at in groups],
            "sizes": [np.bincount(np.minimum(n[at], MAX_DISCOUNTED + 2), minlength=MAX_DISCOUNTED + 3)[:-1] for _, at in groups]}, PAIRS)])

    words = _rare_words(texts.sparkSession, model, parts)
    return texts.mapInArrow(run, COUNTED).groupBy("part").cogroup(words.groupBy("part")).applyInArrow(merge, PAIRS)


def _unpacked(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """``contexts``, ``words``, ``n`` and ``own`` of packed pairs."""
    read = {"contexts": (unpack_sorted, np.uint64), "words": (_hashes, np.uint64), "n": (_whole, np.int64), "own": (_whole, np.int64)}
    return tuple(_joined(rows[name], *how) for name, how in read.items())


def _sizes(pairs: DataFrame) -> DataFrame:
    """One row: how many pairs have each small count, from 0 on."""
    return pairs.agg(*[F.coalesce(F.sum(F.col("sizes")[n]), F.lit(0)) for n in range(MAX_DISCOUNTED + 2)])


def fit_katz(df: DataFrame, path: str, text_col: str = "text") -> KatzModel:
    """Count the words and pairs of all texts into tables under ``path``.

    Only A-Z are lower-cased; ASCII white space parts words.  Each text ends
    with an end token, which is also the context of its first word.  Null texts
    are empty; repeated rows count again; without rows, every word is unseen.
    """
    spark = df.sparkSession
    texts = df.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    _count_words(texts).where("n > 0").write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") * SHARE >= tokens).orderBy(F.desc("n"), "word").collect()
    of_words = dict(words.where(F.col("n") <= MAX_DISCOUNTED + 1).groupBy("n").count().collect())
    left = discounts(of_words)
    lost = sum(r * n * (1 - left[r]) for r, n in of_words.items() if r < len(left))
    model = KatzModel(path, tokens, types, {bytes(r.word): i for i, r in enumerate(frequent)}, np.array([r.n for r in frequent], np.int64),
                      left, float(np.log10((lost + 1) / (tokens + 1))))
    _count_pairs(texts, model, partitions(spark)).write.parquet(f"{path}/pairs")
    model.pair_discounts = discounts(dict(enumerate(_sizes(spark.read.parquet(f"{path}/pairs")).first())))
    _weigh_frequent(spark, model)
    return model


def _weigh_frequent(spark: SparkSession, model: KatzModel) -> None:
    """Give ``model`` the weights of frequent contexts, and the gains of the most frequent pairs."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, _, n, own = _unpacked(batch)
            contexts, first = np.unique(context.astype(np.int64), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(contexts), *[pa.array(np.bincount(first, discounted(*v), len(contexts))) for v in (
                (n, model.pair_discounts), (own, model.word_discounts))]], ["context", "seen", "own"])

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, n, own = _unpacked(batch)
            at = n * PAIR_SHARE >= model.tokens
            yield pa.RecordBatch.from_arrays([pa.array(c[at].astype(np.int64)) for c in (context, word, n, own)], ["context", "word", "n", "own"])

    pairs = spark.read.parquet(f"{model.path}/pairs").where("not rare")
    rows = pairs.mapInArrow(sums, "context long, seen double, own double").groupBy("context").agg(F.sum("seen"), F.sum("own")).collect()
    context, seen, own = np.array(rows, float).reshape(-1, 3).T
    model.weights = np.zeros(len(model.ids))
    context = context.astype(np.int64)
    model.weights[context] = model.weight(model.counts[context], seen, own)
    rows = pairs.mapInArrow(top, "context long, word long, n long, own long").orderBy("context", "word").collect()
    context, word, n, own = np.array(rows, np.int64).reshape(-1, 4).T
    model.top_keys = pair_keys(context.astype(np.uint64), word.astype(np.uint64), len(model.ids))
    model.top_gains = model.gains(model.counts[context], model.weights[context], n, own)


def _gains(spark: SparkSession, shared: Broadcast, parts: int) -> DataFrame:
    """Packed rows of ``keys`` with their ``values``.

    These are counts of rare words and of pairs of frequent words, whose gains
    follow from them, and the gains of other pairs and weights of rare contexts.
    """
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            context, word, n, own = _unpacked(batch)
            at, values, rare = context.astype(np.int64), n.astype(float), word >= WORD
            values[rare] = model.gains(model.counts[at[rare]], model.weights[at[rare]], n[rare], own[rare])
            yield _held(pair_keys(context, word, len(model.ids)), values, parts)

    def rare(group: pa.Table) -> pa.Table:
        model = shared.value
        context, word, n, own = _unpacked(group)
        contexts, at = np.unique(context, return_inverse=True)
        total, seen, mass = (np.bincount(at, v) for v in (n, discounted(n, model.pair_discounts), discounted(own, model.word_discounts)))
        weight = model.weight(total, seen, mass)
        keys = [pair_keys(context, word, len(model.ids)), pair_keys(contexts, np.full(len(contexts), NONE), len(model.ids))]
        return pa.Table.from_batches([_held(np.concatenate(keys), np.concatenate([model.gains(total[at], weight[at], n, own), weight]), parts)])

    pairs = spark.read.parquet(f"{shared.value.path}/pairs").drop("sizes")
    return (pairs.where("not rare").mapInArrow(frequent, HELD).union(pairs.where("rare").groupBy("part").applyInArrow(rare, HELD))
            .union(_rare_words(spark, shared.value, parts)))


def score_texts(df: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every whole text.

    ``score`` is the model's log10 probability of the text and its end.
    ``base_score`` is that of its words alone, with half an occurrence added to
    each type and one type for all unseen ones.  ``n_known`` counts the tokens
    that the model has seen.  Null and empty texts consist of their end.
    Repeated rows and null ids come out as they went in.  Rare words and
    their pairs are told apart by hashes of 62 bits and more.
    """
    spark = df.sparkSession
    parts, last = partitions(spark), len(model.ids)
    shared = spark.sparkContext.broadcast(model)
    lowest = np.log10(0.5)
    total = np.log10(model.tokens + 0.5 * (model.types + 1))
    kind = df.schema[id_col].dataType
    sent = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("chunk", T.LongType()), T.StructField("ids", T.ArrayType(kind)),
                         T.StructField("keys", T.BinaryType()), T.StructField("data", T.BinaryType())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        # what is known of each frequent word, and last of the others
        counts, weights = np.append(model.counts, 0), np.append(model.weights, 0.0)
        log_word = np.append(model.log_word(model.counts), model.log_unseen)
        # the same on every attempt, as a lost task's rows meet those of its first run
        base = TaskContext.get().partitionId() << 32
        for number, part in enumerate(_slices(batches, 1)):
            names, places = split(part.column(1).to_pylist())
            tokens, rows = numbers(names, model.ids)[places], part.num_rows
            row = np.cumsum(places[:-1] == places[0]) - 1
            context, token = tokens[:-1], tokens[1:]
            known = np.minimum(tokens, np.uint64(last)).astype(np.int64)
            rare = token >= WORD
            add = lambda at, values: np.bincount(row[at], values, minlength=rows)
            here = np.stack([np.bincount(row, minlength=rows).astype(float), add(~rare, None),
                             add(slice(None), np.log10(counts + 0.5)[known[1:]]),
                             add(slice(None), weights[known[:-1]] + log_word[known[1:]])], axis=1)
            pairs = pair_keys(context, token, last)
            if len(model.top_keys):
                at = np.minimum(np.searchsorted(model.top_keys, pairs), len(model.top_keys) - 1)
                top = model.top_keys[at] == pairs
                here[:, 3] += add(top, model.top_gains[at[top]])
            else:
                top = np.zeros(len(pairs), bool)
            lone = context >= WORD
            keys = np.concatenate([pairs[~top], pair_keys(context[lone], np.full(lone.sum(), NONE), last), token[rare]])
            order = np.argsort(keys, kind="stable")
            keys, refs = keys[order], np.concatenate([row[~top], row[lone], row[rare]])[order].astype(np.uint32)
            chunk = base + number
            asked = [(p, pack_sorted(keys[at]), pack(refs[at])) for p, at in _parts(keys, parts)]
            ids = pa.ListArray.from_arrays(pa.array([0, rows, *[rows] * len(asked)], pa.int32()), part.column(0), mask=pa.array([False, *[True] * len(asked)]))
            yield pa.RecordBatch.from_arrays([
                pa.array([chunk % parts, *[a[0] for a in asked]], pa.int32()), pa.array([chunk] * (len(asked) + 1)), ids,
                pa.array([None, *[a[1] for a in asked]], pa.binary()), pa.array([pack(here.ravel()), *[a[2] for a in asked]], pa.binary())], sent.names)

    answer = T.StructType([sent["chunk"], sent["ids"], sent["data"]])

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        model = shared.value
        keys = np.concatenate([np.zeros(0, np.uint64), *[unpack_sorted(k) for k in held["keys"].to_pylist()]])
        values = np.concatenate([np.zeros(0), *[unpack(k, np.float64) for k in held["values"].to_pylist()]])
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        data = []
        for wanted, sent_data in zip(asked["keys"].to_pylist(), asked["data"].to_pylist(), strict=True):
            if wanted is None:
                data.append(sent_data)
                continue
            wanted, refs = unpack_sorted(wanted), unpack(sent_data, np.uint32)
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            hit = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
            found, refs, word = values[at[hit]], refs[hit], wanted[hit] >= WORD
            n = found[word].astype(np.int64)
            gains = np.zeros((len(found), 4))
            gains[word, 1], gains[word, 2] = 1, np.log10(n + 0.5) - lowest
            gains[word, 3] = model.log_word(n) - model.log_unseen
            gains[~word, 3] = found[~word]
            named = wanted[hit] < HASHED
            context, follower = np.divmod(wanted[hit][named].astype(np.int64), max(last, 1))
            gains[named, 3] = model.gains(model.counts[context], model.weights[context], found[named].astype(np.int64), model.counts[follower])
            of, places = np.unique(refs, return_inverse=True)
            sums = np.stack([np.bincount(places, gains[:, i], minlength=len(of)) for i in range(4)], axis=1)
            data.append(pack(np.concatenate([of.astype(float), sums.ravel()])))
        return pa.Table.from_arrays([asked["chunk"], asked["ids"], pa.array(data, pa.binary())], answer.names)

    result = T.StructType([df.schema[id_col], *[T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known")], *[T.StructField(n, T.DoubleType()) for n in ("base_score", "score")]])

    def put_together(group: pa.Table) -> pa.Table:
        head = int(np.flatnonzero(np.asarray(group["ids"].is_valid()))[0])
        data = [unpack(d, np.float64) for d in group["data"].to_pylist()]
        sums = data[head].reshape(-1, 4).copy()
        for i, d in enumerate(data):
            if i != head:
                rows = len(d) // 5
                sums[d[:rows].astype(np.int64)] += d[rows:].reshape(-1, 4)
        ids = group["ids"].combine_chunks().slice(head, 1).flatten()
        return pa.Table.from_arrays([ids, *[pa.array(sums[:, i].round().astype(np.int64)) for i in range(2)],
                                     pa.array(sums[:, 2] - sums[:, 0] * total), pa.array(sums[:, 3])], result.names)

    texts = df.select(id_col, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    answers = texts.mapInArrow(ask, sent).groupBy("part").cogroup(_gains(spark, shared, parts).groupBy("part")).applyInArrow(look_up, answer)
    return answers.groupBy("chunk").applyInArrow(put_together, result)
