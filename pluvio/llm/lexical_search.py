"""Ranked lexical search: many queries at once over a whole corpus.

Queries share terms, so their scores share sums.  Sets of terms that several
queries hold are mined first; every document's partial score of such a set is
summed once, and queries are put together from them along a graph of sums
(``share_sums``).  Documents are read once for each block of queries.  What
leaves a task is at most ``top`` documents a query.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.common import settle, text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ASCII letters and digits and all other characters belong to terms; only A-Z are lower-cased.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
BLOCK_QUERIES, BLOCK_BYTES = 1024, 256 << 10
# Numbers held at once while a task sums scores.
CELLS = 1 << 22
NO_ID = np.iinfo(np.int64).max


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[dict[object, Counter]]:
    """Queries with their counted terms, in blocks of bounded number and size."""
    rows = queries.select(id_col, F.coalesce(F.col(text_col), F.lit("")).cast("binary")).distinct().orderBy(id_col)
    block, size = {}, 0
    for query, text in rows.toLocalIterator():
        if query not in block and block and (len(block) >= BLOCK_QUERIES or size >= BLOCK_BYTES):
            yield block
            block, size = {}, 0
        block.setdefault(query, Counter()).update(terms_of(bytes(text)))
        size += len(text)
    if block:
        yield block


def share_sums(queries: list[set[int]], leaves: int) -> tuple[list[np.ndarray], list[list[int]]]:
    """Sums that several queries share: ``(levels, parts)``.

    Nodes below ``leaves`` are given.  Each level is an array of pairs of
    earlier nodes, and each pair makes the next new node.  ``parts`` holds the
    nodes that add up to each query.  The pair that most queries hold is
    joined first, until no two queries hold the same pair.
    """
    parts, levels, node = [set(q) for q in queries], [], leaves
    while True:
        holders = Counter(pair for q in parts for pair in combinations(sorted(q), 2))
        taken, level = set(), []
        for pair, n in sorted(holders.items(), key=lambda item: (-item[1], item[0])):
            if n < 2:
                break
            if taken.isdisjoint(pair):
                taken.update(pair)
                level.append(pair)
        if not level:
            return levels, [sorted(q) for q in parts]
        for a, b in level:
            for q in parts:
                if a in q and b in q:
                    q -= {a, b}
                    q.add(node)
            node += 1
        levels.append(np.array(level))


def postings(df: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, number of terms ``n``, and for terms of the vocabulary their ``terms`` and counts ``tf``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                n, terms, tf, ends = [], [], [], [0]
                for text in batch.column(1).slice(start, stop - start).to_pylist():
                    words = terms_of(text)
                    found = Counter(words)
                    held = sorted(vocabulary[t] for t in found.keys() & vocabulary.keys())
                    terms += held
                    tf += [found[names[t]] for t in held]
                    n.append(len(words))
                    ends.append(len(terms))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int64())) for v in (terms, tf)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(n, pa.int64()), *lists], ["id", "n", "terms", "tf"])

    names = list(vocabulary)
    return df.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")).cast("binary")).mapInArrow(
        run, "id long, n long, terms array<long>, tf array<long>")


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Places of each query's ``top`` rows by falling score, then rising id."""
    order = np.lexsort((ids, -score, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < top]


def _search_block(df: DataFrame, block: dict[object, Counter], top: int, id_col: str, text_col: str) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted({t for q in block.values() for t in q}))}
    found = settle(postings(df, vocabulary, id_col, text_col))
    documents, length = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df_of = np.zeros(len(vocabulary), np.int64)
    for term, n in found.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        df_of[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df_of.tolist()], np.int64)

    leaves = sorted({(vocabulary[t], times) for q in block.values() for t, times in q.items()})
    leaf = {key: i for i, key in enumerate(leaves)}
    levels, parts = share_sums([{leaf[vocabulary[t], times] for t, times in q.items()} for q in block.values()], len(leaves))
    nodes = len(leaves) + sum(map(len, levels))
    leaf_term, leaf_times = (np.array([key[i] for key in leaves], np.int64) for i in range(2))
    filled = [i for i, p in enumerate(parts) if p]
    flat, starts = np.array([x for p in parts for x in p], np.int64), np.cumsum([0, *[len(parts[i]) for i in filled]])[:-1]
    width = max(1, CELLS // max(1, nodes + len(flat)))

    def scores(n: np.ndarray, row: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """Score of every filled query (rows) for every document (columns)."""
        m = 75 + 25 * n * documents // max(1, length)
        of_term = np.zeros((len(vocabulary), len(n)), np.int64)
        of_term[term, row] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
        sums = np.empty((nodes, len(n)), np.int64)
        sums[:len(leaves)] = of_term[leaf_term] * leaf_times[:, None]
        done = len(leaves)
        for level in levels:
            np.add(sums[level[:, 0]], sums[level[:, 1]], out=sums[done:done + len(level)])
            done += len(level)
        return np.add.reduceat(sums[flat], starts, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        least = np.ones(len(filled), np.int64)
        for batch in batches:
            ids, n = (np.asarray(c.fill_null(NO_ID)) for c in batch.columns[:2])
            for a in range(0, len(n), width):
                part = batch.slice(a, width)
                row = np.repeat(np.arange(part.num_rows), np.asarray(part.column(2).value_lengths()))
                found = scores(n[a:a + width], row, *[np.asarray(c.flatten()) for c in part.columns[2:]])
                query, at = np.nonzero(found >= least[:, None])
                kept = [np.concatenate(p) for p in zip(kept, (query, ids[a:a + width][at], found[query, at]), strict=True)]
                chosen = best(*kept, top)
                kept = [k[chosen] for k in kept]
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(filled)) == top)
                least[full] = kept[2][np.searchsorted(kept[0], full, side="right") - 1]
        missing = kept[1] == NO_ID
        yield pa.RecordBatch.from_arrays([pa.array(kept[0]), pa.array(kept[1], mask=missing), pa.array(kept[2])], ["query", "id", "score"])

    schema = "query long, id long, score long"
    if not filled or not documents:
        return df.sparkSession.createDataFrame([], schema).withColumn("item", F.lit(None))
    names = list(block)
    item = F.element_at(F.array(*[F.lit(names[i]) for i in filled]), F.col("query").cast("int") + 1)
    return found.mapInArrow(run, schema).withColumn("item", item)


def search(df: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` best documents of every query: ``query_id``, ``rank``, ``id_col``, ``score``.

    Terms are runs of ASCII letters and digits and of any other characters
    beyond ASCII.  Scores grow with a term's count in the document, less so in
    long ones, and with its rarity; they are whole numbers.  Documents with
    score 0 are left out; equal scores rank by id, and a null id comes last.
    Repeated documents rank side by side.  Repeated rows of a query count
    once; the terms of several texts under one id count together.  Null texts
    have no terms.  Ids of documents are integers.
    """
    columns = [query_id, "rank", id_col, "score"]
    types = f"`{query_id}` {queries.schema[query_id].dataType.simpleString()}, rank int, `{id_col}` {df.schema[id_col].dataType.simpleString()}, score long"
    result = df.sparkSession.createDataFrame([], types)
    for block in query_blocks(queries, query_id, query_text):
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = _search_block(df, block, top, id_col, text_col).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        result = result.unionByName(ranked.select(F.col("item").cast(queries.schema[query_id].dataType).alias(query_id), "rank",
                                                  F.col("id").cast(df.schema[id_col].dataType).alias(id_col), "score"))
    return result.select(columns)
