"""Removal of long repeated byte strings by refining suffix buckets.

As in a suffix array built by bucket pointers, every suffix starts in the
bucket of its first bytes, and a bucket is refined by looking up the bucket
of a later offset: the bucket of ``2n`` bytes at ``i`` is the pair of the
``n``-byte buckets at ``i`` and ``i + n``, and each round reuses what the
last one made.  Bucket identifiers are hashes of their content, so tasks
name the same bucket alike without talking to each other.

Sorting every suffix of a corpus is needless.  A string of ``min_bytes``
holds an anchor, its least bucket identifier of a shorter length, and equal
strings hold equal anchors.  The neighbouring strings with the same anchor
form a run, whose context (all their bytes) is again named by the buckets at
its ends.  The work has two rounds:

1. Anchors alone travel first, and only those that several documents hold are
   followed up.  Their runs are brought together by anchor.  A run whose
   context also occurs in a smaller document is repeated as a whole.  Where an
   anchor has several contexts, the first document of each is examined further.
2. Those few send the bytes of their contexts, which are compared string by
   string at full length.

Both answer with (document, context, repeated strings as bits), and each
document finally removes what its repeated strings cover.  Identifiers
travel as packed arrays: under 2 bytes for each anchor, which stands for 17
bytes of text, and about 12 more where several documents hold it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import pack, partitions, text_slices, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_ID = np.iinfo(np.int64).max
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
# A longer text is examined in pieces of so many strings, which may cut a run but loses no string.
SEGMENT = 1 << 17
# Bytes examined at once, so that the arrays made of them stay in a core's cache.
SCANNED = 1 << 16
POSITION_BITS = np.uint64(24)
RUNS_A_FLUSH = 400_000


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One identifier for each ordered pair of identifiers."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x += b * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    return x


def refine(data: np.ndarray, length: int, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers of all strings of ``keep`` (a power of two) and of ``length`` bytes."""
    ids, n, kept = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 1, None
    while True:
        if n == keep:
            kept = ids
        if 2 * n > length:
            break
        ids = mixed(ids[:-n], ids[n:])
        n *= 2
    return kept, mixed(ids[:len(ids) - (length - n)], ids[length - n:]) if length > n else ids


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = 1
    while 2 * n <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[:len(values) - (width - n)], values[width - n:]) if width > n else values


class Runs:
    """The runs of some documents: for each its document's number, first string, further strings, anchor and context."""

    FIELDS = ("doc", "at", "more", "anchor", "context")

    def __init__(self, texts: list[bytes], min_bytes: int) -> None:
        found, parts, size = [], [], 0
        for doc, text in enumerate(texts):
            for start in range(0, len(text) - min_bytes + 1, SEGMENT):
                part = text[start:start + SEGMENT + min_bytes - 1]
                if parts and size + len(part) > SCANNED:
                    found.append(self._scan(parts, min_bytes))
                    parts, size = [], 0
                parts.append((doc, start, part))
                size += len(part)
        if parts:
            found.append(self._scan(parts, min_bytes))
        for i, name in enumerate(self.FIELDS):
            setattr(self, name, np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.uint64 if i > 2 else np.int64))

    @staticmethod
    def _scan(parts: list[tuple[int, int, bytes]], min_bytes: int) -> list[np.ndarray]:
        anchor_bytes = 1 << max((min_bytes // 3).bit_length() - 1, 0)
        width = min(min_bytes - anchor_bytes + 1, 64)
        short, whole = refine(np.frombuffer(b"".join(p[2] for p in parts), np.uint8), min_bytes, anchor_bytes)
        ranked = (short >> POSITION_BITS << POSITION_BITS) | np.arange(len(short), dtype=np.uint64)
        least = sliding_least(ranked, width)[:len(whole)]
        sizes = np.array([len(p[2]) for p in parts])
        starts = np.cumsum(sizes) - sizes
        strings = sizes - min_bytes + 1
        valid = np.repeat(starts - (np.cumsum(strings) - strings), strings) + np.arange(strings.sum())
        least = least[valid]
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], len(valid)) - 1
        part = np.searchsorted(starts, valid[first], side="right") - 1
        low, high = valid[first], valid[last]
        position = (least[first] & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
        return [np.array([p[0] for p in parts])[part], low - starts[part] + np.array([p[1] for p in parts])[part], high - low,
                short[position], mixed(mixed(whole[low], whole[high]), (high - low).astype(np.uint64))]


def firsts(*keys: np.ndarray) -> np.ndarray:
    """Where a new group of equal keys begins, in arrays sorted by them."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def least_doc(new: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row the smallest document of its group."""
    return np.minimum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1] if len(docs) else docs


def place(ids: np.ndarray, places: int) -> np.ndarray:
    """The group, of ``places``, that an identifier belongs to."""
    return (mixed(ids.astype(np.uint64), ids.astype(np.uint64)) >> np.uint64(33)).astype(np.int64) % places


def pack_docs(docs: np.ndarray) -> bytes:
    """Document ids as differences, which are short where the ids ascend."""
    return pack(np.diff(docs, prepend=np.int64(0)))


def packed(group: np.ndarray, places: int, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row a group, holding its part of every column compressed, by ascending ``doc``."""
    by_doc = np.argsort(columns["doc"])
    group = group[by_doc].astype(np.uint16 if places < 1 << 16 else np.int64)  # short integers sort in linear time
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(places + 1))
    rows = [g for g in range(places) if cuts[g] < cuts[g + 1]]
    order = by_doc[order]
    return pd.DataFrame({"place": np.array(rows, np.int32)} | {
        name: [(pack_docs if name == "doc" else pack)(c[cuts[g]:cuts[g + 1]]) for g in rows]
        for name, c in ((n, c[order]) for n, c in columns.items())})


def unpacked(cells: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[unpack(c, kind) for c in cells]])


def unpacked_docs(cells: pd.Series) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *[np.cumsum(unpack(c, np.int64)) for c in cells]])


def short_anchor(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> np.uint64(32)).astype(np.uint32)


def pack_ascending(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint32(0)))


def unpack_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint32), dtype=np.uint32)


ASKED = "place int, doc binary, anchor binary, context binary, answered binary"
ANSWER = "place int, doc binary, context binary, strings binary"


def _shared_anchors(texts: DataFrame, min_bytes: int, places: int) -> DataFrame:
    """For each group of documents its ``anchors`` that several documents hold, here or anywhere."""

    def send(group: pd.DataFrame) -> pd.DataFrame:
        docs, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for part, raw in _sliced(group):
            runs = Runs(raw, min_bytes)
            docs.append(part["id"].to_numpy(np.int64)[runs.doc])
            anchors.append(short_anchor(runs.anchor))
        docs, anchors = np.concatenate(docs), np.concatenate(anchors)
        order = np.argsort(anchors)
        docs, anchors = docs[order], anchors[order]
        new = firsts(anchors)
        several = (least_doc(new, docs) != ~least_doc(new, ~docs))[new]
        anchors = anchors[new]
        # neighbouring anchors go together, so that their differences are short
        cuts = np.searchsorted(anchors.astype(np.uint64) * np.uint64(places) >> np.uint64(32), np.arange(places + 1))
        parts = [p for p in range(places) if cuts[p] < cuts[p + 1]]
        return pd.DataFrame({"place": np.array(parts, np.int32), "source": np.full(len(parts), group["place"].iat[0], np.int32),
                             "anchors": [pack_ascending(anchors[cuts[p]:cuts[p + 1]]) for p in parts],
                             "several": [pack(several[cuts[p]:cuts[p + 1]]) for p in parts]})

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        sent = [unpack_ascending(a) for a in group["anchors"]]
        anchors, several = np.concatenate(sent), unpacked(group["several"], bool)
        order = np.argsort(anchors)
        new = np.flatnonzero(firsts(anchors[order]))
        wanted = (np.diff(new, append=len(anchors)) > 1) | np.logical_or.reduceat(several[order], new)
        shared = np.zeros(len(anchors), bool)
        shared[order] = np.repeat(wanted, np.diff(new, append=len(anchors)))
        ends = np.cumsum([len(a) for a in sent])
        return pd.DataFrame({"place": group["source"].to_numpy(), "anchors": [
            pack_ascending(a[shared[end - len(a):end]]) for a, end in zip(sent, ends.tolist(), strict=True)]})

    return (texts.groupBy("place").applyInPandas(send, "place int, source int, anchors binary, several binary")
            .groupBy("place").applyInPandas(meet, "place int, anchors binary"))


def _ask(texts: DataFrame, min_bytes: int, places: int) -> DataFrame:
    """The runs whose anchor several documents hold, packed by anchor; equal ones of a task are answered at once but for the first."""

    def flush(docs, anchors, contexts) -> pd.DataFrame:
        docs, anchors, contexts = map(np.concatenate, (docs, anchors, contexts))
        order = np.argsort(contexts)
        docs, anchors, contexts = docs[order], anchors[order], contexts[order]
        new = firsts(contexts, anchors)
        later = docs > least_doc(new, docs)
        own = np.flatnonzero(~later)
        keep = later.copy()
        keep[own[firsts(np.cumsum(new)[own])]] = True
        docs, anchors, contexts, later = docs[keep], anchors[keep], contexts[keep], later[keep]
        return packed(place(anchors, places), places, {
            "doc": docs, "anchor": short_anchor(anchors), "context": contexts, "answered": later})

    def run(group: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        out, held, size = [], ([], [], []), 0
        shared = np.sort(np.concatenate([np.zeros(0, np.uint32), *map(unpack_ascending, shared["anchors"])]))
        for part, raw in _sliced(group) if len(shared) else ():
            runs = Runs(raw, min_bytes)
            anchors = short_anchor(runs.anchor)
            met = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, anchors), len(shared) - 1)] == anchors)
            for values, found in zip(held, (part["id"].to_numpy(np.int64)[runs.doc[met]], runs.anchor[met], runs.context[met]), strict=True):
                values.append(found)
            size += len(met)
            if size > RUNS_A_FLUSH:
                out.append(flush(*held))
                held, size = ([], [], []), 0
        if size:
            out.append(flush(*held))
        return pd.concat(out) if out else pd.DataFrame({"place": [], "doc": [], "anchor": [], "context": [], "answered": []})

    shared = _shared_anchors(texts, min_bytes, places)
    return texts.groupBy("place").cogroup(shared.groupBy("place")).applyInPandas(run, ASKED)


def _answer_runs(asked: DataFrame, places: int) -> DataFrame:
    """Round 1: all strings (every bit) of repeated runs, none of those to examine further."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        docs, anchors = unpacked_docs(group["doc"]), unpacked(group["anchor"], np.uint32)
        contexts, answered = unpacked(group["context"], np.uint64), unpacked(group["answered"], bool)
        order = np.argsort(contexts)
        docs, anchors, contexts, answered = docs[order], anchors[order], contexts[order], answered[order]
        new = firsts(contexts, anchors)
        least = least_doc(new, docs)
        # contexts of one anchor that begin in different documents may share shorter strings
        heads = np.flatnonzero(new)
        heads = heads[np.argsort(anchors[heads])]
        same = firsts(anchors[heads])
        several = np.zeros(len(docs), bool)
        several[heads] = (least_doc(same, least[heads]) != -least_doc(same, -least[heads]))
        repeated = (docs > least) | answered
        keep = repeated | several[np.flatnonzero(new)][np.cumsum(new) - 1]
        strings = np.where(repeated, ALL, np.uint64(0))
        return packed(place(docs[keep], places), places, {"doc": docs[keep], "context": contexts[keep], "strings": strings[keep]})

    return asked.groupBy("place").applyInPandas(run, ANSWER)


class Answers:
    """The answered strings of a group, by document and context."""

    def __init__(self, packed_rows: pd.DataFrame) -> None:
        docs = unpacked_docs(packed_rows["doc"])
        contexts, strings = unpacked(packed_rows["context"], np.uint64), unpacked(packed_rows["strings"], np.uint64)
        keys = mixed(docs.astype(np.uint64), contexts)
        order = np.argsort(keys)
        new = np.flatnonzero(firsts(keys[order]))
        self.keys = keys[order][new]
        self.strings = np.bitwise_or.reduceat(strings[order], new) if len(new) else strings

    def of(self, ids: np.ndarray, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        """For each run whether it has an answer, and the strings answered for it."""
        if not len(self.keys):
            return np.zeros(len(runs.doc), bool), np.zeros(len(runs.doc), np.uint64)
        wanted = mixed(ids[runs.doc].astype(np.uint64), runs.context)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = self.keys[at] == wanted
        return known, np.where(known, self.strings[at], np.uint64(0))


def _spread(low: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``low`` to ``low + more`` of each run, and how far each is from ``low``."""
    sizes = more + 1
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(low, sizes) + step, step


def _sliced(group: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows of a group of packed texts with their bytes, about a segment of text at a time."""
    unzip = zstandard.ZstdDecompressor().decompress
    cut = (np.cumsum(group["size"].to_numpy()) // SEGMENT) if len(group) else []
    for _, part in group.groupby(cut, sort=False):
        yield part, [unzip(t) for t in part["packed"]]


def _examine(texts: DataFrame, answers: DataFrame, min_bytes: int, places: int) -> DataFrame:
    """Round 2: contexts that an anchor's documents do not share, compared string by string."""

    def send(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out, answered = [], Answers(answers)
        for part, raw in _sliced(group):
            ids, runs = part["id"].to_numpy(np.int64), Runs(raw, min_bytes)
            known, strings = answered.of(ids, runs)
            open_ = np.flatnonzero(known & (strings == 0))
            rows = [(raw[d][a:a + m + min_bytes]) for d, a, m in zip(runs.doc[open_].tolist(), runs.at[open_].tolist(), runs.more[open_].tolist(), strict=True)]
            out.append(pd.DataFrame({"place": place(runs.anchor[open_], places), "doc": ids[runs.doc[open_]],
                                     "context": runs.context[open_].view(np.int64), "bytes": rows}))
        if not out:
            return pd.DataFrame({"place": [], "doc": [], "context": [], "size": [], "bytes": []})
        rows = pd.concat(out).drop_duplicates(["doc", "context"])
        made = [(p, pack_docs(g["doc"].to_numpy()), pack(g["context"].to_numpy()), pack(g["bytes"].map(len).to_numpy(np.int32)),
                 pack(np.frombuffer(b"".join(g["bytes"]), np.uint8))) for p, g in rows.sort_values("doc").groupby("place")]
        return pd.DataFrame(made, columns=["place", "doc", "context", "size", "bytes"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        docs, contexts = unpacked_docs(group["doc"]), unpacked(group["context"], np.uint64)
        sizes = unpacked(group["size"], np.int32).astype(np.int64)
        _, whole = refine(unpacked(group["bytes"], np.uint8), min_bytes, 1)
        at, step = _spread(np.cumsum(sizes) - sizes, sizes - min_bytes)
        row = np.repeat(np.arange(len(docs)), sizes - min_bytes + 1)
        order = np.argsort(whole[at])
        owners = docs[row][order]
        later = order[owners > least_doc(firsts(whole[at][order]), owners)]
        strings = np.zeros(len(docs), np.uint64)
        np.bitwise_or.at(strings, row[later], np.uint64(1) << step[later].astype(np.uint64))
        hit = strings > 0
        return packed(place(docs[hit], places), places, {"doc": docs[hit], "context": contexts[hit], "strings": strings[hit]})

    sent = texts.groupBy("place").cogroup(answers.groupBy("place")).applyInPandas(
        send, "place int, doc binary, context binary, size binary, bytes binary")
    return sent.groupBy("place").applyInPandas(compare, ANSWER)


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50,
                   carry: list[str] | None = None) -> DataFrame:
    """What is left of every text once strings seen in smaller documents are removed.

    A byte goes if a string of ``min_bytes`` bytes covers it that also starts
    in a row with a smaller ``id_col`` (a bigint).  Texts count as UTF-8;
    strings never cross rows and are judged on the input.  Returns ``id_col``,
    the columns named in ``carry``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept`` (the remaining bytes, which may begin or end
    inside a character).  Carried columns travel with the texts, which saves
    joining them again.

    A null text is empty.  Rows with equal ids do not count as repeats of
    each other; a null id is larger than all others.
    """
    # one group a partition: groups answer each other in one row a pair, so their number counts twice
    places = partitions(df.sparkSession)
    key = F.coalesce(F.col(id_col), F.lit(NO_ID)).cast("long")
    others = df.select(*carry).schema if carry else None
    loaded = df.select(key.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       (F.to_json(F.struct(*carry)) if carry else F.lit(None).cast("string")).alias("carried"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                raw = [t.encode() for t in batch.column(1).slice(start, stop - start).to_pylist()]
                ids = batch.column(0).slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place(ids.to_numpy(), places).astype(np.int32)), ids, batch.column(2).slice(start, stop - start),
                     pa.array(map(len, raw), pa.int64()), pa.array(map(squeeze, raw), pa.binary())],
                    names=["place", "id", "carried", "size", "packed"])

    def cut(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out, answered = [], Answers(answers)
        for part, raw in _sliced(group):
            runs = Runs(raw, min_bytes)
            _, strings = answered.of(part["id"].to_numpy(np.int64), runs)
            sizes = np.array([len(t) + 1 for t in raw])  # one spare byte keeps removed runs of neighbours apart
            starts = np.cumsum(sizes) - sizes
            hit = np.flatnonzero(strings)
            at, step = _spread(starts[runs.doc[hit]] + runs.at[hit], runs.more[hit])
            at = at[(np.repeat(strings[hit], runs.more[hit] + 1) >> step.astype(np.uint64) & np.uint64(1)).astype(bool)]
            depth = np.zeros(sizes.sum() + 1, np.int32)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + min_bytes, -1)
            gone = np.cumsum(depth[:-1]) > 0
            begins = gone & ~np.append(False, gone[:-1])
            kept = [t if not g.any() else np.frombuffer(t, np.uint8)[~g].tobytes()
                    for t, g in ((t, gone[s:s + len(t)]) for t, s in zip(raw, starts.tolist(), strict=True))]
            out.append(pd.DataFrame({"id": part["id"].to_numpy(), "carried": part["carried"], "n_bytes": sizes - 1, "n_removed": np.add.reduceat(gone, starts, dtype=np.int64),
                                     "n_spans": np.add.reduceat(begins, starts, dtype=np.int64), "kept": kept}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "carried": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []})

    texts = loaded.mapInArrow(pack, "place int, id long, carried string, size long, packed binary")
    answers = _answer_runs(_ask(texts, min_bytes, places), places)
    answers = answers.unionByName(_examine(texts, answers, min_bytes, places))
    left = texts.groupBy("place").cogroup(answers.groupBy("place")).applyInPandas(
        cut, "id long, carried string, n_bytes long, n_removed long, n_spans long, kept binary")
    named = F.when(F.col("id") != NO_ID, F.col("id")).cast(df.schema[id_col].dataType)
    if others:
        left = left.withColumn("carried", F.from_json("carried", others))
    return left.select(named.alias(id_col), *[F.col("carried")[c].alias(c) for c in carry or ()], "n_bytes", "n_removed", "n_spans", "kept")
