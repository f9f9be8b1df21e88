"""Token counts by rank-synchronous merging of ragged symbol arrays.

A byte-level BPE vocabulary ranks its merges.  Instead of merging one word
at a time, a batch of distinct pre-tokens is laid out as one flat array of
symbols with a sequence number each.  Every round looks up the rank of all
neighbouring pairs, takes each sequence's lowest rank and merges all its
occurrences at once; sequences without a mergeable pair leave the batch.
What counts is how many symbols survive, so no token id is ever built.

A very long sequence goes through many rounds, each with few merges.  It is
kept as a linked array with the positions of every rank at hand, so that a
round costs what it merges and not what the sequence holds.
"""

from __future__ import annotations

import heapq
import json
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pluvio.llm.common import text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split pattern of byte-level BPE vocabularies of the GPT-2 family.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = np.iinfo(np.int64).max
LONG_PIECE = 2048


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def every_second(first: np.ndarray) -> np.ndarray:
    """Which of some equal pairs merge, given where runs of overlapping ones begin: "aaa" holds "aa" twice, but merges once."""
    order = np.arange(len(first))
    return (order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0


class MergeTable:
    """The merges of a tokenizer file as sorted arrays, and the counting itself."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        self.width = len(vocabulary) + 1
        self.byte_id = np.zeros(256, np.int64)
        for char, byte in byte_symbols().items():
            self.byte_id[byte] = vocabulary[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        self.split = regex.compile(SPLIT_PATTERN)
        special = [t["content"] for t in spec.get("added_tokens", ())]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def surviving_long(self, piece: bytes) -> int:
        """How many tokens one long byte sequence ends as."""
        n = alive = len(piece)
        # the last place stands for the end; its symbol is in no pair
        symbols = np.append(self.byte_id[np.frombuffer(piece, np.uint8)], self.width - 1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ranks = np.full(n + 1, NO_RANK)
        places, queue = defaultdict(list), []

        def rank(at: np.ndarray) -> None:
            keys = symbols[at] * self.width + symbols[after[at]]
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks[at] = now = np.where(self.keys[found] == keys, self.ranks[found], NO_RANK)
            for i, r in zip(at.tolist(), now.tolist(), strict=True):
                if r != NO_RANK:
                    if r not in places:
                        heapq.heappush(queue, r)
                    places[r].append(i)

        rank(np.arange(n))
        while queue:
            lowest = heapq.heappop(queue)
            at = np.array(sorted(set(places.pop(lowest))))
            at = at[ranks[at] == lowest]
            if not len(at):
                continue
            at = at[every_second(np.append(True, after[at[:-1]] != at[1:]))]
            gone = after[at]
            symbols[at] = self.made[lowest]
            ranks[gone] = NO_RANK
            after[at] = after[gone]
            before[after[at]] = at
            alive -= len(at)
            left = before[at]
            rank(np.concatenate([left[left >= 0], at]))
        return alive

    def surviving(self, pieces: list[bytes]) -> np.ndarray:
        """How many tokens each non-empty byte sequence ends as."""
        long = {i: self.surviving_long(p) for i, p in enumerate(pieces) if len(p) > LONG_PIECE}
        if long:
            counts = np.ones(len(pieces), np.int64)
            short = np.array([i for i in range(len(pieces)) if i not in long], np.int64)
            counts[list(long)] = list(long.values())
            counts[short] = self.surviving([pieces[i] for i in short.tolist()])
            return counts
        counts = np.ones(len(pieces), np.int64)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.byte_id[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        while len(symbols) > 1:
            keys = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[at] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            counts[owner[starts[done]]] = sizes[done]
            merge = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != NO_RANK))
            merge = merge[every_second(np.append(True, np.diff(merge) != 1)[:len(merge)])]
            symbols[merge] = self.made[ranks[merge]]
            keep = np.repeat(~done, sizes)
            keep[merge + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if len(symbols):
            counts[owner[0]] = 1
        return counts

    def count(self, texts: list[str], known: dict[str, int]) -> list[int]:
        """Tokens of each text; ``known`` remembers the pre-tokens counted before."""
        split, words, extra = self.split.findall, [], []
        for text in texts:
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                words.append([w for part in parts for w in split(part)])
                extra.append(len(parts) - 1)
            else:
                words.append(split(text))
                extra.append(0)
        new = list(set().union(*words).difference(known))
        if new:
            known.update(zip(new, self.surviving([w.encode() for w in new]).tolist(), strict=True))
        return [more + sum(map(known.__getitem__, found)) for more, found in zip(extra, words, strict=True)]


def count_tokens(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", remembered: int = 400_000) -> DataFrame:
    """Bytes and tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library.
    Counts equal that library's: no begin or end tokens, no truncation, and a
    special token's string inside a text counts as that one token.  A null
    text counts as empty, with no bytes and no tokens; repeated rows and null
    ids come out as they went in.  A task remembers at most about
    ``remembered`` distinct pre-tokens at a time; the bound affects speed only.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = df.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([df.schema[id_col], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = MergeTable(spec.value), {}
        for batch in batches:
            texts, counts, sizes = batch.column(1), [], []
            for start, stop in text_slices(texts):
                part = [t or "" for t in texts.slice(start, stop - start).to_pylist()]
                counts += table.count(part, known)
                sizes += [len(t.encode()) for t in part]
                if len(known) > remembered:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=[id_col, "n_bytes", "n_tokens"])

    return df.select(id_col, text_col).mapInArrow(run, schema)
