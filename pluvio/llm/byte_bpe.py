"""Byte-level BPE encoding by overlapping chunks, and decoding.

Short texts are encoded as they are.  A long text is cut into chunks that
overlap.  Every chunk is pre-tokenised on its own, in parallel, and reports
where its pre-tokens begin inside the overlaps.  Pre-tokenisation depends on
nothing before a pre-token's start, so from the first start that two
neighbours share they agree for good: there the text is cut, and the pieces
are encoded in parallel.  Chunks and pieces are dealt by text and number, so
many tasks share one text.  Where neighbours never agree (a word longer than
the overlap), the text stays in one piece from the last agreed cut on.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.common import text_slices
from pluvio.llm.token_counts import SPLIT_PATTERN

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load_ranks(raw: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in raw.splitlines() if line.strip())}


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _encode_rows(df: DataFrame, ranks_path: str, keys: list[str], text_col: str) -> DataFrame:
    """``keys`` and the ``token_ids`` of each text, taken as one piece."""
    raw = df.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))
    schema = T.StructType([df.schema[k] for k in keys] + [T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(raw.value), special_tokens={})
        for batch in batches:
            texts = batch.column(len(keys))
            for start, stop in text_slices(texts):
                ids = [encoding.encode_to_numpy(t or "", disallowed_special=()) for t in texts.slice(start, stop - start).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(start, stop - start) for i in range(len(keys))]
                    + [pa.ListArray.from_arrays(pa.array(ends), flat)], names=schema.names)

    return df.select(*keys, text_col).mapInArrow(run, schema)


def _agreed_cuts(long_texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Each long text with the offsets (ascending, from 0) where its pieces begin."""
    begins = "array<int>"

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for at, text in zip(batch["at"], batch["chunk"], strict=True):
                found = np.array([m.start() for m in split.finditer(text)], np.int32)
                heads.append(found[found < overlap] + at)
                tails.append(found[found >= chunk_chars] + at)
            yield pd.DataFrame({"digest": batch["digest"], "at": batch["at"], "head": heads, "tail": tails})

    last = F.floor((F.length("text") - 1) / chunk_chars).cast("int")
    chunks = (long_texts
              .select("digest", "text", F.explode(F.sequence(F.lit(0), last)).alias("n"))
              .select("digest", (F.col("n") * chunk_chars).alias("at"),
                      F.expr(f"substring(text, n * {chunk_chars} + 1, {chunk_chars + overlap})").alias("chunk")))
    marks = chunks.repartition("digest", "at").mapInPandas(starts, f"digest string, at int, head {begins}, tail {begins}")
    order = Window.partitionBy("digest").orderBy("at")
    shared = F.array_min(F.array_intersect(F.lag("tail").over(order), "head"))
    return (marks.withColumn("cut", F.when(F.col("at") == 0, 0).otherwise(shared))
            .withColumn("sure", F.every(F.col("cut").isNotNull()).over(order))
            .where("sure").groupBy("digest").agg(F.sort_array(F.collect_list("cut")).alias("cuts")))


def encode_texts(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = 32_768, overlap: int = 512) -> DataFrame:
    """``id_col`` and the ``token_ids`` (array of int) of every whole text.

    The ids are those of plain encoding with the rank file ``ranks_path``:
    no special tokens, every match of the split pattern merged by itself.
    Null and empty texts give an empty array.  Texts over ``chunk_chars``
    characters are encoded in pieces, equal ones once; repeated rows and null
    ids come out as they went in.
    """
    rows = df.select(F.col(id_col), F.col(text_col).alias("text"))
    size = F.coalesce(F.length("text"), F.lit(0))
    short = _encode_rows(rows.where(size <= chunk_chars), ranks_path, [id_col], "text")
    long_rows = rows.where(size > chunk_chars).withColumn("digest", F.sha2("text", 256))
    texts = long_rows.select("digest", "text").dropDuplicates(["digest"])
    cuts = _agreed_cuts(texts, chunk_chars, overlap)
    piece = F.expr("substring(text, cut + 1, coalesce(get(cuts, n + 1), length(text)) - cut)")
    pieces = (texts.join(cuts, "digest").select("digest", "text", "cuts", F.posexplode("cuts").alias("n", "cut"))
              .select("digest", "n", piece.alias("piece")))
    encoded = (_encode_rows(pieces.repartition("digest", "n"), ranks_path, ["digest", "n"], "piece").groupBy("digest")
               .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("n", "token_ids"))),
                                          lambda p: p["token_ids"])).alias("token_ids")))
    return short.unionByName(long_rows.select(id_col, "digest").join(encoded, "digest").select(id_col, "token_ids"))


def decode_ids(df: DataFrame, ranks_path: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``df`` with the raw bytes of its token ids in ``out_col``, which replaces a column of that name.

    A null array gives null, an empty one no bytes.
    """
    raw = df.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = load_ranks(raw.value)
        token = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            token[rank] = piece
        for batch in batches:
            yield batch.map(lambda ids: None if ids is None else b"".join(map(token.__getitem__, ids.tolist())))

    return df.withColumn(out_col, F.pandas_udf(run, T.BinaryType())(ids_col))
