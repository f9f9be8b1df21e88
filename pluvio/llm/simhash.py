"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints within three bits meet half way: some 64-bit value lies
within one bit of the first and two bits of the second.  So every
fingerprint emits the variants around it, a shuffle brings equal variants
together, and a variant reached over one bit or none links everything that
reached it, with no pair inside the group compared.

Two savings keep the number of variants down.  Fingerprints three bits apart
differ in parity, so only even ones emit two-bit variants; and of three
differing bits two always share a half, so these variants flip two bits of
the same half.  Before that, a cheap round of the same kind on the halves
alone (one of them differs in a bit at most) keeps only fingerprints that
have a possible partner, and tells which half the other bits lie in.  Neither
loses a link.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.common import partitions, settle, text_slices
from pluvio.llm.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_SEED = 42
MAX_DISTANCE = 3


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Only A-Z are lower-cased, and only ASCII white space parts words.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    starts = [0, *ends[:-1].tolist()][: len(words) - width + 1]
    stops = (ends[width - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops, strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[i:i + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col`` and the ``simhash`` (bigint, the 64 bits as a signed value) of every whole text."""
    schema = T.StructType([df.schema[id_col], T.StructField("simhash", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t or "", shingle_words) for start, stop in text_slices(batch.column(1))
                      for t in batch.column(1).slice(start, stop - start).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], names=schema.names)

    return df.select(id_col, text_col).mapInArrow(run, schema)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _with_partner(prints: DataFrame) -> DataFrame:
    """``simhash``, and per half (``high``, ``low``) whether another one has it too, up to one flipped bit.

    A bit separates halves of different parity, so the odd ones alone flip.
    Fingerprints without any partner go.
    """
    halves = F.array(F.struct(F.lit(0).alias("side"), F.shiftrightunsigned("simhash", 32).alias("half")),
                     F.struct(F.lit(1).alias("side"), F.col("simhash").bitwiseAND(0xFFFFFFFF).alias("half")))
    flips = F.array(*[F.lit(0), *[F.lit(1 << i) for i in range(32)]])
    # the side is the 33rd bit, so one number is the key
    key = F.col("half").bitwiseOR(F.shiftleft(F.col("side").cast("long"), 32))
    keys = prints.select("simhash", F.explode(halves).alias("h")).select("simhash", "h.*").select(
        "simhash", F.explode(F.when(F.bit_count("half") % 2 == 1, F.transform(flips, lambda f: key.bitwiseXOR(f))).otherwise(F.array(key))).alias("key"))
    # dealt once, for both the grouping and the join
    keys = keys.repartition("key")
    met = keys.groupBy("key").agg(F.min("simhash").alias("a"), F.max("simhash").alias("b")).where("a != b").select("key")
    side = F.shiftrightunsigned("key", 32) == 1
    return keys.join(met, "key", "left_semi").groupBy("simhash").agg(F.bool_or(~side).alias("high"), F.bool_or(side).alias("low"))


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (``simhash``) that connect all within three bits.

    Every link spans three bits at most, and any two fingerprints that close
    are connected by links; the number of links is at most that of variants.
    """
    single = [1 << i for i in range(64)]
    # Tables of the flips as one-row constants: (near, mask), near = at most one bit flipped.
    table = lambda masks: F.expr(f"array({','.join(f'{_signed(m)}L' for m in masks)})")
    near = table([0, *single])
    in_low, in_high = (table([(1 << a) | (1 << b) for a, b in combinations(half, 2)]) for half in (range(32), range(32, 64)))
    # the few rows make hundreds of variants each, so they are spread over all tasks first
    rows = settle(_with_partner(prints.select("simhash").distinct())).repartition(partitions(prints.sparkSession), "simhash")
    even = rows.where(F.bit_count("simhash") % 2 == 0)
    # a partner that shares one half differs in two or three bits of the other
    far = F.concat(F.when(F.col("low"), in_high).otherwise(table([]).cast("array<long>")), F.when(F.col("high"), in_low).otherwise(table([]).cast("array<long>")))
    reached = (rows.select("simhash", F.lit(True).alias("near"), F.explode(near).alias("mask"))
               .union(even.select("simhash", F.lit(False), F.explode(far)))
               .select("simhash", "near", F.col("simhash").bitwiseXOR(F.col("mask")).alias("variant"))).repartition("variant")
    hubs = (reached.groupBy("variant").agg(F.min(F.when(F.col("near"), F.col("simhash"))).alias("hub"),
                                            F.min("simhash").alias("low"), F.max("simhash").alias("high"))
            .where("hub is not null and low != high").select("variant", "hub"))
    return reached.join(hubs, "variant").where("simhash != hub").select(F.col("hub").alias("a"), F.col("simhash").alias("b")).distinct()


def simhash_components(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Near-duplicate groups: ``id_col``, ``simhash``, ``component_id``.

    Texts whose fingerprints differ in three bits at most are linked;
    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Null, empty and blank texts have fingerprint zero and link like
    any other.  Repeated rows come out repeated; a null id belongs to its
    fingerprint's group but never names it, unless the group has no other.
    """
    rows = settle(fingerprints(df, id_col, text_col, shingle_words))
    groups = settle(rows.groupBy("simhash").agg(F.min(id_col).alias("least")))
    found = connected_components(near_links(groups))
    ids = (groups.join(found, groups["simhash"] == found["node"], "left")
           .select("simhash", "least", F.coalesce("component", "simhash").alias("root")))
    least = ids.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(ids.join(least, "root").select("simhash", "component_id"), "simhash").select(id_col, "simhash", "component_id")
