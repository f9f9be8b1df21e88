"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics (lengths,
shares of character kinds, repetition).  Each class gets a Gaussian whose
covariance is shrunk towards the pooled one, and a text's score is the
logistic of the difference of the two log densities, computed with cached
Cholesky factors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.common import text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATISTICS = ("words", "word_length", "line_length", "upper", "digits", "symbols", "stops", "marks",
              "distinct_words", "distinct_pairs", "stutter", "top_word", "repeated_lines")

# Kinds of bytes whose shares are counted.
UPPER, DIGIT, SYMBOL, STOP, MARK = range(1, 6)
BYTE_KINDS = {UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", DIGIT: b"0123456789", SYMBOL: b"#*$%&|<>{}[]\\^~=+_@/",
              STOP: b".,;:", MARK: b"!?"}


# Units of ordinary text added to every ratio, so that a text of a few words is not an outlier.
FEW = 20


def kind_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for kind, members in BYTE_KINDS.items():
        table[list(members)] = kind
    return table


def statistics(text: str, kinds: np.ndarray) -> list[float]:
    """The transformed statistics of one whole text, finite for any text."""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    shares = np.bincount(kinds[np.frombuffer(raw, np.uint8)], minlength=6) / (len(raw) + 5 * FEW)
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    return [
        math.log1p(n),
        math.log((len(raw) - n + 5 * FEW) / (n + FEW)),
        math.log((n + 10 * FEW) / (len(lines) + FEW)),
        *np.sqrt(shares[1:]).tolist(),
        math.log((len(counts) + FEW) / (n + FEW)),
        math.log((len(set(zip(words, words[1:], strict=False))) + FEW) / (n + FEW)),
        math.sqrt(sum(map(eq, words, words[1:])) / (n + FEW)),
        math.sqrt(max(counts.values(), default=0) / (n + FEW)),
        (len(lines) - len(set(lines))) / (len(lines) + FEW),
    ]


def document_statistics(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``stats`` (array of double) of every whole text; null counts as empty."""
    kind = pa.list_(pa.float64())
    schema = T.StructType([df.schema[id_col], T.StructField("stats", T.ArrayType(T.DoubleType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = kind_table()
        for batch in batches:
            rows = [statistics(t or "", kinds) for start, stop in text_slices(batch.column(1))
                    for t in batch.column(1).slice(start, stop - start).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=schema.names)

    return df.select(id_col, text_col).mapInArrow(run, schema)


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log offsets of class 0 and class 1; ``prior`` is the share of class 1."""

    prior: float
    means: np.ndarray | None = None
    whiten: np.ndarray | None = None
    offsets: np.ndarray | None = None

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row; the prior alone if a class had no examples."""
        if self.means is None:
            return np.full(len(stats), self.prior)
        log_density = [self.offsets[k] - 0.5 * np.square((stats - self.means[k]) @ self.whiten[k].T).sum(axis=1) for k in (0, 1)]
        return 1 / (1 + np.exp(-np.clip(log_density[1] - log_density[0], -500, 500)))


def fit_quality(examples: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-4) -> QualityModel:
    """Fit the classes on ``examples`` (``stats``, ``label`` 0 or 1).

    Spark sums the moments; only one small matrix a class reaches the driver.
    ``shrinkage`` is the weight of the pooled covariance in each class's own,
    ``ridge`` is added to every variance.
    """
    d = len(STATISTICS)
    wide = F.concat(F.array(F.lit(1.0)), F.col("stats"))
    products = F.flatten(F.transform(wide, lambda x: F.transform(wide, lambda y: x * y)))
    sums = (examples.where(F.col("label").isin(0, 1)).select("label", F.posexplode(products).alias("at", "value"))
            .groupBy("label", "at").agg(F.sum("value").alias("value")).collect())
    moments = np.zeros((2, (d + 1) ** 2))
    for row in sums:
        moments[row["label"], row["at"]] = row["value"]
    moments = moments.reshape(2, d + 1, d + 1)
    n = moments[:, 0, 0]
    if not n.all():
        return QualityModel(float(n[1] / n.sum()) if n.any() else 0.5)
    means = moments[:, 0, 1:] / n[:, None]
    scatter = moments[:, 1:, 1:] - n[:, None, None] * np.einsum("ki,kj->kij", means, means)
    pooled = scatter.sum(axis=0) / n.sum()
    own = scatter / n[:, None, None]
    factors = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled + ridge * np.eye(d))
    offsets = np.log(n / n.sum()) - np.log(np.einsum("kii->ki", factors)).sum(axis=1)
    return QualityModel(float(n[1] / n.sum()), means, np.linalg.inv(factors), offsets)


def labelled(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """``stats`` and ``label`` of the documents with one undisputed label; null ids and labels are left out."""
    known = (labels.groupBy(id_col).agg(F.min(label_col).alias("label"), F.max(label_col).alias("other"))
             .where("label = other").select(id_col, "label"))
    return stats.join(known, id_col).select("stats", "label")


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` with a ``score`` from 0 to 1, the probability of good quality."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.stack(batch.to_numpy())) if len(batch) else [], dtype="float64")

    return stats.withColumn("score", F.pandas_udf(run, T.DoubleType())("stats"))


def text_quality(text_col: str, model: QualityModel):
    """A column with the quality score of each whole text, empty ones included."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = kind_table()
        for batch in batches:
            stats = [statistics(t or "", kinds) for t in batch]
            yield pd.Series(model.score(np.array(stats)) if stats else [], dtype="float64")

    return F.pandas_udf(run, T.DoubleType())(text_col)
