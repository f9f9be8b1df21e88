"""Train/test splits, scaling statistics, class weights and sequence windows.

The stratified split ranks each class's rows by a seeded hash of the row
key.  The rank is computed without a window over a whole class: rows fall
into hash-prefix buckets (uniform by construction), bucket sizes become
offsets, and rows are numbered within their bucket.  Per-station windows
(chronological split, sequences) run over one station's days, which the
calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.features import FEATURES_16, FEATURES_22, SEQUENCE_9

HASH_BUCKETS = 1 << 12


def seeded_hash(seed: int, *cols: str) -> Column:
    """A non-negative 63-bit hash of the key columns and the seed (stable across runs)."""
    return F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])) % F.lit(2 ** 62)


def hash_rank(df: DataFrame, partition: list[str], key: list[str], seed: int) -> DataFrame:
    """Add ``_rank`` (1-based) within each ``partition`` group in seeded-hash order of ``key``."""
    h = df.withColumn("_h", seeded_hash(seed, *key)) \
        .withColumn("_hb", (F.col("_h") % HASH_BUCKETS).cast("int"))
    sizes = h.groupBy(*partition, "_hb").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*partition, "_hb", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*partition, "_hb").orderBy("_h", *key)
    return h.join(offsets, [*partition, "_hb"]).withColumn(
        "_rank", F.col("_off") + F.row_number().over(within)).drop("_h", "_hb", "_off")


def stratified_split(df: DataFrame, label: str = "flood_risk", test: float = 0.2, seed: int = 42,
                     key: list[str] = ["station_id", "obs_date"]) -> DataFrame:
    """Add ``split``: exactly ceil(test * n) rows of each label class are 'test'."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    ranked = hash_rank(df, [label], key, seed).join(counts, label)
    is_test = F.col("_rank") <= F.ceil(F.col("_class_n") * F.lit(test))
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")) \
        .drop("_rank", "_class_n")


def chronological_split(df: DataFrame, train: float = 0.8, by: str = "station_id",
                        order: str = "obs_date") -> DataFrame:
    """Add ``split``: the first floor(n * train) rows of each station in date order train."""
    w = Window.partitionBy(by).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(by))
    return df.withColumn("_pos", F.row_number().over(w)).withColumn("_n", n).withColumn(
        "split", F.when(F.col("_pos") <= F.floor(F.col("_n") * F.lit(train)), "train")
        .otherwise("test")).drop("_pos", "_n")


def standard_stats(train: DataFrame, cols: list[str] = FEATURES_16) -> DataFrame:
    """n, mean and population std of each feature, one row per feature with its position."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_pop(c).alias(f"{c}__std")]
    wide = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                              F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                              F.col(f"{c}__std").alias("std")) for i, c in enumerate(cols)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def minmax_stats(train: DataFrame, cols: list[str] = SEQUENCE_9) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                              F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                     for i, c in enumerate(cols)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def _stats_row(stats: DataFrame, fields: list[str], cols: list[str]) -> DataFrame:
    """The per-feature statistics pivoted into one row (a fixed, small number of columns)."""
    return stats.groupBy().pivot("feature", cols).agg(*[F.first(f).alias(f) for f in fields])


def apply_standard(df: DataFrame, stats: DataFrame, cols: list[str] = FEATURES_16) -> DataFrame:
    """(x - mean) / std with 0 where std is 0; statistics come from a one-row table."""
    row = _stats_row(stats, ["mean", "std"], cols)
    j = df.crossJoin(F.broadcast(row))
    out = j.select(*df.columns, *[
        F.when(F.col(f"{c}_std") == 0, F.when(F.col(c).isNotNull(), F.lit(0.0)))
        .otherwise((F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_std")).alias(f"{c}__scaled")
        for c in cols])
    for c in cols:
        out = out.withColumn(c, F.col(f"{c}__scaled")).drop(f"{c}__scaled")
    return out


def apply_minmax(df: DataFrame, stats: DataFrame, cols: list[str] = SEQUENCE_9) -> DataFrame:
    """(x - min) / (max - min), 0 where max = min; not clipped."""
    row = _stats_row(stats, ["min", "max"], cols)
    j = df.crossJoin(F.broadcast(row))
    out = j.select(*df.columns, *[
        F.when(F.col(f"{c}_max") == F.col(f"{c}_min"), F.when(F.col(c).isNotNull(), F.lit(0.0)))
        .otherwise((F.col(c) - F.col(f"{c}_min")) / (F.col(f"{c}_max") - F.col(f"{c}_min")))
        .alias(f"{c}__scaled") for c in cols])
    for c in cols:
        out = out.withColumn(c, F.col(f"{c}__scaled")).drop(f"{c}__scaled")
    return out


def class_weights(df: DataFrame, label: str = "flood_risk") -> DataFrame:
    """Balanced weights n / (classes x class rows) for rows with all 22 features present."""
    complete = df.na.drop(subset=FEATURES_22)
    counts = complete.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    # One row per class: the window spans two rows.
    return counts.select("label", "rows", (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w)
                                                                    * F.col("rows"))).alias("weight"))


def complete_sequence_rows(train: DataFrame) -> DataFrame:
    return train.na.drop(subset=SEQUENCE_9)


def sequence_windows(train: DataFrame, size: int = 7, include_current: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Windows of ``size`` kept rows per station, before the row or ending at it.

    Rows with a NULL among the nine measures are dropped first; windows count
    rows, not days, so they may span gaps.  The columns named in ``carry`` stay
    beside the window of their row.
    """
    rows = complete_sequence_rows(train)
    day = F.array(*[F.col(c) for c in SEQUENCE_9])
    lo, hi = (-(size - 1), 0) if include_current else (-size, -1)
    w = Window.partitionBy("station_id").orderBy("obs_date").rowsBetween(lo, hi)
    win = rows.select("station_id", "obs_date", F.col("flood_risk").alias("label"), *carry,
                      F.collect_list(day).over(w).alias("window"))
    return win.where(F.size("window") == size)


def sequence_next_step(train: DataFrame, size: int = 7, carry: tuple[str, ...] = ()) -> DataFrame:
    return sequence_windows(train, size, False, carry).select("station_id", "obs_date", "window", "label", *carry)


def sequence_same_step(train: DataFrame, size: int = 7, carry: tuple[str, ...] = ()) -> DataFrame:
    return sequence_windows(train, size, True, carry).select(
        "station_id", "obs_date", F.flatten("window").alias("features"), "label", *carry)
