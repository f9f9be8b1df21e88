"""Evaluation of logged or hold-out predictions ``(model, key..., label, probability)``.

Curves need, for each distinct score, the count of rows scoring at least as
high.  A window over a whole model would put all of a model's distinct
scores in one task, so :func:`descending_totals` splits the score range
into fixed-width buckets: it totals each bucket, turns the bucket totals
into offsets (a small table: models x buckets), and adds each offset to a
running sum within its bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Known model names in their reporting order; other names follow alphabetically.
MODEL_ORDER = ["random_forest", "xgboost", "lstm_cnn", "transformer"]


def model_rank(c):
    """Reporting order of a model name: known models first, in their order."""
    rank = F.lit(len(MODEL_ORDER))
    for i, name in reversed(list(enumerate(MODEL_ORDER))):
        rank = F.when(c == name, F.lit(i)).otherwise(rank)
    return rank


def latest_scores(model_scores: DataFrame) -> DataFrame:
    """Per (model, station, day) the latest score (ties: highest score_id); NULL probabilities dropped."""
    w = Window.partitionBy("model", "station_id", "obs_date").orderBy(
        F.col("scored_at").desc(), F.col("score_id").desc())
    latest = model_scores.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return latest.where(F.col("probability").isNotNull())


def descending_totals(counts: DataFrame, group: list[str], score: str, cols: list[str],
                      buckets: int = 1 << 16) -> DataFrame:
    """For each row (one per group and distinct score): totals of ``cols`` over scores >= its own.

    Adds ``cum_<col>`` for each column of ``cols``.
    """
    b = counts.withColumn("_bucket", F.floor(F.col(score) * buckets).cast("long"))
    totals = b.groupBy(*group, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*group).orderBy(F.desc("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    within = Window.partitionBy(*group, "_bucket").orderBy(F.desc(score)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = b.join(offsets, [*group, "_bucket"])
    return joined.select(
        *counts.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in cols])


def score_counts(preds: DataFrame) -> DataFrame:
    """Positives and negatives per model and distinct probability."""
    return preds.groupBy("model", F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    ).withColumn("distinct", F.lit(1))


def class_totals(preds: DataFrame) -> DataFrame:
    return preds.groupBy("model").agg(
        F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") == 0).alias("N"))


def cumulative(preds: DataFrame) -> DataFrame:
    """Per model and distinct score: counts at that score and at or above it, with class totals."""
    cum = descending_totals(score_counts(preds), ["model"], "threshold", ["pos", "neg", "distinct"])
    return cum.join(class_totals(preds), "model")


def confusion_matrix(preds: DataFrame, threshold: float = 0.5, strict: bool = False) -> DataFrame:
    """tn, fp, fn, tp per model; predicted 1 at ``probability >= threshold`` (``>`` if strict)."""
    p = F.col("probability")
    yhat = (p > threshold) if strict else (p >= threshold)
    y = F.col("label") == 1
    return preds.groupBy("model").agg(
        F.count_if(~y & ~yhat).alias("tn"), F.count_if(~y & yhat).alias("fp"),
        F.count_if(y & ~yhat).alias("fn"), F.count_if(y & yhat).alias("tp"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p, r):
    return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, and accuracy."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, tp + fn

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1_score"), s.cast("long").alias("support"))

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n))
    return confusion.select("model", F.explode(rows).alias("r"), _ratio(tn + tp, n).alias("accuracy")) \
        .select("model", "r.*", "accuracy")


def roc_curve(preds: DataFrame) -> DataFrame:
    """Point 0 at (0, 0), then one point per distinct score in descending order."""
    cum = cumulative(preds)
    points = cum.select(
        "model", F.col("cum_distinct").cast("int").alias("point"), "threshold",
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"))
    origin = class_totals(preds).select(
        "model", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def roc_auc(preds: DataFrame) -> DataFrame:
    """Trapezoid area under the ROC curve (ties count half); NULL for a single class."""
    cum = cumulative(preds)
    # Each distinct score adds neg x (positives ranked strictly above + half the tied positives).
    area = cum.groupBy("model", "P", "N").agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_area"))
    return area.select(
        "model",
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_area") / (F.col("P").cast("double") * F.col("N"))).alias("auc"),
        F.col("P").alias("positives"), F.col("N").alias("negatives"))


def pr_curve(preds: DataFrame) -> DataFrame:
    """Precision and recall at each distinct score."""
    cum = cumulative(preds)
    return cum.select(
        "model", "threshold",
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("recall"))


def average_precision(preds: DataFrame) -> DataFrame:
    """Step sum of recall increments times precision; NULL without positives."""
    cum = cumulative(preds)
    step = (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    return cum.groupBy("model", "P").agg(F.sum(F.when(F.col("P") > 0, step)).alias("_ap")) \
        .select("model", F.when(F.col("P") > 0, F.col("_ap")).alias("average_precision"))


def compare_models(preds: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per model: AUC, accuracy and positive-class precision, recall, F1."""
    report = classification_report(confusion_matrix(preds, threshold)).where(F.col("class") == "1")
    auc = roc_auc(preds).select("model", "auc")
    return report.join(auc, "model", "left").select(
        "model", "auc", "accuracy", "precision", "recall", "f1_score")


def model_leaderboard(metrics: DataFrame) -> DataFrame:
    """Overall score, best-by-F1 / AUC / accuracy flags and mean accuracy per model.

    ``metrics`` has one row per model, so its windows span a handful of rows.
    """
    m = metrics.select("model", *[F.coalesce(c, F.lit(0.0)).alias(c)
                                  for c in ("auc", "accuracy", "precision", "recall", "f1_score")])
    order = [model_rank(F.col("model")), F.col("model")]

    def best(metric):
        w = Window.orderBy(F.desc(metric), *order)
        return F.row_number().over(w) == 1

    overall = (F.col("auc") + F.col("accuracy") + F.col("precision") + F.col("recall")
               + F.col("f1_score")) / 5
    return m.select(
        "model", overall.alias("overall_score"),
        best("f1_score").alias("is_best_f1"), best("auc").alias("is_best_auc"),
        best("accuracy").alias("is_best_accuracy"),
        F.avg("accuracy").over(Window.partitionBy()).alias("mean_accuracy"))
