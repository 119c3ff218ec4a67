"""Model quality measures computed as aggregates, never by collecting predictions.

* ``threshold_curve``: exact ROC / F1-by-threshold tables.  Rows are counted per distinct
  score and running sums are taken in descending score order, so every distinct score
  appears (nothing is down-sampled) and ``score >= t`` is the positive rule throughout.
* ``class_metrics``: per-class precision, recall, F1 and FPR from one confusion-count
  aggregate, with support-weighted averages.
* ``regression_metrics``: r2, rmse, mse and mae of scored rows in one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_positions


def threshold_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score t (descending) with tp, fp, tpr, fpr and f_measure.

    Rows with score >= t are predicted positive; label 1 is positive.  Returns position
    (1..k), threshold, tp, fp, fpr, tpr, f_measure.  Rates are NULL when there are no
    positives (tpr) or no negatives (fpr).
    """
    counts = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"))
    totals = scored.select(
        F.struct(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("p"),
                 F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("n"))).scalar()
    ranked = with_positions(counts, [("threshold", False)], running_sums=["pos", "neg"])
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn = totals["p"] - tp
    denom = F.lit(2) * tp + fp + fn
    return ranked.select(
        F.col("position").cast("int").alias("position"), "threshold",
        tp.alias("tp"), fp.alias("fp"),
        F.try_divide(fp.cast("double"), totals["n"].cast("double")).alias("fpr"),
        F.try_divide(tp.cast("double"), totals["p"].cast("double")).alias("tpr"),
        F.when(denom == 0, F.lit(0.0)).otherwise(F.lit(2.0) * tp / denom).alias("f_measure"))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points: (0, 0) at position 0, one per distinct score, then (1, 1) at the end."""
    curve = threshold_curve(scored, score, label)
    ends = scored.agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("p"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("n"),
        F.count_distinct(F.col(score)).alias("k"),
        F.count(F.lit(1)).alias("rows"))
    ends = ends.where(F.col("rows") > 0)
    start = ends.select(F.lit(0).alias("position"), F.lit(None).cast("double").alias("threshold"),
                        F.try_divide(F.lit(0.0), F.col("n").cast("double")).alias("fpr"),
                        F.try_divide(F.lit(0.0), F.col("p").cast("double")).alias("tpr"))
    last = ends.select((F.col("k") + 1).cast("int").alias("position"),
                       F.lit(None).cast("double").alias("threshold"),
                       F.try_divide(F.col("n").cast("double"), F.col("n").cast("double")).alias("fpr"),
                       F.try_divide(F.col("p").cast("double"), F.col("p").cast("double")).alias("tpr"))
    return start.unionByName(curve.select("position", "threshold", "fpr", "tpr")).unionByName(last)


def best_threshold(curve: DataFrame) -> DataFrame:
    """The row with the highest f_measure, the highest threshold among ties."""
    best = F.max_by(F.struct("threshold", "f_measure"), F.struct("f_measure", "threshold"))
    return curve.agg(best.alias("b")).select("b.threshold", "b.f_measure")


def class_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class: support, predicted, tp, precision, recall, f1 and fpr.

    Classes are all values seen as a label or a prediction.  Precision is 0 for a class
    never predicted, FPR 0 when every row belongs to the class, F1 0 when precision and
    recall are both 0.
    """
    confusion = scored.groupBy(F.col(label).alias("_l"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))
    total = confusion.select(F.sum("_n")).scalar()
    roles = confusion.select(F.explode(F.array(
        F.struct(F.col("_l").alias("cls"), F.lit(True).alias("is_label"), F.col("_n").alias("n"),
                 (F.col("_l") == F.col("_p")).alias("hit")),
        F.struct(F.col("_p").alias("cls"), F.lit(False).alias("is_label"), F.col("_n").alias("n"),
                 (F.col("_l") == F.col("_p")).alias("hit")))).alias("r")).select("r.*")
    per = roles.groupBy("cls").agg(
        F.sum(F.when(F.col("is_label"), F.col("n")).otherwise(0)).cast("bigint").alias("support"),
        F.sum(F.when(~F.col("is_label"), F.col("n")).otherwise(0)).cast("bigint").alias("predicted"),
        F.sum(F.when(F.col("is_label") & F.col("hit"), F.col("n")).otherwise(0)).cast("bigint").alias("tp"))
    tp, sup, pred = F.col("tp").cast("double"), F.col("support").cast("double"), F.col("predicted").cast("double")
    precision = F.when(pred == 0, F.lit(0.0)).otherwise(tp / pred)
    recall = F.when(sup == 0, F.lit(0.0)).otherwise(tp / sup)
    negatives = total.cast("double") - sup
    fpr = F.when(negatives == 0, F.lit(0.0)).otherwise((pred - tp) / negatives)
    out = per.select("cls", "support", "predicted", "tp", precision.alias("precision"),
                     recall.alias("recall"), fpr.alias("fpr"))
    f1 = F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1).withColumn("total", total)


def weighted_summary(per_class: DataFrame) -> DataFrame:
    """Support-weighted precision, recall, f1 and fpr, plus accuracy, as one row."""
    w = F.col("support").cast("double") / F.col("total").cast("double")
    return per_class.agg(
        (F.sum("tp") / F.first("total")).alias("accuracy"),
        F.sum(w * F.col("fpr")).alias("weighted_fpr"),
        F.sum(w * F.col("recall")).alias("weighted_tpr"),
        F.sum(w * F.col("precision")).alias("weighted_precision"),
        F.sum(w * F.col("recall")).alias("weighted_recall"),
        F.sum(w * F.col("f1")).alias("weighted_f_measure"),
        F.first("total").alias("total"))


def classification_report(scored: DataFrame, label: str, prediction: str, name: str = "label") -> DataFrame:
    """One row per true class plus a NULL-class row of support-weighted values.

    Columns: <name>, precision, recall, f1, support.  The weighted recall equals accuracy.
    """
    per = class_metrics(scored, label, prediction)
    rows = per.where(F.col("support") > 0).select(
        F.col("cls").alias(name), "precision", "recall", "f1", "support")
    summary = weighted_summary(per).select(
        F.lit(None).cast(per.schema["cls"].dataType).alias(name),
        F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
        F.col("weighted_f_measure").alias("f1"), F.col("total").cast("bigint").alias("support"))
    return rows.unionByName(summary)


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction",
                       groups: Sequence[str] = ()) -> DataFrame:
    """r2, rmse, mse and mae (per group if given) in one aggregate over scored rows."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    e = y - p
    agg = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.var_pop(y).alias("_var"))
    return agg.select(*groups, "n",
                      (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var"))).alias("r2"),
                      F.sqrt("mse").alias("rmse"), "mse", "mae")
