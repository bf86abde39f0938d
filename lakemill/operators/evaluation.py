"""Model quality measures computed as aggregates over prediction tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.operators.ranks import counts_per_value, cumulative_counts


def roc_auc(pred: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    """Area under the ROC curve per group: the chance that a random positive
    scores above a random negative, ties counting one half.

    Computed from mean ranks over counts per distinct score, so scores are
    never sorted row by row on one task.  NULL when a class is missing.
    """
    keys = list(keys)
    grouped = bool(keys)
    if not grouped:
        pred, keys = pred.withColumn("_all", F.lit(0)), ["_all"]
    counts = counts_per_value(
        pred.filter(F.col(label).isNotNull()), keys, score,
        {"pos": (F.col(label) == 1).cast("int"), "neg": (F.col(label) != 1).cast("int")},
    )
    cum = cumulative_counts(counts, keys, score, ["pos", "neg"])
    # positives below this score plus half of those tied with it
    below_neg = F.col("cum_neg") - F.col("neg")
    out = cum.groupBy(*keys).agg(
        F.sum(F.col("pos") * (below_neg + F.col("neg") / 2.0)).alias("_wins"),
        F.first("total_pos").alias("positives"), F.first("total_neg").alias("negatives"),
    )
    ok = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return out.select(
        *(keys if grouped else []), "positives", "negatives",
        F.when(ok, F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def confusion_matrix(pred: DataFrame, keys: Sequence[str], label: str, prediction: str) -> DataFrame:
    return pred.groupBy(*keys, label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def classification_metrics(pred: DataFrame, keys: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 per group."""
    keys = list(keys)
    cells = confusion_matrix(pred, keys, label, prediction)
    by_label = cells.groupBy(*keys, F.col(label).alias("_c")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("rows")).otherwise(0)).alias("tp"))
    by_pred = cells.groupBy(*keys, F.col(prediction).alias("_c")).agg(F.sum("rows").alias("predicted"))
    per_class = by_label.join(by_pred, [*keys, "_c"], "left")
    precision = F.coalesce(F.col("tp") / F.nullif(F.col("predicted"), F.lit(0)), F.lit(0.0))
    recall = F.col("tp") / F.col("support")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    per_class = per_class.select(*keys, "support", "tp", precision.alias("p"), recall.alias("r"), f1.alias("f"))
    return per_class.groupBy(*keys).agg(
        F.sum("support").alias("rows"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("p") * F.col("support")) / F.sum("support")).alias("weighted_precision"),
        (F.sum(F.col("r") * F.col("support")) / F.sum("support")).alias("weighted_recall"),
        (F.sum(F.col("f") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


def regression_metrics(pred: DataFrame, keys: Sequence[str], label: str, prediction: str) -> DataFrame:
    """MSE, RMSE, MAE and R2 per group, in one aggregation."""
    err = F.col(prediction) - F.col(label)
    out = pred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.sum(F.col(label) * F.col(label)) - F.sum(F.col(label)) ** 2 / F.count(F.lit(1))).alias("_sst"),
        F.var_pop(label).alias("_var"),
    )
    sst = F.col("_var") * F.col("rows")
    return out.select(
        *keys, "rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
    )
