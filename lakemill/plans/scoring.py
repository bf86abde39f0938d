"""Quality of deployed models, measured from their logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.functions.columns import utc_week_monday
from lakemill.operators import drift, evaluation
from lakemill.sources.tables import read_table

CLASSIFIER = "wine_quality_classifier"
REGRESSOR = "wine_alcohol_regressor"


def labelled(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    log = read_table(spark, folder, "scoring_log").filter(F.col("label").isNotNull())
    return log if model is None else log.filter(F.col("model_name") == model)


def scoring_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by true and predicted class per classifier version."""
    return evaluation.confusion_matrix(labelled(spark, folder, CLASSIFIER), ["model_version"], "label", "prediction")


def scoring_classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 per classifier version."""
    return evaluation.classification_metrics(
        labelled(spark, folder, CLASSIFIER), ["model_version"], "label", "prediction")


def scoring_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the logged scores per classifier version."""
    rows = labelled(spark, folder, CLASSIFIER).filter(F.col("score").isNotNull())
    return evaluation.roc_auc(rows, ["model_version"], "score", "label")


def model_versions_paired_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether two versions of the classifier score the same wines differently.

    Per pair of versions the Wilcoxon signed-rank test of the latest scores
    of all wines that both have scored.
    """
    log = read_table(spark, folder, "scoring_log").filter((F.col("model_name") == CLASSIFIER) & F.col("score").isNotNull())
    latest = log.groupBy("wine_id", "model_version").agg(F.max(F.struct("ts", "request_id", "score"))["score"].alias("score"))
    a, b = (latest.select("wine_id", F.col("model_version").alias(f"version_{side}"), F.col("score").alias(f"score_{side}")) for side in "ab")
    pairs = a.join(b, "wine_id").filter("version_a < version_b").select(
        "version_a", "version_b", F.round(F.col("score_b") - F.col("score_a"), 9).alias("difference"), F.lit(0.0).alias("none")).cache()
    keys = ["version_a", "version_b"]
    tested = drift.wilcoxon_signed_rank(pairs, keys, "difference", "none", continuity=0.0)
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("wines")).join(tested, keys, "left").select(
        *keys, "wines", F.coalesce("w_plus", F.lit(0.0)).alias("w"), F.round("p_value", 6).alias("p_value"))


def scoring_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MSE, RMSE, MAE and R2 per regressor version."""
    return evaluation.regression_metrics(
        labelled(spark, folder, REGRESSOR), ["model_version"], "label", "prediction")


def model_quality_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy (classifier) or MAE and RMSE (regressor) per model, version and week."""
    rows = labelled(spark, folder).withColumn("week", utc_week_monday("ts"))
    err = F.col("prediction") - F.col("label")
    is_clf = F.col("model_name") == CLASSIFIER
    is_reg = F.col("model_name") == REGRESSOR
    out = rows.groupBy("model_name", "model_version", "week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("_acc"),
        F.avg(F.abs(err)).alias("_mae"),
        F.avg(err * err).alias("_mse"),
    )
    return out.select(
        "model_name", "model_version", "week", "rows",
        F.when(is_clf, F.col("_acc")).alias("accuracy"),
        F.when(is_reg, F.col("_mae")).alias("mae"),
        F.when(is_reg, F.sqrt("_mse")).alias("rmse"),
    )


def classifier_error_rate_drift(
    spark: SparkSession, folder: str, warmup: int = 30, warn: float = 2.0, change: float = 3.0
) -> DataFrame:
    """Running error rate of the deployed classifier with drift warnings.

    The rows are ordered by time; the running counts are computed per hour
    and shifted by the totals of earlier hours, and the running best level
    is combined the same way, so no single task has to walk the whole log,
    and a busy day is still spread over 24 tasks.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).cast("bigint")
    rows = labelled(spark, folder, CLASSIFIER).select(
        "request_id", "ts", (F.col("prediction") != F.col("label")).cast("int").alias("err"),
        hour.alias("_hour"))
    order = [F.col("ts"), F.col("request_id")]
    in_hour = Window.partitionBy("_hour").orderBy(*order)
    upto = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "*", F.count(F.lit(1)).over(upto).alias("_i_local"), F.sum("err").over(upto).alias("_e_local"))
    hours = rows.groupBy("_hour").agg(F.count(F.lit(1)).alias("_n"), F.sum("err").alias("_e"))
    # one row per hour: the single-partition window runs over a small table
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_hour", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_i0"),
                       F.coalesce(F.sum("_e").over(before), F.lit(0)).alias("_e0"))
    seq = local.join(hours, "_hour").select(
        "request_id", "ts", "_hour",
        (F.col("_i0") + F.col("_i_local")).alias("i"),
        (F.col("_e0") + F.col("_e_local")).alias("errors"),
    )
    p = F.col("errors") / F.col("i")
    s = F.sqrt(p * (1 - p) / F.col("i"))
    seq = seq.withColumns({"p": p, "s": s})
    level = F.when(F.col("i") >= warmup, F.struct((F.col("p") + F.col("s")).alias("ps"), F.col("i").alias("i"),
                                                   F.col("p").alias("p"), F.col("s").alias("s")))
    seq = seq.withColumn("_lvl", level)
    in_hour2 = Window.partitionBy("_hour").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = seq.withColumn("_best_local", F.min("_lvl").over(in_hour2))
    hour_best = seq.groupBy("_hour").agg(F.min("_lvl").alias("_db"))
    prior = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hour_best = hour_best.select("_hour", F.min("_db").over(prior).alias("_best_before"))
    seq = seq.join(hour_best, "_hour")
    best = F.least(F.col("_best_local"), F.col("_best_before"))
    seq = seq.withColumn("_best", F.coalesce(best, F.col("_best_local"), F.col("_best_before")))
    ps = F.col("p") + F.col("s")
    status = (
        F.when(F.col("i") < warmup, "stable")
        .when(ps >= F.col("_best.p") + change * F.col("_best.s"), "change")
        .when(ps >= F.col("_best.p") + warn * F.col("_best.s"), "warning")
        .otherwise("stable")
    )
    return seq.select("request_id", "ts", F.col("p").alias("error_rate"), status.alias("status"))


_LABELLED = "FROM scoring_log WHERE label IS NOT NULL AND model_name = '{m}'"

CONFUSION_SQL = f"SELECT model_version, label, prediction, COUNT(*) AS rows {_LABELLED.format(m=CLASSIFIER)} GROUP BY ALL"

CLASSIFICATION_SQL = f"""
WITH r AS (SELECT model_version, label, prediction {_LABELLED.format(m=CLASSIFIER)}),
cls AS (SELECT model_version, label AS c, COUNT(*) AS support,
               COUNT(*) FILTER (WHERE prediction = label) AS tp FROM r GROUP BY ALL),
pr AS (SELECT model_version, prediction AS c, COUNT(*) AS predicted FROM r GROUP BY ALL),
m AS (SELECT cls.*, COALESCE(tp / NULLIF(predicted, 0), 0) AS p, tp / support AS rc
      FROM cls LEFT JOIN pr USING (model_version, c))
SELECT model_version, SUM(support) AS rows, SUM(tp) / SUM(support) AS accuracy,
       SUM(p * support) / SUM(support) AS weighted_precision,
       SUM(rc * support) / SUM(support) AS weighted_recall,
       SUM(CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END * support) / SUM(support) AS weighted_f1
FROM m GROUP BY model_version
"""

ROC_AUC_SQL = f"""
WITH r AS (SELECT model_version, label, score {_LABELLED.format(m=CLASSIFIER)} AND score IS NOT NULL),
ranked AS (SELECT *, RANK() OVER (PARTITION BY model_version ORDER BY score) AS lo,
                     COUNT(*) OVER (PARTITION BY model_version, score) AS ties FROM r)
SELECT model_version, COUNT(*) FILTER (WHERE label = 1) AS positives,
       COUNT(*) FILTER (WHERE label <> 1) AS negatives,
       CASE WHEN COUNT(*) FILTER (WHERE label = 1) > 0 AND COUNT(*) FILTER (WHERE label <> 1) > 0 THEN
         (SUM(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 END)
          - COUNT(*) FILTER (WHERE label = 1) * (COUNT(*) FILTER (WHERE label = 1) + 1) / 2.0)
         / (COUNT(*) FILTER (WHERE label = 1) * COUNT(*) FILTER (WHERE label <> 1)) END AS auc
FROM ranked GROUP BY model_version
"""

REGRESSION_SQL = f"""
SELECT model_version, COUNT(*) AS rows, AVG((prediction - label) ^ 2) AS mse,
       SQRT(AVG((prediction - label) ^ 2)) AS rmse, AVG(ABS(prediction - label)) AS mae,
       CASE WHEN VAR_POP(label) > 0 THEN 1 - SUM((prediction - label) ^ 2) / (VAR_POP(label) * COUNT(*)) END AS r2
{_LABELLED.format(m=REGRESSOR)} GROUP BY model_version
"""

MODEL_QUALITY_SQL = f"""
SELECT model_name, model_version, CAST(date_trunc('week', ts) AS DATE) AS week, COUNT(*) AS rows,
       CASE WHEN model_name = '{CLASSIFIER}' THEN AVG(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) END AS accuracy,
       CASE WHEN model_name = '{REGRESSOR}' THEN AVG(ABS(prediction - label)) END AS mae,
       CASE WHEN model_name = '{REGRESSOR}' THEN SQRT(AVG((prediction - label) ^ 2)) END AS rmse
FROM scoring_log WHERE label IS NOT NULL GROUP BY 1, 2, 3
"""

ERROR_RATE_SQL = f"""
WITH r AS (SELECT request_id, ts, CASE WHEN prediction <> label THEN 1 ELSE 0 END AS err
           {_LABELLED.format(m=CLASSIFIER)}),
s AS (SELECT request_id, ts, ROW_NUMBER() OVER w AS i, SUM(err) OVER w AS e FROM r
      WINDOW w AS (ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (SELECT *, e / i AS p, SQRT((e / i) * (1 - e / i) / i) AS sd FROM s),
b AS (SELECT *, MIN(CASE WHEN i >= 30 THEN struct_pack(ps := p + sd, i := i, p := p, s := sd) END)
                   OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM q)
SELECT request_id, ts, p AS error_rate,
       CASE WHEN i < 30 THEN 'stable'
            WHEN p + sd >= best.p + 3 * best.s THEN 'change'
            WHEN p + sd >= best.p + 2 * best.s THEN 'warning' ELSE 'stable' END AS status
FROM b
"""
