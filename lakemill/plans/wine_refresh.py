"""Keep the model of good wine current: look for drift, train a candidate on
the new wines where there is any, and deploy it only if it does better."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import models
from lakemill.operators.evaluation import roc_auc
from lakemill.plans.wine_models import FEATURES, SEED
from lakemill.plans.wine_monitoring import WINDOW_A, WINDOW_B, compare_windows, in_window, wines
from lakemill.session import workspace

MISSING = [f"{c}__missing" for c in FEATURES]


def _fit(rows: DataFrame):
    """A forest for ``good``; missing values are filled with the median and flagged."""
    forest = RandomForestClassifier(labelCol="good", numTrees=100, maxDepth=8, minInstancesPerNode=3, seed=SEED)
    return models.pipeline([*models.imputed_features([*FEATURES, *MISSING], strategy="median"), forest]).fit(rows)


def refresh(history: models.ModelHistory, before: DataFrame, recent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores of the recent test wines by the current model and by a candidate, and the drifted features.

    The model of the wines ``before`` is deployed first.  There is a candidate
    only if a feature has drifted.  It is deployed if its area under the ROC
    curve over the recent test wines is the larger one; a tie, or test wines
    of one class only, keep the current model.
    """
    drifted = compare_windows(before, recent).filter("drifted").select("feature", "test", "statistic").cache()

    def prepared(rows: DataFrame) -> DataFrame:
        flags = [F.col(c).isNull().cast("double").alias(name) for c, name in zip(FEATURES, MISSING)]
        return rows.select("wine_id", (F.col("quality") >= 7).cast("int").alias("good"), *FEATURES, *flags,
                           models.hash_split("wine_id", 0.8, SEED).alias("split"))

    new = prepared(recent).cache()
    test, train = new.filter("split = 'test'"), new.filter("split = 'train'")
    current = _fit(prepared(before))
    history.deploy(current, role="current")
    candidate = _fit(train) if not drifted.isEmpty() and not train.isEmpty() else None
    scored = models.positive_probability(current.transform(test), "current_score").select("wine_id", "good", *FEATURES, *MISSING, "current_score")
    if candidate is None:
        scored = scored.withColumn("candidate_score", F.lit(None).cast("double"))
    else:
        scored = models.positive_probability(candidate.transform(scored), "candidate_score")
    scored = scored.select("wine_id", "good", "current_score", "candidate_score").cache()
    areas = {}
    for name in ("current", "candidate"):
        row = roc_auc(scored, [], f"{name}_score", "good").first()
        areas[name] = None if row is None else row["auc"]
    better = None not in areas.values() and areas["candidate"] > areas["current"]
    if better:
        history.deploy(candidate, role="candidate", current_auc=areas["current"], candidate_auc=areas["candidate"])
    areas_row = [F.lit(v).cast("double").alias(f"{k}_auc") for k, v in areas.items()]
    history.spark.range(1).select(F.current_timestamp().alias("compared_at"), *areas_row).write.mode("append").parquet(f"{history.folder}/comparisons")
    return scored.withColumn("deployed", F.lit("candidate" if better else "current")), drifted


def wine_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the model of January and February's wines with those of May and June."""
    ws = workspace(spark, "wine_model_refresh", folder)
    rows = wines(spark, folder)
    scored, drifted = refresh(models.ModelHistory(spark, f"{ws}/model"), rows.filter(in_window(WINDOW_A)), rows.filter(in_window(WINDOW_B)))
    drifted.write.mode("overwrite").parquet(f"{ws}/drifted_features")
    return scored
