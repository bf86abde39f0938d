"""Passenger survival model and categorical encodings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.operators import models
from lakemill.session import workspace
from lakemill.sources.tables import read_table

CATEGORIES = ["pclass", "sex", "embarked"]
NUMBERS = ["age", "sibsp", "parch", "fare"]


def survival_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of survival; feature importances are stored ranked."""
    ws = workspace(spark, "survival_forest", folder)
    p = read_table(spark, folder, "passengers").withColumns({
        "split": models.hash_split("passenger_id", 0.8, 1),
        # a missing age is itself informative, so it is kept as a feature
        "age_missing": F.col("age").isNull().cast("double"),
    })
    indexed = [f"{c}_idx" for c in CATEGORIES]
    feats = [*indexed, "age_filled", "sibsp", "parch", "fare", "age_missing"]
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        Imputer(inputCols=["age"], outputCols=["age_filled"], strategy="median"),
        VectorAssembler(inputCols=feats, outputCol="features"),
        RandomForestClassifier(labelCol="survived", numTrees=100, maxDepth=6, maxBins=64, seed=1),
    ]
    model = models.pipeline(stages).fit(p.filter("split = 'train'"))
    imp = model.stages[-1].featureImportances.toArray()
    ranked = sorted(zip(feats, map(float, imp)), key=lambda r: -r[1])
    spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(ranked)],
                          "rank int, feature string, importance double").write.mode("overwrite").parquet(
        f"{ws}/feature_importances")
    return model.transform(p.filter("split = 'test'")).select(
        "passenger_id", "survived", F.col("prediction").cast("int").alias("prediction"))


def frequency_index(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Index of each non-NULL value by descending frequency (ties by text);
    returns the value table and the number of distinct values."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    # ranks the distinct values only, a small table
    ranked = counts.select(column, (F.row_number().over(
        Window.orderBy(F.col("count").desc(), F.col(column))) - 1).cast("int").alias(f"{column}_index"))
    size = counts.agg(F.count(F.lit(1)).cast("int").alias(f"{column}_k"))
    return ranked, size


def passenger_feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency indexes of the categories, a one-hot array of embarked with a
    slot for NULL, and the numeric columns packed in an array."""
    p = read_table(spark, folder, "passengers")
    out = p
    for c in CATEGORIES:
        ranked, size = frequency_index(p, c)
        out = out.join(ranked, c, "left").withColumn("_one", F.lit(1)).join(
            size.withColumn("_one", F.lit(1)), "_one").drop("_one")
        out = out.withColumn(f"{c}_index", F.coalesce(F.col(f"{c}_index"), F.col(f"{c}_k")))
    onehot = F.transform(F.sequence(F.lit(0), F.col("embarked_k")),
                         lambda i: F.when(i == F.col("embarked_index"), F.lit(1.0)).otherwise(F.lit(0.0)))
    numbers = F.when(F.col("age").isNotNull(), F.array(*[F.col(c).cast("double") for c in ("age", "fare", "sibsp", "parch")]))
    return out.select("passenger_id", "pclass_index", "sex_index", "embarked_index",
                      onehot.alias("embarked_onehot"), numbers.alias("numbers"))


def _index_sql(c: str) -> str:
    return f"""
  {c}_r AS (SELECT {c}, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c}) - 1 AS INTEGER) AS {c}_index
            FROM passengers WHERE {c} IS NOT NULL GROUP BY {c}),
  {c}_k AS (SELECT CAST(COUNT(*) AS INTEGER) AS k FROM {c}_r)"""


PASSENGER_ENCODING_SQL = f"""
WITH {_index_sql('pclass')}, {_index_sql('sex')}, {_index_sql('embarked')}
SELECT passenger_id, pclass_index, sex_index, embarked_index,
       list_transform(range(0, ek + 1), lambda i: CASE WHEN i = embarked_index THEN 1.0 ELSE 0.0 END::DOUBLE) AS embarked_onehot,
       numbers
FROM (
  SELECT p.passenger_id,
         COALESCE(a.pclass_index, (SELECT k FROM pclass_k)) AS pclass_index,
         COALESCE(b.sex_index, (SELECT k FROM sex_k)) AS sex_index,
         COALESCE(c.embarked_index, (SELECT k FROM embarked_k)) AS embarked_index,
         (SELECT k FROM embarked_k) AS ek,
         CASE WHEN p.age IS NOT NULL THEN [p.age, p.fare, CAST(p.sibsp AS DOUBLE), CAST(p.parch AS DOUBLE)] END AS numbers
  FROM passengers p
  LEFT JOIN pclass_r a USING (pclass) LEFT JOIN sex_r b USING (sex) LEFT JOIN embarked_r c USING (embarked))
"""
