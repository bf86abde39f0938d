"""Models of the wine samples: classifiers of good wine and of the quality
grade, alcohol regressions, clustering, scaling, principal components and a
drift classifier.

Rows are read once per job, repeated wine ids dropped, and splits and folds
come from a hash of ``wine_id``, so a wine's split never depends on other
rows or on partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
    MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import linear, models
from lakemill.operators.evaluation import roc_auc
from lakemill.operators.features import FeatureLookup, publish_feature_table, scoring_set, training_set
from lakemill.plans.wine_monitoring import WINDOW_A, WINDOW_B, in_window, wines
from lakemill.session import workspace
from lakemill.sources.tables import WINE_MEASUREMENTS, read_table

FEATURES = [*WINE_MEASUREMENTS, "is_red"]
SEED = 1


def _complete(df: DataFrame, cols) -> DataFrame:
    return df.na.drop(subset=list(cols))


def _with_split(df: DataFrame, key: str = "wine_id") -> DataFrame:
    return df.withColumn("split", models.hash_split(key, 0.8, SEED))


def _good(df: DataFrame) -> DataFrame:
    return df.withColumn("good", (F.col("quality") >= 7).cast("int"))


def _auc(pred: DataFrame, score: str = "score", label: str = "good") -> float:
    row = roc_auc(pred, [], score, label).first()
    return float("nan") if row is None or row["auc"] is None else row["auc"]


def wine_hash_split(spark: SparkSession, folder: str, fraction: float = 0.8, seed: int = 1) -> DataFrame:
    """Repeatable train/test split of wines by a hash of wine_id and seed."""
    return wines(spark, folder).select("wine_id", models.hash_split("wine_id", fraction, seed).alias("split"))


def wine_quality_classifier(spark: SparkSession, folder: str, trials: int = 3) -> DataFrame:
    """Random search over gradient-boosted trees for good wine; the best run by
    test AUC (newest on a tie) is saved, reloaded and used to score test wines.

    The number of trees drawn for a trial is a ceiling: boosting stops early
    once a held-back tenth of the training rows stops improving.
    """
    ws = workspace(spark, "wine_quality_classifier", folder)
    data = _with_split(_good(wines(spark, folder)))
    # a tenth of the training rows, by hash, tells boosting when to stop adding trees
    data = data.withColumn("_stop_check", models.hash_split("wine_id", 0.1, SEED + 1) == "train").cache()
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    rng = np.random.default_rng(SEED)
    space = [
        {"trees": int(round(models.log_uniform(rng, 20, 1000))),
         "rate": models.log_uniform(rng, np.exp(-3), 1.0),
         "depth": int(rng.integers(2, 6))}
        for _ in range(trials)
    ]

    def fit(p):
        gbt = GBTClassifier(labelCol="good", featuresCol="features", maxIter=p["trees"],
                            stepSize=p["rate"], maxDepth=p["depth"], seed=SEED,
                            validationIndicatorCol="_stop_check", validationTol=0.01)
        model = models.pipeline([*models.imputed_features(FEATURES), gbt]).fit(train)
        return _auc(models.positive_probability(model.transform(test))), model

    done = models.run_trials(space, fit)
    models.runs_table(spark, done, "test_auc").write.mode("overwrite").parquet(f"{ws}/runs")
    best = models.save_and_reload(models.best_trial(done).model, f"{ws}/model")
    scored = models.positive_probability(best.transform(test))
    return scored.select("wine_id", "good", "score")


def wine_alcohol_feature_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a keyed wine feature table, train a random forest for alcohol on
    features looked up by key, and score test wines given only their keys."""
    ws = workspace(spark, "wine_alcohol_features", folder)
    w = wines(spark, folder)
    feature_cols = [c for c in WINE_MEASUREMENTS if c != "alcohol"] + ["is_red", "quality"]
    table = publish_feature_table(w.select("wine_id", *feature_cols), ["wine_id"], f"{ws}/wine_features")
    lookup = FeatureLookup(table, ["wine_id"])
    spine = _with_split(w.filter(F.col("alcohol").isNotNull()).select("wine_id", "alcohol"))
    train = training_set(spine.filter("split = 'train'"), [lookup])
    rf = RandomForestRegressor(labelCol="alcohol", featuresCol="features", maxDepth=3, numTrees=20, seed=SEED)
    model = models.pipeline([*models.imputed_features(feature_cols), rf]).fit(train)
    model = models.save_and_reload(model, f"{ws}/model")
    # the model is stored with the lookups that give it its features
    spark.createDataFrame([(f"{ws}/wine_features", "wine_id", ",".join(feature_cols))],
                          "feature_table string, keys string, features string").write.mode(
        "overwrite").json(f"{ws}/model_lookups")
    keys = spine.filter("split = 'test'").select("wine_id")
    scored = model.transform(training_set(keys, [lookup]))
    return scored.join(spine.select("wine_id", "alcohol"), "wine_id").select("wine_id", "alcohol", "prediction")


def wine_request_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every logged request with a stored linear model of wine quality.

    Features are looked up by wine.  Requests of the alcohol model whose true
    value is known bring their own alcohol, which wins over the stored one.
    """
    ws = workspace(spark, "wine_request_scoring", folder)
    stored = wines(spark, folder).select("wine_id", *FEATURES, "quality")
    intercept, weights = linear.least_squares(linear.moments(_complete(stored, [*FEATURES, "quality"]), FEATURES, "quality"))
    terms = [("intercept", float(intercept)), *zip(FEATURES, map(float, weights))]
    spark.createDataFrame(terms, "term string, weight double").write.mode("overwrite").parquet(f"{ws}/model")
    model = {r["term"]: r["weight"] for r in spark.read.parquet(f"{ws}/model").collect()}

    measured = F.when(F.col("model_name") == "wine_alcohol_regressor", F.col("label"))
    requests = read_table(spark, folder, "scoring_log").select("request_id", "wine_id", measured.alias("alcohol"))
    features = scoring_set(requests, FeatureLookup(stored.drop("quality"), ["wine_id"]))
    prediction = sum((F.lit(model[c]) * F.col(c) for c in FEATURES), F.lit(model["intercept"]))
    return features.select("request_id", "wine_id", "alcohol", prediction.alias("prediction"))


PREDICTORS = [c for c in WINE_MEASUREMENTS if c != "alcohol"] + ["is_red", "quality"]


def _alcohol_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _complete(wines(spark, folder), ["alcohol", *PREDICTORS])


def alcohol_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of alcohol on the other measurements, colour
    and quality, with an intercept."""
    m = linear.moments(_alcohol_rows(spark, folder), PREDICTORS, "alcohol")
    c, w = linear.least_squares(m)
    rows = [("intercept", c, m.n)] + [(n, float(v), m.n) for n, v in zip(PREDICTORS, w)]
    return spark.createDataFrame(rows, "term string, coefficient double, rows bigint")


def alcohol_elastic_net(spark: SparkSession, folder: str, alpha: float = 0.05, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic-net regression of alcohol on unscaled predictors."""
    m = linear.moments(_alcohol_rows(spark, folder), PREDICTORS, "alcohol")
    c, w = linear.elastic_net(m, alpha, l1_ratio)
    rows = [("intercept", c)] + [(n, float(v)) for n, v in zip(PREDICTORS, w)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def alcohol_regularization_path(spark: SparkSession, folder: str, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic-net coefficients along 100 log-spaced penalties, warm-started."""
    m = linear.moments(_alcohol_rows(spark, folder), PREDICTORS, "alcohol")
    rows, w = [], None
    for step, a in enumerate(linear.alpha_grid(m, l1_ratio)):
        _, w = linear.elastic_net(m, float(a), l1_ratio, w0=w)
        rows += [(step, float(a), n, float(v)) for n, v in zip(PREDICTORS, w)]
    return spark.createDataFrame(rows, "step int, alpha double, term string, coefficient double")


def _measured(spark: SparkSession, folder: str) -> DataFrame:
    return _complete(wines(spark, folder), WINE_MEASUREMENTS)


def wine_color_svm_search(spark: SparkSession, folder: str, trials: int = 16, folds: int = 5) -> DataFrame:
    """Linear SVM of colour, C drawn log-normally, each C scored by 5-fold
    cross-validation; trials run in parallel."""
    data = _measured(spark, folder).withColumn("fold", models.hash_fold("wine_id", folds, SEED))
    data = VectorAssembler(inputCols=WINE_MEASUREMENTS, outputCol="features").transform(data).select(
        "features", "is_red", "fold").cache()
    sizes = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}
    data = models.in_few_partitions(data, sum(sizes.values()))
    rng = np.random.default_rng(SEED)
    cs = [float(np.exp(rng.normal(0.0, 1.0))) for _ in range(trials)]

    def cv(p):
        accs = []
        for f in range(folds):
            train = data.filter(F.col("fold") != f)
            n = sum(v for k, v in sizes.items() if k != f)
            svc = LinearSVC(labelCol="is_red", featuresCol="features", regParam=1.0 / (p["c"] * n), maxIter=20)
            pred = svc.fit(train).transform(data.filter(F.col("fold") == f))
            accs.append(pred.agg(F.avg((F.col("prediction") == F.col("is_red")).cast("double"))).first()[0])
        return float(np.mean(accs)), None

    # each trial keeps its training rows in memory: many run at once on small data, where a
    # job has one task, and few on large data, where a job has tasks for all cores
    at_once = max(2, 16 // data.rdd.getNumPartitions())
    done = models.run_trials([{"c": c} for c in cs], cv, parallelism=at_once)
    return spark.createDataFrame([(t.trial, t.params["c"], t.score) for t in done],
                                 "trial int, c double, cv_accuracy double")


def _quality_split(spark: SparkSession, folder: str) -> DataFrame:
    data = _with_split(_measured(spark, folder)).withColumn("label", (F.col("quality") - 3).cast("double"))
    return data.cache()


def wine_quality_neural(spark: SparkSession, folder: str) -> DataFrame:
    """One-hidden-layer network (32 units) predicting the quality grade."""
    data = _quality_split(spark, folder)
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    classes = 7
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(layers=[len(FEATURES), 32, classes], maxIter=150, seed=SEED),
    ]
    model = models.pipeline(stages).fit(train)
    return model.transform(test).select(
        "wine_id", "quality", (F.col("prediction") + 3).cast("int").alias("predicted_quality"))


def wine_quality_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic regression of the quality grade (10 iterations,
    regularisation 0.3); coefficients and intercepts per class are stored."""
    ws = workspace(spark, "wine_quality_logistic", folder)
    data = _quality_split(spark, folder)
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    lr = LogisticRegression(maxIter=10, regParam=0.3, family="multinomial")
    model = models.pipeline([VectorAssembler(inputCols=FEATURES, outputCol="features"), lr]).fit(train)
    fitted = model.stages[-1]
    coef = fitted.coefficientMatrix.toArray()
    rows = [(int(k) + 3, FEATURES[j], float(coef[k, j])) for k in range(coef.shape[0]) for j in range(coef.shape[1])]
    rows += [(int(k) + 3, "intercept", float(v)) for k, v in enumerate(fitted.interceptVector.toArray())]
    spark.createDataFrame(rows, "quality int, term string, coefficient double").write.mode(
        "overwrite").parquet(f"{ws}/coefficients")
    pred = model.transform(test)
    return pred.select(
        "wine_id", "quality", (F.col("prediction") + 3).cast("int").alias("predicted_quality"),
        F.array_max(vector_to_array("probability")).alias("probability"))


def _nearest(means: dict[int, list[float]]) -> tuple[Column, Column]:
    """The cluster with the nearest mean, the first on a tie, and the squared distance to it."""
    best, least = F.lit(None).cast("int"), F.lit(None).cast("double")
    for i, mean in sorted(means.items()):
        distance = sum((F.col(c) - F.lit(m)) ** 2 for c, m in zip(WINE_MEASUREMENTS, mean))
        best = F.when(least.isNull() | (distance < least), F.lit(i)).otherwise(best)
        least = F.least(least, distance)
    return best, least


def wine_kmeans(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Three clusters of standardised measurements.

    Spark's k-means gives the start; Lloyd rounds then continue until no
    wine changes cluster, so every wine ends nearest to its own cluster's mean.
    A round is one aggregation, and only the k means pass from one to the next.
    """
    data = _measured(spark, folder)
    stats = data.agg(*[F.avg(c).alias(f"m_{c}") for c in WINE_MEASUREMENTS],
                     *[F.stddev_samp(c).alias(f"s_{c}") for c in WINE_MEASUREMENTS]).first()
    z = data.select("wine_id", *[((F.col(c) - stats[f"m_{c}"]) / stats[f"s_{c}"]).alias(c) for c in WINE_MEASUREMENTS])
    vec = VectorAssembler(inputCols=WINE_MEASUREMENTS, outputCol="features").transform(z).cache()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=100, tol=0.0).fit(vec)
    means = {i: [float(x) for x in centre] for i, centre in enumerate(model.clusterCenters())}
    before, cost = F.lit(None).cast("int"), float("inf")
    while True:
        cluster, distance = _nearest(means)
        found = vec.groupBy(cluster.alias("cluster")).agg(
            F.array(*[F.avg(c) for c in WINE_MEASUREMENTS]).alias("mean"),
            F.count_if(~cluster.eqNullSafe(before)).alias("moved"), F.sum(distance).alias("cost")).collect()
        last_cost, cost = cost, sum(r["cost"] for r in found)
        # each round lowers the cost; where it doesn't, wines only move by rounding
        if not any(r["moved"] for r in found) or cost >= last_cost:
            return vec.select("wine_id", cluster.alias("cluster"))
        means, before = {r["cluster"]: r["mean"] for r in found}, cluster


def wine_feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Standard and min-max scaled value of every measurement of every wine."""
    w = wines(spark, folder)
    st = w.agg(*[F.avg(c).alias(f"mu{i}") for i, c in enumerate(WINE_MEASUREMENTS)],
               *[F.stddev_samp(c).alias(f"sd{i}") for i, c in enumerate(WINE_MEASUREMENTS)],
               *[F.min(c).alias(f"lo{i}") for i, c in enumerate(WINE_MEASUREMENTS)],
               *[F.max(c).alias(f"hi{i}") for i, c in enumerate(WINE_MEASUREMENTS)]).first()
    rows = []
    for i, c in enumerate(WINE_MEASUREMENTS):
        v = F.col(c)
        sd, lo, hi, mu = st[f"sd{i}"], st[f"lo{i}"], st[f"hi{i}"], st[f"mu{i}"]
        standard = F.lit(0.0) if not sd else (v - F.lit(mu)) / F.lit(sd)
        minmax = F.lit(0.5) if hi == lo else (v - F.lit(lo)) / F.lit(hi - lo)
        rows.append(F.struct(F.lit(c).alias("feature"), v.alias("value"),
                             F.when(v.isNotNull(), standard).alias("standard"),
                             F.when(v.isNotNull(), minmax).alias("minmax")))
    return w.select("wine_id", F.explode(F.array(*rows)).alias("r")).select("wine_id", "r.*")


def wine_pca(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """First principal components of the measurements and their variance shares."""
    m = linear.moments(_measured(spark, folder), WINE_MEASUREMENTS)
    vals, vecs = linear.principal_components(m, k)
    total = float(np.sum(np.linalg.eigvalsh(m.cov_xx * m.n / (m.n - 1))))
    rows = [(j + 1, f, float(vecs[i, j]), float(vals[j] / total))
            for j in range(k) for i, f in enumerate(WINE_MEASUREMENTS)]
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained double")


def _good_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _good(_measured(spark, folder))


def good_wine_cross_validation(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated AUC of a logistic classifier for good wine."""
    data = _good_rows(spark, folder).withColumn("fold", models.hash_fold("wine_id", folds, SEED))
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data).cache()

    def one(f: int) -> tuple[int, int, float]:
        model = LogisticRegression(labelCol="good", maxIter=100).fit(data.filter(F.col("fold") != f))
        pred = models.positive_probability(model.transform(data.filter(F.col("fold") == f)))
        return f, pred.count(), _auc(pred)

    # the folds are fitted at the same time, each from its own driver thread
    with ThreadPoolExecutor(max_workers=folds) as pool:
        rows = list(pool.map(one, range(folds)))
    rows.append((-1, sum(r[1] for r in rows), float(np.mean([r[2] for r in rows]))))
    return spark.createDataFrame(rows, "fold int, test_rows bigint, auc double")


def good_wine_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression, random forest and decision tree for good wine, each
    tuned on a validation part of the training rows, ranked by test AUC."""
    data = _with_split(_good(wines(spark, folder)))
    data = data.withColumn("val", models.hash_split("wine_id", 0.75, SEED + 1) == "test")
    prep = models.pipeline(models.imputed_features(FEATURES))
    train_all = data.filter("split = 'train'")
    fitted_prep = prep.fit(train_all)
    data = fitted_prep.transform(data).select("wine_id", "good", "split", "val", "features").cache()
    # a forest's task returns figures of every node, so their number must not grow with that of small partitions
    data = models.in_few_partitions(data, data.count(), worth=25_000)
    train = data.filter("split = 'train'")
    fit_part, val_part = train.filter(~F.col("val")), train.filter(F.col("val"))
    families = {
        "logistic_regression": [LogisticRegression(labelCol="good", regParam=r, maxIter=100) for r in (0.0, 0.01, 0.1)],
        "random_forest": [RandomForestClassifier(labelCol="good", numTrees=t, maxDepth=d, seed=SEED)
                          for t, d in ((50, 5), (100, 8))],
        "decision_tree": [DecisionTreeClassifier(labelCol="good", maxDepth=d, seed=SEED) for d in (3, 5, 8)],
    }

    def tune(p):
        name = p["family"]
        scored = [(_auc(models.positive_probability(e.fit(fit_part).transform(val_part))), i)
                  for i, e in enumerate(families[name])]
        best = families[name][max(scored)[1]].fit(train)
        return _auc(models.positive_probability(best.transform(data.filter("split = 'test'")))), None

    done = models.run_trials([{"family": f} for f in families], tune, parallelism=3)
    rows = sorted(((t.params["family"], t.score) for t in done), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, s, i + 1) for i, (f, s) in enumerate(rows)],
                                 "family string, test_auc double, rank int")


def good_wine_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Packing, scaling and logistic regression fitted as one unit, saved,
    reloaded, and both copies used to score the test wines."""
    ws = workspace(spark, "good_wine_saved_model", folder)
    data = _with_split(_good_rows(spark, folder)).cache()
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="good", maxIter=100),
    ]
    model = models.pipeline(stages).fit(data.filter("split = 'train'"))
    reloaded = models.save_and_reload(model, f"{ws}/model")
    test = data.filter("split = 'test'")
    a = models.positive_probability(model.transform(test), "score_fitted").select("wine_id", "good", "score_fitted")
    b = models.positive_probability(reloaded.transform(test), "score_reloaded").select("wine_id", "score_reloaded")
    return a.join(b, "wine_id")


def wine_drift_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out AUC of a classifier telling window B from window A."""
    w = wines(spark, folder)
    both = w.withColumn("label", F.when(in_window(WINDOW_A), 0).when(in_window(WINDOW_B), 1)).filter(
        F.col("label").isNotNull())
    return drift_classifier_auc(both)


def drift_classifier_auc(labelled: DataFrame) -> DataFrame:
    """Train on the hash split's train part to predict ``label`` (the window);
    report the test AUC.  Missing values are filled and flagged, so a
    change in missingness is itself a signal."""
    flags = [F.col(c).isNull().cast("double").alias(f"{c}__missing") for c in FEATURES]
    data = _with_split(labelled.select("wine_id", "label", *FEATURES, *flags))
    cols = FEATURES + [f"{c}__missing" for c in FEATURES]
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=SEED)
    model = models.pipeline([*models.imputed_features(cols), gbt]).fit(data.filter("split = 'train'"))
    pred = models.positive_probability(model.transform(data.filter("split = 'test'")))
    return roc_auc(pred, [], "score", "label").select(
        "auc", (F.col("positives") + F.col("negatives")).alias("test_rows"))


HASH_SPLIT_SQL = """
SELECT DISTINCT wine_id,
  CASE WHEN ('0x' || substr(md5(CAST(wine_id AS VARCHAR) || ':1'), 1, 8))::BIGINT / 4294967296.0 < 0.8
       THEN 'train' ELSE 'test' END AS split
FROM wine_samples
"""

_STATS = ", ".join(
    f"AVG({c}) AS mu_{c}, STDDEV_SAMP({c}) AS sd_{c}, MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in WINE_MEASUREMENTS)

FEATURE_SCALING_SQL = f"""
WITH w AS (SELECT DISTINCT ON (wine_id) * FROM wine_samples), s AS (SELECT {_STATS} FROM w)
""" + " UNION ALL ".join(
    f"""SELECT wine_id, '{c}' AS feature, {c} AS value,
       CASE WHEN {c} IS NULL THEN NULL WHEN sd_{c} = 0 THEN 0.0 ELSE ({c} - mu_{c}) / sd_{c} END AS standard,
       CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.5 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS minmax
       FROM w, s""" for c in WINE_MEASUREMENTS)
