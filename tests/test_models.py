"""Model jobs: exact fits against numpy, and the laws and quality bounds of the rest."""

import numpy as np
import pandas as pd
import pytest

from lakemill.operators import linear
from lakemill.plans import wine_models as wmod
from lakemill.sources.tables import WINE_MEASUREMENTS


@pytest.fixture(scope="module")
def wine_frame(mid_dir):
    return pd.read_parquet(f"{mid_dir}/wine_samples.parquet").drop_duplicates("wine_id")


def test_least_squares_matches_numpy(spark, mid_dir, wine_frame):
    rows = wine_frame.dropna(subset=["alcohol", *wmod.PREDICTORS])
    x = np.column_stack([np.ones(len(rows)), rows[wmod.PREDICTORS].to_numpy(float)])
    beta = np.linalg.lstsq(x, rows["alcohol"].to_numpy(float), rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in wmod.alcohol_least_squares(spark, mid_dir).collect()}
    want = dict(zip(["intercept", *wmod.PREDICTORS], beta))
    for term, value in want.items():
        assert np.isclose(got[term], value, rtol=1e-6, atol=1e-8), term


def test_elastic_net_is_a_minimum(spark, mid_dir, wine_frame):
    rows = wine_frame.dropna(subset=["alcohol", *wmod.PREDICTORS])
    x, y = rows[wmod.PREDICTORS].to_numpy(float), rows["alcohol"].to_numpy(float)
    got = {r["term"]: r["coefficient"] for r in wmod.alcohol_elastic_net(spark, mid_dir).collect()}
    w = np.array([got[t] for t in wmod.PREDICTORS])

    def objective(c, w):
        r = y - c - x @ w
        return r @ r / (2 * len(y)) + 0.05 * 0.5 * np.abs(w).sum() + 0.05 * 0.25 * w @ w

    best = objective(got["intercept"], w)
    rng = np.random.default_rng(0)
    for _ in range(200):
        dw = rng.normal(0, 1e-3, len(w))
        c = y.mean() - x.mean(0) @ (w + dw)
        assert objective(c, w + dw) >= best * (1 - 1e-9)


def test_pca_matches_numpy(spark, mid_dir, wine_frame):
    x = wine_frame.dropna(subset=WINE_MEASUREMENTS)[WINE_MEASUREMENTS].to_numpy(float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    got = wmod.wine_pca(spark, mid_dir).toPandas()
    for comp in range(3):
        v = vecs[:, order[comp]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        mine = got[got["component"] == comp + 1].set_index("feature").loc[WINE_MEASUREMENTS]
        assert np.allclose(mine["loading"].to_numpy(), v, atol=1e-6)
        assert np.isclose(mine["explained"].iloc[0], vals[order[comp]] / vals.sum())


def test_kmeans_laws(spark, mid_dir, wine_frame):
    got = wmod.wine_kmeans(spark, mid_dir).toPandas()
    rows = wine_frame.dropna(subset=WINE_MEASUREMENTS).set_index("wine_id").loc[got["wine_id"]]
    x = rows[WINE_MEASUREMENTS].to_numpy(float)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    labels = got["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2}
    means = np.vstack([z[labels == c].mean(0) for c in range(3)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(z)), labels]
    assert np.all(own <= d.min(1) * (1 + 1e-6) + 1e-12)


def test_saved_model_scores_alike_and_separates(spark, mid_dir):
    from lakemill.operators.evaluation import roc_auc

    out = wmod.good_wine_saved_model(spark, mid_dir)
    assert out.filter("abs(score_fitted - score_reloaded) > 1e-12").count() == 0
    assert roc_auc(out, [], "score_fitted", "good").first()["auc"] >= 0.8


def test_drift_classifier_finds_drift_and_not_noise(spark, mid_dir):
    from pyspark.sql import functions as F

    assert wmod.wine_drift_classifier(spark, mid_dir).first()["auc"] >= 0.8
    same = wmod.wines(spark, mid_dir).filter(wmod.in_window(wmod.WINDOW_A)).withColumn(
        "label", (F.conv(F.substring(F.md5(F.col("wine_id").cast("string")), 1, 1), 16, 10).cast("int") % 2))
    auc = wmod.drift_classifier_auc(same).first()["auc"]
    assert 0.3 <= auc <= 0.7


def test_gram_moments_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = x @ np.array([1.0, -2.0, 0.5]) + 3.0
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y}))
    c, w = linear.least_squares(linear.moments(df, ["a", "b", "c"], "y"))
    assert np.isclose(c, 3.0) and np.allclose(w, [1.0, -2.0, 0.5])


@pytest.mark.parametrize("search", [wmod.wine_color_svm_search, wmod.good_wine_model_selection])
def test_searches_fit_small_tables_in_single_tasks(spark, tmp_path, search):
    # made-up wines
    measured = [f"rand({i}) + is_red AS {c}" for i, c in enumerate(WINE_MEASUREMENTS)]
    wines = spark.range(400).selectExpr("id AS wine_id", "current_timestamp() AS sample_ts", "CAST(id % 2 AS double) AS is_red", "CAST(4 + id % 5 AS int) AS quality")
    wines.selectExpr("*", *measured).write.parquet(f"{tmp_path}/wine_samples.parquet")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    search(spark, str(tmp_path), **({"trials": 2, "folds": 2} if search is wmod.wine_color_svm_search else {})).collect()
    stages = {s for j in set(tracker.getJobIdsForGroup(None)) - before for s in tracker.getJobInfo(j).stageIds}
    tasks = sorted(info.numTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert tasks[len(tasks) * 3 // 4] == 1
