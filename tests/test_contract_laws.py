"""Jobs whose results are checked by a law or a bound rather than by exact rows."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from lakemill.plans import passenger_models, tips
from lakemill.plans import wine_models as wm


def test_approx_median_is_a_bill_within_rank_tolerance(spark, mid_dir):
    t = pd.read_parquet(f"{mid_dir}/tip_events.parquet")
    t["r"] = t["restaurant_id"].astype("int64")
    got = {r.restaurant_id: (r.median_bill, r.tips) for r in tips.approx_median_bill(spark, mid_dir).collect()}
    for rid, grp in t.groupby("r"):
        bills = np.sort(grp["total_bill"].to_numpy())
        n = len(bills)
        median, count = got[rid]
        assert count == n
        ranks = np.nonzero(bills == median)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - n / 2)) <= 0.001 * n + 1


def test_survival_forest_accuracy(spark, mid_dir):
    out = passenger_models.survival_forest(spark, mid_dir).toPandas()
    assert (out["prediction"] == out["survived"]).mean() >= 0.70


def test_quality_grade_models(spark, mid_dir):
    neural = wm.wine_quality_neural(spark, mid_dir).toPandas()
    assert (neural["predicted_quality"] == neural["quality"]).mean() >= 0.35
    logistic = wm.wine_quality_logistic(spark, mid_dir).toPandas()
    assert (logistic["predicted_quality"] == logistic["quality"]).mean() >= 0.30
    assert ((logistic["probability"] > 0) & (logistic["probability"] <= 1)).all()


def test_cross_validation_and_model_selection(spark, mid_dir):
    folds = wm.good_wine_cross_validation(spark, mid_dir).toPandas()
    per_fold = folds[folds["fold"] >= 0]
    assert len(per_fold) == 5 and (per_fold["auc"] >= 0.8).all()
    assert folds[folds["fold"] == -1]["test_rows"].iloc[0] == per_fold["test_rows"].sum()
    ranked = wm.good_wine_model_selection(spark, mid_dir).toPandas().sort_values("rank")
    assert ranked["test_auc"].is_monotonic_decreasing and ranked["test_auc"].iloc[0] >= 0.8


def test_feature_table_regression(spark, mid_dir):
    out = wm.wine_alcohol_feature_regression(spark, mid_dir).toPandas()
    rmse = math.sqrt(((out["prediction"] - out["alcohol"]) ** 2).mean())
    assert rmse <= 0.85 * out["alcohol"].std()


@pytest.mark.slow
def test_svm_search_finds_an_accurate_colour_model(spark, mid_dir):
    trials = wm.wine_color_svm_search(spark, mid_dir).toPandas()
    assert len(trials) == 16 and trials["cv_accuracy"].max() >= 0.9


def test_boosted_classifier_separates_good_wine(spark, mid_dir):
    from lakemill.operators.evaluation import roc_auc

    scored = wm.wine_quality_classifier(spark, mid_dir)
    assert scored.filter("score < 0 OR score > 1 OR score IS NULL").count() == 0
    assert roc_auc(scored, [], "score", "good").first()["auc"] >= 0.8


def test_regularization_path_starts_at_zero_and_minimises(spark, mid_dir):
    path = wm.alcohol_regularization_path(spark, mid_dir).toPandas()
    assert path["step"].nunique() == 100
    assert (path[path["step"] == 0]["coefficient"].abs() < 1e-12).all()
    alphas = path.groupby("step")["alpha"].first().to_numpy()
    assert np.all(np.diff(alphas) < 0) and math.isclose(alphas[-1] / alphas[0], 0.005, rel_tol=1e-9)
    rows = pd.read_parquet(f"{mid_dir}/wine_samples.parquet").drop_duplicates("wine_id").dropna(
        subset=["alcohol", *wm.PREDICTORS])
    x = rows[wm.PREDICTORS].to_numpy(float)
    y = rows["alcohol"].to_numpy(float)
    x, y = x - x.mean(0), y - y.mean()
    step = path[path["step"] == 60].set_index("term").loc[wm.PREDICTORS]
    a, w = step["alpha"].iloc[0], step["coefficient"].to_numpy()

    def objective(v):
        r = y - x @ v
        return r @ r / (2 * len(y)) + a * 0.5 * np.abs(v).sum() + a * 0.25 * v @ v

    best = objective(w)
    rng = np.random.default_rng(1)
    for _ in range(200):
        assert objective(w + rng.normal(0, 1e-3, len(w))) >= best * (1 - 1e-9)
