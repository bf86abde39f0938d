"""Jobs over logged requests, feature snapshots and windows against direct computations."""

import math
import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from lakemill.plans import customer_features, scoring, wine_models, wine_monitoring
from lakemill.session import workspace
from tests.compare import assert_matches_sql
from tests.conftest import duck


def folder_of(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_next_spend_training_set(spark, name):
    folder = folder_of(name)
    assert_matches_sql(customer_features.next_spend_training_set(spark, folder), duck(folder), customer_features.NEXT_SPEND_SQL)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_paired_test_of_model_versions(spark, name):
    log = pd.read_parquet(folder_of(name) + "/scoring_log.parquet")
    log = log[(log.model_name == "wine_quality_classifier") & log.score.notna()].sort_values(["ts", "request_id"])
    wide = log.drop_duplicates(["wine_id", "model_version"], keep="last").pivot(index="wine_id", columns="model_version", values="score")
    expected = {}
    for a, b in combinations(sorted(wide.columns), 2):
        d = (wide[b] - wide[a]).dropna().round(9)
        if not len(d):
            continue
        wines, d = len(d), d[d != 0]
        rank, n = d.abs().rank(), len(d)
        w, ties = rank[d > 0].sum(), d.abs().value_counts()
        sigma = math.sqrt(n * (n + 1) * (2 * n + 1) / 24 - (ties**3 - ties).sum() / 48)
        p = math.erfc(abs(w - n * (n + 1) / 4) / sigma / math.sqrt(2)) if n else None
        expected[a, b] = (wines, w, p)
    got = {(r.version_a, r.version_b): (r.wines, r.w, r.p_value) for r in scoring.model_versions_paired_test(spark, folder_of(name)).collect()}
    assert got.keys() == expected.keys()
    for key, (wines, w, p) in expected.items():
        assert got[key][:2] == (wines, w) and (got[key][2] is None if p is None else abs(got[key][2] - p) < 2e-6)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_request_values_win_when_scoring(spark, name):
    wines = pd.read_parquet(folder_of(name) + "/wine_samples.parquet").drop_duplicates("wine_id").set_index("wine_id")
    log = pd.read_parquet(folder_of(name) + "/scoring_log.parquet")
    full = wines.dropna(subset=[*wine_models.FEATURES, "quality"])
    design = np.column_stack([np.ones(len(full)), full[wine_models.FEATURES]])
    weights = np.linalg.lstsq(design, full.quality.to_numpy(float), rcond=None)[0]
    x = wines.reindex(log.wine_id)[wine_models.FEATURES].reset_index(drop=True)
    carried = log.label.where(log.model_name == "wine_alcohol_regressor").reset_index(drop=True)
    x["alcohol"] = carried.fillna(x.alcohol)
    expected = pd.DataFrame({"alcohol": x.alcohol.to_numpy(), "prediction": weights[0] + x.to_numpy(float) @ weights[1:]}, index=log.request_id)
    rows = wine_models.wine_request_scoring(spark, folder_of(name)).toPandas().set_index("request_id")
    assert len(rows) == len(log) and carried.notna().any()
    for column in expected:
        np.testing.assert_allclose(rows[column].reindex(expected.index).astype(float), expected[column], rtol=1e-6, atol=1e-6)


def test_windows_with_different_columns_are_refused(spark, mid_dir):
    wines = wine_monitoring.wines(spark, mid_dir)
    with pytest.raises(ValueError, match="different columns: .*alcohol"):
        wine_monitoring.compare_windows(wines, wines.drop("alcohol"))


def test_features_are_merged_into_the_stored_table(spark, small_dir):
    merged = customer_features.customer_feature_upsert(spark, small_dir)
    stored = spark.read.parquet(workspace(spark, "customer_feature_upsert", small_dir) + "/features")
    assert "sales_60d" in stored.columns and stored.count() == merged.count()


def test_context_lists_are_full_and_exact(spark):
    from lakemill.operators import retrieval

    # made up: all words are common, so that no search with only rare terms settles
    rows = [(i, " ".join(w for j, w in enumerate(["red", "blue", "green", "old", "new"]) if i >> j & 1) or "none") for i in range(40)]
    corpus = spark.createDataFrame(rows, "id int, text string")
    asked = spark.createDataFrame([(1, "red old old"), (2, "blue none green"), (3, "unknown"), (4, None)], "q int, text string")
    found = {}
    for r in retrieval.lexical_search(corpus, ["id"], asked, "q").orderBy("q", "rank").collect():
        found.setdefault(r.q, []).append((r.id, round(r.score, 9)))
    words = {i: t.split() for i, t in rows}
    average = sum(map(len, words.values())) / len(words)

    def score(query, i):
        total = 0.0
        for t in query.split():
            df, tf = sum(t in w for w in words.values()), words[i].count(t)
            total += math.log(1 + (len(words) - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words[i]) / average))
        return round(total, 9)

    for q, query in [(1, "red old old"), (2, "blue none green"), (3, "unknown"), (4, "")]:
        assert found[q] == sorted(((i, score(query, i)) for i in words), key=lambda x: (-x[1], x[0]))[:5]
    few = retrieval.lexical_search(corpus.limit(3), ["id"], asked, "q").groupBy("q").count().collect()
    assert {r.q: r["count"] for r in few} == {1: 3, 2: 3, 3: 3, 4: 3}
