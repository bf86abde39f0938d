"""Stock, revenue, personas, page importance and model refresh against SQL or direct computations."""

import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd
import pytest

from lakemill.operators import models
from lakemill.operators.graphs import importance
from lakemill.plans import personas, sales_history, wine_refresh
from lakemill.session import workspace
from tests.compare import assert_matches_sql
from tests.conftest import duck

FOLDERS = ["sf0.01", "odd"]


def folder_of(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize("job,sql", [
    (sales_history.product_shortages, sales_history.PRODUCT_SHORTAGES_SQL),
    (sales_history.revenue_restatement, sales_history.REVENUE_RESTATEMENT_SQL),
    (personas.customer_persona_insights, personas.PERSONA_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, name, job, sql):
    assert_matches_sql(job(spark, folder_of(name)), duck(folder_of(name)), sql)


def test_persona_is_exported(spark, mid_dir):
    rows = personas.customer_persona_insights(spark, mid_dir).filter("attribute = 'city'").agg({"persona_customers": "sum"}).first()[0]
    assert spark.read.parquet(workspace(spark, "customer_persona_insights", mid_dir) + "/persona").count() == rows > 0


def test_persona_keeps_the_latest_sales_for_both_readers(spark, small_dir, monkeypatch):
    levels, kept = [], []
    for name in ("favourites", "spend_features"):
        def reader(sales, *more, read=getattr(personas, name)):
            levels.append(sales.storageLevel)
            kept.append(sales)
            return read(sales, *more)
        monkeypatch.setattr(personas, name, reader)
    personas.customer_persona_insights(spark, small_dir)
    assert len(levels) == 2 and all(level.useDisk and not level.useMemory for level in levels)
    assert not any(sales.storageLevel.useDisk for sales in kept)


def test_shortage_ends_when_stock_is_back(spark):
    moves = [(1, date(2024, 1, 1), -5), (1, date(2024, 1, 3), -2), (1, date(2024, 1, 9), 7), (1, date(2024, 2, 1), -1),
             (2, date(2024, 1, 1), -5), (2, date(2024, 1, 1), 5)]
    got = sales_history.shortages(spark.createDataFrame(moves, "product_id long, day date, quantity long")).orderBy("first_day").collect()
    assert [tuple(r) for r in got] == [(1, date(2024, 1, 1), date(2024, 1, 9), -7), (1, date(2024, 2, 1), None, -1)]


def walk(pairs: pd.DataFrame) -> dict:
    """Visits of the reader, followed step by step over all nodes."""
    pairs = pairs.groupby(["source", "target"], as_index=False).weight.sum()
    nodes = sorted(set(pairs.source) | set(pairs.target))
    at = {n: i for i, n in enumerate(nodes)}
    source, target = pairs.source.map(at).to_numpy(), pairs.target.map(at).to_numpy()
    out = np.bincount(source, pairs.weight, len(nodes))
    share = pairs.weight.to_numpy() / out[source]
    x = np.full(len(nodes), 1 / len(nodes))
    for _ in range(400):
        x = 0.85 * (np.bincount(target, share * x[source], len(nodes)) + x[out == 0].sum() / len(nodes)) + 0.15 / len(nodes)
    return dict(zip(nodes, x))


def test_importance_of_loops_rings_and_no_links(spark):
    links = [("a", "b", 1), ("b", "a", 1), ("c", "c", 3), ("c", "a", 1), ("d", "e", 2), ("d", "e", 2)]
    got = {r.node: r.importance for r in importance(spark.createDataFrame(links, "source string, target string, weight long")).collect()}
    expected = walk(pd.DataFrame(links, columns=["source", "target", "weight"]))
    assert got.keys() == expected.keys() and all(abs(got[n] / expected[n] - 1) < 1e-3 for n in got)
    assert importance(spark.createDataFrame([], "source string, target string, weight long")).count() == 0


def area(rows: pd.DataFrame, score: str) -> float:
    good, bad = (rows[rows.good == g][score].to_numpy() for g in (1, 0))
    return ((good[:, None] > bad).sum() + (good[:, None] == bad).sum() / 2) / (len(good) * len(bad))


def test_better_candidate_is_deployed(spark, mid_dir):
    rows = wine_refresh.wine_model_refresh(spark, mid_dir).toPandas()
    old, new = area(rows, "current_score"), area(rows, "candidate_score")
    assert set(rows.deployed) == {"candidate" if new > old else "current"} and max(old, new) >= 0.8
    ws = workspace(spark, "wine_model_refresh", mid_dir)
    history = models.ModelHistory(spark, f"{ws}/model")
    assert history.deployments().count() == 1 + (new > old)
    assert spark.read.parquet(f"{ws}/drifted_features").count() > 0
    assert history.current().stages


def test_no_candidate_without_drift(spark, mid_dir, tmp_path):
    from lakemill.plans.wine_monitoring import WINDOW_A, in_window, wines

    same = wines(spark, mid_dir).filter(in_window(WINDOW_A))
    scored, drifted = wine_refresh.refresh(models.ModelHistory(spark, str(tmp_path)), same, same)
    assert drifted.count() == 0
    assert scored.filter("candidate_score is not null or current_score is null or deployed <> 'current'").count() == 0
