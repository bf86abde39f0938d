"""Drift statistics against direct numpy computations on the same windows."""

import math

import numpy as np
import pandas as pd
import pytest

from lakemill.functions import stats
from lakemill.plans import wine_monitoring as wm


@pytest.fixture(scope="module")
def windows(mid_dir):
    df = pd.read_parquet(f"{mid_dir}/wine_samples.parquet").drop_duplicates("wine_id")
    ts = df["sample_ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    a = df[(ts >= "2024-01-01") & (ts < "2024-03-01")]
    b = df[(ts >= "2024-05-01") & (ts < "2024-07-01")]
    return a, b


def _clean(s):
    return s.dropna().to_numpy(dtype=float)


def _by_feature(df, col):
    return {r["feature"]: r[col] for r in df.collect()}


def test_ks_statistic(spark, mid_dir, windows):
    a, b = windows
    got = _by_feature(wm.wine_drift_ks(spark, mid_dir), "statistic")
    for f in wm.NUMERIC:
        x, y = np.sort(_clean(a[f])), np.sort(_clean(b[f]))
        pts = np.union1d(x, y)
        d = np.max(np.abs(np.searchsorted(x, pts, "right") / len(x) - np.searchsorted(y, pts, "right") / len(y)))
        assert math.isclose(got[f], d, rel_tol=1e-9), f


def test_wasserstein(spark, mid_dir, windows):
    a, b = windows
    got = _by_feature(wm.wine_drift_wasserstein(spark, mid_dir), "statistic")
    for f in wm.NUMERIC:
        x, y = np.sort(_clean(a[f])), np.sort(_clean(b[f]))
        pts = np.union1d(x, y)
        fa = np.searchsorted(x, pts[:-1], "right") / len(x)
        fb = np.searchsorted(y, pts[:-1], "right") / len(y)
        w = np.sum(np.abs(fa - fb) * np.diff(pts))
        assert math.isclose(got[f], w, rel_tol=1e-9), f


def test_mann_whitney(spark, mid_dir, windows):
    a, b = windows
    got = {r["feature"]: (r["u"], r["p_value"]) for r in wm.wine_drift_rank_test(spark, mid_dir).collect()}
    for f in wm.NUMERIC:
        x, y = _clean(a[f]), _clean(b[f])
        pooled = pd.Series(np.concatenate([x, y]))
        ranks = pooled.rank(method="average").to_numpy()
        n, m = len(x), len(y)
        u = ranks[:n].sum() - n * (n + 1) / 2
        t = pooled.value_counts().to_numpy(dtype=float)
        sigma = math.sqrt(n * m / 12 * ((n + m + 1) - (t ** 3 - t).sum() / ((n + m) * (n + m - 1))))
        z = (abs(u - n * m / 2) - 0.5) / sigma
        p = min(1.0, 2 * stats.normal_upper_tail(z))
        assert math.isclose(got[f][0], u, rel_tol=1e-9), f
        assert math.isclose(got[f][1], p, rel_tol=1e-6, abs_tol=1e-300), f


def test_js_and_kl(spark, mid_dir, windows):
    a, b = windows
    js = _by_feature(wm.wine_drift_monitor(spark, mid_dir).filter("test = 'js'"), "statistic")
    kl = _by_feature(wm.wine_drift_kl(spark, mid_dir), "statistic")
    for f in wm.NUMERIC:
        x, y = _clean(a[f]), _clean(b[f])
        lo, hi = min(x.min(), y.min()), max(x.max(), y.max())
        def bins(v):
            idx = np.zeros(len(v), dtype=int) if hi == lo else np.minimum(np.floor((v - lo) / (hi - lo) * 20), 19).astype(int)
            return np.bincount(idx, minlength=20) / len(v)
        p, q = bins(x), bins(y)
        m = (p + q) / 2
        def kl2(u, v):
            mask = u > 0
            return np.sum(u[mask] * np.log2(u[mask] / v[mask]))
        assert math.isclose(js[f], math.sqrt((kl2(p, m) + kl2(q, m)) / 2), rel_tol=1e-9), f
        pf, qf = np.maximum(p, 1e-4), np.maximum(q, 1e-4)
        assert math.isclose(kl[f], np.sum(qf * np.log(qf / pf)), rel_tol=1e-9), f


def test_summary_quantiles(spark, mid_dir, windows):
    a, b = windows
    rows = wm.wine_summary_change(spark, mid_dir).collect()
    got = {(r["feature"], r["statistic"]): (r["value_a"], r["value_b"]) for r in rows}
    for f in wm.NUMERIC:
        for side, frame in ((0, a), (1, b)):
            x = _clean(frame[f])
            for name, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
                assert math.isclose(got[(f, name)][side], np.quantile(x, p), rel_tol=1e-9), (f, name)
            assert math.isclose(got[(f, "std")][side], np.std(x, ddof=1), rel_tol=1e-9)


def test_chi2_contingency_matches_closed_form(spark, mid_dir, windows):
    a, b = windows
    rows = wm.wine_drift_monitor(spark, mid_dir).filter("test = 'chi2'").collect()
    got = {r["feature"]: (r["statistic"], r["p_value"]) for r in rows}
    for f in wm.CATEGORICAL:
        cats = sorted(set(_clean(a[f])) | set(_clean(b[f])))
        obs = np.array([[np.sum(_clean(s[f]) == c) for c in cats] for s in (a, b)], dtype=float)
        exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
        diff = np.abs(obs - exp)
        if len(cats) == 2:
            diff = diff - np.minimum(0.5, diff)
        chi = np.sum(diff ** 2 / exp)
        assert math.isclose(got[f][0], chi, rel_tol=1e-9)
        assert math.isclose(got[f][1], stats.chi2_upper_tail(chi, len(cats) - 1), rel_tol=1e-9)


def test_tail_functions_closed_forms():
    # chi-squared with 2 degrees of freedom: P(X >= x) = exp(-x / 2)
    for x in (0.1, 1.0, 5.0, 30.0):
        assert math.isclose(stats.chi2_upper_tail(x, 2), math.exp(-x / 2), rel_tol=1e-10)
    # one degree of freedom: P(X >= x) = erfc(sqrt(x / 2))
    for x in (0.5, 3.84, 10.0):
        assert math.isclose(stats.chi2_upper_tail(x, 1), math.erfc(math.sqrt(x / 2)), rel_tol=1e-9)
    assert math.isclose(stats.normal_upper_tail(1.959963984540054), 0.025, rel_tol=1e-9)
    assert stats.kolmogorov_p(0.1) == 1.0
    # a table with no association has p = 1; the classic tea-tasting table has p = 0.4857
    assert math.isclose(stats.fisher_exact_p(5, 5, 5, 5), 1.0, rel_tol=1e-9)
    assert math.isclose(stats.fisher_exact_p(3, 1, 1, 3), 0.4857142857, rel_tol=1e-8)


def test_psi_against_direct_computation(spark, mid_dir):
    df = pd.read_parquet(f"{mid_dir}/wine_samples.parquet").drop_duplicates("wine_id")
    ts = df["sample_ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    base = df[(ts >= "2024-02-01") & (ts < "2024-03-01")]
    obs = df[(ts >= "2024-06-01") & (ts < "2024-07-01")]
    got = {r["feature"]: r for r in wm.wine_psi_monitor(spark, mid_dir).collect()}

    def shares(labels):
        s = pd.Series(labels).value_counts(normalize=True)
        return s

    for f in [*wm.NUMERIC, *wm.CATEGORICAL]:
        b, o = base[f].dropna(), obs[f].dropna()
        if f in wm.NUMERIC:
            v = np.sort(b.to_numpy(float))
            n = len(v)
            edges = [v[math.ceil(k * n / 10) - 1] for k in range(1, 10)]
            lab = lambda s: [str(sum(e < x for e in edges)) for x in s]
        else:
            counts = b.value_counts()
            top = sorted(counts.index, key=lambda x: (-counts[x], x))[:5]
            lab = lambda s: [str(float(x)) if x in top else "other" for x in s]
        p, q = shares(lab(b)), shares(lab(o))
        bins = sorted(set(p.index) | set(q.index))
        p, q = p.reindex(bins, fill_value=0.0), q.reindex(bins, fill_value=0.0)
        pf, qf = np.maximum(p, 1e-4), np.maximum(q, 1e-4)
        psi = float(np.sum((qf - pf) * np.log(qf / pf)))
        assert math.isclose(got[f]["psi"], psi, rel_tol=1e-9), f
        assert math.isclose(got[f]["jlh"], float(np.max(np.abs(p - q))), rel_tol=1e-9), f
        assert math.isclose(got[f]["distance"], float(np.sum(np.abs(p - q))), rel_tol=1e-9), f


def test_label_association_and_goodness_of_fit(spark, mid_dir, windows):
    df = pd.read_parquet(f"{mid_dir}/wine_samples.parquet").drop_duplicates("wine_id")
    good = (df["quality"] >= 7).astype(int)
    got = {r["feature"]: r for r in wm.wine_label_association(spark, mid_dir).collect()}
    for f in [*wm.NUMERIC, "is_red"]:
        mask = df[f].notna()
        r = np.corrcoef(df.loc[mask, f], good[mask])[0, 1]
        assert math.isclose(got[f]["correlation"], r, rel_tol=1e-9), f
    cells = {(i, j): int(((df["is_red"] == i) & (good == j)).sum()) for i in (0, 1) for j in (0, 1)}
    red = got["is_red"]
    assert (red["n00"], red["n01"], red["n10"], red["n11"]) == (cells[0, 0], cells[0, 1], cells[1, 0], cells[1, 1])
    assert math.isclose(red["fisher_p"], stats.fisher_exact_p(cells[0, 0], cells[0, 1], cells[1, 0], cells[1, 1]))
    assert got["alcohol"]["n00"] is None

    a, b = windows
    base = a["quality"].value_counts()
    cur = b["quality"][b["quality"].isin(base.index)].value_counts().reindex(base.index, fill_value=0)
    expected = cur.sum() * base / base.sum()
    chi = float(((cur - expected) ** 2 / expected).sum())
    row = wm.wine_quality_goodness_of_fit(spark, mid_dir).first()
    assert math.isclose(row["statistic"], chi, rel_tol=1e-9) and row["dof"] == len(base) - 1
    assert math.isclose(row["p_value"], stats.chi2_upper_tail(chi, len(base) - 1), rel_tol=1e-9)


def test_wilcoxon_signed_rank_against_direct_computation(spark):
    from lakemill.operators import drift

    rng = np.random.default_rng(5)
    a = np.round(rng.normal(10, 2, 300), 1)
    b = np.round(a + rng.normal(0.3, 1, 300), 1)
    rows = [("f", float(x), float(y)) for x, y in zip(a, b)] + [("f", None, 1.0)]
    df = spark.createDataFrame(rows, "feature string, a double, b double")
    got = drift.wilcoxon_signed_rank(df, ["feature"], "a", "b").first()
    d = a - b
    d = d[d != 0]
    ranks = pd.Series(np.abs(d)).rank(method="average").to_numpy()
    w_plus = ranks[d > 0].sum()
    n = len(d)
    t = pd.Series(np.abs(d)).value_counts().to_numpy(dtype=float)
    sigma = math.sqrt(n * (n + 1) * (2 * n + 1) / 24 - (t ** 3 - t).sum() / 48)
    z = (abs(w_plus - n * (n + 1) / 4) - 0.5) / sigma
    assert got["n"] == n and math.isclose(got["w_plus"], w_plus, rel_tol=1e-12)
    assert math.isclose(got["p_value"], min(1.0, 2 * stats.normal_upper_tail(z)), rel_tol=1e-9)


def test_drift_by_slice(spark, mid_dir, windows):
    df = pd.read_parquet(f"{mid_dir}/wine_samples.parquet").drop_duplicates("wine_id")
    month = df["sample_ts"].dt.tz_convert("UTC").dt.strftime("%Y-%m")
    got = {(f"{r.period:%Y-%m}", r.is_red, r.feature): (r.js, r.ks) for r in wm.wine_drift_by_slice(spark, mid_dir).collect()}
    assert len(got) == 4 * df["is_red"].nunique() * len(wm.NUMERIC)
    for (m, red, f), (js, ks) in got.items():
        x, y = (np.sort(_clean(w[w["is_red"] == red][f])) for w in (windows[0], df[month == m]))
        if not len(x) or not len(y):
            assert js is None and ks is None
            continue
        both = np.concatenate([x, y])
        lo, spread = both.min(), both.max() - both.min()
        p, q = (np.bincount(np.minimum((v - lo) / (spread or 1) * 20, 19).astype(int), minlength=20) / len(v) for v in (x, y))
        mid = np.where(p + q > 0, (p + q) / 2, 1)
        terms = [np.sum(s[s > 0] * np.log2(s[s > 0] / mid[s > 0])) for s in (p, q)]
        assert math.isclose(js, math.sqrt(max(sum(terms) / 2, 0)), rel_tol=1e-9, abs_tol=1e-7), (m, red, f)
        d = np.max(np.abs(np.searchsorted(x, both, "right") / len(x) - np.searchsorted(y, both, "right") / len(y)))
        assert math.isclose(ks, d, rel_tol=1e-9), (m, red, f)


def test_histograms_shuffle_aggregates_only(spark, mid_dir):
    plan = wm.wine_shared_histograms(spark, mid_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [after for line, after in zip(plan, plan[1:]) if "Exchange hashpartitioning" in line]
    assert below and all("Aggregate(" in line for line in below)
