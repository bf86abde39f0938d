"""Linear models from sufficient statistics.

One aggregation over the data yields the counts, sums and cross products
of the predictors and the response (the Gram matrix).  Everything after
that - least squares, elastic-net coordinate descent, a regularization path,
principal components - works on a matrix whose size depends only on the
number of features, so the data is read once however many fits follow.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    names: list[str]
    n: int
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray  # centred cross products divided by n
    cov_xy: np.ndarray
    var_y: float


def moments(df: DataFrame, features: Sequence[str], label: str | None = None) -> Moments:
    """Means and centred second moments of the features (and label) in one pass."""
    cols = list(features) + ([label] if label else [])
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    row = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).agg(*aggs).first()
    mean = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    p = len(features)
    return Moments(
        names=list(features), n=row["n"], mean_x=mean[:p], mean_y=float(mean[p]) if label else 0.0,
        cov_xx=cov[:p, :p], cov_xy=cov[:p, p] if label else np.zeros(p),
        var_y=float(cov[p, p]) if label else 0.0,
    )


def least_squares(m: Moments) -> tuple[float, np.ndarray]:
    """Intercept and coefficients minimising the sum of squared residuals."""
    w = np.linalg.solve(m.cov_xx, m.cov_xy)
    return float(m.mean_y - m.mean_x @ w), w


def elastic_net(m: Moments, alpha: float, l1_ratio: float, w0: np.ndarray | None = None,
                tol: float = 1e-12, max_iter: int = 100_000) -> tuple[float, np.ndarray]:
    """Coordinate descent for (1/2n)||y - c - Xw||^2 + a*r*|w|_1 + a*(1-r)/2*|w|^2.

    Works on the centred moments, so the intercept is unpenalised and the
    predictors keep their own scale.
    """
    g = m.cov_xx
    b = m.cov_xy
    p = len(b)
    w = np.zeros(p) if w0 is None else w0.copy()
    l1 = alpha * l1_ratio
    l2 = alpha * (1 - l1_ratio)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            if g[j, j] <= 0:
                continue
            rho = b[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (g[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]) * np.sqrt(g[j, j]))
            w[j] = new
        if biggest < tol:
            break
    return float(m.mean_y - m.mean_x @ w), w


def alpha_grid(m: Moments, l1_ratio: float, steps: int = 100, eps: float = 5e-3) -> np.ndarray:
    """Log-spaced penalties from the smallest that zeroes every coefficient down to ``eps`` of it."""
    alpha_max = np.max(np.abs(m.cov_xy)) / l1_ratio
    return np.logspace(np.log10(alpha_max), np.log10(alpha_max * eps), steps)


def principal_components(m: Moments, k: int, ddof: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Top ``k`` eigenvalues of the sample covariance and their unit eigenvectors,
    each signed so its largest-magnitude entry is positive."""
    cov = m.cov_xx * m.n / (m.n - ddof)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs[:, :k]
