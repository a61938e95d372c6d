"""Gaussian mixtures fitted by expectation-maximization over table rows.

Each EM step is one distributed pass: the current weights, means and
covariances travel to the tasks; every partition computes its rows'
responsibilities in log space and returns per-cluster sufficient statistics
(total responsibility, weighted sums and weighted second moments) plus its
log-likelihood.  The driver holds only the k components.  Covariances are
full, or diagonal with a variance floor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from atelier.operators import linalg as LA

VAR_FLOOR = 1e-6


def log_responsibilities(X, weights, means, covs, diagonal):
    k, d = means.shape
    logp = np.empty((len(X), k))
    for c in range(k):
        diff = X - means[c]
        if diagonal:
            var = covs[c]
            logp[:, c] = -0.5 * (np.log(2 * np.pi * var).sum() + (diff * diff / var).sum(axis=1))
        else:
            L = np.linalg.cholesky(covs[c])
            z = np.linalg.solve(L, diff.T)
            logp[:, c] = -0.5 * (d * np.log(2 * np.pi) + 2 * np.log(np.diag(L)).sum() + (z * z).sum(axis=0))
        logp[:, c] += np.log(weights[c])
    top = logp.max(axis=1, keepdims=True)
    ll = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
    return logp - ll[:, None], ll


def fit(df: DataFrame, vec_col: str, means0: np.ndarray, diagonal: bool, max_iter: int = 100,
        tol: float = 1e-8):
    """EM from the given starting means (weights equal, covariances the
    overall one).  Returns (weights, means, covariances, log-likelihood history)."""
    k, d = means0.shape
    n, mean, cov = LA.mean_and_covariance(df, vec_col, d, ddof=0)
    weights = np.full(k, 1.0 / k)
    means = means0.copy()
    if diagonal:
        covs = np.tile(np.maximum(np.diag(cov), VAR_FLOOR), (k, 1))
    else:
        covs = np.tile(cov + VAR_FLOOR * np.eye(d), (k, 1, 1))
    width = 1 + d + (d if diagonal else d * d)
    history = []
    data = df.select(vec_col)
    for _ in range(max_iter):
        def fn(pdf, weights=weights, means=means, covs=covs):
            X = LA.to_matrix(pdf[vec_col])
            logr, ll = log_responsibilities(X, weights, means, covs, diagonal)
            R = np.exp(logr)
            out = np.zeros((k, width))
            out[:, 0] = R.sum(axis=0)
            out[:, 1:1 + d] = R.T @ X
            if diagonal:
                out[:, 1 + d:] = R.T @ (X * X)
            else:
                for c in range(k):
                    out[c, 1 + d:] = ((X * R[:, c:c + 1]).T @ X).ravel()
            return np.concatenate([out.ravel(), [ll.sum()]])

        s = LA.partition_sums(data, fn, k * width + 1)
        history.append(float(s[-1]))
        st = s[:-1].reshape(k, width)
        nk = np.maximum(st[:, 0], 1e-12)
        weights = nk / nk.sum()
        means = st[:, 1:1 + d] / nk[:, None]
        if diagonal:
            covs = np.maximum(st[:, 1 + d:] / nk[:, None] - means ** 2, VAR_FLOOR)
        else:
            covs = np.stack([st[c, 1 + d:].reshape(d, d) / nk[c] - np.outer(means[c], means[c])
                             + VAR_FLOOR * np.eye(d) for c in range(k)])
        if len(history) > 1 and abs(history[-1] - history[-2]) <= tol * abs(history[-2]):
            break
    return weights, means, covs, history
