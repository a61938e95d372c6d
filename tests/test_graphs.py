"""The spectral embedding against dense eigenvectors."""

import numpy as np
import pytest

from atelier.plans.graphs import spectral_embedding


def embedded(spark, folder, edges):
    spark.createDataFrame(edges, "user_from long, user_to long").write.parquet(f"{folder}/friendships.parquet")
    rows = sorted(spectral_embedding(spark, str(folder)).collect())
    return np.array([r.embedding for r in rows])


def test_embedding_of_a_long_chain_has_the_true_eigenvectors(spark, tmp_path):
    n = 60  # neighbouring eigenvalues of a chain are close, so few multiplications do not tell them apart
    links = np.diag(np.ones(n - 1), 1) + np.diag(np.ones(n - 1), -1)
    scale = 1 / np.sqrt(links.sum(axis=0))
    _, vectors = np.linalg.eigh(scale[:, None] * links * scale)
    true = vectors[:, [-2, -3]] * scale[:, None]
    true /= np.linalg.norm(true, axis=1, keepdims=True)
    got = embedded(spark, tmp_path, [(i, i + 1) for i in range(n - 1)])
    assert got @ got.T == pytest.approx(true @ true.T, abs=1e-4)  # whatever the signs


def test_embedding_of_two_friends(spark, tmp_path):
    assert np.abs(embedded(spark, tmp_path, [(1, 2)])).tolist() == [[1.0], [1.0]]
