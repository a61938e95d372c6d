"""Laws and quality of the jobs that learn: margins, forests, topics, communities; and exact percentiles."""

import math

import numpy as np
import pytest
from atelier.plans import embeddings, graphs, margins

SCHEMA = "vec_id long, embedding array<double>, label string"


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    """400 random vectors, and three incomplete ones."""
    folder = tmp_path_factory.mktemp("vectors")
    x = np.random.default_rng(5).normal(size=(400, 12))
    rows = [(i, v.tolist(), "ab"[i % 2]) for i, v in enumerate(x)]
    rows += [(900, None, "a"), (901, [None] + [1.0] * 11, "a"), (902, [math.nan] + [1.0] * 11, "b")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_incomplete_vectors_leave_models_alone(spark, vectors):
    for job in (embeddings.pca_embeddings, embeddings.mahalanobis_depth):
        assert job(spark, vectors).count() == 400
    assert all(math.isfinite(r.covariance) for r in embeddings.covariance_matrix(spark, vectors).collect())


def test_quadratic_kernel(spark, vectors):
    rows = sorted(margins.quadratic_svm(spark, vectors).collect())
    assert [r.vec_id for r in rows] == list(range(1, 400, 2))
    assert np.mean([r.label == r.prediction for r in rows]) > 0.9
    terms = np.array([[1, r.x1 ** 2, r.x1 * r.x2, r.x2 ** 2] for r in rows])
    score = np.array([r.score for r in rows])
    assert np.allclose(terms @ np.linalg.lstsq(terms, score, rcond=None)[0], score)


def test_noise_costs_accuracy(spark, vectors):
    rows = {r.features: r for r in margins.noise_sensitivity(spark, vectors).collect()}
    assert {name: r.n_features for name, r in rows.items()} == {"original": 12, "noise": 312, "reduced": 100}
    assert rows["original"].test_accuracy > max(0.75, rows["noise"].test_accuracy)


def test_communities_find_planted_groups(spark, tmp_path):
    edges = [(10 * g + a, 10 * g + b) for g in range(10) for a in range(8) for b in range(a)] + [(10 * g, 10 * g + 11) for g in range(9)]
    spark.createDataFrame(edges + [(500, 500)], "user_from long, user_to long").write.parquet(f"{tmp_path}/friendships.parquet")
    rows = graphs.friend_communities(spark, str(tmp_path)).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.community, set()).add(r.user_id)
        assert r.size == 8
    assert groups == {g: {10 * g + a for a in range(8)} for g in range(10)}
