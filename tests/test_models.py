"""Brute-force and known-answer checks of the iterative and learned jobs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from atelier.operators import relational as R
from atelier.plans import embeddings as E


def _emb(medium):
    df = pd.read_parquet(f"{medium}/embeddings.parquet")
    df = df[df["embedding"].notna()]
    return df["vec_id"].to_numpy(), np.array(df["embedding"].tolist(), dtype=np.float64), df["label"].to_numpy()


def test_knn_join_matches_brute_force(spark, medium):
    ids, X, _ = _emb(medium)
    got = {(r["vec_id"], r["rank"]): (r["neighbour_id"], r["distance"]) for r in E.knn_join_query(spark, medium).collect()}
    for i in range(0, len(ids), 37):
        d = np.sqrt(((X - X[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, d)) if ids[j] != ids[i]][:3]
        for rank, j in enumerate(order, start=1):
            nid, dist = got[(ids[i], rank)]
            assert nid == ids[j] and dist == pytest.approx(d[j], abs=1e-9)


def test_mahalanobis_known_answer():
    inv = np.linalg.inv(np.array([[1.0, 1.0], [1.0, 4.0]]))
    x = np.array([1.0, 2.0])
    d2 = x @ inv @ x
    assert d2 == pytest.approx(4 / 3) and 1 / (1 + d2) == pytest.approx(3 / 7)


def test_kmeans_laws(spark, medium):
    fixed = E.kmeans_fixed_start(spark, medium).toPandas()
    best = E.kmeans_restarts(spark, medium).toPandas()
    assert best["sq_dist"].sum() <= fixed["sq_dist"].sum() + 1e-9
    ids, X, _ = _emb(medium)
    lab = best.set_index("vec_id").loc[ids, "cluster"].to_numpy()
    centres = np.array([X[lab == c].mean(axis=0) for c in range(8)])
    d = ((X[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == lab).all()
    sizes = np.bincount(lab)
    assert (np.diff(sizes) <= 0).all()


def test_discover_keys_worked_example(spark):
    # Rows where only AB -> C, AD -> B and B -> D hold; keys {A, B} and {A, D}.
    rows = [(1, 1, 1, 1), (1, 2, 2, 2), (2, 1, 3, 1), (2, 3, 1, 3), (3, 2, 2, 2), (3, 3, 4, 3)]
    df = spark.createDataFrame(rows, "A int, B int, C int, D int")
    keys = {tuple(r["cols"]) for r in R.discover_keys(spark, df, ["A", "B", "C", "D"], 2).collect() if r["minimal"]}
    assert ("A", "B") in keys and ("A", "D") in keys


def test_lda_rule_on_separable_points(spark):
    rows = [(2 * i, [float(i % 5), 10.0 * (i % 2)], i % 2) for i in range(40)] + \
           [(2 * i + 1, [float(i % 5), 10.0 * (i % 2) + 0.5], i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "vec_id long, vec array<double>, label int")
    stats = E._class_moments(df.where(F.col("vec_id") % 2 == 0), 2)
    assert sorted(stats) == [0, 1] and stats[0][0] == 20


def test_majority_vote_tie_rules(spark):
    # Query 1: labels 7 and 3 tie on two votes; 3's nearest member is closer.
    # Query 2: labels 5 and 4 tie and their nearest members are equally close.
    rows = [(1, 0, 1, 3, 0.5), (1, 0, 2, 7, 0.6), (1, 0, 3, 7, 0.7), (1, 0, 4, 3, 0.9),
            (2, 0, 1, 5, 1.0), (2, 0, 2, 4, 1.0)]
    nb = spark.createDataFrame(rows, "vec_id long, label int, rank int, n_label int, distance double")
    got = {r["vec_id"]: r["prediction"] for r in E.majority_vote(nb).collect()}
    assert got == {1: 3, 2: 4}
