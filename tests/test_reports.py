"""Reports and charts against their laws and plain Python."""

import math

import numpy as np
import pytest

from atelier.plans import embeddings, web, wine


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_best_page_has_the_greatest_frequency(spark, small):
    index = web.build_search_index(spark, small).toPandas()
    want = index.sort_values(["term", "tf", "url"], ascending=[True, False, True]).drop_duplicates("term").set_index("term")
    got = web.best_page_per_term(spark, small).toPandas().set_index("term").loc[want.index]
    assert (got["url"] == want["url"]).all() and (got["tf"] == want["tf"]).all()
    assert got["idf"].to_numpy() == pytest.approx(want["idf"].to_numpy())


def test_catalog_report_counts_values(spark, small):
    rows = wine.wine_catalog_report(spark, small).collect()
    assert len(rows) == sum(len(columns) for _, columns, _ in wine.RELATIONS.values())
    for name in wine.RELATIONS:
        table = [tuple(r) for r in wine.relation(spark, small, name).collect()]
        for r in (r for r in rows if r.table_name == name):
            values = [row[r.position] for row in table]
            assert (r.column_name, r.n_rows) == (wine.RELATIONS[name][1][r.position], len(table))
            assert (r.n_nulls, r.n_distinct) == (values.count(None), len(set(values) - {None}))


def test_losses_and_grid_of_the_linear_classifier(spark, small):
    losses = embeddings.classifier_losses(spark, small).collect()
    assert tuple(losses[0]) == pytest.approx((0, 0.5, 1.0, 1.0, math.log(2)))
    history = embeddings.gradient_descent_classifier(spark, small).collect()
    assert [r.hinge for r in losses] == pytest.approx([r.mean_loss for r in history])
    grid = embeddings.decision_grid(spark, small).collect()
    assert len({(r.i, r.j) for r in grid}) == len(grid) == 2500
    assert all(r.prediction == (r.score > 0) - (r.score < 0) for r in grid)
    first = [v[0] for v in (r.vec for r in embeddings.embeddings(spark, small).collect())]
    assert min(r.x1 for r in grid) == min(first) and max(r.x1 for r in grid) < max(first)


def test_vectors_are_standardized_and_whitened(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(80, 12)) @ draw.normal(size=(12, 12))
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)] + [(100, None, 1), (101, [None] + [1.0] * 11, 1), (102, [math.nan] * 12, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in embeddings.whitened_components(spark, str(tmp_path)).collect()}
    assert len(got) == 83 and all(got[i].scores is None for i in (100, 101, 102))
    scores = np.array([got[i].scores for i in range(80)])
    assert np.cov(scores.T, ddof=0) == pytest.approx(np.eye(10), abs=1e-6) and scores.mean(axis=0) == pytest.approx(np.zeros(10), abs=1e-6)
    assert got[0].eigenvalues == pytest.approx(np.sort(np.linalg.eigvalsh(np.corrcoef(vectors.T)))[::-1][:10], abs=1e-5)
    plain = {r.vec_id: r.embedding for r in embeddings.standardize_embeddings(spark, str(tmp_path)).collect()}
    assert len(plain) == 83 and plain[101] is None
    assert plain[5] == pytest.approx((vectors[5] - vectors.mean(axis=0)) / vectors.std(axis=0), abs=1e-4)
