"""General table operators on small tables built here (made up for the tests)."""

import pytest
from pyspark.sql import functions as F


def test_folds_and_loss_metrics(spark):
    from atelier.operators import evaluation as EV
    df = spark.range(0, 300).select(F.col("id"), (F.col("id") % 3).alias("s"))
    strat = EV.assign_folds(df, "id", 5, scheme="stratified", stratum="s").toPandas()
    counts = strat.groupby(["s", "fold"]).size()
    assert counts.max() - counts.min() <= 1 and strat["fold"].between(0, 4).all()
    shuffled = EV.assign_folds(df, "id", 4).toPandas()
    assert set(shuffled["fold"]) == {0, 1, 2, 3}
    scored = spark.createDataFrame([(0.0, 1.0, 0.5), (2.0, 1.0, 0.9), (-1.0, 1.0, 0.2)], "s double, y double, p double")
    m = EV.loss_metrics(scored, "s", "y", "p").first()
    assert m["zero_one"] == pytest.approx((0.5 + 0 + 1) / 3)
    assert m["hinge"] == pytest.approx((1 + 0 + 2) / 3)


def test_polynomial_feature_map_matches_kernel(spark):
    from atelier.operators import evaluation as EV
    df = spark.createDataFrame([([1.0, 2.0, -1.0], [0.5, -1.0, 3.0])], "a array<double>, b array<double>")
    row = df.select(EV.polynomial_features(F.col("a"), 3, 2, 0.5).alias("fa"),
                    EV.polynomial_features(F.col("b"), 3, 2, 0.5).alias("fb")).first()
    import numpy as np
    assert float(np.dot(row["fa"], row["fb"])) == pytest.approx((0.5 * np.dot([1, 2, -1], [0.5, -1, 3])) ** 2)
