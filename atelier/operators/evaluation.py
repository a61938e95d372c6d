"""Model evaluation operators: fold assignment, loss metrics, a prediction
grid over two features, a polynomial-kernel SVM through its explicit feature
map, and noise sensitivity of a classifier.

Folds and noise come from hashes of ids and seeds, so they do not depend on
partitioning and any engine can reproduce them.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _unit_hash(seed: int, key: Column) -> Column:
    """A number in [0, 1) from an MD5 hash of seed and key."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10).cast("long")
    return h / F.lit(4294967296.0)


def assign_folds(df: DataFrame, id_col: str, k: int, seed: int = 0, scheme: str = "shuffled",
                 stratum: str | None = None, group: str | None = None) -> DataFrame:
    """Add `fold`: shuffled k-fold by hash; stratified (round robin within each
    stratum in hash order); leave-one-out (every row its own fold); or
    leave-one-group-out (each group its own fold)."""
    if scheme == "shuffled":
        return df.withColumn("fold", F.floor(_unit_hash(seed, F.col(id_col)) * k).cast("int"))
    if scheme == "stratified":
        # Round robin within each stratum in hash order, from distributed row
        # positions (no window holds a whole stratum).
        from atelier.operators.tables import with_position
        hashed = df.withColumn("_h", _unit_hash(seed, F.col(id_col)))
        placed = with_position(hashed, [stratum, "_h", id_col], "_pos")
        starts = placed.groupBy(stratum).agg(F.min("_pos").alias("_start"))
        return (placed.join(starts, stratum)
                .withColumn("fold", ((F.col("_pos") - F.col("_start")) % k).cast("int"))
                .drop("_h", "_pos", "_start"))
    if scheme == "leave_one_out":
        return df.withColumn("fold", F.col(id_col))
    if scheme == "leave_one_group_out":
        return df.withColumn("fold", F.col(group))
    raise ValueError(f"unknown scheme {scheme}")


def loss_metrics(df: DataFrame, score: str, label: str, prob: str | None = None) -> DataFrame:
    """Mean zero-one, hinge, squared and cross-entropy loss for labels in
    {-1, +1}; a score of exactly 0 costs 0.5 in zero-one loss; probabilities
    are clipped away from 0 and 1."""
    s, y = F.col(score), F.col(label)
    zero_one = F.when(s == 0, 0.5).when(F.signum(s) == F.signum(y), 0.0).otherwise(1.0)
    aggs = [F.avg(zero_one).alias("zero_one"), F.avg(F.greatest(F.lit(0.0), 1 - y * s)).alias("hinge"),
            F.avg(F.pow(y - s, 2)).alias("squared")]
    if prob:
        p = F.least(F.greatest(F.col(prob), F.lit(1e-15)), F.lit(1 - 1e-15))
        t = (y + 1) / 2
        aggs.append(F.avg(-(t * F.log(p) + (1 - t) * F.log(1 - p))).alias("cross_entropy"))
    return df.agg(*aggs)


def decision_grid(spark: SparkSession, df: DataFrame, x: str, y: str, predict, steps: int = 50) -> DataFrame:
    """Predictions over a steps x steps grid spanning the range of two
    features; `predict` maps a DataFrame with columns x and y to one with a
    `prediction` column (a fitted model's transform, for instance)."""
    r = df.agg(F.min(x).alias("a"), F.max(x).alias("b"), F.min(y).alias("c"), F.max(y).alias("d")).first()
    grid = spark.range(steps * steps).select(
        (F.lit(r["a"]) + (F.col("id") % steps) * (r["b"] - r["a"]) / max(steps - 1, 1)).alias(x),
        (F.lit(r["c"]) + F.floor(F.col("id") / steps) * (r["d"] - r["c"]) / max(steps - 1, 1)).alias(y))
    return predict(grid)


def polynomial_features(vec: Column, d: int, degree: int, gamma: float = 1.0) -> Column:
    """Explicit feature map of the kernel (gamma x.z)^degree: every monomial of
    total degree `degree` scaled by the square root of its multinomial weight,
    so that dot products of mapped vectors equal the kernel."""
    from itertools import combinations_with_replacement

    terms = []
    for combo in combinations_with_replacement(range(d), degree):
        counts = [combo.count(i) for i in set(combo)]
        weight = math.factorial(degree)
        for c in counts:
            weight //= math.factorial(c)
        prod = F.lit(math.sqrt(weight * gamma ** degree))
        for i in combo:
            prod = prod * vec[i]
        terms.append(prod)
    return F.array(*terms)


def polynomial_svm(train: DataFrame, vec: str, label: str, d: int, degree: int = 2, c: float = 1.0,
                   gamma: float = 1.0):
    """Soft-margin SVM with kernel (gamma x.z)^degree through its explicit
    feature map (for narrow inputs); returns the fitted linear model and the
    mapping expression to apply to new rows."""
    mapped = polynomial_features(F.col(vec), d, degree, gamma)
    data = train.select(array_to_vector(mapped).alias("features"), F.col(label).cast("double").alias("label"))
    n = data.count()
    model = LinearSVC(regParam=1.0 / (c * max(n, 1)), maxIter=100).fit(data)
    return model, mapped


def with_noise_columns(df: DataFrame, id_col: str, vec: str, extra: int, seed: int = 0) -> DataFrame:
    """Append `extra` uniform noise features in [-1, 1) derived from a hash of
    seed, column number and row id, keeping each row's label aligned."""
    noise = [(_unit_hash(seed * 1000 + j, F.col(id_col)) * 2 - 1) for j in range(extra)]
    return df.withColumn(vec, F.concat(F.col(vec), F.array(*noise)))
