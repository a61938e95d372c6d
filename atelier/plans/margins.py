"""Support vector jobs over the embeddings: a quadratic kernel, and what noise columns cost."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import linalg as LA
from atelier.operators.margins import Task, fit_margins, hits
from atelier.operators.tables import with_position
from atelier.plans.embeddings import embeddings, standardize_embeddings
from atelier.session import work_dir

QUADRATIC_ROUNDS = 60
PENALTIES = [10 ** (-3 + 1.5 * i) for i in range(5)]
FOLDS = 5
NOISE_COLUMNS = 300
REDUCED = 100
#: A row's number in (0, 1) for a purpose: its hash over the range of hashes.
_UNIT = "((xxhash64(vec_id, {}) / 18446744073709551616D) + 0.5D)"


def quadratic_svm(spark: SparkSession, root: str, penalty: float = 1.0) -> DataFrame:
    """Tell the signs of x1 * x2 apart with the kernel (x.z)^2, trained on every other row by vec_id.

    The kernel is the dot product of the features x1^2, sqrt(2) x1 x2 and x2^2,
    so a linear classifier over these is the kernel's, and scores are a plain
    expression of them.  Rows without a complete vector take no part.
    """
    pair = embeddings(spark, root).select("vec_id", F.col("vec")[0].alias("a"), F.col("vec")[1].alias("b"))
    spread = pair.agg(F.stddev_pop("a"), F.stddev_pop("b")).first()
    x1, x2 = (F.col(c) / F.lit(s or 1.0) for c, s in zip("ab", spread, strict=True))
    scaled = pair.select("vec_id", x1.alias("x1"), x2.alias("x2"))
    path = f"{work_dir(spark, 'quadratic')}/rows"
    with_position(scaled, ["vec_id"]).withColumns({
        "label": F.when(F.col("x1") * F.col("x2") > 0, 1).otherwise(-1), "part": -F.pmod("position", F.lit(2)).cast("int"),
        "vec": F.array(F.col("x1") * F.col("x1"), math.sqrt(2) * F.col("x1") * F.col("x2"), F.col("x2") * F.col("x2"))}).write.parquet(path)
    rows = spark.read.parquet(path)
    train = rows.where("part = 0").persist()
    if train.isEmpty():
        return rows.select("vec_id", "x1", "x2", "label", F.lit(0.0).alias("score"), F.lit(-1).alias("prediction"))
    *weights, intercept = fit_margins(train, [Task(penalty)], QUADRATIC_ROUNDS)[0]
    train.unpersist()
    score = LA.vector_expr("vec", np.array(weights), intercept)
    return rows.where("part < 0").select("vec_id", "x1", "x2", "label", score.alias("score")) \
        .withColumn("prediction", F.when(F.col("score") > 0, 1).otherwise(-1))


def noise_sensitivity(spark: SparkSession, root: str, noise_columns: int = NOISE_COLUMNS, reduced: int = REDUCED) -> DataFrame:
    """Accuracy of a linear classifier on the vectors, with noise columns added, and on the leading components of both.

    The noise is standard normal and depends on vec_id and column only, so
    reruns agree.  Half of the rows train, and choose the penalty by
    cross-validation.  All three feature sets are subspaces of the widest, so
    one series of passes fits every classifier.
    """
    known = standardize_embeddings(spark, root).where("embedding is not null")
    radius, angle = _UNIT.format("2 * j"), _UNIT.format("2 * j + 1")
    noise = F.expr(f"transform(sequence(1, {noise_columns}), j -> sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))")
    path = f"{work_dir(spark, 'noise')}/rows"
    known.select(
        F.concat("embedding", noise).alias("vec"), F.when(F.col("embedding")[0] + F.col("embedding")[1] > 0, 1).otherwise(-1).alias("label"),
        F.expr("if(pmod(xxhash64(vec_id, 'half'), 2) = 0, pmod(xxhash64(vec_id, 'fold'), {}), -1)".format(FOLDS)).cast("int").alias("part")).write.parquet(path)
    rows = spark.read.parquet(path).persist()
    wide = LA.dim_of(rows, "vec")
    own = wide - noise_columns
    _, _, covariance = LA.mean_and_covariance(rows, "vec", wide, ddof=0)
    bases = {"original": np.eye(wide)[:, :own], "noise": None, "reduced": np.linalg.eigh(covariance)[1][:, ::-1][:, :reduced]}
    tasks = [(name, Task(c, fold, basis)) for name, basis in bases.items() for c in PENALTIES for fold in range(-1, FOLDS)]
    right, n = hits(rows, fit_margins(rows, [task for _, task in tasks]), FOLDS)
    rows.unpersist()
    result = []
    for name, basis in bases.items():
        valid = {c: sum(right[i, t.left_out] for i, (s, t) in enumerate(tasks) if s == name and t.penalty == c and t.left_out >= 0) for c in PENALTIES}
        best = max(PENALTIES, key=lambda c: (valid[c], -c))
        whole = next(right[i] for i, (s, t) in enumerate(tasks) if s == name and t.penalty == best and t.left_out < 0)
        result.append((name, wide if basis is None else basis.shape[1], float(whole[:-1].sum() / max(n[:-1].sum(), 1)), float(whole[-1] / max(n[-1], 1))))
    return spark.createDataFrame(result, "features string, n_features int, train_accuracy double, test_accuracy double")
