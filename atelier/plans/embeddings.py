"""Jobs over labelled embedding vectors (`embeddings`): nearest-neighbour
classifiers and their evaluation, linear and discriminant models, clustering,
principal components and standardization.

Rows with even vec_id train and rows with odd vec_id test, a split that any
engine can reproduce.  Vectors are cast to double on read.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.operators import clustering as CL
from atelier.operators import linalg as LA
from atelier.operators.knn import knn_join
from atelier.operators.models import reloaded
from atelier.sources.tables import read_table

VOTE_NEIGHBOURS = 5
WEIGHTED_NEIGHBOURS = 8
KERNEL_WIDTH = 1.0
JOIN_NEIGHBOURS = 3
KMEANS_CLUSTERS = 8
PCA_COMPONENTS = 5
WHITENED_COMPONENTS = 10
SPLIT_SEED = 42
TEST_FRACTION = 0.1
GD_ITERATIONS = 30
GD_STEP = 0.001
GD_L2 = 0.01
GRID_STEPS = 50


def _all_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vec"), "label")


def complete(vector: str) -> Column:
    """Whether a vector is there and holds neither NULL nor NaN."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x))


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The rows that have a complete vector; no model learns from or scores the others."""
    return _all_rows(spark, root).where(complete("vec"))


def _split(df: DataFrame):
    """Even ids with a label train; odd ids test."""
    even = F.col("vec_id") % 2 == 0
    return df.where(even & F.col("label").isNotNull()), df.where(~even)


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """[x, y, x^2, xy, y^2] of the first two embedding elements; NULL without a vector."""
    x, y = F.col("vec")[0], F.col("vec")[1]
    return _all_rows(spark, root).select(
        "vec_id", F.when(F.col("vec").isNotNull(), F.array(x, y, x * x, x * y, y * y)).alias("features"))


POLYNOMIAL_FEATURES_SQL = """
SELECT vec_id, CASE WHEN embedding IS NOT NULL THEN [CAST(embedding[1] AS DOUBLE), CAST(embedding[2] AS DOUBLE),
                CAST(embedding[1] AS DOUBLE) * CAST(embedding[1] AS DOUBLE),
                CAST(embedding[1] AS DOUBLE) * CAST(embedding[2] AS DOUBLE),
                CAST(embedding[2] AS DOUBLE) * CAST(embedding[2] AS DOUBLE)] END AS features
FROM embeddings
"""


def knn_join_query(spark: SparkSession, root: str) -> DataFrame:
    """The 3 nearest other embeddings of every embedding."""
    e = embeddings(spark, root)
    nn = knn_join(e.select(F.col("vec_id").alias("qid"), "vec"),
                  e.select(F.col("vec_id").alias("pid"), "vec"), JOIN_NEIGHBOURS, exclude_self=True)
    return nn.select(F.col("qid").alias("vec_id"), "rank", F.col("pid").alias("neighbour_id"), "distance")


def neighbour_labels(spark: SparkSession, root: str, k: int) -> DataFrame:
    """(vec_id, label, rank, n_label, distance) of the k nearest even rows of every odd row."""
    e = embeddings(spark, root)
    train, test = _split(e)
    nn = knn_join(test.select(F.col("vec_id").alias("qid"), "vec"),
                  train.select(F.col("vec_id").alias("pid"), "vec"), k)
    labels = train.select(F.col("vec_id").alias("pid"), F.col("label").alias("n_label"))
    return (nn.join(labels, "pid").join(test.select(F.col("vec_id").alias("qid"), "label"), "qid")
            .select(F.col("qid").alias("vec_id"), "label", "rank", "n_label", "distance"))


def majority_vote(neighbours: DataFrame, k: int | None = None) -> DataFrame:
    """(vec_id, label, prediction): most frequent neighbour label; a tie goes to
    the tied label whose nearest member is closest, then to the smaller label."""
    nb = neighbours if k is None else neighbours.where(F.col("rank") <= k)
    votes = nb.groupBy("vec_id", "label", "n_label").agg(F.count(F.lit(1)).alias("votes"),
                                                          F.min("distance").alias("nearest"))
    w = Window.partitionBy("vec_id").orderBy(F.desc("votes"), F.asc("nearest"), F.asc("n_label"))
    return (votes.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
            .select("vec_id", "label", F.col("n_label").alias("prediction")))


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    return majority_vote(neighbour_labels(spark, root, VOTE_NEIGHBOURS))


def knn_weighted_classify(spark: SparkSession, root: str) -> DataFrame:
    nb = neighbour_labels(spark, root, WEIGHTED_NEIGHBOURS)
    # Weights exp(-d^2/h) relative to the nearest neighbour's, which keeps the
    # largest weight at 1 and avoids underflow without changing the argmax.
    nearest = Window.partitionBy("vec_id")
    rel = F.exp(-(F.pow("distance", 2) - F.min(F.pow("distance", 2)).over(nearest)) / KERNEL_WIDTH)
    scored = nb.withColumn("w", rel).groupBy("vec_id", "label", "n_label").agg(F.sum("w").alias("w"))
    w = Window.partitionBy("vec_id").orderBy(F.desc("w"), F.asc("n_label"))
    return (scored.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
            .select("vec_id", "label", F.col("n_label").alias("prediction")))


def classification_report_of(pred: DataFrame) -> DataFrame:
    cells = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")).persist()
    per_label = cells.groupBy("label").agg(F.sum("n").alias("support"),
                                           F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))
                                                 .otherwise(0)).alias("tp"))
    per_pred = cells.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    f1 = (per_label.join(per_pred, "label", "left")
          .select("label", "support",
                  F.when(F.col("support") + F.coalesce("predicted", F.lit(0)) > 0,
                         2.0 * F.col("tp") / (F.col("support") + F.coalesce("predicted", F.lit(0))))
                  .otherwise(0.0).alias("f1")))
    totals = f1.agg(F.sum("support").alias("total"), F.max("support").alias("top"),
                    F.sum(F.col("f1") * F.col("support")).alias("wf1")).first()
    correct = cells.where(F.col("label") == F.col("prediction")).agg(F.sum("n").alias("c")).first()["c"] or 0
    total = totals["total"]
    acc = correct / total if total else None
    return (cells.join(per_label.select("label", "support"), "label")
            .select("label", "prediction", "n", (F.col("n") / F.col("support")).alias("share"),
                    F.lit(acc).cast("double").alias("accuracy"),
                    F.lit(None if acc is None else 1 - acc).cast("double").alias("error"),
                    F.lit(totals["top"] / total if total else None).cast("double").alias("baseline"),
                    F.lit(totals["wf1"] / total if total else None).cast("double").alias("f1_weighted")))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return classification_report_of(knn_classify(spark, root))


def _comb2(x):
    return x * (x - 1) / 2.0


def adjusted_rand_and_mutual_info(table: dict[tuple, int]) -> tuple[float, float]:
    """ARI and AMI (arithmetic-mean normalization, natural logs) of a contingency table."""
    n = sum(table.values())
    rows, cols = {}, {}
    for (a, b), c in table.items():
        rows[a] = rows.get(a, 0) + c
        cols[b] = cols.get(b, 0) + c
    sum_ij = sum(_comb2(c) for c in table.values())
    sum_a = sum(_comb2(c) for c in rows.values())
    sum_b = sum(_comb2(c) for c in cols.values())
    expected = sum_a * sum_b / _comb2(n) if n > 1 else 0.0
    max_index = (sum_a + sum_b) / 2
    ari = 1.0 if max_index == expected else (sum_ij - expected) / (max_index - expected)

    mi = sum(c / n * math.log(n * c / (rows[a] * cols[b])) for (a, b), c in table.items() if c > 0)
    h_a = -sum(v / n * math.log(v / n) for v in rows.values())
    h_b = -sum(v / n * math.log(v / n) for v in cols.values())
    lg = math.lgamma
    emi = 0.0
    for ai in rows.values():
        for bj in cols.values():
            lo, hi = max(1, ai + bj - n), min(ai, bj)
            for nij in range(lo, hi + 1):
                term = nij / n * math.log(n * nij / (ai * bj))
                logp = (lg(ai + 1) + lg(bj + 1) + lg(n - ai + 1) + lg(n - bj + 1)
                        - lg(n + 1) - lg(nij + 1) - lg(ai - nij + 1) - lg(bj - nij + 1)
                        - lg(n - ai - bj + nij + 1))
                emi += term * math.exp(logp)
    denom = (h_a + h_b) / 2 - emi
    ami = 1.0 if abs(denom) < 1e-15 else (mi - emi) / denom
    return ari, ami


def cluster_agreement(spark: SparkSession, root: str) -> DataFrame:
    """ARI and AMI between labels and nearest-neighbour predictions, from the
    contingency table (one count per label pair)."""
    pred = knn_classify(spark, root)
    cells = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")).collect()
    ari, ami = adjusted_rand_and_mutual_info({(r["label"], r["prediction"]): r["n"] for r in cells})
    return spark.createDataFrame([(float(ari), float(ami))], "ari double, ami double")


def _class_moments(df: DataFrame, d: int):
    """Per class: (count, sum, X'X), all classes in one distributed pass."""
    classes = sorted(r["label"] for r in df.select("label").distinct().collect())
    width = 1 + d + d * d

    def fn(pdf):
        X = LA.to_matrix(pdf["vec"])
        y = pdf["label"].to_numpy()
        out = np.zeros(width * len(classes))
        for i, c in enumerate(classes):
            Xc = X[y == c]
            if len(Xc):
                out[i * width:(i + 1) * width] = np.concatenate(
                    [[len(Xc)], Xc.sum(axis=0), (Xc.T @ Xc).ravel()])
        return out

    s = LA.partition_sums(df.select("vec", "label"), fn, width * len(classes))
    stats = {}
    for i, c in enumerate(classes):
        b = s[i * width:(i + 1) * width]
        stats[c] = (b[0], b[1:1 + d], b[1 + d:].reshape(d, d))
    return stats


def linear_discriminant(spark: SparkSession, root: str) -> DataFrame:
    """LDA fitted on even rows: class shares, class means and pooled covariance
    give a linear score per class; odd rows get the class of greatest score."""
    train, test = _split(embeddings(spark, root))
    d = LA.dim_of(train, "vec")
    stats = _class_moments(train, d)
    n = sum(v[0] for v in stats.values())
    k = len(stats)
    scatter = np.zeros((d, d))
    means = {}
    for c, (nc, sc, xx) in stats.items():
        m = sc / nc
        means[c] = m
        scatter += xx - nc * np.outer(m, m)
    pooled = scatter / (n - k)
    inv = np.linalg.pinv(pooled)
    classes = sorted(stats)
    coef = np.array([inv @ means[c] for c in classes])
    const = np.array([-0.5 * means[c] @ inv @ means[c] + math.log(stats[c][0] / n) for c in classes])

    scores = F.array(*[F.struct(LA.vector_expr("vec", coef[i], const[i]).alias("s"),
                                F.lit(-int(c)).alias("neg")) for i, c in enumerate(classes)])
    best = F.array_max(scores)
    return test.select("vec_id", (-best["neg"]).cast("int").alias("prediction"))


def gradient_descent_classifier(spark: SparkSession, root: str, iterations: int = GD_ITERATIONS,
                                step: float = GD_STEP, l2: float = GD_L2) -> DataFrame:
    """Full-batch subgradient descent of a linear classifier under hinge loss.

    Target +1 for even labels, -1 otherwise; x carries a leading 1.  Each
    iteration is one distributed pass summing the hinge subgradient and loss.
    """
    history = _hinge_descent(_signed_rows(embeddings(spark, root)), iterations, step, l2)
    return spark.createDataFrame(history, "iteration int, weights array<double>, mean_loss double")


def _signed_rows(rows: DataFrame) -> DataFrame:
    """(vec, y): labelled vectors after a leading 1, and +1 for even labels, else -1."""
    return rows.where(F.col("label").isNotNull()).select(
        F.concat(F.array(F.lit(1.0)), F.col("vec")).alias("vec"),
        F.when(F.col("label") % 2 == 0, 1.0).otherwise(-1.0).alias("y"))


def _hinge_descent(rows: DataFrame, iterations: int = GD_ITERATIONS, step: float = GD_STEP,
                   l2: float = GD_L2) -> list[tuple[int, list[float], float]]:
    """(iteration, weights, mean loss) of every iteration."""
    e = rows.persist()
    d = LA.dim_of(e, "vec")
    w = np.zeros(d)
    history = []

    for it in range(iterations + 1):
        def fn(pdf, w=w):
            X = LA.to_matrix(pdf["vec"])
            y = pdf["y"].to_numpy()
            margin = y * (X @ w)
            active = margin < 1
            grad = -(y[active, None] * X[active]).sum(axis=0)
            return np.concatenate([grad, [np.maximum(0.0, 1 - margin).sum(), len(X)]])

        s = LA.partition_sums(e, fn, d + 2)
        history.append((it, [float(v) for v in w], float(s[d] / s[d + 1])))
        if it == iterations:
            break
        g = s[:d] + 2 * l2 * w
        w = w - step * g
    e.unpersist()
    return history


def classifier_losses(spark: SparkSession, root: str) -> DataFrame:
    """Mean zero-one, hinge, squared and cross-entropy loss of the gradient-descent
    classifier after every iteration, all from one pass over the rows."""
    rows = _signed_rows(embeddings(spark, root))
    weights = np.array([w for _, w, _ in _hinge_descent(rows)])

    def fn(pdf):
        y = pdf["y"].to_numpy()[:, None]
        score = LA.to_matrix(pdf["vec"]) @ weights.T
        margin = y * score
        losses = [(1 - np.sign(margin)) / 2, np.maximum(0.0, 1 - margin), (y - score) ** 2, np.logaddexp(0.0, -margin)]
        return np.concatenate([[len(y)], *(loss.sum(axis=0) for loss in losses)])

    sums = LA.partition_sums(rows, fn, 1 + 4 * len(weights))
    means = (sums[1:] / sums[0]).reshape(4, -1).T
    return spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(means)],
                                 "iteration int, zero_one double, hinge double, squared double, cross_entropy double")


def decision_grid(spark: SparkSession, root: str, steps: int = GRID_STEPS) -> DataFrame:
    """Scores and signs of the gradient-descent classifier of the first two
    vector elements, over a grid from their least towards their greatest values."""
    plane = embeddings(spark, root).select("label", F.slice("vec", 1, 2).alias("vec"))
    bias, w1, w2 = _hinge_descent(_signed_rows(plane))[-1][1]
    x1, x2 = F.col("vec")[0], F.col("vec")[1]
    ends = plane.agg(F.min(x1), F.max(x1), F.min(x2), F.max(x2)).first()
    at = lambda name, low, high: F.lit(low) + F.col(name) * (high - low) / steps
    cells = spark.range(steps * steps).select(F.floor(F.col("id") / steps).cast("int").alias("i"), (F.col("id") % steps).cast("int").alias("j"))
    placed = cells.withColumns({"x1": at("i", ends[0], ends[1]), "x2": at("j", ends[2], ends[3])})
    return placed.withColumn("score", bias + w1 * F.col("x1") + w2 * F.col("x2")).withColumn("prediction", F.signum("score").cast("int"))


def split_subset(seed: int, key, fraction: float):
    """True for a `fraction` of keys, chosen by an MD5 hash of seed and key
    (reproducible by any engine with MD5)."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10).cast("long")
    return h < F.lit(int(fraction * 4294967296))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    e = read_table(spark, root, "embeddings")
    test = split_subset(SPLIT_SEED, F.col("vec_id"), TEST_FRACTION)
    return e.select("vec_id", F.when(test, "test").otherwise("train").alias("subset"))


TRAIN_TEST_SPLIT_SQL = """
SELECT vec_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(vec_id AS VARCHAR)), 1, 8)) AS BIGINT)
                 < CAST(0.1 * 4294967296 AS BIGINT) THEN 'test' ELSE 'train' END AS subset
FROM embeddings
"""


def _fixed_start(e: DataFrame, k: int = KMEANS_CLUSTERS) -> list[list[float]]:
    return [list(r["vec"]) for r in e.orderBy("vec_id").limit(k).collect()]


def _assign_relabel(e: DataFrame, centres) -> DataFrame:
    a = CL.assign_clusters(e.select("vec_id", "vec"), "vec", centres)
    return CL.relabel_by_size(a).select("vec_id", "cluster", "sq_dist")


def kmeans_fixed_start(spark: SparkSession, root: str) -> DataFrame:
    e = embeddings(spark, root).select("vec_id", "vec").persist()
    return _assign_relabel(e, CL.lloyd(e, "vec", _fixed_start(e))[0])


def kmeans_restarts(spark: SparkSession, root: str, restarts: int = 10) -> DataFrame:
    """Least-inertia k-means over k-means|| seeded restarts (and the fixed
    start), all run side by side to fixed points of Lloyd's rounds."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    e = embeddings(spark, root).select("vec_id", "vec").persist()
    fixed = _fixed_start(e)
    starts = []
    feats = e.select(array_to_vector("vec").alias("features")).persist()
    for seed in range(restarts):
        model = KMeans(k=KMEANS_CLUSTERS, seed=seed, maxIter=20, initMode="k-means||").fit(feats)
        starts.append([list(map(float, c)) for c in model.clusterCenters()])

    # MLlib returns fewer centres when it finds fewer distinct points
    by_size = {n: [s for s in [fixed, *starts] if len(s) == n] for n in {len(s) for s in [fixed, *starts]}}
    found = [centres for same in by_size.values() for centres, _ in CL.lloyd_runs(e, "vec", same)]
    totals = CL.inertias(e, "vec", found)
    return _assign_relabel(e, found[totals.index(min(totals))])


def pca_embeddings(spark: SparkSession, root: str, k: int = PCA_COMPONENTS) -> DataFrame:
    e = embeddings(spark, root)
    d = LA.dim_of(e, "vec")
    n, mean, cov = LA.mean_and_covariance(e, "vec", d, ddof=1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    scores = F.array(*[LA.vector_expr("vec", vecs[:, j], -float(mean @ vecs[:, j])) for j in range(len(order))])
    return e.select("vec_id", scores.alias("scores"),
                    F.array(*[F.lit(float(v)) for v in vals]).alias("eigenvalues"))


def mahalanobis_depth(spark: SparkSession, root: str) -> DataFrame:
    e = embeddings(spark, root)
    d = LA.dim_of(e, "vec")
    _, mean, cov = LA.mean_and_covariance(e, "vec", d, ddof=1)
    inv = np.linalg.pinv(cov)

    def d2(X):
        C = X - mean
        return np.einsum("ij,jk,ik->i", C, inv, C)

    out = LA.apply_rows(e, "vec", d2, "d2", vector_out=False)
    return out.select("vec_id", "d2", (1.0 / (1.0 + F.col("d2"))).alias("depth"))


def covariance_matrix(spark: SparkSession, root: str) -> DataFrame:
    e = embeddings(spark, root)
    d = LA.dim_of(e, "vec")
    _, _, cov = LA.mean_and_covariance(e, "vec", d, ddof=1)
    sd = np.sqrt(np.diag(cov))
    rows = []
    for i in range(d):
        for j in range(d):
            corr = float(cov[i, j] / (sd[i] * sd[j])) if sd[i] > 0 and sd[j] > 0 else None
            rows.append((i, j, float(cov[i, j]), corr))
    return spark.createDataFrame(rows, "i int, j int, covariance double, correlation double")


def standardize_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with mean 0 and standard deviation 1 in every dimension.

    A vector that is NULL or holds a NULL or NaN stays as a row with a NULL
    result and has no part in the statistics."""
    rows = _all_rows(spark, root)
    e = rows.where(complete("vec"))
    d = LA.dim_of(e, "vec")
    _, mean, cov = LA.mean_and_covariance(e, "vec", d, ddof=0)
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    m = F.array(*[F.lit(float(x)) for x in mean])
    s = F.array(*[F.lit(float(x)) for x in sd])
    z = F.zip_with(F.zip_with(F.col("vec"), m, lambda x, mu: x - mu), s,
                   lambda c, sdv: F.when(sdv > 0, c / sdv).otherwise(F.lit(0.0)))
    return rows.select("vec_id", F.when(complete("vec"), z).alias("embedding"))


def whitened_components(spark: SparkSession, root: str, k: int = WHITENED_COMPONENTS) -> DataFrame:
    """Scores of the leading components of the correlation matrix, each scaled
    to variance 1; NULL where a vector is not complete."""
    rows = standardize_embeddings(spark, root).withColumnRenamed("embedding", "vec")
    known = rows.where(F.col("vec").isNotNull())
    _, _, correlation = LA.mean_and_covariance(known, "vec", LA.dim_of(known, "vec"), ddof=0)
    values, vectors = np.linalg.eigh(correlation)
    leading = [(float(values[j]), vectors[:, j]) for j in np.argsort(values)[::-1][:k]]
    scores = [LA.vector_expr("vec", v * np.sign(v[np.argmax(np.abs(v))]) / math.sqrt(value)) for value, v in leading]
    return rows.select("vec_id", F.when(F.col("vec").isNotNull(), F.array(*scores)).alias("scores"),
                       F.array(*(F.lit(value) for value, _ in leading)).alias("eigenvalues"))


def _mllib_frame(df: DataFrame, label_index: dict) -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    mapping = F.create_map(*[x for k, v in label_index.items() for x in (F.lit(k), F.lit(float(v)))])
    return df.select("vec_id", array_to_vector("vec").alias("features"),
                     mapping[F.col("label")].alias("y"))


def embedding_classifiers(spark: SparkSession, root: str, mlp_epochs: int = 150) -> DataFrame:
    """Predictions on odd rows of four classifiers fitted on even rows:
    multinomial L2 logistic regression, one-vs-rest linear SVM, a Gini tree of
    depth 10 and a ReLU network (20, 10) trained by full-batch Adam."""
    from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                           OneVsRest)
    from atelier.operators import neural as NN

    train, test = _split(embeddings(spark, root))
    labels = sorted(r["label"] for r in train.select("label").distinct().collect())
    index = {c: i for i, c in enumerate(labels)}
    back = F.create_map(*[x for c, i in index.items() for x in (F.lit(float(i)), F.lit(int(c)))])
    tr = _mllib_frame(train, index).persist()
    te = _mllib_frame(test.withColumn("label", F.lit(labels[0])), index)
    models = {
        "logistic_regression": LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01,
                                                  family="multinomial", maxIter=100),
        "linear_svm": OneVsRest(classifier=LinearSVC(regParam=0.01, maxIter=50), featuresCol="features",
                                labelCol="y"),
        "decision_tree": DecisionTreeClassifier(featuresCol="features", labelCol="y", maxDepth=10,
                                                impurity="gini", seed=1),
    }
    parts = []
    for name, est in models.items():
        pred = reloaded(spark, est.fit(tr)).transform(te)
        parts.append(pred.select(F.lit(name).alias("model"), "vec_id",
                                 back[F.col("prediction")].cast("int").alias("prediction")))
    d = LA.dim_of(train, "vec")
    data = train.select("vec", F.col("label")).persist()
    params, _ = NN.train(data, "vec", lambda pdf: pdf["label"].map(index).to_numpy(), [d, 20, 10, len(labels)],
                         ["relu", "relu", "linear"], "softmax", epochs=mlp_epochs, lr=0.01, seed=1)
    classes = np.array(labels)
    scored = LA.apply_rows(test, "vec", lambda X: classes[NN.predict(X, params, ["relu", "relu", "linear"])
                                                          .argmax(axis=1)].astype(np.float64), "p",
                           vector_out=False)
    parts.append(scored.select(F.lit("neural_network").alias("model"), "vec_id",
                               F.col("p").cast("int").alias("prediction")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_selection_curves(spark: SparkSession, root: str, max_k: int = 15, splits: int = 5) -> DataFrame:
    """Validation curve of k-NN accuracy for k = 1..max_k (one neighbour
    search at max_k, prefixes for smaller k) and a learning curve of a depth-10
    decision tree over nested hash samples of the training rows."""
    from pyspark.ml.classification import DecisionTreeClassifier

    nb = neighbour_labels(spark, root, max_k)
    # Every neighbour of rank r votes in the classifiers with k >= r, so one
    # pass over the max_k neighbours scores every k.
    per_k = nb.select("*", F.explode(F.sequence(F.col("rank"), F.lit(max_k))).alias("k"))
    votes = per_k.groupBy("k", "vec_id", "label", "n_label").agg(F.count(F.lit(1)).alias("votes"),
                                                                  F.min("distance").alias("nearest"))
    w = Window.partitionBy("k", "vec_id").orderBy(F.desc("votes"), F.asc("nearest"), F.asc("n_label"))
    best = votes.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
    acc = best.groupBy("k").agg(F.avg((F.col("label") == F.col("n_label")).cast("double")).alias("a")).collect()
    rows = [("validation", float(r["k"]), float(r["a"]), 0.0) for r in sorted(acc, key=lambda r: r["k"])]
    train, test = _split(embeddings(spark, root))
    labels = sorted(r["label"] for r in train.select("label").distinct().collect())
    index = {c: i for i, c in enumerate(labels)}
    tr = _mllib_frame(train, index).persist()
    te = _mllib_frame(test.where(F.col("label").isin(*labels)), index).persist()
    fractions = (0.1, 0.25, 0.5, 0.75, 1.0)

    def score(task):
        frac, s = task
        sample = tr.where(split_subset(1000 + s, F.col("vec_id"), frac)) if frac < 1 else tr
        model = DecisionTreeClassifier(featuresCol="features", labelCol="y", maxDepth=10, seed=s).fit(sample)
        return frac, model.transform(te).agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]

    # Small, latency-bound fits: submitted from threads so Spark overlaps them.
    from atelier.operators.parallel import run_all
    results = run_all(score, [(f, s) for f in fractions for s in range(splits)])
    for frac in fractions:
        scores = [a for f, a in results if f == frac]
        rows.append(("learning", frac, float(np.mean(scores)), float(np.std(scores))))
    return spark.createDataFrame(rows, "curve string, param double, mean double, std double")


MIXTURE_COMPONENTS = 10
MIXTURE_RESTARTS = 3


def gaussian_mixtures(spark: SparkSession, root: str, k: int = MIXTURE_COMPONENTS,
                      restarts: int = MIXTURE_RESTARTS) -> DataFrame:
    """Full-covariance and diagonal Gaussian mixtures by EM; each keeps the
    restart of greatest likelihood.  Restarts start from k rows chosen by a
    hash of the restart number and vec_id.  Rows get the most probable
    component and its probability."""
    from atelier.operators import mixture as MX

    e = embeddings(spark, root).select("vec_id", "vec").persist()
    parts = []
    for model, diagonal in (("full", False), ("diagonal", True)):
        best = None
        for s in range(restarts):
            key = F.md5(F.concat(F.lit(f"{s}:"), F.col("vec_id").cast("string")))
            start = np.array([r["vec"] for r in e.orderBy(key).limit(k).collect()])
            fitted = MX.fit(e, "vec", start, diagonal)
            if best is None or fitted[3][-1] > best[3][-1]:
                best = fitted
        w, m, c, _ = best

        def label(X, w=w, m=m, c=c, diagonal=diagonal):
            logr, _ = MX.log_responsibilities(X, w, m, c, diagonal)
            return np.column_stack([logr.argmax(axis=1), np.exp(logr.max(axis=1))])

        scored = LA.apply_rows(e, "vec", label, "a")
        parts.append(scored.select(F.lit(model).alias("model"), "vec_id",
                                   F.col("a")[0].cast("int").alias("cluster"),
                                   F.col("a")[1].alias("probability")))
    return parts[0].unionByName(parts[1])


WARD_CLUSTERS = 10


def ward_linkage(spark: SparkSession, root: str, k: int = WARD_CLUSTERS) -> DataFrame:
    """Ward hierarchy of the embeddings, cut into k clusters numbered by size
    (ties by least vec_id), with the height of the last merge applied."""
    from atelier.operators import hierarchy as HC
    from atelier.session import work_dir

    points = embeddings(spark, root).select(F.col("vec_id").alias("cid"), "vec").persist()
    merges = HC.ward_merges(spark, points, work_dir(spark, "ward"))
    labels, height = HC.cut(spark, points, merges, k)
    labelled = labels.select(F.col("cid").alias("vec_id"), F.col("root").alias("cluster"))
    return (CL.relabel_by_size(labelled, tie_col="vec_id")
            .select("vec_id", "cluster", F.lit(height).cast("double").alias("cut_height")))


def ward_merge_table(spark: SparkSession, root: str) -> DataFrame:
    """Which clusters of the embeddings merge in which order, at what height and size, as a dendrogram needs it."""
    from atelier.operators import hierarchy as HC

    return HC.merge_table(spark, embeddings(spark, root).select(F.col("vec_id").alias("id"), "vec"))


SUGGESTED_CUTS = 3


def suggest_cuts(spark: SparkSession, root: str, count: int = SUGGESTED_CUTS) -> DataFrame:
    """Cut heights for the Ward hierarchy of the embeddings: merge heights,
    weighted by merged size, are clustered into count + 1 groups by weighted
    k-means; cuts lie midway between neighbouring group centres, and each
    cut's cluster count is 1 plus the number of merges above it."""
    from atelier.operators import hierarchy as HC
    from atelier.session import work_dir

    points = embeddings(spark, root).select(F.col("vec_id").alias("cid"), "vec").persist()
    merges = HC.ward_merges(spark, points, work_dir(spark, "ward")).persist()
    heights = merges.select(F.array("height").alias("vec"), F.col("size").cast("double").alias("w"))
    qs = merges.agg(F.percentile_approx("height", [(i + 0.5) / (count + 1) for i in range(count + 1)], 10000)
                    .alias("q")).first()["q"]
    start = [[float(q) + 1e-12 * i] for i, q in enumerate(qs)]
    centres, _ = CL.lloyd(heights, "vec", start, weight_col="w")
    c = sorted(x[0] for x in centres)
    cuts = [(c[i] + c[i + 1]) / 2 for i in range(len(c) - 1)]
    cuts = sorted(cuts, reverse=True)
    above = merges.agg(*[F.count_if(F.col("height") > F.lit(h)).alias(f"c{i}") for i, h in enumerate(cuts)]).first()
    return spark.createDataFrame([(i + 1, float(h), int(above[f"c{i}"]) + 1) for i, h in enumerate(cuts)],
                                 "cut int, height double, n_clusters long")
