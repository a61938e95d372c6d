"""Spectral embedding of the friendship graph.

The normalized Laplacian L = I - S with S = D^-1/2 A D^-1/2 of the symmetric
friendship graph (users without friends are left out) has its smallest
eigenvectors where S has its largest.  They are found in a block Krylov space:
a block of vectors is multiplied by Chebyshev polynomials of S, each by one join
of the weighted edges and one grouped sum, and the best eigenvectors in the
space of all these products start the next cycle, until their residual is below
a tolerance.  Only the Gram matrix of the products leaves Spark.  The known
first eigenvector, proportional to sqrt(degree), is projected out.
The embedding is the next k vectors scaled by D^-1/2, each row normalized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.operators.clustering import assign_clusters, lloyd, relabel_by_size
from atelier.operators.linalg import partition_sums
from atelier.operators.search import _remove
from atelier.operators.social import friend_pairs
from atelier.session import ship_package, work_dir
from atelier.sources.tables import read_table

COMPONENTS = 2
#: Vectors in the block besides those asked for; they make the cycles few.
EXTRA = 10
#: Highest polynomial of a cycle.
DEGREE = 9
#: Largest length of S v - theta v for a unit vector v that counts as an eigenvector.
TOLERANCE = 1e-6
MOST_CYCLES = 100
COMMUNITIES = 10
#: Communities need directions, not digits.
COMMUNITY_TOLERANCE = 0.02


def _ritz(gram: np.ndarray, block: int, k: int) -> tuple[np.ndarray, float]:
    """Coefficients of the best `block` eigenvectors in the space of the products, and the largest residual of the first k.

    `gram` is the Gram matrix of u0, the known eigenvector with value 1, and of
    T_0(S)V to T_DEGREE(S)V.  T_j(1) = 1, so u0 has the same part in each product.
    """
    width = block * DEGREE
    clear = np.eye(1 + width + block)[:, 1:]
    clear[0] = -np.tile(gram[0, 1:1 + block], DEGREE + 1)
    gram = clear.T @ gram @ clear
    steps = np.zeros((DEGREE + 1, DEGREE))  # S T_0 = T_1 and S T_j = (T_j-1 + T_j+1) / 2
    for j in range(DEGREE):
        steps[j + 1, j] = 0.5 if j else 1.0
        if j:
            steps[j - 1, j] = 0.5
    times_s = np.kron(steps, np.eye(block))
    sizes, basis = np.linalg.eigh(gram[:width, :width])
    keep = sizes > 1e-13 * sizes[-1]
    basis = basis[:, keep] / np.sqrt(sizes[keep])
    inner = basis.T @ (gram @ times_s)[:width] @ basis
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    best = basis @ vectors[:, ::-1][:, :block]
    values = values[::-1][:block]
    rest = times_s @ best
    rest[:width] -= best * values
    residuals = np.sqrt(np.maximum(np.einsum("ij,ij->j", rest, gram @ rest), 0))
    return clear[:, :width] @ best, float(residuals[:k].max())


def spectral_embedding(spark: SparkSession, root: str, k: int = COMPONENTS, tolerance: float = TOLERANCE) -> DataFrame:
    """(user_id, embedding) of all users with friends; raises if the eigenvectors do not reach the tolerance.

    A graph of n users has n - 1 eigenvectors to give, so fewer than k + 1 users get shorter embeddings.
    """
    ship_package(spark)
    state_dir = work_dir(spark, "spectral")
    pairs = friend_pairs(read_table(spark, root, "friendships"))
    degree = pairs.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("deg")).persist()
    users, total_deg = degree.agg(F.count(F.lit(1)), F.sum("deg")).first()
    if users < 2:
        return degree.select("user_id", F.array().cast("array<double>").alias("embedding"))
    weights = (pairs.join(degree, "user_id")
               .join(degree.select(F.col("user_id").alias("friend_id"), F.col("deg").alias("deg_f")), "friend_id")
               .select("user_id", "friend_id", (1.0 / F.sqrt(F.col("deg") * F.col("deg_f"))).alias("w"))
               .persist())
    k = min(k, users - 1)
    block = min(k + EXTRA, users - 1)
    cols = [f"v{i}" for i in range(block)]
    seeds = [(F.xxhash64(F.lit(i), F.col("user_id")) / float(2 ** 63)).alias(c) for i, c in enumerate(cols)]
    vecs = degree.select("user_id", "deg", *seeds)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{state_dir}/{name}")
        return spark.read.parquet(f"{state_dir}/{name}")

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        products = np.array(rows["products"].tolist(), dtype=np.float64).reshape(len(rows), block * (DEGREE + 1))
        return np.column_stack([np.sqrt(rows["deg"].to_numpy() / total_deg), products])

    def gram(rows: pd.DataFrame) -> np.ndarray:
        found = matrix(rows)
        return found.T @ found

    for cycle in range(MOST_CYCLES):
        # Each row has T_j(S)V in cols and T_j-1(S)V in `before`, and collects all of them in `products`.
        state = stored(vecs.select("user_id", "deg", *cols, F.array(*[F.lit(0.0)] * block).alias("before"),
                                   F.array(*cols).alias("products")), f"cycle={cycle}-0")
        if cycle:
            _remove(spark, f"{state_dir}/cycle={cycle - 1}-{DEGREE}")
        for j in range(1, DEGREE + 1):
            spread = (weights.join(state.select(F.col("user_id").alias("friend_id"), *cols), "friend_id")
                      .groupBy("user_id").agg(*[F.sum(F.col("w") * F.col(c)).alias(f"s_{c}") for c in cols]))
            following = [((1.0 if j == 1 else 2.0) * F.col(f"s_{c}") - F.col("before")[i]).alias(c) for i, c in enumerate(cols)]
            state = stored(state.join(spread, "user_id").select(
                "user_id", "deg", *following, F.array(*cols).alias("before"), "products")
                .withColumn("products", F.concat("products", F.array(*cols))), f"cycle={cycle}-{j}")
            _remove(spark, f"{state_dir}/cycle={cycle}-{j - 1}")
        width = 1 + block * (DEGREE + 1)
        best, residual = _ritz(partition_sums(state.select("deg", "products"), gram, width * width).reshape(width, width), block, k)

        def rotated(batches: Iterator[pd.DataFrame], best: np.ndarray = best) -> Iterator[pd.DataFrame]:
            for rows in batches:
                found = pd.DataFrame(matrix(rows) @ best, columns=cols, index=rows.index)
                yield pd.concat([rows[["user_id", "deg"]], found], axis=1)

        kind = state.schema["user_id"].dataType.simpleString()
        vecs = state.select("user_id", "deg", "products").mapInPandas(
            rotated, ", ".join([f"user_id {kind}", "deg double", *(f"{c} double" for c in cols)]))
        if residual <= tolerance:
            break
    else:
        raise RuntimeError(f"the eigenvectors have a residual of {residual:.1e} after {MOST_CYCLES} cycles, above {tolerance:.1e}")
    weights.unpersist()
    scaled = [F.col(c) / F.sqrt("deg") for c in cols[:k]]
    norm = F.sqrt(sum((s * s for s in scaled), F.lit(0.0)))
    return stored(vecs, "found").select("user_id", F.array(*[F.when(norm > 0, s / norm).otherwise(0.0) for s in scaled])
                                        .alias("embedding"))


def friend_communities(spark: SparkSession, root: str, k: int = COMMUNITIES) -> DataFrame:
    """(user_id, community, size): the users of the friendship graph in k groups that are mostly friends among themselves.

    Users are clustered by k-means over their spectral embedding in k - 1
    dimensions.  Where users coincide and leave clusters empty, those farthest
    from their centres start clusters of their own; fewer than k users get one
    each.  Communities are numbered by size, then by their smallest user.
    """
    path = f"{work_dir(spark, 'communities')}/embedding"
    spectral_embedding(spark, root, k - 1, COMMUNITY_TOLERANCE).write.parquet(path)
    users = spark.read.parquet(path).persist()
    if users.isEmpty():
        return users.select("user_id", F.lit(0).alias("community"), F.lit(0).cast("long").alias("size"))
    start = KMeans(k=k, seed=1, initSteps=5, maxIter=20).fit(users.select(array_to_vector("embedding").alias("features"))).clusterCenters()
    centres, _ = lloyd(users, "embedding", [list(map(float, c)) for c in start], max_rounds=20)
    assigned = assign_clusters(users, "embedding", centres).persist()
    missing = k - assigned.select("cluster").distinct().count()
    if missing:
        nearest = F.row_number().over(Window.partitionBy("cluster").orderBy("sq_dist", "user_id"))
        alone = [r.user_id for r in assigned.withColumn("near", nearest).where("near > 1").orderBy(F.desc("sq_dist"), "user_id").limit(missing).collect()]
        own = F.array_position(F.array(*map(F.lit, alone)), F.col("user_id")) if alone else F.lit(0)
        assigned = assigned.withColumn("cluster", F.when(own > 0, own + k - 1).otherwise(F.col("cluster")).cast("int"))
    found = relabel_by_size(assigned.select("user_id", "cluster"), tie_col="user_id")
    sizes = found.groupBy("cluster").agg(F.count("*").alias("size"))
    return found.join(F.broadcast(sizes), "cluster").select("user_id", F.col("cluster").alias("community"), "size")
