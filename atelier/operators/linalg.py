"""Dense linear algebra over the rows of a table, for narrow feature vectors.

Sufficient statistics (counts, sums, Gram matrices) are computed where the
rows live: each partition reduces its rows to one small NumPy array in an
Arrow-batched `mapInPandas`, one task adds these up as they come in, and only
their sum comes back.  Fitted
parameters are applied to rows again inside Spark, by expressions or
per-batch NumPy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType


def to_matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.array(series.tolist(), dtype=np.float64)


def partition_sums(df: DataFrame, fn: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """Sum over partitions of fn(batch), a float array of `size` numbers.

    Partial sums are added in the order of their partitions, so passes over the
    same stored rows agree to the last bit and loops can stop at a fixed point.
    """

    def reduce_batches(batches):
        acc = np.zeros(size, dtype=np.float64)
        for pdf in batches:
            if len(pdf):
                acc += np.asarray(fn(pdf), dtype=np.float64).ravel()
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "s": [acc.tolist()]})

    def add_up(batches):
        yield pd.DataFrame({"s": [sum((part for pdf in batches for part in pdf["s"]), np.zeros(size)).tolist()]})

    parts = df.mapInPandas(reduce_batches, "part int, s array<double>").repartition(1).sortWithinPartitions("part")
    return np.array(parts.mapInPandas(add_up, "s array<double>").collect()[0]["s"], dtype=np.float64)


def moments(df: DataFrame, vec_col: str, d: int, shift: np.ndarray | None = None):
    """(n, sum, X'X) of the vectors, optionally shifted by `shift` first."""
    s = np.zeros(d) if shift is None else np.asarray(shift, dtype=np.float64)

    def fn(pdf):
        X = to_matrix(pdf[vec_col]) - s
        return np.concatenate([[len(X)], X.sum(axis=0), (X.T @ X).ravel()])

    out = partition_sums(df.select(vec_col), fn, 1 + d + d * d)
    return out[0], out[1:1 + d], out[1 + d:].reshape(d, d)


def mean_and_covariance(df: DataFrame, vec_col: str, d: int, ddof: int = 1):
    """Column means and covariance (denominator n - ddof), in two passes for accuracy."""
    n, s, _ = moments(df, vec_col, d)
    mean = s / n
    n2, s2, xx = moments(df, vec_col, d, shift=mean)
    cov = (xx - np.outer(s2, s2) / n2) / (n2 - ddof)
    return int(n), mean, cov


def dim_of(df: DataFrame, vec_col: str) -> int:
    row = df.select(F.size(vec_col).alias("d")).where(F.col("d") > 0).first()
    return int(row["d"]) if row else 0


def apply_rows(df: DataFrame, vec_col: str, fn: Callable[[np.ndarray], np.ndarray], out_col: str,
               vector_out: bool = True) -> DataFrame:
    """Add `out_col` = fn(X) computed per Arrow batch (a matrix or a vector result)."""
    rtype = ArrayType(DoubleType()) if vector_out else DoubleType()

    @pandas_udf(rtype)
    def udf(v: pd.Series) -> pd.Series:
        X = to_matrix(v)
        Y = fn(X) if len(X) else np.zeros((0,))
        return pd.Series(list(Y) if vector_out else Y)

    return df.withColumn(out_col, udf(F.col(vec_col)))


def vector_expr(vec_col: str, coefficients: np.ndarray, intercept: float = 0.0):
    """intercept + coefficients . vec as a JVM expression."""
    c = F.array(*[F.lit(float(x)) for x in coefficients])
    return F.lit(float(intercept)) + F.aggregate(F.zip_with(F.col(vec_col), c, lambda a, b: a * b),
                                                 F.lit(0.0), lambda s, x: s + x)
