"""Connected components of an edge table, without collecting it anywhere.

Each round applies the large-star and small-star steps of Kiveris et al.
("Connected Components in MapReduce and Beyond"): every node passes its
smallest neighbour on to its other neighbours, until each component is a star
around its smallest node.  Rounds grow with the logarithm of the component
size.  Every round is written to the work folder, so a lost executor costs one
round at most, and the loop reads a count and a checksum only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step on edges (a, b) with a > b; the result has the same form."""
    both = edges if not large else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = both.join(least, "a")
    if large:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) of every node in `edges`, whose first two columns are ids.

    The component is the smallest id in it.  Edges to itself, repeated edges
    and edges with a null end add nothing.
    """
    spark = edges.sparkSession
    left, right = edges.columns[:2]
    start = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    start.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b"))) \
        .distinct().write.parquet(f"{folder}/round=0")
    state, seen, step = spark.read.parquet(f"{folder}/round=0"), None, 0
    while True:
        now = state.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(20)))")).first()
        if now == seen:
            break
        seen, step = now, step + 1
        _star(_star(state, large=True), large=False).write.parquet(f"{folder}/round={step}")
        state = spark.read.parquet(f"{folder}/round={step}")
    stars = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
