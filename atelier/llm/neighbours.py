"""Approximate nearest neighbours with one small-world graph per shard.

Vectors are dealt to shards of about `SHARD` by a hash of their id.  Each shard
gets a hierarchical navigable small-world graph (Malkov and Yashunin), stored as
one row: ids, vectors, and one flat array of neighbours per layer.  Queries visit
every shard in blocks, and the shards' nearest are merged.

Nodes enter the graph in batches, each as large as the graph so far at most, and
all searches of a batch advance together, one array operation per step.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.vectors import matrix, usable
from atelier.session import ship_package, work_dir
from atelier.sources.tables import read_table

SHARD = 2048
QUERY_BLOCK = 1024
DEGREE = 12
BUILD_BEAM = 64
SEARCH_BEAM = 96
#: Nodes of a layer from which the search of the next one starts; several, as near copies crowd each other's lists.
ENTRIES = 16
BATCH = 256
QUERY_EVERY = 100
NEAREST = 10
INDEX = ("length int, shard long, shards long, vec_ids array<long>, ends array<long>, vectors binary, "
         "layers array<binary>")


def _distances(vectors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances from each point to the vectors in its row of `ids`."""
    gap = vectors[ids] - points[:, None]
    return np.einsum("ijk,ijk->ij", gap, gap)


def search_layer(vectors: np.ndarray, links: np.ndarray, points: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` nearest nodes that each point finds from its row of `entries`, nearest first.

    Row n of `vectors` and `links`, after the last node, stands for "no node".
    """
    none = len(vectors) - 1
    seen = np.zeros((len(points), none + 1), dtype=bool)
    seen[:, none] = True
    ids = np.full((len(points), beam), none)
    far = np.full((len(points), beam), np.inf)
    entries = entries[:, :beam]
    ids[:, :entries.shape[1]] = entries
    far[:, :entries.shape[1]] = np.where(entries == none, np.inf, _distances(vectors, entries, points))
    seen[np.arange(len(points))[:, None], entries] = True
    done = ~np.isfinite(far)
    while len(rows := np.flatnonzero(~done.all(axis=1))):
        at = np.where(done[rows], np.inf, far[rows]).argmin(axis=1)
        done[rows, at] = True
        near = links[ids[rows, at]]
        new = _distances(vectors, near, points[rows])
        new[seen[rows[:, None], near]] = np.inf
        seen[rows[:, None], near] = True
        every = np.concatenate([far[rows], new], axis=1)
        best = np.argpartition(every, beam - 1, axis=1)[:, :beam]
        pick = lambda old, added: np.take_along_axis(np.concatenate([old, added], axis=1), best, axis=1)
        ids[rows], far[rows] = pick(ids[rows], near), pick(far[rows], new)
        done[rows] = pick(done[rows], ~np.isfinite(new))
    order = far.argsort(axis=1)
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(far, order, axis=1)


def _spread(vectors: np.ndarray, ids: np.ndarray, far: np.ndarray, degree: int) -> np.ndarray:
    """Of each row's candidates, up to `degree` that are nearer to the node than to one another.

    Free places go to the nearest of those passed over.
    """
    none = len(vectors) - 1
    order = far.argsort(axis=1)
    ids, far = np.take_along_axis(ids, order, axis=1), np.take_along_axis(far, order, axis=1)
    kept = np.full((len(ids), degree), none)
    count = np.zeros(len(ids), dtype=int)
    taken = np.zeros(ids.shape, dtype=bool)
    for i in range(ids.shape[1]):
        between = np.where(kept == none, np.inf, _distances(vectors, kept, vectors[ids[:, i]]))
        good = np.isfinite(far[:, i]) & (count < degree) & (far[:, i] < between.min(axis=1))
        rows = np.flatnonzero(good)
        kept[rows, count[rows]] = ids[rows, i]
        count[rows] += 1
        taken[rows, i] = True
    for i in range(ids.shape[1]):
        rows = np.flatnonzero(np.isfinite(far[:, i]) & ~taken[:, i] & (count < degree))
        kept[rows, count[rows]] = ids[rows, i]
        count[rows] += 1
    return kept


def _connect(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, ids: np.ndarray, far: np.ndarray) -> None:
    """Link `nodes` with their candidates, and those back, keeping every list within its width."""
    none, width = len(vectors) - 1, links.shape[1]
    links[nodes] = none
    links[nodes, :DEGREE] = _spread(vectors, ids, far, DEGREE)
    source, target = np.repeat(nodes, DEGREE), links[nodes, :DEGREE].ravel()
    source, target = source[target != none], target[target != none]
    order = target.argsort(kind="stable")
    source, target = source[order], target[order]
    changed, starts, sizes = np.unique(target, return_index=True, return_counts=True)
    if not len(changed):
        return
    back = np.full((len(changed), sizes.max()), none)
    back[np.repeat(np.arange(len(changed)), sizes), np.arange(len(target)) - np.repeat(starts, sizes)] = source
    back[(back[:, :, None] == links[changed][:, None]).any(axis=2)] = none
    every = np.concatenate([links[changed], back], axis=1)
    gaps = np.where(every == none, np.inf, _distances(vectors, every, vectors[changed]))
    links[changed] = _spread(vectors, every, gaps, width)


def build_graph(vectors: np.ndarray) -> tuple[int, list[np.ndarray]]:
    """The entry node and the neighbour array of every layer, the lowest first."""
    count = len(vectors)
    padded = np.vstack([vectors, np.zeros((1, vectors.shape[1]))])
    levels = np.floor(-np.log(1 - np.random.default_rng(count).random(count)) / math.log(DEGREE)).astype(int)
    levels[0] = top = levels.max()
    layers = [np.full((count + 1, DEGREE * (1 if level else 2)), count) for level in range(top + 1)]
    start = 1
    while start < count:
        nodes = np.arange(start, min(count, start + min(start, BATCH)))
        points, entries = vectors[nodes], np.full((len(nodes), ENTRIES), count)
        entries[:, 0] = 0
        norms = (points ** 2).sum(axis=1)
        among = np.maximum(norms[:, None] + norms - 2 * points @ points.T, 0)
        np.fill_diagonal(among, np.inf)
        found = []
        for level in range(top, -1, -1):
            joins = levels[nodes] >= level
            if joins.any():
                ids, far = search_layer(padded, layers[level], points[joins], entries[joins], BUILD_BEAM)
                entries[joins] = ids[:, :ENTRIES]
                mates = np.broadcast_to(nodes[joins], (joins.sum(), joins.sum()))
                found.append((level, nodes[joins], np.concatenate([ids, mates], axis=1), np.concatenate([far, among[joins][:, joins]], axis=1)))
            if not joins.all():
                entries[~joins] = search_layer(padded, layers[level], points[~joins], entries[~joins], ENTRIES)[0]
        for level, own, ids, far in found:
            near = np.argsort(far, axis=1)[:, :BUILD_BEAM]
            _connect(padded, layers[level], own, np.take_along_axis(ids, near, axis=1), np.take_along_axis(far, near, axis=1))
        start = nodes[-1] + 1
    return 0, layers


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], points: np.ndarray, beam: int) -> np.ndarray:
    """The nodes that each point finds, nearest first; len(vectors) fills short rows."""
    padded = np.vstack([vectors, np.zeros((1, vectors.shape[1]))])
    entries = np.zeros((len(points), 1), dtype=int)
    for links in layers[:0:-1]:
        entries = search_layer(padded, links, points, entries, ENTRIES)[0]
    return search_layer(padded, layers[0], points, entries, beam)[0]


def _index_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """One index row.  Equal vectors are one node, which lists its ids in ascending order."""
    shard = shard.sort_values("vec_id")
    vectors, node = np.unique(matrix(shard["embedding"]), axis=0, return_inverse=True)
    mixed = np.random.default_rng(0).permutation(len(vectors))
    place = np.empty_like(mixed)
    place[mixed] = np.arange(len(mixed))
    node, vectors = place[node.ravel()], vectors[mixed]
    order = np.argsort(node, kind="stable")
    _, layers = build_graph(vectors)
    return pd.DataFrame([{
        "length": vectors.shape[1], "shard": shard["shard"].iloc[0], "shards": shard["shards"].iloc[0], "vec_ids": shard["vec_id"].to_numpy()[order],
        "ends": np.cumsum(np.bincount(node, minlength=len(vectors))), "vectors": vectors.astype(np.float32).tobytes()
        if np.array_equal(vectors.astype(np.float32), vectors) else vectors.tobytes(),
        "layers": [links.astype(np.int32).tobytes() for links in layers]}])


def _by_length(numbers: DataFrame, length: Column) -> tuple[Column, int]:
    """The number that belongs to a vector length, of which a table has few, as a column; and the sum of all."""
    rows = numbers.collect()
    pairs = [F.lit(x) for row in rows for x in row]
    return F.create_map(*pairs)[length] if pairs else F.lit(None).cast("long"), max(1, sum(row[1] for row in rows))


def build_index(vectors: DataFrame, folder: str) -> DataFrame:
    """Write the index of all usable vectors (vec_id, embedding) below `folder` and return it."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", "embedding").where(usable("embedding") & F.col("vec_id").isNotNull())
    count = rows.groupBy(F.size("embedding").alias("length")).agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    shards, total = _by_length(count, F.size("embedding"))
    rows.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), shards), "shards": shards, "length": F.size("embedding")}) \
        .repartition(total, "length", "shard").groupBy("length", "shard").applyInPandas(_index_shard, INDEX) \
        .write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def search_index(index: DataFrame, queries: DataFrame, nearest: int = NEAREST, beam: int = SEARCH_BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's nearest indexed vectors other than its own row.

    `queries` has vec_id and embedding.  The score is the Euclidean distance in
    double precision; ties go to the smaller vec_id.  Unusable queries get no
    rows, and a query finds vectors of its own length only.
    """
    wanted = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("point")) \
        .where(usable("point") & F.col("query_id").isNotNull())
    blocks = max(1, -(-wanted.count() // QUERY_BLOCK))
    shards, total = _by_length(index.groupBy("length").agg(F.max("shards")), F.size("point"))
    asked = wanted.withColumns({"length": F.size("point"), "block": F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")}) \
        .withColumn("shards", shards).where("shards > 0").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards").cast("long") - 1)))
    tasks = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shard: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if shard.empty or points.empty:
            return empty
        row = shard.iloc[0]
        ids, ends = np.asarray(row["vec_ids"]), np.asarray(row["ends"])
        starts = np.r_[0, ends[:-1]]
        kind = np.float32 if len(row["vectors"]) == 4 * len(ends) * row["length"] else np.float64
        vectors = np.frombuffer(row["vectors"], dtype=kind).reshape(len(ends), -1).astype(np.float64)
        layers = [np.frombuffer(links, dtype=np.int32).reshape(len(ends) + 1, -1) for links in row["layers"]]
        targets = matrix(points["point"])
        out = []
        for query, target, nodes in zip(points["query_id"], targets, search_graph(vectors, layers, targets, beam), strict=True):
            nodes = nodes[nodes < len(ends)]
            scores = np.sqrt(((vectors[nodes] - target) ** 2).sum(axis=1))
            # a node's first ids suffice: one more than are wanted, as the query itself may be among them
            counts = np.minimum(ends[nodes] - starts[nodes], nearest + 1)
            found = np.concatenate([ids[starts[n]:starts[n] + c] for n, c in zip(nodes, counts, strict=True)])
            scores = np.repeat(scores, counts)
            other = found != query
            best = np.lexsort((found[other], scores[other]))[:nearest]
            out.append(pd.DataFrame({"query_id": query, "vec_id": found[other][best], "score": scores[other][best]}))
        return pd.concat(out) if out else empty

    keys = ("length", "shard", "block")
    deal = lambda rows: rows.repartition(total * blocks, *keys).groupBy(*keys)  # small rows, long work: one task each
    found = deal(tasks).cogroup(deal(asked)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest) \
        .select("query_id", "rank", "vec_id", "score")


def is_query(vec_id: Column) -> Column:
    return vec_id % QUERY_EVERY == 0


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest neighbours of every hundredth vector among all vectors."""
    vectors = read_table(spark, sf_dir, "embeddings")
    index = build_index(vectors, work_dir(spark, "neighbours"))
    return search_index(index, vectors.where(is_query(F.col("vec_id"))))
