"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

The signs of a vector's products with `BITS` random directions are its bucket in
one table; there are `TABLES` tables.  Two vectors with a cosine of 0.98 meet in
at least one table but for one pair in a million.  Buckets are compared in blocks
of at most `BLOCK` rows a side, and each task returns sums and one link per
vector, never the pairs.  A pair that meets in several tables counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from atelier.llm.components import connected_components
from atelier.llm.vectors import matrix, sorted_groups, usable
from atelier.session import ship_package, work_dir
from atelier.sources.tables import read_table

MIN_COSINE = 0.98
BITS = 16
TABLES = 32
BLOCK = 512


def _signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = np.empty((len(batch), TABLES), dtype=np.int32)
        for size, rows in batch.groupby(batch["embedding"].map(len)).indices.items():
            planes = np.random.default_rng(size).standard_normal((size, TABLES * BITS))
            bits = (matrix(batch["embedding"].iloc[rows]) @ planes > 0).reshape(-1, TABLES, BITS)
            found[rows] = bits @ (1 << np.arange(BITS))
        yield batch.assign(signs=list(found))


def _linked(batches: Iterator[pd.DataFrame], min_cosine: float) -> Iterator[pd.DataFrame]:
    """Per vector of each block pair: its links there and the smallest id it is connected to."""
    out, size = [], 0
    for group in sorted_groups(batches, ["bucket", "table", "low", "high"]):
        if len(group) < 2:
            continue
        vectors, signs = matrix(group["embedding"]), np.stack(group["signs"].to_list())
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        near = vectors @ vectors.T / norms / norms[:, None] >= min_cosine
        np.fill_diagonal(near, False)
        table, low, high = group[["table", "low", "high"]].iloc[0]
        own = group["block"].to_numpy()
        if low != high:
            near &= own[:, None] != own
        rows, others = np.nonzero(near)
        if not len(rows):
            continue
        met_before = (signs[rows, :table] == signs[others, :table]).any(axis=1)
        links = np.bincount(rows, weights=group["copies"].to_numpy()[others] * ~met_before, minlength=len(group))
        least, before = group["rep"].to_numpy().copy(), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, rows, before[others])
        hit = near.any(axis=1)
        out.append(pd.DataFrame({"rep": group["rep"].to_numpy()[hit], "links": links[hit].astype(np.int64), "least": least[hit]}))
        size += len(out[-1])
        if size > 10_000:
            yield pd.concat(out)
            out, size = [], 0
    if out:
        yield pd.concat(out)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Group vectors of equal label whose cosine is at least `min_cosine`.

    Reads vec_id, embedding and label.  Returns one row per stored row: vec_id,
    n_links (other rows linked directly), component_id (the smallest vec_id that
    links lead to) and kept (whether the row is that one).

    Rows without id, label or vector, zero vectors and vectors with a null or
    non-finite component link with nothing; vectors of different lengths do not
    link either.  Equal vectors are linked and compared with others once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "near-vectors")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = vectors.select("vec_id", "embedding", "label")
    valid = usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = rows.where(valid).groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    signed = StructType([*distinct.schema, StructField("signs", ArrayType(IntegerType()))])
    classes = stored(distinct.mapInPandas(_signs, signed), "classes")

    places = classes.select("rep", F.posexplode("signs").alias("table", "sign"), "label", F.size("embedding").alias("length")) \
        .select("rep", "table", F.xxhash64("label", "length", "sign").alias("bucket"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    shared = places.groupBy("bucket", "table").agg(F.count("*").alias("members")).where("members > 1") \
        .select("bucket", "table", blocks.alias("blocks"))
    block = F.pmod(F.hash("rep"), F.col("blocks"))
    met = places.join(shared, ["bucket", "table"]).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = met.select("rep", "bucket", "table", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    compared = pairs.join(classes.select("rep", "embedding", "signs", "copies"), "rep") \
        .repartition("bucket", "table", "low", "high").sortWithinPartitions("bucket", "table", "low", "high") \
        .mapInPandas(lambda batches: _linked(batches, min_cosine), "rep long, links long, least long")
    links = stored(compared.groupBy("rep", "least").agg(F.sum("links").alias("links")), "links")

    labels = connected_components(links.select("rep", "least"), f"{folder}/components")
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = classes.select("label", "embedding", "rep", "copies").join(counts, "rep", "left").join(labels, F.col("rep") == F.col("node"), "left") \
        .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"), F.lit(True).alias("valid"))
    return rows.withColumn("valid", valid).join(groups, ["label", "embedding", "valid"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with a label."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
