"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document keeps the `SKETCH` smallest.
Two documents with a similarity of 0.75 share at least `COMMON` of the
`SKETCH` smallest shingles of their union, but for one pair in a million.  That
gives the steps:

1. Documents with equal shingle sets form one class, which is compared once.
2. Retained values get inverted lists.  Each class enters the lists of its
   rarest values only, as many as it takes for two similar classes to meet in
   one, so a passage that many documents share makes no pairs.
3. Each class is compared with the hub of each of its lists, the class that shares
   most shingles with others and has fewest of its own; the best match by the
   union sketch is verified on the full sets.  This joins large groups of near
   copies with one comparison per member.
4. Lists that still hold several components give all pairs between them that can
   be similar, given how many shingles each class has to itself.  Those that pass
   the union sketch are verified on the full sets too.

No list is cut and no pair between different components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.components import connected_components
from atelier.llm.shingles import mix, shingle_set
from atelier.session import ship_package, work_dir
from atelier.sources.tables import read_table

WIDTH = 5
SKETCH = 32
COMMON = 11
SIMILARITY = 75
#: Parts that the shingles are dealt over to bound what two sets have in common.
SEGMENTS = 64


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingle_set(text, WIDTH)
            bits = found.view(np.uint64)
            rows.append((len(found), int(bits.sum().view(np.int64)), int(mix(bits).sum().view(np.int64)), found[:SKETCH]))
        out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "sketch"], index=batch.index)
        yield out.assign(doc_id=batch["doc_id"])[["doc_id", *out.columns]]


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t, WIDTH) for t in batch["text"]]
        counts = [np.bincount(own % SEGMENTS, minlength=SEGMENTS) for own in sets]
        yield pd.DataFrame({"rep": batch["doc_id"], "shingles": sets, "counts": counts})


def _needed(size: Column) -> Column:
    """Values that two similar sketches have in common at least."""
    return F.ceil(size * COMMON / SKETCH)


def _rare_lists(classes: DataFrame) -> DataFrame:
    """(value, rep, n): the inverted lists, each class in those of its rarest values."""
    postings = classes.select("rep", "n", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").count().where("count > 1")
    own = postings.join(shared, "value").groupBy("rep", "n", "size").agg(
        F.array_sort(F.collect_list(F.struct("count", "value"))).alias("found"))
    # values that no other class retains are the rarest and use up their share of the prefix
    room = F.col("size") - _needed(F.col("size")) + 1 - (F.col("size") - F.size("found"))
    return own.withColumn("room", room.cast("int")).where("room > 0").select(
        "rep", "n", F.explode(F.slice("found", F.lit(1), F.col("room"))).alias("x")).select("x.value", "rep", "n")


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose union sketch allows the similarity, with the share in common."""
    a = classes.select(F.col("rep").alias("a"), F.col("sketch").alias("sketch_a"))
    b = classes.select(F.col("rep").alias("b"), F.col("sketch").alias("sketch_b"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), F.col("least")))
    return pairs.join(a, "a").join(b, "b").withColumn("least", union).withColumn("common", common) \
        .where(F.col("common") >= _needed(F.size("least"))).select("a", "b", (F.col("common") / F.size("least")).alias("share"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    a = sets.select(F.col("rep").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("rep").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.select("a", "b").join(a, "a").join(b, "b").withColumn("both", both).where(
        100 * F.col("both") >= SIMILARITY * (F.size("set_a") + F.size("set_b") - F.col("both"))).select("a", "b")


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0), lambda total, count: total + count)


def _shared_sizes(sets: DataFrame) -> DataFrame:
    """(rep, n, shared, parts): set sizes, and how many of the shingles some other set of the table holds, in all and per segment.

    Classes that hold too many shingles alone to be similar to any other are left out.
    """
    alone = sets.select("rep", F.explode("shingles").alias("shingle")).groupBy("shingle") \
        .agg(F.min("rep").alias("rep"), F.count("*").alias("holders")).where("holders = 1") \
        .groupBy("rep", (F.col("shingle") % SEGMENTS).cast("int").alias("segment")).agg(F.count("*").cast("int").alias("count")) \
        .groupBy("rep").agg(F.map_from_entries(F.collect_list(F.struct("segment", "count"))).alias("alone"))
    parts = F.transform("counts", lambda count, segment: count - F.coalesce(F.element_at("alone", segment), F.lit(0)))
    sizes = sets.select("rep", "counts", F.size("shingles").alias("n")).join(alone, "rep", "left").withColumn("parts", parts)
    return sizes.select("rep", "n", _total(F.col("parts")).alias("shared"), "parts").where(100 * F.col("shared") >= SIMILARITY * F.col("n"))


def _across(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a list but no component yet and can be similar at all.

    Two sets have at most min(shared_a, shared_b) shingles in common, and at most
    the sum of such minima over the segments, which bounds their similarity.  The
    join tests both bounds, so it gives few pairs that are not links.  All members outside a list's largest component
    meet the whole list, so a large group that is joined already is not
    compared with itself.
    """
    known = lists.join(labels, F.col("rep") == F.col("node"), "left").select(
        "value", "rep", "n", "shared", "parts", F.coalesce("component", "rep").alias("component"))
    counted = known.groupBy("value", "component").count()
    main = counted.groupBy("value").agg(F.max(F.struct("count", "component")).alias("x"), F.count("*").alias("parts")) \
        .where("parts > 1").select("value", F.col("x.component").alias("main"))
    open_lists = known.join(main, "value")
    rest = open_lists.where("component != main").select(
        "value", F.col("rep").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("shared_a"), F.col("parts").alias("parts_a"),
        F.col("component").alias("from"))

    def similar(most: Column) -> Column:
        return 100 * most >= SIMILARITY * (F.col("n") + F.col("n_a") - most)

    overlap = _total(F.zip_with("parts", "parts_a", lambda x, y: F.least(x, y)))
    return rest.join(open_lists, "value").where(
        (F.col("from") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("from") > F.col("component")))
        & similar(F.least("shared", "shared_a")) & similar(overlap)).select("a", F.col("rep").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents whose word shingles are at least 75% the same.

    Reads the columns doc_id and text; other columns are ignored.  Returns one
    row per stored row: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to) and kept (whether the document is that one).

    A null or blank text has no shingles and links with nothing.  A document
    without an id is matched with equal shingle sets only; if none of those has
    an id, component_id is null and the document is kept.  Rows with the same
    id are placed each by its own text.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "near-text")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInPandas(
        _sketches, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"), "sketches")
    classes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("rep"), F.max("n_shingles").alias("n"), F.min_by("sketch", "doc_id").alias("sketch")), "classes")
    lists = stored(_rare_lists(classes), "lists")

    members = lists.join(lists.groupBy("value").count().where("count > 1"), "value").select("rep").distinct()
    sets = stored(texts.join(members, texts.doc_id == members.rep, "left_semi").mapInPandas(
        _sets, "rep long, shingles array<long>, counts array<int>"), "sets")
    able = stored(lists.select("value", "rep").join(_shared_sizes(sets), "rep"), "able")

    central = F.struct(2 * F.col("shared") - F.col("n"), -F.col("rep"))
    hubs = able.groupBy("value").agg(F.max_by("rep", central).alias("b"))
    stars = able.join(hubs, "value").where("rep != b").select(F.col("rep").alias("a"), "b").distinct()
    best = _estimated(stars, classes).groupBy("a").agg(F.max_by("b", "share").alias("b"))
    links = stored(_verified(best, sets), "links")
    labels = connected_components(links, f"{folder}/first")

    more = stored(_verified(_estimated(_across(able, labels), classes), sets), "more")
    labels = connected_components(links.unionByName(more), f"{folder}/all")

    groups = classes.join(labels, classes.rep == labels.node, "left").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.drop("sketch").join(groups, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
