"""Import jobs: files as other systems leave them, read into typed tables.

Each takes the folder that holds the files, stores the table in `out_dir` (by
default a new folder in the session's work folder), and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import tables as T
from atelier.session import work_dir

REVIEW_LABELS = {"neg": 0, "pos": 1}


def _stored(spark: SparkSession, table: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    path = f"{out_dir or work_dir(spark, 'import')}/{name}"
    table.write.parquet(path)
    return spark.read.parquet(path)


def ingest_review_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(file, label, text) of review files, labelled by the folder they lie in."""
    return _stored(spark, T.read_labeled_corpus(spark, folder, REVIEW_LABELS), out_dir, "reviews")


def ingest_page_responses(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(url, title, content) of stored answers of a page service; a missing page has neither title nor content."""
    pages = T.read_page_json(spark.read.schema("url string, response string").json(folder), "response")
    return _stored(spark, pages.select("url", "title", F.col("html").alias("content")), out_dir, "pages")


def ingest_page_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """(title, content) of pages kept in text files, parted by blank lines."""
    return _stored(spark, T.read_page_records(spark, folder), out_dir, "pages")


def ingest_friend_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The friendships of GraphML files; the table of users is stored beside them."""
    out_dir = out_dir or work_dir(spark, "friend-graph")
    nodes, edges = T.read_graph(spark, folder)
    _stored(spark, nodes.select(F.col("id").cast("long").alias("user_id")).distinct(), out_dir, "users")
    known = lambda name, kind: (F.col(name) if name in edges.columns else F.lit(None)).cast(kind).alias(name)
    return _stored(spark, edges.select(F.col("source").cast("long").alias("user_from"), F.col("target").cast("long").alias("user_to"),
                                       known("since", "date"), known("nb_common", "int")), out_dir, "friendships")
