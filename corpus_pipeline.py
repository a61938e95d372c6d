"""The corpus pipeline: from raw documents to a mixed and encoded training corpus.

STAGES lists the steps in order.  Each takes (spark, docs, sf_dir) and returns a
DataFrame; `run` writes every step's result as Parquet to the work folder and
reads it again for the next, so a lost executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.language import in_learned_language, learn_languages
from atelier.llm.lines import drop_repeated_lines
from atelier.llm.mixing import mix_documents
from atelier.llm.near_text import near_duplicates
from atelier.llm.pieces import encode_pieces, read_model
from atelier.session import work_dir
from atelier.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages, and those too short to tell; texts without letters go."""
    return in_learned_language(docs, learn_languages(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many share; those of which nothing stays go."""
    clean = drop_repeated_lines(docs)
    return clean.where((F.col("n_dropped") == 0) | (F.trim("text") != "")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row, by id, of every group of near copies.

    Rows are numbered for this, as several can share an id or have none; the
    numbers are stored because a repeated task may number its rows differently.
    """
    path = f"{work_dir(spark, 'numbered')}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their piece ids, and whether these give the text again."""
    return encode_pieces(docs, read_model())


STAGES = [
    ("language", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_group),
    ("mixing", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded training corpus of all documents."""
    folder = work_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
