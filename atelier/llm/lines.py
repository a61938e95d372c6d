"""Removal of lines that many documents repeat.

A line's key is the line without ASCII white space at both ends and with A-Z
in lower case.  Documents send the hashes of their distinct keys, never their
text, to be counted; only the positions to drop come back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.sources.tables import read_table

BLANKS = "\t\n\x0b\x0c\r "
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_DOCUMENTS = 10
MIN_LENGTH = 1


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, mark, dropped): the positions of each document's repeated lines.

    `mark` is the hash of the text: with doc_id it names a stored row, so rows
    that are stored twice or share an id each get their own positions.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("mark"),
                        F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("position", "line"))
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    keyed = lines.withColumn("key", key).where(F.length("key") >= min_length).select(
        "doc_id", "mark", "position", F.xxhash64("key").alias("h"), F.hash("key").alias("g"))
    common = keyed.groupBy("h", "g", "doc_id").agg(F.lit(1).alias("one")).groupBy("h", "g").count() \
        .where(F.col("count") >= min_documents).select("h", "g")
    return keyed.join(common, ["h", "g"]).groupBy("doc_id", "mark").agg(F.collect_set("position").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> DataFrame:
    """Drop every line whose key is found in at least `min_documents` documents.

    Returns all rows and columns of `docs` (doc_id and text are read), with
    `text` rebuilt from the lines that stay, in order, and the new columns
    n_lines and n_dropped.  Columns of these names are replaced.

    A null or empty text is one empty line and comes back as empty text.  Rows
    that share an id count as one document; so do rows without an id.  An empty
    table gives an empty result.
    """
    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    found = repeated_lines(docs, min_documents, min_length).select(
        F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), F.col("dropped").alias("_dropped"))
    joined = docs.select(kept_columns).join(
        found, docs.doc_id.eqNullSafe(F.col("_id")) & (F.xxhash64(docs.text) == F.col("_mark")), "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    text = F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n"))
    return joined.withColumn("_lines", lines).withColumns({
        "text": text, "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
    }).select(*kept_columns, "n_lines", "n_dropped")


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and the hash of what stays of every document."""
    clean = drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
