"""Jobs over the stored crawl (`webpages`, `responses`): extraction, search and ranking.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; the "whole job" functions also write their tables to a
folder the caller names (or a fresh work folder under the checkpoint root).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators import search as S
from atelier.operators import web as W
from atelier.session import work_dir
from atelier.sources.tables import read_table, write_tab_lines

# Query phrase of the ranked-search jobs.
SEARCH_PHRASE = "Velkel ramor the Dorsa"


def _pages(spark, root):
    return read_table(spark, root, "webpages")


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    return W.extract_page_text(_pages(spark, root))


def index_tokens(spark: SparkSession, root: str) -> DataFrame:
    return S.index_tokens(W.extract_page_text(_pages(spark, root)))


def build_search_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write inverted_index(keyword, url, frequency) sorted by keyword and
    inverse_document_frequency(keyword, idf); return (term, url, tf, idf)."""
    out_dir = out_dir or work_dir(spark, "search-index")
    index = S.search_index(_pages(spark, root))
    (index.select(F.col("term").alias("keyword"), "url", F.col("tf").alias("frequency"))
     .repartitionByRange("keyword").sortWithinPartitions("keyword", "url")
     .write.mode("overwrite").parquet(f"{out_dir}/inverted_index"))
    (index.select(F.col("term").alias("keyword"), "idf").distinct()
     .repartitionByRange("keyword").sortWithinPartitions("keyword")
     .write.mode("overwrite").parquet(f"{out_dir}/inverse_document_frequency"))
    inv = spark.read.parquet(f"{out_dir}/inverted_index")
    idf = spark.read.parquet(f"{out_dir}/inverse_document_frequency")
    return (inv.join(idf, "keyword")
            .select(F.col("keyword").alias("term"), "url", F.col("frequency").alias("tf"), "idf"))


def best_page_per_term(spark: SparkSession, root: str) -> DataFrame:
    """For every index term the page where it is most frequent, ties to the
    smallest url, with the term's inverse document frequency."""
    index = S.search_index(_pages(spark, root))
    best = index.groupBy("term").agg(F.min(F.struct((-F.col("tf")).alias("less"), "url", "tf")).alias("best"), F.first("idf").alias("idf"))
    return best.select("term", "best.url", "best.tf", "idf")


def search_tfidf(spark: SparkSession, root: str, query: str = SEARCH_PHRASE) -> DataFrame:
    return S.search_tfidf(spark, S.search_index(_pages(spark, root)), query)


def link_graph(spark: SparkSession, root: str) -> DataFrame:
    return S.link_graph(_pages(spark, root), read_table(spark, root, "responses"))


def pagerank_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """PageRank over the link graph (50 rounds, teleport 0.15); writes
    page_rank(url, pageRank); rerunning with the same folder resumes."""
    out_dir = out_dir or work_dir(spark, "pagerank")
    pages = _pages(spark, root)
    edges = link_graph(spark, root)
    ranks = S.pagerank(spark, pages.select("url"), edges, f"{out_dir}/_rounds")
    ranks.select("url", F.col("rank").alias("pageRank")) \
        .write.mode("overwrite").parquet(f"{out_dir}/page_rank")
    return spark.read.parquet(f"{out_dir}/page_rank").select("url", F.col("pageRank").alias("rank"))


def search_with_pagerank(spark: SparkSession, root: str, query: str = SEARCH_PHRASE) -> DataFrame:
    ranks = pagerank_job(spark, root)
    return S.search_with_pagerank(spark, S.search_index(_pages(spark, root)), ranks, query)


def resolve_local_links(spark: SparkSession, root: str) -> DataFrame:
    return W.resolve_local_links(_pages(spark, root))


def crawl_report(spark: SparkSession, root: str) -> DataFrame:
    return W.crawl_report(_pages(spark, root), read_table(spark, root, "responses"))


def link_distance(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    edges = link_graph(spark, root)
    return S.link_distance(spark, pages, edges, work_dir(spark, "link-distance"))


def article_first_links(spark: SparkSession, root: str) -> DataFrame:
    return W.article_first_links(_pages(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return W.extract_links(_pages(spark, root))


def filter_links(spark: SparkSession, root: str) -> DataFrame:
    return W.filter_links(W.extract_links(_pages(spark, root)))


def expand_frontier(spark: SparkSession, root: str) -> DataFrame:
    return W.expand_frontier(_pages(spark, root))


def record_field_extraction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Extract labelled fields of record pages; writes them as tab-separated lines."""
    out_dir = out_dir or work_dir(spark, "records")
    records = W.record_fields(_pages(spark, root))
    write_tab_lines(records, f"{out_dir}/records", ["url", "field", "pos", "value"])
    return records


def decode_titles(spark: SparkSession, root: str) -> DataFrame:
    return W.decode_titles(_pages(spark, root))
