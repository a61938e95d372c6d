"""Search index, TF-IDF ranking, the page link graph, PageRank and link distance.

The index is a long table (term, url, tf) with idf per term.  A search is a
filter of the index to the query terms (a handful of rows, broadcast), one
aggregate and a top-k.  PageRank and breadth-first link distance are loops of
joins and aggregates whose state is written to the work folder every few
rounds, which both cuts the lineage and lets a stopped run resume.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions.text import index_terms
from atelier.operators.web import canonical_pages, extract_page_text, resolve_local_links


def index_tokens(page_text: DataFrame) -> DataFrame:
    """(url, pos, term) for every kept term of every page-text row."""
    return (page_text.select("url", F.posexplode(index_terms(F.col("text"))).alias("pos", "term"))
            .select("url", F.col("pos").cast("int").alias("pos"), "term"))


def inverted_index(tokens: DataFrame) -> DataFrame:
    """(term, url, tf): count of the term in the page over the page's distinct terms."""
    counts = tokens.groupBy("url", "term").agg(F.count(F.lit(1)).alias("n"))
    per_page = Window.partitionBy("url")
    return counts.select("term", "url",
                         (F.col("n") / F.count(F.lit(1)).over(per_page)).alias("tf"))


def inverse_document_frequency(index: DataFrame, n_pages: int) -> DataFrame:
    """(term, idf) with idf = ln(N / df) for N pages (empty ones included)."""
    df = index.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.select("term", F.log(F.lit(float(n_pages)) / F.col("df")).alias("idf"))


def search_index(webpages: DataFrame) -> DataFrame:
    """(term, url, tf, idf) over the canonical pages of a crawl.

    The postings are persisted (memory, then disk) because both the term
    frequencies and the document frequencies are computed from them, and the
    HTML pass behind them should run once.
    """
    pages = canonical_pages(webpages)
    text = extract_page_text(pages)
    index = inverted_index(index_tokens(text)).persist(StorageLevel.MEMORY_AND_DISK)
    idf = inverse_document_frequency(index, pages.count())
    return index.join(idf, "term").select("term", "url", "tf", "idf")


def query_terms(spark: SparkSession, query: str) -> DataFrame:
    """Distinct stemmed terms of a query phrase, stemmed like page text."""
    return (spark.range(1).select(F.explode(index_terms(F.lit(query))).alias("term"))
            .distinct())


def rank_top(scores: DataFrame, k: int, key: str = "url") -> DataFrame:
    """Best k rows by score, ties by key ascending, numbered 1..k."""
    top = scores.orderBy(F.desc("score"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "score")


def tfidf_scores(spark: SparkSession, index: DataFrame, query: str) -> DataFrame:
    """(url, score): summed tf*idf over the query terms a page contains."""
    terms = query_terms(spark, query)
    hits = index.join(F.broadcast(terms), "term")
    return hits.groupBy("url").agg(F.sum(F.col("tf") * F.col("idf")).alias("score"))


def search_tfidf(spark: SparkSession, index: DataFrame, query: str, k: int = 10) -> DataFrame:
    return rank_top(tfidf_scores(spark, index, query), k)


def search_with_pagerank(spark: SparkSession, index: DataFrame, ranks: DataFrame,
                         query: str, k: int = 10) -> DataFrame:
    """TF-IDF score times PageRank; pages without a rank drop out."""
    scores = tfidf_scores(spark, index, query).join(ranks, "url") \
        .select("url", (F.col("score") * F.col("rank")).alias("score"))
    return rank_top(scores, k)


def link_graph(webpages: DataFrame, responses: DataFrame) -> DataFrame:
    """(src, dst) edges between stored pages, parallel edges and self-links kept.

    Links of each canonical page are resolved against its own URL, style
    sheets dropped, mapped through the redirect log (a link without a log row
    keeps its URL) and kept when the target is a stored page.
    """
    pages = canonical_pages(webpages)
    links = resolve_local_links(pages).where(~F.col("link").contains(".css"))
    redirects = (responses.where(F.col("resp_url").isNotNull())
                 .select("query_url", "resp_url").distinct())
    mapped = (links.join(redirects, links["link"] == redirects["query_url"], "left")
              .select(F.col("url").alias("src"),
                      F.coalesce(F.col("resp_url"), F.col("link")).alias("dst")))
    targets = webpages.select(F.col("url").alias("dst")).distinct()
    return mapped.join(targets, "dst", "left_semi").select("src", "dst")


ROWS_PER_PARTITION = 500_000


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _latest_round(spark: SparkSession, state_dir: str) -> int:
    """Highest round whose state was completely written, or 0."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return 0
    best = 0
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("round=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            best = max(best, int(name.split("=", 1)[1]))
    return best


def pagerank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, state_dir: str,
             rounds: int = 50, teleport: float = 0.15) -> DataFrame:
    """(url, rank) after `rounds` rounds of PageRank.

    Scores start at 1/n.  Each round a page with links sends (1 - teleport)
    of its score split equally over its links (parallel edges count); the
    teleport share of every score and the linked share of pages without
    links are spread equally over all n pages, so scores keep summing to 1.

    The spread mass is routed like any other: every page sends its teleport
    share, and a page without links its whole linked share, to a sink whose
    key is NULL.  One grouped sum per round then yields every page's inflow
    and the sink's total, and a page's rank is its inflow plus the sink total
    over n.  Routes are hash-partitioned by source once and cached; each
    round shuffles only per-target partial sums.  Every round's inflows are
    written to `state_dir/round=N`, which keeps plans one round deep and is
    the restart point: a rerun with the same folder resumes from the last
    complete round.
    """
    urls = nodes.select("url").distinct()
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    linked = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
              .join(out_deg, "src")
              .select("src", "dst", ((1.0 - teleport) * F.col("mult") / F.col("deg")).alias("w")))
    flags = (urls.join(out_deg.select(F.col("src").alias("url"), F.lit(True).alias("has")), "url", "left")
             .select(F.col("url").alias("src"), F.col("has").isNotNull().alias("has_links")))
    sink = F.lit(None).cast("string")
    # Every page keeps a row (weight 0 to itself) and sends its teleport
    # share, plus its linked share when it has no links, to the sink.
    to_self = flags.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("w"))
    to_sink = flags.select("src", sink.alias("dst"),
                           F.when(F.col("has_links"), F.lit(teleport)).otherwise(F.lit(1.0)).alias("w"))
    n = flags.count()
    n_routes = edges.count() + 2 * n
    parts = max(1, -(-n_routes // ROWS_PER_PARTITION))
    routes = linked.unionByName(to_self).unionByName(to_sink).repartition(parts, "src").persist()

    def sink_of(state: DataFrame) -> float:
        row = state.where(F.col("url").isNull()).select("inflow").first()
        return row["inflow"] if row else 0.0

    def ranks(state: DataFrame, sink: float) -> DataFrame:
        return state.where(F.col("url").isNotNull()).select("url", (F.col("inflow") + F.lit(sink / n)).alias("rank"))

    start = _latest_round(spark, state_dir)
    if start > 0:
        state = spark.read.parquet(f"{state_dir}/round={start}")
        sink = sink_of(state)
    else:
        state = urls.select("url", F.lit(1.0 / n).alias("inflow"))
        sink = 0.0
    written = []
    for r in range(start + 1, rounds + 1):
        current = ranks(state, sink).select(F.col("url").alias("src"), "rank").repartition(parts, "src")
        nxt = (routes.join(current, "src").groupBy("dst")
               .agg(F.sum(F.col("w") * F.col("rank")).alias("inflow"))
               .select(F.col("dst").alias("url"), "inflow"))
        # The sink's total is observed while the round is written, so a round
        # costs one Spark job.
        seen = Observation(f"pagerank-round-{r}")
        nxt = nxt.observe(seen, F.sum(F.when(F.col("url").isNull(), F.col("inflow"))).alias("sink"))
        path = f"{state_dir}/round={r}"
        nxt.write.mode("overwrite").parquet(path)
        sink = seen.get.get("sink") or 0.0
        written.append(path)
        if len(written) > 2:
            _remove(spark, written.pop(0))
        state = spark.read.parquet(path)
    routes.unpersist()
    return ranks(state, sink)


def link_distance(spark: SparkSession, pages: DataFrame, edges: DataFrame,
                  state_dir: str, max_hops: int | None = None) -> DataFrame:
    """(url, hops, dead_end, reachable): fewest clicks to the most-linked page.

    The target is the page with most incoming edges (ties by url).  Distances
    come from a reverse breadth-first search: each hop joins the frontier to
    the edges by target and removes pages already reached.
    """
    urls = pages.select("url").distinct()
    target_row = (edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.desc("n"), F.asc("dst")).limit(1).collect())
    links = edges.select("src", "dst").distinct().persist()
    if target_row:
        target = target_row[0]["dst"]
        reached = spark.createDataFrame([(target, 0)], "url string, hops int")
        frontier = reached
        hop = 0
        while max_hops is None or hop < max_hops:
            hop += 1
            nxt = (links.join(frontier.select(F.col("url").alias("dst")), "dst")
                   .select(F.col("src").alias("url")).distinct()
                   .join(reached.select("url"), "url", "left_anti")
                   .select("url", F.lit(hop).cast("int").alias("hops")))
            path = f"{state_dir}/hop={hop}"
            seen = Observation(f"link-distance-hop-{hop}")
            nxt.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
            frontier = spark.read.parquet(path)
            if not seen.get.get("n"):
                break
            reached = reached.unionByName(frontier)
            if hop % 5 == 0:
                cut = f"{state_dir}/reached={hop}"
                reached.write.mode("overwrite").parquet(cut)
                reached = spark.read.parquet(cut)
    else:
        reached = spark.createDataFrame([], "url string, hops int")
    sources = links.select(F.col("src").alias("url")).distinct().withColumn("has_out", F.lit(True))
    result = (urls.join(reached, "url", "left").join(sources, "url", "left")
              .select("url", F.col("hops").cast("int").alias("hops"),
                      F.col("has_out").isNull().alias("dead_end"),
                      F.col("hops").isNotNull().alias("reachable")))
    return result
