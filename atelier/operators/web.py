"""Operators over a stored crawl: page text, links, labelled fields, crawl counts.

The HTML passes run as Arrow-batched pandas UDFs over the page column, one
page at a time inside each batch; everything else (splitting, resolving,
filtering, de-duplication) is built-in Spark expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from atelier.functions import html as H
from atelier.functions.text import wiki_title

# Deny lists of the crawler: exact values, prefixes and substrings, and the
# substring every followed link must contain.
DENY_EXACT = ["#", "/", ""]
DENY_PREFIXES = ["mailto:", "javascript:", "#"]
DENY_SUBSTRINGS = [".css", "redlink=1", "Special:"]
REQUIRED_SUBSTRING = "/wiki/"

# Field markers of record pages and the class of the divs holding their values.
RECORD_MARKERS = ["Inventors:", "Title:", "Application Number:"]
RECORD_VALUE_CLASS = "disp_elm_text"


@pandas_udf(StringType())
def _visible_text_udf(content: pd.Series) -> pd.Series:
    return content.map(lambda c: H.visible_text(c if isinstance(c, str) else None))


@pandas_udf(ArrayType(StructType([StructField("href", StringType()), StructField("anchor", StringType())])))
def _anchors_udf(content: pd.Series) -> pd.Series:
    return content.map(lambda c: [{"href": h, "anchor": a}
                                  for h, a in H.anchors(c if isinstance(c, str) else None)])


@pandas_udf(StructType([StructField("title", StringType()), StructField("hrefs", ArrayType(StringType()))]))
def _article_udf(content: pd.Series) -> pd.DataFrame:
    rows = [H.article_hrefs(c if isinstance(c, str) else None) for c in content]
    return pd.DataFrame({"title": [r[0] for r in rows], "hrefs": [r[1] for r in rows]})


def _labelled_udf(markers: list[str], css_class: str):
    @pandas_udf(ArrayType(StructType([StructField("marker", StringType()), StructField("pos", IntegerType()), StructField("value", StringType())])))
    def fields(content: pd.Series) -> pd.Series:
        return content.map(lambda c: [{"marker": m, "pos": p, "value": v} for m, p, v in
                                      H.labelled_fields(c if isinstance(c, str) else None,
                                                        markers, css_class)])
    return fields


def canonical_pages(webpages: DataFrame) -> DataFrame:
    """One row per distinct url; a re-crawled URL keeps its greatest content
    (NULL content counts as empty)."""
    return (webpages.groupBy("url")
            .agg(F.max(F.coalesce(F.col("content"), F.lit(""))).alias("content")))


def extract_page_text(webpages: DataFrame) -> DataFrame:
    """(url, text): visible text of every stored row; NULL or empty content gives ''."""
    return webpages.select("url", F.coalesce(_visible_text_udf("content"), F.lit("")).alias("text"))


def extract_links(webpages: DataFrame) -> DataFrame:
    """(url, pos, href, anchor): every anchor with an href, in document order."""
    return (webpages.select("url", F.posexplode(_anchors_udf("content")).alias("pos", "a"))
            .select("url", F.col("pos").cast("int").alias("pos"),
                    F.col("a.href").alias("href"), F.col("a.anchor").alias("anchor")))


def link_passes(href, exact=DENY_EXACT, prefixes=DENY_PREFIXES,
                substrings=DENY_SUBSTRINGS, required=REQUIRED_SUBSTRING):
    cond = ~href.isin(*exact) if exact else F.lit(True)
    for p in prefixes:
        cond = cond & ~href.startswith(p)
    for s in substrings:
        cond = cond & ~href.contains(s)
    if required:
        cond = cond & href.contains(required)
    return cond & href.isNotNull()


def filter_links(links: DataFrame, exact=DENY_EXACT, prefixes=DENY_PREFIXES,
                 substrings=DENY_SUBSTRINGS, required=REQUIRED_SUBSTRING) -> DataFrame:
    """Distinct hrefs that match no deny rule and contain the required substring."""
    return (links.where(link_passes(F.col("href"), exact, prefixes, substrings, required))
            .select("href").distinct())


def expand_frontier(webpages: DataFrame, limit: int = 10) -> DataFrame:
    """One crawl step: the `limit` smallest URLs as seeds, their filtered links."""
    seeds = webpages.select("url").distinct().orderBy("url").limit(limit)
    seed_pages = webpages.join(F.broadcast(seeds), "url", "left_semi")
    links = extract_links(seed_pages)
    return (links.where(link_passes(F.col("href"))).select("url", "href").distinct())


def resolve_local_links(webpages: DataFrame) -> DataFrame:
    """(url, pos, link): local hrefs resolved against the page's own URL.

    Matches href=" followed by the longest run without '"' or '#'; drops
    matches under 2 characters and absolute http, https or ftp links.  A link
    starting with '/' is appended to scheme and host; otherwise each leading
    '../' removes one segment of the page's directory, a leading './' is
    dropped, and the rest is appended to the directory.
    """
    raw = webpages.select(
        "url", F.posexplode(F.regexp_extract_all(F.coalesce(F.col("content"), F.lit("")),
                                                 F.lit('href="([^"#]*)'), 1)).alias("pos", "href"))
    kept = raw.where((F.length("href") >= 2) & ~F.col("href").rlike("^(https?|ftp)://"))
    base = F.regexp_extract("url", "^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)", 1)
    path = F.substring(F.col("url"), F.length(base) + 1, 1 << 30)
    dir_path = F.regexp_replace(path, "[^/]*$", "")
    segments = F.filter(F.split(dir_path, "/"), lambda s: F.length(s) > 0)
    ups = F.length(F.regexp_extract("href", "^((\\.\\./)*)", 1)) / 3
    keep_n = F.greatest(F.size(segments) - ups.cast("int"), F.lit(0))
    kept_segs = F.slice(segments, 1, keep_n)
    new_dir = F.concat(base, F.lit("/"), F.array_join(kept_segs, "/"),
                       F.when(keep_n > 0, F.lit("/")).otherwise(F.lit("")))
    rest = F.regexp_replace(F.regexp_replace("href", "^(\\.\\./)*", ""), "^\\./", "")
    link = F.when(F.col("href").startswith("/"), F.concat(base, F.col("href"))) \
        .otherwise(F.concat(new_dir, rest))
    return kept.select("url", F.col("pos").cast("int").alias("pos"), link.alias("link"))


def crawl_report(webpages: DataFrame, responses: DataFrame) -> DataFrame:
    """Page, empty-page, response and no-redirect counts in one row."""
    pages = webpages.agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("content").isNull() | F.col("content").rlike(r"^\s*$")).alias("n_empty")).first()
    resp = responses.agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("query_url") == F.col("resp_url")).alias("n_no_redirect")).first()
    spark = webpages.sparkSession
    return spark.createDataFrame(
        [(pages["n_pages"], pages["n_empty"], resp["n_responses"], resp["n_no_redirect"])],
        "n_pages long, n_empty long, n_responses long, n_no_redirect long")


def decode_titles(webpages: DataFrame) -> DataFrame:
    """(url, title) per distinct url: readable title from the URL."""
    return webpages.select("url").distinct().select("url", wiki_title(F.col("url")).alias("title"))


def article_first_links(webpages: DataFrame, n: int = 10) -> DataFrame:
    """(url, title, links): first n distinct article titles linked from the
    paragraphs of each page's main content block."""
    pages = (webpages.groupBy("url")
             .agg(F.min(F.coalesce(F.col("content"), F.lit(""))).alias("content")))
    parsed = pages.select("url", _article_udf("content").alias("a"))
    hrefs = F.filter(F.col("a.hrefs"), lambda h: h.startswith("/wiki/") & ~h.contains(":")
                     & ~h.contains("redlink=1"))
    titles = F.transform(hrefs, lambda h: wiki_title(h))
    return parsed.select("url", F.col("a.title").alias("title"),
                         F.slice(F.array_distinct(titles), 1, n).alias("links"))


def record_fields(webpages: DataFrame, markers=RECORD_MARKERS,
                  css_class: str = RECORD_VALUE_CLASS) -> DataFrame:
    """(url, field, pos, value) for pages carrying every marker."""
    cond = F.lit(True)
    for m in markers:
        cond = cond & F.col("content").contains(m)
    pages = webpages.where(F.col("content").isNotNull() & cond)
    exploded = pages.select("url", F.explode(_labelled_udf(list(markers), css_class)("content")).alias("f"))
    return exploded.select("url", F.regexp_replace(F.col("f.marker"), ":$", "").alias("field"),
                           F.col("f.pos").alias("pos"), F.col("f.value").alias("value"))
