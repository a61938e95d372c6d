"""Page extraction, link resolution, titles and ranking on small pages built here.

All pages below are made up for the tests."""

import pytest
from atelier.operators import search as S
from atelier.operators import web as W
from atelier.session import work_dir

PAGE = """<!DOCTYPE html><html><head><title>Sample page</title><style>p {}</style>
<script>var s = "</p>";</script></head><body><header>Menu</header><noscript>no js</noscript>
<div id="content"><h1>Heading</h1><!-- a comment -->
<p>First <a href="/wiki/Alpha_One">alpha</a> and <a href="/wiki/Beta#part">beta</a>.</p>
<p><span><a href="/wiki/Alpha_One">again</a> <a href="/wiki/Special:Random">special</a>
<a href="/wiki/Caf%C3%A9+bar">cafe</a> <a href="/wiki/Red?redlink=1">red</a></span></p>
<div><a href="/wiki/Not_in_paragraph">no</a></div>
<table><tr><td><span>Title:</span></td><td><div class="disp_elm_text">the title</div>
<div class="disp_elm_text extra">skip</div></td></tr></table></div></body></html>"""


def test_resolve_local_links(spark):
    content = ('<a href="/x1"></a><a href="../x2"></a><a href="./x3"></a>'
               '<a href="https://o/x"></a><a href="#top"></a><a href="yy#frag"></a><a href="z"></a>')
    df = spark.createDataFrame([("https://h/a/b/c", content)], "url string, content string")
    links = [r["link"] for r in W.resolve_local_links(df).orderBy("pos").collect()]
    assert links == ["https://h/x1", "https://h/a/x2", "https://h/a/b/x3", "https://h/a/b/yy"]


@pytest.mark.parametrize("url,title", [
    ("https://h/wiki/Caf%C3%A9_au_lait#History", "Café au lait"),
    ("https://h/wiki/A+B_100%", "A+B 100%"),
    ("https://h/other/path", "/other/path"),
])
def test_decode_titles(spark, url, title):
    df = spark.createDataFrame([(url, None)], "url string, content string")
    assert W.decode_titles(df).first()["title"] == title


def test_index_terms_stem_once(spark):
    df = spark.createDataFrame([("u", "Matrices une classes (x) l'arbre")], "url string, text string")
    terms = [r["term"] for r in S.index_tokens(df).orderBy("pos").collect()]
    assert terms == ["matric", "un", "class", "x", "l", "arbr"]


def test_pagerank_one_round_and_mass(spark):
    nodes = spark.createDataFrame([("A",), ("B",), ("C",)], "url string")
    edges = spark.createDataFrame([("A", "B"), ("A", "C"), ("B", "C")], "src string, dst string")
    one = {r["url"]: r["rank"] for r in S.pagerank(spark, nodes, edges, work_dir(spark, "pr") + "/s", rounds=1).collect()}
    assert one == pytest.approx({"A": 0.144444, "B": 0.286111, "C": 0.569444}, abs=1e-6)
    many = S.pagerank(spark, nodes, edges, work_dir(spark, "pr") + "/s", rounds=50).collect()
    assert sum(r["rank"] for r in many) == pytest.approx(1.0, abs=1e-9)


def test_pagerank_resumes_from_last_round(spark):
    nodes = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "url string")
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "A"), ("C", "A"), ("D", "A")],
                                  "src string, dst string")
    state = work_dir(spark, "pr") + "/s"
    S.pagerank(spark, nodes, edges, state, rounds=3).collect()
    resumed = {r["url"]: r["rank"] for r in S.pagerank(spark, nodes, edges, state, rounds=8).collect()}
    fresh = {r["url"]: r["rank"] for r in S.pagerank(spark, nodes, edges, work_dir(spark, "pr") + "/s", rounds=8).collect()}
    assert resumed == pytest.approx(fresh, abs=1e-12)


def test_search_ranks_by_summed_tfidf(spark):
    pages = spark.createDataFrame([
        ("u1", "<html><body><p>apple apple pear</p></body></html>"),
        ("u2", "<html><body><p>pear plum</p></body></html>"),
        ("u3", "<html><body><p>plum</p></body></html>"),
        ("u4", None)], "url string, content string")
    index = S.search_index(pages)
    rows = S.search_tfidf(spark, index, "apples plum").collect()
    import math
    assert [r["url"] for r in rows] == ["u1", "u3", "u2"]
    assert rows[0]["score"] == pytest.approx(1.0 * math.log(4 / 1))
    assert rows[1]["score"] == pytest.approx(1.0 * math.log(4 / 2))
    assert S.search_tfidf(spark, index, "").count() == 0


def test_link_distance_flags(spark):
    pages = spark.createDataFrame([(u,) for u in "ABCDE"], "url string")
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("D", "C"), ("C", "C")], "src string, dst string")
    rows = {r["url"]: r for r in S.link_distance(spark, pages, edges, work_dir(spark, "ld")).collect()}
    assert rows["C"]["hops"] == 0 and rows["B"]["hops"] == 1 and rows["A"]["hops"] == 2
    assert rows["E"]["hops"] is None and rows["E"]["dead_end"] and not rows["E"]["reachable"]


def test_crawl_report_counts_blank_pages(spark):
    pages = spark.createDataFrame([("a", None), ("b", " \n\t"), ("c", "<p>x</p>"), ("c", "<p>x</p>")],
                                  "url string, content string")
    responses = spark.createDataFrame([("a", "a"), ("b", "c"), ("d", None)], "query_url string, resp_url string")
    row = W.crawl_report(pages, responses).first()
    assert tuple(row) == (4, 2, 3, 1)
