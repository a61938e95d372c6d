"""Web page and embedding operators against brute force. All pages and vectors are made up for the tests."""

import base64
import hashlib
import itertools

import numpy as np
from pyspark.sql import functions as F

from atelier.llm import main_text, near_vectors, neighbours, warc
from atelier.session import work_dir

VECTORS = "vec_id long, embedding array<float>, label int"


def test_names_of_wrappers_do_not_lose_an_article():
    words = " ".join(["word"] * 60)
    for page in (f'<article class="post share-enabled"><p>{words}</p></article>', f'<div class="layout has-sidebar"><main><p>{words}</p></main></div>',
                 f'<div class="banner-page"><main><p>{words}</p></main></div><nav><a href="/">Home</a></nav>',
                 f'<article><p>{words}</p></article><section id="comments"><article><p>{words}</p></article></section>'):
        assert main_text.main_text(page) == words


def test_short_pages_without_an_article_keep_their_text():
    assert main_text.main_text("<p>Hello world.</p>") == "Hello world."
    assert main_text.main_text('<ul><li>one</li><li>two</li></ul><ul class="menu"><li><a href="/">Home</a></li></ul>') == "one\n\ntwo"


def test_main_text():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header><nav><a href="/">Home</a></nav>
      <div class="cookie-notice">We use cookies and many other things on this site every day.</div>
      <article><header><h1>Head &amp; tail</h1></header><p>First <b>bold</b>
      line<br>goes on.<p>Second &eacute;.<div class="ad">Buy now</div><p>Third</p><section id="comments"><p>Nice text!</p></section></article>
      <aside>Other</aside><form><p>Your name</p></form><footer>Contact</footer><p"""
    assert main_text.main_text(page) == "Head & tail\n\nFirst bold line goes on.\n\nSecond é.\n\nThird"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p>") == ""
    plain = "<ul><li><a href=x>One</a><li><a href=y>Two</a></ul><p>" + "word " * 40 + "</p>"
    assert main_text.main_text(plain) == ("word " * 40).strip()


def test_minimum_cut_is_the_cheapest_labelling():
    draw = np.random.default_rng(1)
    for _ in range(100):
        count = int(draw.integers(1, 9))
        costs = [tuple(map(float, draw.integers(0, 6, 2))) for _ in range(count)]
        edges = {(a, b): float(draw.integers(1, 4)) for a, b in itertools.combinations(range(count), 2) if draw.random() < 0.4}
        price = lambda labels: sum(c[0] if x else c[1] for c, x in zip(costs, labels)) + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])
        assert price(main_text.minimum_cut(costs, edges)) == min(map(price, itertools.product([False, True], repeat=count)))


def test_archive_round_trip(spark):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c/\r\nX: y", None), (4, "http://d/", "a\r\n\r\nb"), (None, "http://e/", "a\r\n\r\nb")]
    folder = work_dir(spark, "test-archive")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    for key, _, html in pages[:4]:
        assert (got[key].payload_bytes, got[key].payload_digest) == (len((html or "").encode()), digest(html))
    assert [(got[k].record_type, got[k].refers_to, got[k].html) for k in (1, 2, 3, 4, None)] == [
        ("revisit", 2, None), ("response", None, "<p>é</p>"), ("response", None, ""), ("response", None, "a\r\n\r\nb"), ("revisit", 4, None)]
    assert [r.page_id for r in warc.read_records(index.where("page_id = 4"), folder).collect()] == [4]


def vector_rows():
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 24))
    close = [c + 0.12 * draw.standard_normal(24) for c in centres for _ in range(20)]
    plain = [*close, *draw.standard_normal((2500, 24)), *[centres[0]] * 30]
    rows = [(i, [float(np.float32(x)) for x in v], i % 7 and 1) for i, v in enumerate(plain)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24, [1.0, 2.0]]
    return rows, [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(6000, rows[0][1], None)]


def test_near_vectors_equal_brute_force(spark):
    rows, odd = vector_rows()
    matrix, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    norm = np.linalg.norm(matrix, axis=1)
    near = (matrix @ matrix.T / norm / norm[:, None] >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root, before = np.arange(len(rows)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, np.nonzero(near)[0], before[np.nonzero(near)[1]])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, VECTORS)).collect()}
    assert near.sum() > 500
    assert [got[i] for i in range(len(rows))] == [(n, c, i == c) for i, (n, c) in enumerate(zip(near.sum(axis=1), root))]
    assert all(got[i] == (0, i, True) for i, _, _ in odd)


def test_neighbours_find_nine_in_ten_over_several_shards(spark):
    rows, odd = vector_rows()
    frame = spark.createDataFrame(rows + odd[:-1], VECTORS)
    index = neighbours.build_index(frame, work_dir(spark, "test-neighbours"))
    assert index.where("length = 24").count() == 2
    found = neighbours.search_index(index, frame.where(F.col("vec_id") % 40 == 0)).collect()
    matrix, hits, wanted = np.array([r[1] for r in rows]), 0, 0
    for query in range(0, len(rows), 40):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        far = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], far[[r.vec_id for r in own]], rtol=0, atol=1e-12)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(len(far)), far))[:10].tolist()))
        wanted += 10
    assert hits >= 0.9 * wanted
