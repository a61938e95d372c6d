"""Import jobs over small files that the tests write."""

from atelier.plans import imports


def test_reviews_come_back_exactly(spark, tmp_path):
    texts = {"pos/17.txt": " Größe\r\n\n good\t", "pos/3.txt": "", "neg/4.txt": "pos\u2028x\n"}  # made-up reviews
    for name, text in {**texts, "other/1.txt": "no label"}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    found = {r.file: (r.label, r.text) for r in imports.ingest_review_corpus(spark, str(tmp_path)).collect()}
    assert found == {name: (int(name.startswith("pos")), text) for name, text in texts.items()}


def test_page_records(spark, tmp_path):
    (tmp_path / "a.txt").write_text("First\nOne sentence.\n  Two.\n\nEmpty page\n\nLast\nEnd.")
    (tmp_path / "b.txt").write_text("Alone\n")
    rows = imports.ingest_page_records(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [("Alone", ""), ("Empty page", ""), ("First", "One sentence. Two."), ("Last", "End.")]


def test_page_responses(spark, tmp_path):
    content = 'a "quote" \\ back\nslash é'
    page = spark.createDataFrame([("u1", content), ("u2", "")], "url string, c string").selectExpr(
        "url", "to_json(struct(struct(upper(url) as title, map('*', c) as text) as parse)) as response")
    page.union(spark.createDataFrame([("u3", '{"error": {"code": "missingtitle"}}')])).write.json(f"{tmp_path}/in")
    rows = sorted(map(tuple, imports.ingest_page_responses(spark, f"{tmp_path}/in").collect()))
    assert rows == [("u1", "U1", content), ("u2", "U2", ""), ("u3", None, None)]


def test_graph_attributes_follow_the_keys(spark, tmp_path):
    (tmp_path / "g.graphml").write_text("""<graphml><graph><node id="1"/><node id="2"></node>
      <edge source="1" target="2"><data key="x">7</data><data key="y">2018-08-06</data></edge>
      <edge target="1" source="2"><data key="y">2019-01-01</data></edge><edge source="1" target="1"></edge></graph>
      <key id="y" for="edge" attr.name="since" attr.type="string"/><key attr.type="int" id="x" for="edge" attr.name="nb_common"/></graphml>""")
    rows = imports.ingest_friend_graph(spark, str(tmp_path), f"{tmp_path}-out").collect()
    assert sorted((r.user_from, r.user_to, str(r.since), r.nb_common) for r in rows) == [
        (1, 1, "None", None), (1, 2, "2018-08-06", 7), (2, 1, "2019-01-01", None)]
    assert sorted(r.user_id for r in spark.read.parquet(f"{tmp_path}-out/users").collect()) == [1, 2]
