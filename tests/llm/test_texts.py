"""Text operators against brute force on small rows. All texts are made up for the tests."""

import random
import re

import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from atelier.llm import language, lines, mixing, near_text, personal_data, pieces
from atelier.llm.shingles import shingle_set

DOCS = "doc_id long, text string"


def words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(count)]


def near_rows():
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "ONE  two"), (5, "É one"), (6, "é one"), (None, "one two")]
    base, shared = words(0, 120), words(1, 60)
    for i in range(40):  # near copies, from almost equal to clearly different
        draw, text = random.Random(i), list(base)
        for at in draw.sample(range(120), i % 9):
            text[at] = f"edit{i}x{at}"
        rows.append((100 + i, " ".join(text)))
    rows += [(200 + i, " ".join(shared + words(300 + i, 10 + 5 * i))) for i in range(30)]  # one passage, else unlike
    return [*rows, (150, " ".join(base)), (150, " ".join(base))]


def test_near_duplicates_equal_brute_force(spark):
    rows = near_rows()
    sets = [set(shingle_set(text).tolist()) for _, text in rows]
    known = [i for i, (key, _) in enumerate(rows) if key is not None]
    root = {i: rows[i][0] for i in known}
    changed = True
    while changed:
        changed = False
        for a in known:
            for b in known:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    frame = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("clash"))
    got = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_text.near_duplicates(frame).collect() if r.doc_id is not None)
    assert got == sorted((rows[i][0], len(sets[i]), root[i], rows[i][0] == root[i]) for i in known)
    assert near_text.near_duplicates(frame.limit(0)).count() == 0


def test_repeated_lines(spark):
    texts = [f"  Shared LINE\t\nown {i}\n\nÉtat\n" + ("état" if i < 9 else "x") for i in range(10)] + ["shared line", None, "", "a\r\n"]
    frame = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("n_lines", F.lit("clash"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(frame).collect()}
    assert got[0] == ("own 0\n\nétat", 5, 2)  # blank lines stay; É is not lower-cased
    assert got[9] == ("own 9\n\nx", 5, 2)
    assert got[10] == ("", 1, 1)
    assert got[11] == got[12] == ("", 1, 0)
    assert got[13] == ("a\r\n", 2, 0)
    assert lines.drop_repeated_lines(frame.limit(0)).count() == 0


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 100)], "source string, _size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # of 3300 words, a and null take twice their size; b and c share the other 2900 as 2 to 1
    assert got == pytest.approx({"a": 200.0, "b": 5800 / 3, "c": 2900 / 3, None: 200.0})


def test_equal_rows_are_taken_one_by_one(spark, tmp_path):
    spark.createDataFrame([(1, "a b c d e f g h i j", "one", None)] * 1000, "doc_id long, text string, source string, lang string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    rows = mixing.document_mix(spark, str(tmp_path)).collect()
    assert {r.target for r in rows} == {15_000.0} and abs(sum(r.taken for r in rows) - 15_000) <= 10


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(3)
    rows = [(i, " w" * draw.randint(0, 60), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)] + [(9999, None, "d")]
    frame = spark.createDataFrame(rows, DOCS + ", source string")
    mixed = mixing.mix_documents(frame)
    assert mixed.columns == frame.columns
    first, again = (sorted(r.doc_id for r in mixing.mix_documents(frame).collect()) for _ in range(2))
    assert first == again and max(map(first.count, set(first))) <= 2
    size = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    targets = {r.source: r.target for r in mixing.source_targets(frame.select("source", size.alias("_size"))).collect()}
    for row in mixed.groupBy("source").agg(F.sum(size).alias("taken")).collect():
        assert row.taken == pytest.approx(targets[row.source], abs=30)
    assert mixing.mix_documents(frame.limit(0)).count() == 0


def reference_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(s))) % 10 == 0
    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15))
    return sorted((m.start(), i, m.end(), kind) for i, (kind, rule, holds) in enumerate(rules, 1) for m in re.finditer(rule, text) if holds(m[0]))


def test_personal_data_rules_and_additions(spark):
    # Addresses and numbers are made up.
    texts = ["a@b.com_x@d.com@e.f", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4", "é😀 jo@ex.org, +1 (578) 555-6437 4111 1111 1111 1111", "", None,
             "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5", "a" * 20000 + "@b.c", "+++1 22 33 44 55 66 77"]
    texts += [f"call +1 555-{i:03}-4567 today" for i in range(100)] + [f"version 10-{i}-20-{i} of it" for i in range(100, 200)]
    texts += ["please call (555) 123-4567 today"]
    frame = spark.createDataFrame(list(enumerate(texts)), DOCS)
    # a number that runs into the next fails the rule for phones, and one without a plus sign has none
    further = {2: [("phone", 17, 41)], len(texts) - 1: [("phone", 12, 26)]}
    for row in personal_data.find_personal_data(frame).collect():
        assert [tuple(s)[:4] for s in row.spans if s.rule] == reference_spans(texts[row.doc_id] or "")
        added = [(s.kind, s.start, s.end) for s in row.spans if not s.rule]
        assert added == further.get(row.doc_id, [])


def test_language_of_held_out_texts(spark):
    draw = random.Random(5)
    stock = {"x": ["the", "thing", "with", "other"], "y": ["der", "schnee", "nicht", "über"], "z": ["los", "niños", "para", "cuando"]}
    rows = [(i, " ".join(draw.choices(stock[lang], k=30)).upper(), lang) for i, lang in enumerate("xyz" * 60)]
    known = spark.createDataFrame([*rows[:120], (900, None, "x"), (901, "text", None)], DOCS + ", lang string")
    filters = language.learn_languages(known)
    asked = spark.createDataFrame([*rows[120:], (990, None, None), (991, "12 !?", None), (992, "", None), (993, "日本", None)], known.schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(asked, filters).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows[120:])
    assert got[990] == got[991] == got[992] == ("und", 0.0)
    assert got[993] == ("x", 0.0)
    nothing = language.learn_languages(known.limit(0))
    assert {r.lang_pred for r in language.identify_language(asked, nothing).collect()} == {"und"}


def test_a_small_language_among_many_documents_is_learned(spark):
    rows = [(i, "the other thing with that", "x") for i in range(3000)] + [(5000 + i, "der schnee nicht über", "y") for i in range(3)]
    filters = language.learn_languages(spark.createDataFrame(rows, DOCS + ", lang string"), training_rows=100)
    assert language.identify(pd.Series(["nicht der schnee", "that other thing"]), filters)["lang_pred"].tolist() == ["y", "x"]
    assert language.training_shares({"x": 1000, "y": 10, "z": 95}, 200) == {"x": 0.095, "y": 1.0, "z": 1.0}


def test_corpus_keeps_texts_of_its_languages(spark):
    english = ["the weather of tomorrow and the rest of the week", "a computer on the table next to the window"]
    rows = [(i, english[i % 2], "en") for i in range(20)]
    rows += [(50, "明日の天気について話しますがこのコンピュータは古いので computer と書きます", None), (51, "Hi", None), (52, "12 !?", None), (53, None, None),
             (54, "the rest of the week next to the window", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCS + ", lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 51, 54]


def test_corpus_keeps_one_row_of_each_group(spark):
    one, other = (" ".join(words(seed, 60)) for seed in (7, 8))
    near = one + " end"
    rows = [(5, one), (5, one), (5, near), (5, other), (3, near), (None, other), (None, "alone " + one[::-1]), (None, "alone " + one[::-1])]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, near), (5, other), (None, "alone " + one[::-1])], key=str)


def test_pieces_equal_the_library_and_round_trip(spark):
    texts = ["", None, "  two  spaces ", "a\n b", "é😀 日本語 " * 50, " ", "x" * 3000, "a  b   c", " lead", "▁x y▁z"]
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    coded = pieces.encode_pieces(spark.createDataFrame(list(enumerate(texts)), DOCS), model)
    for row in coded.collect():
        assert row.piece_ids == library.encode(row.text or "")
        assert row.exact == ("▁" not in (row.text or ""))
    back = {r.doc_id: r.text for r in pieces.decode_pieces(coded.drop("text"), model).collect()}
    assert [back[i] for i in range(9)] == [text or "" for text in texts[:9]]


def test_the_pipeline_checks_its_pieces(spark):
    docs = spark.createDataFrame([(1, "a  plain text"), (2, "▁ is not a space"), (3, None)], DOCS)
    assert {r.doc_id: r.exact for r in corpus_pipeline.encoded(spark, docs, "").collect()} == {1: True, 2: False, 3: True}
