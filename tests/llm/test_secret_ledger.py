"""Secrets are found as Python's re finds them, and no content is scanned twice.  All credentials here are made up."""

import re

from atelier.llm.secret_ledger import BASE_RULES, RULES, Rule, document_secrets, find_secrets, read_ledger
from atelier.session import work_dir

KEY = "AKIA" + "B7" * 8
TEXTS = [
    f"password = 'hunter2hunter2'\nkey {KEY}, again {KEY}", "é😀 token:abc", "API_KEY: ABCDEFGH.=12", "", None, "x" * 50 + "0af" * 20,
    "secret=" + "a1" * 40_000, "-----BEGIN RSA PRIVATE KEY-----", "see https://joe:swordfish@example.org/x", "passwd passwd=passwd=12345678",
    "deadbeef" * 3 + " " + "DEADBEEF" * 8, f"password = 'hunter2hunter2'\nkey {KEY}, again {KEY}",
]
EXPECTED = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32))


def expected(text):
    found = [(m.start(), place, m.end(), kind) for place, (kind, pattern, group, least) in enumerate(EXPECTED)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return sorted(found)


def rows(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, blob string")


def test_base_spans_equal_a_plain_search(spark):
    found = {r.doc_id: r for r in find_secrets(rows(spark), work_dir(spark, "ledger")).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in found[i].secrets if s.place < len(BASE_RULES)] == expected(text)
        assert found[i].blob == "x"
    assert [s.kind for s in found[7].secrets] == ["private_key"]
    assert [s.kind for s in found[8].secrets] == ["login_url"]


def test_only_unseen_pairs_of_blob_and_rule_are_scanned(spark):
    ledger = work_dir(spark, "ledger")
    find_secrets(rows(spark), ledger)
    first = read_ledger(spark, ledger).count()
    assert first == len({t or "" for t in TEXTS})
    find_secrets(rows(spark), ledger)
    assert read_ledger(spark, ledger).count() == first
    more = rows(spark).unionByName(spark.createDataFrame([(99, "token=12345678", "y")], "doc_id long, text string, blob string"))
    find_secrets(more, ledger)
    assert read_ledger(spark, ledger).count() == first + 1
    stricter = (Rule("assign", BASE_RULES[0].pattern, 12, 2, version=2), *RULES[1:])
    found = {r.doc_id: r.secrets for r in find_secrets(more, ledger, stricter).collect()}
    assert read_ledger(spark, ledger).where("array_contains(scanned, 'hex/1')").count() == first + 1
    assert found[99] == [] and [s.kind for s in found[0]] == ["assign", "access", "access"]


def test_an_empty_table_has_no_secrets(spark):
    assert find_secrets(rows(spark).limit(0), work_dir(spark, "ledger")).collect() == []


def test_query_returns_counts_and_digest(spark, tmp_path):
    rows(spark).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    assert (found[0].n_assign, found[0].n_access, found[0].n_hex) == (1, 2, 0)
    assert found[0].spans == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in expected(TEXTS[0]))
    assert found[3].base_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
