"""Repairs against a plain search over all edits.  All turns are made up for the tests."""

import random

import numpy as np
import pytest

from atelier.llm import conversations
from atelier.llm.conversations import CLOSING, node_costs, path_edits, repair_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, step string"


def cheapest(roles, faults):
    """(cost, edits, initials) of the best repair, by trying every edit at every turn."""
    best = [{"": (0, "", "")}]  # per turn done: last initial -> best way there
    def settle(ways):
        for _ in range(3):
            for last, (cost, edits, told) in list(ways.items()):
                offer(ways, cost + 2, edits + "I", told + NEXT[last])
        return ways
    def offer(ways, cost, edits, told):
        last = told[-1:]
        if last not in ways or (cost, edits) < ways[last][:2]:
            ways[last] = (cost, edits, told)
    for role, fault in zip(roles, faults, strict=True):
        after = {}
        for last, (cost, edits, told) in settle(best[-1]).items():
            offer(after, cost + 3, edits + "D", told)
            if fault not in "bd":
                extra = int(fault == "t")
                if role == NEXT[last] or (role == "s" and last == ""):
                    offer(after, cost + extra, edits + "K", told + role)
                offer(after, cost + 2 + extra, edits + "R", told + NEXT[last])
        best.append(after)
    ends = settle(best[-1])
    return min(way for last, way in ends.items() if last in ("", "a"))


@pytest.mark.parametrize("seed", range(300))
def test_least_repairs(seed):
    draw = random.Random(seed)
    n = draw.randrange(1, 12)
    roles, faults = "".join(draw.choices("sua-", (1, 4, 4, 1), k=n)), "".join(draw.choices("...tbd", k=n))
    cost, edits, told = cheapest(roles, faults)
    found = path_edits(roles, faults, CLOSING, 0, True)
    assert (int(node_costs(roles, faults, CLOSING)[0, 0]), "".join(e for _, e, _ in found)) == (cost, edits)
    assert "".join((who or roles[i])[0] for i, e, who in found if e != "D") == told


def faults_of(said):
    """Letters of the first fault of each (role, text)."""
    found = ""
    for i, (role, text) in enumerate(said):
        text_end = (text or "").strip(" \t\n\x0b\x0c\r")[-1:]
        found += "b" if not text_end else "d" if (role, text) in said[:i] else "." if text_end in ".!?" else "t"
    return found


@pytest.mark.parametrize("bits", [16, 1])
def test_reports_and_turns(spark, monkeypatch, bits):
    """Segments of two turns give the same as whole conversations."""
    monkeypatch.setattr(conversations, "SEGMENT_BITS", bits)
    draw = random.Random(3)
    texts = ["Yes.", "no", "é?\n", " ", None, "So!"]
    talks = {c: [(draw.choice([None, 1, 2, 3, 5, 9]), draw.choice(["user", "assistant", "system", None]), draw.choice(texts))
                 for _ in range(draw.randrange(1, 14))] for c in [*range(40), None]}
    rows = [(c, *said, "x") for c, talk in talks.items() for said in talk]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    report = {r.conv_id: r for r in repair.report.collect()}
    turns = {}
    for r in repair.turns.orderBy("segment", "step").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(report) == len(talks)
    for c, talk in talks.items():
        ordered = sorted(((t is not None, t or 0, role or "", text or "") for t, role, text in talk), key=lambda x: (*x[:2], x[2], x[3].encode()))
        said = [(role, text) for *_, role, text in ordered]
        roles, faults = "".join(role[:1] or "-" for role, _ in said), faults_of(said)
        cost, edits, told = cheapest(roles, faults)
        numbers = {t for t, *_ in talk if t is not None}
        row = report[c]
        assert (row.cost, row.audit) == (cost, edits)
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in "bdt")
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert "".join(role[:1] for role, _ in turns.get(c, [])) == told


def test_an_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.report.collect() == [] and repair.turns.collect() == []


def test_a_long_conversation_is_one_path():
    roles = "ua" * 50_000
    assert len(path_edits(roles, "." * len(roles), CLOSING, 0, True)) == len(roles)
    assert np.array_equal(node_costs(roles, "." * len(roles), CLOSING)[0], [0, 0, 2, 0])
