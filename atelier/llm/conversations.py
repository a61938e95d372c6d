"""Repair of conversations whose turns were lost, doubled, cut off or given to the wrong speaker.

A whole conversation is an optional system turn and then pairs of a user's and an
assistant's turn.  Each turn is kept, given to another speaker or deleted, and
empty turns may be inserted.  The cheapest repair is a shortest path over nodes
(turn, who spoke last), whose costs are found from the end.

Among equally cheap repairs the one whose edits spell the least word is taken.
Nodes are ranked by their least words of 1, 2, 4... letters: the rank of a word
is that of its halves, and a pointer to where the first half ends is doubled
likewise.  Ranks choose each node's edit, and doubled pointers give every step of
the path at once.

Long conversations are worked on in segments of bounded size.  A segment first
gives its costs from every state to every state.  Combined from the last to the
first, they tell each segment what its ends are worth.  The states in which the
least path enters then follow from first to last.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from atelier.llm.lines import BLANKS
from atelier.session import ship_package, work_dir

RETELL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Who spoke last: nobody yet, the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The one state that a written turn leads to from each state, and its speaker.
WRITTEN = np.array([USER, USER, ASSISTANT, USER])
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}
#: What is missing at the end of a conversation costs this much.
CLOSING = np.array([0, 2 * INSERT, INSERT, 0])
NEVER = 1 << 40
EDITS = "DIKR"
#: Initials that may follow each other.
LEGAL = {"su", "ua", "au"}
#: Rows of a segment at most, as a power of two.
SEGMENT_BITS = 16


def _turn_costs(roles: str, faults: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keep, kept, retell): what keeping a turn costs in every state, the state it leads to, and what another speaker costs."""
    role = np.array([{"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(r, START) for r in roles])
    extra = np.array([{"b": NEVER, "d": NEVER, "t": CUT_OFF}.get(f, 0) for f in faults])
    fits = np.zeros((4, 4), dtype=bool)
    fits[START, SYSTEM] = True
    fits[np.arange(4), WRITTEN] = True
    return np.where(fits[:, role].T, extra[:, None], NEVER), role, extra + RETELL


def node_costs(roles: str, faults: str, end: np.ndarray) -> np.ndarray:
    """The least cost from every node (turn, state) of a segment; its last row is `end`, the worth of the segment's ends.

    `roles` holds the turns' initials; `faults` holds b for blank, d for duplicate and t for truncated turns.
    """
    keep, kept, retell = (x.tolist() for x in _turn_costs(roles, faults))
    costs = [end.tolist()]
    for own, state, told in zip(reversed(keep), reversed(kept), reversed(retell), strict=True):
        after = costs[-1]
        start, system, user, assistant = (
            min(DELETE + after[q], own[q] + after[state], told + after[to]) for q, to in enumerate(WRITTEN.tolist()))
        user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
        costs.append([min(start, INSERT + user), min(system, INSERT + user), user, assistant])
    return np.minimum(np.array(costs[::-1]), NEVER)


def _doubled(pointers: np.ndarray) -> list[np.ndarray]:
    """The pointers over 1, 2, 4... steps, until all have come to rest."""
    found = [pointers]
    while not np.array_equal(further := found[-1][found[-1]], found[-1]):
        found.append(further)
    return found


def _chosen(node: np.ndarray, edit: np.ndarray, to: np.ndarray, rank: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """(edit, target) of each node's least arc by edit and then by the target's rank; nodes without arcs lead to themselves."""
    order = np.lexsort((rank[to], edit, node))
    first = order[np.unique(node[order], return_index=True)[1]]
    letters, targets = np.full(nodes, -1), np.arange(nodes)
    letters[node[first]], targets[node[first]] = edit[first], to[first]
    return letters, targets


def least_edits(roles: str, faults: str, end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The edit that the least word of every node starts with, and where it leads after 1, 2, 4... edits.

    Nodes are numbered 4 * turn + state; edits are places in EDITS, and -1 behind the last turn.
    """
    costs, turns = node_costs(roles, faults, end), len(roles)
    keep, kept, retell = _turn_costs(roles, faults)
    here, after = costs[:-1], costs[1:]
    ways = np.stack([DELETE + after, INSERT + here[:, WRITTEN], keep + after[np.arange(turns), kept][:, None], retell[:, None] + after[:, WRITTEN]])
    turn, state = np.arange(turns)[:, None], np.arange(4)[None, :]
    leads = np.stack(np.broadcast_arrays(4 * turn + 4 + state, 4 * turn + WRITTEN[state], 4 * turn + 4 + kept[:, None], 4 * turn + 4 + WRITTEN[state]))
    edit, i, q = np.nonzero((ways == here) & (here < NEVER))  # the arcs of optimal paths
    node, to, nodes = 4 * i + q, leads[edit, i, q], 4 * turns + 4
    letters, targets = _chosen(node, edit, to, np.zeros(nodes, dtype=np.int64), nodes)
    rank = letters + 1
    for pointers in _doubled(targets):
        rank = np.unique(rank * (rank.max() + 1) + rank[pointers], return_inverse=True)[1]
    letters, targets = _chosen(node, edit, to, rank, nodes)
    return letters, _doubled(targets)


def path_edits(roles: str, faults: str, end: np.ndarray, state: int, last: bool) -> list[tuple[int, str, str | None]]:
    """(turn, edit, speaker) along the least path of a segment entered in `state`.

    The speaker is that of a written turn; `last` adds what the conversation's end lacks.
    """
    letters, doubled = least_edits(roles, faults, end)
    steps = np.arange((1 << len(doubled) - 1) + 1)
    nodes = np.full(len(steps), state)
    for k, pointers in enumerate(doubled):
        odd = steps >> k & 1 == 1
        nodes[odd] = pointers[nodes[odd]]
    path = nodes[letters[nodes] >= 0]
    edits = [(int(n) // 4, EDITS[e], SPEAKERS[int(to) % 4] if EDITS[e] in "IR" else None)
             for n, e, to in zip(path, letters[path], doubled[0][path], strict=True)]
    leave = int(nodes[-1]) % 4
    while last and leave in (SYSTEM, USER):
        leave = int(WRITTEN[leave])
        edits.append((len(roles), "I", SPEAKERS[leave]))
    return edits


_EDIT = StructType().add("turn", IntegerType()).add("edit", StringType()).add("role", StringType())


@F.pandas_udf(ArrayType(LongType()))
def _transfer(roles: pd.Series, faults: pd.Series) -> pd.Series:
    """The costs from every state before a segment to every state behind it, by target."""
    ends = np.where(np.eye(4, dtype=bool), 0, NEVER)
    return pd.Series([np.concatenate([node_costs(r, f, end)[0] for end in ends]) for r, f in zip(roles, faults, strict=True)])


@F.pandas_udf(StructType().add("ends", ArrayType(LongType())).add("leave", ArrayType(IntegerType())).add("cost", LongType()))
def _outlook(roles: pd.Series, faults: pd.Series, later: pd.Series) -> pd.DataFrame:
    """What a segment's ends are worth given the costs of all later ones, the state it is left in by state of entry, and the cost from the start."""
    rows = []
    for r, f, transfers in zip(roles, faults, later, strict=True):
        end = CLOSING
        for costs in reversed(list(transfers)):
            end = (np.array(costs).reshape(4, 4) + end[:, None]).min(axis=0)
        rows.append((end, least_edits(r, f, end)[1][-1][:4] % 4, int(node_costs(r, f, end)[0, START])))
    return pd.DataFrame(rows, columns=["ends", "leave", "cost"])


@F.pandas_udf(StructType().add("edits", ArrayType(_EDIT)).add("illegal", LongType()))
def _repair(roles: pd.Series, faults: pd.Series, ends: pd.Series, state: pd.Series, last: pd.Series, before: pd.Series) -> pd.DataFrame:
    rows = []
    for r, f, end, entered, final, previous in zip(roles, faults, ends, state, last, before, strict=True):
        edits = [dict(zip(("turn", "edit", "role"), e, strict=True)) for e in path_edits(r, f, np.array(end), entered, final)]
        spoken = (previous or "") + r
        rows.append((edits, sum(a + b not in LEGAL for a, b in zip(spoken, spoken[1:]))))
    return pd.DataFrame(rows, columns=["edits", "illegal"])


def _in_order(order: str, value: str) -> Column:
    """The letters `value` of a group, joined in `order`."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda x: x[value]), "")


class Repair(NamedTuple):
    """`report` has a row per conversation, `turns` the repaired turns: conv_id, segment and step (their order), role, text."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of conversations and repair them with the cheapest edits.

    Reads conv_id, turn, role and text.  Turns are taken in order of `turn`,
    nulls first, then of role and text.  A turn's first fault counts: blank,
    duplicate (role and text were said before) or truncated (no sentence end).
    The report counts the faults, missing turn numbers (gaps) and neighbours
    that may not follow each other (illegal), with the edits' cost and letters
    (audit): Keep, Retell by another speaker, Delete, Insert.

    A null text is empty and a null role is nobody's; rows without conv_id are
    one conversation.  An empty table gives empty results.
    """
    spark, folder = turns.sparkSession, work_dir(turns.sparkSession, "conversations")
    ship_package(spark)
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said.repartitionByRange("conv_id", F.col("turn").asc_nulls_first()).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text") \
        .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/turns")
    said = spark.read.parquet(f"{folder}/turns")

    again = said.groupBy("conv_id", "role", "text").agg(F.min("place").alias("_first"), F.count("*").alias("_times")).where("_times > 1") \
        .select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("text").alias("_text"), "_first")
    visible, initial = F.btrim("text", F.lit(BLANKS)), F.substring("role", 1, 1)
    fault = F.when(visible == "", "b").when(F.col("place") > F.col("_first"), "d").when(~F.right(visible, F.lit(1)).isin(*".!?"), "t").otherwise(".")
    judged = said.join(again, said.conv_id.eqNullSafe(again._conv) & (said.role == again._role) & (said.text == again._text), "left").select(
        "conv_id", "turn", "place", F.when(initial.isin(*"sua"), initial).otherwise("-").alias("initial"), fault.alias("fault"))
    judged.write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")

    segments = judged.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(
        F.min("place").alias("start"), _in_order("place", "initial").alias("roles"), _in_order("place", "fault").alias("faults"))
    order = Window.partitionBy("conv_id").orderBy("segment")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    entered = F.aggregate("left", F.lit(START), lambda state, leave: F.get(leave, state))
    segments.withColumn("transfer", _transfer("roles", "faults")).withColumn("later", F.collect_list("transfer").over(later)) \
        .withColumn("x", _outlook("roles", "faults", "later")).select("conv_id", "segment", "start", "roles", "faults", F.size("later").alias("after"), "x.*") \
        .withColumn("left", F.collect_list("leave").over(earlier)).withColumn("before", F.lag(F.right("roles", F.lit(1))).over(order)) \
        .withColumn("x", _repair("roles", "faults", "ends", entered, F.col("after") == 0, "before")) \
        .select("conv_id", "segment", "start", F.when(F.size("left") == 0, F.col("cost")).alias("cost"), "x.*").write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")

    audits = segments.withColumn("letters", F.array_join(F.transform("edits", lambda e: e["edit"]), "")).groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), _in_order("segment", "letters").alias("audit")).withColumnRenamed("conv_id", "_conv")
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(name) for name, f in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))))
    report = counts.join(audits, counts.conv_id.eqNullSafe(audits._conv)).drop("_conv")

    steps = segments.select("conv_id", "segment", "start", F.posexplode("edits").alias("step", "e"))
    told = steps.where("e.edit in ('K', 'R')").withColumn("place", F.col("start") + F.col("e.turn")).join(said.select("place", "role", "text"), "place") \
        .select("conv_id", "segment", "step", F.coalesce("e.role", "role").alias("role"), "text")
    added = steps.where("e.edit = 'I'").select("conv_id", "segment", "step", "e.role", F.lit("").alias("text"))
    return Repair(report, told.unionByName(added))
