"""Repairs conversations whose turns are blank, doubled, cut short or out of order.

A whole conversation reads: perhaps a system turn, then user and assistant in turns, the
assistant last; or it is empty.  The cheapest edits that lead there are found for all
conversations together:

* Each turn becomes one letter for its role and fault, so a conversation becomes a word,
  its signature.  Conversations of one signature need the same edits; it is solved once.
* Signatures are sorted by their ends.  Those with a common ending then follow each other
  and share the nodes of an automaton that is built from the end.  A node holds, for each
  state of the grammar, the cost to go from there and the first step of the best edits;
  the next node holds the rest.  So an ending is solved once for all that share it.

Only the path of the current signature is in memory.  Turns are repaired as a stream of
sorted rows, so no task holds a conversation's texts; it holds a letter for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hitlens.session import checkpoint

SPACES = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # what edits, and cut turns that stay, cost

#: Where a conversation stands, and where a turn of each role leads.  It may end at START and ANSWERED.
START, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {START: {"s": SYSTEM, "u": ASKED}, SYSTEM: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
ROLES = {"u": "user", "a": "assistant"}


class Step(NamedTuple):
    """The best edits up to and including the next turn: ``inserts`` new turns, then ``edit``; it leads to ``state``."""

    inserts: int
    edit: str
    state: int


class Node(NamedTuple):
    """For each grammar state: the cost above the cheapest one, the rank of the best edits in ASCII order, and their first step."""

    costs: tuple[int, ...]
    ranks: tuple[int, ...]
    steps: tuple[Step, ...]


def _node(options: list[list[tuple[int, str, int, Step]]]) -> tuple[int, Node]:
    """The least cost over all states, and the node, from (cost, edits of the step, rank of what follows, step) for each state."""
    best = [min(found) for found in options]
    orders = [(edits, rank) for _, edits, rank, _ in best]
    ranked = {order: at for at, order in enumerate(sorted(set(orders)))}
    least = min(cost for cost, *_ in best)
    return least, Node(tuple(b[0] - least for b in best), tuple(ranked[o] for o in orders), tuple(b[3] for b in best))


def _after_inserts(state: int) -> Iterator[tuple[int, int]]:
    """(number of inserted turns, state after them); the third would only lead back to an earlier state."""
    for count in range(3):
        yield count, state
        state = NEXT[state].get("u", ANSWERED)


@lru_cache(None)
def last_node() -> tuple[int, Node]:
    """The node after the last turn: from each state, turns are inserted until the conversation may end."""
    return _node([[(INSERT * count, "I" * count, 0, Step(count, "", at)) for count, at in _after_inserts(state) if at in (START, ANSWERED)] for state in NEXT])


@lru_cache(1 << 16)
def node_before(letter: str, costs: tuple[int, ...], ranks: tuple[int, ...]) -> tuple[int, Node]:
    """The node before a turn, from the costs and ranks of the node after it.

    Letters are s, u, a, or x for other roles, in upper case if the turn is cut short, and d
    for turns that must go.
    """
    role, stays = letter.lower(), TRUNCATED if letter.isupper() else 0
    options = []
    for state in NEXT:
        found = []
        for count, at in _after_inserts(state):
            edits = [("D", DELETE, at)]
            if role != "d":
                edits += [("K", stays, NEXT[at][role])] if role in NEXT[at] else []
                edits += [("R", REROLE + stays, to) for new, to in NEXT[at].items() if new in ROLES and new != role]
            found += [(INSERT * count + cost + costs[to], "I" * count + edit, ranks[to], Step(count, edit, to)) for edit, cost, to in edits]
        options.append(found)
    return _node(options)


def best_edits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """(cost, edits) of each signature.  Signatures sorted by their reversed letters share the most nodes.

    Edits are K (keep), R (another role), D (delete) and I (insert); of the cheapest ones,
    those that come first in ASCII order.
    """
    path, costs, before = [last_node()[1]], [last_node()[0]], ""
    for signature in signatures:
        ending = signature[::-1]
        shared = 0
        while shared < min(len(ending), len(before)) and ending[shared] == before[shared]:
            shared += 1
        del path[shared + 1 :], costs[shared + 1 :]
        for letter in ending[shared:]:
            more, node = node_before(letter, path[-1].costs, path[-1].ranks)
            path.append(node)
            costs.append(costs[-1] + more)
        before, state, edits = ending, START, []
        for node in reversed(path):
            inserts, edit, state = node.steps[state]
            edits.append("I" * inserts + edit)
        yield costs[-1] + path[-1].costs[START], "".join(edits)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(best_edits(batch.column(0).to_pylist()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string())], ["signature", "cost", "audit"])


ORDER = ("turn", "role", "digest")


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns as (conv_id, turn, role, text, digest), to be sorted by ORDER; null roles and texts are one space."""
    filled = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(" ")).alias(column)
    return turns.select("conv_id", "turn", filled("role"), filled("text")).withColumn("digest", F.md5("text"))


def diagnose(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the signature that tells what to do.

    A turn's first fault counts: ``blank`` (no visible character), ``duplicate`` (role and
    text occurred before) or ``truncated`` (it doesn't end a sentence).  ``illegal`` counts
    neighbours whose roles can't follow each other, ``gaps`` the turn numbers that are
    missing between the first and the last one.
    """
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACES)), F.lit(1))
    initial = F.left("role", F.lit(1))
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    light = _ordered(turns).select("conv_id", *ORDER, initial.alias("initial"), last.alias("last")).withColumn("again", F.row_number().over(seen) > 1)
    ordered = Window.partitionBy("conv_id").orderBy(*ORDER, "again")
    before = lambda column: F.lag(column).over(ordered)
    placed = light.select(
        "conv_id", "turn", "initial", F.row_number().over(ordered).alias("place"), F.concat(before("initial"), "initial").alias("pair"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(before("turn"))).alias("new_turn"),
        F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("last").isin(*SENTENCE_ENDS), "truncated").alias("fault"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    letters = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    return placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(letters, lambda t: t.letter), "").alias("signature"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The rows of ``diagnose`` with the ``cost`` of the cheapest edits and the edits themselves, ``audit``."""
    found = checkpoint(diagnose(turns))
    ending = F.reverse("signature")
    solved = found.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending).mapInArrow(
        _solve, "signature string, cost bigint, audit string")
    return checkpoint(found.join(solved, "signature").drop("signature"))


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as (conv_id, place, role, text), places from 1 on; new turns have an empty text.

    ``plans`` has the ``audit`` of each conversation.  Within a partition the turns of a
    conversation follow each other in order.
    """
    edits = plans.select("conv_id", "audit")
    rows = edits.unionByName(_ordered(turns), allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "audit", "role", "text")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, left, place, role = None, iter(""), 0, ""
        for batch in chain(batches, [None]):
            out: list[tuple] = []

            def write(new_role: str, text: str) -> None:
                nonlocal place, role
                place, role = place + 1, new_role
                out.append((conversation, place, role, text))

            def insert() -> str:
                """Writes the new turns that come next; returns the edit after them, if any."""
                for step in left:
                    if step != "I":
                        return step
                    write(other(role), "")
                return ""

            for key, audit, old_role, text in zip(*(column.to_pylist() for column in batch.columns)) if batch else ():
                if audit is not None:  # a conversation begins
                    insert()
                    conversation, left, place, role = key, iter(audit), 0, ""
                    continue
                step = insert()
                if step != "D":
                    write(old_role if step == "K" else other(role), text)
            if batch is None:
                insert()
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    key = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(key)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return rows.mapInArrow(edit, f"conv_id {key.simpleString()}, place bigint, role string, text string")


def other(role: str) -> str:
    """Who speaks after a turn of this role."""
    return "assistant" if role[:1] == "u" else "user"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, from rows of ``repair``."""
    key, digest = None, None
    for batch in batches:
        keys, digests = [], []
        for conversation, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 1:
                if digest:
                    keys.append(key)
                    digests.append(digest.hexdigest())
                key, digest = conversation, hashlib.sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        kind = batch.schema.field(0).type
        yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text for each ``conv_id`` of ``conversations``.

    Those without turns have no faults and an empty text.  Other columns and repeated ids
    of ``conversations`` are left out.
    """
    plans = plan_repairs(turns)
    repaired = repair(turns, plans)
    digests = repaired.mapInArrow(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    same = lambda table: F.col("id").eqNullSafe(table["conv_id"])
    found = ids.join(plans, same(plans), "left").drop("conv_id").join(digests, same(digests), "left")
    count = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    return found.select(
        F.col("id").alias("conv_id"), *(count(column) for column in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
