import hashlib
import heapq
import random
import re
from collections import defaultdict

from hitlens.llm.conversations import best_edits, plan_repairs, repair, repair_report

GOOD = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """(cost, edits, roles and texts) by trying all edits in order of cost, then of ASCII; turns are (initial, fault)."""
    queue, seen = [(0, "", "", 0)], set()
    while queue:
        cost, edits, roles, at = heapq.heappop(queue)
        if at == len(turns) and GOOD.fullmatch(roles):
            return cost, edits
        if (state := (at, roles[-1:])) in seen:
            continue
        seen.add(state)
        step = lambda more, edit, new, to: heapq.heappush(queue, (cost + more, edits + edit, roles + new, to)) if GOOD.fullmatch(roles + new) or GOOD.fullmatch(roles + new + "a") or roles + new == "s" else None
        for new in "ua":
            step(5, "I", new, at)
        if at < len(turns):
            initial, fault = turns[at]
            step(2, "D", "", at + 1)
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                if initial in ("s", "u", "a"):
                    step(extra, "K", initial, at + 1)
                for new in "ua":
                    step(1 + extra, "R", new, at + 1)


def faults(turns):
    found, seen = [], set()
    for role, text in turns:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def repaired(turns, edits):
    out, left = [], iter(turns)
    for edit in edits:
        new = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == "I":
            out.append((new, ""))
            continue
        role, text = next(left)
        if edit != "D":
            out.append((role if edit == "K" else new, text))
    assert next(left, None) is None
    return out


def expected(rows):
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    turns = [row[1:] for row in rows]
    found = faults(turns)
    cost, edits = cheapest([(role[:1], fault) for (role, _), fault in zip(turns, found)])
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    numbers = {turn for turn, *_ in rows if turn is not None}
    text = "\n".join(f"{role}:{text}" for role, text in repaired(turns, edits))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, edits, hashlib.sha256(text.encode()).hexdigest())


def made_up_conversations(rng, count):
    """Made-up chats: mostly in order, with odd roles, repeated and blank turns, missing and shared numbers."""
    for conversation in range(count):
        roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(0, 4)
        for turn, role in enumerate(roles):
            role = rng.choice([role] * 6 + ["user", "assistant", "system", "tool", None, ""])
            text = rng.choice([f"Text {rng.randint(0, 3)}."] * 5 + ["No end", "Yes! ", "", " \n", None, "é?\x0b"])
            for _ in range(rng.choice([1] * 8 + [0, 2])):
                yield conversation, rng.choice([turn] * 9 + [None, turn + 3]), role, text


def test_repairs_equal_a_search_of_all_edits(spark):
    rows = list(made_up_conversations(random.Random(9), 700))
    groups = defaultdict(list)
    for conversation, *turn in rows:
        groups[conversation].append(turn)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.range(700).selectExpr("id as conv_id", "'x' as role")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids.union(ids)).collect()}
    assert len(found) == 700 and len({r[5] for r in found.values()}) > 10
    for conversation, row in found.items():
        assert row == expected(groups[conversation]), groups[conversation]


def test_long_signatures_share_their_endings():
    cost, edits = next(best_edits(iter(["ua" * 200_000 + "u"])))
    assert cost == 2 and edits == "K" * 400_000 + "D"


def test_repaired_turns_and_odd_tables(spark):
    rows = [("b", 1, "user", "Hi."), ("b", 2, "user", "There."), ("b", 3, "assistant", "Yes."), (None, 1, "assistant", "Who?"), (None, 2, "user", "Me.")]  # made up for the test
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string").selectExpr("*", "1 as place", "'x' as audit", "'y' as digest")
    plans = plan_repairs(turns)
    assert {r.conv_id: (r.cost, r.audit) for r in plans.collect()} == {"b": (2, "DKK"), None: (2, "RR")}
    assert sorted(map(tuple, repair(turns, plans).collect()), key=repr) == sorted(
        [("b", 1, "user", "There."), ("b", 2, "assistant", "Yes."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me.")], key=repr)
    assert repair_report(turns, turns).where("conv_id is null").first().audit == "RR"
    assert repair_report(turns.limit(0), turns).where("cost = 0 and audit = ''").count() == 2
    assert repair_report(turns.limit(0), turns.limit(0)).collect() == []
