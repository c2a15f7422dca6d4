import hashlib
import itertools
import random
import re

import pytest

from sensorflow.llm import turn_repair
from sensorflow.llm.turn_repair import INITIALS, LOST, least_edits, part_costs, part_ends, repair_conversations, repair_reports

WELL_FORMED = re.compile("(s?(ua)+)?")


def all_edits(kinds):
    """The cheapest edits by trying all of them, with up to two turns inserted anywhere."""
    inserts = [(2 * n, "I" * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    steps = [inserts]
    for kind in kinds:
        truncated, initial = divmod(kind, len(INITIALS))
        own = [(3, "D", "")]
        if kind != LOST:
            own += [(truncated, "K", INITIALS[initial]), (2 + truncated, "R", "u"), (2 + truncated, "R", "a")]
        steps += [own, inserts]
    found = []
    for chosen in itertools.product(*steps):
        if WELL_FORMED.fullmatch("".join(roles for _, _, roles in chosen)):
            found.append((sum(cost for cost, _, _ in chosen), "".join(edits for _, edits, _ in chosen)))
    return min(found)


def audit(kinds):
    edits, state = least_edits(kinds)
    return "".join(edits) + turn_repair.CLOSING[state]


def cost(edits, kinds):
    kept = iter(kinds)
    return sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] + (0 if e == "I" else (next(kept) // len(INITIALS) == 1) * (e != "D")) for e in edits)


def test_edits_equal_the_best_of_all():
    kinds = range(LOST + 1)
    dice = random.Random(6)
    cases = [bytes(c) for n in range(3) for c in itertools.product(kinds, repeat=n)]
    cases += [bytes(dice.choices(kinds, k=3)) for _ in range(15)]
    for case in cases:
        best = all_edits(case)
        assert (cost(audit(case), case), audit(case)) == best, list(case)


def whole_strings(kinds):
    """A plain pass that keeps the best audit of every state as text."""
    best = {turn_repair.NOTHING: (0, "")}
    for kind in kinds:
        after = {}
        for state, (spent, edits) in best.items():
            for end, more, own in turn_repair.MOVES[kind][state]:
                after[end] = min(after.get(end, (1 << 60, "")), (spent + more, edits + own))
        best = after
    return min((spent + 2 * len(turn_repair.CLOSING[s]), edits + turn_repair.CLOSING[s]) for s, (spent, edits) in best.items())[1]


def test_long_conversations_in_one_or_several_parts():
    dice = random.Random(7)
    for _ in range(150):
        kinds = bytes(dice.choices(range(LOST + 1), k=dice.randrange(1, 60)))
        assert audit(kinds) == whole_strings(kinds)
        cuts = sorted({0, len(kinds), *(dice.randrange(len(kinds)) for _ in range(4))})
        parts = [kinds[a:b] for a, b in zip(cuts, cuts[1:])]
        joined = ""
        for part, (start, finish) in zip(parts, part_ends([part_costs(p) for p in parts])):
            edits, state = least_edits(part, start, finish)
            joined += "".join(edits)
        assert joined + turn_repair.CLOSING[state] == audit(kinds)


def plain_report(rows):
    """The report of one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, faults, kinds = set(), [], []
    for _, role, text in rows:
        ending = (text or "").rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        initial = (role or "?")[:1]
        kinds.append(LOST if fault in ("blank", "duplicate") else 4 * bool(fault) + ("sua".find(initial) if initial in "sua" else 3))
    initials = [(role or "")[:1] for _, role, _ in rows]
    edits = whole_strings(bytes(kinds)) if rows else ""
    lines, left, last = [], iter(rows), ""
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(left)[1:]
        if edit != "D":
            last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
            lines.append(f"{last}:{text}")
    turns = {turn for turn, _, _ in rows} - {None}
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
        faults.count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost(edits, kinds), edits, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_reports_equal_plain_ones(spark, partitions):
    """Made-up turns: nulls, repeated rows, odd roles, and one conversation that holds a third of all rows."""
    dice = random.Random(8)
    texts = ["Yes.", "No!", "Why?  \n", "Because", "", None, " \t", "中文。", "Well. ", "x" * 50_000]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = [(c, dice.choice([None, *range(9)]), dice.choice(roles), dice.choice(texts)) for c in [None, *range(60)] for _ in range(dice.randrange(1, 8))]
    rows += [(1000, i, ("assistant", "user")[i % 2 if i % 7 else 0], f"Turn {i % 90}{'.' if i % 5 else ''}") for i in range(150)]
    given = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, place int").repartition(4)
    ids = spark.createDataFrame([(5,), (777,)], "conv_id long")
    expected = {key: plain_report([r[1:] for r in rows if r[0] == key]) for key in {r[0] for r in rows} | {777}}
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = {row[0]: tuple(row)[1:] for row in repair_reports(given, conversations=ids).collect()}
        turns = repair_conversations(given).where("conv_id = 1000").orderBy("position", "step").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == expected
    text = "\n".join(f"{r.role}:{r.text}" for r in turns)
    assert hashlib.sha256(text.encode()).hexdigest() == expected[1000][-1]


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_conversations(none).count() == 0 and repair_reports(none).count() == 0
