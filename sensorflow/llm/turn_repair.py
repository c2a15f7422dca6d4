"""Repair of conversations whose turns were lost, cut short, repeated or given the wrong role.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Of all edits that lead there, the cheapest are
taken; ``audit`` lists their initials in order, and of equally cheap edits the
ones whose audit comes first in ASCII order win.

What has been read so far leaves a conversation in one of four states.  Long
conversations are repaired by divide and conquer in linear space: costs per state
sweep forward from the start and backward from the end, meet in the middle, and
each half is then repaired on its own.  The same sweep lets Spark sort a very
long conversation over several tasks: each reports the costs between its first
and last state, and then repairs its part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.session import prepare

SPACES = " \t\n\x0b\x0c\r"
FAULTS = ("", "truncated", "blank", "duplicate")

# The state after nothing, a system, a user or an assistant turn, and where each next role leads.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {
    "s": {NOTHING: SYSTEM},
    "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
INSERTED = FOLLOWS["u"] | FOLLOWS["a"]  # the one role that can be inserted, or given, in each state
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Turns to insert at the end of a conversation, by state.
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

INITIALS = "sua?"
LOST = 2 * len(INITIALS)  # the kind of a turn that must be deleted

# Costs of reaching, or leaving from, each state: (cost, place of the audit among the others), or None.
Costs = tuple[tuple[int, int] | None, ...]


def _moves(kind: int) -> list[list[tuple[int, int, str]]]:
    """For each state: the states that one turn can lead to, with the cheapest edits and their cost."""
    truncated, initial = divmod(kind, len(INITIALS))
    table = []
    for start in range(4):
        best: dict[int, tuple[int, str]] = {}
        state = start
        for inserts in range(3):
            options = [(state, DELETE, "D")]
            if kind != LOST:
                kept = FOLLOWS.get(INITIALS[initial], {}).get(state)
                options += [] if kept is None else [(kept, truncated * TRUNCATED, "K")]
                options.append((INSERTED[state], REROLE + truncated * TRUNCATED, "R"))
            for end, cost, edit in options:
                option = (cost + inserts * INSERT, "I" * inserts + edit)
                best[end] = min(best.get(end, option), option)
            state = INSERTED[state]
        table.append([(end, cost, edits) for end, (cost, edits) in best.items()])
    return table


MOVES = [_moves(kind) for kind in range(LOST + 1)]


def _placed(best: list[tuple | None]) -> tuple[Costs, int]:
    """Costs above the least one, which is returned too, with audits replaced by their order."""
    order = {audit: i for i, audit in enumerate(sorted({entry[1:] for entry in best if entry}))}
    least = min(entry[0] for entry in best if entry)
    return tuple(entry and (entry[0] - least, order[entry[1:]]) for entry in best), least


@lru_cache(maxsize=1 << 16)
def _forward(costs: Costs, kind: int) -> tuple[Costs, int]:
    """Costs of reaching each state after one more turn (for each start, if there are several)."""
    best: list[tuple | None] = [None] * len(costs)
    for i, entry in enumerate(costs):
        if entry:
            for state, cost, edits in MOVES[kind][i % 4]:
                option, at = (entry[0] + cost, entry[1], edits), i - i % 4 + state
                best[at] = min(best[at] or option, option)
    return _placed(best)


@lru_cache(maxsize=1 << 16)
def _backward(costs: Costs, kind: int) -> tuple[Costs, int]:
    """Costs of finishing from each state before one more turn."""
    best: list[tuple | None] = []
    for state in range(4):
        options = [(cost + costs[end][0], edits, costs[end][1]) for end, cost, edits in MOVES[kind][state] if costs[end]]
        best.append(min(options, default=None))
    return _placed(best)


def only(state: int) -> Costs:
    """The costs of being in ``state`` and no other."""
    return tuple((0, 0) if state == other else None for other in range(4))


FINISH: Costs = tuple((INSERT * len(CLOSING[state]), len(CLOSING[state])) for state in range(4))


def least_edits(kinds: bytes, start: int = NOTHING, finish: Costs = FINISH) -> tuple[list[str], int]:
    """The cheapest edits of each turn, inserts before it included, and the last state."""
    if not kinds:
        return [], start
    if len(kinds) == 1:
        options = [
            (cost + finish[end][0], edits, finish[end][1], end) for end, cost, edits in MOVES[kinds[0]][start] if finish[end]
        ]
        _, edits, _, end = min(options)
        return [edits], end
    middle = len(kinds) // 2
    left, right = only(start), finish
    for kind in kinds[:middle]:
        left = _forward(left, kind)[0]
    for kind in reversed(kinds[middle:]):
        right = _backward(right, kind)[0]
    crossing = min((a[0] + b[0], a[1], b[1], state) for state, (a, b) in enumerate(zip(left, right)) if a and b)[-1]
    first, _ = least_edits(kinds[:middle], start, only(crossing))
    last, end = least_edits(kinds[middle:], crossing, finish)
    return first + last, end


def part_costs(kinds: bytes) -> list[tuple[int, int] | None]:
    """Costs, and order of audits, from each state before a part of a conversation to each state after it."""
    costs: Costs = tuple((0, 0) if i % 4 == i // 4 else None for i in range(16))
    total = 0
    for kind in kinds:
        costs, least = _forward(costs, kind)
        total += least
    return [entry and (entry[0] + total, entry[1]) for entry in costs]


def part_ends(parts: list[list[tuple[int, int] | None]]) -> list[tuple[int, Costs]]:
    """For each part of a conversation: the state it starts in and the costs at its end."""
    finishes = [FINISH]
    for costs in reversed(parts):
        options = [
            [(costs[4 * s + e][0] + end[0], costs[4 * s + e][1], end[1]) for e, end in enumerate(finishes[-1]) if end and costs[4 * s + e]]
            for s in range(4)
        ]
        finishes.append(_placed([min(found, default=None) for found in options])[0])
    finishes.reverse()
    state, ends = NOTHING, []
    for number, costs in enumerate(parts):
        finish = finishes[number + 1]
        last = min(
            (costs[4 * state + e][0] + end[0], costs[4 * state + e][1], end[1], e)
            for e, end in enumerate(finish) if end and costs[4 * state + e]
        )[-1]
        ends.append((state, FINISH if number == len(parts) - 1 else only(last)))
        state = last
    return ends


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.Table]]:
    """Runs of rows with the same first column, each as one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column(0)
        changed = np.ones(len(ids), dtype=bool)
        if len(ids) > 1:
            before, after = ids[:-1], ids[1:]
            same = before.is_null().to_numpy(zero_copy_only=False) & after.is_null().to_numpy(zero_copy_only=False)
            equal = pa.compute.fill_null(pa.compute.equal(before, after), False).to_numpy(zero_copy_only=False)
            changed[1:] = ~(same | equal)
        if held and held[-1].column(0)[0] == ids[0]:
            changed[0] = False
        starts = [*np.flatnonzero(changed).tolist(), len(ids)]
        if starts[0]:
            held.append(batch.slice(0, starts[0]))
        for start, stop in zip(starts, starts[1:]):
            if held:
                yield held[0].column(0)[0].as_py(), pa.Table.from_batches(held)
            held = [batch.slice(start, stop - start)]
    if held:
        yield held[0].column(0)[0].as_py(), pa.Table.from_batches(held)


def _faulty_turns(rows: DataFrame, conversation: str) -> DataFrame:
    """The turns with their first fault; equal rows are numbered by ``copy``."""
    turns = rows.select(F.col(conversation).alias("conversation"), "turn", "role", "text")
    counted = turns.groupBy("conversation", "turn", "role", "text").count()  # combines copies before the shuffle
    seen = Window.partitionBy("conversation", "role", "text")
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    ending = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    fault = (
        F.when(ending == "", "blank")
        .when(F.col("again") | (F.col("copy") > 1), "duplicate")
        .when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    return (
        counted.withColumn("again", when > F.min(when).over(seen))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))))
        .select("conversation", "turn", "role", "text", "copy", fault.alias("fault"))
    )


def _kinds(faults: pa.ChunkedArray, initials: pa.ChunkedArray) -> bytes:
    return bytes(
        LOST if fault in ("blank", "duplicate")
        else (len(INITIALS) if fault else 0) + (INITIALS.index(initial) if initial and initial in "sua" else 3)
        for fault, initial in zip(faults.to_pylist(), initials.to_pylist(), strict=True)
    )


def edited_turns(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Every turn with its fault and its edits, in an order given by ``place``.

    ``edits`` holds an ``I`` for each turn inserted before this one, then K
    (keep), R (give another role) or D (delete); the last turn of a conversation
    may be followed by more inserts.  ``roles`` holds the initial of the role that
    each edit leaves, and ``-`` for a deleted turn.
    """
    prepare(rows.sparkSession)
    order = ["conversation", "turn", "role", "text", "copy"]
    # Sorted by ranges of whole rows, so a very long conversation is spread over tasks.
    turns = (
        _faulty_turns(rows, conversation).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .select("conversation", "fault", F.substring("role", 1, 1).alias("initial"), "place", "turn", "role", "text")
        .checkpoint()
    )
    id_type = turns.schema["conversation"].dataType

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The costs of the first and the last conversation of a task, the only ones that other tasks may share."""
        outer: list[tuple[object, pa.Table]] = []
        for found in _conversations(batches):
            outer = [*outer[:1], found]
        for key, table in outer:
            costs = [entry or (-1, -1) for entry in part_costs(_kinds(table["fault"], table["initial"]))]
            yield pa.RecordBatch.from_arrays([
                pa.array([key], table.schema.field(0).type), pa.array([table["place"][0].as_py()], pa.int64()),
                pa.array([[int(n) for entry in costs for n in entry]], pa.list_(pa.int64())),
            ], ["conversation", "place", "costs"])

    measured = T.StructType([
        T.StructField("conversation", id_type), T.StructField("place", T.LongType()),
        T.StructField("costs", T.ArrayType(T.LongType())),
    ])
    parts: dict[object, list] = {}
    outer = turns.select("conversation", "fault", "initial", "place").mapInArrow(measure, measured)
    for row in sorted(outer.collect(), key=lambda row: row["place"]):  # at most two rows per task
        pairs = zip(row["costs"][::2], row["costs"][1::2])
        parts.setdefault(row["conversation"], []).append((row["place"], [None if cost < 0 else (cost, at) for cost, at in pairs]))
    ends = {
        place: end
        for found in parts.values() if len(found) > 1
        for (place, _), end in zip(found, part_ends([costs for _, costs in found]), strict=True)
    }

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table in _conversations(batches):
            start, finish = ends.get(table["place"][0].as_py(), (NOTHING, FINISH))
            initials = table["initial"].to_pylist()
            edits, state = least_edits(_kinds(table["fault"], table["initial"]), start, finish)
            if finish == FINISH:
                edits[-1] += CLOSING[state]
            roles, state = [], start
            for initial, steps in zip(initials, edits, strict=True):
                left = ""
                for step in steps:
                    if step == "D":
                        left += "-"
                        continue
                    state = FOLLOWS[initial][state] if step == "K" else INSERTED[state]
                    left += " sua"[state]
                roles.append(left)
            table = table.append_column("edits", pa.array(edits, pa.string())).append_column("roles", pa.array(roles, pa.string()))
            yield from table.drop_columns(["initial"]).to_batches()

    schema = T.StructType([field for field in turns.schema if field.name != "initial"]).add("edits", "string").add("roles", "string")
    return turns.mapInArrow(repair, schema)


def repair_conversations(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The repaired conversations: conversation, ``position`` (orders its turns), ``step``, ``role``, ``text``, ``edit``.

    A turn's faults are, first one first: blank (nothing but white space, or
    null), duplicate (same role and text as an earlier turn) and truncated (the
    last character is not ``.``, ``!`` or ``?``).  Blank and duplicate turns are
    deleted (cost 3).  Others may be deleted too, or made a user's or an
    assistant's (2); empty turns of either can be inserted (2); a truncated turn
    that stays costs 1.  Roles are told by their first letter: s, u or a.

    Turns are taken in order of ``turn``, nulls first, then role and text.  Rows
    without a conversation id form one conversation.  A conversation of which
    nothing can be kept has no rows here.  Other columns are ignored.
    """
    steps = F.posexplode(F.split("edits", "(?<=.)(?=.)")).alias("step", "edit")
    left = edited_turns(rows, conversation).select("*", steps).where("edit <> 'D'")
    given = F.when(F.substring("roles", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    return left.select(
        F.col("conversation").alias(conversation), F.col("place").alias("position"), "step",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(given).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "edit",
    )


def repair_reports(rows: DataFrame, conversation: str = "conv_id", conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong with it, the cost of its repair, its audit, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles may not follow each other.  ``repaired_sha256`` digests the repaired
    turns as lines of ``role:text``.  ``conversations`` may name further ids,
    which get an empty report when they have no rows.  Faults and edits are
    those of ``repair_conversations``.

    A digest needs a conversation's turns in order, so one task reads them; it
    holds only one batch at a time.
    """
    edited = edited_turns(rows, conversation)
    ids = rows.select(F.col(conversation).alias("conversation"))
    if conversations is not None:
        ids = ids.union(conversations.select(conversation))
    id_type = edited.schema["conversation"].dataType
    marks = ids.distinct().select(  # sorts first in its conversation, and stands for it if it has no turns
        "conversation", F.lit(None).cast("string").alias("fault"), F.lit(-1).cast("long").alias("place"),
        *[F.lit(None).cast(edited.schema[name].dataType).alias(name) for name in ("turn", "role", "text", "edits", "roles")],
    )
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([T.StructField("conversation", id_type)])
    for name in counts:
        schema.add(name, "long")
    schema.add("audit", "string").add("repaired_sha256", "string")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type, found, open_report = None, [], None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if row[2] == -1:
                    if open_report:
                        found.append(open_report.row())
                    open_report = _Report(row[0])
                else:
                    open_report.add(*row[1:2], *row[3:])
            if found:
                yield _as_batch(found, key_type, schema.names)
                found = []
        if open_report:
            yield _as_batch([open_report.row()], key_type, schema.names)

    return (
        edited.unionByName(marks).repartition("conversation").sortWithinPartitions("conversation", "place")
        .mapInArrow(report, schema).withColumnRenamed("conversation", conversation)
    )


def _as_batch(rows: list[tuple], key_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [key_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)


class _Report:
    """The report of one conversation, built turn by turn."""

    def __init__(self, key: object) -> None:
        self.key, self.digest, self.audit, self.lines = key, hashlib.sha256(), [], 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.first_turn = self.last_turn = self.before = None
        self.turns = self.illegal = self.cost = 0

    def add(self, fault: str, turn: int | None, role: str | None, text: str | None, edits: str, roles: str) -> None:
        self.faults[fault] += 1
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        initial = (role or "")[:1]
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        self.audit.append(edits)
        for edit, left in zip(edits, roles, strict=True):
            self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit == "D":
                continue
            if edit != "I":
                self.cost += TRUNCATED * (fault == "truncated")
            name = role if edit == "K" else {"u": "user", "a": "assistant"}[left]
            line = f"{name}:{'' if edit == 'I' else text}"
            self.digest.update((("\n" if self.lines else "") + line).encode("utf-8", "surrogatepass"))
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (
            self.key, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal, self.cost,
            "".join(self.audit), self.digest.hexdigest(),
        )
