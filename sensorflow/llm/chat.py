"""Conversations of any common layout as marked-up training text.

A record's layout is recognised by a fingerprint: the hash of the paths of its
filled fields.  Each known fingerprint selects a declarative mapping to turns
``(role, text)``.  Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURNS = "array<struct<role:string,text:string>>"


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _listed(column: str, role: str, text: str, names: dict[str, str] | None = None) -> Column:
    def one(item: Column) -> Column:
        who = F.coalesce(item[role].cast("string"), F.lit(""))
        for known, canonical in (names or {}).items():
            who = F.when(F.lower(item[role]) == known, canonical).otherwise(who)
        return F.struct(who.alias("role"), F.coalesce(item[text].cast("string"), F.lit("")).alias("text"))

    return F.transform(F.col(column), one)


def _exchange(asked: Column, answered: str) -> Column:
    return F.array(_turn("user", asked), _turn("assistant", F.col(answered)))


_SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Layout name: the paths of its fields, and its mapping to turns.
LAYOUTS: dict[str, tuple[tuple[str, ...], Callable[[], Column]]] = {
    "messages": (("messages.content", "messages.role"), lambda: _listed("messages", "role", "content")),
    # The prompt is repeated in the messages.
    "prompt_messages": (("messages.content", "messages.role", "prompt"), lambda: _listed("messages", "role", "content")),
    "conversations": (("conversations.from", "conversations.value"), lambda: _listed("conversations", "from", "value", _SPEAKERS)),
    "prompt_response": (("prompt", "response"), lambda: _exchange(F.col("prompt"), "response")),
    "prompt_completion": (("completion", "prompt"), lambda: _exchange(F.col("prompt"), "completion")),
    "question_answer": (("answer", "question"), lambda: _exchange(F.col("question"), "answer")),
    "instruction": (("instruction", "output"), lambda: _exchange(F.col("instruction"), "output")),
    "instruction_input": (
        ("input", "instruction", "output"),
        lambda: _exchange(F.concat_ws("\n\n", "instruction", F.nullif(F.col("input"), F.lit(""))), "output"),
    ),
}


def _paths(name: str, kind: DataType) -> list[str]:
    if isinstance(kind, ArrayType):
        return _paths(name, kind.elementType)
    if isinstance(kind, StructType):
        return [path for field in kind for path in _paths(f"{name}.{field.name}", field.dataType)]
    return [name]


def fingerprint(paths: Column) -> Column:
    """The hash of an array of field paths, in any order."""
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``layout`` and ``turns`` to records whose rows may differ in layout.

    Only fields that some layout names are looked at; a field counts if it is
    filled.  A row that fits no layout gets a null ``layout`` and no turns.  A
    null role or text inside a turn is empty.  Columns already called
    ``layout`` or ``turns`` are replaced.
    """
    known = {path for paths, _ in LAYOUTS.values() for path in paths}
    present = {
        path: field.name for field in records.schema for path in _paths(field.name, field.dataType) if path in known
    }
    filled = F.array_compact(F.array(*(F.when(F.col(f"`{name}`").isNotNull(), path) for path, name in sorted(present.items()))))
    layout, turns = F.lit(None).cast("string"), F.array().cast(_TURNS)
    found = fingerprint(filled.cast("array<string>"))
    for name, (paths, mapping) in LAYOUTS.items():
        if set(paths) <= set(present):
            match = found == fingerprint(F.array(*map(F.lit, paths)))
            layout = F.when(match, name).otherwise(layout)
            turns = F.when(match, mapping().cast(_TURNS)).otherwise(turns)
    return records.withColumns({"layout": layout, "turns": turns})


def escape(text: Column) -> Column:
    """Text in which no marker can occur: one more backslash inside every ``<|``, ``<\\|``, ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chat(records: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``pieces`` to records with ``turns``.

    ``formatted`` is ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each turn,
    with markers inside roles and texts escaped.  ``pieces`` cuts it into
    ``(text, in_loss)``; the loss covers the texts of ``learned_role``.
    """
    def marked(turn: Column) -> Column:
        head = F.concat(F.lit(START), escape(turn["role"]), F.lit(MIDDLE))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("in_loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learned_role).alias("in_loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")),
        )

    pieces = records.withColumn("pieces", F.flatten(F.transform("turns", marked)))
    return pieces.withColumn("formatted", F.array_join(F.transform("pieces", lambda piece: piece["text"]), ""))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before escaping."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, MIDDLE, 1)
        text = F.substring_index(F.substring_index(part, MIDDLE, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def loss_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    learned = F.filter(pieces, lambda piece: piece["in_loss"])
    return F.array_join(F.transform(learned, lambda piece: unescape(piece["text"])), "")


def gather_turns(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One record per conversation with its turns as ``messages``, from a table with a row per turn.

    Turns are ordered by number; equal numbers by role, then text.  A
    conversation's turns end up in one row, as training needs them.
    """
    turn = F.struct(F.col(turn_col).alias("n"), F.col(role_col).alias("role"), F.col(text_col).alias("content"))
    ordered = F.array_sort(F.collect_list(turn))
    return rows.groupBy(id_col).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias("messages")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn, and describe each from what can be read back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline,
    text, newline per turn), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.
    """
    chats = format_chat(canonical_turns(gather_turns(rows))).select("conv_id", "formatted", "pieces")
    read = chats.withColumns({"turns": parse_chat(F.col("formatted")), "loss": loss_text(F.col("pieces"))})
    line = lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
