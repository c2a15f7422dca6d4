"""Keyed state functions for ``applyInPandasWithState``.

Each function receives one key's rows of one micro-batch (as an iterator of
Arrow-backed pandas chunks) and the key's state, and emits output rows.
Rows of a micro-batch are put in arrival order before they touch the state,
so results do not depend on how the stream is cut into micro-batches.
State is kept with ``NoTimeout``: keys live as long as the query, and late
rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Largest number of running counts emitted in one output chunk.
EMIT_CHUNK = 65_536


def _ordered(chunks: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    parts = list(chunks)
    frame = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    keys = [frame[c].to_numpy() for c in reversed(list(order))]
    return frame.take(np.lexsort(keys)).reset_index(drop=True)


# -- running word count -------------------------------------------------------

RUNNING_COUNT_OUTPUT = "word string, count long"
RUNNING_COUNT_STATE = "count long"


def running_count_state(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A word's occurrences in this batch continue its running count.

    Only the number of rows matters, so chunks are counted, never held;
    counts are emitted in bounded chunks.
    """
    (word,) = key
    seen = int(state.get[0]) if state.exists else 0
    arrived = sum(len(chunk) for chunk in chunks)
    total = seen + arrived
    start = seen + 1
    while start <= total:
        stop = min(total, start + EMIT_CHUNK - 1)
        yield pd.DataFrame({"word": word, "count": np.arange(start, stop + 1, dtype="int64")})
        start = stop + 1
    state.update((total,))


def running_word_counts(tokens: DataFrame) -> DataFrame:
    """Streaming running count per word: one ``(word, count)`` update per token."""
    return tokens.select("word").groupBy("word").applyInPandasWithState(
        running_count_state, RUNNING_COUNT_OUTPUT, RUNNING_COUNT_STATE, "append", GroupStateTimeout.NoTimeout
    )


# -- any user function with a state value -------------------------------------


def keyed_process_stream(
    stream: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    fn,
    output_schema: str,
    state_schema: str,
) -> DataFrame:
    """Streaming form of a keyed process function.

    ``fn(key, rows, state)`` receives the key tuple, this micro-batch's rows
    of the key sorted by ``order`` and the previous state tuple (None for a
    new key); it returns ``(output frame, new state tuple)``.  State has no
    timeout and survives restarts through the checkpoint.
    """
    order = list(order)

    def step(key_value: tuple, chunks: Iterator[pd.DataFrame], group: GroupState) -> Iterator[pd.DataFrame]:
        rows = _ordered(chunks, order)
        previous = tuple(group.get) if group.exists else None
        output, updated = fn(key_value, rows, previous)
        if updated is not None:
            group.update(tuple(updated))
        if output is not None and len(output):
            yield output

    return stream.groupBy(*key).applyInPandasWithState(
        step, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


# -- rise alerts with processing-time timers ----------------------------------

# Arrival order, as plain numbers: rows cross into Python as numeric Arrow
# columns only (the key travels once per group, not once per row).
ARRIVAL = ["arrival_us", "partition", "offset"]

RISE_CLOCK_OUTPUT = "partition int, offset long, id string, armed_at_ms long, fired_at_ms long"
RISE_CLOCK_STATE = (
    "prev double, run_armed boolean, armed boolean, armed_partition int, armed_offset long, "
    "armed_at_ms long"
)


def rise_clock_state(duration_ms: int = 1000):
    """State function: rise timers per sensor on the wall clock, readings in arrival order.

    The same rules as the event-time form, with the clock of the running
    job: a key's first reading only seeds the previous value; the first rise
    of a run arms a timer ``duration_ms`` ahead of the micro-batch's
    processing time; a fall cancels it and starts a new run.  A timer fires
    once, when a micro-batch runs after its deadline: either the key has new
    readings (checked before they are applied) or Spark calls the key as
    timed out.  Alerts depend on when micro-batches run, so a replay can
    differ; the event-time form is the repeatable one.
    """

    def fired_row(key: tuple, part: int, off: int, armed_at: int, now: int) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "partition": np.array([part], dtype="int32"),
                "offset": np.array([off], dtype="int64"),
                "id": key[0],
                "armed_at_ms": np.array([armed_at], dtype="int64"),
                "fired_at_ms": np.array([now], dtype="int64"),
            }
        )

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = int(state.getCurrentProcessingTimeMs())
        if state.exists:
            prev, run_armed, armed, a_part, a_off, a_at = state.get
        else:
            prev, run_armed, armed, a_part, a_off, a_at = None, False, False, None, None, None
        if armed and now >= a_at + duration_ms:
            yield fired_row(key, a_part, a_off, a_at, now)
            armed = False
        if not state.hasTimedOut:
            rows = _ordered(chunks, ARRIVAL)
            for part, off, temp in zip(rows["partition"].tolist(), rows["offset"].tolist(),
                                       rows["temperature"].tolist()):
                if prev is None:
                    prev = temp
                    continue
                if temp < prev:
                    armed, run_armed = False, False
                elif temp > prev and not run_armed:
                    armed, run_armed, a_part, a_off, a_at = True, True, int(part), int(off), now
                prev = temp
        state.update((prev, run_armed, armed, a_part, a_off, a_at))
        if armed:
            state.setTimeoutDuration(max(1, a_at + duration_ms - now))

    return step


def rise_alerts_clock_stream(readings: DataFrame, duration_ms: int = 1000) -> DataFrame:
    """Streaming rise alerts on processing-time timers."""
    rows = readings.select("id", F.unix_micros("arrived_at").alias("arrival_us"), "partition", "offset", "temperature")
    return rows.groupBy("id").applyInPandasWithState(
        rise_clock_state(duration_ms), RISE_CLOCK_OUTPUT, RISE_CLOCK_STATE, "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
