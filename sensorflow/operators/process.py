"""User functions applied per key, over each key's rows in order.

``keyed_process`` runs any per-key function (a fold, a state machine, an
alert rule) with ``applyInPandas``: each key's rows arrive sorted as one
pandas frame.  It is the general hook for logic that built-in expressions
and ``ordered_scan`` cannot state; since an arbitrary function cannot be
split, each key is processed by one task, so prefer ``ordered_scan`` (which
splits hot keys) whenever the logic is a running sum, max, lag or position.
The streaming counterpart is ``sensorflow.streaming.state.keyed_process_stream``.

``keyed_aggregate`` is the hook for aggregates in which order plays no part.  It
combines rows within each task first, so a key may hold any share of the data.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys that a task combines at a time.
MOST_HELD = 100_000


def keyed_process(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    output_schema: str,
) -> DataFrame:
    """Apply ``fn`` to each key's rows, sorted by ``order`` (ties keep no particular order)."""
    order = list(order)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return fn(rows.sort_values(order, kind="mergesort", ignore_index=True))

    return df.groupBy(*key).applyInPandas(run, output_schema)


def keyed_reduce(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    combine: Callable[[dict, dict], dict],
    output_schema: str,
) -> DataFrame:
    """A rolling reduce with a user function: one output row per input row.

    Row 1 of a key passes unchanged; row n is ``combine(result of row n-1,
    row n)``, with rows given as dicts of their columns.
    """
    columns = [f.split()[0] for f in output_schema.split(",")]

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        acc = None
        for record in rows.to_dict("records"):
            acc = record if acc is None else combine(acc, record)
            out.append({c: acc[c] for c in columns})
        return pd.DataFrame(out, columns=columns)

    return keyed_process(df, key, order, fold, output_schema)


def keyed_aggregate(
    df: DataFrame,
    key: Sequence[str],
    start: Callable[[], Any],
    add: Callable[[Any, pd.DataFrame], Any],
    merge: Callable[[Any, Any], Any],
    finish: Callable[[Any], dict],
    output_schema: str,
) -> DataFrame:
    """Aggregate each key's rows with user functions, in no particular order.

    ``start()`` makes an empty state, ``add(state, rows)`` takes in some of a key's
    rows, ``merge(state, other)`` joins two states of a key, and ``finish(state)``
    gives the values of ``output_schema``, which follow the key columns.  States
    are pickled between tasks.  What crosses the network is about one state per
    task and key.  Null keys form one group.
    """
    key = list(key)
    keys = df.select(*key).schema
    held = T.StructType([*keys.fields, T.StructField("state", T.BinaryType())])
    values = T.StructType.fromDDL(output_schema)

    def combine(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[int, tuple[pd.DataFrame, Any]] = {}

        def emit() -> pd.DataFrame:
            named = pd.concat([names for names, _ in states.values()], ignore_index=True)
            return named.assign(state=[pickle.dumps(state) for _, state in states.values()])

        for rows in chunks:
            for _, group in rows.groupby("_key", sort=False):
                name = int(group["_key"].iloc[0])
                names, state = states.get(name, (group[key].head(1), None))
                states[name] = names, add(start() if state is None else state, group.drop(columns="_key"))
            if len(states) > MOST_HELD:
                yield emit()
                states.clear()
        if states:
            yield emit()

    def join(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, names, state = None, None, None

        def result() -> pd.DataFrame:
            made = finish(state)
            return names.assign(**{field.name: [made[field.name]] for field in values})

        for rows in chunks:
            for at in range(len(rows)):
                name, other = rows["_key"].iloc[at], pickle.loads(rows["state"].iloc[at])
                if name == last:
                    state = merge(state, other)
                    continue
                if names is not None:
                    yield result()
                last, names, state = name, rows[key].iloc[at : at + 1], other
        if names is not None:
            yield result()

    # Keys are told apart by a hash: it is never null, and costs less to compare than several columns.
    name = F.xxhash64(*[F.struct(F.col(column).isNull(), F.col(column)) for column in key]).alias("_key")
    partial = df.select("*", name).mapInPandas(combine, held).select("*", name)
    joined = partial.repartition("_key").sortWithinPartitions("_key")
    return joined.mapInPandas(join, T.StructType([*keys.fields, *values.fields]))
