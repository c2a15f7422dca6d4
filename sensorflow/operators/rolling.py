"""Keyed rolling aggregates: one output row per input row, in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.wrapping import wrapping_add
from sensorflow.operators.ordered import ordered_scan
from sensorflow.operators.readings import ARRIVAL_ORDER


def rolling_fold(
    readings: DataFrame,
    key: str = "id",
    order: Sequence[str] = ARRIVAL_ORDER,
    increment: float = 10.0,
    rows_per_block: int | None = None,
    sizing: DataFrame | None = None,
    copy_key: Sequence[str] | None = None,
) -> DataFrame:
    """Fold each key's readings in order, as a running reduce.

    A key's first reading passes unchanged.  Its n-th reading (n > 1)
    becomes ``timestamp = first timestamp + n - 1`` and
    ``temperature = own temperature + increment``; the increment does not
    accumulate.  Columns are those of ``readings``, with ``timestamp`` and
    ``temperature`` replaced.

    ``copy_key`` (say, the message key) marks redelivered copies still in
    ``readings``; they are removed inside the scan's own shuffle.
    """
    scanned = ordered_scan(
        readings,
        [key],
        order,
        position="_n",
        firsts={"_first_ts": "timestamp"},
        rows_per_block=rows_per_block,
        sizing=sizing,
        copy_key=copy_key,
    )
    return folded(scanned, readings.columns, increment)


def folded(scanned: DataFrame, columns: Sequence[str], increment: float = 10.0) -> DataFrame:
    """The folded rows, from each row's position ``_n`` and its key's first timestamp ``_first_ts``."""
    replaced = {
        "timestamp": wrapping_add(F.col("_first_ts"), F.col("_n").cast("bigint") - 1).alias("timestamp"),
        "temperature": F.when(F.col("_n") == 1, F.col("temperature"))
        .otherwise(F.col("temperature") + F.lit(increment))
        .alias("temperature"),
    }
    return scanned.select(*[replaced.get(c, F.col(c)) for c in columns])


def rolling_sum(
    readings: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order: Sequence[str] = ARRIVAL_ORDER,
    rows_per_block: int | None = None,
    sizing: DataFrame | None = None,
    copy_key: Sequence[str] | None = None,
) -> DataFrame:
    """Running sum of ``value`` per key; other fields keep the first row's values.

    The n-th row of a key carries the key's first ``timestamp`` and the sum
    of ``value`` over rows 1..n.  Repeated readings are added every time.

    ``copy_key`` (say, the message key) marks redelivered copies still in
    ``readings``; they are removed inside the scan's own shuffle.
    """
    scanned = ordered_scan(
        readings,
        [key],
        order,
        position=None,
        sums={"_running": value},
        firsts={"_first_ts": "timestamp"},
        rows_per_block=rows_per_block,
        sizing=sizing,
        copy_key=copy_key,
    )
    return summed(scanned, readings.columns, value)


def summed(scanned: DataFrame, columns: Sequence[str], value: str = "temperature") -> DataFrame:
    """The running sums, from each row's ``_running`` sum and its key's first timestamp ``_first_ts``."""
    replaced = {"timestamp": F.col("_first_ts").alias("timestamp"), value: F.col("_running").alias(value)}
    return scanned.select(*[replaced.get(c, F.col(c)) for c in columns])


def running_counts(readings: DataFrame, key: str = "id", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Each row with ``count``: how many rows of its key came up to it, in order."""
    return ordered_scan(readings, [key], order, position="count")


def latest_by_key(readings: DataFrame, key: str = "id", value: str = "temperature",
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The value of each key's last row in order: the table an upsert leaves.

    ``max_by`` is combined map-side, so a hot key costs one row per input
    partition in the shuffle.
    """
    return readings.groupBy(key).agg(F.max_by(value, F.struct(*order)).alias(value))


def count_by_key(readings: DataFrame, key: str = "id", name: str = "readings") -> DataFrame:
    """Rows per key (a keyed stream's population)."""
    return readings.groupBy(key).agg(F.count(F.lit(1)).alias(name))
