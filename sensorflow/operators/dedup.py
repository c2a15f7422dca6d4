"""Repeated messages and readings, partition progress and lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.wrapping import wrapping_subtract
from sensorflow.operators.ordered import ordered_scan
from sensorflow.operators.readings import ARRIVAL_ORDER

READING_VALUE = ("id", "timestamp", "temperature")


def reading_groups(readings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Readings grouped by exact (id, timestamp, temperature).

    Each group carries its earliest reading in arrival order (partition,
    offset, arrived_at) and ``copies``, the number of readings in it.  Both
    are combined map-side, so even a group holding a large share of all rows
    shuffles one partial row per input partition.
    """
    first = F.min_by(F.struct("partition", "offset", "arrived_at"), F.struct(*order))
    return readings.groupBy(*READING_VALUE).agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))


def distinct_readings(readings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Clean readings: one row per distinct value, kept at its first arrival."""
    return reading_groups(readings, order).select(
        *READING_VALUE,
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        F.col("_first.arrived_at").alias("arrived_at"),
        "copies",
    )


def repeated_readings(readings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Readings sent more than once as separate messages."""
    return (
        reading_groups(readings, order)
        .filter(F.col("copies") > 1)
        .select(
            *READING_VALUE,
            "copies",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
        )
    )


def partition_progress(feed: DataFrame) -> DataFrame:
    """Per topic partition: messages, redelivered copies, offset range, gaps, latest arrival.

    Two map-side combined aggregations: per (partition, offset), then per
    partition.  Null lines count like any message.
    """
    per_message = feed.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("arrived_at").alias("_arrived")
    )
    return (
        per_message.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("_rows").alias("_rows"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.max("_arrived").alias("last_arrived"),
        )
        .select(
            "partition",
            "messages",
            (F.col("_rows") - F.col("messages")).alias("copies"),
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
            "last_arrived",
        )
    )


def late_readings(
    readings: DataFrame,
    allowed_disorder: int = 1,
    order: Sequence[str] = ARRIVAL_ORDER,
    rows_per_block: int | None = None,
    sizing: DataFrame | None = None,
    copy_key: Sequence[str] | None = None,
) -> DataFrame:
    """Readings that arrive behind the event-time watermark.

    ``max_seen`` is the largest timestamp among all earlier readings in
    arrival order, over every sensor and partition; a reading is late when
    ``timestamp < max_seen - allowed_disorder``.  Future-dated readings
    (timestamp after the arrival second, which covers millisecond values)
    are ignored, also for ``max_seen``.

    The running maximum is a global ordered scan: arrival-time blocks get
    local maxima in parallel and a prefix over the (few) blocks joins back.

    ``copy_key`` (say, the message key) marks redelivered copies still in
    ``readings``; they are removed inside the scan's own shuffle.
    """
    arrived_second = F.floor(F.unix_micros(F.col("arrived_at")) / F.lit(1_000_000)).cast("bigint")
    current = readings.filter(F.col("timestamp") <= arrived_second)
    scanned = ordered_scan(
        current,
        [],
        order,
        position=None,
        maxes_before={"max_seen": "timestamp"},
        rows_per_block=rows_per_block,
        sizing=sizing,
        copy_key=copy_key,
    )
    late = scanned.filter(F.col("timestamp") + allowed_disorder < F.col("max_seen"))
    return late.select(
        "partition", "offset", "id", "timestamp", "max_seen", wrapping_subtract(F.col("max_seen"), F.col("timestamp")).alias("behind")
    )
