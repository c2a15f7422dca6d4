"""Clean readings: one spelling per sensor, one time unit and each reading once."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.parsing import JAVA_TRIM_CHARS
from sensorflow.operators.ordered import ordered_scan
from sensorflow.operators.readings import ARRIVAL_ORDER

# Timestamps of at least this magnitude are milliseconds, smaller ones seconds.
MILLIS_FROM = 10**11


def clean_id(sensor: Column) -> Column:
    """The id without outer white space (U+0000 to U+0020, U+00A0) and with A to Z in lower case."""
    trimmed = F.btrim(sensor, F.lit(JAVA_TRIM_CHARS + "\u00a0"))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def event_millis(timestamp: Column) -> Column:
    """Event time in milliseconds from a timestamp in seconds or milliseconds."""
    seconds = (timestamp > -MILLIS_FROM) & (timestamp < MILLIS_FROM)
    return F.when(seconds, timestamp * 1000).otherwise(timestamp)


def first_sent(readings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Of clean readings equal in sensor, event time and temperature, the first to arrive.

    The earliest of several pieces' earliest is the earliest of all, so the
    results of pieces can be put together and reduced again.
    """
    kept = F.min_by(F.struct(*order, "temperature"), F.struct(*order)).alias("_kept")
    return (
        readings.withColumn("_value", F.col("temperature"))
        .groupBy("sensor_id", "event_ms", "_value")
        .agg(kept)
        .select("_kept.partition", "_kept.offset", "_kept.arrived_at", "sensor_id", "event_ms", "_kept.temperature")
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Columns: partition, offset, arrived_at, sensor_id, event_ms, temperature."""
    return first_sent(
        readings.select(
            *ARRIVAL_ORDER,
            clean_id(F.col("id")).alias("sensor_id"),
            event_millis(F.col("timestamp")).alias("event_ms"),
            "temperature",
        )
    )


def freezing_episodes(
    clean: DataFrame, below: float = 32.0, rows_per_block: int | None = None, sizing: DataFrame | None = None
) -> DataFrame:
    """Longest runs of a sensor's readings below ``below``, in order of event time, and when each thawed.

    The warm readings are numbered; a run lies between two of them and takes
    the number of the one before.  The warm reading after it reports its time
    under the same number, so one aggregation joins a run with its thaw.
    ``sizing`` may be the readings before they were cleaned, which cost less to
    count; it has ``sensor_id``, ``event_ms`` and the arrival order.

    Columns: partition and offset of the run's first reading, sensor_id,
    start_ms, end_ms, readings, min_temperature, thaw_ms (null: none yet).
    """
    order = ["event_ms", *ARRIVAL_ORDER]
    cold = F.col("temperature") < below
    marked = clean.withColumn("_warm", F.when(cold, 0).otherwise(1))
    numbered = ordered_scan(
        marked, ["sensor_id"], order, position=None, sums={"_run": "_warm"}, rows_per_block=rows_per_block, sizing=sizing
    )
    return (
        numbered.groupBy("sensor_id", (F.col("_run") - F.col("_warm")).alias("_run"))
        .agg(
            F.min(F.when(cold, F.struct(*order))).alias("_first"),
            F.max(F.when(cold, F.col("event_ms"))).alias("end_ms"),
            F.count(F.when(cold, 1)).alias("readings"),
            F.min(F.when(cold, F.col("temperature"))).alias("min_temperature"),
            F.max(F.when(~cold, F.col("event_ms"))).alias("thaw_ms"),
        )
        .filter(F.col("readings") > 0)
        .select(
            "_first.partition",
            "_first.offset",
            "sensor_id",
            F.col("_first.event_ms").alias("start_ms"),
            "end_ms",
            "readings",
            "min_temperature",
            "thaw_ms",
        )
    )


def longest_silence(
    readings: DataFrame,
    feed_end: Column,
    rows_per_block: int | None = None,
    sizing: DataFrame | None = None,
    copy_key: Sequence[str] | None = None,
) -> DataFrame:
    """Per sensor, the longest time between two arrivals, or between the last one and ``feed_end``.

    Of equally long silences the earliest counts.  ``readings`` and
    ``sizing`` have ``sensor_id`` and the arrival order.  ``copy_key`` marks
    redelivered copies still in ``readings``, as in ``ordered_scan``.

    Columns: sensor_id, readings, last_arrived, silent_from, silent_to,
    ongoing (the silence lasts until ``feed_end``).
    """
    scanned = ordered_scan(
        readings.select("sensor_id", *ARRIVAL_ORDER),
        ["sensor_id"],
        ARRIVAL_ORDER,
        position=None,
        lags={"_before": "arrived_at"},
        rows_per_block=rows_per_block,
        sizing=sizing,
        copy_key=copy_key,
    )
    length = F.unix_micros("arrived_at") - F.unix_micros("_before")
    gap = F.when(
        F.col("_before").isNotNull(),
        F.struct(length.alias("length"), (-F.unix_micros("_before")).alias("early"),
                 F.col("_before").alias("start"), F.col("arrived_at").alias("end")),
    )
    sensors = scanned.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("arrived_at").alias("last_arrived"), F.max(gap).alias("_gap")
    )
    since_last = F.unix_micros(feed_end) - F.unix_micros("last_arrived")
    ongoing = F.coalesce(since_last > F.col("_gap.length"), F.lit(True))
    return sensors.select(
        "sensor_id",
        "readings",
        "last_arrived",
        F.when(ongoing, F.col("last_arrived")).otherwise(F.col("_gap.start")).alias("silent_from"),
        F.when(ongoing, feed_end).otherwise(F.col("_gap.end")).alias("silent_to"),
        ongoing.alias("ongoing"),
    )


def audit_latest(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each sensor's latest reading with the temperature a table has stored for it.

    ``latest``: id, temperature, arrived_at.  ``stored``: sensor_id,
    temperature.  Status: ``missing`` (not stored), ``unseen`` (stored, no
    reading), ``current`` (equal) or ``stale`` (different, or null is stored).
    """
    seen = latest.select(F.col("id"), F.col("temperature").alias("latest_temperature"),
                         F.col("arrived_at").alias("last_arrived"))
    rows = stored.select("sensor_id", F.col("temperature").alias("stored_temperature"))
    status = (
        F.when(F.col("sensor_id").isNull(), "missing")
        .when(F.col("id").isNull(), "unseen")
        .when(F.col("stored_temperature") == F.col("latest_temperature"), "current")
        .otherwise("stale")
    )
    return rows.join(seen, F.col("sensor_id") == F.col("id"), "full_outer").select(
        F.coalesce("sensor_id", "id").alias("sensor_id"),
        status.alias("status"),
        "stored_temperature",
        "latest_temperature",
        "last_arrived",
    )
