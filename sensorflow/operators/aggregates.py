"""Grouped aggregates over readings: windows, daily statistics, sketches.

All of them combine partial results map-side before the shuffle, so a hot
sensor costs one partial row per input partition, not its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.wrapping import wrapping_add, wrapping_subtract
from sensorflow.operators.readings import ARRIVAL_ORDER


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exact for all longs."""
    whole = F.call_function("div", value, F.lit(divisor).cast("bigint"))
    return whole - (value % F.lit(divisor) < 0).cast("int")


def window_start(instant: Column, size_seconds: int) -> Column:
    """The largest multiple of the window size that is not above the instant."""
    return wrapping_subtract(instant, F.pmod(instant, F.lit(size_seconds).cast("bigint")))


# Clocks a window can follow, as epoch seconds of each reading.
WINDOW_TIMES = ("event", "arrival", "processing")


def window_time(time: str = "event") -> Column:
    """The instant that places a reading in a window, in epoch seconds.

    - ``event``: the reading's own timestamp; repeatable, and late readings
      still land in their window.
    - ``arrival``: when the message was appended to the feed (broker time),
      the replayable stand-in for the wall clock of the ingesting job.
    - ``processing``: the wall clock when the rows are processed; in a stream
      every row of one micro-batch shares its batch time, so a replayed batch
      may land in other windows.
    """
    if time == "event":
        return F.col("timestamp")
    if time == "arrival":
        return floor_div(F.unix_micros(F.col("arrived_at")), 1_000_000)
    if time == "processing":
        return F.unix_seconds(F.current_timestamp())
    raise ValueError(f"window time must be one of {WINDOW_TIMES}, not {time!r}")


def tumbling_windows(
    readings: DataFrame, size_seconds: int = 10, order: Sequence[str] = ARRIVAL_ORDER, time: str = "event"
) -> DataFrame:
    """Per id and window ``[start, start + size)``: min, last and count.

    ``window_start = floor(t / size) * size`` in epoch seconds, where ``t``
    is the reading's ``time`` (see ``window_time``; the reading's own
    timestamp by default).  The last temperature is the one of the window's
    last reading in arrival order.  Every reading counts, however late it
    arrives.
    """
    start = window_start(window_time(time), size_seconds)
    return (
        readings.withColumn("window_start", start)
        .groupBy("id", "window_start")
        .agg(
            F.min("temperature").alias("min_temperature"),
            F.max_by("temperature", F.struct(*order)).alias("last_temperature"),
            F.count(F.lit(1)).alias("readings"),
        )
        .select(
            "id",
            "window_start",
            wrapping_add(F.col("window_start"), F.lit(size_seconds).cast("bigint")).alias("window_end"),
            "min_temperature",
            "last_temperature",
            "readings",
        )
    )


def window_partials(
    readings: DataFrame, size_seconds: int = 10, order: Sequence[str] = ARRIVAL_ORDER, time: str = "event"
) -> DataFrame:
    """Mergeable window aggregates of a slice of the readings (one micro-batch, say).

    Per (id, window_start): min temperature, the last temperature with its
    arrival key, and the count.  ``merge_window_partials`` combines slices
    into exactly what ``tumbling_windows`` gives on all readings at once.
    """
    start = window_start(window_time(time), size_seconds)
    last_key = F.struct(*order)
    return (
        readings.withColumn("window_start", start)
        .groupBy("id", "window_start")
        .agg(
            F.min("temperature").alias("min_temperature"),
            F.max_by("temperature", last_key).alias("last_temperature"),
            F.max(last_key).alias("last_key"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def merge_window_partials(partials: DataFrame, size_seconds: int = 10) -> DataFrame:
    """Combine window partials: min of minima, the latest last value, summed counts."""
    return (
        partials.groupBy("id", "window_start")
        .agg(
            F.min("min_temperature").alias("min_temperature"),
            F.max_by("last_temperature", "last_key").alias("last_temperature"),
            F.sum("readings").alias("readings"),
        )
        .select(
            "id",
            "window_start",
            wrapping_add(F.col("window_start"), F.lit(size_seconds).cast("bigint")).alias("window_end"),
            "min_temperature",
            "last_temperature",
            "readings",
        )
    )


def daily_stats(readings: DataFrame) -> DataFrame:
    """Per id and UTC day number of the reading's own timestamp: count, min, max, mean."""
    return (
        readings.withColumn("day", floor_div(F.col("timestamp"), 86_400))
        .groupBy("id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("mean_temperature"),
        )
    )


def count_per_day(rows: DataFrame, key: str = "id", name: str = "alerts") -> DataFrame:
    """Rows per key and UTC day number of their timestamp."""
    return (
        rows.withColumn("day", floor_div(F.col("timestamp"), 86_400))
        .groupBy(key, "day")
        .agg(F.count(F.lit(1)).alias(name))
    )


def freezing_counts(readings: DataFrame, below: float = 32.0) -> DataFrame:
    """Per id: readings below ``below`` (alerts) and the rest (passed)."""
    cold = F.col("temperature") < below
    return readings.groupBy("id").agg(
        F.count(F.when(cold, F.lit(1))).alias("alerts"),
        F.count(F.when(~cold, F.lit(1))).alias("passed"),
    )


def route_counts(routed: DataFrame) -> DataFrame:
    """Per id: rows routed high and rows routed low."""
    return routed.groupBy("id").agg(
        F.count(F.when(F.col("route") == "high", F.lit(1))).alias("high"),
        F.count(F.when(F.col("route") == "low", F.lit(1))).alias("low"),
    )


def approx_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per id: exact count and approximate median and 95th percentile.

    ``percentile_approx`` returns actual values whose rank is within
    ``n / accuracy`` of the target; its sketches merge map-side.
    """
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (
        readings.groupBy("id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_sensors_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event hour: exact readings and estimated distinct sensors (HyperLogLog++)."""
    return (
        readings.withColumn("hour", floor_div(F.col("timestamp"), 3_600))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("id", rsd).cast("double").alias("sensors"),
        )
    )


def arrival_lag(readings: DataFrame, delayed_after: float = 60.0) -> DataFrame:
    """Per id: readings, mean and max lag from event time to arrival, and slow ones.

    Lag is ``arrived_at - timestamp`` in seconds with microseconds kept,
    computed in exact decimal arithmetic.  Future-dated readings (negative
    lag, which includes millisecond timestamps) are left out.
    """
    micros = F.unix_micros(F.col("arrived_at"))
    arrived_second = floor_div(micros, 1_000_000)
    kept = readings.filter(F.col("timestamp") <= arrived_second)
    lag = (
        (micros.cast("decimal(38,0)") - F.col("timestamp").cast("decimal(38,0)") * F.lit(1_000_000))
        / F.lit(1_000_000)
    ).cast("double")
    return (
        kept.withColumn("_lag", lag)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("_lag").alias("mean_lag"),
            F.max("_lag").alias("max_lag"),
            F.count(F.when(F.col("_lag") > delayed_after, F.lit(1))).alias("delayed"),
        )
    )
