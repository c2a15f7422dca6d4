"""Tumbling windows that close: each result is given once, and late readings become corrections.

Event time is the largest timestamp seen so far, in order of arrival and less the
allowed disorder.  Once it has passed a window's end, the window closes.  Readings
that come for it later are aggregated into a separate output, so that the final
result plus its corrections is always the window over all readings.

Besides the two outputs, every micro-batch writes the windows still open (those of
the last seconds of the feed) and the largest timestamp, which the next one reads.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.operators.aggregates import floor_div, window_start
from sensorflow.operators.ordered import ordered_scan
from sensorflow.operators.readings import ARRIVAL_ORDER
from sensorflow.sinks.files import echo_rows
from sensorflow.sources.tables import stream_table
from sensorflow.streaming.jobs import BATCH_FOLDER, read_batches, run, stream_readings, write_batch

FINAL, CORRECTIONS, OPEN, PROGRESS = "final", "corrections", "open", "progress"


def _passed(max_seen: Column, size_seconds: int, allowed_disorder: int) -> Column:
    """Whether event time has passed the end of the window."""
    end = F.col("window_start").cast("decimal(20,0)") + size_seconds  # may lie beyond what a long holds
    return F.coalesce(end <= max_seen.cast("decimal(20,0)") - allowed_disorder, F.lit(False))


def _earliness() -> Column:
    """The place in order of arrival, larger for earlier readings."""
    return F.struct(*[F.bitwise_not(part) for part in (F.unix_micros("arrived_at"), F.col("partition"), F.col("offset"))])


def _steps(readings: DataFrame, still_open: Column) -> DataFrame:
    """The earliest reading that closed all windows before a given one, for those that have readings or were next to close."""
    earliest = readings.groupBy("window_start", still_open.alias("still_open")).agg(F.max(_earliness()).alias("passing"))
    own = F.struct("window_start", F.when(F.lit(False), F.col("passing")).alias("passing"))
    left_open = F.struct(F.col("still_open").alias("window_start"), "passing")
    steps = earliest.select(F.inline(F.array(own, left_open))).where("window_start is not null")
    return steps.groupBy("window_start").agg(F.max("passing").alias("passing"))


def _passings(readings: DataFrame, size_seconds: int, allowed_disorder: int) -> DataFrame:
    """For each window that has readings, the earliest one that took event time past its end (null: none).

    Readings are first reduced to the earliest of every ten seconds or so, so that
    what is put in order grows with the time they cover, not with their number.
    """
    behind = F.try_subtract("timestamp", F.lit(allowed_disorder).cast("bigint"))
    still_open = F.try_subtract(behind, F.pmod(behind, F.lit(size_seconds).cast("bigint")))
    latest_first = _steps(readings, still_open).withColumn("back", F.bitwise_not("window_start")).persist()
    try:
        scanned = ordered_scan(latest_first, [], ["back"], position=None, maxes_before={"passed_by": "passing"})
        passings = scanned.select("window_start", "passed_by").where("passed_by is not null").persist()
        passings.count()  # its size then decides how it is joined
    finally:
        latest_first.unpersist()
    return passings


def _merged(partials: DataFrame) -> DataFrame:
    return partials.groupBy("id", "window_start", "late").agg(
        F.min("min_temperature").alias("min_temperature"),
        F.max_by("last_temperature", "last_key").alias("last_temperature"),
        F.max("last_key").alias("last_key"),
        F.sum("readings").alias("readings"),
    )


def final_window_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    size_seconds: int = 10,
    allowed_disorder: int = 1,
    max_files_per_trigger: int | None = None,
    echo: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-sensor windows, printed and written to ``final`` when they close; late readings go to ``corrections``.

    The feed must come in order of arrival; how it falls into micro-batches
    changes nothing.  Readings dated after their arrival do not move event time.
    """
    roots = {name: posixpath.join(output_dir, name) for name in (FINAL, CORRECTIONS, OPEN, PROGRESS)}

    def before(name: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(posixpath.join(roots[name], BATCH_FOLDER.format(batch_id - 1)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_start", window_start(F.col("timestamp"), size_seconds)).persist()
        held = [rows]
        try:
            current = rows.where(F.col("timestamp") <= floor_div(F.unix_micros("arrived_at"), 1_000_000))
            earlier = before(PROGRESS, batch_id).first()["max_seen"] if batch_id else None
            max_seen = current.agg(F.greatest(F.max("timestamp"), F.lit(earlier).cast("long"))).first()[0]
            held.append(passings := _passings(current, size_seconds, allowed_disorder))
            late = _passed(F.lit(earlier), size_seconds, allowed_disorder) | F.coalesce(
                F.col("passed_by") > _earliness(), F.lit(False)
            )
            parts = rows.join(passings, "window_start", "left").select(
                "id", "window_start", late.alias("late"), F.col("temperature").alias("min_temperature"),
                F.col("temperature").alias("last_temperature"), F.struct(*ARRIVAL_ORDER).alias("last_key"),
                F.lit(1).cast("bigint").alias("readings"),
            )
            if batch_id:
                parts = parts.unionByName(before(OPEN, batch_id).withColumn("late", F.lit(False)))
            held.append(windows := _merged(parts).persist())
            closed = _passed(F.lit(max_seen), size_seconds, allowed_disorder)
            write_batch(windows.where("late").drop("late"), roots[CORRECTIONS], batch_id)
            on_time = windows.where("not late").drop("late")
            progress = spark.range(1, numPartitions=1).select(F.lit(max_seen).cast("long").alias("max_seen"))
            write_batch(progress, roots[PROGRESS], batch_id)
            write_batch(on_time.where(~closed), roots[OPEN], batch_id)
            write_batch(final := on_time.where(closed), roots[FINAL], batch_id)
            if echo:
                _print(final)
        finally:
            for frame in held:
                frame.unpersist()

    readings = stream_readings(stream_table(spark, source, "sensor_feed", max_files_per_trigger), more_state=False)
    return run(readings, handle, checkpoint_dir, available_now, "final_windows")


def _print(windows: DataFrame) -> None:
    echo_rows(windows.select("id", "window_start", "min_temperature", "last_temperature", "readings"), "final window")


def close_windows(spark: SparkSession, output_dir: str, echo: bool = True) -> None:
    """Close the windows still open when the feed has ended.

    Should the stream be resumed all the same, its next micro-batch replaces
    these results with the right ones.
    """
    last = spark.read.parquet(posixpath.join(output_dir, PROGRESS)).agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    left = spark.read.parquet(posixpath.join(output_dir, OPEN, BATCH_FOLDER.format(last)))
    write_batch(left, posixpath.join(output_dir, FINAL), last + 1)
    if echo:
        _print(left)


def read_final_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every closed or corrected window: its final result, and the one with late readings."""
    final, late = (read_batches(spark, posixpath.join(output_dir, name)) for name in (FINAL, CORRECTIONS))
    parts = final.withColumn("final", F.lit(True)).unionByName(late.withColumn("final", F.lit(False)))
    on_time = F.col("final")
    return parts.groupBy("id", "window_start").agg(
        F.min(F.when(on_time, F.col("min_temperature"))).alias("final_min"),
        F.max_by("last_temperature", F.when(on_time, F.col("last_key"))).alias("final_last"),
        F.sum(F.when(on_time, F.col("readings")).otherwise(0)).alias("final_readings"),
        F.sum(F.when(on_time, 0).otherwise(F.col("readings"))).alias("late_readings"),
        F.min("min_temperature").alias("min_temperature"),
        F.max_by("last_temperature", "last_key").alias("last_temperature"),
        F.sum("readings").alias("readings"),
    )
