"""Metric events whose tags travel as string maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_quality(metrics: DataFrame) -> DataFrame:
    """Per metric name (lower-cased): events and what their tag maps hold.

    Counts events, events with a null map and with an empty map, tag entries,
    entries whose value is null or the empty string, and distinct tag keys.
    Maps are exploded with their events kept (an event without entries gives
    one row with no key), so one grouped aggregation, combined map-side,
    computes every count; a hot metric name costs one partial row per input
    partition plus its distinct keys.
    """
    exploded = metrics.select(
        F.lower(F.col("name")).alias("metric"),
        F.col("tags").isNull().alias("_null_map"),
        F.posexplode_outer("tags").alias("_pos", "_key", "_value"),
    )
    first_row = F.col("_pos").isNull() | (F.col("_pos") == 0)
    entry = F.col("_pos").isNotNull()
    return exploded.groupBy("metric").agg(
        F.count(F.when(first_row, F.lit(1))).alias("events"),
        F.count(F.when(F.col("_null_map"), F.lit(1))).alias("null_tags"),
        F.count(F.when(~F.col("_null_map") & ~entry, F.lit(1))).alias("empty_tags"),
        F.count(F.when(entry, F.lit(1))).alias("tags"),
        F.count(F.when(entry & F.col("_value").isNull(), F.lit(1))).alias("null_values"),
        F.count(F.when(F.col("_value") == "", F.lit(1))).alias("empty_values"),
        F.count_distinct("_key").alias("distinct_keys"),
    )
