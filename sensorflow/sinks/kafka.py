"""Kafka payloads and writer.

The writer needs the ``spark-sql-kafka`` connector on the classpath.
Kafka delivery is at-least-once: a retried task or micro-batch may send a
message again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.formatting import reading_text


def reading_text_messages(readings: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``SensorReading(id,timestamp,temperature)`` text per reading, with a null key."""
    value = reading_text(F.col("id"), F.col("timestamp"), F.col("temperature"))
    return readings.select(*keep, value.alias("value"))


def json_tag_messages(metrics: DataFrame) -> DataFrame:
    """Each non-null tag map as a JSON object; entries with null values are left out."""
    present = metrics.filter(F.col("tags").isNotNull())
    cleaned = F.map_filter(F.col("tags"), lambda k, v: v.isNotNull())
    return present.select("metric_id", F.to_json(cleaned).alias("value"))


def write_kafka(payload: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send the ``value`` column to ``topic`` with a null key (batch tables)."""
    (
        payload.select(F.lit(None).cast("string").alias("key"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
