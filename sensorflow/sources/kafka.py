"""Kafka topic as a stream of text messages.

Requires the ``spark-sql-kafka`` connector on the classpath.  The message
value is kept as text, with the topic partition and offset that give each
partition's arrival order, so a restart resumes from the checkpointed offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(bootstrap_servers: str, topic: str, group_id: str | None = None) -> dict[str, str]:
    """Reader options for one topic consumed with a consumer group id."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    return options


def kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str = "sensor", group_id: str | None = None
) -> DataFrame:
    """Messages of ``topic`` as ``partition, offset, arrived_at, line``."""
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, group_id)).load()
    return raw.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("line"),
    )
