"""Jobs over metric events (``metric_tags``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators.metrics import tag_quality
from sensorflow.sinks.kafka import json_tag_messages
from sensorflow.sources.tables import read_table


def tag_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON tag messages sent to the metric topic, one per event with tags."""
    return json_tag_messages(read_table(spark, data_dir, "metric_tags"))


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric name: events, null and empty tag maps, tag entries, blank values, distinct keys."""
    return tag_quality(read_table(spark, data_dir, "metric_tags"))
