"""Small typed tables built from records held by the caller."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sensorflow.schemas import SENSOR_READING


def readings_from_records(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """``(id, timestamp, temperature)`` tuples as a typed readings table.

    Meant for fixtures and configuration-sized inputs; real feeds come from
    ``read_table`` or a stream.
    """
    return spark.createDataFrame(list(records), SENSOR_READING)
