"""Small readings tables: the six-line sensor sample and an edge-case set."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators.readings import valid_readings

BASE = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)

# The six sample lines of the sensor text file (CRLF endings; the last has none).
SAMPLE_LINES = [
    "sensor_1, 1547718199, 25.6\r",
    "sensor_2, 1547718239, 24.6\r",
    "sensor_3, 1547718249, 32.6\r",
    "sensor_4, 1547718259, 36.6\r",
    "sensor_5, 1547718269, 38.6\r",
    "sensor_5, 1547718269, 38.6",
]

# (seq, id, timestamp, temperature): boundaries of thresholds, prefixes, windows and timers.
EDGE_ROWS = [
    (1, "sensor_1", 100, 20.0),
    (2, "sensor_1", 103, 30.0),
    (3, "sensor_10", 104, 5.0),
    (4, "sensor_1", 109, 41.0),
    (5, "sensor_1", 110, 32.0),
    (6, "sensor_10", 111, 16.0),
    (7, "sensor_10", 112, 4.0),
    (8, "sensor_2", 113, -11.0),
]


def feed_of_lines(spark: SparkSession, lines) -> DataFrame:
    """A one-partition feed: offset = line number from 1, arrival one second apart."""
    rows = [(0, i + 1, BASE + datetime.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "partition int, offset long, arrived_at timestamp, line string")


def sample_readings(spark: SparkSession) -> DataFrame:
    return valid_readings(feed_of_lines(spark, SAMPLE_LINES))


def edge_readings(spark: SparkSession) -> DataFrame:
    lines = [f"{rid},{ts},{temp}" for _, rid, ts, temp in EDGE_ROWS]
    return valid_readings(feed_of_lines(spark, lines))
