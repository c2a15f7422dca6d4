"""Plain text files read one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import prepare
from sensorflow.sources.tables import trigger_limit


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``file string, line string``.

    Lines split on ``\\n``, ``\\r\\n`` or ``\\r`` as Spark's text source does.
    """
    prepare(spark)
    return spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def stream_text_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files dropped into ``path`` as an unbounded stream of lines."""
    prepare(spark)
    reader = spark.readStream.format("text").option(*trigger_limit(spark, max_files_per_trigger))
    return reader.load(path).select(F.col("value").alias("line"))
