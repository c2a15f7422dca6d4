"""Parquet tables of the event feeds.

A table ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a folder
of part files).  Reads are lazy: Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from sensorflow.schemas import TABLES
from sensorflow.session import prepare

# Session setting bounding the input bytes of one stream micro-batch when no
# file count is given, and its default (1 GiB of Parquet files).
MAX_BYTES_PER_TRIGGER_CONF = "sensorflow.stream.maxBytesPerTrigger"
DEFAULT_MAX_BYTES_PER_TRIGGER = str(1 << 30)


def trigger_limit(spark: SparkSession, max_files_per_trigger: int | None) -> tuple[str, str]:
    """The file-stream option that bounds one micro-batch.

    A key's rows of one micro-batch reach a single Python state function, so
    an unbounded first batch over a large backlog would put a hot sensor's
    whole history into one worker.  A file count wins when given; otherwise
    the byte bound from the session (or the default) applies.
    """
    if max_files_per_trigger:
        return "maxFilesPerTrigger", str(int(max_files_per_trigger))
    return "maxBytesPerTrigger", spark.conf.get(MAX_BYTES_PER_TRIGGER_CONF, DEFAULT_MAX_BYTES_PER_TRIGGER)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    source: str | DataFrame,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as an unbounded stream.

    A ``source`` that is a streaming DataFrame with the table's columns, such
    as ``sources.kafka.kafka_stream``, is taken as it is.

    New files dropped into the folder are picked up by later micro-batches;
    the streaming checkpoint records which files were consumed, so a restart
    neither skips nor repeats a file.  Micro-batches are bounded by
    ``max_files_per_trigger`` or else by bytes (see ``trigger_limit``).  The table is
    every file or folder of part files called ``<name>.parquet`` or
    ``<name>-*.parquet``.
    """
    if isinstance(source, DataFrame):
        prepare(spark)
        return source
    if name is None or name not in TABLES:
        raise ValueError(f"unknown table {name!r}; a stream needs a declared schema")
    prepare(spark)
    reader = spark.readStream.schema(TABLES[name])
    reader = reader.option(*trigger_limit(spark, max_files_per_trigger))
    return reader.parquet(posixpath.join(source, f"{name}{{.parquet,-*.parquet}}"))
