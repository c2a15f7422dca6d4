"""Readers for the raw tables and feeds, batch and streaming."""

from sensorflow.sources.tables import read_table, stream_table
from sensorflow.sources.text import read_text_files, stream_text_files
from sensorflow.sources.collection import readings_from_records
from sensorflow.sources.kafka import kafka_stream

__all__ = [
    "kafka_stream",
    "read_table",
    "read_text_files",
    "readings_from_records",
    "stream_table",
    "stream_text_files",
]
