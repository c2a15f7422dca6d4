"""One all-string document per reading in a search index."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.formatting import java_double_text
from sensorflow.sinks.partitions import write_partitions


def reading_documents(readings: DataFrame) -> DataFrame:
    """Documents ``{sensor_id, temperature, ts}`` (all strings) with their message key.

    ``doc_id`` (``partition-offset``) makes indexing idempotent: a replayed
    batch overwrites, it does not add a second copy.  Two messages with the
    same line stay two documents.
    """
    return readings.select(
        "partition",
        "offset",
        F.col("id").alias("sensor_id"),
        java_double_text(F.col("temperature")).alias("temperature"),
        F.col("timestamp").cast("string").alias("ts"),
        F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("doc_id"),
    )


class BulkIndexClient:
    """Bulk indexing through the ``elasticsearch`` package (imported on the executor)."""

    def __init__(self, hosts: list[str], index: str = "sensor", doc_type: str = "readingdata"):
        from elasticsearch import Elasticsearch, helpers  # optional dependency

        self._es = Elasticsearch(hosts)
        self._helpers = helpers
        self._index = index
        self._type = doc_type

    def send(self, rows) -> None:
        actions = [
            {
                "_index": self._index,
                "_type": self._type,
                "_id": row["doc_id"],
                "_source": {"sensor_id": row["sensor_id"], "temperature": row["temperature"], "ts": row["ts"]},
            }
            for row in rows
        ]
        self._helpers.bulk(self._es, actions)

    def close(self) -> None:
        self._es.close()


def write_search_index(documents: DataFrame, client_factory: Callable[[], Any]) -> None:
    """Index documents in bulk; one client per partition."""
    write_partitions(documents, client_factory)
