"""Latest value per key kept in a Redis hash."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.formatting import java_double_text
from sensorflow.operators.rolling import latest_by_key
from sensorflow.sinks.partitions import write_partitions


def latest_hash_fields(readings: DataFrame, hash_name: str = "sensor_temperature") -> DataFrame:
    """Final hash content: one field per id holding its last temperature as text.

    Only the last write per id survives ``HSET``, so the payload is reduced
    to it before sending; replaying any batch leaves the same content.
    """
    latest = latest_by_key(readings)
    return latest.select(
        F.lit(hash_name).alias("hash"),
        F.col("id").alias("field"),
        java_double_text(F.col("temperature")).alias("value"),
    )


class RedisHashClient:
    """Pipelined ``HSET`` through the ``redis`` package (imported on the executor)."""

    def __init__(self, host: str = "localhost", port: int = 6379, db: int = 0):
        import redis  # optional dependency

        self._conn = redis.Redis(host=host, port=port, db=db)

    def send(self, rows) -> None:
        pipe = self._conn.pipeline(transaction=False)
        for row in rows:
            pipe.hset(row["hash"], row["field"], row["value"])
        pipe.execute()

    def close(self) -> None:
        self._conn.close()


def write_redis_hash(fields: DataFrame, client_factory: Callable[[], Any] = RedisHashClient) -> None:
    """Set each ``(hash, field, value)``; one client and pipeline per partition."""
    write_partitions(fields, client_factory)
