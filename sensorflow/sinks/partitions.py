"""Delivering rows to an external service one partition at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row


class BatchClient(Protocol):
    """What ``write_partitions`` needs from a client."""

    def send(self, rows: list[Row]) -> None: ...

    def close(self) -> None: ...


def _batches(rows: Iterable[Row], size: int) -> Iterator[list[Row]]:
    batch: list[Row] = []
    for row in rows:
        batch.append(row)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def write_partitions(df: DataFrame, client_factory: Callable[[], Any], batch_size: int = 500) -> None:
    """Send every row through a client made once per partition, in batches.

    ``client_factory`` runs on the executors; it must be picklable and
    return an object with ``send(rows)`` and ``close()``.  Writes must be
    idempotent (keyed upserts or documents with ids) because a retried task
    sends its partition again.
    """

    def deliver(rows: Iterable[Row]) -> None:
        client = client_factory()
        try:
            for batch in _batches(rows, batch_size):
                client.send(batch)
        finally:
            client.close()

    df.foreachPartition(deliver)
