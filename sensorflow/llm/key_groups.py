"""Sorted Arrow batches as numpy columns in which no key group is cut."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, least: int = 200_000) -> Iterator[list[np.ndarray]]:
    """Columns of about ``least`` rows or more, cut only where one of the first ``keys`` columns changes.

    The partition must be sorted by those columns.  Rows of an unfinished group
    wait for the next batch.
    """
    held: list[list[np.ndarray]] = []
    rows = 0

    def joined() -> list[np.ndarray]:
        return [np.concatenate(parts) for parts in zip(*held, strict=True)]

    for batch in batches:
        if not len(batch):
            continue
        held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        rows += len(batch)
        if rows < least:
            continue
        columns = joined()
        change = np.zeros(rows, dtype=bool)
        for column in columns[:keys]:
            change[1:] |= column[1:] != column[:-1]
        cuts = np.flatnonzero(change)
        cut = int(cuts[-1]) if len(cuts) else 0
        if cut:
            yield [column[:cut] for column in columns]
        held, rows = [[column[cut:].copy() for column in columns]], rows - cut
    if rows:
        yield joined()
