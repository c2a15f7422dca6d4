"""Pack tokenised documents into training sequences by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tokens import shared_tokenizer
from sensorflow.session import prepare

PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], windows: int) -> list[tuple[int, object]]:
    """Deal the sizes into ``windows`` near-equal sums; return ``(sum, items)`` of each filled one, fullest first.

    Every item starts as a partial partition with one filled window.  The two
    partitions with the largest imbalances are merged over and over, the
    fullest window of one with the emptiest of the other.  Items of merged
    windows are nested pairs; ``leaves`` lists them.
    """
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, ours = heapq.heappop(heap)
        _, _, theirs = heap[0]
        # Only so many windows of either side meet a filled one.
        shared = max(0, len(ours) + len(theirs) - windows)
        alone, others = len(ours) - shared, len(theirs) - shared
        merged = [(a + b, (x, y)) for (a, x), (b, y) in zip(ours[alone:], reversed(theirs[others:]), strict=True)]
        merged += ours[:alone]
        merged += theirs[:others]
        merged.sort(key=itemgetter(0), reverse=True)
        emptiest = merged[-1][0] if len(merged) == windows else 0
        heapq.heapreplace(heap, (emptiest - merged[0][0], made, merged))
        made += 1
    return heap[0][2] if heap else []


def leaves(nested: object) -> list[int]:
    """The items of nested pairs, of any depth."""
    found, waiting = [], [nested]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting.extend(node)
        else:
            found.append(node)
    return found


def pack_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items of each window; the window count rises until no sum exceeds the capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = difference(sizes, windows)
        if not dealt or dealt[0][0] <= capacity:
            return [leaves(items) for _, items in dealt]
        windows += 1


class _Packer:
    """Cuts documents into pieces and packs them in groups of windows, in bounded memory."""

    def __init__(self, capacity: int, group: int, first_sequence: int) -> None:
        self.capacity, self.next_sequence = capacity, first_sequence
        self.most = max(1, capacity // 4)  # of a piece: several go into a window, so sums come out near-equal
        self.target = group * capacity - group * capacity // 200
        self.waiting: list[tuple] = []
        self.filled = 0
        self.rows: list[tuple] = []

    def _emit(self, piece: tuple, offset: int) -> None:
        doc, start, ids, total = piece
        self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_sequence, offset))

    def add(self, doc: object, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.capacity:
            self._emit((doc, start, ids[start : start + self.capacity], total), 0)
            self.next_sequence += 1
            start += self.capacity
        while start < total:
            size = min(self.most, total - start, self.target - self.filled)
            self.waiting.append((doc, start, ids[start : start + size], total))
            start += size
            self.filled += size
            if self.filled == self.target:
                self.close()

    def close(self) -> None:
        for items in pack_windows([len(piece[2]) for piece in self.waiting], self.capacity) if self.waiting else []:
            offset = 0
            for item in items:
                self._emit(self.waiting[item], offset)
                offset += len(self.waiting[item][2])
            self.next_sequence += 1
        self.waiting, self.filled = [], 0


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    group: int = 64,
) -> DataFrame:
    """One row per piece of a document and its place in a training sequence.

    A document's ids are its text's, then ``end_id``.  Full windows are cut off
    it first; what is left is cut into pieces of at most a quarter window, and
    the pieces of about ``group`` windows are packed together by differencing.
    Each task packs the rows it reads, so nothing is shuffled.  A sequence is
    to be padded to ``capacity`` unless its length is a power of two.

    Returns ``id_col``, ``start`` (the document's ids before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (gapless from 0).  Sequence
    ids are unique, not dense.  The pieces of a sequence always come from one
    task; write the result once and read it back rather than computing it twice.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    A null or empty text is the end id alone.  Repeated rows are packed each;
    other columns are ignored; an empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(path)
        packer = _Packer(capacity, group, TaskContext.get().partitionId() << 40)
        id_type = pa.int64()

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) if packer.rows else [[]] * len(names)
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names
            )

        for batch in batches:
            id_type = batch.column(0).type
            for part in range(0, len(batch), 256):
                some = batch.slice(part, 256)
                for doc, ids in zip(some.column(0).to_pylist(), tokenizer.encode(some.column(1)), strict=True):
                    packer.add(doc, np.append(ids, np.uint32(end_id)))
                yield rows()
        packer.close()
        yield rows()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"`{id_col}` {kind}, {PIECE_SCHEMA}")
