"""Byte-exact removal of passages that repeat across documents, by prefix doubling.

Equal strings get equal names, and the name of a longer string is made from
the names of two shorter ones (``window_hashes``).  Positions whose string is
unique drop out, the others go on to a greater length:

1. Every ``length``-byte window picks one ``seed``-byte string inside it, by
   content alone, so equal windows pick equal strings.  Spark sorts the names
   of the picked positions, about one in 18, and keeps those that occur in
   two documents.
2. The windows around the kept positions are named at full length, and Spark
   sorts them again.  Each window that an earlier document also holds is
   covered.

A passage may stand in a large share of all documents.  Each task therefore
sends on only what other tasks must know of a string, and windows around very
common strings are dealt out by their own names, not by the string's.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from sensorflow.llm.text_arrays import mix, text_chunks, window_hashes
from sensorflow.session import prepare

SEED_BYTES = 16
COMMON_SHARE = 20_000  # a string is common if it has over one in so many picked positions ...
LEAST_COMMON = 50  # ... and is met this often in the sample
_SAMPLE_ROWS = 5_000
_FLUSH_ROWS = 500_000
_NO_ID = -(1 << 63)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_POSITION = np.uint64(0xFFFFFFFF)


def _pack(values: np.ndarray) -> bytes:
    """Compress integers plane by plane; high bytes that repeat cost little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def picked_positions(data: np.ndarray, offsets: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """``(names, at, first, last)``: for each picked position its name and the windows that pick it.

    A window picks the leftmost of its least-named ``seed``-byte strings.
    Windows that pick one position are neighbours, ``first`` to ``last``.
    Texts shorter than ``length`` have no window.
    """
    names = window_hashes(_BYTES[data], seed)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    order = (names & ~_POSITION) | np.arange(len(names), dtype=np.uint64)
    reach, width = 1, length - seed + 1
    while reach < width:
        step = min(reach, width - reach)
        order = np.minimum(order[:-step], order[step:])
        reach += step
    valid = np.ones(len(order), dtype=bool)
    for end in offsets[1:-1]:
        valid[max(0, end - length + 1) : end] = False
    windows = np.flatnonzero(valid)
    if not len(windows):
        return none.astype(np.uint64), none, none, none
    at = (order[windows] & _POSITION).astype(np.int64)
    change = np.flatnonzero((at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)) + 1
    starts, ends = np.r_[0, change], np.r_[change, len(at)] - 1
    # Least names are small ones; mixed again, they spread evenly over the buckets.
    return mix(names[at[starts]]), at[starts], windows[starts], windows[ends]


def _buckets(names: np.ndarray, count: int) -> np.ndarray:
    return ((names >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)


def _by_bucket(names: np.ndarray, count: int) -> tuple[np.ndarray, Iterator[tuple[int, slice]]]:
    """The sorting order of the names, and each bucket's part of it."""
    order = np.argsort(names)
    edges = np.searchsorted(_buckets(names[order], count), np.arange(count + 1, dtype=np.uint64))
    return order, ((b, slice(edges[b], edges[b + 1])) for b in range(count) if edges[b] < edges[b + 1])


def _proven(names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which rows need no further proof that their string is shared; rows are sorted by name and id.

    Where a name has two ids, its first and last row prove that to every other task.
    """
    change = names[1:] != names[:-1]
    first, last = np.r_[True, change], np.r_[change, True]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return np.repeat(ids[starts] < ids[ends], ends - starts + 1) & ~first & ~last


def _shared_positions(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """``(id, places)``: the picked positions whose string occurs in two documents or more."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def packed(bucket: int | None, names: np.ndarray | None, ids: np.ndarray, places: np.ndarray) -> tuple:
            owners, owner = np.unique(ids, return_inverse=True)
            return (
                zlib.crc32(owners) % buckets if bucket is None else bucket,
                None if names is None else _pack(np.diff(names, prepend=np.uint64(0))),
                _pack(owners),
                _pack(owner.astype(np.uint32)),
                _pack(places),
            )

        def flush() -> Iterator[pa.RecordBatch]:
            names, ids, places = (np.concatenate(parts) for parts in zip(*held, strict=True))
            held.clear()
            order = np.lexsort((ids, names))
            names, ids, places = names[order], ids[order], places[order]
            proven = _proven(names, ids)
            rows = [packed(None, None, ids[proven], places[proven])] if proven.any() else []
            names, ids, places = names[~proven], ids[~proven], places[~proven]
            order, parts = _by_bucket(names, buckets)
            names, ids, places = names[order], ids[order], places[order]
            rows += [packed(b, names[part], ids[part], places[part]) for b, part in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 4), strict=True)],
                ["bucket", "names", "ids", "owner", "places"],
            )

        rows = 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_chunks(batch.column(1)):
                names, at, start, end = picked_positions(data, offsets, length, SEED_BYTES)
                owner = np.searchsorted(offsets, start, side="right") - 1
                local = (start - offsets[owner]).astype(np.uint64)
                places = (local << np.uint64(16)) | ((end - start) << 8).astype(np.uint64) | (at - start).astype(np.uint64)
                held.append((names, ids[first + owner], places))
                rows += len(names)
                if rows >= _FLUSH_ROWS:
                    yield from flush()
                    rows = 0
        if rows:
            yield from flush()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for row in batch.to_pylist():
                ids = _unpack(row["ids"], np.int64)[_unpack(row["owner"], np.uint32)]
                places = _unpack(row["places"], np.uint64)
                if row["names"] is None:  # known to be shared
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(places.view(np.int64))], ["id", "place"])
                else:
                    held.append((np.cumsum(_unpack(row["names"], np.uint64), dtype=np.uint64), ids, places))
        if not held:
            return
        names, ids, places = (np.concatenate(parts) for parts in zip(*held, strict=True))
        held.clear()
        order = np.argsort(names)
        names, ids, places = names[order], ids[order], places[order]
        starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        several = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        kept = np.repeat(several, np.diff(np.r_[starts, len(names)]))
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(places[kept].view(np.int64))], ["id", "place"])

    return (
        docs.select("id", "text")
        .mapInArrow(pick, "bucket int, names binary, ids binary, owner binary, places binary")
        .repartitionById(buckets, "bucket")
        .mapInArrow(keep, "id long, place long")
        .groupBy("id")
        .agg(F.collect_list("place").alias("places"))
    )


def _gram_names(raw: bytes | np.ndarray, at: np.ndarray) -> np.ndarray:
    """A name for each ``SEED_BYTES``-byte string of ``raw`` at the given positions."""
    if not len(at):
        return np.zeros(0, np.uint64)
    grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(raw, np.uint8), SEED_BYTES)[at]
    halves = np.ascontiguousarray(grams).view(np.uint64)
    return mix(mix(halves[:, 0].copy()) + halves[:, 1])


def _common_strings(docs: DataFrame, length: int) -> np.ndarray:
    """Names of very common strings, estimated on a sample; at most ``COMMON_SHARE``.

    They only decide how windows are dealt out, not what is found.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                at = picked_positions(data, offsets, length, SEED_BYTES)[1]
                names, counts = np.unique(_gram_names(data, at), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)], ["name", "n"])

    some = docs.select("text").sample(min(1.0, _SAMPLE_ROWS / max(1, docs.count())), seed=1)
    picked = some.mapInArrow(pick, "name long, n long").checkpoint()
    total = picked.agg(F.sum("n")).first()[0] or 0
    common = picked.groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") > max(LEAST_COMMON, total / COMMON_SHARE))
    return np.sort(np.array([row["name"] for row in common.collect()], np.int64).view(np.uint64))


def _windows(content: bytes, sizes: np.ndarray, ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(name, id, start)`` of every window of joined pieces."""
    windows = sizes - length + 1
    piece = np.repeat(np.arange(len(sizes)), windows)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = np.repeat(np.cumsum(sizes) - sizes, windows) + within
    return window_hashes(_BYTES[np.frombuffer(content, np.uint8)], length)[at], ids[piece], starts[piece] + within


def _held_earlier(names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows a smaller id has as well."""
    order = np.argsort(names)
    change = names[order][1:] != names[order][:-1]
    groups = np.flatnonzero(np.r_[True, change]) if len(names) else np.zeros(0, np.int64)
    found = np.zeros(len(names), dtype=bool)
    if len(names):
        earliest = np.repeat(np.minimum.reduceat(ids[order], groups), np.diff(np.r_[groups, len(names)]))
        found[order] = ids[order] > earliest
    return found


def _spans(ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(id, start, stop)`` of the windows at ``starts``, joined where they touch."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    first = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + length)]) if len(ids) else order
    last = np.r_[first[1:], len(ids)] - 1 if len(ids) else order
    return ids[first], starts[first], starts[last] + length


def _covered(docs: DataFrame, shared: DataFrame, length: int, buckets: int) -> DataFrame:
    """``(id, start, stop)``: byte ranges of windows that an earlier document holds too."""
    common = docs.sparkSession.sparkContext.broadcast(_common_strings(docs, length))  # at most COMMON_SHARE names
    columns = ["bucket", "ids", "starts", "sizes", "content", "names"]

    def row(bucket: int, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, content: bytes = b"",
            names: np.ndarray | None = None) -> pa.RecordBatch:
        """Whole pieces, then windows by ``names``; without names, spans that are known to be covered."""
        packed = zstandard.ZstdCompressor(level=1).compress(content)
        values = (bucket, _pack(ids), _pack(starts), _pack(sizes), packed, None if names is None else _pack(names))
        return pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(values, (pa.int32(), *[pa.binary()] * 5), strict=True)], columns
        )

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            names, ids, starts = (np.concatenate([h[i] for h in held]) for i in range(3))
            pieces = [piece for h in held for piece in h[3]]
            held.clear()
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
            often = np.isin(names, common.value)
            again = _windows(b"".join(compress(pieces, often.tolist())), sizes[often], ids[often], starts[often], length)
            known = _held_earlier(*again[:2])  # covered, whatever other tasks hold
            if known.any():
                owner, start, stop = _spans(again[1][known], again[2][known], length)
                yield row(zlib.crc32(owner) % buckets, owner, start, stop - start)
            again_names, again_ids, again_starts = (column[~known] for column in again)
            rare = np.flatnonzero(~often)
            rare = rare[np.argsort(names[rare])]
            which = _buckets(again_names, buckets)
            order = np.argsort(which, kind="stable")  # neighbours stay together, which packs well
            bounds = np.arange(buckets + 1, dtype=np.uint64)
            rare_at, again_at = np.searchsorted(_buckets(names[rare], buckets), bounds), np.searchsorted(which[order], bounds)
            for b in range(buckets):
                here, there = rare[rare_at[b] : rare_at[b + 1]], order[again_at[b] : again_at[b + 1]]
                if len(here) or len(there):
                    yield row(
                        b,
                        np.r_[ids[here], again_ids[there]],
                        np.r_[starts[here], again_starts[there]],
                        sizes[here],
                        b"".join([pieces[i] for i in here.tolist()]),
                        again_names[there],
                    )

        size = 0
        for batch in batches:
            for key, text, places in zip(batch.column("id"), batch.column("text"), batch.column("places"), strict=True):
                raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
                place = places.values.to_numpy(zero_copy_only=False).view(np.uint64)
                start = (place >> np.uint64(16)).astype(np.int64)
                stop = start + ((place >> np.uint64(8)) & np.uint64(255)).astype(np.int64) + length
                at = start + (place & np.uint64(255)).astype(np.int64)
                fits = stop <= len(raw)
                start, stop, at = start[fits], stop[fits], at[fits]
                if not len(start):
                    continue
                pieces = [raw[a:b] for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                held.append((_gram_names(raw, at), np.full(len(start), key.as_py(), np.int64), start, pieces))
                size += len(start)
                if size >= _FLUSH_ROWS // 4:
                    yield from flush()
                    size = 0
        if size:
            yield from flush()

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in batch.to_pylist():
                ids, starts = _unpack(part["ids"], np.int64), _unpack(part["starts"], np.int64)
                sizes = _unpack(part["sizes"], np.int64)
                if part["names"] is None:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, starts, starts + sizes)], ["id", "start", "stop"])
                    continue
                content, whole = zstandard.ZstdDecompressor().decompress(part["content"]), len(sizes)
                held.append(_windows(content, sizes, ids[:whole], starts[:whole], length))
                held.append((_unpack(part["names"], np.uint64), ids[whole:], starts[whole:]))
        if not held:
            return
        names, ids, starts = (np.concatenate(parts) for parts in zip(*held, strict=True))
        held.clear()
        later = _held_earlier(names, ids)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _spans(ids[later], starts[later], length)], ["id", "start", "stop"])

    return (
        docs.join(shared, "id")  # all columns, so that the texts' shuffle also serves the last join
        .mapInArrow(around, "bucket int, ids binary, starts binary, sizes binary, content binary, names binary")
        .repartitionById(buckets, "bucket")
        .mapInArrow(cover, "id long, start long, stop long")
    )


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(id, spans)``: the bytes covered by ``length``-byte strings that an earlier document holds too.

    ``docs`` has ``id`` (long, not null) and ``text``.  An earlier document has
    a smaller id.  ``spans`` are ranges ``(start, stop)`` of the text's UTF-8
    bytes, in order; documents without any are left out.  Repetition inside one
    document does not count.
    """
    if not SEED_BYTES <= length < SEED_BYTES + 240:
        raise ValueError(f"length must be from {SEED_BYTES} to {SEED_BYTES + 239} bytes")
    spark = docs.sparkSession
    prepare(spark)
    buckets = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # each is sorted in a worker's memory
    shared = _shared_positions(docs, length, buckets)
    covered = _covered(docs, shared, length, buckets)
    return covered.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def _union(spans: list[dict] | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans or []:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["stop"]))
        else:
            merged.append((span["start"], span["stop"]))
    return merged


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 50,
    carry: Sequence[str] = (),
    as_text: bool = False,
) -> DataFrame:
    """Every document with what remains after passages that earlier documents hold are cut.

    A byte goes if any ``length``-byte string over it also starts in a document
    with a smaller id; strings are judged on the input, not on what is left.
    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept`` and the columns named in ``carry``.  ``kept`` is binary,
    since a cut may fall inside a character; with ``as_text`` it is a string
    without such broken characters.

    A null text is empty.  A null id counts as the smallest.  Rows that repeat
    an id are taken as copies of one document.  Columns that are not carried
    are ignored; an empty table gives an empty result.
    """
    carried = [F.col(name).alias(f"carried_{i}") for i, name in enumerate(carry)]
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    texts = docs.select(key.alias("id"), F.col(text_col).alias("text"), *carried)
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
                gone = _union(spans.as_py())
                edges = [0, *(edge for span in gone for edge in span), len(raw)]
                parts = [raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                size = sum(map(len, parts))
                kept = "".join(p.decode("utf-8", "ignore") for p in parts) if as_text else b"".join(parts)
                rows.append((len(raw), len(raw) - size, len(gone), kept))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            others = batch.columns[3:]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *arrays, *others], [*names, *(f"carried_{i}" for i in range(len(others)))]
            )

    joined = texts.join(repeated_spans(texts, length), "id", "left").select("id", "text", "spans", *(f"carried_{i}" for i in range(len(carried))))
    schema = StructType([
        StructField("id", LongType()),
        *(StructField(name, LongType()) for name in names[1:4]),
        StructField("kept", StringType() if as_text else BinaryType()),
        *joined.schema.fields[3:],
    ])
    found = joined.mapInArrow(cut, schema).withColumn("id", F.nullif("id", F.lit(_NO_ID)))
    return found.toDF(id_col, *names[1:], *carry)
