"""Near-duplicate groups by SimHash fingerprints and their Hamming distance.

Fingerprints that differ in few bits are found with the generalised
pigeonhole principle: the 64 bits are dealt into partitions, and each
partition gets a threshold of its own.  If the thresholds add up to
``max_bits - partitions + 1``, two fingerprints within ``max_bits`` of each
other agree within its threshold in at least one partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import connected_components
from sensorflow.llm.key_groups import whole_groups
from sensorflow.session import prepare

BITS = 64
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: str | None, shingle: int = 4) -> int:
    """The fingerprint of one text: each bit is the majority of its shingles' XXH64 bits.

    ASCII letters are lower-cased and words are split at ASCII white space.
    Repeated shingles count each time.  A text of fewer than ``shingle`` words
    is one shingle; a text without words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 1) - sizes - 1
    width = min(shingle, len(words))
    first = starts[: len(words) - width + 1].tolist()
    last = (starts + sizes)[width - 1 :].tolist()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, first, last)), repeat(42)),
        np.uint64,
        len(first),
    )
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4) -> DataFrame:
    """``(id, print)`` per row; the fingerprint is the signed long with its 64 bits."""
    prepare(docs.sparkSession)
    schema = docs.select(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("print")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def bit_groups(agree: np.ndarray, partitions: int) -> list[list[int]]:
    """Deal the bits into equal partitions, correlated bits together.

    ``agree[i, j]`` is the absolute correlation of two bits.  Bits that move
    together tell little more than one of them, so keeping them in one
    partition leaves the others more selective.
    """
    left, groups = set(range(len(agree))), []
    for k in range(partitions):
        size = -(-len(left) // (partitions - k))
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (agree[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def thresholds(groups: list[list[int]], ones: np.ndarray, rows: int, max_bits: int) -> list[int]:
    """Per-partition thresholds of least estimated cost, by dynamic programming.

    A threshold's cost is the keys it probes plus the candidates it is expected
    to meet: the rows times the chance that two fingerprints agree on the
    partition within the threshold.  -1 leaves a partition out.
    """
    differ = 2 * ones * (1 - ones)
    budget = max_bits - len(groups) + 1
    best = {0: (0.0, [])}
    for group in groups:
        chance = np.zeros(max_bits + 2)
        chance[0] = 1.0
        for bit in group:
            chance[1:] = chance[1:] * (1 - differ[bit]) + chance[:-1] * differ[bit]
            chance[0] *= 1 - differ[bit]
        cost, probes = {-1: 0.0}, 0.0
        for t in range(max_bits + 1):
            probes += float(np.prod([(len(group) - i) / (i + 1) for i in range(t)]))
            cost[t] = probes + rows * float(chance[: t + 1].sum())
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t, extra in cost.items():
                option = (total + extra, [*chosen, t])
                if used + t not in following or option < following[used + t]:
                    following[used + t] = option
        best = following
    return best[budget][1]


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Rows, and for each pair of bits how many fingerprints have both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for part in np.array_split(values, len(values) // 20_000 + 1):
                bits = np.unpackbits(part.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
                total += (bits.T @ bits).astype(np.int64)
        cell = np.arange(BITS * BITS)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel())], ["cell", "n"])

    cells = prints.select("print").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS, np.int64)
    for row in cells.collect():  # 4,096 rows at any input size
        together[row["cell"]] = row["n"]
    return prints.count(), together.reshape(BITS, BITS)


def _partition_keys(prints: np.ndarray, groups: list[list[int]], limits: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(partition, keys, fingerprints)``: each value and its variants within the partition's threshold.

    Of two values that differ in a set of bits, only the one with a zero at the
    first of them probes for the other.
    """
    for k, (group, limit) in enumerate(zip(groups, limits, strict=True)):
        if limit < 0:
            continue
        masks = [np.uint64(1) << np.uint64(BITS - 1 - bit) for bit in group]
        values = prints & np.bitwise_or.reduce(masks)
        yield k, values, prints
        for size in range(1, limit + 1):
            for flipped in combinations(masks, size):
                here = (values & flipped[0]) == 0
                yield k, values[here] ^ np.bitwise_or.reduce(flipped), prints[here]


def _near(a: np.ndarray, b: np.ndarray | np.uint64, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def links_within(groups: np.ndarray, prints: np.ndarray, max_bits: int, small: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group that are within reach of each other.

    ``groups`` is sorted.  Small groups are compared pair by pair.  In a larger
    one a search takes every fingerprint it reaches out of the comparison, so a
    dense group costs one pass per link step and gives one link per member, not
    all its pairs.
    """
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(groups)])
    size_of = np.repeat(sizes, sizes)
    left, right = [], []
    few = np.flatnonzero(size_of <= small)
    for step in range(1, small):
        few = few[few + step < len(groups)]
        few = few[groups[few] == groups[few + step]]
        if not len(few):
            break
        near = few[_near(prints[few], prints[few + step], max_bits)]
        left.append(prints[near])
        right.append(prints[near + step])
    for start, size in zip(starts[sizes > small], sizes[sizes > small], strict=True):
        rest = np.unique(prints[start : start + size])
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                near = _near(rest, at, max_bits)
                if near.any():
                    found, rest = rest[near], rest[~near]
                    left.append(np.full(len(found), at))
                    right.append(found)
                    reached.extend(found)
    if not left:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, max_bits: int = 4, partitions: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint (column ``print``).  Two
    fingerprints within reach are always connected, by their own link or by a
    chain of links.
    """
    prepare(prints.sparkSession)
    rows, together = _bit_counts(prints)
    ones = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.outer(ones * (1 - ones), ones * (1 - ones)))
    agree = np.abs(together / max(rows, 1) - np.outer(ones, ones)) / np.where(spread > 0, spread, 1)
    groups = bit_groups(agree, partitions)
    limits = thresholds(groups, ones, rows, max_bits)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, keys, owners in _partition_keys(values, groups, limits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), k, np.int32)), pa.array(keys.view(np.int64)), pa.array(owners.view(np.int64))],
                    ["part", "key", "print"],
                )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, key, owner in whole_groups(batches, 2):
            change = np.r_[True, (part[1:] != part[:-1]) | (key[1:] != key[:-1])]
            a, b = links_within(np.cumsum(change), owner.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (
        prints.select("print")
        .mapInArrow(probe, "part int, key long, print long")
        .repartition("part", "key")
        .sortWithinPartitions("part", "key")
        .mapInArrow(link, "a long, b long")
    )


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    max_bits: int = 4,
    partitions: int = 3,
) -> DataFrame:
    """One row per document with its fingerprint and its near-duplicate group.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; a group is everything linked directly or through others.
    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the group.

    Null and empty texts have fingerprint zero and are linked like any other.
    Exact copies are reduced to one fingerprint before any comparison.  Other
    columns are ignored; repeated rows are returned as often as they occur; an
    empty table gives an empty result.
    """
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(near_links(distinct, max_bits, partitions), "a", "b")
    linked = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    named = linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    # Written first, so that the join can split the rows of a text with very many copies.
    groups = named.select("print", "component_id").checkpoint()
    return prints.join(groups, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
