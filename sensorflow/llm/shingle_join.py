"""Groups of documents that share most of their word shingles (Jaccard similarity).

Documents with equal shingle sets are one set from the start.  The others meet as
follows.

1. **Meeting.** A set's shingles are hashed into a number of parts that depends on
   its size only.  Similar sets differ in fewer shingles than there are parts, so at
   least one part is the same in both.  Its content is the key on which Spark brings
   them together.  Parts without a shingle are no keys; see ``_part_keys``.
2. **Bounding.** The sets of one key lie in a tree over their count vectors
   (``count_tree``), which leaves only pairs that may be similar.
3. **Verifying.** The shingles of those pairs are compared.

A key with many sets, such as altered copies of one text, first gives only pairs that
connect them.  After these are verified, all pairs between sets that are still apart
follow, so no link is lost, and the number of pairs stays near the number of sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.components import connected_components
from sensorflow.llm.count_tree import LEAF, least_overlap, pairs_between, spanning_pairs
from sensorflow.llm.key_groups import whole_groups
from sensorflow.llm.text_arrays import (
    ASCII_LOWER,
    NON_SPACE,
    mix,
    span_hashes,
    text_chunks,
    text_of,
    window_hashes,
    word_spans,
)
from sensorflow.session import prepare

# Hash groups of a count vector, and the count that stands for itself and all larger ones.
GROUPS, MOST_COUNTED = 128, 65_535
# Independent ways to deal shingles into parts, tried until few parts are empty.
DEALS = 4
# Texts to verify are found with a broadcast of their hashes up to this many; beyond it, with a shuffle.
MOST_BROADCAST = 500_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text of a chunk, text by text, and where each text's begin.

    A text with fewer than ``width`` words is one shingle; one without words has none.
    """
    data = ASCII_LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, NON_SPACE)
    words, owner = span_hashes(data, starts, ends), text_of(bounds)
    left = bounds[owner + 1] - np.arange(len(words))  # words up to the end of the text
    names, first = np.zeros(len(words), np.uint64), np.arange(len(words)) == bounds[owner]
    for size in range(1, width + 1):
        runs = window_hashes(words, size)
        here = np.flatnonzero((left[: len(runs)] >= width) if size == width else (first & (left == size))[: len(runs)])
        names[here] = mix(runs[here] + np.uint64(size))
    kept = np.flatnonzero((left >= width) | first)
    pairs = mix(names[kept] + mix(owner[kept].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(pairs)
    new = np.r_[True, pairs[order][1:] != pairs[order][:-1]] if len(order) else np.zeros(0, bool)
    kept = np.sort(kept[order[new]])
    return names[kept], np.searchsorted(owner[kept], np.arange(len(offsets)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of 64-bit values between ``bounds``, modulo 2**64."""
    return np.diff(np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)][bounds])


def size_classes(largest: int, percent: int) -> np.ndarray:
    """Least sizes of classes such that similar sets lie in the same class or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, -(-110 * starts[-1] // percent)))
    return np.array([*starts, max(starts[-1] + 1, -(-110 * starts[-1] // percent))])


def _part_keys(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, owners)``: similar sets that differ have a key in common.

    Sets of up to n shingles that are similar differ in at most d = 2n(100 - percent)
    / (100 + percent) of them.  Dealt into d + 1 + s parts, they have at least s + 1
    equal parts, and if one of the sets has at most s empty parts, an equal part with
    content.  A set with more empty parts is dealt anew as well; after the last
    deal, empty parts are keys too.
    """
    sizes = np.diff(bounds)
    starts = size_classes(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(starts, sizes, side="right") - 1
    keys, owners = [], []
    for ahead in (0, 1):  # as the larger set of a pair, and as the smaller one of a pair in the next class
        level = own + ahead
        differ = 2 * (starts[level + 1] - 1) * (100 - percent) // (100 + percent)
        sets = np.flatnonzero((sizes > 0) & (differ > 0) & ((ahead == 0) | (100 * sizes // percent >= starts[level])))
        for deal in range(DEALS):
            if not len(sets):
                break
            spare = 1 + differ[sets] // 16
            parts = differ[sets] + 1 + spare
            ends = np.cumsum(parts)
            lengths = sizes[sets]
            at = np.arange(lengths.sum()) + np.repeat(bounds[sets] - np.cumsum(lengths) + lengths, lengths)
            dealt = mix(shingles[at] + np.uint64(deal + 1))
            part = (dealt % np.repeat(parts, lengths).astype(np.uint64)).astype(np.int64) + np.repeat(ends - parts, lengths)
            content = np.zeros(ends[-1], np.uint64)
            np.add.at(content, part, mix(dealt))
            filled = np.bincount(part, minlength=ends[-1]) > 0
            owner = np.repeat(np.arange(len(sets)), parts)
            number = np.arange(ends[-1]) - np.repeat(ends - parts, parts)
            place = (level[sets][owner] * DEALS + deal) * (1 << 40) + number
            sparse = np.bincount(owner[~filled], minlength=len(sets)) > spare
            used = filled | (sparse[owner] & (deal == DEALS - 1))
            keys.append(mix(content + mix(place.astype(np.uint64)))[used])
            owners.append(sets[owner[used]])
            sets = sets[sparse]
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _points(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count vectors: how many shingles of each set fall into each hash group."""
    sets = len(bounds) - 1
    group = (mix(shingles) % np.uint64(GROUPS)).astype(np.int64)
    counts = np.bincount(text_of(bounds) * GROUPS + group, minlength=sets * GROUPS).reshape(sets, GROUPS)
    return np.minimum(counts, MOST_COUNTED).astype(np.uint16)


def _described(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Per document: its set's size, two hashes that name the set, its point and its keys."""
    schema = docs.select(F.col(id_col).alias("id")).schema
    for name in ("text_hash", "n", "set_a", "set_b"):
        schema.add(name, T.LongType())
    schema.add("point", T.BinaryType()).add("keys", T.ArrayType(T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(2)):
                shingles, bounds = shingle_sets(data, offsets, width)
                keys, owners = _part_keys(shingles, bounds, percent)
                order = np.argsort(owners, kind="stable")
                ends = np.searchsorted(owners[order], np.arange(last - first + 1)).astype(np.int32)
                points = _points(shingles, bounds)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first), pa.array(np.diff(bounds)),
                    pa.array(_sums(mix(shingles), bounds).view(np.int64)),
                    pa.array(_sums(mix(shingles ^ np.uint64(0x5555)), bounds).view(np.int64)),
                    pa.array([row.tobytes() for row in points], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].view(np.int64))),
                ], schema.names)

    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), text_col).mapInArrow(run, schema)


def _meetings(sets: DataFrame) -> DataFrame:
    """``(key, set, many)`` for every key that several sets have; ``many`` if they need more than one tree leaf."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, members in whole_groups(batches, 1):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            size = np.repeat(sizes, sizes)
            shared = size > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[shared]), pa.array(members[shared]), pa.array(size[shared] > LEAF)], ["key", "set", "many"]
            )

    keyed = sets.select(F.explode("keys").alias("key"), "set").repartition("key").sortWithinPartitions("key")
    return keyed.mapInArrow(run, "key long, set long, many boolean")


def _candidates(members: DataFrame, percent: int, labelled: bool) -> DataFrame:
    """Distinct pairs ``(a, b)`` of sets that meet and may be similar.

    Without labels, the sets of a large key are only connected; with them, all
    pairs between different labels are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets, sizes, labels, packed in whole_groups(batches, 1, 50_000):
            points = np.frombuffer(b"".join(packed), np.uint16).reshape(len(keys), GROUPS).astype(np.int32)
            points[points == MOST_COUNTED] = 1 << 24  # may be any number, so it never lowers a bound
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            lengths = np.diff(np.r_[starts, len(keys)])
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            if not labelled:  # keys with a single leaf, all at once
                few = np.flatnonzero(np.repeat(lengths, lengths) <= LEAF)
                for step in range(1, LEAF):
                    few = few[few + step < len(keys)]
                    few = few[keys[few] == keys[few + step]]
                    bound = np.minimum(points[few], points[few + step]).sum(axis=1)
                    near = few[bound >= least_overlap(sizes[few], sizes[few + step], percent)]
                    left.append(near)
                    right.append(near + step)
            for start, length in zip(starts.tolist(), lengths.tolist()):
                if length > LEAF or labelled:
                    span = slice(start, start + length)
                    pairs = pairs_between(points[span], sizes[span], labels[span], percent) if labelled else spanning_pairs(points[span], sizes[span], percent)
                    for row, reached in pairs:
                        left.append(np.full(len(reached), start + row))
                        right.append(start + reached)
            a, b = sets[np.concatenate(left)], sets[np.concatenate(right)]
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    rows = members.select("key", "set", "n", "label", "point").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(run, "a long, b long").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, text_col: str, width: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets are similar, compared shingle by shingle."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = sets.join(wanted, "set", "left_semi").select("set", "text_hash").checkpoint()
    few = wanted.count() <= MOST_BROADCAST
    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    texts = texts.join(F.broadcast(wanted) if few else wanted, "text_hash").select("set", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                shingles, bounds = shingle_sets(data, offsets, width)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64))),
                ], ["set", "shingles"])

    # Copies of a text give one row each; they are combined before the shuffle.
    shingles = texts.mapInArrow(run, "set long, shingles array<long>").groupBy("set").agg(F.first("shingles").alias("shingles")).checkpoint()
    a, b = (shingles.select(F.col("set").alias(name), F.col("shingles").alias(f"in_{name}")) for name in "ab")
    shared, both = F.size(F.array_intersect("in_a", "in_b")), F.size("in_a") + F.size("in_b")
    return pairs.join(a, "a").join(b, "b").where(100 * shared >= percent * (both - shared)).select("a", "b")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90
) -> DataFrame:
    """One row per document: id, ``n_shingles`` (distinct), and ``component_id``, the smallest id of its group.

    Two documents are linked if they share at least ``percent`` of the shingles
    that either has; a group is everything linked directly or through others.
    ASCII letters are lower-cased and words are split at ASCII white space.  A
    document of fewer than ``width`` words is one shingle.  One without words,
    or with a null text, has none and is linked with nothing.

    Repeated rows are returned as often as they occur.  Rows without an id are
    compared like others, but never name a group that has an id.  Other columns are
    ignored; an empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    described = _described(docs, id_col, text_col, width, percent).checkpoint()
    name = ["set_a", "set_b"]
    sets = (
        described.where("n > 0").groupBy(*name)
        .agg(F.min("id").alias("first_id"), F.first(F.struct("n", "text_hash", "point", "keys")).alias("one"))
        .select(*name, "first_id", "one.*").withColumn("set", F.monotonically_increasing_id()).checkpoint()
    )
    meetings = _meetings(sets).checkpoint()
    members = meetings.join(sets.select("set", "n", "point"), "set")
    pairs = _candidates(members.withColumn("label", F.lit(0).cast("long")), percent, False).checkpoint()
    links = _verified(pairs, sets, docs, text_col, width, percent).checkpoint()
    roots = connected_components(links, "a", "b")

    # Sets of large keys that are still apart.
    many = members.where("many").join(roots, F.col("set") == F.col("node"), "left").withColumn("label", F.coalesce("root", "set"))
    many = many.select("key", "set", "n", "point", "label").checkpoint()
    apart = many.groupBy("key").agg((F.min("label") < F.max("label")).alias("apart")).where("apart")
    more = _candidates(many.join(apart, "key", "left_semi"), percent, True).join(pairs, ["a", "b"], "left_anti").checkpoint()
    if not more.isEmpty():
        roots = connected_components(links.union(_verified(more, sets, docs, text_col, width, percent)), "a", "b")

    grouped = sets.join(roots, F.col("set") == F.col("node"), "left").select(*name, "first_id", F.coalesce("root", "set").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written first, so that the join can split the rows of a text with very many copies.
    groups = grouped.join(least, "root").select(*name, "component_id").checkpoint()
    return described.join(groups, name, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
