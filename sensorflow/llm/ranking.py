"""Ranked lexical search: the best documents for each of a set of queries.

Every document is folded into a small sketch: its terms are hashed to
coordinates, and a coordinate keeps the largest impact of the terms that fall
on it.  Looking a query's terms up in the sketch can only overstate the
document's score, so the lookups of all queries at once give upper bounds.
Documents are then scored exactly in order of falling bounds, until no bound
reaches the lowest score that a query still keeps.

Spark deals out the documents; each task keeps the best ``top`` documents per
query, and the shuffle ranks only those.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.llm.text_arrays import (
    ALPHANUMERIC,
    ASCII_LOWER,
    mix,
    span_hashes,
    text_chunks,
    text_of,
    word_spans,
)
from sensorflow.session import prepare

COORDINATES = 1024
# Documents and queries whose bounds are held at once.
CHUNK_DOCS, QUERY_BLOCK = 2_000, 1_000
# A pass over the documents serves queries of about this many bytes together.
QUERY_BYTES = 4 << 20


class Queries(NamedTuple):
    """Query terms, flat: ``terms[first[i]:first[i + 1]]`` are the distinct terms of query ``i``."""

    first: np.ndarray
    terms: np.ndarray
    weights: np.ndarray  # term weight times its repeats in the query


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of a chunk of texts, and where each text's terms begin."""
    data = ASCII_LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, ALPHANUMERIC)
    return span_hashes(data, starts, ends), bounds


def _owned(terms: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One name per pair of a term and a text of the chunk."""
    return mix(terms + mix(owner.astype(np.uint64) + np.uint64(1)))


def term_counts(docs: DataFrame, text_col: str, wanted: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all, and for each of the sorted ``wanted`` terms the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, with_terms, total = np.zeros(len(wanted), np.int64), 0, 0
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                terms, bounds = _terms(data, offsets)
                with_terms += int(np.count_nonzero(np.diff(bounds)))
                total += len(terms)
                if not len(wanted):
                    continue
                at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
                known = np.flatnonzero(wanted[at] == terms)
                pairs = np.unique(text_of(bounds)[known] * len(wanted) + at[known])
                found += np.bincount(pairs % len(wanted), minlength=len(wanted))
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-2, -1, held]), pa.array(np.r_[with_terms, total, found[held]])], ["term", "n"]
        )

    counts = docs.select(text_col).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    holders, sizes = np.zeros(len(wanted), np.int64), {-2: 0, -1: 0}
    for row in counts.collect():  # at most one row per wanted term
        if row["term"] < 0:
            sizes[row["term"]] = row["n"]
        else:
            holders[row["term"]] = row["n"]
    return sizes[-2], sizes[-1], holders


def _impacts(counts: np.ndarray, length_part: np.ndarray) -> np.ndarray:
    """A term's impact in a document, before its weight."""
    return (1_000_000_000 * counts) // (1000 * counts + 12 * length_part)


def _scores(queries: Queries, query: np.ndarray, doc: np.ndarray, names: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Exact scores of pairs of a query and a document; ``names`` holds the chunk's sorted (term, document) names."""
    sizes = queries.first[query + 1] - queries.first[query]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1]) - np.repeat(ends - sizes - queries.first[query], sizes)
    wanted = _owned(queries.terms[at], np.repeat(doc, sizes))
    place = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
    parts = np.where(names[place] == wanted, impacts[place] * queries.weights[at], 0)
    return np.add.reduceat(parts, ends - sizes)


class _Best:
    """The ``top`` best documents of every query so far; ties go to the smaller id, and null ids come last."""

    def __init__(self, queries: int, top: int) -> None:
        self.kept: list[list[tuple]] = [[] for _ in range(queries)]
        self.least = np.ones(queries, np.int64)  # a document below this score is of no use
        self.top = top

    def add(self, query: int, score: int, doc_id: object) -> None:
        kept = self.kept[query]
        entry = (-score, doc_id is None, 0 if doc_id is None else doc_id)
        if len(kept) == self.top:
            if entry >= kept[-1]:
                return
            kept.pop()
        insort(kept, entry)
        if len(kept) == self.top:
            self.least[query] = -kept[-1][0]


def _search(terms: np.ndarray, bounds: np.ndarray, ids: pa.Array, queries: Queries, average: tuple[int, int], best: _Best) -> None:
    """Offer the documents of one chunk to all queries."""
    docs, sizes = len(bounds) - 1, np.diff(bounds)
    with_terms, total = average
    length_part = np.array([75 + 25 * n * with_terms // total for n in sizes.tolist()], np.int64)
    owner = text_of(bounds)
    names = _owned(terms, owner)
    order = np.argsort(names)
    names = names[order]
    first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
    counts, at = np.diff(np.r_[first, len(names)]), order[first]
    names, impacts = names[first], _impacts(counts, length_part[owner[at]])

    sketches = np.zeros(docs * COORDINATES)
    np.maximum.at(sketches, owner[at] * COORDINATES + (terms[at] % COORDINATES).astype(np.int64), impacts.astype(float))
    sketches = sketches.reshape(docs, COORDINATES)

    for start in range(0, len(best.kept), QUERY_BLOCK):
        stop = min(start + QUERY_BLOCK, len(best.kept))
        span = slice(queries.first[start], queries.first[stop])
        lookups = np.zeros((COORDINATES, stop - start))
        of_query = np.repeat(np.arange(stop - start), np.diff(queries.first[start : stop + 1]))
        np.add.at(lookups, ((queries.terms[span] % COORDINATES).astype(np.int64), of_query), queries.weights[span])
        used = lookups.any(axis=1)
        # Sums beyond 2**53 are rounded; the margin keeps them upper bounds.
        reach = (sketches[:, used] @ lookups[used]).T * (1 + 1e-9)
        query, doc = np.nonzero(reach >= best.least[start:stop, None])
        if not len(query):
            continue
        reach = reach[query, doc]
        falling = np.lexsort((-reach, query))
        query, doc, reach = query[falling], doc[falling], reach[falling]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        query, step, done = query + start, best.top, 0
        while True:
            # The next documents of every query in order of their bounds, as long as these can still matter.
            now = np.flatnonzero((place >= done) & (place < done + step) & (reach >= best.least[query]))
            if not len(now):
                break
            scores = _scores(queries, query[now], doc[now], names, impacts)
            for i in np.flatnonzero(scores >= best.least[query[now]]).tolist():
                best.add(int(query[now[i]]), int(scores[i]), ids[int(doc[now[i]])].as_py())
            done, step = done + step, 2 * step


def _top_of_tasks(docs: DataFrame, id_col: str, text_col: str, queries: Queries, average: tuple[int, int], top: int) -> DataFrame:
    """``(query, score, doc)``: the best documents that each task found for each query."""
    schema = T.StructType([
        T.StructField("query", T.IntegerType()), T.StructField("score", T.LongType()),
        T.StructField("doc", docs.schema[id_col].dataType),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, id_type = _Best(len(queries.first) - 1, top), None
        for batch in batches:
            ids, id_type = batch.column(0), batch.column(0).type
            for start in range(0, len(batch), CHUNK_DOCS):
                for first, last, data, offsets in text_chunks(batch.column(1).slice(start, CHUNK_DOCS)):
                    terms, bounds = _terms(data, offsets)
                    if len(terms):
                        _search(terms, bounds, ids.slice(start + first, last - first), queries, average, best)
        for query, kept in enumerate(best.kept):
            if kept:
                yield pa.RecordBatch.from_arrays([
                    pa.array([query] * len(kept), pa.int32()), pa.array([-entry[0] for entry in kept], pa.int64()),
                    pa.array([None if entry[1] else entry[2] for entry in kept], id_type),
                ], ["query", "score", "doc"])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _read_queries(rows: list, item_text: str) -> Queries:
    """The distinct terms of each query with their repeats as weights."""
    first, terms, repeats = [0], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row in rows:
        text = pa.array([row[item_text]], pa.large_string())
        (_, _, data, offsets), = text_chunks(text)
        distinct, counts = np.unique(_terms(data, offsets)[0], return_counts=True)
        terms.append(distinct)
        repeats.append(counts)
        first.append(first[-1] + len(distinct))
    return Queries(np.array(first), np.concatenate(terms), np.concatenate(repeats))


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    top: int = 20,
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """The ``top`` highest-scoring documents of every item: item id, ``rank``, document id, ``score``.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  A term weighs more the fewer documents hold it; it counts
    more the more often it occurs in a document, with diminishing effect, and
    less in a long one.  Scores are whole numbers; documents without a term of
    the item are left out.  Equal scores are ranked by document id, null ids last.

    Null and empty texts have no terms: such documents are never found and such
    items find nothing.  Equal item rows are one item; items that share only
    their id are ranked apart.  Repeated document rows are ranked each on its
    own.  Other columns are ignored, and an empty table gives an empty result.

    Items are served in blocks of about ``query_bytes``, each with two passes over
    the documents.  Terms are compared by 64-bit hashes.
    """
    prepare(docs.sparkSession)
    spark = docs.sparkSession
    asked = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text <> ''").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // query_bytes + 1
    names = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item", items.schema[item_id].dataType)])
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        queries = _read_queries(rows, "text")
        wanted = np.unique(queries.terms)
        with_terms, total, holders = term_counts(docs, text_col, wanted)
        weights = np.array(
            [math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64
        )
        if len(wanted):
            queries = queries._replace(weights=queries.weights * weights[np.searchsorted(wanted, queries.terms)])
        named = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(rows)], names)
        best = _top_of_tasks(docs, id_col, text_col, queries, (with_terms, total), top).join(F.broadcast(named), "query")
        best = best.withColumn("block", F.lit(block))
        found = best if found is None else found.unionByName(best)
    order = [F.desc("score"), F.asc_nulls_last("doc")]
    # Ranked in parts first, so that no task meets an item's finds of all tasks.
    part = Window.partitionBy("block", "query", F.pmod(F.xxhash64("doc"), F.lit(64))).orderBy(*order)
    whole = Window.partitionBy("block", "query").orderBy(*order)
    return (
        found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= top)
        .select(F.col("item").alias(item_id), "rank", F.col("doc").alias(id_col), "score")
    )
