"""Document quality by weak supervision: rules vote, their accuracies are estimated, votes are weighed.

Each rule votes good (1), bad (-1) or abstains (0).  No labels are needed:
expectation-maximisation over the counts of vote patterns estimates how often
each rule votes either way on good and on bad documents, and with that the
probability that a document with a given pattern is good.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.text_arrays import (
    NON_SPACE,
    byte_set,
    mix,
    span_hashes,
    text_chunks,
    text_of,
    window_hashes,
    word_spans,
)
from sensorflow.session import prepare

SYMBOLS = byte_set(*b"#*$%&|<>")
CAPITALS = byte_set(range(0x41, 0x5B))
PUNCTUATION = byte_set(range(0x21, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x7F))
LETTERS = byte_set(range(0x41, 0x5B), range(0x61, 0x7B))
REPEAT_WORDS = 8

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct", "n_capitals", "n_letters", "n_exclaims",
    "n_marks", "n_marked_words",
)


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked positions each text has."""
    return np.diff(np.r_[0, np.cumsum(marks)][offsets])


def _keyed(names: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return mix(names + mix(owner.astype(np.uint64) + np.uint64(1)))


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text of a chunk."""
    texts = len(offsets) - 1
    starts, ends, bounds = word_spans(data, offsets, NON_SPACE)
    owner, n_words = text_of(bounds), np.diff(bounds)
    words = span_hashes(data, starts, ends)

    runs = window_hashes(words, REPEAT_WORDS)
    repeated = np.zeros(len(words) + 1, np.int64)
    if len(words) >= REPEAT_WORDS:
        whole = np.flatnonzero(owner[: len(runs)] == owner[REPEAT_WORDS - 1 :])
        names = _keyed(runs[whole], owner[whole])
        _, index, counts = np.unique(names, return_inverse=True, return_counts=True)
        again = whole[counts[index] > 1]
        repeated[again] += 1
        repeated[again + REPEAT_WORDS] -= 1
    in_repeats = np.cumsum(repeated[:-1]) > 0

    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    line_start, line_end = breaks[:-1], breaks[1:].copy()
    line_end -= (line_end > line_start) & (data[np.maximum(line_end - 1, 0)] == 0x0A) if len(line_end) else 0
    first_word = np.searchsorted(starts, line_start)
    with_word = first_word < np.searchsorted(starts, line_end)
    line_start, line_end = line_start[with_word], line_end[with_word]
    line_owner = np.searchsorted(offsets, line_start, side="right") - 1
    lines = _keyed(span_hashes(data, line_start, line_end), line_owner)
    distinct_lines = np.bincount(line_owner[np.unique(lines, return_index=True)[1]], minlength=texts)
    n_lines = np.bincount(line_owner, minlength=texts)

    distinct_words = np.unique(_keyed(words, owner), return_index=True)[1]
    inside = NON_SPACE[data]
    symbols = np.r_[0, np.cumsum(SYMBOLS[data])]
    return np.stack([
        n_words,
        _per_text(inside & ((data & 0xC0) != 0x80), offsets),
        _per_text(SYMBOLS[data], offsets),
        n_lines - distinct_lines,
        np.bincount(owner[in_repeats], minlength=texts),
        n_lines,
        np.bincount(owner[distinct_words], minlength=texts),
        _per_text(CAPITALS[data], offsets),
        _per_text(LETTERS[data], offsets),
        _per_text(data == 0x21, offsets),
        _per_text(PUNCTUATION[data], offsets),
        np.bincount(owner[symbols[ends] > symbols[starts]], minlength=texts),
    ], axis=1).astype(np.int64)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``STATISTICS`` per row; a null text has no words.

    Words lie between ASCII white space.  ``word_chars`` are the code points in
    words, ``n_dup_lines`` the lines with a word that equal an earlier one, and
    ``n_repeat_words`` the words in runs of eight that occur more than once.
    """
    prepare(docs.sparkSession)
    key = docs.schema[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                values = text_statistics(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *(pa.array(values[:, i]) for i in range(len(STATISTICS)))],
                    [id_col, *STATISTICS],
                )

    columns = ", ".join(f"{name} long" for name in STATISTICS)
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {key.dataType.simpleString()}, {columns}")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The votes, from the columns of ``document_statistics``."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("n_letters", F.lit(1))
    per_word = lambda name: F.col(name) / words
    length = F.col("word_chars") / words
    marks = F.col("n_marks") / F.greatest("word_chars", F.lit(1))
    return {
        "symbols": _vote(per_word("n_symbols") < 0.02, per_word("n_symbols") > 0.1),
        "marked_words": _vote(per_word("n_marked_words") < 0.02, per_word("n_marked_words") > 0.2),
        "marks": _vote(marks < 0.08, marks > 0.11),
        "capitals": _vote(F.col("n_capitals") / letters < 0.2, F.col("n_capitals") / letters > 0.5),
        "exclaims": _vote(per_word("n_exclaims") < 0.05, per_word("n_exclaims") > 0.2),
        "repeats": _vote(per_word("n_repeat_words") < 0.1, per_word("n_repeat_words") > 0.3),
        "lines": _vote(
            F.col("n_dup_lines") * 10 < F.col("n_lines"), (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") * 3 > F.col("n_lines"))
        ),
        "variety": _vote(per_word("n_distinct") > 0.3, (F.col("n_words") < 2000) & (per_word("n_distinct") < 0.15)),
        "word_length": _vote(length.between(2.5, 12), (length < 1.5) | (length > 25)),
        "length": _vote(F.col("n_words") >= 50, F.col("n_words") < 10),
    }


def vote_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of good for each vote pattern, by expectation-maximisation.

    ``patterns`` has a row per pattern and a column per rule.  At the start a
    document is doubted if any rule votes bad.  Each rule's vote rates on good
    and on bad documents are estimated apart and smoothed by one made-up
    document per vote; an abstention tells nothing.
    """
    votes = np.stack([patterns == 1, patterns == -1], axis=2).astype(float)
    good = np.where(votes[:, :, 1].any(axis=1), 0.02, 0.98)
    for _ in range(rounds):
        prior = np.clip((good @ counts + 1) / (counts.sum() + 2), 0.01, 0.99)
        rates = []
        for weight in (good * counts, (1 - good) * counts):
            seen = np.einsum("p,pjv->jv", weight, votes) + 1
            rates.append(np.log(seen / seen.sum(axis=1, keepdims=True)))
        odds = np.log(prior / (1 - prior)) + np.einsum("pjv,jv->p", votes, rates[0] - rates[1])
        following = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(following - good).max(initial=0) < 1e-9:
            break
        good = following
    return good


def quality_scores(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    votes: Mapping[str, Column] | None = None,
    least_words: int = 20,
    most_repeated: float = 0.3,
    least_quality: float = 0.5,
) -> DataFrame:
    """Each document's statistics, its probability of being good, and whether it is kept.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with
    more than ``most_repeated`` of them in repeated runs; they are never kept.
    The others are kept if ``quality`` reaches ``least_quality``.

    Only the counts of vote patterns reach the driver: at most three to the
    power of the number of rules.  A null or empty text has no words and fails.
    Repeated rows are scored each; other columns are ignored; an empty table
    gives an empty result.
    """
    votes = dict(votes or rules())
    names = [f"vote_{name}" for name in votes]
    stats = document_statistics(docs, id_col, text_col).checkpoint()
    voted = stats.withColumns(dict(zip(names, votes.values(), strict=True)))
    found = voted.groupBy(names).count().collect()
    patterns = np.array([[row[name] for name in names] for row in found], dtype=np.int64).reshape(-1, len(names))
    quality = vote_model(patterns, np.array([row["count"] for row in found], dtype=float))
    table = docs.sparkSession.createDataFrame(
        [(*map(int, pattern), float(q)) for pattern, q in zip(patterns, quality, strict=True)],
        ", ".join([*(f"{name} int" for name in names), "quality double"]),
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        voted.join(F.broadcast(table), names)  # bounded by the number of patterns
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_quality))
    )
