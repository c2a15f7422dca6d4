"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.text_arrays import mix
from sensorflow.session import prepare

UNDETERMINED = "und"
_BLOCK = 4096  # buckets per row while counts are summed


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the n-gram buckets (rows) in each language (columns)."""

    languages: list[str]
    weights: np.ndarray
    grams: tuple[int, ...]


def gram_buckets(text: str, grams: tuple[int, ...], buckets: int) -> np.ndarray:
    """The bucket of every character n-gram; case, digits and ASCII punctuation do not matter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes[(codes < 128) & ((codes < 97) | (codes > 122))] = 32
    found = []
    for size in grams:
        if len(codes) >= size:
            value = np.full(len(codes) - size + 1, size, np.uint64)
            for i in range(size):
                value = value * np.uint64(0x110001) + codes[i : len(codes) - size + 1 + i]
            found.append(mix(value) % np.uint64(buckets))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def train_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    grams: tuple[int, ...] = (2, 3),
    buckets: int = 1 << 16,
    most_rows: int = 1_000_000,
) -> LanguageModel:
    """Fit a model on labelled texts; rows without text or language are left out.

    About ``most_rows`` rows are used, picked by a hash of the text; with fewer,
    all are.  Counts are summed in Spark; what reaches the driver has
    ``buckets`` numbers per language.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    share = min(1.0, most_rows / max(1, rows.count()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    schema = "lang string, block int, counts binary"

    def emit(counts: dict[tuple[str, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, block), values in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([block], pa.int32()), pa.array([values.tobytes()], pa.binary())],
                ["lang", "block", "counts"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                total = totals.setdefault(lang.as_py(), np.zeros(buckets, np.int64))
                total += np.bincount(gram_buckets(text.as_py(), grams, buckets), minlength=buckets)
        yield from emit({
            (lang, first): total[first : first + _BLOCK] for lang, total in totals.items() for first in range(0, buckets, _BLOCK)
        })

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                key, values = (row["lang"], row["block"]), np.frombuffer(row["counts"], np.int64)
                totals[key] = totals[key] + values if key in totals else values
        yield from emit(totals)

    summed = rows.mapInArrow(count, schema).repartition("lang", "block").mapInArrow(add, schema).collect()
    languages = sorted({row["lang"] for row in summed})
    counts = np.zeros((buckets, len(languages)))
    for row in summed:
        values = np.frombuffer(row["counts"], np.int64)
        counts[row["block"] : row["block"] + len(values), languages.index(row["lang"])] = values
    smoothed = counts + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), grams)


def classify(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The most probable language of a whole text and its posterior probability."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    logs = model.weights[gram_buckets(text, model.grams, len(model.weights))].sum(axis=0, dtype=np.float64)
    best = int(logs.argmax())
    return model.languages[best], float(1 / np.exp(logs - logs[best]).sum())


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (posterior probability) per row.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter,
    or if the model knows no language.  Languages are equally likely at first;
    a tie goes to the first by name.  Repeated rows are scored each; other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)  # buckets times languages
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(shared.value, text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [id_col, "lang_pred", "score"],
            )

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")
