"""Jobs over the text feed (``text_lines``): word counts and feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import words
from sensorflow.session import new_run_dir
from sensorflow.sinks.tables import write_word_index
from sensorflow.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _tokens(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return words.tokenize(_lines(spark, data_dir), keep=keep)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of each distinct token over all lines."""
    return words.word_count(_tokens(spark, data_dir))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every running-count update: a word seen k times gives counts 1..k."""
    return words.running_word_count(_tokens(spark, data_dir))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each token within each source file."""
    return words.word_count(_tokens(spark, data_dir, keep=("file",)), by=("file",))


def daily_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each token per UTC day of arrival."""
    lines = _lines(spark, data_dir).withColumn("day", words.utc_day("arrived_at"))
    return words.word_count(words.tokenize(lines, keep=("day",)), by=("day",)).select("day", "word", "count")


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with rank and count."""
    return words.top_words(word_count(spark, data_dir), k)


def feed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact non-null lines, tokens and distinct tokens."""
    return words.feed_size(_lines(spark, data_dir))


def approx_feed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens and exact token count."""
    return words.approx_feed_size(_tokens(spark, data_dir))


def heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens above 1% of all tokens, found with a frequent-items sketch."""
    return words.heavy_words(_tokens(spark, data_dir))


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, null, empty and blank lines, and tokens."""
    return words.line_quality(_lines(spark, data_dir))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index of the text feed's words, ordered for look-ups, and return it."""
    path = new_run_dir(spark, "word_index")
    write_word_index(words.word_index(_lines(spark, data_dir)), path)
    return spark.read.parquet(path)
