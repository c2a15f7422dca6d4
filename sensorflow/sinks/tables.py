"""Parquet tables that are loaded in pieces or laid out for look-ups."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.clean import clean_readings, first_sent


def load_clean_readings(readings: DataFrame, table: str, piece: str) -> None:
    """Add one piece of the feed to the clean readings table.

    Each piece has its own folder, so loading it again replaces what it
    brought, and pieces can be loaded in any order, also at the same time.
    """
    clean_readings(readings).write.mode("overwrite").parquet(posixpath.join(table, f"piece={piece}"))


def read_clean_readings(spark: SparkSession, table: str) -> DataFrame:
    """The clean readings of all pieces, a reading that several of them hold only once."""
    return first_sent(spark.read.parquet(table).drop("piece"))


def write_word_index(index: DataFrame, path: str) -> None:
    """Write a word index in the order of its words.

    Every file and row group then covers a short range of words, which
    Parquet's statistics state: a look-up skips all others.
    """
    ordered = index.repartitionByRange("word", "line_id").sortWithinPartitions("word", "line_id")
    ordered.write.parquet(path)


def look_up_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The lines that hold ``word``, read from the part of the index that can have it."""
    return spark.read.parquet(path).filter(F.col("word") == word)
