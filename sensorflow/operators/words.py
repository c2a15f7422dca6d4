"""Word counts over lines of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.tokens import space_tokens

# Number of running counts one generated row expands into, at most.
EXPAND_CHUNK = 100_000


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token (``word``) of every non-null line, split on single spaces."""
    return lines.filter(F.col(line_col).isNotNull()).select(
        *keep, F.explode(space_tokens(F.col(line_col))).alias("word")
    )


def drop_null_words(tokens: DataFrame) -> DataFrame:
    """Tokens that are not null; empty tokens stay."""
    return tokens.filter(F.col("word").isNotNull())


def pair_with_one(tokens: DataFrame) -> DataFrame:
    """Each token as ``(word, 1)``, the input of a summing word count."""
    return tokens.select("word", F.lit(1).cast("long").alias("one"))


def word_count(tokens: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Final count of each token (optionally per extra grouping columns).

    Partial counts are combined map-side, so a very frequent word costs one
    row per input partition in the shuffle.
    """
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_index(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """For every word, the lines that hold it and its positions there, counted from 1.

    Empty tokens have a position but no row.  A row gathers the positions of
    one word in one line, so a frequent word spreads over all tasks.

    Columns: word, line_id, file, line_no, positions.
    """
    tokens = lines.filter(F.col(line_col).isNotNull()).select(
        "line_id", "file", "line_no", F.posexplode(space_tokens(F.col(line_col))).alias("_at", "word")
    )
    return (
        tokens.filter(F.col("word") != "")
        .groupBy("word", "line_id", "file", "line_no")
        .agg(F.sort_array(F.collect_list(F.col("_at") + 1)).alias("positions"))
    )


def running_word_count(tokens: DataFrame, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Every running count: a word seen k times yields rows 1, 2, ..., k.

    The set of running counts depends only on each word's total, so totals
    are counted first and then expanded.  Expansion happens in chunks of at
    most ``chunk`` counts that are shuffled apart first, so a word seen
    billions of times spreads over many tasks instead of one.
    """
    totals = word_count(tokens)
    pieces = totals.select(
        "word",
        "count",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / F.lit(chunk)).cast("int"))).alias("_piece"),
    ).repartition("word", "_piece")
    start = F.col("_piece").cast("bigint") * chunk + 1
    stop = F.least(F.col("count"), start + (chunk - 1))
    return pieces.select("word", F.explode(F.sequence(start, stop)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word (binary UTF-8 order).

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each partition
    keeps its best ``k`` and only those are merged.
    """
    best = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    ranked = best.select(
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).alias("rank"), "word", "count"
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "count")


def feed_size(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-null lines, tokens and exact distinct tokens, as one row."""
    exploded = lines.filter(F.col(line_col).isNotNull()).select(
        F.posexplode_outer(space_tokens(F.col(line_col))).alias("_pos", "word")
    )
    return exploded.agg(
        F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), F.lit(1))).alias("lines"),
        F.count("word").alias("tokens"),
        F.count_distinct("word").alias("distinct_words"),
    )


def approx_feed_size(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens (HyperLogLog++, relative std. error ``rsd``) and exact tokens."""
    return tokens.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def heavy_words(tokens: DataFrame, share: float = 0.01, k: int = 100, support: float = 0.005) -> DataFrame:
    """Words holding more than ``share`` of all tokens, without counting every word.

    A frequent-items sketch (Misra-Gries style, combined per partition and
    merged) proposes at most ``1/support`` candidates; it never misses a
    word above ``support``.  Only the candidates are then counted exactly,
    in the same pass that counts all tokens, and those above ``share`` are
    kept (at most ``k``, heaviest first).  ``est_count`` is the exact count
    of a candidate.
    """
    found = tokens.freqItems(["word"], support).collect()[0][0]
    candidates = [w for w in found if w is not None]
    tagged = tokens.select(F.when(F.col("word").isin(candidates), F.col("word")).alias("_cand"))
    counted = tagged.groupBy("_cand").agg(F.count(F.lit(1)).alias("_n"))
    # at most len(candidates) + 1 rows reach this window
    with_total = counted.select("_cand", "_n", F.sum("_n").over(Window.partitionBy()).alias("_total"))
    heavy = with_total.filter(F.col("_cand").isNotNull() & (F.col("_n") > F.col("_total") * share))
    return heavy.orderBy(F.desc("_n"), F.asc("_cand")).limit(k).select(
        F.col("_cand").alias("word"), F.col("_n").alias("est_count")
    )


def line_quality(lines: DataFrame, by: str = "file", line_col: str = "line") -> DataFrame:
    """Per group: all lines, null, empty and blank (spaces, tabs, CR only) lines, and tokens."""
    line = F.col(line_col)
    return lines.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(line.isNull(), F.lit(1))).alias("null_lines"),
        F.count(F.when(line == "", F.lit(1))).alias("empty_lines"),
        F.count(F.when((line != "") & line.rlike(r"^[ \t\r]+$"), F.lit(1))).alias("blank_lines"),
        F.coalesce(F.sum(F.when(line.isNotNull(), F.size(space_tokens(line)))), F.lit(0))
        .cast("bigint")
        .alias("tokens"),
    )


def utc_day(ts_col: str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))
