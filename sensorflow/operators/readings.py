"""Parsing raw sensor messages into typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.parsing import decimal_text, finite, java_trim, parse_long_text

# Arrival order of messages: broker time, then partition and offset.
ARRIVAL_ORDER = ("arrived_at", "partition", "offset")
# Identity of one message; redelivered copies share it.
MESSAGE_KEY = ("partition", "offset")


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per (partition, offset): redelivered copies collapse.

    Copies are exact, so any row of a group is the message.  The aggregate is
    combined map-side first, so a heavily redelivered message costs one row
    per input partition in the shuffle.  Keying on the message id alone (not
    every column) also keeps later filters on parsed fields above the
    shuffle, where the parsing runs in parallel.

    Written as an aggregate because Spark gives each use of ``dropDuplicates``
    other attributes, and then shuffles the rows again for a second use.
    """
    others = [F.first(name).alias(name) for name in feed.columns if name not in MESSAGE_KEY]
    return feed.groupBy(*MESSAGE_KEY).agg(*others).select(feed.columns)


def _staged_parse(df: DataFrame, line_col: str) -> DataFrame:
    """Parse in stages so each intermediate (fields, numbers) is computed once."""
    fields = F.split(F.col(line_col), ",", -1)
    staged = df.withColumn("_fields", fields)
    staged = staged.withColumns(
        {
            "_f1": java_trim(F.get(F.col("_fields"), 0)),
            "_f2": java_trim(F.get(F.col("_fields"), 1)),
            "_f3": java_trim(F.get(F.col("_fields"), 2)),
            "_nfields": F.size(F.col("_fields")),
        }
    ).drop("_fields")
    staged = staged.withColumns({"_ts": parse_long_text(F.col("_f2")), "_temp": decimal_text(F.col("_f3"))})
    staged = staged.withColumn("_temp", finite(F.col("_temp")))
    return staged.withColumn(
        "_valid", F.col(line_col).isNotNull() & F.col("_ts").isNotNull() & F.col("_temp").isNotNull()
    )


def parse_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Append ``valid, id, timestamp, temperature`` parsed from ``line_col``.

    The line splits on commas and each field is trimmed of U+0000..U+0020;
    fields after the third are ignored.  A line is valid when it has at least
    three fields, the second is a signed 64-bit integer (epoch seconds, never
    rescaled) and the third a finite decimal number.  Invalid lines have null
    fields; null lines are invalid.
    """
    staged = _staged_parse(df, line_col)
    valid = F.col("_valid")
    return staged.select(
        *df.columns,
        valid.alias("valid"),
        F.when(valid, F.col("_f1")).alias("id"),
        F.when(valid, F.col("_ts")).alias("timestamp"),
        F.when(valid, F.col("_temp")).alias("temperature"),
    )


def valid_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """The rows whose ``line_col`` parses, with ``id, timestamp, temperature`` (see ``parse_lines``).

    The parsed fields pass through a generator, which no filter on them can
    be pushed below: otherwise Spark parses every line to filter it, several
    times over, and then again to return its fields.
    """
    parsed = F.struct("valid", "id", "timestamp", "temperature")
    rows = parse_lines(df, line_col).select(*df.columns, F.inline_outer(F.array(parsed)))
    return rows.filter(F.col("valid")).drop("valid")


def parse_readings(feed: DataFrame) -> DataFrame:
    """Every distinct message with its parse result.

    Columns: partition, offset, arrived_at, line, valid, id, timestamp,
    temperature.
    """
    return parse_lines(distinct_messages(feed.select("partition", "offset", "arrived_at", "line")))


def valid_readings(feed: DataFrame) -> DataFrame:
    """The readings of the valid distinct messages, with their message key.

    Columns: partition, offset, arrived_at, id, timestamp, temperature.
    Copies are removed on the raw messages first; the shuffle that does so
    also spreads the parsing over all shuffle partitions.
    """
    messages = distinct_messages(feed.select("partition", "offset", "arrived_at", "line"))
    return valid_lines(messages).select("partition", "offset", "arrived_at", "id", "timestamp", "temperature")


def readings_with_copies(feed: DataFrame) -> DataFrame:
    """The readings of every valid message row, redelivered copies still in.

    For order-dependent operators given ``copy_key=MESSAGE_KEY``: they drop
    the copies inside their own per-sensor shuffle, so lines are parsed
    map-side and only the parsed columns cross the network, once.  Copies
    are exact, so they parse to the same reading.

    Columns: partition, offset, arrived_at, id, timestamp, temperature.
    """
    parsed = valid_lines(feed.select("partition", "offset", "arrived_at", "line"))
    return parsed.select("partition", "offset", "arrived_at", "id", "timestamp", "temperature")


def invalid_lines(feed: DataFrame) -> DataFrame:
    """Quarantine: distinct messages whose line does not parse, raw text kept."""
    return parse_readings(feed).filter(~F.col("valid")).select("partition", "offset", "arrived_at", "line")


def reading_sizes(feed: DataFrame) -> DataFrame:
    """Parsed lines before copies are removed, for sizing per-sensor work.

    Cheaper than ``valid_readings``: no shuffle, and no filter (a filter on
    validity would be pushed into the scan and parse every line twice).
    Invalid lines form one null-id group that no reading uses; counts are
    otherwise off only by redelivered copies, which is fine for choosing how
    to split hot sensors.
    """
    parsed = parse_lines(feed.select("partition", "offset", "arrived_at", "line"))
    return parsed.select("id", "timestamp", *ARRIVAL_ORDER)


# Why a line is set aside, in the order the checks apply.
NULL_LINE = "null line"
TOO_FEW_FIELDS = "too few fields"
BAD_TIMESTAMP = "bad timestamp"
BAD_TEMPERATURE = "bad temperature"


def line_problems(feed: DataFrame) -> DataFrame:
    """Distinct messages with ``problem``: why the line does not parse, or null when it does.

    A null line; fewer than three comma-separated fields; a second field that
    is not a 64-bit integer; a third field that is not a finite decimal.
    """
    staged = _staged_parse(distinct_messages(feed.select("partition", "offset", "arrived_at", "line")), "line")
    problem = (
        F.when(F.col("line").isNull(), F.lit(NULL_LINE))
        .when(F.col("_nfields") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("_temp").isNull(), F.lit(BAD_TEMPERATURE))
    )
    return staged.select("partition", "offset", "arrived_at", "line", problem.alias("problem"))


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages, valid readings and each kind of bad line."""
    checked = line_problems(feed)
    problem = F.col("problem")
    return checked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(problem.isNull(), F.lit(1))).alias("valid"),
        F.count(F.when(problem == NULL_LINE, F.lit(1))).alias("null_lines"),
        F.count(F.when(problem == TOO_FEW_FIELDS, F.lit(1))).alias("too_few_fields"),
        F.count(F.when(problem == BAD_TIMESTAMP, F.lit(1))).alias("bad_timestamp"),
        F.count(F.when(problem == BAD_TEMPERATURE, F.lit(1))).alias("bad_temperature"),
    )
