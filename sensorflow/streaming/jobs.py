"""Streaming jobs: unbounded inputs, checkpointed, exactly-once outputs.

Every job reads a folder of files as a stream (or any streaming DataFrame
with the same columns, such as a Kafka topic), keeps its progress and keyed
state in ``checkpoint_dir``, and writes each micro-batch through
``foreachBatch`` into ``<output>/batch_id=<n>`` with overwrite.  A batch
replayed after a failure rewrites exactly its own folder, so after any stop
and restart every input row is reflected exactly once.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.tokens import space_tokens
from sensorflow.operators import alerts, rolling
from sensorflow.operators.aggregates import merge_window_partials, window_partials
from sensorflow.operators.readings import ARRIVAL_ORDER, parse_lines, valid_lines
from sensorflow.operators.routing import filter_id_prefix
from sensorflow.sinks.files import echo_rows
from sensorflow.sinks.jdbc import MERGE_STATEMENT, write_jdbc_upsert
from sensorflow.sinks.kafka import json_tag_messages, reading_text_messages
from sensorflow.sinks.redis import latest_hash_fields
from sensorflow.sinks.search import reading_documents
from sensorflow.sinks.partitions import write_partitions
from sensorflow.sources.growing import stream_growing_files
from sensorflow.sources.tables import stream_table
from sensorflow.streaming import state
from sensorflow.streaming.blocks import RunningScan, add_batch, read_scanned
from sensorflow.streaming.copies import drop_copies

READING = ["partition", "offset", "arrived_at", "id", "timestamp", "temperature"]
BATCH_FOLDER = "batch_id={:012d}"
# Event times are kept to epoch seconds below this (about year 2255).
EVENT_TIME_LIMIT = 9_000_000_000
# CSV without header; values keep their leading and trailing whitespace (tabs,
# CR), and a CR inside a value stays inside its quoted field when read back.
CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
}


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", **options: str) -> None:
    """Write one micro-batch to its own folder; replaying the batch overwrites it."""
    target = posixpath.join(root, BATCH_FOLDER.format(batch_id))
    df.write.mode("overwrite").options(**options).format(fmt).save(target)


def read_batches(spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet",
                 **options: str) -> DataFrame:
    """All micro-batch folders under ``root`` as one table (the folder column dropped)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(f"{schema}, batch_id long")
    frame = reader.load(root)
    return frame.drop("batch_id")


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def _query_settings(spark: SparkSession, no_data_batches: bool) -> dict[str, str]:
    """Settings a stream job starts with; session values the caller set are kept.

    State (copy-removal keys, per-key values) goes to RocksDB unless the
    session names a provider: it lives off the JVM heap, spills to local disk
    and checkpoints only its changes, so an hour of message keys on a large
    feed does not bound the job by executor memory.  A query records the
    provider in its checkpoint, so a restart keeps the one it started with.
    """
    settings = {NO_DATA_BATCHES: "true" if no_data_batches else "false"}
    if spark.conf.get(STATE_PROVIDER, None) is None:
        settings[STATE_PROVIDER] = ROCKSDB_PROVIDER
        if spark.conf.get(CHANGELOG, None) is None:
            settings[CHANGELOG] = "true"
    return settings


def run(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool = True,
    query_name: str | None = None,
    no_data_batches: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; with ``available_now`` wait until the input is drained.

    ``available_now`` processes everything present (possibly in several
    micro-batches) and stops; otherwise the query keeps running and the
    caller owns it.

    ``no_data_batches`` keeps Spark's extra micro-batches that run without
    new input only to move the watermark on.  Only jobs with event-time
    timeouts need them (a timer fires when the watermark passes it); for the
    others such a batch emits nothing and only evicts expired copy-removal
    keys, which the next batch with data does as well.

    These settings are read when the query starts; the session's own values
    are put back right after.
    """
    spark = stream.sparkSession
    settings = _query_settings(spark, no_data_batches)
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    try:
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def distinct_feed(feed: DataFrame, more_state: bool = False) -> DataFrame:
    """Streaming messages with redelivered copies (same partition and offset) dropped.

    The state store keeps one bit per message, so a copy is found, and a new
    message kept, however far it comes behind the others.  Spark allows one Python
    state function per stream: with ``more_state`` another may follow, and the
    state store keeps every message key instead.
    """
    return feed.dropDuplicates(["partition", "offset"]) if more_state else drop_copies(feed, "offset", ["partition"])


def stream_readings(feed: DataFrame, more_state: bool = True) -> DataFrame:
    """Valid readings of a streaming feed, with message key and arrival time; see ``distinct_feed``."""
    return valid_lines(distinct_feed(feed, more_state)).select(*READING)


def with_event_time(readings: DataFrame, allowed_disorder: str | None = "1 second") -> DataFrame:
    """Event time from the reading's epoch-second timestamp, with bounded disorder.

    Timestamps outside what every stage can hold (beyond year 2255, such as
    millisecond values read as seconds; pandas timestamps end in 2262) get a
    null event time instead of failing the batch or racing the watermark
    ahead.  Spark keeps one watermark
    per stream when stateful operators are chained; pass
    ``allowed_disorder=None`` when an upstream operator (such as message
    deduplication) already defines it.
    """
    ts = F.col("timestamp")
    event_time = F.when(ts.between(1 - EVENT_TIME_LIMIT, EVENT_TIME_LIMIT - 1), F.timestamp_seconds(ts))
    timed = readings.withColumn("event_time", event_time)
    return timed if allowed_disorder is None else timed.withWatermark("event_time", allowed_disorder)


def run_scan(
    stream: DataFrame,
    scan: RunningScan,
    output_dir: str,
    checkpoint_dir: str,
    query_name: str,
    available_now: bool,
    printed: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Keep running values per key, however the input falls into micro-batches (see ``streaming.blocks``).

    ``printed`` turns the scanned rows that a micro-batch stored into the rows to print.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            add_batch(batch, batch_id, scan, output_dir)
            if printed and not batch.isEmpty():
                only_lags = not (scan.sums or scan.firsts)
                echo_rows(printed(read_scanned(batch.sparkSession, output_dir, scan, batch_id, only_lags)), query_name)
        finally:
            batch.unpersist()

    return run(stream, handle, checkpoint_dir, available_now, query_name)


# What each order-dependent job keeps per key.  A block is a week of arrivals, which seldom come out of
# order, a day of event time, where late readings are common, or a million transactions.
_ARRIVAL_WEEK = "unix_seconds(arrived_at) div 604800"
_EVENT_DAY = f"greatest(-{EVENT_TIME_LIMIT}, least({EVENT_TIME_LIMIT}, timestamp)) div 86400"
POSITION = RunningScan("id", ARRIVAL_ORDER, _ARRIVAL_WEEK, firsts={"_first_ts": "timestamp"})
TEMPERATURE_SUM = RunningScan(
    "id", ARRIVAL_ORDER, _ARRIVAL_WEEK, sums={"_running": "temperature"}, firsts={"_first_ts": "timestamp"}
)
PREVIOUS_TEMPERATURE = RunningScan("id", ARRIVAL_ORDER, _ARRIVAL_WEEK, lags={"_previous": "temperature"})
BY_EVENT_TIME = RunningScan("id", ["timestamp", *ARRIVAL_ORDER], _EVENT_DAY, lags={"_previous": "temperature"})
PREVIOUS_TRANSACTION = RunningScan(
    "account_id", ["txn_id"], "txn_id div 1000000",
    lags={"_p_txn": "txn_id", "_p_amount": "amount", "_p_ts": "timestamp"},
)


# -- jobs ---------------------------------------------------------------------


def ingest_feed(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Sensor feed -> table of parsed readings plus a quarantine of bad lines.

    Writes ``<output_dir>/readings`` (partition, offset, arrived_at, id,
    timestamp, temperature) and ``<output_dir>/quarantine`` (partition,
    offset, arrived_at, line) for lines that do not parse, null ones included.
    """
    feed = stream_table(spark, source, "sensor_feed", max_files_per_trigger)
    parsed = parse_lines(distinct_feed(feed))
    readings_root = posixpath.join(output_dir, "readings")
    quarantine_root = posixpath.join(output_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(
                batch.filter(F.col("valid")).select(
                    "partition", "offset", "arrived_at", "id", "timestamp", "temperature"
                ),
                readings_root,
                batch_id,
            )
            write_batch(
                batch.filter(~F.col("valid")).select("partition", "offset", "arrived_at", "line"),
                quarantine_root,
                batch_id,
            )
        finally:
            batch.unpersist()

    return run(parsed, handle, checkpoint_dir, available_now, "feed_ingest")


def consume_feed(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    echo: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Consume raw sensor messages and print each value once, as received.

    Progress per source is kept in the checkpoint, so a restart resumes
    after the last processed input.  Output: partition, offset, value.
    """
    feed = stream_table(spark, source, "sensor_feed", max_files_per_trigger)
    messages = distinct_feed(feed).select("partition", "offset", F.col("line").alias("value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if echo:
                echo_rows(batch.select("value"))
            write_batch(batch, output_dir, batch_id)
        finally:
            batch.unpersist()

    return run(messages, handle, checkpoint_dir, available_now, "sensor_source")


def word_count_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    echo: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Running word count over a line feed; every update printed and appended as CSV.

    CSV files have no header: ``word,count``.
    """
    lines = stream_table(spark, source, "text_lines", max_files_per_trigger)
    tokens = lines.filter(F.col("line").isNotNull()).select(F.explode(space_tokens(F.col("line"))).alias("word"))
    updates = state.running_word_counts(tokens)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if echo:
                echo_rows(batch)
            write_batch(batch, output_dir, batch_id, fmt="csv", **CSV_OPTIONS)
        finally:
            batch.unpersist()

    return run(updates, handle, checkpoint_dir, available_now, "word_count")


def follow_files(
    spark: SparkSession, folder: str, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Deliver every line appended to the files of ``folder`` once: file, position, line."""
    lines = stream_growing_files(spark, folder)
    return run(lines, lambda batch, n: write_batch(batch, output_dir, n), checkpoint_dir, available_now, "growing_files")


def change_alert_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    threshold: float = 10.0,
    max_files_per_trigger: int | None = None,
    echo: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Temperature-change alerts from a sensor feed, in both variants of first-reading handling.

    No reading is dropped as late.  Read the current alerts with ``read_change_alerts``.
    """
    readings = stream_readings(stream_table(spark, source, "sensor_feed", max_files_per_trigger), more_state=False)
    printed = (lambda rows: alerts.changed(rows, READING, threshold)) if echo else None
    return run_scan(readings, PREVIOUS_TEMPERATURE, output_dir, checkpoint_dir, "change_alerts", available_now, printed)


def read_change_alerts(spark: SparkSession, output_dir: str, threshold: float = 10.0) -> DataFrame:
    """The change alerts so far, in both variants."""
    return alerts.changed(read_scanned(spark, output_dir, PREVIOUS_TEMPERATURE, only_lags=True), READING, threshold)


def window_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    size_seconds: int = 10,
    max_files_per_trigger: int | None = None,
    echo: bool = True,
    available_now: bool = True,
    time: str = "event",
) -> StreamingQuery:
    """Per-sensor tumbling windows maintained by a stream.

    The window comes from each reading's own timestamp, or with ``time`` from
    its arrival (broker) time or the micro-batch's processing time (see
    ``operators.aggregates.window_time``).  Every micro-batch
    writes the mergeable partial aggregates of the windows it touched (and
    prints them); ``read_windows`` merges all partials into the current
    result.  No window state is kept in the stream, so however late a
    reading arrives it still counts.
    """
    feed = stream_table(spark, source, "sensor_feed", max_files_per_trigger)
    readings = with_event_time(stream_readings(feed, more_state=False), allowed_disorder=None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials = window_partials(batch, size_seconds, time=time).persist()
        try:
            if echo:
                echo_rows(partials.drop("last_key"), "window")
            write_batch(partials, output_dir, batch_id)
        finally:
            partials.unpersist()

    return run(readings, handle, checkpoint_dir, available_now, "windows")


def read_windows(spark: SparkSession, output_dir: str, size_seconds: int = 10) -> DataFrame:
    """The current window table: all micro-batch partials merged."""
    return merge_window_partials(read_batches(spark, output_dir), size_seconds)


def rolling_filter_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    prefix: str = "sensor_1",
    max_files_per_trigger: int | None = None,
    echo: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Fold each sensor's readings as they stream in; print the folded rows of ``prefix`` ids."""
    feed = stream_table(spark, source, "sensor_feed", max_files_per_trigger)
    readings = filter_id_prefix(stream_readings(feed, more_state=False), prefix)
    printed = (lambda rows: rolling.folded(rows, READING)) if echo else None
    return run_scan(readings, POSITION, output_dir, checkpoint_dir, "rolling_filter", available_now, printed)


def read_folded(spark: SparkSession, output_dir: str) -> DataFrame:
    """The folded readings so far."""
    return rolling.folded(read_scanned(spark, output_dir, POSITION), READING)


def rolling_sum_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running temperature sum per sensor as readings stream in."""
    readings = stream_readings(stream_table(spark, source, "sensor_feed", max_files_per_trigger), more_state=False)
    return run_scan(readings, TEMPERATURE_SUM, output_dir, checkpoint_dir, "rolling_sum", available_now)


def read_sums(spark: SparkSession, output_dir: str) -> DataFrame:
    """The running sums so far."""
    return rolling.summed(read_scanned(spark, output_dir, TEMPERATURE_SUM), READING)


def distinct_transactions_stream(transactions: DataFrame) -> DataFrame:
    """Transactions with redelivered copies (same ``txn_id``) dropped, however late they come."""
    return drop_copies(transactions, "txn_id")


def fraud_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    echo: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Key transactions by account and emit (and log) one alert per transaction."""
    txns = stream_table(spark, source, "card_transactions", max_files_per_trigger)
    alerts = distinct_transactions_stream(txns).select("txn_id", F.col("account_id").alias("id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if echo:
                echo_rows(batch, "Alert")
            write_batch(batch, output_dir, batch_id)
        finally:
            batch.unpersist()

    return run(alerts, handle, checkpoint_dir, available_now, "fraud_alerts")


def small_then_large_job(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    echo: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Small-then-large transaction alerts per account, in the order of ``txn_id``."""
    txns = distinct_transactions_stream(stream_table(spark, source, "card_transactions", max_files_per_trigger))
    printed = alerts.large_after_small if echo else None
    return run_scan(txns, PREVIOUS_TRANSACTION, output_dir, checkpoint_dir, "small_then_large", available_now, printed)


def read_small_then_large(spark: SparkSession, output_dir: str) -> DataFrame:
    """The small-then-large alerts so far."""
    return alerts.large_after_small(read_scanned(spark, output_dir, PREVIOUS_TRANSACTION))


def latest_readings(feed: DataFrame) -> DataFrame:
    """Streaming latest reading per sensor, to be run in update mode.

    The state store keeps each sensor's last reading in arrival order, so an
    older one that comes in a later micro-batch never replaces it.
    Redelivered copies change nothing and are left in.
    """
    return valid_lines(feed).groupBy("id").agg(F.max(F.struct(*ARRIVAL_ORDER, "temperature")).alias("_last")).select("id", "_last.*")


def publish_readings(
    spark: SparkSession,
    source: str | DataFrame,
    checkpoint_dir: str,
    send: Callable[..., None],
    topic: str = "sinkTest",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Send each reading's text to a topic with a null key, at least once.

    ``send(payload, topic=...)`` delivers a table's ``value`` column, for
    instance ``functools.partial(write_kafka, bootstrap_servers="...")``.
    """
    readings = stream_readings(stream_table(spark, source, "sensor_feed", max_files_per_trigger), more_state=False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        send(reading_text_messages(batch), topic=topic)

    return run(readings, handle, checkpoint_dir, available_now, "publish_readings")


def publish_tags(
    spark: SparkSession,
    source: str | DataFrame,
    checkpoint_dir: str,
    send: Callable[..., None],
    topic: str = "metric",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Send each metric event's tags as a JSON object to a topic; ``send`` as in ``publish_readings``."""
    metrics = stream_table(spark, source, "metric_tags", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        send(json_tag_messages(batch), topic=topic)

    return run(metrics, handle, checkpoint_dir, available_now, "publish_tags")


def redis_hash_stream(
    spark: SparkSession,
    source: str | DataFrame,
    checkpoint_dir: str,
    client_factory: Callable[[], object],
    hash_name: str = "sensor_temperature",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each sensor's latest temperature in a hash as readings stream in.

    A sensor costs one ``HSET`` per micro-batch that has readings of it; a
    replayed batch writes the same values again.
    """
    feed = stream_table(spark, source, "sensor_feed", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_partitions(latest_hash_fields(batch, hash_name), client_factory)

    return run(latest_readings(feed), handle, checkpoint_dir, available_now, "redis_hash", output_mode="update")


def search_index_stream(
    spark: SparkSession,
    source: str | DataFrame,
    checkpoint_dir: str,
    client_factory: Callable[[], object],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Index one document per reading; document ids make replayed batches idempotent."""
    feed = stream_table(spark, source, "sensor_feed", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_partitions(reading_documents(batch), client_factory)

    return run(stream_readings(feed, more_state=False), handle, checkpoint_dir, available_now, "search_index")


def jdbc_upsert_stream(
    spark: SparkSession,
    source: str | DataFrame,
    checkpoint_dir: str,
    url: str,
    execute: Callable[[str], None],
    properties: dict[str, str] | None = None,
    statement: str = MERGE_STATEMENT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert each sensor's latest temperature into a JDBC table, one ``statement`` per micro-batch."""

    feed = stream_table(spark, source, "sensor_feed", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_jdbc_upsert(batch, url, execute, properties=properties, statement=statement)

    return run(latest_readings(feed), handle, checkpoint_dir, available_now, "jdbc_upsert", output_mode="update")


def rise_alert_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Rise alerts in order of event time; read them with ``read_rise_alerts``.

    A reading that comes late still adds, moves or withdraws its sensor's
    alerts, and timers outlast a restart.
    """
    readings = stream_readings(stream_table(spark, source, "sensor_feed", max_files_per_trigger), more_state=False)
    return run_scan(readings, BY_EVENT_TIME, output_dir, checkpoint_dir, "rise_alerts", available_now)


def read_rise_alerts(
    spark: SparkSession, output_dir: str, ended: bool, allowed_disorder: int = 1, duration: int = 1
) -> DataFrame:
    """The current rise alerts.  Once the feed has ``ended``, every armed timer has fired.

    Until then a timer fires when event time, which is the latest timestamp
    seen less ``allowed_disorder`` seconds, has passed it.
    """
    rows = read_scanned(spark, output_dir, BY_EVENT_TIME)
    fired = alerts.risen(rows, READING, duration).select("partition", "offset", "id", "armed_at", "fire_at")
    if ended:
        return fired
    seen = rows.agg(F.max("timestamp")).first()[0]
    return fired.filter(F.col("fire_at") < F.lit(seen).cast("decimal(20,0)") - allowed_disorder)


def rise_alert_clock_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    duration_ms: int = 1000,
    max_files_per_trigger: int | None = None,
    echo: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Rise alerts whose timers run on the job's wall clock, as a live monitor would.

    Readings are applied in arrival order as they come in; a timer fires at
    the first micro-batch after its deadline.  A running query
    (``available_now=False``) keeps Spark's no-data micro-batches so timers
    fire while the feed is quiet; an ``availableNow`` run fires only the
    deadlines that passed before its micro-batches ran.
    """
    feed = stream_table(spark, source, "sensor_feed", max_files_per_trigger)
    fired = state.rise_alerts_clock_stream(stream_readings(feed), duration_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if echo:
                echo_rows(batch, "rise")
            write_batch(batch, output_dir, batch_id)
        finally:
            batch.unpersist()

    return run(fired, handle, checkpoint_dir, available_now, "rise_alerts_clock",
               no_data_batches=not available_now)
