"""Jobs over the raw sensor feed (``sensor_feed``).

Every job starts from the same cleaned input: distinct messages per
(partition, offset), parsed into readings; invalid lines are set aside.
Arrival order (arrived_at, partition, offset) orders each sensor's readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import aggregates, alerts, clean, dedup, rolling, routing
from sensorflow.operators.readings import (
    ARRIVAL_ORDER,
    MESSAGE_KEY,
    feed_quality,
    invalid_lines,
    parse_readings,
    reading_sizes,
    readings_with_copies,
    valid_readings,
)
from sensorflow.session import new_run_dir
from sensorflow.sinks.jdbc import upserted_table
from sensorflow.sinks.kafka import reading_text_messages
from sensorflow.sinks.redis import latest_hash_fields
from sensorflow.sinks.search import reading_documents
from sensorflow.sinks.tables import load_clean_readings, read_clean_readings
from sensorflow.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_feed")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(_feed(spark, data_dir))


# Session setting: whether order-dependent jobs drop redelivered copies inside
# the per-sensor scan.  "true" saves a shuffle of the feed, and lines are parsed
# by the tasks that read them: right for feeds of many input splits.  "false"
# (default) drops copies in a shuffle of their own, which spreads the parsing.
COPIES_IN_SCAN_CONF = "sensorflow.copies.inScan"


def _ordered_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, tuple[str, ...] | None]:
    """Readings for order-dependent jobs, and the key of the copies still in them (or None)."""
    feed = _feed(spark, data_dir)
    if spark.conf.get(COPIES_IN_SCAN_CONF, "false").lower() == "true":
        return readings_with_copies(feed), MESSAGE_KEY
    return valid_readings(feed), None


def _sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_sizes(_feed(spark, data_dir))


def _rolled(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, copy_key = _ordered_input(spark, data_dir)
    return rolling.rolling_fold(readings, sizing=_sizes(spark, data_dir), copy_key=copy_key)


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message with its parse result and validity flag."""
    return parse_readings(_feed(spark, data_dir))


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message's raw value, untouched (the batch form of consuming the topic)."""
    from sensorflow.operators.readings import distinct_messages

    return distinct_messages(_feed(spark, data_dir)).select("partition", "offset", F.col("line").alias("value"))


def reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading mapped to its sensor id, with its message key."""
    return routing.project_id(_readings(spark, data_dir), keep=("partition", "offset"))


def rolling_filter(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Fold each sensor's readings in arrival order; keep ids starting with ``prefix``.

    The prefix filter is applied before the fold: it only removes whole keys,
    so the folded rows are the same, and less data reaches the shuffle.
    """
    readings, copy_key = _ordered_input(spark, data_dir)
    readings = routing.filter_id_prefix(readings, prefix)
    # sized on all sensors: a superset is fine, and it keeps the count a bare scan
    folded = rolling.rolling_fold(readings, sizing=_sizes(spark, data_dir), copy_key=copy_key)
    return folded.select("partition", "offset", "id", "timestamp", "temperature")


def routed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded readings tagged ``high`` (above 30) or ``low``."""
    return routing.route_by_temperature(_rolled(spark, data_dir)).select(
        "partition", "offset", "id", "timestamp", "temperature", "route"
    )


def routes_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of the high, low and all routes, each row labelled with its source."""
    return routing.union_routes(routed_readings(spark, data_dir)).select(
        "source", "partition", "offset", "id", "timestamp", "temperature"
    )


def status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """High routes as warnings with their temperature, low routes as healthy."""
    return routing.connect_status(routed_readings(spark, data_dir)).select(
        "partition", "offset", "id", "temperature", "status"
    )


def running_temperature_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the running temperature sum in arrival order."""
    readings, copy_key = _ordered_input(spark, data_dir)
    return rolling.rolling_sum(readings, sizing=_sizes(spark, data_dir), copy_key=copy_key).select(
        "partition", "offset", "id", "timestamp", "temperature"
    )


def freezing_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading tagged with its output: the main stream or the freezing-alert side output."""
    return routing.freezing_split(_readings(spark, data_dir)).select(
        "partition", "offset", "output", "id", "timestamp", "temperature", "message"
    )


def tumbling_window_stats(spark: SparkSession, data_dir: str, size_seconds: int = 10) -> DataFrame:
    """Per sensor and 10-second event-time window: min, last temperature and count."""
    return aggregates.tumbling_windows(_readings(spark, data_dir), size_seconds)


def arrival_windows(spark: SparkSession, data_dir: str, size_seconds: int = 10) -> DataFrame:
    """Per sensor and 10-second window of arrival (broker) time: min, last temperature and count.

    Arrival time is when the feed received a message; it stands in for the
    wall clock of a job that windows readings as they come in, and unlike a
    wall clock it gives the same windows when the feed is replayed.
    """
    return aggregates.tumbling_windows(_readings(spark, data_dir), size_seconds, time="arrival")


def change_alert_variants(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Temperature-change alerts, both first-reading variants, one row per alert."""
    readings, copy_key = _ordered_input(spark, data_dir)
    return alerts.change_alerts(readings, threshold, sizing=_sizes(spark, data_dir), copy_key=copy_key).select(
        "variant", "partition", "offset", "id", "last_temperature", "temperature"
    )


def kafka_text_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``SensorReading(...)`` messages a Kafka text sink sends, with their message key."""
    return reading_text_messages(_readings(spark, data_dir))


def redis_hash_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final ``sensor_temperature`` hash: latest temperature text per sensor."""
    return latest_hash_fields(_readings(spark, data_dir))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One all-string document per reading, with its message key."""
    return reading_documents(_readings(spark, data_dir)).select(
        "partition", "offset", "sensor_id", "temperature", "ts"
    )


def jdbc_upsert_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``temperatures`` table after upserting each sensor's latest temperature."""
    existing = read_table(spark, data_dir, "sensor_temperatures")
    return upserted_table(_readings(spark, data_dir), existing)


def rise_alerts(spark: SparkSession, data_dir: str, duration: int = 1) -> DataFrame:
    """Rises not followed by a fall within ``duration`` seconds, per sensor."""
    readings, copy_key = _ordered_input(spark, data_dir)
    return alerts.rise_alerts(readings, duration, sizing=_sizes(spark, data_dir), copy_key=copy_key).select(
        "partition", "offset", "id", "armed_at", "fire_at"
    )


def readings_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of readings per sensor id."""
    return rolling.count_by_key(_readings(spark, data_dir))


def repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings sent more than once as separate messages."""
    return dedup.repeated_readings(_readings(spark, data_dir))


def late(spark: SparkSession, data_dir: str, allowed_disorder: int = 1) -> DataFrame:
    """Readings behind the global event-time watermark."""
    readings, copy_key = _ordered_input(spark, data_dir)
    return dedup.late_readings(readings, allowed_disorder, sizing=_sizes(spark, data_dir), copy_key=copy_key)


def lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, mean and max arrival lag, and readings delayed over a minute."""
    return aggregates.arrival_lag(_readings(spark, data_dir))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event day: count and min, max, mean temperature."""
    return aggregates.daily_stats(_readings(spark, data_dir))


def change_alerts_per_day(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Temperature-change alerts (first reading compared with 0.0) per sensor and event day."""
    readings, copy_key = _ordered_input(spark, data_dir)
    fired = alerts.change_alerts(
        readings, threshold, variants=(alerts.WITH_DEFAULT,), sizing=_sizes(spark, data_dir), copy_key=copy_key
    )
    return aggregates.count_per_day(fired)


def freezing_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: freezing alerts and readings passed on."""
    return aggregates.freezing_counts(_readings(spark, data_dir))


def routes_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: folded readings routed high and low."""
    return aggregates.route_counts(routed_readings(spark, data_dir))


def temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: approximate median and 95th percentile temperature."""
    return aggregates.approx_quantiles(_readings(spark, data_dir))


def sensors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: readings and the estimated number of distinct sensors."""
    return aggregates.approx_sensors_hourly(_readings(spark, data_dir))


def feed_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, copies, offset range, gaps and latest arrival."""
    return dedup.partition_progress(_feed(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with repeats collapsed to their first arrival."""
    return dedup.distinct_readings(_readings(spark, data_dir))


def ingested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the feed ingest: the table of valid readings keyed by message."""
    return _readings(spark, data_dir).select(
        "partition", "offset", "arrived_at", "id", "timestamp", "temperature"
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages whose line does not parse, with their raw text."""
    return invalid_lines(_feed(spark, data_dir))


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, valid readings and counts of each kind of bad line."""
    return feed_quality(_feed(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a new clean readings table and return the table."""
    table = new_run_dir(spark, "clean_readings")
    load_clean_readings(_readings(spark, data_dir), table, "feed")
    return read_clean_readings(spark, table)


def freezing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, unbroken runs of clean readings below 32.0, and when each thawed."""
    sizes = _sizes(spark, data_dir).select(
        clean.clean_id(F.col("id")).alias("sensor_id"),
        clean.event_millis(F.col("timestamp")).alias("event_ms"),
        *ARRIVAL_ORDER,
    )
    return clean.freezing_episodes(clean.clean_readings(_readings(spark, data_dir)), sizing=sizes)


def silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the longest time in which nothing arrived, up to the end of the feed.

    Copies are dropped inside the scan, so the tasks that read the feed hold none of it in memory.
    """
    feed = _feed(spark, data_dir)
    spelled = lambda rows: rows.select(clean.clean_id(F.col("id")).alias("sensor_id"), *ARRIVAL_ORDER)
    feed_end = F.timestamp_micros(F.lit(feed.agg(F.max(F.unix_micros("arrived_at"))).first()[0]).cast("bigint"))
    return clean.longest_silence(
        spelled(readings_with_copies(feed)), feed_end, sizing=spelled(reading_sizes(feed)), copy_key=MESSAGE_KEY
    )


def temperature_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored temperatures are current, stale, missing or of sensors no longer heard from."""
    last = F.max_by(F.struct("temperature", "arrived_at"), F.struct(*ARRIVAL_ORDER)).alias("_last")
    latest = _readings(spark, data_dir).groupBy("id").agg(last).select("id", "_last.*")
    return clean.audit_latest(latest, read_table(spark, data_dir, "sensor_temperatures"))
