"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from sensorflow.plans import (
    fraud_jobs,
    fraud_sql,
    metric_jobs,
    metric_sql,
    sensor_jobs,
    sensor_sql,
    word_jobs,
    word_sql,
)

from .compare import duckdb_frame, frames_match

PAIRS = {
    "parsed_feed": (sensor_jobs.parsed_feed, sensor_sql.PARSED_FEED_SQL),
    "sensor_messages": (sensor_jobs.sensor_messages, sensor_sql.SENSOR_MESSAGES_SQL),
    "reading_ids": (sensor_jobs.reading_ids, sensor_sql.READING_IDS_SQL),
    "ingested_readings": (sensor_jobs.ingested_readings, sensor_sql.INGESTED_READINGS_SQL),
    "rolling_filter": (sensor_jobs.rolling_filter, sensor_sql.ROLLING_FILTER_SQL),
    "routed_readings": (sensor_jobs.routed_readings, sensor_sql.ROUTED_READINGS_SQL),
    "routes_union": (sensor_jobs.routes_union, sensor_sql.ROUTES_UNION_SQL),
    "status_stream": (sensor_jobs.status_stream, sensor_sql.STATUS_STREAM_SQL),
    "running_temperature_sum": (sensor_jobs.running_temperature_sum, sensor_sql.RUNNING_SUM_SQL),
    "freezing_routes": (sensor_jobs.freezing_routes, sensor_sql.FREEZING_ROUTES_SQL),
    "tumbling_window_stats": (sensor_jobs.tumbling_window_stats, sensor_sql.TUMBLING_WINDOWS_SQL),
    "arrival_windows": (sensor_jobs.arrival_windows, sensor_sql.ARRIVAL_WINDOWS_SQL),
    "change_alert_variants": (sensor_jobs.change_alert_variants, sensor_sql.CHANGE_ALERTS_SQL),
    "change_alerts_per_day": (sensor_jobs.change_alerts_per_day, sensor_sql.CHANGE_ALERTS_PER_DAY_SQL),
    "rise_alerts": (sensor_jobs.rise_alerts, sensor_sql.RISE_ALERTS_SQL),
    "readings_per_sensor": (sensor_jobs.readings_per_sensor, sensor_sql.READINGS_PER_SENSOR_SQL),
    "repeated": (sensor_jobs.repeated, sensor_sql.REPEATED_READINGS_SQL),
    "clean_readings": (sensor_jobs.clean_readings, sensor_sql.DISTINCT_READINGS_SQL),
    "late": (sensor_jobs.late, sensor_sql.LATE_READINGS_SQL),
    "lag_stats": (sensor_jobs.lag_stats, sensor_sql.ARRIVAL_LAG_SQL),
    "daily_stats": (sensor_jobs.daily_stats, sensor_sql.DAILY_STATS_SQL),
    "freezing_per_sensor": (sensor_jobs.freezing_per_sensor, sensor_sql.FREEZING_PER_SENSOR_SQL),
    "routes_per_sensor": (sensor_jobs.routes_per_sensor, sensor_sql.ROUTES_PER_SENSOR_SQL),
    "feed_progress": (sensor_jobs.feed_progress, sensor_sql.FEED_PROGRESS_SQL),
    "feed_validation_sensors": (sensor_jobs.feed_validation, sensor_sql.FEED_VALIDATION_SQL),
    "quarantined_lines": (sensor_jobs.quarantined_lines, sensor_sql.QUARANTINED_LINES_SQL),
    "jdbc_upsert_result": (sensor_jobs.jdbc_upsert_result, sensor_sql.JDBC_UPSERT_SQL),
    "clean_table": (sensor_jobs.clean_table, sensor_sql.CLEAN_TABLE_SQL),
    "freezing_episodes": (sensor_jobs.freezing_episodes, sensor_sql.FREEZING_EPISODES_SQL),
    "silences": (sensor_jobs.silences, sensor_sql.SILENCES_SQL),
    "temperature_table_audit": (sensor_jobs.temperature_table_audit, sensor_sql.TEMPERATURE_AUDIT_SQL),
    "word_count": (word_jobs.word_count, word_sql.WORD_COUNT_SQL),
    "running_word_count": (word_jobs.running_word_count, word_sql.RUNNING_WORD_COUNT_SQL),
    "word_count_per_file": (word_jobs.word_count_per_file, word_sql.WORD_COUNT_PER_FILE_SQL),
    "daily_word_count": (word_jobs.daily_word_count, word_sql.DAILY_WORD_COUNT_SQL),
    "top_words": (word_jobs.top_words, word_sql.TOP_WORDS_SQL),
    "feed_size": (word_jobs.feed_size, word_sql.FEED_SIZE_SQL),
    "feed_validation": (word_jobs.feed_validation, word_sql.FEED_VALIDATION_SQL),
    "fraud_alerts": (fraud_jobs.fraud_alerts, fraud_sql.FRAUD_ALERTS_SQL),
    "alerts_per_account": (fraud_jobs.alerts_per_account, fraud_sql.ALERTS_PER_ACCOUNT_SQL),
    "small_then_large": (fraud_jobs.small_then_large, fraud_sql.SMALL_THEN_LARGE_SQL),
    "metric_feed_validation": (metric_jobs.feed_validation, metric_sql.METRIC_FEED_VALIDATION_SQL),
}

# Jobs built on ordered scans: also checked with every sensor split into blocks.
ORDERED = ["rolling_filter", "routed_readings", "running_temperature_sum", "change_alert_variants",
           "rise_alerts", "late", "small_then_large", "freezing_episodes", "silences"]


def check(spark, name, folder):
    job, sql = PAIRS[name]
    ok, message = frames_match(job(spark, folder).toPandas(), duckdb_frame(sql, folder))
    assert ok, message


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_job_matches_sql_with_split_keys(spark, sf001, split_everything, name):
    check(spark, name, sf001)


# Sensor jobs that can drop redelivered copies inside their ordered scan.
COPY_AWARE = ["rolling_filter", "routed_readings", "running_temperature_sum", "change_alert_variants",
              "change_alerts_per_day", "rise_alerts", "late"]


@pytest.mark.parametrize("placement", ["true", "false"])
@pytest.mark.parametrize("name", COPY_AWARE)
def test_copy_placement_gives_the_same_result(spark, odd_dir, name, placement):
    spark.conf.set(sensor_jobs.COPIES_IN_SCAN_CONF, placement)
    try:
        check(spark, name, odd_dir)
    finally:
        spark.conf.unset(sensor_jobs.COPIES_IN_SCAN_CONF)


@pytest.mark.parametrize("name", COPY_AWARE)
def test_copies_dropped_in_scan_with_split_keys(spark, sf001, split_everything, name):
    spark.conf.set(sensor_jobs.COPIES_IN_SCAN_CONF, "true")
    try:
        check(spark, name, sf001)
    finally:
        spark.conf.unset(sensor_jobs.COPIES_IN_SCAN_CONF)
