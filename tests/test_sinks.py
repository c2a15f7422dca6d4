"""Sink payloads and partition writers, with a file-backed stand-in for the services."""

import glob
import json
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import metric_jobs, sensor_jobs
from sensorflow.sinks.partitions import write_partitions
from sensorflow.sinks.redis import latest_hash_fields
from sensorflow.sources.tables import read_table

from .test_functions import java_layout


class FileHashClient:
    """Stand-in for a hash store: each batch of HSETs appends JSON lines to a file of its own."""

    def __init__(self, folder):
        # named by creation time, so replaying files in name order replays writes in order
        self.path = os.path.join(folder, f"{time.time_ns():020d}-{uuid.uuid4().hex}.jsonl")
        self.handle = open(self.path, "a", encoding="utf-8")

    def send(self, rows):
        for row in rows:
            self.handle.write(json.dumps([row["hash"], row["field"], row["value"]]) + "\n")

    def close(self):
        self.handle.close()


def replay_hash(folder):
    content = {}
    for path in sorted(glob.glob(os.path.join(folder, "*.jsonl"))):
        with open(path, encoding="utf-8") as handle:
            for line in handle:
                h, field, value = json.loads(line)
                content[(h, field)] = value
    return content


def test_hash_writes_are_idempotent(spark, odd_dir, tmp_path):
    fields = sensor_jobs.redis_hash_content(spark, odd_dir)
    folder = str(tmp_path)
    write_partitions(fields, lambda: FileHashClient(folder), batch_size=7)
    first = replay_hash(folder)
    write_partitions(fields, lambda: FileHashClient(folder), batch_size=7)
    assert replay_hash(folder) == first
    expected = {("sensor_temperature", r["field"]): r["value"] for r in fields.collect()}
    assert first == expected


def test_hash_values_are_last_temperature_text(spark, odd_dir):
    readings = sensor_jobs.ingested_readings(spark, odd_dir).toPandas()
    last = readings.sort_values(["arrived_at", "partition", "offset"]).groupby("id").tail(1)
    expected = {r.id: java_layout(r.temperature) for r in last.itertuples()}
    got = {r["field"]: r["value"] for r in latest_hash_fields(sensor_jobs.ingested_readings(spark, odd_dir)).collect()}
    assert got == expected


def test_text_messages_and_documents(spark, odd_dir):
    readings = {(r["partition"], r["offset"]): r for r in sensor_jobs.ingested_readings(spark, odd_dir).collect()}
    for r in sensor_jobs.kafka_text_payload(spark, odd_dir).collect():
        src = readings[(r["partition"], r["offset"])]
        assert r["value"] == f"SensorReading({src['id']},{src['timestamp']},{java_layout(src['temperature'])})"
    docs = sensor_jobs.search_documents(spark, odd_dir)
    assert docs.count() == len(readings)
    assert docs.select("partition", "offset").distinct().count() == len(readings)


def test_metric_json_matches_tags(spark, odd_dir):
    source = {r["metric_id"]: r["tags"] for r in read_table(spark, odd_dir, "metric_tags").collect()}
    sent = {r["metric_id"]: r["value"] for r in metric_jobs.tag_messages(spark, odd_dir).collect()}
    assert set(sent) == {k for k, v in source.items() if v is not None}
    for metric_id, value in sent.items():
        expected = {k: v for k, v in source[metric_id].items() if v is not None}
        assert json.loads(value) == expected


def test_upsert_keeps_rows_without_readings(spark, odd_dir):
    existing = read_table(spark, odd_dir, "sensor_temperatures")
    result = sensor_jobs.jdbc_upsert_result(spark, odd_dir)
    ids_with_readings = sensor_jobs.readings_per_sensor(spark, odd_dir).select("id")
    untouched = existing.join(ids_with_readings, existing["sensor_id"] == ids_with_readings["id"], "left_anti")
    kept = result.join(untouched.select(F.col("sensor_id").alias("k"), F.col("temperature").alias("t")),
                       F.col("sensor_id") == F.col("k"))
    assert kept.filter(~F.col("temperature").eqNullSafe(F.col("t"))).count() == 0
    assert result.count() == result.select("sensor_id").distinct().count()


@pytest.mark.parametrize("late_first", [False, True])
def test_hash_stream_across_restart_equals_final_content(spark, odd_dir, tmp_path, late_first):
    from sensorflow.streaming import jobs

    from .test_streaming import FEED_ORDER, split_table
    import pyarrow.parquet as pq

    source = tmp_path / "source"
    source.mkdir()
    store = tmp_path / "store"
    store.mkdir()
    files = split_table(os.path.join(odd_dir, "sensor_feed.parquet"), str(source), "sensor_feed", FEED_ORDER, 4)
    if late_first:
        files.reverse()
    ckpt = str(tmp_path / "ckpt")
    folder = str(store)
    for batch in (files[:2], files[2:]):
        for path, piece in batch:
            pq.write_table(piece, path)
        jobs.redis_hash_stream(spark, str(source), ckpt, lambda: FileHashClient(folder), max_files_per_trigger=1)
    expected = {("sensor_temperature", r["field"]): r["value"] for r in sensor_jobs.redis_hash_content(
        spark, odd_dir).collect()}
    assert replay_hash(folder) == expected
