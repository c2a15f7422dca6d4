"""Expected results on the sensor sample and the edge-case readings."""

import json

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import aggregates, rolling, routing, words
from sensorflow.sinks.jdbc import upserted_table
from sensorflow.sinks.kafka import reading_text_messages
from sensorflow.sinks.redis import latest_hash_fields
from sensorflow.sinks.search import reading_documents
from sensorflow.sources.text import read_text_files

from .fixtures import SAMPLE_LINES, edge_readings, feed_of_lines, sample_readings


def by_offset(df, *cols):
    return {r["offset"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(params=[False, True], ids=["one-block", "split-blocks"])
def split_mode(request, spark):
    if request.param:
        spark.conf.set("sensorflow.ordered.rowsPerBlock", "1")
    yield request.param
    spark.conf.unset("sensorflow.ordered.rowsPerBlock")


def test_sample_word_counts_from_crlf_text_file(spark, tmp_path):
    path = tmp_path / "sample.txt"
    path.write_bytes("\n".join(SAMPLE_LINES).encode())  # CRLF endings, no final newline
    lines = read_text_files(spark, str(path))
    assert lines.count() == 6
    tokens = words.tokenize(lines)
    counts = {r["word"]: r["count"] for r in words.word_count(tokens).collect()}
    assert len(counts) == 15
    assert counts["sensor_5,"] == 2 and counts["1547718269,"] == 2 and counts["38.6"] == 2
    assert words.running_word_count(tokens).count() == 18


def test_sample_rolling_fold_and_routes(spark, split_mode):
    readings = sample_readings(spark)
    folded = by_offset(rolling.rolling_fold(readings), "id", "timestamp", "temperature")
    raw = by_offset(readings, "id", "timestamp", "temperature")
    for offset in range(1, 6):
        assert folded[offset] == raw[offset]
    assert folded[6] == ("sensor_5", 1547718270, pytest.approx(48.6))
    assert set(by_offset(routing.filter_id_prefix(rolling.rolling_fold(readings)))) == {1}
    routed = routing.route_by_temperature(rolling.rolling_fold(readings))
    counts = {r["route"]: r["count"] for r in routed.groupBy("route").count().collect()}
    assert counts == {"high": 4, "low": 2}
    assert routing.union_routes(routed).count() == 12
    assert routing.connect_status(routed).count() == 6


def test_sample_sink_payloads(spark):
    readings = sample_readings(spark)
    messages = by_offset(reading_text_messages(readings), "value")
    assert len(messages) == 6 and messages[1] == ("SensorReading(sensor_1,1547718199,25.6)",)
    assert latest_hash_fields(readings).count() == 5
    docs = reading_documents(readings).orderBy("offset").collect()
    assert len(docs) == 6
    first = {k: docs[0][k] for k in ("sensor_id", "temperature", "ts")}
    assert first == json.loads('{"sensor_id":"sensor_1","temperature":"25.6","ts":"1547718199"}')
    existing = spark.createDataFrame([], "sensor_id string, temperature double")
    assert upserted_table(readings, existing).count() == 5


def test_edge_prefix_routes_and_side_output(spark, split_mode):
    readings = edge_readings(spark)
    assert set(by_offset(routing.filter_id_prefix(readings))) == set(range(1, 8))
    raw_high = routing.select_routes(routing.route_by_temperature(readings), "high")
    assert set(by_offset(raw_high)) == {4, 5}
    rolled_high = routing.select_routes(routing.route_by_temperature(rolling.rolling_fold(readings)), "high")
    assert set(by_offset(rolled_high)) == {2, 4, 5}
    main, side = routing.freezing_outputs(readings)
    assert set(by_offset(main)) == {4, 5} and side.count() == 6


def test_edge_folds_and_latest(spark, split_mode):
    readings = edge_readings(spark)
    s1 = readings.filter(F.col("id") == "sensor_1")
    folded = [(r["timestamp"], r["temperature"]) for r in rolling.rolling_fold(s1).orderBy("offset").collect()]
    assert folded == [(100, 20.0), (101, 40.0), (102, 51.0), (103, 42.0)]
    summed = [(r["timestamp"], r["temperature"]) for r in rolling.rolling_sum(s1).orderBy("offset").collect()]
    assert summed == [(100, 20.0), (100, 50.0), (100, 91.0), (100, 123.0)]
    latest = {r["id"]: r["temperature"] for r in rolling.latest_by_key(readings).collect()}
    assert latest == {"sensor_1": 32.0, "sensor_10": 4.0, "sensor_2": -11.0}


def test_edge_windows(spark):
    windows = aggregates.tumbling_windows(edge_readings(spark), 10)
    rows = {(r["id"], r["window_start"]): r for r in windows.collect()}
    assert len(rows) == 5
    first = rows[("sensor_1", 100)]
    assert (first["window_end"], first["min_temperature"], first["last_temperature"], first["readings"]) == (
        110, 20.0, 41.0, 3)
