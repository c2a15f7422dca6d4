"""Stream jobs over several files, with a stop and restart, equal the batch jobs."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorflow.operators.ordered import ordered_scan
from sensorflow.plans import fraud_jobs, metric_jobs, sensor_jobs, sensor_sql, word_jobs
from sensorflow.streaming import final_windows, jobs

from .compare import duckdb_frame, frames_match


def split_table(source_path, folder, name, order, parts):
    """Write a table as ``parts`` files, in its own row order if none is given: <name>-000.parquet, ..."""
    table = pq.read_table(source_path)
    if order:
        table = table.sort_by([(c, "ascending") for c in order])
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append((path, table.slice(i * size, size)))
    return paths


def run_twice(spark, data_dir, name, order, job, parts=4):
    """Run ``job`` on the first half of the files, stop, add the rest, run again."""
    root = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(root, "source")
    os.makedirs(source)
    out = os.path.join(root, "out")
    ckpt = os.path.join(root, "checkpoint")
    files = split_table(os.path.join(data_dir, f"{name}.parquet"), source, name, order, parts)
    for path, piece in files[: parts // 2]:
        pq.write_table(piece, path)
    job(spark, source, out, ckpt, max_files_per_trigger=1)
    for path, piece in files[parts // 2:]:
        pq.write_table(piece, path)
    job(spark, source, out, ckpt, max_files_per_trigger=1)
    return out


def same(actual, expected):
    ok, message = frames_match(actual.toPandas(), expected.toPandas())
    assert ok, message


@pytest.mark.parametrize("parts", [1, 4])
def test_results_do_not_depend_on_the_files_order(spark, odd_dir, parts):
    """The feed is not in arrival order; copies and late rows fall into any micro-batch."""
    out = run_twice(spark, odd_dir, "sensor_feed", None, jobs.ingest_feed, parts)
    readings = jobs.read_batches(spark, os.path.join(out, "readings"))
    expected = sensor_jobs.ingested_readings(spark, odd_dir)
    same(readings.select(*expected.columns), expected)
    out = run_twice(spark, odd_dir, "sensor_feed", None, jobs.change_alert_stream, parts)
    expected = sensor_jobs.change_alert_variants(spark, odd_dir)
    same(jobs.read_change_alerts(spark, out).select(*expected.columns), expected)


def test_table_stored_as_a_folder(spark, odd_dir, tmp_path):
    folder = tmp_path / "sensor_feed.parquet"
    folder.mkdir()
    table = pq.read_table(os.path.join(odd_dir, "sensor_feed.parquet"))
    pq.write_table(table, folder / "part-0.parquet")
    pq.write_table(table.slice(0, 5), tmp_path / "sensor_feeds.parquet")  # another table
    jobs.ingest_feed(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    expected = sensor_jobs.ingested_readings(spark, odd_dir)
    same(jobs.read_batches(spark, str(tmp_path / "out" / "readings")).select(*expected.columns), expected)


def test_extreme_timestamps_do_not_end_a_job(spark, tmp_path):
    # made-up readings at both ends of the 64-bit range
    rows = [(0, i, dt.datetime(2026, 3, 1), f"s, {t}, {20 + i % 3 * 15}") for i, t in enumerate([2**63 - 1, -(2**63), 5, 2**63 - 1])]
    feed = spark.createDataFrame(rows, "partition int, offset long, arrived_at timestamp, line string")
    feed.write.parquet(str(tmp_path / "sensor_feed.parquet"))
    windows = {r.window_start: r.window_end for r in sensor_jobs.tumbling_window_stats(spark, str(tmp_path)).collect()}
    assert windows == {2**63 - 8: -(2**63) + 2, 2**63 - 2: -(2**63) + 8, 0: 10}
    for job in (sensor_jobs.daily_stats, sensor_jobs.sensors_per_hour, sensor_jobs.change_alerts_per_day, sensor_jobs.late,
                sensor_jobs.routed_readings, sensor_jobs.rise_alerts):
        job(spark, str(tmp_path)).collect()


FEED_ORDER = ["arrived_at", "partition", "offset"]


def test_ingest_restarts_exactly_once(spark, odd_dir):
    out = run_twice(spark, odd_dir, "sensor_feed", FEED_ORDER, jobs.ingest_feed)
    readings = jobs.read_batches(spark, os.path.join(out, "readings")).select(
        "partition", "offset", "arrived_at", "id", "timestamp", "temperature")
    same(readings, sensor_jobs.ingested_readings(spark, odd_dir))
    quarantine = jobs.read_batches(spark, os.path.join(out, "quarantine"))
    expected = sensor_jobs.parsed_feed(spark, odd_dir).filter(~F.col("valid")).select(
        "partition", "offset", "arrived_at", "line")
    same(quarantine.select("partition", "offset", "arrived_at", "line"), expected)


def test_change_alerts_stream_equals_batch(spark, odd_dir):
    def job(spark, source, out, ckpt, max_files_per_trigger):
        jobs.change_alert_stream(spark, source, out, ckpt, max_files_per_trigger=max_files_per_trigger, echo=False)

    out = run_twice(spark, odd_dir, "sensor_feed", FEED_ORDER, job)
    expected = sensor_jobs.change_alert_variants(spark, odd_dir)
    same(jobs.read_change_alerts(spark, out).select(*expected.columns), expected)


def test_change_alerts_join_only_the_first_rows_of_pieces(spark, tmp_path):
    """A row that follows another of its piece knows its previous temperature."""
    # made-up readings; the last one came a week later
    rows = [(0, i, dt.datetime(2026, 3, 1 + 7 * (i == 5), 0, 0, i), f"s{i % 2}, {i}, {20 * (i // 2)}") for i in range(6)]
    feed = spark.createDataFrame(rows, "partition int, offset long, arrived_at timestamp, line string")
    feed.write.parquet(str(tmp_path / "sensor_feed.parquet"))
    jobs.change_alert_stream(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"), echo=False)
    found = jobs.read_change_alerts(spark, str(tmp_path / "out"))
    got = sorted((r.variant, r.offset, r.last_temperature) for r in found.collect())
    assert got == [(variant, i, 20.0 * (i // 2 - 1)) for variant in ("skip_first", "with_default") for i in range(2, 6)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "= 1)" in plan.split("Join")[1]


def test_rolling_filter_stream_equals_batch(spark, odd_dir):
    def job(spark, source, out, ckpt, max_files_per_trigger):
        jobs.rolling_filter_stream(spark, source, out, ckpt, max_files_per_trigger=max_files_per_trigger, echo=False)

    out = run_twice(spark, odd_dir, "sensor_feed", FEED_ORDER, job)
    got = jobs.read_folded(spark, out).select("partition", "offset", "id", "timestamp", "temperature")
    same(got, sensor_jobs.rolling_filter(spark, odd_dir))


def test_rolling_sum_stream_equals_batch(spark, odd_dir):
    out = run_twice(spark, odd_dir, "sensor_feed", FEED_ORDER, jobs.rolling_sum_stream)
    got = jobs.read_sums(spark, out).select("partition", "offset", "id", "timestamp", "temperature")
    same(got, sensor_jobs.running_temperature_sum(spark, odd_dir))


def test_word_count_stream_equals_batch(spark, odd_dir):
    def job(spark, source, out, ckpt, max_files_per_trigger):
        jobs.word_count_stream(spark, source, out, ckpt, max_files_per_trigger=max_files_per_trigger, echo=False)

    out = run_twice(spark, odd_dir, "text_lines", ["line_id"], job)
    got = jobs.read_batches(spark, out, schema="word string, count long", fmt="csv", **jobs.CSV_OPTIONS).select(
        F.coalesce(F.col("word"), F.lit("")).alias("word"), "count")
    same(got, word_jobs.running_word_count(spark, odd_dir))


@pytest.mark.parametrize("kind", ["alerts", "small_then_large"])
def test_transaction_streams_equal_batch(spark, odd_dir, kind):
    def job(spark, source, out, ckpt, max_files_per_trigger):
        runner = jobs.fraud_stream if kind == "alerts" else jobs.small_then_large_job
        runner(spark, source, out, ckpt, max_files_per_trigger=max_files_per_trigger, echo=False)

    out = run_twice(spark, odd_dir, "card_transactions", ["txn_id"], job)
    expected = fraud_jobs.fraud_alerts(spark, odd_dir) if kind == "alerts" else fraud_jobs.small_then_large(
        spark, odd_dir)
    got = jobs.read_batches(spark, out) if kind == "alerts" else jobs.read_small_then_large(spark, out)
    same(got.select(*expected.columns), expected)


def test_replayed_batch_overwrites_its_own_output(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    jobs.write_batch(df, str(tmp_path), 7)
    jobs.write_batch(df, str(tmp_path), 7)
    assert jobs.read_batches(spark, str(tmp_path)).count() == 2


def test_keyed_process_stream_keeps_state_across_restarts(spark, odd_dir):
    from sensorflow.streaming.state import keyed_process_stream
    import pandas as pd

    def count_rows(key, rows, previous):
        total = (previous[0] if previous else 0) + len(rows)
        return pd.DataFrame({"id": [key[0]], "seen": [total]}), (total,)

    def job(spark, source, out, ckpt, max_files_per_trigger):
        feed = jobs.stream_table(spark, source, "sensor_feed", max_files_per_trigger)
        counted = keyed_process_stream(
            jobs.stream_readings(feed), ["id"], ["arrived_at", "partition", "offset"], count_rows,
            "id string, seen long", "seen long")
        jobs.run(counted, lambda b, i: jobs.write_batch(b, out, i), ckpt)

    out = run_twice(spark, odd_dir, "sensor_feed", FEED_ORDER, job)
    final = jobs.read_batches(spark, out).groupBy("id").agg(F.max("seen").alias("readings"))
    same(final, sensor_jobs.readings_per_sensor(spark, odd_dir))


def test_window_stream_equals_batch(spark, odd_dir):
    def job(spark, source, out, ckpt, max_files_per_trigger):
        jobs.window_stream(spark, source, out, ckpt, max_files_per_trigger=max_files_per_trigger, echo=False)

    out = run_twice(spark, odd_dir, "sensor_feed", FEED_ORDER, job)
    same(jobs.read_windows(spark, out), sensor_jobs.tumbling_window_stats(spark, odd_dir))


def test_arrival_window_stream_equals_batch(spark, odd_dir):
    def job(spark, source, out, ckpt, max_files_per_trigger):
        jobs.window_stream(spark, source, out, ckpt, max_files_per_trigger=max_files_per_trigger, echo=False,
                           time="arrival")

    out = run_twice(spark, odd_dir, "sensor_feed", FEED_ORDER, job)
    same(jobs.read_windows(spark, out), sensor_jobs.arrival_windows(spark, odd_dir))


def test_windows_close_once_and_late_readings_correct_them(spark, odd_dir):
    job = lambda *args, **options: final_windows.final_window_stream(*args, **options, echo=False)
    out = run_twice(spark, odd_dir, "sensor_feed", FEED_ORDER, job)
    final_windows.close_windows(spark, out, echo=False)
    closed = spark.read.parquet(f"{out}/final")
    assert closed.groupBy("id", "window_start").count().where("count > 1").isEmpty()
    ok, message = frames_match(final_windows.read_final_windows(spark, out).toPandas(), duckdb_frame(sensor_sql.FINAL_WINDOWS_SQL, odd_dir))
    assert ok, message


def test_closing_windows_puts_few_rows_in_order(spark, tmp_path, monkeypatch):
    """Readings are reduced to steps of event time before anything is put in order of arrival."""
    scanned = []

    def counted(df, *args, **options):
        scanned.append(df.count())
        return ordered_scan(df, *args, **options)

    monkeypatch.setattr(final_windows, "ordered_scan", counted)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # made-up readings: ten a second for a minute, the last of them half a minute late
    rows = [(0, i, start + dt.timedelta(seconds=i // 10), f"s{i % 7}, {int(start.timestamp()) + i // 10 - 30 * (i == 599)}, 20")
            for i in range(600)]
    spark.createDataFrame(rows, "partition int, offset long, arrived_at timestamp, line string").write.parquet(
        str(tmp_path / "sensor_feed.parquet"))
    out = str(tmp_path / "out")
    final_windows.final_window_stream(spark, str(tmp_path), out, str(tmp_path / "checkpoint"), echo=False)
    final_windows.close_windows(spark, out, echo=False)
    windows = final_windows.read_final_windows(spark, out)
    assert windows.agg(F.sum("final_readings"), F.sum("late_readings")).first()[:] == (599, 1)
    assert len(scanned) == 1 and scanned[0] <= 8


def test_closed_windows_are_printed_without_reading_them_again(spark, tmp_path, monkeypatch):
    printed = []

    def echo(windows, label):
        printed.append((windows.inputFiles(), sorted(tuple(row) for row in windows.collect())))

    monkeypatch.setattr(final_windows, "echo_rows", echo)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    second = int(start.timestamp())
    # made-up readings: a repeated message, a line without text, one without an id, and one that comes late
    lines = [(0, f"s1,{second},20"), (0, f"s1,{second},20"), (1, None), (2, f",{second + 2},5"), (3, f"s1,{second + 3},18"),
             (30, f"s1,{second + 30},21"), (31, f"s1,{second + 4},7")]
    rows = [(0, at, start + dt.timedelta(seconds=at), line) for at, line in lines]
    spark.createDataFrame(rows, "partition int, offset long, arrived_at timestamp, line string").write.parquet(
        str(tmp_path / "sensor_feed.parquet"))
    out = str(tmp_path / "out")
    final_windows.final_window_stream(spark, str(tmp_path), out, str(tmp_path / "checkpoint"))
    assert printed == [([], [("", second, 5.0, 5.0, 1), ("s1", second, 18.0, 18.0, 2)])]
    final_windows.close_windows(spark, out)
    assert printed[1][1] == [("s1", second + 30, 21.0, 21.0, 1)]
    windows = {(row["id"], row["window_start"]): row[2:] for row in final_windows.read_final_windows(spark, out).collect()}
    assert windows == {
        ("", second): (5.0, 5.0, 1, 0, 5.0, 5.0, 1),
        ("s1", second): (18.0, 18.0, 2, 1, 7.0, 7.0, 3),
        ("s1", second + 30): (21.0, 21.0, 1, 0, 21.0, 21.0, 1),
    }


def test_processing_time_windows_follow_the_batch_clock(spark, odd_dir):
    """Each micro-batch's readings fall in windows of the wall clock while it runs."""
    import time

    root = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(root, "source")
    os.makedirs(source)
    for path, piece in split_table(os.path.join(odd_dir, "sensor_feed.parquet"), source, "sensor_feed",
                                   FEED_ORDER, 2):
        pq.write_table(piece, path)
    out = os.path.join(root, "out")
    started = int(time.time())
    jobs.window_stream(spark, source, out, os.path.join(root, "ckpt"), max_files_per_trigger=1, echo=False,
                       size_seconds=3600, time="processing")
    finished = int(time.time())
    windows = jobs.read_windows(spark, out, size_seconds=3600).toPandas()
    assert windows["window_start"].min() >= started - started % 3600
    assert windows["window_start"].max() <= finished
    readings = sensor_jobs.ingested_readings(spark, odd_dir)
    assert int(windows["readings"].sum()) == readings.count()
    per_sensor = readings.groupBy("id").count().toPandas().set_index("id")["count"]
    got = windows.groupby("id")["readings"].sum()
    assert got.sort_index().to_dict() == per_sensor.sort_index().to_dict()


@pytest.mark.parametrize("order", [None, FEED_ORDER])
def test_rise_alert_stream_equals_batch(spark, odd_dir, order):
    out = run_twice(spark, odd_dir, "sensor_feed", order, jobs.rise_alert_stream)
    same(jobs.read_rise_alerts(spark, out, ended=True), sensor_jobs.rise_alerts(spark, odd_dir))


def test_rise_timers_wait_for_event_time_and_late_falls_withdraw_alerts(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / part) for part in ("source", "out", "checkpoint"))

    def arrive(part, *lines):
        # readings made up for the test
        rows = [(part, i, dt.datetime(2026, 3, 1, 0, part, i), line) for i, line in enumerate(lines)]
        feed = spark.createDataFrame(rows, "partition int, offset long, arrived_at timestamp, line string")
        feed.coalesce(1).write.parquet(f"{source}/sensor_feed-{part}.parquet")
        jobs.rise_alert_stream(spark, source, out, ckpt)
        return [[r["armed_at"] for r in jobs.read_rise_alerts(spark, out, ended).collect()] for ended in (False, True)]

    assert arrive(0, "a, 100, 1", "a, 101, 2") == [[], [101]]
    assert arrive(1, "b, 104, 1") == [[101], [101]]
    assert arrive(2, "a, 102, 0") == [[], []]


def test_messages_go_to_their_topics_once_per_row(spark, odd_dir, tmp_path):
    sent = str(tmp_path / "sent")
    send = lambda payload, topic: payload.select("value").write.mode("append").parquet(f"{sent}/{topic}")
    feed = jobs.stream_table(spark, odd_dir, "sensor_feed")  # any stream with these columns will do
    jobs.publish_readings(spark, feed, str(tmp_path / "readings"), send)
    same(spark.read.parquet(f"{sent}/sinkTest"), sensor_jobs.kafka_text_payload(spark, odd_dir).select("value"))
    jobs.publish_tags(spark, odd_dir, str(tmp_path / "tags"), send)
    same(spark.read.parquet(f"{sent}/metric"), metric_jobs.tag_messages(spark, odd_dir).select("value"))


def test_byte_bound_cuts_micro_batches_without_changing_results(spark, odd_dir):
    """With no file count given, the session's byte bound limits each micro-batch."""
    root = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(root, "source")
    os.makedirs(source)
    for path, piece in split_table(os.path.join(odd_dir, "sensor_feed.parquet"), source, "sensor_feed",
                                   FEED_ORDER, 4):
        pq.write_table(piece, path)
    spark.conf.set("sensorflow.stream.maxBytesPerTrigger", "1")
    try:
        query = jobs.rolling_sum_stream(spark, source, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    finally:
        spark.conf.unset("sensorflow.stream.maxBytesPerTrigger")
    assert sum(1 for p in query.recentProgress if p["numInputRows"] > 0) == 4
    got = jobs.read_sums(spark, os.path.join(root, "out"))
    same(got.select("partition", "offset", "id", "timestamp", "temperature"), sensor_jobs.running_temperature_sum(spark, odd_dir))


def test_rows_are_written_about_once(spark, odd_dir, tmp_path):
    """12 files in order of arrival: later batches leave the rows of earlier ones alone."""
    source, out = tmp_path / "source", str(tmp_path / "out")
    source.mkdir()
    for path, piece in split_table(os.path.join(odd_dir, "sensor_feed.parquet"), str(source), "sensor_feed", FEED_ORDER, 12):
        pq.write_table(piece, path)
    jobs.rolling_sum_stream(spark, str(source), out, str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    result = jobs.read_sums(spark, out).select("partition", "offset", "id", "timestamp", "temperature")
    same(result, sensor_jobs.running_temperature_sum(spark, odd_dir))
    assert spark.read.parquet(f"{out}/rows").count() <= 1.2 * result.count()


def test_copies_cost_one_bit_per_message(spark, odd_dir, tmp_path):
    feed = jobs.stream_table(spark, odd_dir, "sensor_feed")
    query = jobs.run(jobs.distinct_feed(feed), lambda b, i: jobs.write_batch(b, str(tmp_path / "out"), i), str(tmp_path / "ckpt"))
    source = spark.read.parquet(f"{odd_dir}/sensor_feed.parquet")
    messages = source.dropDuplicates(["partition", "offset"])
    same(jobs.read_batches(spark, str(tmp_path / "out")).select(*messages.columns), messages)
    ranges = source.selectExpr("partition", "offset div 65536").distinct().count()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == ranges < messages.count() / 1000


def test_stream_settings_keep_the_sessions_own_state_provider(spark):
    chosen = jobs._query_settings(spark, no_data_batches=False)
    assert chosen[jobs.STATE_PROVIDER] == jobs.ROCKSDB_PROVIDER
    assert chosen[jobs.NO_DATA_BATCHES] == "false"
    memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(jobs.STATE_PROVIDER, memory)
    try:
        chosen = jobs._query_settings(spark, no_data_batches=True)
    finally:
        spark.conf.unset(jobs.STATE_PROVIDER)
    assert jobs.STATE_PROVIDER not in chosen
    assert chosen[jobs.NO_DATA_BATCHES] == "true"


def test_wall_clock_rise_timer_fires_after_its_deadline(spark):
    import time

    import pyarrow as pa

    root = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(root, "source")
    os.makedirs(source)
    out = os.path.join(root, "out")
    ckpt = os.path.join(root, "ckpt")
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    offsets = iter(range(1000))

    def drop(part, lines):
        # readings made up for the test: (sensor, temperature) in arrival order
        rows = [(next(offsets), f"{sensor}, 1772323889, {temp}") for sensor, temp in lines]
        table = pa.table({
            "partition": pa.array([0] * len(rows), pa.int32()),
            "offset": pa.array([o for o, _ in rows], pa.int64()),
            "arrived_at": pa.array([base + dt.timedelta(seconds=o) for o, _ in rows], pa.timestamp("us", "UTC")),
            "line": pa.array([line for _, line in rows], pa.string()),
        })
        pq.write_table(table, os.path.join(source, f"sensor_feed-{part:03d}.parquet"))

    def alerts():
        if not os.path.exists(out):
            return []
        frame = jobs.read_batches(spark, out).toPandas()
        return sorted(zip(frame["id"], frame["offset"]))

    def run_once():
        jobs.rise_alert_clock_stream(spark, source, out, ckpt, duration_ms=1000, echo=False)

    # a rises (armed at offset 1); b rises and then falls (cancelled); c only seeds
    drop(0, [("a", 10.0), ("a", 11.0), ("b", 10.0), ("b", 12.0), ("b", 9.0), ("c", 5.0)])
    run_once()
    assert alerts() == []
    time.sleep(1.5)
    drop(1, [("c", 5.0)])  # any input makes a micro-batch run; a's deadline has passed
    run_once()
    assert alerts() == [("a", 1)]
    drop(2, [("a", 12.0), ("b", 13.0)])  # a: a rise with no fall since firing does not re-arm; b arms
    run_once()
    time.sleep(1.5)
    drop(3, [("c", 5.0)])
    run_once()
    assert alerts() == [("a", 1), ("b", 8)]
