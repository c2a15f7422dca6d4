"""The longest silence of each sensor."""

import datetime as dt

from sensorflow.plans import sensor_jobs


def test_copies_count_once_and_are_not_gathered_where_the_feed_is_read(spark, tmp_path):
    at = lambda second: dt.datetime(2026, 3, 1, 0, 0, second, tzinfo=dt.timezone.utc)
    # made-up readings; the second message was delivered three times
    rows = [(0, 0, at(0), "a, 1, 20"), *[(0, 1, at(9), "A, 2, 20")] * 3, (1, 0, at(10), "b, 3, 20"), (1, 1, at(11), "?")]
    feed = spark.createDataFrame(rows, "partition int, offset long, arrived_at timestamp, line string")
    feed.write.parquet(str(tmp_path / "sensor_feed.parquet"))
    found = sensor_jobs.silences(spark, str(tmp_path))
    got = {r.sensor_id: (r.readings, r.silent_from.second, r.silent_to.second, r.ongoing) for r in found.collect()}
    assert got == {"a": (2, 0, 9, False), "b": (1, 10, 11, True)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate(key=[partition" not in plan and "Aggregate(keys=[partition" not in plan
