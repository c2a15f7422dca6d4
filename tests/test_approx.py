"""Approximate jobs stay inside their stated error bounds (checked against exact counts)."""

from sensorflow.operators import words
from sensorflow.plans import sensor_jobs, word_jobs


def test_quantiles_within_rank_error(spark, odd_dir):
    readings = sensor_jobs.ingested_readings(spark, odd_dir).select("id", "temperature").toPandas()
    got = sensor_jobs.temperature_quantiles(spark, odd_dir).toPandas().set_index("id")
    for rid, group in readings.groupby("id"):
        temps = sorted(group["temperature"])
        n = len(temps)
        row = got.loc[rid]
        assert row["readings"] == n
        assert row["p50"] <= row["p95"]
        for q, name in ((0.5, "p50"), (0.95, "p95")):
            slack = 0.01 * n + 1
            allowed = {temps[i - 1] for i in range(1, n + 1) if abs(i - q * n) <= slack}
            assert row[name] in allowed, (rid, name, row[name])


def test_distinct_sensors_per_hour_within_five_percent(spark, odd_dir):
    readings = sensor_jobs.ingested_readings(spark, odd_dir).select("id", "timestamp").toPandas()
    readings["hour"] = readings["timestamp"] // 3600
    exact = readings.groupby("hour").agg(readings=("id", "size"), sensors=("id", "nunique"))
    got = sensor_jobs.sensors_per_hour(spark, odd_dir).toPandas().set_index("hour")
    assert set(got.index) == set(exact.index)
    for hour, row in exact.iterrows():
        assert got.loc[hour, "readings"] == row["readings"]
        assert abs(got.loc[hour, "sensors"] - row["sensors"]) <= 0.05 * row["sensors"]


def exact_counts(spark, folder):
    return word_jobs.word_count(spark, folder).toPandas()


def test_distinct_words_estimate(spark, odd_dir):
    exact = exact_counts(spark, odd_dir)
    got = word_jobs.approx_feed_size(spark, odd_dir).first()
    assert got["tokens"] == exact["count"].sum()
    assert abs(got["distinct_words"] - len(exact)) <= 0.05 * len(exact)


def test_heavy_words_bounds(spark, odd_dir):
    exact = exact_counts(spark, odd_dir).set_index("word")["count"]
    total = exact.sum()
    got = word_jobs.heavy_words(spark, odd_dir).toPandas()
    assert len(got) <= 100
    returned = set(got["word"])
    for word, count in exact.items():
        if count > 0.01 * total:
            assert word in returned
    for _, row in got.iterrows():
        c = exact[row["word"]]
        assert c <= row["est_count"] <= c + 0.001 * total
        assert c >= 0.009 * total


def test_heavy_words_on_skewed_tokens(spark):
    # made-up tokens: one word holds a third of all tokens, a few others are heavy, the rest a long tail
    rows = [("hot",)] * 3000 + [("warm",)] * 500 + [("mild",)] * 150 + [(f"w{i}",) for i in range(5350)]
    tokens = spark.createDataFrame(rows, "word string").repartition(8)
    got = {r["word"]: r["est_count"] for r in words.heavy_words(tokens).collect()}
    assert got == {"hot": 3000, "warm": 500, "mild": 150}
