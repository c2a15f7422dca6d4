"""User functions applied per key agree with the built-in operators."""

import pandas as pd
from pyspark.sql import functions as F

from sensorflow.operators import rolling
from sensorflow.operators.process import keyed_process, keyed_reduce
from sensorflow.operators.words import drop_null_words, pair_with_one, tokenize

from .fixtures import edge_readings


def test_keyed_reduce_reproduces_the_rolling_fold(spark):
    readings = edge_readings(spark)

    def combine(acc, row):
        return {**row, "timestamp": acc["timestamp"] + 1, "temperature": row["temperature"] + 10}

    schema = "partition int, offset long, id string, timestamp long, temperature double"
    got = keyed_reduce(readings, ["id"], ["arrived_at", "partition", "offset"], combine, schema)
    expected = rolling.rolling_fold(readings).select(*[c.split()[0] for c in schema.split(",")])
    assert sorted(got.collect()) == sorted(expected.collect())


def test_keyed_process_sees_rows_in_order(spark):
    readings = edge_readings(spark)

    def first_and_last(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": [rows["id"].iloc[0]], "first": [rows["offset"].iloc[0]],
                             "last": [rows["offset"].iloc[-1]]})

    got = {r["id"]: (r["first"], r["last"]) for r in keyed_process(
        readings, ["id"], ["arrived_at", "offset"], first_and_last, "id string, first long, last long").collect()}
    assert got == {"sensor_1": (1, 5), "sensor_10": (3, 7), "sensor_2": (8, 8)}


def test_word_pipeline_steps(spark):
    lines = spark.createDataFrame([("a b",), (None,), ("",)], "line string")
    tokens = drop_null_words(tokenize(lines))
    pairs = pair_with_one(tokens)
    assert sorted(r["word"] for r in pairs.collect()) == ["", "a", "b"]
    assert pairs.agg(F.sum("one")).first()[0] == 3


def test_aggregate_of_a_key_with_half_of_all_rows(spark):
    """Longest name and value range per key; what crosses the network is one state per task and key."""
    from sensorflow.operators.process import keyed_aggregate

    rows = [(None if i % 10 == 0 else "hot" if i % 2 else f"k{i % 7}", i, "x" * (i % 13)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, value long, name string").repartition(6)
    merged = spark.sparkContext.accumulator(0)

    def merge(a, b):
        merged.add(1)
        return min(a[0], b[0]), max(a[1], b[1]), max(a[2], b[2])

    found = keyed_aggregate(
        df, ["id"], lambda: (1 << 60, -1, 0),
        lambda s, part: (min(s[0], part["value"].min()), max(s[1], part["value"].max()), max(s[2], part["name"].str.len().max())),
        merge, lambda s: {"low": int(s[0]), "high": int(s[1]), "longest": int(s[2])}, "low long, high long, longest long",
    ).collect()
    expected = {}
    for key, value, name in rows:
        low, high, longest = expected.get(key, (value, value, 0))
        expected[key] = min(low, value), max(high, value), max(longest, len(name))
    assert {row[0]: tuple(row)[1:] for row in found} == expected and len(found) == len(expected)
    assert merged.value <= 6 * len(expected)
