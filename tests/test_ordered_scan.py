"""The ordered scan against a row-by-row model, with and without split keys."""

import bisect
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorflow.operators.ordered import key_cuts, ordered_scan
from sensorflow.operators.readings import distinct_messages
from sensorflow.plans import sensor_jobs

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),  # key; "a" tends to be hot
        st.integers(min_value=-5, max_value=40),  # order column
        st.integers(min_value=-100, max_value=100),  # value
    ),
    min_size=1,
    max_size=80,
)


def model(rows):
    """Expected running values, computed one row at a time."""
    out = {}
    by_key = {}
    for i, (key, order, value) in enumerate(rows):
        by_key.setdefault(key, []).append((order, i, value))
    for key, items in by_key.items():
        items.sort()
        total, best, prev = 0, None, None
        first = items[0][2]
        for pos, (order, i, value) in enumerate(items, start=1):
            total += value
            out[i] = (pos, total, best, prev, first)
            best = value if best is None else max(best, value)
            prev = value
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, rows_per_block=st.sampled_from([1, 3, 1000]))
def test_ordered_scan_matches_model(spark, rows, rows_per_block):
    data = [(i, key, order, value) for i, (key, order, value) in enumerate(rows)]
    df = spark.createDataFrame(data, "i long, k string, o long, v long")
    scanned = ordered_scan(
        df, ["k"], ["o", "i"], position="pos", sums={"s": "v"}, maxes_before={"m": "v"}, lags={"p": "v"},
        firsts={"f": "v"}, rows_per_block=rows_per_block,
    )
    got = {r["i"]: (r["pos"], r["s"], r["m"], r["p"], r["f"]) for r in scanned.collect()}
    assert got == model(rows)


def test_global_scan_without_keys(spark):
    data = [(i, (i * 7) % 11) for i in range(40)]
    df = spark.createDataFrame(data, "o long, v long")
    scanned = ordered_scan(df, [], ["o"], position="pos", maxes_before={"m": "v"}, rows_per_block=4)
    got = {r["o"]: (r["pos"], r["m"]) for r in scanned.collect()}
    best = None
    for o, v in data:
        assert got[o] == (o + 1, best)
        best = v if best is None else max(best, v)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, rows_per_block=st.sampled_from([1, 3, 1000]),
       repeats=st.lists(st.integers(min_value=1, max_value=3), min_size=80, max_size=80))
def test_copies_dropped_inside_the_scan_match_the_model(spark, rows, rows_per_block, repeats):
    """Each row sent up to three times as exact copies: the scan keeps one of each."""
    data = [(i, key, order, value) for i, (key, order, value) in enumerate(rows)]
    sent = [row for row, times in zip(data, repeats) for _ in range(times)]
    df = spark.createDataFrame(sent, "i long, k string, o long, v long")
    scanned = ordered_scan(
        df, ["k"], ["o", "i"], position="pos", sums={"s": "v"}, maxes_before={"m": "v"}, lags={"p": "v"},
        firsts={"f": "v"}, rows_per_block=rows_per_block, copy_key=["i"],
    )
    collected = scanned.collect()
    assert len(collected) == len(data)
    got = {r["i"]: (r["pos"], r["s"], r["m"], r["p"], r["f"]) for r in collected}
    assert got == model(rows)


def block_sizes(cuts, rows):
    """Rows per (key, block) when ``rows`` of (key, order value) are cut at ``cuts``."""
    edges = {r["k"]: [c[0] for c in r["_cuts"]] for r in cuts.table.collect()}
    return Counter((key, bisect.bisect_right(edges.get(key, []), at)) for key, at in rows)


def test_every_heavy_key_is_cut(spark):
    rows = [(f"k{key}", at) for key in range(1500) for at in range(30)]
    cuts = key_cuts(spark.createDataFrame(rows, "k string, o long"), ["k"], ["o"], rows_per_block=10)
    assert cuts.table.count() == 1500
    assert max(block_sizes(cuts, rows).values()) <= 10


def test_a_burst_is_cut_as_finely_as_it_is_dense(spark):
    """Half of the rows lie within a thousandth of the order range."""
    rows = [("k", at * 1000) for at in range(20_000)] + [("k", 5_000_000 + at) for at in range(20_000)]
    cuts = key_cuts(spark.createDataFrame(rows, "k string, o long"), ["k"], ["o"], rows_per_block=2000)
    sizes = block_sizes(cuts, rows)
    assert len(sizes) >= 15 and max(sizes.values()) <= 4000


def test_keys_are_computed_for_sampled_rows_only(spark):
    """Finding the cuts takes its sample before it computes columns that the scan's input derives."""
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def key(at):
        computed.add(1)
        return "even" if at % 2 == 0 else None

    rows = spark.range(40_000, numPartitions=4).select(key("id").alias("k"), F.col("id").alias("o"))
    cuts = key_cuts(rows, ["k"], ["o"], rows_per_block=2000)
    assert {row["k"] for row in cuts.table.collect()} == {"even", None}
    assert 0 < computed.value < 4000


def test_split_keys_are_shuffled_once(spark):
    """The totals of the blocks come from the rows already shuffled for the window."""
    rows = [("a", at, at % 7) for at in range(60)] + [("b", 1, 1)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    scanned = ordered_scan(df, ["k"], ["o"], position=None, lags={"p": "v"}, rows_per_block=10)
    assert len(scanned.collect()) == 61
    plan = scanned._jdf.queryExecution().executedPlan()
    final = plan.toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final


def test_split_sensors_are_shuffled_once(spark, odd_dir, split_everything):
    """Removing redelivered copies before the scan does not make Spark shuffle the readings twice."""
    sums = sensor_jobs.running_temperature_sum(spark, odd_dir)
    assert sums.collect()
    final = sums._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert any("ReusedExchange" in line and "_scan_block" in line for line in final.splitlines())


def test_messages_without_a_key_collapse_like_copies(spark):
    sent = [(0, 1, "a"), (0, 1, "a"), (0, None, None), (0, None, None), (None, 1, "b"), (None, None, "c"), (None, None, "c"), (1, 1, "a")]
    feed = spark.createDataFrame(sent, "partition int, offset long, line string")
    kept = distinct_messages(feed)
    assert kept.columns == feed.columns
    assert Counter(map(tuple, kept.collect())) == Counter(set(sent))
    assert distinct_messages(feed.limit(0)).isEmpty()
