"""The line parser against a plain-Python statement of the same rules."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorflow.operators.readings import parse_lines, valid_readings

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def jvm_trim(text):
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


def model(line):
    """(valid, id, timestamp, temperature) by the parsing rules, one line at a time."""
    if line is None:
        return (False, None, None, None)
    fields = [jvm_trim(f) for f in line.split(",")]
    if len(fields) < 3:
        return (False, None, None, None)
    ts_text, temp_text = fields[1], fields[2]
    if not INTEGER.fullmatch(ts_text) or not -(2**63) <= int(ts_text) < 2**63:
        return (False, None, None, None)
    if not DECIMAL.fullmatch(temp_text) or math.isinf(float(temp_text)):
        return (False, None, None, None)
    return (True, fields[0], int(ts_text), float(temp_text))


piece = st.sampled_from(
    ["sensor_1", "Sensor_2", " ", "\t", "\r", " ", ",", "+", "-", ".", "e", "E", "1", "0", "42", "9" * 20,
     "1e400", "n/a", "", "#", "x"]
)
lines = st.one_of(st.none(), st.lists(piece, max_size=12).map("".join))


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines, min_size=1, max_size=30))
def test_parser_matches_rule_model(spark, batch):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(batch)], "i int, line string")
    got = {r["i"]: (r["valid"], r["id"], r["timestamp"], r["temperature"]) for r in parse_lines(df).collect()}
    for i, line in enumerate(batch):
        assert got[i] == model(line), repr(line)


def test_readings_are_parsed_once(spark):
    """Keeping only valid lines doesn't parse them a second time."""
    feed = spark.createDataFrame([(0, 1, None, "sensor_1, 5, 1.5"), (0, 2, None, "sensor_1, x, 1.5")],
                                 "partition int, offset long, arrived_at timestamp, line string")
    readings = valid_readings(feed)
    assert [tuple(row) for row in readings.collect()] == [(0, 1, None, "sensor_1", 5, 1.5)]
    assert readings._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
