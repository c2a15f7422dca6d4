"""Column expressions: tokenizing, field parsing and number text."""

import decimal
import math

import pytest
from pyspark.sql import functions as F

from sensorflow.functions import java_double_text, space_tokens
from sensorflow.operators.readings import parse_lines

TOKEN_CASES = [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("x\r", ["x\r"]),
    ("Wort, wort.", ["Wort,", "wort."]),
]


def test_space_tokens_follow_single_space_split(spark):
    rows = [(i, line) for i, (line, _) in enumerate(TOKEN_CASES)] + [(99, None)]
    df = spark.createDataFrame(rows, "i int, line string")
    got = {r["i"]: r["t"] for r in df.select("i", space_tokens(F.col("line")).alias("t")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected
    assert got[99] is None


ACCEPTED = [
    ("s,1,2.5,extra", ("s", 1, 2.5)),
    ("s,+7,1e3", ("s", 7, 1000.0)),
    ("\ts\t,\t5\t,\t6.5\t", ("s", 5, 6.5)),
    ("sensor_1, 1547718199, 25.6\r", ("sensor_1", 1547718199, 25.6)),
    (" Sensor_2 ,3,-.5", ("Sensor_2 ", 3, -0.5)),
    ("s,-9223372036854775808,1.", ("s", -9223372036854775808, 1.0)),
]
REJECTED = ["s,1", "s,1.5,2", "s,1,", "", "s,1,n/a", "s 1 2.5", "# comment", "s,9223372036854775808,1",
            "s,1,1e999", "s,1,inf", "s,1,NaN", "s,1,0x10", "s,1,1.5d", None]


def test_parser_accepts_and_rejects(spark):
    lines = [line for line, _ in ACCEPTED] + REJECTED
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    rows = {r["i"]: r for r in parse_lines(df).collect()}
    for i, (_, (rid, ts, temp)) in enumerate(ACCEPTED):
        r = rows[i]
        assert r["valid"] and (r["id"], r["timestamp"], r["temperature"]) == (rid, ts, temp), r
    for j in range(len(ACCEPTED), len(lines)):
        r = rows[j]
        assert r["valid"] is False and r["id"] is None and r["timestamp"] is None and r["temperature"] is None, r


def java_layout(x: float) -> str:
    """Shortest round-trip digits (Python repr) in the JVM Double.toString layout."""
    if x == 0 or math.isnan(x) or math.isinf(x):
        return {True: "-0.0", False: "0.0"}[math.copysign(1, x) < 0] if x == 0 else repr(x)
    d = decimal.Decimal(repr(x))
    sign, digits, exp = d.as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    point = len(d.as_tuple().digits) + exp - 1
    if 1e-3 <= abs(x) < 1e7:
        text = format(abs(d), "f")
        if "." not in text:
            text += ".0"
        text = text.rstrip("0")
        text = text + "0" if text.endswith(".") else text
    else:
        text = digits[0] + "." + (digits[1:] or "0") + "E" + str(point)
    return ("-" if sign else "") + text


@pytest.mark.parametrize(
    "value",
    [30.0, 1e7, 9999999.0, 1e-3, 9.9e-4, -2.3, 123456789.0, 1.44, 2e23, 0.1 + 0.2, 1e-5, -1234567.125, 100.0,
     12345678.9, 0.0, -0.0, 31.4, -40.25, 1e21, 5e-5],
)
def test_double_text_matches_jvm_layout_of_shortest_digits(spark, value):
    got = spark.createDataFrame([(value,)], "x double").select(java_double_text(F.col("x"))).first()[0]
    assert got == java_layout(value)


def test_number_text_has_no_needless_digits(spark):
    import random
    import struct

    dice = random.Random(1)
    values = [7.6e22, 2e23, 1e23, -5e-324, 0.1 + 0.2] + [struct.unpack("<d", dice.randbytes(8))[0] for _ in range(20_000)]
    values = [v for v in values if v == v and abs(v) < float("inf")]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", java_double_text(F.col("v")).alias("text")).collect()
    digits = lambda text: len(text.lower().split("e")[0].replace(".", "").strip("-0"))
    for value, text in rows:
        assert float(text) == value and digits(text) <= max(2, digits(repr(value))), (value, text)
