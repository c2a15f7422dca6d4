"""Field parsing with JVM-compatible trimming and strict number syntax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020 that a JVM String.trim() strips from both ends.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# An optionally signed run of ASCII digits.
LONG_PATTERN = r"^[+-]?[0-9]+$"
# An optionally signed decimal number with an optional point and exponent.
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def java_trim(text: Column) -> Column:
    """Strip U+0000..U+0020 from both ends; U+00A0 and other spaces stay."""
    return F.btrim(text, F.lit(JAVA_TRIM_CHARS))


def parse_long_text(text: Column) -> Column:
    """A signed 64-bit integer, or null when the text is not one (or overflows)."""
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("bigint"))


def decimal_text(text: Column) -> Column:
    """A double written in plain decimal syntax, else null; infinite if it overflows."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def finite(value: Column) -> Column:
    """The value, or null for one that overflowed to infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_double_text(text: Column) -> Column:
    """A finite double written in plain decimal syntax, else null.

    ``inf``, ``NaN``, hex forms and type suffixes are rejected, as is a
    value that overflows to infinity.
    """
    return finite(decimal_text(text))
