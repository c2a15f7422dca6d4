"""Text renderings of numbers and readings that match JVM ``toString``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]*)e([+-][0-9]+)$"


def _layout_scientific(text: Column) -> Column:
    """Re-lay a ``d.ddddde±xx`` string in the JVM ``Double.toString`` layout.

    Trailing zeros of the mantissa are dropped (keeping one digit after the
    point); magnitudes in [1e-3, 1e7) use plain notation, all others
    ``d.dddE±x``.
    """
    sign = F.regexp_extract(text, _SCIENTIFIC, 1)
    lead = F.regexp_extract(text, _SCIENTIFIC, 2)
    tail = F.regexp_replace(F.regexp_extract(text, _SCIENTIFIC, 3), r"0+$", "")
    exponent = F.regexp_extract(text, _SCIENTIFIC, 4).cast("int")
    digits = F.concat(lead, tail)
    n = F.length(digits)
    plain_big = F.concat(
        F.rpad(digits, F.greatest(n, exponent + 1), "0").substr(F.lit(1), exponent + 1),
        F.lit("."),
        F.when(exponent + 1 >= n, F.lit("0")).otherwise(digits.substr(exponent + 2, n)),
    )
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    scientific = F.concat(
        lead, F.lit("."), F.when(tail == "", F.lit("0")).otherwise(tail), F.lit("E"), exponent.cast("string")
    )
    body = (
        F.when((exponent >= 0) & (exponent < 7), plain_big)
        .when((exponent >= -3) & (exponent < 0), plain_small)
        .otherwise(scientific)
    )
    return F.concat(sign, body)


def java_double_text(value: Column) -> Column:
    """The shortest decimal that reads back to the same double, in JVM layout.

    ``30.0`` gives ``30.0``, ``-2.3`` gives ``-2.3``, ``1e7`` gives
    ``1.0E7`` and ``9.9e-4`` gives ``9.9E-4``.  The JVM's own rendering is
    used when it has at most 15 significant digits, where it is the shortest.
    Older JVMs sometimes print more digits than are needed to read the same
    value back (``2e23`` as ``1.9999999999999998E23``); then 15 digits are
    tried, then 16 and 17, and re-laid without trailing zeros.
    """
    native = value.cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(native, r"^-?([0-9.]*)", 1), r"[.]", "")
    significant = F.length(F.regexp_replace(F.regexp_replace(mantissa, r"^0+", ""), r"0+$", ""))
    text = F.when(significant <= 15, native)
    for digits in (15, 16, 17):
        candidate = F.format_string(f"%.{digits - 1}e", value)
        text = text.when(candidate.try_cast("double") == value, _layout_scientific(candidate))
    return text.otherwise(native)


def reading_text(id_col: Column, timestamp: Column, temperature: Column) -> Column:
    """``SensorReading(id,timestamp,temperature)`` with no spaces added."""
    return F.concat(
        F.lit("SensorReading("),
        id_col,
        F.lit(","),
        timestamp.cast("string"),
        F.lit(","),
        java_double_text(temperature),
        F.lit(")"),
    )
