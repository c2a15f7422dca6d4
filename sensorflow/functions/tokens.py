"""Tokenizing text lines on single spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Split a line on the space character U+0020 only, as a JVM ``split(" ")``.

    Tabs, CR and punctuation stay inside tokens.  Inner and leading empty
    tokens are kept, trailing ones are dropped: ``"a  b"`` gives
    ``["a", "", "b"]``, ``" a"`` gives ``["", "a"]``, ``"a b  "`` gives
    ``["a", "b"]``, the empty line gives ``[""]`` and a line of spaces gives
    ``[]``.  A null line gives null (no tokens after ``explode``).
    """
    trimmed = F.rtrim(line)  # removes trailing U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
