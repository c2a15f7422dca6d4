"""Column expressions shared by the operators."""

from sensorflow.functions.formatting import java_double_text, reading_text
from sensorflow.functions.parsing import java_trim, parse_double_text, parse_long_text
from sensorflow.functions.tokens import space_tokens

__all__ = [
    "java_double_text",
    "java_trim",
    "parse_double_text",
    "parse_long_text",
    "reading_text",
    "space_tokens",
]
