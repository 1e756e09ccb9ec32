"""Column builders shared by the jobs; all are built-in Spark expressions."""

from .numbers import extract_number, is_plain_number, nan_to_null, plain_number_value, round2, short_number, within
from .text import is_null_token, normalize_label, null_tokens_to_null, strip_text
from .years import extract_year

__all__ = [
    "extract_number",
    "extract_year",
    "is_null_token",
    "is_plain_number",
    "nan_to_null",
    "normalize_label",
    "null_tokens_to_null",
    "plain_number_value",
    "round2",
    "short_number",
    "strip_text",
    "within",
]
