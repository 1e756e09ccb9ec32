"""Column builders for text cells: missing-value tokens and label normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import NULL_TOKENS


def is_null_token(c: Column, tokens=NULL_TOKENS) -> Column:
    """True when the text is exactly one of the missing-value tokens (case matters)."""
    return c.isin(list(tokens))


def null_tokens_to_null(c: Column, tokens=NULL_TOKENS) -> Column:
    """The text itself, or NULL when it is NULL or a missing-value token."""
    return F.when(~is_null_token(c, tokens), c)


def normalize_label(c: Column) -> Column:
    """Lookup form of a label.

    Lower-cases, deletes everything that is not a Unicode letter, digit or
    white space, turns each run of white space into one space and trims.
    NULL stays NULL. The function is idempotent and case-insensitive.
    """
    kept = F.regexp_replace(F.lower(c), r"(?U)[^\p{L}\p{N}\s]", "")
    collapsed = F.regexp_replace(kept, r"(?U)\s+", " ")
    return F.trim(collapsed)


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
