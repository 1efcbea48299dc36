"""Text helpers for landed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a landed CSV uses for a missing value.
NULL_TOKENS = ("NULL", "null", "")


def null_if_token(c: Column) -> Column:
    """NULL when the text is one of NULL_TOKENS, else the text unchanged."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches the Java regular expression.

    The pattern is anchored at both ends; ``\\z`` is used instead of ``$`` so a
    trailing line break does not count as the end of the text.
    """
    return c.rlike(f"^(?:{pattern})\\z")
