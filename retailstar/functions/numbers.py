"""Strict number parsing for order fields.

Casting alone is too lenient (it accepts exponents such as ``1e3``) or too
strict (``'2.5'`` is not a bigint), so the text shape is checked with a
regular expression first. The cast to a decimal then rounds and checks the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point and fraction.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
_SPACES = " \t\n\v\f\r"


def parse_whole_number(text: Column) -> Column:
    """Read a quantity: surrounding whitespace allowed, rounded half away from
    zero to a whole number; NULL when the text is not a decimal number or the
    rounded value has more than the ten digits that are stored."""
    trimmed = F.btrim(text, F.lit(_SPACES))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("decimal(10,0)").cast("bigint"))


def parse_money(text: Column, whole_units: bool = False) -> Column:
    """Read an amount in dollars as decimal(10,2).

    The text must be a plain decimal ('$' or ',' fail) whose value rounded to
    cents is below 10^8 in magnitude; otherwise NULL. It is rounded half up
    to cents, or to whole dollars when ``whole_units`` is set (the behaviour
    of a loader that casts through a scale-0 number; acceptance is the same).
    """
    cents = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(10,2)"))
    if whole_units:
        # 99,999,999.60 is below the limit and rounds up to nine digits.
        return F.when(cents.isNotNull(), text.try_cast("decimal(9,0)").cast("decimal(11,2)"))
    return cents
