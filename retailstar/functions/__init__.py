"""Column expressions shared by the pipeline: text cleanup, number and time
parsing, JSON access and calendar attributes. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from retailstar.functions.text import full_match, null_if_token, NULL_TOKENS
from retailstar.functions.numbers import parse_money, parse_whole_number
from retailstar.functions.times import parse_order_time

__all__ = [
    "NULL_TOKENS",
    "full_match",
    "null_if_token",
    "parse_money",
    "parse_order_time",
    "parse_whole_number",
]
